"""Table sinks and log record encoders."""
