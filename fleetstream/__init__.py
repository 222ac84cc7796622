"""Fleet telemetry analytics on Spark.

Batch and streaming jobs over vehicle logs: engine-usage statistics per
event-time window, enriched position histories, latest-per-vehicle tables,
framed Avro record decoding and encoding, retention and late-data audits.
Every job is a DataFrame plan; Python runs on executors only where a byte
codec is needed.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
