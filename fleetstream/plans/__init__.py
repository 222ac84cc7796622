"""Fleet jobs: each reads the log tables of a data folder and returns a DataFrame."""
