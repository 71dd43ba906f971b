"""marketloom: daily-bar features, model matrices, positions and trade-tick
streams as Spark DataFrame jobs."""

__version__ = "0.1.0"
