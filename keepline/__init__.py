"""Change replication, event processing and churn analytics for a mobile carrier, on PySpark."""

__version__ = "0.1.0"
