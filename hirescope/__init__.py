"""Job-posting analytics on Apache Spark: from raw API pages to skill and market reports."""

__version__ = "0.1.0"
