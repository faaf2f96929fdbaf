"""Sales warehouse, data quality reports and analytics for an online marketplace, on Apache Spark."""

__version__ = "0.1.0"
