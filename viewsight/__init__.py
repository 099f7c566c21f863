"""Subscriber viewing analytics on Apache Spark: daily usage, monthly profiles and RFM segments."""

__version__ = "0.1.0"
