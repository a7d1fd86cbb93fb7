"""Food-delivery analytics on Spark: reports, lookups, data quality, batch writes
and streaming dashboard metrics over the service's tables."""

__version__ = "0.1.0"
