"""Fair-rent analytics on Spark: listing ingest, rent models, deal reports and monitoring."""

__version__ = "0.1.0"
