"""Service-request warehouse on Spark.

Loads a city's yearly service-request feeds, lands them as partitioned Parquet,
builds a star schema (categories, dates, locations, fact) by full rebuild or keyed
upsert, runs data-quality checks and reports request volumes by category and month.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
