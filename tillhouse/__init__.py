"""A retail data warehouse on Spark: from raw feeds to a validated star schema and reports."""

__version__ = "0.1.0"
