"""Tillhouse: a retail sales warehouse on Spark, from delimited feed files to a star schema."""

__version__ = "0.1.0"
