"""Spark ETL for monthly instant-payment statistics, from source CSV files to a validated star schema."""

__version__ = "0.2.0"
