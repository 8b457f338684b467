"""A raw data layer for monthly ride-hailing trip files, with data quality checks and reports."""

__version__ = "0.1.0"
