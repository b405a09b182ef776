"""Motorbook: data engineering and analytics for a motor insurer's book of business, on Spark."""

__version__ = "0.1.0"
