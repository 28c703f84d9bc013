"""Feedmill turns messy vendor feeds into validated retail tables with Apache Spark.

Sales, inventory and customer CSV files pass through three layers: Bronze stores the raw data,
Silver casts types, flags quality issues and deduplicates, and Gold holds the business metrics.
"""

__version__ = "0.1.0"
