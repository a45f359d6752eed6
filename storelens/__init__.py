"""Data quality, KPIs, reporting and demand forecasts for retail chains, on Apache Spark."""

__version__ = "0.2.0"
