"""Load warehouse tables with Apache Spark, and analyse the loads, their logs and their schemas."""

__version__ = "0.1.0"
