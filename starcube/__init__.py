"""Load travel statistics into a validated star schema and analyse them with Apache Spark."""

__version__ = "0.1.0"
