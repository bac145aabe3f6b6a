"""Used-car listing analytics on Spark, from raw pages and exports to price models."""

__version__ = "0.1.0"
