"""Travel booking analytics on Apache Spark: fare models, traveller models and place recommendations."""

__version__ = "0.1.0"
