"""Load, validate, publish and analyse a book seller's catalogue and sales feeds on Apache Spark."""

__version__ = "0.1.0"
