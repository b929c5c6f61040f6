"""A tram operator's delay and malfunction warehouse, built and queried with PySpark."""

__version__ = "0.1.0"
