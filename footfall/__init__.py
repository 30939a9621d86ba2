"""Footfall: session analytics for a web shop's click log, on PySpark."""

__version__ = "0.1.0"
