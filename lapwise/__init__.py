"""Lapwise: motor-racing tables, reports and models as PySpark jobs."""

__version__ = "0.1.0"
