"""Load, validate, model and monitor a finance data lake with PySpark."""

__version__ = "0.1.0"
