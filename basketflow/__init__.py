"""Order analytics on PySpark: from raw retail exports to sales metrics and cross-selling rules."""

__version__ = "0.1.0"
