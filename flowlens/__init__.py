"""Analytics over the history of business workflows, written as PySpark DataFrame jobs."""

__version__ = "0.1.0"
