"""Helpers to avoid repeated evaluation of column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but does not inline
    through a generator. Only one such column is allowed per `select`.
    """
    return F.explode(F.array(expr))
