"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def pushdown_barrier(expr: Column | str) -> Column:
    """Block predicate pushdown so that ``expr`` is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that through a generator, even one that emits a single row.
    """
    return F.explode_outer(F.array(expr))
