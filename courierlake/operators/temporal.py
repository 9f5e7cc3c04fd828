"""Point-in-time selection over versioned tables.

A versioned row is valid over the closed range ``[fd, td]``.  Comparing both
bounds with a literal instant keeps the predicates pushable to the Parquet
scan, and a NULL bound is never current because the comparison is not true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from courierlake.functions.expressions import ts_lit


def current_at(t, fd: str = "fd", td: str = "td") -> Column:
    """Predicate ``fd <= t <= td``; NULL bounds never match."""
    lit_t = ts_lit(t)
    from pyspark.sql import functions as F

    return (F.col(fd) <= lit_t) & (F.col(td) >= lit_t)


def as_of(df: DataFrame, t) -> DataFrame:
    """Rows of a versioned table that are valid at instant ``t``."""
    return df.where(current_at(t))
