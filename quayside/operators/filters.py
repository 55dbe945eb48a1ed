"""Row selection: structured field predicates, half-open time ranges, sorted offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.operators.scan import CHUNK, chunk_by_range, running_totals

_COMPARE = {
    "=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def field_predicate(field: str, operator: str, value=None) -> Column:
    """A predicate on one field: a comparison, ``in``, ``between`` or a null test.

    Null never matches a comparison or ``in``; case and blanks of text matter.
    """
    c = F.col(field)
    op = operator.lower()
    if op in _COMPARE:
        return _COMPARE[op](c, F.lit(value))
    if op == "in":
        return c.isin(list(value))
    if op == "between":
        lo, hi = value
        return c.between(F.lit(lo), F.lit(hi))
    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    raise ValueError(f"unknown operator {operator!r}")


def field_filter(df: DataFrame, field: str, operator: str, value=None) -> DataFrame:
    return df.where(field_predicate(field, operator, value))


def time_range_filter(df: DataFrame, column: str, start: str, end: str,
                      failed_only: bool = False, failed_column: str = "failed") -> DataFrame:
    """Rows with ``start <= column < end``; with ``failed_only`` also ``failed = true``.
    Bounds are literals of the column's type, so the range reaches the Parquet scan."""
    dtype = dict(df.dtypes)[column]
    cond = (F.col(column) >= F.lit(start).cast(dtype)) & (F.col(column) < F.lit(end).cast(dtype))
    if failed_only:
        cond = cond & (F.col(failed_column) == F.lit(True))
    return df.where(cond)


def sorted_offset(df: DataFrame, order: list[str], offset: int, position: str = "pos") -> DataFrame:
    """Rows from ``offset`` to the end of the order given by ``order``, each with its
    0-based position in the whole order.

    ``orderBy(...).offset(n)`` would gather every row into one task; instead the rows
    are range-partitioned on the order and positions come from per-chunk counts.
    """
    chunked = chunk_by_range(df, [], order)
    ranked = running_totals(chunked, [], order, sums=[])
    return ranked.withColumn(position, F.col("rank") - 1).where(F.col(position) >= offset).drop("rank", CHUNK)
