"""Loads of delimited files into typed tables, each by options of its caller."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.times import parse_accepted_instant
from quayside.sources.files import split_fields, split_records, under_prefix


@dataclass(frozen=True)
class LoadOptions:
    """How the files under ``prefix`` are written, and the columns of their table in order."""

    target: str
    prefix: str
    separator: str
    columns: tuple[tuple[str, str], ...]
    quotes: bool = True
    null_text: str = ""
    header_lines: int = 1


def _value(text: Column, kind: str) -> Column:
    if kind == "timestamp_ntz":
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text.try_cast(kind))
    return parse_accepted_instant(text) if kind == "timestamp" else text.try_cast(kind)


def parsed_files(files: DataFrame, options: LoadOptions) -> DataFrame:
    """``file_id, record_no, record, reason`` and the table's columns for every record of the load's files.

    A record has a ``reason`` if it has another number of fields than the table has columns, or
    a text that isn't a value of its column.  An empty number or time is null.
    """
    records = under_prefix(files, options.prefix).select("file_id", F.posexplode(
        split_records(F.col("body"), options.separator, options.quotes)).alias("at", "record")).where(
        F.col("at") >= options.header_lines)
    fields = records.withColumn("fields", split_fields(
        F.col("record"), options.separator, options.null_text, options.quotes, empty_is_null=options.null_text == ""))
    texts = [F.try_element_at("fields", F.lit(k + 1)) for k in range(len(options.columns))]
    given = [t if kind == "string" else F.when(t != "", t) for t, (_, kind) in zip(texts, options.columns)]
    values = [_value(t, kind) for t, (_, kind) in zip(given, options.columns)]
    wrong = [F.when(t.isNotNull() & v.isNull(), F.lit(f"not a {kind}: {name}"))
             for t, v, (name, kind) in zip(given, values, options.columns)]
    reason = F.when(F.size("fields") != len(options.columns), "number of fields").otherwise(F.coalesce(*wrong))
    return fields.select("file_id", (F.col("at") - options.header_lines + 1).alias("record_no"), "record",
                         reason.alias("reason"), *[v.alias(name) for v, (name, _) in zip(values, options.columns)])


def load_counts(files: DataFrame, records: DataFrame, options: LoadOptions) -> DataFrame:
    """``file_id, target, loaded, rejected, nulls`` for every file of the load, those without records included."""
    empty = sum((F.col(name).isNull().cast("bigint") for name, _ in options.columns), F.lit(0))
    good = F.col("reason").isNull()
    counts = records.groupBy("file_id").agg(
        F.count_if(good).alias("loaded"), F.count_if(~good).alias("rejected"), F.sum(F.when(good, empty)).alias("nulls"))
    found = under_prefix(files, options.prefix).select("file_id").join(counts, "file_id", "left")
    return found.select("file_id", F.lit(options.target).alias("target"), *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected", "nulls")])
