"""Which fields the platforms' responses hold, of which types, and when they were seen."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.session import workers_can_import

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", tuple: "object"}


def _no_json(word: str):
    raise ValueError(f"{word} is no JSON")


def value_counts(body: str | None) -> dict[tuple[str, str], int]:
    """How many values of each ``(path, type)`` a JSON document holds; none if it isn't one.

    Paths join the object keys by dots, ``[]`` stands for an array's elements and ``*`` for a key
    of digits.
    """
    counts: dict[tuple[str, str], int] = defaultdict(int)
    try:
        # Objects as tuples of pairs, so that repeated keys all count.
        open_values = [("", json.loads(body or "", object_pairs_hook=tuple, parse_constant=_no_json))]
    except (ValueError, RecursionError):
        return counts
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        elif isinstance(value, tuple):
            names = ("*" if k.isascii() and k.isdigit() else k for k, _ in value)
            inner = [(f"{path}.{name}" if path else name, v) for name, (_, v) in zip(names, value)]
        else:
            continue
        for place, v in inner:
            counts[place, KINDS[type(v)]] += 1
        open_values += inner
    return counts


def field_inventory(pages: DataFrame) -> DataFrame:
    """One row for each source, resource, path and type: pages, occurrences, and first and last landing.

    Bodies that aren't one whole JSON document are left out.
    """
    workers_can_import(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *field, n) for k, body in enumerate(batch.column(3).to_pylist())
                     for field, n in value_counts(body).items()]
            page, path, kind, n = zip(*found) if found else ((), (), (), ())
            of_page = [column.take(pa.array(page, pa.int64())) for column in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays(
                [*of_page, pa.array(path, pa.string()), pa.array(kind, pa.string()), pa.array(n, pa.int64())],
                ["source", "resource", "landed_at", "path", "type", "n"])

    fields = pages.select("source", "resource", "landed_at", "body").mapInArrow(
        count, "source string, resource string, landed_at timestamp_ntz, path string, type string, n bigint")
    return fields.groupBy("source", "resource", "path", "type").agg(
        F.count("*").alias("pages"), F.sum("n").alias("occurrences"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
