"""Conform records to a target's ordered field list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def conform_columns(df: DataFrame, fields: list[tuple[str, str]] | list[str], strict: bool = False) -> DataFrame:
    """Keep the listed fields in order and drop the rest.

    ``fields`` are names or ``(name, type)`` pairs.  A listed field the source lacks is
    a typed null, or an error in strict mode.
    """
    present = set(df.columns)
    cols = []
    for f in fields:
        name, dtype = (f, "string") if isinstance(f, str) else f
        if name in present:
            cols.append(F.col(f"`{name}`").cast(dtype).alias(name) if not isinstance(f, str) else F.col(f"`{name}`"))
        elif strict:
            raise ValueError(f"field {name!r} is not in the source schema")
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
