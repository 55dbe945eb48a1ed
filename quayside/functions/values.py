"""Value rewrites applied before export or delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType


def strip_newlines(c: Column) -> Column:
    """Delete every CRLF and every LF with nothing in their place; a lone CR stays."""
    return F.regexp_replace(c, "\r?\n", "")


def zero_infinity(c: Column) -> Column:
    """+inf and -inf become 0.0; NaN, null and finite values are untouched."""
    return F.when(c.isin(float("inf"), float("-inf")), F.lit(0.0).cast(DoubleType())).otherwise(c)


def strip_newlines_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.select(*[
        strip_newlines(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) and (columns is None or f.name in columns) else F.col(f.name)
        for f in df.schema.fields
    ])


def json_value(c: Column) -> Column:
    """The JSON text of one value: an escaped string, a number, a boolean or ``null``.

    ``to_json`` of a one-element array does the escaping; the brackets are cut off.
    """
    j = F.to_json(F.array(c))
    return F.substr(j, F.lit(2), F.length(j) - F.lit(2))


def json_member(name: str, value_json: Column) -> Column:
    """``"name":value`` for building a JSON object member by member."""
    return F.concat(json_value(F.lit(name)), F.lit(":"), value_json)


def json_object(members: list[Column]) -> Column:
    """A JSON object from member texts; a null member is omitted."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
