"""Time conversions for the warehouse and the CRM targets.

Zone-less timestamps are read as a UTC wall clock.  Expressions avoid the session time
zone where they can (``timestamp_ntz`` arithmetic), so results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding toward the earlier value, exact for longs."""
    return ((x - F.pmod(x, F.lit(n).cast("long"))) / F.lit(n)).cast("long")


def wall_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a wall clock read as UTC (``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts.cast("timestamp_ntz"))


def epoch_millis(c: Column, dtype) -> Column:
    """Timestamp → whole milliseconds (wall clock as UTC); date → ms at UTC midnight."""
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long") * F.lit(86_400_000)
    if isinstance(dtype, TimestampNTZType):
        return floor_div(wall_micros(c), 1000)
    if isinstance(dtype, TimestampType):
        return floor_div(F.unix_micros(c), 1000)
    raise TypeError(f"not a time type: {dtype}")


def iso_text(c: Column, dtype) -> Column:
    """Timestamp → ``yyyy-MM-ddTHH:mm:ss.000Z`` of its wall clock, fraction dropped;
    date → ``yyyy-MM-dd``.  No zone conversion happens."""
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return F.date_format(c.cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss'.000Z'")


def utc_wall_clock(instant: Column) -> Column:
    """An instant as a ``timestamp_ntz`` holding its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def utc_text(instant: Column) -> Column:
    """An instant as UTC ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return F.date_format(utc_wall_clock(instant), "yyyy-MM-dd HH:mm:ss")


_OFFSET_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
_PLAIN_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def parse_accepted_instant(text: Column) -> Column:
    """Parse the accepted billing time forms into an instant.

    ISO date-time with a numeric offset or ``Z`` (fraction optional) keeps its offset;
    ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd`` (midnight) are taken as UTC.  Blank text,
    null, and any other form give null.
    """
    t = F.trim(text)
    with_colon = F.regexp_replace(t, r"([+-]\d{2})(\d{2})$", "$1:$2")
    zoned = with_colon.try_cast("timestamp")
    plain = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z")).try_cast("timestamp")
    day = F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp")
    return (
        F.when(t.rlike(_OFFSET_FORM), zoned)
        .when(t.rlike(_PLAIN_FORM), plain)
        .when(t.rlike(_DATE_FORM), day)
    )


def parse_offset_instant(text: Column) -> Column:
    """ISO date-time text with an offset or ``Z`` as an instant; any other text gives null."""
    with_colon = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(_OFFSET_FORM), with_colon.try_cast("timestamp"))


def normalize_timestamp(text: Column) -> Column:
    """Accepted time text → UTC ``yyyy-MM-dd HH:mm:ss``; anything else → null."""
    return utc_text(parse_accepted_instant(text))


def wall_clock_text(text: Column) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss`` of a text such as ``2024-05-14 20:37:14 EST``;
    the trailing zone word is ignored and no conversion happens."""
    head = F.regexp_extract(text, r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", 1)
    return F.when(head == "", F.lit(None)).otherwise(head)


def seconds_text(micros: Column) -> Column:
    """Epoch microseconds as seconds with one fractional digit, e.g. ``631152000.0``; the rest is cut."""
    return (floor_div(micros, 100_000).cast("decimal(20,0)") / F.lit(10)).cast("decimal(20,1)").cast("string")


def columns_to(df: DataFrame, fn, types=(TimestampType, TimestampNTZType, DateType), columns=None) -> DataFrame:
    """Apply ``fn(col, dtype)`` to the time columns of ``df`` (or to ``columns``)."""
    out = []
    for f in df.schema.fields:
        if (columns is None and isinstance(f.dataType, types)) or (columns is not None and f.name in columns):
            out.append(fn(F.col(f.name), f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
