"""Text cleaning before a warehouse load.

A profile says which characters are removed and where text is cut.  The order is
fixed: an empty value (``''`` or an empty list) becomes null first, a list is joined with
``,``, then characters are removed, then the text is cut.  So a value that is only a
quote becomes ``''``, not null.  Numbers, booleans and typed times pass unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType


@dataclass(frozen=True)
class CleanProfile:
    strip: str
    cap: int | None


# Characters removed and text cap of each load profile.
PROFILES = {
    "file": CleanProfile(strip="'", cap=300),
    "api": CleanProfile(strip="'%:", cap=300),
    "webinar": CleanProfile(strip="'%:", cap=None),
    "billing": CleanProfile(strip="'", cap=None),
}


def clean_text(c: Column, profile: CleanProfile, is_list: bool = False) -> Column:
    if is_list:
        c = F.when(F.size(c) == 0, F.lit(None)).otherwise(F.array_join(c, ","))
    else:
        c = F.when(c == "", F.lit(None)).otherwise(c)
    c = F.translate(c, profile.strip, "")
    if profile.cap is not None:
        c = F.substring(c, 1, profile.cap)
    return c


def clean_values(df: DataFrame, profile: str | CleanProfile, columns: list[str] | None = None) -> DataFrame:
    """Clean the text and list-of-text columns of ``df`` (or only ``columns``)."""
    prof = PROFILES[profile] if isinstance(profile, str) else profile
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = set(columns) if columns is not None else {
        n for n, t in fields.items() if isinstance(t, StringType)
        or (isinstance(t, ArrayType) and isinstance(t.elementType, StringType))
    }
    out = []
    for name, dtype in fields.items():
        if name in targets and isinstance(dtype, ArrayType):
            out.append(clean_text(F.col(name), prof, is_list=True).alias(name))
        elif name in targets and isinstance(dtype, StringType):
            out.append(clean_text(F.col(name), prof).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
