"""Outbound record shapes: sparse CRM records and contact property lists.

Payloads are built as JSON text with built-in expressions: each field is a member text
or null, and null members are dropped when the object is joined.  This gives per-field
control over "omit" versus "explicit null", which a struct's ``to_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quayside.functions.times import epoch_millis, iso_text
from quayside.functions.values import json_member, json_object, json_value

_TIME = (TimestampType, TimestampNTZType, DateType)


def crm_field(name: str, dtype, no_null: set[str], lookups: dict[str, str]) -> Column:
    """The member text of one column under the ordered CRM rules (first match wins):

    1. null in a protected column: omitted, so the remote value is kept;
    2. a timestamp or date value: ISO text (``.000Z``) or ``yyyy-MM-dd``;
    3. null in a column ending ``__r``: the ``__c`` field as explicit null (clears a link);
    4. a lookup column: ``{external_field: value}``;
    5. otherwise the value, null kept.
    """
    c = F.col(name)
    if name.endswith("__r"):
        null_member = json_member(name[: -len("__r")] + "__c", F.lit("null"))
    elif name in lookups:
        null_member = json_member(name, json_object([json_member(lookups[name], F.lit("null"))]))
    else:
        null_member = json_member(name, F.lit("null"))
    if isinstance(dtype, _TIME):
        present = json_member(name, json_value(iso_text(c, dtype)))
    elif name in lookups:
        present = json_member(name, json_object([json_member(lookups[name], json_value(c))]))
    else:
        present = json_member(name, json_value(c))
    if name in no_null:
        return F.when(c.isNotNull(), present)
    return F.when(c.isNull(), null_member).otherwise(present)


def crm_payload(df: DataFrame, no_null_list=(), lookup_mapping: dict | None = None,
                exclude: tuple[str, ...] = ()) -> Column:
    """The sparse JSON record of each row over all columns except ``exclude``.

    Option names are lower-cased; column names are used as they are.
    """
    no_null = {n.lower() for n in no_null_list}
    lookups = {k.lower(): v.lower() for k, v in (lookup_mapping or {}).items()}
    members = [crm_field(f.name, f.dataType, no_null, lookups) for f in df.schema.fields if f.name not in exclude]
    return json_object(members)


def property_list(df: DataFrame, columns: list[str]) -> Column:
    """``[{"property": name, "value": value}, ...]`` in column order, nulls kept."""
    items = [
        F.concat(F.lit('{"property":'), json_value(F.lit(c)), F.lit(',"value":'), json_value(F.col(c)), F.lit("}"))
        for c in columns
    ]
    return F.concat(F.lit("["), F.concat_ws(",", *items), F.lit("]"))


def contact_properties(df: DataFrame, email: str = "email", millis_times: bool = False) -> DataFrame:
    """Each row as its e-mail plus the ordered property list of all other columns.

    With ``millis_times`` timestamps and dates are first turned into epoch milliseconds,
    as the contact hub expects.
    """
    if email not in df.columns:
        raise ValueError("contact rows need an email column")
    props = [c for c in df.columns if c != email]
    if millis_times:
        df = df.select(*[
            epoch_millis(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, _TIME) else F.col(f.name)
            for f in df.schema.fields
        ])
    return df.select(F.col(email), property_list(df, props).alias("properties"))


def valid_email(c: Column) -> Column:
    """Exactly one ``@`` with text on both sides and no blank."""
    return c.isNotNull() & c.rlike(r"^[^@\s]+@[^@\s]+$")
