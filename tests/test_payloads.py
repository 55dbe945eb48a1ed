"""Sparse CRM records and property lists on hand-written rows."""

import datetime as dt
import json
from decimal import Decimal

from quayside.operators.payloads import contact_properties, crm_payload, valid_email
from pyspark.sql import functions as F


def test_crm_rules_first_match_wins(spark):
    df = spark.createDataFrame(
        [("X1", None, Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 678000), dt.date(2024, 2, 29), None, None),
         ("X2", "a@b.c", None, None, None, "NO", "t\"q")],
        "external_id__c string, email string, balance__c decimal(18,2), seen_at__c timestamp_ntz, since__c date, "
        "nation__r string, note string")
    rows = df.select(crm_payload(df, ["Email"], {"Nation__r": "ISO_Code__c"}, exclude=("external_id__c",))).collect()
    first, second = (json.loads(r[0]) for r in rows)
    assert first == {"balance__c": 1.5, "seen_at__c": "2024-01-02T03:04:05.000Z", "since__c": "2024-02-29",
                     "nation__c": None, "note": None}
    assert second == {"email": "a@b.c", "balance__c": None, "seen_at__c": None, "since__c": None,
                      "nation__r": {"iso_code__c": "NO"}, "note": 't"q'}


def test_property_list_keeps_order_types_and_nulls(spark):
    df = spark.createDataFrame([(None, "n", True, 5), ("e@x", None, None, None)],
                               "email string, name string, flag boolean, cid long")
    rows = contact_properties(df).collect()
    assert rows[0].email is None
    assert json.loads(rows[0].properties) == [{"property": "name", "value": "n"}, {"property": "flag", "value": True},
                                              {"property": "cid", "value": 5}]
    assert json.loads(rows[1].properties)[0] == {"property": "name", "value": None}


def test_valid_email(spark):
    vals = ["a@b", "a@@b", "@b", "a@", " a@b", "A@B.COM", None, "a b@c"]
    df = spark.createDataFrame([(v,) for v in vals], "e string")
    assert [r[0] for r in df.select(valid_email(F.col("e"))).collect()] == [
        True, False, False, False, False, True, False, False]
