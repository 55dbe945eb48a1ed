"""Delimited files and report assembly on small files built by the test."""

import datetime as dt

from pyspark.sql import functions as F

FILES = "file_id long, bucket string, path string, body string, size_bytes long, modified_at timestamp_ntz"


def _files(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "b", p, body, len(body), t0 + dt.timedelta(days=i))
                                  for i, (p, body) in enumerate(rows)], FILES)


def test_json_documents_are_told_from_garbled_ones(spark):
    from quayside.sources.pages import is_json

    bodies = {'{"a":1}': True, '{"a":1,"a":2}': True, "[1]": True, '{"a":1} xyz': False, '{"a":': False, "": False,
              "{} , {}": False}
    rows = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    assert {r[0]: r[1] for r in rows.select("body", is_json(F.col("body"))).collect()} == {**bodies, None: False}
