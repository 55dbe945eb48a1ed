"""Jobs over the sf0.01 tables compared with checking SQL, and checks by rule for jobs
whose results SQL cannot state."""

import json

import pytest
from pyspark.sql import functions as F

from compare import compare
from quayside.plans import ingest, publish

PUBLISH = ["epoch_millis", "iso_dates", "strip_newlines_notes", "zero_infinite_scores", "lifecycle_filter",
           "failed_notifications", "prospects_after_offset", "outbox_customers", "outbox_stage_summary",
           "contact_property_lists", "deliver_contacts", "apply_contact_mutations", "delete_do_not_call",
           "contact_hub_publish", "score_function", "query_to_function_files"]


@pytest.mark.parametrize("name", PUBLISH)
def test_publish_job_matches_sql(spark, sf01, name):
    compare(getattr(publish, name)(spark, sf01), sf01, getattr(publish, name.upper() + "_SQL"),
            json_cols=("properties", "payload"))


def test_record_payloads_follow_rules(spark, sf01):
    out = publish.crm_record_upsert(spark, sf01)
    src = spark.read.parquet(f"{sf01}/crm_outbox.parquet")
    assert out.count() == src.count()
    for r in out.collect():
        p = json.loads(r.payload)
        assert "external_id__c" not in p
        assert "balance__c" not in p or p["balance__c"] is not None
        if "nation__c" in p:
            assert p["nation__c"] is None and "nation__r" not in p
        else:
            assert set(p["nation__r"]) == {"code__c"}


def test_page_jobs_shapes(spark, sf01):
    assert ingest.jsonapi_flatten(spark, sf01).where(F.col("id").isNull()).count() == 0
    att = ingest.attendee_flatten(spark, sf01)
    assert att.where(F.col("registrantkey").isNull() | F.col("sessionkey").isNull()).count() == 0
    answers = ingest.survey_answers(spark, sf01)
    assert answers.where(F.col("id") != F.concat(
        F.col("response_id").cast("string"), F.col("survey_id").cast("string"), F.col("question_id").cast("string"),
        F.coalesce(F.col("option_id").cast("string"), F.lit("0")))).count() == 0


def test_json_export_has_a_line_for_each_record(spark, tmp_path):
    ingest.export_object(spark.range(0, 50, 1, 2).selectExpr("id", "CAST(null AS string) AS note"), f"{tmp_path}/x", "json")
    parts = [p.read_text() for p in sorted((tmp_path / "x").glob("part-*"))]
    assert [json.loads(p) for p in parts] == [[{"id": k, "note": None} for k in range(a, a + 25)] for a in (0, 25)]
    assert all(line.count("{") <= 1 for p in parts for line in p.splitlines())
