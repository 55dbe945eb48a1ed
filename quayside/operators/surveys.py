"""Survey platform pages: survey summary, questions, options and response answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.functions.times import wall_clock_text
from quayside.sources.pages import latest_pages, select_pages

SOURCE = "surveys"
KEY = ["resource", "parent_key", "page_no"]

QUESTION_SCHEMA = ("data array<struct<id: bigint, base_type: string, type: string, title: struct<English: string>, "
                   "options: array<struct<id: bigint, value: string>>>>")
RESPONSE_SCHEMA = ("total_pages int, data array<struct<id: bigint, date_submitted: string, "
                   "survey_data: map<string, struct<id: bigint, type: string, answer: string, "
                   "options: map<string, struct<id: bigint>>>>>>")


def _latest(pages: DataFrame, resource: str) -> DataFrame:
    return latest_pages(select_pages(pages, SOURCE, resource), key=KEY)


def survey_summary(pages: DataFrame) -> DataFrame:
    """id, title and the Partial, Deleted and Complete counts (0 when absent)."""
    schema = "data struct<id: bigint, title: string, statistics: struct<Partial: bigint, Deleted: bigint, Complete: bigint>>"
    d = _latest(pages, "survey").select(F.from_json("body", schema)["data"].alias("d"))
    return d.where(F.col("d").isNotNull()).select(
        F.col("d.id").alias("id"), F.col("d.title").alias("title"),
        F.coalesce(F.col("d.statistics.Partial"), F.lit(0)).cast("long").alias("partial"),
        F.coalesce(F.col("d.statistics.Deleted"), F.lit(0)).cast("long").alias("deleted"),
        F.coalesce(F.col("d.statistics.Complete"), F.lit(0)).cast("long").alias("complete"),
    )


def _questions(pages: DataFrame) -> DataFrame:
    q = _latest(pages, "survey_questions").select(
        F.col("parent_key").try_cast("long").alias("survey_id"),
        F.explode(F.from_json("body", QUESTION_SCHEMA)["data"]).alias("q"),
    )
    return q.where(F.col("q.base_type") == "Question")


def survey_questions(pages: DataFrame) -> DataFrame:
    """Items whose base type is exactly ``Question``: id, survey, English title, lower-cased type."""
    return _questions(pages).select(
        F.col("q.id").alias("id"), "survey_id", F.col("q.title.English").alias("question_title"),
        F.lower(F.col("q.type")).alias("type"),
    )


def survey_options(pages: DataFrame) -> DataFrame:
    """One row per option of a kept question."""
    return _questions(pages).select("survey_id", F.col("q.id").alias("question_id"), F.explode("q.options").alias("o")).select(
        F.col("o.id").alias("id"), "question_id", "survey_id", F.col("o.value").alias("value")
    )


def survey_results(questions: DataFrame, options: DataFrame, answers: DataFrame) -> DataFrame:
    """One row for each option of every question: how many responses answered it, and how many chose the option.

    A question without options has one row without an option.  Each response counts once for a
    question and once for an option, however often it names them.
    """
    key = ["survey_id", "question_id"]
    asked = questions.select("survey_id", F.col("id").alias("question_id"), "question_title").join(
        options.select(*key, F.col("id").alias("option_id"), F.col("value").alias("option_value")), key, "left")
    given = answers.where("option_id IS NOT NULL OR answer_text IS NOT NULL").groupBy(*key, "response_id").agg(
        F.collect_set("option_id").alias("options"))
    answered = given.groupBy(*key).agg(F.count("response_id").alias("answered"))
    chosen = given.where("response_id IS NOT NULL").select(*key, F.explode("options").alias("option_id")).groupBy(
        *key, "option_id").agg(F.count("*").alias("chosen"))
    counts = asked.join(answered, key, "left").join(chosen, [*key, "option_id"], "left").withColumn(
        "answered", F.coalesce("answered", F.lit(0))).withColumn(
        "chosen", F.when(F.col("option_id").isNotNull(), F.coalesce("chosen", F.lit(0))))
    return counts.select(*key, "option_id", "question_title", "option_value", "answered", "chosen",
                         F.try_divide("chosen", "answered").alias("share"))


def survey_answers(pages: DataFrame, skip_type: str = "GDATASPREADSHEET") -> DataFrame:
    """One row per response, question item and chosen option (null option when none).

    ``id`` concatenates response, survey, question and option (or ``0``) without a
    separator, as the warehouse key does, so it may collide; the four parts are the key.
    """
    resp = _latest(pages, "survey_responses").select(
        "parent_key", "page_no", F.from_json("body", RESPONSE_SCHEMA).alias("j")
    ).where(F.col("page_no") <= F.col("j.total_pages"))
    r = resp.select(F.col("parent_key").try_cast("long").alias("survey_id"), F.explode("j.data").alias("r"))
    items = r.select("survey_id", "r", F.explode("r.survey_data").alias("qkey", "item")).where(
        F.coalesce(F.col("item.type"), F.lit("")) != skip_type
    )
    opts = items.select("*", F.explode_outer(F.map_values(F.col("item.options"))).alias("opt"))
    option_id = F.col("opt.id")
    question_id = F.coalesce(F.col("item.id"), F.col("qkey").try_cast("long"))
    return opts.select(
        F.concat(F.col("r.id").cast("string"), F.col("survey_id").cast("string"), question_id.cast("string"),
                 F.coalesce(option_id.cast("string"), F.lit("0"))).alias("id"),
        F.col("r.id").alias("response_id"), "survey_id", question_id.alias("question_id"), option_id.alias("option_id"),
        F.col("item.answer").alias("answer_text"), wall_clock_text(F.col("r.date_submitted")).alias("submitted_at"),
    )
