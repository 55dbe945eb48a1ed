"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  It is written as
Parquet and read again as the ``docs`` of the next stage, so a lost executor never reaches
back over a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.near_duplicates import without_duplicates
from quayside.llm.packing import packed, tokenised_pieces
from quayside.llm.personal_data import masked
from quayside.llm.quality import accepted, fit_quality
from quayside.llm.queries import tokenizer_file
from quayside.llm.repeated_passages import without_repeats
from quayside.llm.tables import discard, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the hard limits or the trained trees reject."""
    return accepted(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds."""
    return without_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks personal data."""
    return masked(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token ids into sequences of 1,024."""
    pieces = tokenised_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)
    return packed(stored(pieces, "pieces"), capacity=1024)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("repeated passages", repeated_passages), ("personal data", personal_data), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        discard(before)
    return docs
