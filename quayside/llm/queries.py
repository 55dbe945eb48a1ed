"""The operators applied to whole tables of a folder, with production parameters.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame with one row for each row
of its table, or each piece or hit.  Tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pairs import round_trip_digests
from .language_model import text_scores
from .main_text import extract_main_text
from .near_duplicates import duplicate_classes
from .nearest import nearest, whole_numbers
from .packing import pack_documents
from .personal_data import KINDS, personal_data
from .prefix_trie import prefix_trie, turn_lists
from .quality import fit_quality, quality_verdicts
from .repeated_passages import repeated_passage_digests
from .resampling import resampled
from .token_files import token_file_checksums
from .toxicity import fit_toxicity, toxicity_scores


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by exact inner product."""
    vectors = whole_numbers(_table(spark, tables_dir, "embeddings"), "embedding", 1024)
    return nearest(vectors, vectors.where("id % 100 = 0"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    return quality_verdicts(docs, fit_quality(docs, _table(spark, tables_dir, "labels")))


def held_out(doc_id: str = "doc_id", fifth: int = 0) -> Column:
    """A fixed fifth of the ids, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == fifth


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of the ids."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and the text decoded from them, as digests."""
    return round_trip_digests(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found, base = personal_data(_table(spark, tables_dir, "documents")), KINDS[:4]
    certain = F.filter("spans", lambda s: s["kind"].isin(*base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(certain), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the smallest id among its near duplicates."""
    return duplicate_classes(_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeated_passage_digests(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents as training files and checks every document in them."""
    return token_file_checksums(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def branched(lists: DataFrame) -> DataFrame:
    """Conversations that begin with the first turns of the first conversation of their five.

    The number of turns taken over, 0 to 8, follows from the conversation's id.
    """
    own = lists.withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(5))).withColumn(
        "taken", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int"))
    bases = lists.where("pmod(conv_id, 5) = 0").select(
        F.col("conv_id").alias("base"), *[F.slice(c, 1, 8).alias(f"base_{c}") for c in ("digests", "sizes")])

    def turns(column: str) -> Column:
        opening = F.coalesce(F.slice(f"base_{column}", F.lit(1), F.col("taken")), F.slice(column, 1, 0))
        return F.concat(opening, F.slice(column, F.col("taken") + 1, F.size(column))).alias(column)

    return own.join(bases, "base", "left").select("conv_id", turns("digests"), turns("sizes"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, after they branch off from shared openings."""
    return prefix_trie(branched(turn_lists(_table(spark, tables_dir, "conversations"))))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    drawn = resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, learned from the texts of four fifths of the ids."""
    docs, unseen = _table(spark, tables_dir, "documents"), held_out(fifth=1)
    scores = text_scores(docs, docs.where(~unseen))
    return scores.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
