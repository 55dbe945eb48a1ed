"""Running totals within ordered groups that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task, so
a group holding a third of the table would be sorted and scanned by a single core.
Here the rows are instead range-partitioned on ``(group, order)`` — which splits a large
group into consecutive chunks across tasks — and the chunk id is fixed by writing the
result to the checkpoint folder.  Each chunk is scanned locally; per-chunk totals
(at most one row per chunk and group) are combined in chunk order; the carry of the
preceding chunks is then joined back.  Sums and running maxima of sums are exact and
associative, so the result equals a sequential walk over each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quayside.session import checkpoint_root

CHUNK = "_chunk"


def chunk_by_range(df: DataFrame, group: list[str], order: list[str], num_chunks: int | None = None) -> DataFrame:
    """Range-partition on ``group + order``, tag each row with its chunk, cut lineage.

    The checkpoint goes to the shared ``spark.checkpoint.dir``, so a lost executor does
    not change chunk membership on recomputation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group + order]).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_totals(
    chunked: DataFrame,
    group: list[str],
    order: list[str],
    sums: list[str],
    max_of_sum: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add, per row of an already chunked frame:

    - ``{prefix}rank``: 1-based position within its group in ``order``;
    - ``{prefix}sum_{c}``: inclusive running sum of ``c`` for each ``c`` in ``sums``;
    - ``{prefix}max_before``: for ``max_of_sum``, the maximum of its running sum over
      the rows strictly before this one (null for the first row of the group).
    """
    unbounded = Window.unboundedPreceding
    local_w = Window.partitionBy(*group, CHUNK).orderBy(*order)
    upto = local_w.rowsBetween(unbounded, Window.currentRow)
    before = local_w.rowsBetween(unbounded, -1)

    local = chunked.withColumn("_lrank", F.row_number().over(local_w))
    for c in sums:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(upto))
    if max_of_sum is not None:
        local = local.withColumn("_lmax_before", F.max(f"_lsum_{max_of_sum}").over(before))

    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_tot_{c}") for c in sums]
    if max_of_sum is not None:
        aggs.append(F.max(f"_lsum_{max_of_sum}").alias("_chunk_max"))
    per_chunk = local.groupBy(*group, CHUNK).agg(*aggs)

    chunk_w = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(unbounded, -1)
    carried = per_chunk.select(
        *group, CHUNK, *(["_chunk_max"] if max_of_sum is not None else []),
        F.coalesce(F.sum("_n").over(chunk_w), F.lit(0)).alias("_carry_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(chunk_w), F.lit(0)).alias(f"_carry_{c}") for c in sums],
    )
    if max_of_sum is not None:
        carried = carried.withColumn(
            "_carry_max", F.max(F.col(f"_carry_{max_of_sum}") + F.col("_chunk_max")).over(chunk_w)
        )

    joined = local.join(carried, on=group + [CHUNK], how="inner")
    out = joined.withColumn(f"{prefix}rank", (F.col("_carry_n") + F.col("_lrank")).cast("long"))
    for c in sums:
        out = out.withColumn(f"{prefix}sum_{c}", F.col(f"_carry_{c}") + F.col(f"_lsum_{c}"))
    if max_of_sum is not None:
        out = out.withColumn(
            f"{prefix}max_before",
            F.greatest(F.col("_carry_max"), F.col(f"_carry_{max_of_sum}") + F.col("_lmax_before")),
        )
    helper = [c for c in out.columns if c.startswith("_") and c != CHUNK]
    return out.drop(*helper)
