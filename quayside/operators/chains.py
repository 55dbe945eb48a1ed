"""Following cursor links between landed pages without a sequential loop over pages.

Each page names its successor, which is nearly always the next one landed.  So pages are first
joined into runs of successive links, within blocks of bounded size; only links from run to run
are left to follow.  The runs reached from the first page are found by pointer doubling: after
round k the reached set holds every one within 2^k links of the start, and the jump table maps
each 2^k links ahead.  A cycle ends the walk when the reached set stops growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quayside.session import stored

#: Numbers that a run may span.
BLOCK = 4096


def reachable(links: DataFrame, group: list[str], node: str, nxt: str, start, max_rounds: int = 64) -> DataFrame:
    """Rows ``group + [node]`` reached from ``node == start`` by following ``nxt``.

    ``links`` has one row per existing node, a number; a null ``nxt`` (or one pointing to a node
    that does not exist) ends the walk there.
    """
    order = Window.partitionBy(*group, "_block").orderBy(node)
    begins = ~F.coalesce(F.lag(nxt).over(order) == F.col(node), F.lit(False))
    nodes = links.select(*group, node, nxt, F.floor(F.col(node) / BLOCK).alias("_block")).withColumn("_begins", begins)
    nodes = stored(nodes.withColumn("_run", F.count_if("_begins").over(order)).drop("_begins"), "page-runs")
    run = [*group, "_block", "_run"]
    runs = nodes.groupBy(*run).agg(F.max_by(nxt, node).alias("_to"))

    # A run may be entered anywhere; it is followed from there to its end.
    entries = runs.select(*group, F.col("_to").alias(node)).union(
        nodes.where(F.col(node) == F.lit(start)).select(*group, node)).distinct()
    steps = entries.join(nodes.drop(nxt), [*group, node]).join(runs, run).select(*group, node, "_to")
    reached = _followed(stored(steps, "run-links"), group, node, start, max_rounds)
    first = reached.join(nodes, [*group, node]).groupBy(*run).agg(F.min(node).alias("_from"))
    return nodes.join(first, run).where(F.col(node) >= F.col("_from")).select(*group, node)


def _followed(steps: DataFrame, group: list[str], node: str, start, max_rounds: int) -> DataFrame:
    """The nodes of ``steps`` reached from ``start`` by following ``_to``."""
    reached = steps.where(F.col(node) == F.lit(start)).select(*group, node)
    jump = steps.where(F.col("_to") != F.col(node)).join(
        steps.select(*group, F.col(node).alias("_to")), [*group, "_to"], "left_semi").select(*group, node, "_to")
    size = reached.count()
    for _ in range(max_rounds):
        ahead = reached.join(jump, [*group, node]).select(*group, F.col("_to").alias(node))
        grown = stored(reached.union(ahead).distinct(), "reached")
        if (now := grown.count()) == size:
            return grown
        reached, size = grown, now
        further = jump.select(*group, F.col(node).alias("_to"), F.col("_to").alias("_next"))
        jump = stored(jump.join(further, [*group, "_to"]).select(*group, node, F.col("_next").alias("_to")), "jumps")
    raise RuntimeError("cursor walk did not settle")
