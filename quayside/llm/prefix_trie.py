"""The prefix trie of conversations: who shares which opening turns.

Every distinct opening of ``d`` turns is a node at depth ``d``, below the textless root.
Conversations are sorted by their turns, so the members of a node stand side by side, and
the number of turns that two neighbours share is the depth at which their branches meet.
A union-find joins the neighbours in descending order of that depth; each join at a new
depth makes a branching node.

Every partition of the sorted table builds its own forest.  Nodes that hold its first or last
conversation may reach into the neighbouring partition.  They are what remains of the forest
after contraction: a few nodes for each partition, joined by the same union-find across the
borders.

Null roles and texts count as empty.  Turns come in order of ``turn``, null first; equal ones by
role, then by the first characters of their text, then by its digest.  Equal conversations are members of the same
nodes, and a conversation without turns is a member of the root.  An empty table has no nodes.

A conversation is held by one task as 24 bytes for each of its turns, its texts are not.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import
from .tables import sent_if_small, stored

#: Ids of equal conversations travel in runs of at most this many.
RUN = 4096

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
_NAMES = [part.split()[0] for part in NODE.split(", ")]
_NO_ENDS = sha256(b"").hexdigest()


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, digests, sizes``: a digest and the UTF-8 length of every turn, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The length of the role keeps it apart from the text behind it.
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 40).alias("head"), digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    lists = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return lists.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.size").alias("sizes"))


class Forest:
    """Nodes over a row of neighbouring items, joined by a union-find.

    An item is a node with what is known of its subtree; ``shared[i]`` is the depth at which
    items i and i + 1 meet.  With ``open_ends``, a node over the first or last item stays open:
    it gives nothing to its parent, as its neighbours beyond the row may belong to it.
    """

    def __init__(self, items: list[list], shared: list[int], lines: list[np.ndarray], open_ends: bool):
        # depth, members, least id, children, leaves below, bytes saved below, digest of ends, line
        self.nodes, self.lines, self.last = items, lines, len(items) - 1
        self.parent: list[int | None] = [None] * len(items)
        self.same = list(range(len(items)))
        self.open: set[int] = set()
        up, top = list(range(len(items))), list(range(len(items)))
        at_end = [open_ends and k in (0, len(items) - 1) for k in range(len(items))]

        def find(k: int) -> int:
            while up[k] != k:
                up[k] = up[up[k]]
                k = up[k]
            return k

        for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
            a, b, depth = find(k), find(k + 1), shared[k]
            node, other = top[a], top[b]
            if items[node][0] == depth == items[other][0]:
                self._fold(other, node)
            elif items[node][0] == depth:
                self._attach(other, node, at_end[b])
            else:
                if items[other][0] != depth:
                    other = self._new(depth, items[node][7])
                    self._attach(top[b], other, at_end[b])
                self._attach(node, other, at_end[a])
                node = other
            up[b], top[a], at_end[a] = a, node, at_end[a] or at_end[b]
        self.root = top[find(0)]
        if open_ends:
            self.open.add(self.root)
        elif items[self.root][0] > 0:
            below, self.root = self.root, self._new(0, items[self.root][7])
            self._attach(below, self.root, False)

    def _new(self, depth: int, line: int) -> int:
        self.nodes.append([depth, 0, None, 0, 0, 0, None, line])
        self.parent.append(None)
        self.same.append(len(self.same))
        return len(self.nodes) - 1

    def _fold(self, gone: int, into: int) -> None:
        """Two nodes that meet at their own depth are one."""
        x, y = self.nodes[into], self.nodes[gone]
        self.same[gone] = into
        x[2] = min((low for low in (x[2], y[2]) if low is not None), default=None)
        for k in (1, 3, 4, 5):
            x[k] += y[k]
        x[6] = x[6] or y[6]

    def _attach(self, child: int, parent: int, stays_open: bool) -> None:
        self.parent[child] = parent
        if stays_open:
            self.open.add(child)
            return
        x, y = self.nodes[parent], self.nodes[child]
        sizes = self.lines[y[7]]
        x[1], x[2] = x[1] + y[1], y[2] if x[2] is None else min(x[2], y[2])
        x[3], x[4] = x[3] + 1, x[4] + (y[4] or 1)
        x[5] += y[5] + (y[1] - 1) * int(sizes[y[0]] - sizes[x[0]])

    def kept(self, node: int) -> int:
        """The node that stands for a node, after folding."""
        while self.same[node] != node:
            node = self.same[node]
        return node

    def border(self) -> tuple[list[int], list[int]]:
        """The open nodes: from the first item up to the root, and from below it down to the last."""
        paths = []
        for node in (0, self.last):
            path = [node]
            while (node := self.parent[node]) is not None:
                path.append(node)
            paths.append(path)
        return paths[0], [k for k in reversed(paths[1]) if k not in paths[0]]


def _rows(forest: Forest, names: dict[int, int], stands: dict[int, list[int]]) -> pa.RecordBatch:
    """A row for each depth on the way from a closed node up to its parent.

    ``names`` are the names of open nodes, ``stands`` the names that each node goes by.
    """
    closed = [k for k in range(len(forest.nodes)) if forest.same[k] == k and k not in forest.open]
    above = [None if forest.parent[k] is None else forest.kept(forest.parent[k]) for k in closed]
    nodes = [forest.nodes[k] for k in closed]
    depth, members, low, children, leaves, saved = (
        np.array([x[k] for x in nodes], np.int64) for k in range(6))
    upper = np.array([-1 if k is None else forest.nodes[k][0] for k in above], np.int64)
    each = np.repeat(np.arange(len(closed)), depth - upper)
    last = np.cumsum(depth - upper)[each] - 1
    at = depth[each] - (last - np.arange(len(each)))
    whole, first = at == depth[each], at == upper[each] + 1
    lines_at = np.cumsum([0, *map(len, forest.lines)])
    sizes = np.concatenate([*forest.lines, np.zeros(0, np.int64)])
    line = lines_at[np.array([x[7] for x in nodes], np.int64)]
    below = sizes[line + depth][each] - sizes[line[each] + np.maximum(at - 1, 0)]

    over = [None if k is None or k in names else forest.nodes[k][2] for k in above]
    parents = [over[k] if top else int(low[k]) for k, top in zip(each.tolist(), first.tolist())]
    under = [names.get(above[k]) if top else None for k, top in zip(each.tolist(), first.tolist())]
    ends = [nodes[k][6] or _NO_ENDS if end else _NO_ENDS for k, end in zip(each.tolist(), whole.tolist())]
    known = [stands.get(closed[k]) if end else None for k, end in zip(each.tolist(), whole.tolist())]
    return pa.RecordBatch.from_arrays([
        pa.array(low[each]), pa.array(at), pa.array(parents, pa.int64()), pa.array(members[each]),
        pa.array(np.where(whole, children[each], 1)), pa.array(np.maximum(leaves, 1)[each]),
        pa.array(saved[each] + (members[each] - 1) * below), pa.array(ends, pa.string()),
        pa.array(under, pa.int64()), pa.array(known, pa.list_(pa.int64())),
        pa.nulls(len(each), pa.int64()), pa.nulls(len(each), pa.string())], schema=_ARROW)


_PARTS = NODE + ", under bigint, stands array<bigint>, piece bigint, border string"
_ARROW = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string()}.get(kind, pa.list_(pa.int64())))
                    for name, kind in (part.split() for part in _PARTS.split(", "))])


def _meeting(a: list, b: list) -> int:
    """How many leading turns two conversations share."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closed nodes of one partition, then one row with its open nodes."""
    items, shared, lines, first, before, ends = [], [], [], None, None, None
    for batch in batches:
        for digests, sizes, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
            text = ",".join(map(str, ids)).encode()
            if digests == before:
                ends.update(b"," + text)
                items[-1][1] += len(ids)
            else:
                if items:
                    items[-1][6] = ends.hexdigest()
                    shared.append(_meeting(before, digests))
                first = digests if first is None else first
                before, ends = digests, sha256(text)
                items.append([len(digests), len(ids), ids[0], 0, 0, 0, None, len(lines)])
                lines.append(np.cumsum([0, *sizes]))
    if not items:
        return
    items[-1][6] = ends.hexdigest()
    count, forest = len(items), Forest(items, shared, lines, open_ends=True)
    piece, (rising, falling) = TaskContext.get().partitionId(), forest.border()
    names = {k: (piece << 32) + place for place, k in enumerate(rising + falling)}
    yield _rows(forest, names, {})
    border = {"rising": [forest.nodes[k][:7] for k in rising], "falling": [forest.nodes[k][:7] for k in falling],
              "first": [x.hex() for x in first], "last": [x.hex() for x in before],
              "sizes": [lines[0].tolist(), lines[count - 1].tolist()]}
    yield pa.RecordBatch.from_pylist([{"piece": piece, "border": json.dumps(border)}], _ARROW)


def _joined_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that reach over the borders of partitions, from the open nodes in order."""
    items, shared, lines, stands, before = [], [], [], [], None
    for batch in batches:
        for piece, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            border = json.loads(text)
            if items:
                shared.append(_meeting(before, border["first"]))
            before, start = border["last"], len(items)
            for side, name in enumerate(("rising", "falling")):
                items += [[*node, len(lines)] for node in border[name]]
                lines.append(np.array(border["sizes"][side]))
            shared += [min(a[0], b[0]) for a, b in zip(items[start:], items[start + 1:])]
            stands += [(piece << 32) + place for place in range(len(items) - start)]
    if items:
        forest, names = Forest(items, shared, lines, open_ends=False), {}
        for k, name in enumerate(stands):
            names.setdefault(forest.kept(k), []).append(name)
        yield _rows(forest, {}, names)


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``conv_id, digests, sizes``, one row a conversation.

    ``conv_id`` is the least member, ``n_leaves`` counts the childless nodes of the subtree and
    ``saved_tokens`` the bytes that its members needn't repeat; ``ends_sha256`` digests the ids of
    the conversations that end at the node.
    """
    workers_can_import(lists.sparkSession)
    runs = stored(lists.groupBy("digests", "sizes", F.floor(F.col("conv_id") / RUN).alias("run")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")), "equal-conversations")
    ordered = runs.repartitionByRange("digests").sortWithinPartitions("digests", "run").select("digests", "sizes", "ids")
    local = stored(ordered.mapInArrow(_local_forest, _PARTS), "prefix-forests")
    borders = local.where("border IS NOT NULL").select("piece", "border").repartition(1).sortWithinPartitions("piece")
    top = stored(borders.mapInArrow(_joined_borders, _PARTS), "prefix-borders")
    names = top.select(F.explode("stands").alias("under"), F.col("conv_id").alias("over"))
    inner = local.where("border IS NULL").join(sent_if_small(names), "under", "left")
    return inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "over")).select(*_NAMES).union(top.select(*_NAMES))
