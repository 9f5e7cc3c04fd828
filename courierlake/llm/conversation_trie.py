"""Prefix trie of conversations: what could be computed once where conversations begin alike.

Turns become numbers, and conversations rows of numbers.  Spark deals the
distinct rows out in ranges of their order.  In a block of consecutive rows the
nodes of every depth are runs of equal beginnings, so one pass over a matrix of
turns gives all nodes with their sums.  Nodes at the edges of blocks reach into
other blocks; only these are put together by a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.llm.common import saved

# Cells of a matrix of turns, padded to the longest conversation; bounds the memory of a task.
BLOCK_CELLS = 1 << 19

# Range of keys whose equal conversations become one row.
LISTED_KEYS = 512

# Turns that the ranges of conversations are cut by.
RANGE_TURNS = 64

_PAD = np.iinfo(np.int64).min
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``node`` and ``parent`` name open nodes only.
_NODES = pa.schema(
    [
        ("depth", pa.int64()),
        ("open", pa.bool_()),
        ("node", pa.int64()),
        ("parent_open", pa.bool_()),
        ("parent", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        *((name, pa.int64()) for name in _SUMS),
        ("ends_sha256", pa.string()),
        # Set on one further row per range, which tells where it begins and ends.
        ("first", pa.list_(pa.int64())),
        ("first_sizes", pa.list_(pa.int64())),
        ("last", pa.list_(pa.int64())),
    ]
)
_DDL = ", ".join(f"{f.name} " + {"int64": "bigint", "bool": "boolean", "string": "string"}.get(str(f.type), "array<bigint>") for f in _NODES)
_NO_ENDS = hashlib.sha256().hexdigest()


def turn_ids(turns: Column) -> Column:
    """Numbers of turns (structs ``role`` and ``text``); null counts as empty.  The smallest number stays free for padding."""
    empty = F.lit("")
    return F.transform(turns, lambda t: F.greatest(F.xxhash64(F.coalesce(t.role, empty), F.coalesce(t.text, empty)), F.lit(int(_PAD) + 1)))


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Distinct sequences of turns, with the conversations of a range of keys that are one listed in each row."""
    own = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.col(turns).alias("turns"))
    sizes = F.transform("turns", lambda t: F.octet_length(F.coalesce(t.text, F.lit(""))).cast("long"))
    none = F.expr("array()").cast("array<bigint>")
    rows = own.select("conv_id", F.coalesce(turn_ids(F.col("turns")), none).alias("path"), F.coalesce(sizes, none).alias("sizes"))
    # A very common conversation becomes few rows before all that are equal meet.
    return rows.groupBy("path", "sizes", F.expr(f"conv_id DIV {LISTED_KEYS}").alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("convs")
    )


def _distinct(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per sequence its turns, their sizes, the number of conversations, the smallest one and the hash of all."""
    for _, same in groupby(rows, key=lambda row: row[0]):
        path, sizes, n, least, convs = next(same)
        ends = hashlib.sha256(convs.encode())
        for _, _, more, _, convs in same:
            ends.update(f",{convs}".encode())
            n += more
        yield path, sizes, n, least, ends.hexdigest()


def _blocks(paths: Iterator[tuple]) -> Iterator[list[tuple]]:
    block, depths = [], 1
    for path in paths:
        depths = max(depths, len(path[0]) + 1)
        if block and (len(block) + 1) * depths > BLOCK_CELLS:
            yield block
            block, depths = [], len(path[0]) + 1
        block.append(path)
    if block:
        yield block


def node_names(path) -> np.ndarray:
    """A number for each beginning of a sequence of turns, from the empty one (0) on."""
    names, mask = [0], (1 << 64) - 1
    for turn in path:
        mixed = ((names[-1] ^ (int(turn) & mask)) * int(_FACTOR)) & mask
        names.append(mixed ^ (mixed >> 29))
    return np.array(names, dtype=np.uint64).view(np.int64)


def shared(a, b) -> int:
    """Number of turns with which both sequences begin."""
    n = min(len(a), len(b))
    unlike = np.flatnonzero(np.asarray(a[:n], dtype=np.int64) != np.asarray(b[:n], dtype=np.int64))
    return int(unlike[0]) if len(unlike) else n


def trie_nodes(paths: list[tuple], before: list[int] | None = None) -> pa.RecordBatch:
    """Nodes of all depths over distinct sequences, given as :func:`_distinct` does, in any order.

    ``before`` is the sequence that precedes them in the order of all
    sequences, if known.  Nodes on the first or last sequence are ``open``:
    sequences outside may begin like these.  Sums of an open node, added up
    over all blocks that have it, are those of the whole.
    """
    lengths = np.array([len(p[0]) for p in paths])
    rows, depths = len(paths), int(lengths.max()) + 1
    turns, sizes = np.full((rows, depths), _PAD), np.zeros((rows, depths), dtype=np.int64)
    for row, path in enumerate(paths):
        turns[row, 1 : lengths[row] + 1], sizes[row, 1 : lengths[row] + 1] = path[0], path[1]
    order = np.lexsort(turns.T[::-1])
    turns, sizes, lengths = turns[order], sizes[order], lengths[order]
    convs, least = (np.array([paths[i][field] for i in order])[:, None] for field in (2, 3))
    first, last = turns[0, 1 : lengths[0] + 1], turns[-1, 1 : lengths[-1] + 1]

    # From its first unlike turn on, a sequence is in other nodes than the one before it.
    depth = np.arange(depths)
    starts = np.empty((rows, depths), dtype=bool)
    starts[0] = depth > (0 if before is None else shared(before, first))
    starts[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    alike = depths - starts.sum(axis=1, keepdims=True) - 1
    held = depth <= lengths[:, None]

    # What each sequence adds to its node at each depth.  A node is counted with the first sequence that has it.
    rest = np.zeros((rows, depths + 1), dtype=np.int64)
    rest[:, :-1] = np.cumsum(sizes[:, ::-1], axis=1)[:, ::-1]
    fresh = np.take_along_axis(rest, np.maximum(depth, alike + 1), axis=1)
    previous = np.append(-1 if before is None else len(before), lengths[:-1])[:, None]
    added = {
        "n_convs": np.broadcast_to(convs, held.shape),
        "n_children": (depth >= alike) & (depth < lengths[:, None]),
        "n_leaves": 1 - ((alike == previous) & (depth <= previous)),
        "saved_tokens": convs * rest[:, :-1] - fresh,
    }

    # Read depth by depth, a node is a run of rows.  Padding makes runs of its own, which are left out.
    cut = starts | ~held
    cut[0] = True
    at = np.flatnonzero(cut.T)
    run = np.cumsum(cut.T.ravel()) - 1
    column, row = np.divmod(at, rows)
    on_first, on_last = row == 0, np.append(at[1:], cut.size) == (column + 1) * rows
    names = np.zeros((2, depths), dtype=np.int64)
    names[0, : len(first) + 1], names[1, : len(last) + 1] = node_names(first), node_names(last)
    smallest = np.minimum.reduceat(np.broadcast_to(least, held.shape).T.ravel(), at)
    found = {
        "depth": column,
        "open": on_first | on_last,
        "node": np.where(on_first, names[0, column], np.where(on_last, names[1, column], 0)),
        "conv_id": smallest,
        **{name: np.add.reduceat(values.T.ravel(), at, dtype=np.int64) for name, values in added.items()},
    }
    above, real, top = run[np.maximum(at - rows, 0)], held[row, column], column == 0
    for name, of in (("parent_open", "open"), ("parent", "node"), ("parent_conv_id", "conv_id")):
        found[name] = pa.array(found[of][above], mask=top).filter(pa.array(real))
    ends = [paths[order[r]][4] if lengths[r] == d else None for r, d in zip(row[real], column[real])]
    columns = {name: values if isinstance(values, pa.Array) else pa.array(values[real]) for name, values in found.items()}
    columns["ends_sha256"] = pa.array(ends, pa.string())
    return _batch(columns, int(real.sum()))


def _batch(columns: dict, rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _NODES], schema=_NODES)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of sequences, which come in order, and a row with its first and last sequence."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    first, last = None, None
    for block in _blocks(_distinct(rows)):
        yield trie_nodes(block, last)
        first, last = first or block[0], block[-1][0]
    if first:
        yield _batch({"first": pa.array([first[0]], pa.list_(pa.int64())), "first_sizes": pa.array([first[1]], pa.list_(pa.int64())), "last": pa.array([last], pa.list_(pa.int64()))}, 1)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to take off the open nodes that a range shares with the one before it (``last``), as it didn't know that one."""
    for batch in batches:
        for first, sizes, last in zip(*(c.to_pylist() for c in batch.columns)):
            alike = shared(last, first)
            again = np.append(np.cumsum(sizes[:alike][::-1])[::-1], 0).astype(np.int64)
            depth = np.arange(alike + 1)
            columns = {
                "depth": depth,
                "node": node_names(first[:alike]),
                "n_convs": 0 * depth,
                "n_children": -(depth < alike).astype(np.int64),
                "n_leaves": np.full(alike + 1, -int(alike == len(last))),
                # The root has no text, so all below it is what it has twice.
                "saved_tokens": np.append(again[:1], again[:-1]),
            }
            yield _batch({name: pa.array(values) for name, values in columns.items()}, alike + 1)


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (``depth`` 0) included.

    ``turns`` is an array of structs ``role`` and ``text``; null ones count as
    empty, and so does a null array.  Rows with a null key (an integer) are left
    out, and repeats of a key count each.  A node's members are the
    conversations that begin with it.  Columns:

    * ``conv_id``, the smallest member, and ``depth``, which together name the node;
    * ``parent_conv_id``: the smallest member of the node one turn shorter, null for the root;
    * ``n_convs`` members, ``n_children``, and ``n_leaves`` childless nodes from here on;
    * ``saved_tokens``: bytes of text that needn't be computed again if each node from here on is computed once;
    * ``ends_sha256`` of the comma-joined members that end here.

    Turns are told apart by 64-bit hashes within the same parent.
    """
    paths = _paths(conversations, key, turns)
    ranged = paths.repartitionByRange(F.slice("path", 1, RANGE_TURNS)).sortWithinPartitions("path", "part")
    nodes = saved(ranged.select("path", "sizes", "n", "least", "convs").mapInArrow(_range_nodes, _DDL), "trie_nodes")

    # One row per range.
    borders = nodes.where("first IS NOT NULL").select("first", "first_sizes", F.lag("last").over(Window.orderBy("first")).alias("last"))
    twice = borders.where("last IS NOT NULL").mapInArrow(_counted_twice, _DDL)
    opened = nodes.where("open").unionByName(twice).groupBy("depth", "node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS], F.max("ends_sha256").alias("ends_sha256")
    )
    opened = saved(opened, "open_nodes")
    parents = opened.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    columns = ["depth", "parent", "conv_id", *_SUMS, "ends_sha256"]
    below = nodes.where("NOT open AND parent_open").select(columns).unionByName(opened.select(columns)).join(parents, ["depth", "parent"], "left")
    inner = nodes.where("NOT open AND NOT parent_open")
    return below.withColumnRenamed("of_parent", "parent_conv_id").unionByName(inner, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")
    )
