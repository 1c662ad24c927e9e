"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

The rows of a group are the leaves of a tree in which every three neighbours share a
parent; the groups' roots are the leaves of a last tree.  Trees are worked through in
order of node labels (level, place): each node sends its digest forward to its parent,
and a second sweep in reverse order sends every child the rest of its proof.  Between
blocks of a tree the messages travel by a shuffle sorted by label, which spills
to disk as needed; within a block they wait in a heap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlens.llm.arrays import key_runs
from tremorlens.llm.frames import stored

FAN = 3
# Levels of a tree that one block spans, so that a task holds few thousand digests at once.
BLOCK_LEVELS = 8


def digest_of(texts: Iterable[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def rise(leaves: list[str], levels: int | None = None) -> list[list[str]]:
    """Digests of a tree from its leaves up: ``levels`` levels, or until one node remains.

    The queue hands out nodes by label, so all children of a node come one after
    the other and before it.
    """
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]
    tree: list[list[str]] = []
    run: list[str] = []
    while queue:
        level, place, digest = heappop(queue)
        if level == len(tree):
            tree.append([])
        tree[level].append(digest)
        run.append(digest)
        last = not queue or queue[0][0] != level
        if last and (len(tree[level]) == 1 if levels is None else level == levels):
            break
        if last or len(run) == FAN:
            heappush(queue, (level + 1, place // FAN, digest_of(run)))
            run = []
    return tree


def proofs(tree: list[list[str]], above: list[str]) -> list[list[str]]:
    """For every leaf what stands before and after its branch, level by level, and then ``above``.

    Nodes are visited by descending label; each sends its own proof to its children.
    """
    top = len(tree) - 1
    queue = [(-top, -place, above) for place in reversed(range(len(tree[top])))]
    found: list[list[str]] = []
    while queue:
        level, place, rest = heappop(queue)
        level, place = -level, -place
        if level == 0:
            found.append(rest)
            continue
        start = place * FAN
        run = tree[level - 1][start : start + FAN]
        for i in range(len(run)):
            heappush(queue, (1 - level, -(start + i), ["".join(run[:i]), "".join(run[i + 1 :]), *rest]))
    return found[::-1]


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        digest = digest_of((before, digest, after))
    return digest


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0 within the group) and ``size`` of the group, for groups of any size.

    Rows are sorted in ranges; a range's rows are counted on from those of earlier ranges.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered")
    runs = ranged.groupBy("range", group).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.withColumn("earlier", earlier).withColumn("size", F.sum("rows").over(whole))
    return ranged.join(runs, ["range", group]).withColumn("place", F.col("at") - F.col("start") + F.col("earlier")).drop("range", "at", "start", "rows", "earlier")


def _levels(size: int, levels: int) -> int | None:
    """Levels that a block climbs in a tree of ``size`` leaves; the last block climbs to the root."""
    return levels if size > FAN**levels else None


def climbed(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the feet of all blocks of ``levels`` levels, upwards; the last table holds each tree's root."""

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches, ["tree", "block"]):
            tree, block, size = (table[c].to_numpy() for c in ("tree", "block", "size"))
            digests = table["digest"].to_pylist()
            first = starts[:-1]
            tops = [rise(digests[low:high], _levels(size[low], levels))[-1][0] for low, high in zip(first, starts[1:])]
            fewer = -(-size[first] // FAN**levels)
            yield pa.RecordBatch.from_arrays([pa.array(tree[first], pa.string()), pa.array(block[first]), pa.array(fewer), pa.array(tops)], ["tree", "place", "size", "digest"])

    feet = [leaves]
    while feet[-1].where("size > 1").limit(1).count():
        blocks = feet[-1].select("tree", F.expr(f"place div {FAN**levels}").alias("block"), "place", "size", "digest")
        sent = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        feet.append(stored(sent.mapInArrow(roots, "tree string, place bigint, size bigint, digest string"), "tree-blocks"))
    return feet


def proven(feet: list[DataFrame], above: DataFrame | None, levels: int) -> DataFrame:
    """The leaves with ``proof`` and the digest ``top`` of their tree.

    ``above`` (tree, proof) holds what each root's own proof adds; without it that is nothing.
    """
    roots = feet[-1].withColumn("top", F.col("digest"))
    roots = roots.withColumn("proof", F.array().cast("array<string>")) if above is None else roots.join(above, "tree")
    for nodes in reversed(feet[:-1]):
        schema = StructType([*nodes.schema.fields, *roots.select("proof", "top").schema.fields])
        names = nodes.columns

        def down(batches: Iterator[pa.RecordBatch], names: list[str] = names) -> Iterator[pa.RecordBatch]:
            for table, starts in key_runs(batches, ["tree", "block"], rows=5_000):
                size = table["size"].to_numpy()
                for low, high in zip(starts[:-1], starts[1:]):
                    # The block's own root comes first.
                    root, leaves = table.slice(low, 1), table.slice(low + 1, high - low - 1)
                    rest = proofs(rise(leaves["digest"].to_pylist(), _levels(size[low + 1], levels)), root["proof"][0].as_py())
                    columns = [leaves[c].combine_chunks() for c in names]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(rest, pa.list_(pa.string())), pa.array([root["top"][0].as_py()] * len(leaves))], [*names, "proof", "top"])

        heads = roots.select("tree", F.col("place").alias("block"), F.lit(-1).cast("bigint").alias("place"), "proof", "top")
        both = nodes.withColumn("block", F.expr(f"place div {FAN**levels}")).unionByName(heads, allowMissingColumns=True)
        roots = both.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(down, schema)
    return roots


def merkle_manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", digest: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot`` (the group's digest), ``root`` and ``proof``.

    Leaves are the digests in column ``digest``, by ascending ``key`` (null first,
    equal keys by digest).  Groups are ordered by their UTF-8 bytes, null first.  The
    proof lists, for every level, the digests before and after the leaf's branch.  All
    columns are kept, but for any that have one of the three new names.  Blocks of ``levels``
    levels are worked through at a time.
    """
    kept = F.struct(*(c for c in rows.columns if c not in ("subroot", "root", "proof"))).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = climbed(numbered(rows.select(tree, F.col(key).alias("key"), F.col(digest).alias("digest"), kept), "tree", ["key", "digest"]), levels)
    groups = leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = climbed(numbered(groups, "tree", ["name"]), levels)
    root = upper[-1].select("digest").first()
    above = stored(proven(upper, None, levels).select(F.col("name").alias("tree"), "proof"), "group-proofs")
    found = proven(leaves, above, levels)
    return found.select("row.*", F.col("top").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), "proof")
