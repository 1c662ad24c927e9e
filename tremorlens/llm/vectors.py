"""Close vectors: near-duplicates by tiled comparison, and nearest neighbours by graph search.

Vectors that are null, zero or hold a null or non-finite component take no part in
either.  Equal vectors are handled once and given back to all rows that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.arrays import Forest, key_runs
from tremorlens.llm.components import components
from tremorlens.llm.frames import stored, with_computed
from tremorlens.llm.graph import NeighbourGraph

TILE_ROWS = 1_024
LEADING = 16
GRID_DIMENSIONS = 2
SHARD_ROWS = 4_096
QUERY_BLOCK = 1_024
# Rows compared at once, and pairs whose original vectors are multiplied at once.
ROWS_AT_ONCE = 128
PAIRS_AT_ONCE = 4_096


def usable(vector: str) -> Column:
    """True for vectors that have a direction."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as a matrix in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def directions(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, vector: str) -> np.ndarray:
    """Axes of the vectors' directions, the one with the most variance first.

    Partitions sum products of components; the driver sees sums of fixed size.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = directions(matrix(batch.column(0)))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            at = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["i", "v"])

    rows = vectors.select(vector).mapInArrow(products, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    size = int(len(rows) ** 0.5)
    return np.linalg.eigh(np.array([r["v"] for r in rows]).reshape(size, size))[1][:, ::-1] if rows else np.zeros((0, 0))


def close_pairs(x: np.ndarray, y: np.ndarray, turned_x: np.ndarray, turned_y: np.ndarray, least: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of x and j of y whose cosine is at least ``least``; only i < j if both are the ``same`` rows.

    ``turned`` are unit vectors along the principal axes.  Products grow by blocks of
    dimensions; a pair is given up once what is left of both vectors cannot lift
    its cosine to the threshold.  What remains is decided on the original vectors.
    However many pairs are close, only few vectors are copied at a time.
    """
    size = turned_x.shape[1]
    ends = [*range(min(LEADING, size), size, LEADING), size]
    rest_x, rest_y = ({at: np.sqrt(np.maximum((t[:, at:] ** 2).sum(1), 0)) for at in ends} for t in (turned_x, turned_y))
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    found = []
    for top in range(0, len(x), ROWS_AT_ONCE):
        rows, at = slice(top, top + ROWS_AT_ONCE), ends[0]
        dots = turned_x[rows, :at] @ turned_y[:, :at].T
        near = dots + np.outer(rest_x[at][rows], rest_y[at]) >= least - 1e-9
        i, j = np.nonzero(np.triu(near, top + 1) if same else near)
        i, dots = i + top, dots[i, j]
        for end in ends[1:]:
            dots = dots + (turned_x[i, at:end] * turned_y[j, at:end]).sum(1)
            at = end
            open_ = dots + rest_x[at][i] * rest_y[at][j] >= least - 1e-9
            i, j, dots = i[open_], j[open_], dots[open_]
        for start in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[start : start + PAIRS_AT_ONCE], j[start : start + PAIRS_AT_ONCE]
            exact = (x[a] * y[b]).sum(1) / (norm_x[a] * norm_y[b])
            found.append((a[exact >= least], b[exact >= least]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """``key, n_links, component_id, kept``: vectors of one label with a cosine of ``least`` or more are linked.

    Rows are laid on a grid along the first principal axes.  Linked directions
    differ by at most the cell width, so only neighbouring cells are compared, in tiles
    of about TILE_ROWS vectors.  Repeated rows count once; vectors of different lengths are never linked.
    """
    rows = vectors.select(key, F.col(vector).alias("v"), F.col(label).alias("l")).distinct()
    ok = usable("v") & F.col("l").isNotNull()
    distinct = stored(rows.where(ok).groupBy("l", "v").agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sizes = [r[0] for r in distinct.select(F.size("v")).distinct().collect()]
    width = (2 - 2 * least) ** 0.5 * (1 + 1e-9)
    found = None
    for size in sizes:
        part = distinct.where(F.size("v") == size)
        axes = principal_axes(part, "v")
        dims = min(GRID_DIMENSIONS, size)

        def cells(batch: pa.RecordBatch, axes: np.ndarray = axes, dims: int = dims) -> list:
            place = np.floor(directions(matrix(batch.column("v"))) @ axes[:, :dims] / width).astype(np.int64)
            return [pa.array(list(place), pa.list_(pa.int64()))]

        placed = with_computed(part, "cell array<bigint>", cells)
        counts = placed.groupBy("l", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
        placed = placed.join(counts, ["l", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
        # Each tile is compared with itself, with later tiles of its cell, and with all tiles of later cells.
        other = counts.select(F.col("l").alias("ol"), F.col("cell").alias("other"), F.col("tiles").alias("others"))
        later = [d for d in product((-1, 0, 1), repeat=dims) if d > (0,) * dims]
        steps = F.array(*(F.array(*(F.lit(x).cast("bigint") for x in d)) for d in [(0,) * dims, *later]))
        near = counts.select("l", "cell", "tiles", F.explode(steps).alias("step")).withColumn("to", F.zip_with("cell", "step", lambda a, b: a + b))
        near = near.join(other, (F.col("l") == F.col("ol")) & (F.col("to") == F.col("other")))
        tasks = near.select("l", "cell", "to", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("tile"), "others")
        tasks = tasks.select("l", "cell", "to", "tile", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1)).alias("to_tile"))
        tasks = tasks.where((F.col("cell") != F.col("to")) | (F.col("tile") <= F.col("to_tile"))).withColumn("task", F.xxhash64("l", "cell", "to", "tile", "to_tile"))
        first = placed.join(tasks.select("l", "cell", "tile", "task"), ["l", "cell", "tile"]).select("task", F.lit(0).alias("side"), "id", "copies", "v")
        # A tile compared with itself needs no second side.
        both = tasks.where((F.col("cell") != F.col("to")) | (F.col("tile") != F.col("to_tile"))).select("l", F.col("to").alias("cell"), F.col("to_tile").alias("tile"), "task")
        second = placed.join(both, ["l", "cell", "tile"]).select("task", F.lit(1).alias("side"), "id", "copies", "v")

        def compare(batches: Iterator[pa.RecordBatch], axes: np.ndarray = axes) -> Iterator[pa.RecordBatch]:
            for table, starts in key_runs(batches, ["task"], rows=2_048):
                side, ids, copies = (table[c].to_numpy() for c in ("side", "id", "copies"))
                x = matrix(table["v"])
                turned = directions(x) @ axes
                out: list[tuple[int, int, int]] = []
                for low, high in zip(starts[:-1], starts[1:]):
                    cut = low + int(np.searchsorted(side[low:high], 1))
                    other = slice(cut, high) if cut < high else slice(low, high)
                    i, j = close_pairs(x[low:cut], x[other], turned[low:cut], turned[other], least, same=cut == high)
                    j = j + other.start - low
                    links = np.bincount(i, copies[low:high][j], high - low) + np.bincount(j, copies[low:high][i], high - low)
                    forest = Forest(high - low)
                    for a, b in zip(i.tolist(), j.tolist()):
                        forest.join(a, b)
                    for a in np.flatnonzero(links):
                        out.append((ids[low + a], ids[low + forest.root(int(a))], int(links[a])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b", "n"])

        linked = first.unionByName(second).repartition("task").sortWithinPartitions("task", "side").mapInArrow(compare, "a bigint, b bigint, n bigint")
        found = linked if found is None else found.unionByName(linked)

    none = vectors.sparkSession.createDataFrame([], "a bigint, b bigint, n bigint")
    found = stored(found if found is not None else none, "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    reps = distinct.join(counts, "id", "left").join(groups, "id", "left").select("l", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(reps, ["l", "v"], "left").select(key, F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", F.col(key)).alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each query: ``query_id, rank, key, score``.

    Vectors are dealt to shards by hash.  Each shard holds a graph, which every
    query searches from its entry points, and the shards' best are merged.  Of equal
    vectors only the k + 1 with the smallest keys can be among the nearest, so only
    these stand behind a graph's node.  A query never finds its own key; equal scores
    go by key.  Queries and vectors of different lengths do not meet.
    """
    rows = vectors.select(key, F.col(vector).alias("v")).where(usable("v")).distinct()
    place = F.row_number().over(Window.partitionBy("v").orderBy(key))
    nodes = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list(key)).alias("ids"))
    nodes = stored(nodes, "vectors")
    sizes = nodes.groupBy(F.size("v").alias("size")).agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    dealt = nodes.withColumn("size", F.size("v")).join(sizes, "size").withColumn("shard", F.pmod(F.xxhash64("v"), F.col("shards")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches, ["size", "shard"], rows=1):
            for low, high in zip(starts[:-1], starts[1:]):
                part = table.slice(low, high - low)
                x = matrix(part["v"])
                graph = NeighbourGraph.build(directions(x).astype(np.float32))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([x.shape[1]], pa.int32()), "shard": part["shard"][:1].combine_chunks(), "entries": pa.array([graph.entries], pa.list_(pa.int64())),
                    "edges": [graph.edges.tobytes()], "x": [x.tobytes()], "ids": pa.array([part["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                })

    graphs = dealt.select("size", "shard", "v", "ids").repartition("size", "shard").sortWithinPartitions("size", "shard").mapInArrow(build, "size int, shard bigint, entries array<bigint>, edges binary, x binary, ids array<array<bigint>>")
    graphs = stored(graphs, "neighbour-graphs")

    asked = queries.select(F.col(key).alias("query_id"), F.col(vector).alias("q")).where(usable("q")).distinct().withColumn("size", F.size("q"))
    asked = asked.join(sizes, "size").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)))
    # Queries meet each shard in blocks.
    blocks = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.greatest(F.lit(1), F.lit(queries.count() // QUERY_BLOCK))))
    blocks = blocks.groupBy("size", "shard", "block").agg(F.collect_list(F.struct("query_id", "q")).alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                x = np.frombuffer(row["x"].as_buffer()).reshape(-1, row["size"].as_py())
                graph = NeighbourGraph(directions(x).astype(np.float32), np.frombuffer(row["edges"].as_buffer(), np.int32).reshape(len(x), -1), row["entries"].values.to_numpy())
                asked = row["asked"].values
                q, names, ids = matrix(asked.field("q")), asked.field("query_id").to_pylist(), row["ids"].as_py()
                out = []
                for name, one, near in zip(names, q, graph.search(directions(q).astype(np.float32))):
                    near = near[near >= 0]
                    scores = (x[near] @ one) / (np.linalg.norm(x[near], axis=1) * np.linalg.norm(one))
                    best = sorted((-s, other) for s, node in zip(scores.tolist(), near) for other in ids[node] if other != name)[:k]
                    out += [(name, other, -s) for s, other in best]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", key, "score"])

    found = graphs.join(blocks, ["size", "shard"]).mapInArrow(search, f"query_id bigint, `{key}` bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
