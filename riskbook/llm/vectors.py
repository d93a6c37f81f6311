"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.components import connected_components, local_roots
from riskbook.llm.storage import SharedTables

#: Vectors that a block holds on average, and vectors that are multiplied at a time.
BLOCK, LEAF = 8192, 1024
#: Leading principal dimensions that order the grid, and vectors that they are computed from, on average.
GRID_DIMENSIONS, SAMPLE_ROWS = 8, 5_000
#: What single precision may miss of a cosine.
SLACK = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length 1 without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """A rotation whose first columns are the directions in which the vectors differ most."""
    return np.linalg.eigh(np.cov(vectors.T) if len(vectors) > 1 else np.eye(vectors.shape[1]))[1][:, ::-1]


def apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least squared distance between the bounding boxes of two intervals."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap)


class IntervalJoin:
    """Joins two intervals of the grid order, or one with itself.

    ``links`` counts, for each vector, the linked ones with their multiplicity;
    ``edges`` connect the same vectors as all links do, in fewer rows.
    """

    def __init__(self, left, right, axes: np.ndarray, min_cosine: float):
        self.same = left is right
        self.sides = [(unit(v), w) for v, w in ((left,) if self.same else (left, right))] * (2 if self.same else 1)
        self.turned = [(v @ axes).astype(np.float32) for v, _ in self.sides]
        self.least, self.reach = min_cosine, 2 - 2 * min_cosine + SLACK
        self.links = [np.zeros(len(v), np.int64) for v, _ in self.sides]
        if self.same:
            self.links[1] = self.links[0]
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []
        self.join(0, len(self.turned[0]), 0, len(self.turned[1]))

    def join(self, a: int, a_end: int, b: int, b_end: int) -> None:
        """Compare two intervals: skip them if they lie apart, halve them while they are long."""
        if a == a_end or b == b_end or (self.same and b_end <= a):
            return
        if apart(self.turned[0][a:a_end], self.turned[1][b:b_end]) > self.reach:
            return
        if max(a_end - a, b_end - b) <= LEAF:
            self.compare(a, a_end, b, b_end)
        elif self.same and a == b and a_end == b_end:
            middle = (a + a_end) // 2
            for x, y in (((a, middle), (a, middle)), ((a, middle), (middle, a_end)), ((middle, a_end), (middle, a_end))):
                self.join(*x, *y)
        elif a_end - a >= b_end - b:
            middle = (a + a_end) // 2
            self.join(a, middle, b, b_end)
            self.join(middle, a_end, b, b_end)
        else:
            middle = (b + b_end) // 2
            self.join(a, a_end, b, middle)
            self.join(a, a_end, middle, b_end)

    def compare(self, a: int, a_end: int, b: int, b_end: int) -> None:
        """Find pairs in single precision, then decide them in double precision."""
        near = self.turned[0][a:a_end] @ self.turned[1][b:b_end].T >= self.least - SLACK
        if self.same and a == b:
            near &= ~np.eye(len(near), dtype=bool)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        (left, left_weight), (right, right_weight) = self.sides
        linked = left[a + rows] @ right[b + columns].T >= self.least
        linked &= near[np.ix_(rows, columns)]
        self.links[0][a + rows] += linked @ right_weight[b + columns]
        if not (self.same and a == b):
            self.links[1][b + columns] += linked.T @ left_weight[a + rows]
        x, y = np.nonzero(linked)
        roots = local_roots(len(rows) + len(columns), x, len(rows) + y)
        # A vector of a diagonal leaf has two nodes, as row and column; their links meet again in its key.
        node = np.flatnonzero(roots != np.arange(len(roots)))
        place = np.concatenate([a + rows, b + columns])
        side = np.repeat([0, 1], [len(rows), len(columns)])
        self.edges.append(np.stack([side[node], place[node], side[roots[node]], place[roots[node]]]))


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and not just zeros."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, a positive number, and group what links connect.

    Returns ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` for every row.  Vectors that are null, zero, or
    hold null or non-finite components link with nothing.  Only vectors of one length
    are compared with each other.  Equal vectors, repeated rows included, are compared once and counted.

    Vectors are rotated to their principal axes and sorted by grid cells as wide as the
    largest linked distance.  Blocks of that order are paired only if their cells can be
    near enough; inside a pair, intervals are halved and skipped if their bounding boxes
    lie apart.  The work still grows with the square of the input where no dimension
    separates the data.
    """
    tables = SharedTables(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable(vector_col), F.col(vector_col)).alias("v"))
    distinct = tables.write(
        rows.where("v is not null")
        .groupBy("v")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    found = [tables.write(_links(distinct.where(F.size("v") == size), size, min_cosine, tables)) for size in _sizes(distinct)]
    none = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    pairs = found[0] if found else none
    for more in found[1:]:
        pairs = pairs.union(more)
    roots = connected_components(pairs.where("a <> b").select("a", "b"), tables)
    counts = pairs.groupBy("a").agg(F.sum("n").alias("n"))
    marked = (
        distinct.join(counts, distinct.key == counts.a, "left")
        .join(roots, distinct.key == roots.node, "left")
        .select("v", "id", F.coalesce("root", "key").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    named = marked.join(marked.groupBy("root").agg(F.min("id").alias("component")), "root").select("v", "n", "component")
    component = F.coalesce("component", "id")
    return rows.join(named, "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _sizes(distinct: DataFrame) -> list[int]:
    return [r.size for r in distinct.select(F.size("v").alias("size")).distinct().collect()]


def _links(distinct: DataFrame, size: int, min_cosine: float, tables: SharedTables) -> DataFrame:
    """Link counts (``a`` = ``b``) and connecting links (``n`` = 0) among distinct vectors of one length."""
    count = distinct.count()
    drawn = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE_ROWS / count)
    sample = [r.v for r in drawn.select("v").limit(4 * SAMPLE_ROWS).collect()]
    axes = principal_axes(unit(np.array(sample, np.float64))) if sample else np.eye(size)
    dimensions, width = min(GRID_DIMENSIONS, size), float(np.sqrt(2 - 2 * min_cosine))
    leading = axes[:, :dimensions]

    def place(batches):
        for batch in batches:
            column = batch.column("v")
            coordinates = unit(column.flatten().to_numpy().reshape(-1, size)) @ leading if len(column) else np.zeros((0, dimensions))
            cells = np.floor(coordinates / width).astype(np.int64)
            order = np.zeros(len(cells), np.int64)
            for k in range(dimensions):
                order = order * 64 + np.clip(cells[:, k] + 32, 0, 63)
            # Within a cell the first coordinate decides, so that a crowded cell can be cut.
            order = order * 4096 + np.clip((coordinates[:, 0] / width - cells[:, 0]) * 4096, 0, 4095).astype(np.int64)
            columns = [batch.column("key"), column, batch.column("copies"), pa.array(order)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(coordinates[:, 0])], ["key", "v", "copies", "order", "first"]
            )

    kind = dict(distinct.dtypes)["v"]
    placed = tables.write(
        distinct.select("key", "v", "copies").mapInArrow(place, f"key long, v {kind}, copies long, order long, first double")
    )
    blocks = -(-count // BLOCK)
    cuts = placed.agg(F.percentile_approx("order", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)).first()[0]
    cuts = np.unique(np.array(cuts if blocks > 1 else [], np.int64))

    @F.pandas_udf("int")
    def block_of(order):
        import pandas as pd

        return pd.Series(np.searchsorted(cuts, order.to_numpy(), side="right"), dtype="int32")

    dealt = placed.withColumn("block", block_of("order"))
    extents = dealt.groupBy("block").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    cells = extents.select(
        "block", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width))).alias("cell")
    )
    others = cells.select(F.col("block").alias("other"), F.col("low").alias("low_"), F.col("high").alias("high_"), "cell")
    near = cells.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    pairs = near.join(others, "cell").where(
        (F.col("block") <= F.col("other")) & (F.greatest(F.col("low"), F.col("low_")) - F.least(F.col("high"), F.col("high_")) <= width)
    ).select("block", "other").distinct()
    ends = pairs.select("block", F.struct("block", "other").alias("pair"), F.lit(0).alias("side")).union(
        pairs.where("block <> other").select("other", F.struct("block", "other"), F.lit(1))
    )

    def join_pair(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("side", "ascending"), ("order", "ascending")])
        side, key = table.column("side").to_numpy(), table.column("key").to_numpy()
        values = pa.concat_arrays(table.column("v").chunks).flatten().to_numpy().reshape(-1, size)
        copies = table.column("copies").to_numpy()
        cut = int(np.searchsorted(side, 1))
        left = (values[:cut], copies[:cut])
        joined = IntervalJoin(left, left if cut == len(side) else (values[cut:], copies[cut:]), axes, min_cosine)
        starts = np.array([0, 0 if joined.same else cut])
        counts = np.zeros(len(key), np.int64)
        for start, links in list(zip(starts, joined.links))[: 1 if joined.same else 2]:
            counts[start : start + len(links)] = links
        some = np.flatnonzero(counts)
        edges = np.concatenate(joined.edges, axis=1) if joined.edges else np.zeros((4, 0), np.int64)
        a, b = key[starts[edges[0]] + edges[1]], key[starts[edges[2]] + edges[3]]
        return pa.table(
            {
                "a": np.concatenate([key[some], a]),
                "b": np.concatenate([key[some], b]),
                "n": np.concatenate([counts[some], np.zeros(len(a), np.int64)]),
            }
        )

    return (
        dealt.join(ends, "block")
        .select("pair", "side", "order", "key", "v", "copies")
        .groupBy("pair")
        .applyInArrow(join_pair, "a long, b long, n long")
    )
