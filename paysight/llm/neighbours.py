"""Nearest vectors by a forest of random-projection trees.

A tree halves the vectors again and again, each time along a random direction.
One such tree, fitted on a bounded sample, deals all vectors to regions, and in
each region a task builds a forest over the region's vectors. A query goes to
the regions whose borders it lies closest to or within. There one priority
queue holds the open branches of all trees, and the most promising leaf of any
of them is read next. What the leaves hold is ranked by its exact distance.

How many regions and leaves a query reads follows from measured recall: probe
queries are compared with every vector, and the search goes as deep as finds
``RECALL`` of their true neighbours on each of the two levels. Vectors in tight
groups need a few leaves; vectors without any structure need most of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from paysight.llm.common import read, settle

RECALL = 0.98
SAMPLE_ROWS, PROBES = 20_000, 128  # about; chosen by hash
REGION_ROWS, LEAF_ROWS, TREES = 8192, 64, 8
QUERIES_AT_ONCE = 4096


class Forest:
    """Random-projection trees of one depth over the rows of ``x``."""

    def __init__(self, x: np.ndarray, depth: int, trees: int = 1, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.depth = depth
        self.directions = np.zeros((trees, 2**depth - 1, x.shape[1]))
        self.limits = np.zeros((trees, 2**depth - 1))
        self.leaves = []  # for each tree its rows by leaf, and where each leaf starts
        for tree in range(trees):
            node = np.zeros(len(x), np.int64)
            for level in range(depth):
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                directions = draw.normal(size=(2**level, x.shape[1]))
                self.directions[tree, nodes] = directions / np.linalg.norm(directions, axis=1, keepdims=True)
                along = np.einsum("nd,nd->n", x, self.directions[tree, nodes][node])
                order = np.lexsort((along, node))
                start = np.searchsorted(node[order], np.arange(2**level + 1))
                middle = np.minimum((start[:-1] + start[1:]) // 2, max(len(x) - 1, 0))
                self.limits[tree, nodes] = along[order[middle]]
                node = 2 * node + (along >= self.limits[tree, nodes][node])
            order = np.argsort(node, kind="stable")
            self.leaves.append((order, np.searchsorted(node[order], np.arange(2**depth + 1))))

    def margins(self, queries: np.ndarray) -> np.ndarray:
        """How far each query lies beyond the dividing plane of each node: [query, tree, node]."""
        return np.einsum("qd,tnd->qtn", queries, self.directions, optimize=True) - self.limits

    def open(self, margins: np.ndarray):
        """Leaves (tree, leaf) of all trees, most promising first, for one query."""
        trees, inner = range(len(margins)), 2**self.depth
        queue = [(-np.inf, tree, 1) for tree in trees]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            if node >= inner:
                yield tree, node - inner
                continue
            beyond = margins[tree, node - 1]
            heapq.heappush(queue, (max(cost, beyond), tree, 2 * node))
            heapq.heappush(queue, (max(cost, -beyond), tree, 2 * node + 1))

    def rows(self, tree: int, leaf: int) -> np.ndarray:
        order, start = self.leaves[tree]
        return order[start[leaf] : start[leaf + 1]]


def matrix(column) -> np.ndarray:
    """Rows of an Arrow column of equally long lists, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def distances(query: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - query) ** 2).sum(1))


def closest(query: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` rows nearest to ``query``, ties to smaller ids."""
    far = distances(query, x)
    order = np.lexsort((ids, far))[:k]
    return order, far[order]


def enough(ranks: list[int], most: int) -> int:
    """The smallest depth of search that reaches ``RECALL`` of the true neighbours, found at ``ranks``."""
    return int(np.quantile(ranks, RECALL, method="higher")) + 1 if ranks else most


def search(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query the places and distances of the ``k`` nearest rows that the forest leads to."""
    depth = max(0, int(np.ceil(np.log2(len(x) / LEAF_ROWS))))
    forest = Forest(x, depth, TREES if depth else 1)
    leaves = len(forest.leaves) * 2**depth
    ranks = []
    probes = queries[:: max(1, -(-len(queries) // 32))] if depth else []
    for query, margins in zip(probes, forest.margins(probes) if depth else []):
        true = closest(query, x, ids, k)[0]
        first = np.full(len(x), leaves)
        for rank, leaf in enumerate(forest.open(margins)):
            rows = forest.rows(*leaf)
            first[rows] = np.minimum(first[rows], rank)
        ranks += first[true].tolist()
    budget = enough(ranks, leaves)
    for at in range(0, len(queries), 64):
        for query, margins in zip(queries[at : at + 64], forest.margins(queries[at : at + 64])):
            seen = np.zeros(len(x), bool)
            for _, leaf in zip(range(budget), forest.open(margins)):
                seen[forest.rows(*leaf)] = True
            rows = np.flatnonzero(seen)
            best, far = closest(query, x[rows], ids[rows], k)
            yield rows[best], far


def sound_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``v`` of the vectors that can be compared: not null or zero, and without null or non-finite components."""
    kind = rows.schema[vector_column].dataType.elementType.typeName()
    v = F.col(vector_column) if kind == "float" else F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(finite & F.exists("v", lambda x: x != 0))


def some(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """About ``wanted`` of ``count`` rows, chosen by a hash of their ids."""
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1 << 30, (wanted << 30) // max(count, 1)))


def _regions(rows: DataFrame, top: Forest, width: int, reach: int) -> DataFrame:
    """``rows`` with ``wide`` (their length) and the first ``reach`` ``regions`` that they lie in or near."""

    def deal(batches):
        for batch in batches:
            wide = np.array([len(v) for v in batch.column("v")])
            regions = [[0] for _ in wide]
            own = np.flatnonzero(wide == width)
            if len(own):
                for i, margins in zip(own, top.margins(matrix(batch.column("v").take(pa.array(own))))):
                    regions[i] = [leaf for _, (_, leaf) in zip(range(reach), top.open(margins))]
            columns = [batch.column("id"), batch.column("v"), pa.array(wide, pa.int32()), pa.array(regions, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "wide", "regions"])

    kind = rows.schema["v"].dataType.simpleString()
    return rows.select("id", "v").mapInArrow(deal, f"id long, v {kind}, wide int, regions array<int>")


def _reach(rows: DataFrame, probes: pa.Table, top: Forest, k: int) -> int:
    """How many regions the probes have to read; every row is compared with each of them."""
    ids, x = probes.column("id").to_numpy(), matrix(probes.column("v"))

    def compare(batches):
        found = [(np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for batch in batches:
            regions = np.array(batch.column("region"))
            own = np.array(batch.column("id"))
            y = matrix(batch.column("v"))
            for i, query in enumerate(x):
                order, far = closest(query, y, own, k)
                far, near, region = (np.concatenate(pair) for pair in zip(found[i], (far, own[order], regions[order])))
                order = np.lexsort((near, far))[:k]
                found[i] = far[order], near[order], region[order]
        for i, columns in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), i)), *map(pa.array, columns)], ["probe", "far", "id", "region"])

    nearest = rows.mapInArrow(compare, "probe long, far double, id long, region long")
    place = F.row_number().over(Window.partitionBy("probe").orderBy("far", "id"))
    nearest = nearest.withColumn("place", place).where(F.col("place") <= k).select("probe", "region").collect()  # k for each probe
    ranks = [{leaf: n for n, (_, leaf) in enumerate(top.open(margins))} for margins in top.margins(x)]
    return enough([ranks[r.probe][r.region] for r in nearest], 2**top.depth)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", region_rows: int = REGION_ROWS
) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id``, ``distance``: the ``k`` vectors nearest to each query, ties to smaller ids.

    A query is not its own neighbour. With fewer other vectors than ``k``, all are returned. Vectors that are
    null, zero or hold null or non-finite components take no part, and only vectors of one length are compared.
    Ids are not null and unique; other columns are not read.
    """
    rows, asked = (sound_vectors(t, id_column, vector_column) for t in (vectors, queries))
    # Of equal vectors only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    rows = settle(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    # Equal queries are searched once.
    different = settle(asked.groupBy("v").agg(F.min("id").alias("id")))

    count = rows.count()
    sample = some(rows, count, SAMPLE_ROWS).select("v").toArrow().column("v").combine_chunks()
    lengths = np.array([len(v) for v in sample], int)
    width = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    sample = matrix(sample.take(pa.array(np.flatnonzero(lengths == width)))) if width else np.zeros((1, 1))
    depth = int(np.clip(np.ceil(np.log2(max(count, 1) / region_rows)), 0, np.log2(max(len(sample) / 16, 1))))
    top = Forest(sample, depth)
    top.leaves = []
    dealt = _regions(rows, top, width, 1).select("id", "v", "wide", F.col("regions")[0].alias("region"))
    reach = 1
    if depth:
        probes = some(different.where(F.size("v") == width), different.count(), PROBES).select("id", "v").toArrow()
        reach = _reach(dealt.where(F.col("wide") == width), probes, top, k + 1) if len(probes) else 2**depth
    asking = _regions(different, top, width, reach).select("id", "v", "wide", F.explode("regions").alias("region"))

    # A region with too many vectors is searched in pieces, and many queries in blocks.
    sizes = dealt.groupBy("wide", "region").agg(F.ceil(F.count("*") / (4 * region_rows)).cast("int").alias("pieces"))
    blocks = asking.groupBy("wide", "region").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("blocks"))
    sizes = settle(sizes.join(blocks, ["wide", "region"]))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    key = ["wide", "region", "piece", "block"]
    index = dealt.join(sizes, ["wide", "region"]).select("*", one("pieces").alias("piece"), every("blocks").alias("block"), F.lit(False).alias("asks"))
    asking = asking.join(sizes, ["wide", "region"]).select("*", every("pieces").alias("piece"), one("blocks").alias("block"), F.lit(True).alias("asks"))

    def look(table: pa.Table) -> pa.Table:
        asks = np.array(table.column("asks"))
        ids, x = table.column("id").to_numpy(), matrix(table.column("v"))
        own, query = ids[~asks], ids[asks]
        found = list(search(x[~asks], own, x[asks], k + 1)) if len(own) and len(query) else []
        near = [own[places] for places, _ in found]
        columns = [np.repeat(query[: len(near)], [len(n) for n in near]), np.concatenate([own[:0], *near]), np.concatenate([np.empty(0), *(far for _, far in found)])]
        return pa.table(columns, ["query", "id", "distance"])

    found = index.union(asking).select(*key, "asks", "id", "v").groupBy(*key).applyInArrow(look, "query long, id long, distance double")
    near = found.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "id"))), 1, k + 1).alias("near"))
    same = asked.join(different.withColumnRenamed("id", "query"), "v").select("id", "query").join(near, "query")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    rows = same.select(F.col("id").alias("query"), F.posexplode(others).alias("rank", "n"))
    return rows.select("query", (F.col("rank") + 1).alias("rank"), "n.id", "n.distance")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, root, "embeddings")
    found = nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
