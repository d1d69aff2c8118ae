"""Near-duplicate embeddings by search in a pruned neighbour graph.

Equal vectors are collapsed first. The rest are dealt to regions around centres
learned from a bounded sample; a vector near a border belongs to the regions on
both sides, so that its neighbours meet it somewhere. In each region the
vectors form small overlapping clusters. Within a cluster every vector links to
its nearest ones, thinned out so that the links point in different directions
(robust pruning), and the clusters' lists are united into one flat graph.

Searches start at the clusters' medoids and move greedily to the closest
vectors; from the first vector within range on, they expand everything in range.
What is found is verified by its cosine in double precision. ``audit`` measures
the recall against all rows.

A region with more vectors than fit one task is cut into pieces, and each piece
of the index is searched for each piece of the queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import read, settle
from paysight.llm.graph import connected_components

MARGIN = 0.12  # a vector belongs to each region whose centre is this much less similar than the nearest, at most
CLUSTER, DEGREE, CANDIDATES, BEAM = 128, 16, 48, 12
SPREAD = 1.2
QUERIES_AT_ONCE = 512


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors that ``count`` groups of similar rows lie around (spherical k-means from a fixed start)."""
    found = sample[np.random.default_rng(5).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), found)
    return found


def pruned_lists(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each row of ``near`` (candidates by falling similarity), those not much closer to a kept one; -1 fills up."""
    count, width = near.shape
    own = np.arange(count)
    distance = np.maximum(1 - np.einsum("nd,nkd->nk", x[:count], x[near]), 0)
    alive = near != own[:, None]
    kept = np.full((count, DEGREE), -1)
    for slot in range(DEGREE):
        first = alive.argmax(1)
        there = alive[own, first]
        if not there.any():
            break
        chosen = near[own, first]
        kept[there, slot] = chosen[there]
        between = np.maximum(1 - np.einsum("nd,nkd->nk", x[chosen], x[near]), 0)
        alive &= ~(there[:, None] & (SPREAD * between <= distance))
        alive[own, first] = False
    return kept


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat graph over the rows of ``x``: neighbours of row i are ``to[start[i]:start[i + 1]]``; the clusters' medoids."""
    groups = max(1, -(-len(x) // CLUSTER))
    middle = centres(x, groups)
    closest = np.argsort(-(x @ middle.T), 1)[:, :2]  # each vector lies in its two nearest clusters
    a, b, medoids = [], [], []
    for group in range(len(middle)):
        rows = np.flatnonzero((closest == group).any(1))
        if not len(rows):
            continue
        own = x[rows]
        medoids.append(rows[(own @ middle[group]).argmax()])
        for at in range(0, len(rows), 1024):
            block = np.roll(own, -at, 0)
            alike = block[: min(1024, len(rows) - at)] @ block.T
            near = np.argsort(-alike, 1, kind="stable")[:, :CANDIDATES]
            kept = pruned_lists(block, near)
            one, _ = np.nonzero(kept >= 0)
            a.append(rows[(one + at) % len(rows)])
            b.append(rows[(kept[kept >= 0] + at) % len(rows)])
    a, b = np.concatenate([*a, *b]), np.concatenate([*b, *a])  # links lead both ways
    edges = np.unique(a * len(x) + b)
    return np.searchsorted(edges // len(x), np.arange(len(x) + 1)), edges % len(x), np.array(medoids)


def search(x: np.ndarray, graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of at least ``least`` that the graph leads to."""
    start, to, medoids = graph
    found_q, found_x = [], []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries[at : at + QUERIES_AT_ONCE]
        alike = np.full((len(block), len(x)), -2.0)  # -2: not seen yet
        opened = np.zeros((len(block), len(x)), bool)
        q, node = (m.ravel() for m in np.meshgrid(np.arange(len(block)), medoids, indexing="ij"))
        while len(q):
            alike[q, node] = np.einsum("nd,nd->n", block[q], x[node])
            # Open what is in range, and the best few seen.
            best = np.partition(alike, -min(BEAM, len(x)), 1)[:, -min(BEAM, len(x))]
            q, node = np.nonzero((alike >= np.minimum(best, least)[:, None]) & (alike > -2) & ~opened)
            opened[q, node] = True
            degree = start[node + 1] - start[node]
            links = np.repeat(start[node] - np.cumsum(degree) + degree, degree) + np.arange(degree.sum())
            pairs = np.unique(np.repeat(q, degree) * len(x) + to[links])
            q, node = pairs // len(x), pairs % len(x)
            new = alike[q, node] == -2
            q, node = q[new], node[new]
        q, node = np.nonzero(alike >= least)
        found_q.append(q + at)
        found_x.append(node)
    return np.concatenate(found_q), np.concatenate(found_x)


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label``, ``unit`` (the vector at length one, in double precision) of the vectors that can have links.

    Without a label, or with a vector that is null, zero or holds null or non-finite components, a row has none.
    """
    v = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), v.alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("label").isNotNull() & F.col("v").isNotNull()).where(sound & (largest > 0))
    # Scaled before squaring, so that very large and very small components survive.
    rows = rows.select("id", "label", F.transform("v", lambda x: x / largest).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.select("id", "label", F.transform(F.array(F.struct("v", length.alias("n"))), lambda r: F.transform(r["v"], lambda x: x / r["n"]))[0].alias("unit"))


def matrix(column) -> np.ndarray:
    """Rows of an Arrow or pandas column of equally long lists."""
    return np.array(column.to_pylist() if hasattr(column, "to_pylist") else column.tolist(), dtype=np.float64)


def near_pairs(classes: DataFrame, least: float, region_rows: int = 512, sample_rows: int = 20_000) -> DataFrame:
    """Links between different vectors: for each class ``id`` how many vectors it links to, and edges ``a``, ``b``.

    ``classes`` has ``id``, ``label``, ``unit``, ``size``. Vectors of different lengths never link.
    """
    spark = classes.sparkSession
    count = classes.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(region_rows, count // (4 * tasks))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("unit").toPandas()["unit"]
    width = sample.map(len).mode().max() if len(sample) else 0
    sample = matrix(sample[sample.map(len) == width])
    labels = max(1, classes.agg(F.approx_count_distinct("label")).first()[0])
    middle = centres(sample, int(min(max(1, count // (labels * share)), max(1, len(sample) // 10)))) if width else None

    def deal(batches):
        for batch in batches:
            units = batch.column("unit").to_pylist()
            same = np.array([len(u) == width for u in units])
            regions = [[0] for _ in units]
            if same.any():
                alike = np.array([u for u, s in zip(units, same) if s]) @ middle.T
                for i, row in zip(np.flatnonzero(same), alike):
                    order = np.argsort(-row, kind="stable")
                    regions[i] = order[row[order] >= row[order[0]] - MARGIN].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.list_(pa.int32()))], [*batch.schema.names, "regions"])

    kind = classes.schema["label"].dataType.simpleString()
    dealt = classes.select("id", "label", "unit", "size").mapInArrow(deal, f"id long, label {kind}, unit array<double>, size long, regions array<int>")
    dealt = settle(dealt.withColumn("wide", F.size("unit")))
    members = dealt.select("*", F.posexplode("regions").alias("rank", "region")).drop("regions")
    key = ["label", "wide", "region"]
    pieces = members.groupBy(*key).agg(F.ceil(F.count("*") / (4 * share)).cast("int").alias("pieces"))
    members = members.join(pieces, key).withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    indexed = members.select(*key, "id", "unit", "size", F.lit(False).alias("asks"), "piece", every.alias("other"))
    asking = members.where("rank = 0").select(*key, "id", "unit", "size", F.lit(True).alias("asks"), every.alias("piece"), F.col("piece").alias("other"))

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        index, queries = rows[~rows["asks"]].sort_values("id"), rows[rows["asks"]].sort_values("id")
        if not len(index) or not len(queries):
            return pd.DataFrame({"id": [], "links": [], "peer": []})
        x, ids, sizes = matrix(index["unit"]), index["id"].to_numpy(), index["size"].to_numpy()
        asked = queries["id"].to_numpy()
        q, node = search(x, build_graph(x), matrix(queries["unit"]), least)
        other = asked[q] != ids[node]
        q, node = q[other], node[other]
        return pd.DataFrame({"id": asked[q], "links": sizes[node], "peer": ids[node]})

    return indexed.union(asking).groupBy(*key, "piece", "other").applyInPandas(look, "id long, links long, peer long")


def near_duplicates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.98
) -> DataFrame:
    """``id``, ``links`` (other vectors linked directly), ``component`` (smallest id reachable) for every vector.

    Vectors link when their labels are equal and their cosine is at least ``least``. Equal vectors
    are searched once. Ids are not null and unique; other columns are not read.
    """
    units = settle(unit_vectors(vectors, id_column, vector_column, label_column))
    keyed = units.withColumn("key", F.sha2(F.concat_ws(",", F.transform("unit", lambda x: x.cast("string"))).cast("binary"), 256))
    classes = keyed.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("size"))
    classes = settle(classes.join(units.select("id", "unit"), "id"))
    pairs = settle(near_pairs(classes, least))
    # A pair found from one side counts for both.
    sizes = classes.select("id", "size")
    both = pairs.select("id", "peer").union(pairs.select("peer", "id")).distinct()
    linked = both.join(sizes.withColumnRenamed("id", "peer"), "peer").groupBy("id").agg(F.sum("size").alias("links"))
    groups = connected_components(pairs.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    found = classes.join(linked, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = settle(
        found.select(
            F.col("label").alias("_label"),
            F.col("key").alias("_key"),
            (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    members = keyed.select(F.col("id").alias("_id"), "label", "key")
    members = members.join(found, (F.col("label") == F.col("_label")) & (F.col("key") == F.col("_key"))).select("_id", "links", "component")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"))
    return rows.join(members, F.col("id") == F.col("_id"), "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component")
    )


def audit(
    vectors: DataFrame, found: DataFrame, queries: int = 200, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label", least: float = 0.98,
) -> float:
    """Share of the true links of ``queries`` vectors, chosen by hash, that ``found`` counts; compared with all rows."""
    units = settle(unit_vectors(vectors, id_column, vector_column, label_column))
    asked = units.orderBy(F.xxhash64("id"), "id").limit(queries).toPandas()

    def count(batches):
        for batch in batches:
            rows = batch.to_pandas()
            for width, part in rows.groupby(rows["unit"].map(len)):
                own = asked[asked["unit"].map(len) == width]
                if not len(own):
                    continue
                hit = (matrix(own["unit"]) @ matrix(part["unit"]).T >= least) & (own["label"].to_numpy()[:, None] == part["label"].to_numpy())
                hit &= own["id"].to_numpy()[:, None] != part["id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(own["id"].to_numpy()), pa.array(hit.sum(1))], ["id", "n"])

    true = units.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    got = true.join(found, "id").agg(F.sum(F.least("links", "n")), F.sum("n")).first()
    return got[0] / got[1] if got[1] else 1.0


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near duplicates and the smallest vec_id of its group."""
    found = near_duplicates(read(spark, root, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
