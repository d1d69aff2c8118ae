"""Connected components: within one task (numpy) and across the cluster (DataFrames)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.common import settle


def join_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of ``a[i]`` and ``b[i]`` for every i.

    ``root[x]`` is the smallest member of x's component, before and after.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (the component's smallest node) for every node that has an edge to another.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to it. Each ends with fewer, shorter paths, so the number of
    passes grows with the logarithm of the longest path. Minima are combined
    before they are shuffled, and a hub's edges only ever meet one row in a
    join, which adaptive execution may split.
    """
    links = settle(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = settle(
            both.where("v > u").join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        )
        lowest = links.groupBy("high").agg(F.min("low").alias("m"))
        moved = links.join(lowest, "high")
        pairs = F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))
        links = settle(moved.select(F.inline(pairs)).where("high != low").distinct())
