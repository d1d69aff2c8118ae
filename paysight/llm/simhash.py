"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Fingerprints are linked at ``max_bits`` differing bits or
fewer, and documents group by the links' connected components.

Finding links: two fingerprints within ``max_bits`` bits agree in at least one
of ``max_bits + 1`` equal blocks, so each fingerprint is dealt out once per
block by that block's value. In each task the fingerprints are sorted by Gray
rank, which puts similar ones side by side, and a tree is laid over them whose
nodes know the bits that all their fingerprints share. Comparing nodes from the
top down adds up the differences in shared bits and drops whole groups of
pairs as soon as they are too many.

A block value that many different fingerprints share is split: its members are
dealt into k parts, and every pair of parts is one unit of work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import read, settle, whole_text
from paysight.llm.graph import connected_components, join_components

HASH_SEED = 42
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a whole text in UTF-8: A-Z lower-cased, word shingles with their repeats.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in spans], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """``id``, ``fp`` (the fingerprint as a signed long) of every row; null texts count as empty."""

    def work(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(work, "id long, fp long")


def gray_order(x: np.ndarray, top: int) -> np.ndarray:
    """Order of fingerprints by Gray rank, read from bit ``top`` - 1 downwards and around."""
    rank = (x << np.uint64(64 - top)) | (x >> np.uint64(top)) if top < 64 else x
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return np.argsort(rank, kind="stable")


def link_fingerprints(x: np.ndarray, block: int, max_bits: int) -> np.ndarray:
    """Components of fingerprints in Gray order: ``root[i]`` is the first member of i's component.

    Finds every pair that agrees in the bits of ``block`` and differs in ``max_bits`` bits or
    fewer, unless the two are in one component already.
    """
    n = len(x)
    root = np.arange(n)
    near = np.flatnonzero(np.bitwise_count(x[1:] ^ x[:-1]) <= max_bits)
    root = join_components(root, near, near + 1)
    depth = max(n - 1, 0).bit_length()
    padded = np.concatenate([x, np.repeat(x[-1:], (1 << depth) - n)])
    ones, some = [padded], [padded]
    for _ in range(depth):
        ones.append(ones[-1][::2] & ones[-1][1::2])
        some.append(some[-1][::2] | some[-1][1::2])

    def spans(root):
        low = high = np.concatenate([root, np.repeat(root[-1:], (1 << depth) - n)])
        out = [(low, high)]
        for _ in range(depth):
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            out.append((low, high))
        return out

    groups, todo = spans(root), [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        apart = (ones[level][a] & ~some[level][b]) | (ones[level][b] & ~some[level][a])
        low, high = groups[level]
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        keep = (np.bitwise_count(apart) <= max_bits) & (apart & np.uint64(block) == 0) & ~joined
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if level == 0:
            root = join_components(root, np.minimum(a, n - 1), np.minimum(b, n - 1))
            if todo:
                groups = spans(root)
            continue
        a, b = 2 * a, 2 * b
        mixed = a != b
        todo.append((level - 1, np.concatenate([a, a, a + 1, a[mixed] + 1]), np.concatenate([b, b + 1, b + 1, b[mixed]])))
    return root


def near_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``node`` whose distinct ``fp`` differ in ``max_bits`` bits or fewer."""
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must be between 0 and 15")
    spark, blocks = nodes.sparkSession, max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (end - start)) - 1) << start for start, end in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, nodes.count() * blocks // (2 * tasks))
    dealt = nodes.select(
        "node", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("block", "value")
    )
    # At most one row for each value of each block, and only those with more than a task's share.
    crowded = dealt.groupBy("block", "value").count().where(F.col("count") > share)
    parts = F.least(F.ceil(F.col("count") / share), F.lit(int((2 * tasks) ** 0.5) + 1)).cast("int")
    crowded = crowded.select("block", "value", parts.alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    units = (
        dealt.join(crowded, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "node",
            "fp",
            "block",
            F.when(F.col("parts") > 1, F.xxhash64("value", F.least("part", "other"), F.greatest("part", "other")))
            .otherwise(0)
            .alias("unit"),
            "value",
        )
    )

    def work(batches):
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        node, fp, block, unit = (table.column(c).to_numpy() for c in ("node", "fp", "block", "unit"))
        cuts = np.flatnonzero((block[1:] != block[:-1]) | (unit[1:] != unit[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(fp)]):
            bits = fp[start:end].view(np.uint64)
            order = gray_order(bits, edges[block[start] + 1])
            own = node[start:end][order]
            root = link_fingerprints(bits[order], masks[block[start]], max_bits)
            moved = np.flatnonzero(root != np.arange(end - start))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    return (
        units.repartition(tasks, "block", "value", "unit")
        .sortWithinPartitions("block", "unit")
        .select("node", "fp", "block", "unit")
        .mapInArrow(work, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id``, ``fp``, ``component`` (smallest id reachable over links) for every document.

    Ids are not null and unique. Null texts count as empty; all texts without
    words share fingerprint zero. Equal fingerprints are compared once,
    however many documents have them. Other columns of ``docs`` are not read.
    """
    prints = settle(fingerprints(docs, id_column, text_column, shingle_words))
    nodes = settle(prints.groupBy("fp").agg(F.min("id").alias("node")))
    groups = connected_components(near_links(nodes, max_bits))
    classes = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return prints.join(classes, "fp").select("id", "fp", "component")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays, with all its columns."""
    kept = near_duplicates(docs, id_column, text_column, **options).where("id = component").select(F.col("id").alias("_kept"))
    return docs.join(kept, docs[id_column] == kept["_kept"], "left_semi")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
