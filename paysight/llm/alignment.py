"""Align the tokens that two tokenizers make of the same texts.

Side A is a byte-level BPE vocabulary, side B a SentencePiece model. Both cut a
text into tokens that cover it byte by byte. For each token's start, an as-of
merge finds the token of the other side that covers it; both directions
together are all overlaps. Where two overlapping tokens also end together,
both sides have a border, and what lies between two such borders is a group.

Every A token of a group is linked with every B token of it. How many documents
of the corpus hold a link tells likely translations of a token from chance ones.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.common import read, settle, whole_text
from paysight.sinks.tables import written_aside

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES_AT_ONCE = 2_000_000  # of text that a worker aligns at once, or one text if that is longer
LINKS_AT_ONCE = 4_000_000
FREQUENT = 1 << 17  # links whose counts are sent to every executor, at most: a few MB


class Tokenizers:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, vocabulary: bytes, model: bytes):
        # Printable characters stand for themselves, the other bytes for the characters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        stored = json.loads(vocabulary)
        special = {token["id"] for token in stored["added_tokens"]}
        ranks = {bytes(map(spelled.__getitem__, name)): i for name, i in stored["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("side-a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        pieces = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        by_id = dict(zip(ranks.values(), ranks))
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.bytes_b = pa.array(pieces, pa.binary())
        self.length_a, self.length_b = (np.diff(np.frombuffer(x.buffers()[1], np.int32)) for x in (self.bytes_a, self.bytes_b))
        self.written = {end: np.array([f"{i}{end}" for i in range(max(len(self.bytes_a), len(pieces)))], object) for end in ",|;"}

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of both sides for each text; none for an empty text, or if a side doesn't give the text's bytes back."""
        a = [self.a.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts]
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        none = np.empty(0, np.int64)
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or any(bytes(joined(spelled, ids)) != whole for spelled, ids in ((self.bytes_a, a[i]), (self.bytes_b, b[i]))):
                a[i] = b[i] = none
        return a, b


def joined(spelled: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of tokens, one after the other."""
    return memoryview(spelled.take(pa.array(ids)).buffers()[2] or b"")


@functools.lru_cache(2)
def tokenizers_of(vocabulary: bytes, model: bytes) -> Tokenizers:
    """Both tokenizers, kept by a Python worker from task to task."""
    return Tokenizers(vocabulary, model)


def common_ends(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, whether a token of the other side ends with it.

    Positions run on from document to document, so a token only ever meets those of its own document.
    """
    end_a, end_b = length_a.cumsum(), length_b.cumsum()
    sides = [pd.DataFrame({"at": end - length, "token": np.arange(len(end))}) for end, length in ((end_a, length_a), (end_b, length_b))]
    last_a, last_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    covering_b = pd.merge_asof(sides[0][["at"]], sides[1], on="at")["token"].to_numpy()
    covering_a = pd.merge_asof(sides[1][["at"]], sides[0], on="at")["token"].to_numpy()
    together = end_a == end_b[covering_b]
    last_a[together], last_b[covering_b[together]] = True, True
    together = end_b == end_a[covering_a]
    last_b[together], last_a[covering_a[together]] = True, True
    return last_a, last_b


def written_groups(tok: Tokenizers, a, b, last_a, last_b, group_a, group_b, sizes) -> list[str]:
    """The groups of each document as text: A ids, a bar, B ids, and a semicolon between groups."""
    before_b = np.searchsorted(group_b, group_a)  # B tokens of earlier groups
    before_a = np.searchsorted(group_a, group_b, side="right")  # A tokens up to the own group
    texts = np.empty(len(a) + len(b), object)
    texts[np.arange(len(a)) + before_b] = np.where(last_a, tok.written["|"][a], tok.written[","][a])
    texts[np.arange(len(b)) + before_a] = np.where(last_b, tok.written[";"][b], tok.written[","][b])
    ends = sizes.cumsum()
    return ["".join(texts[end - size : end].tolist())[:-1] for end, size in zip(ends, sizes)]


def counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each occurs (or the sum of its ``times``)."""
    if times is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)]) if times is None else (np.add.reduceat(times, first) if len(keys) else times)


def links_of(a, b, group_a, group_b, document):
    """Document, A id, B id and number of occurrences of each link; a document's links of one A id come together.

    ``document`` is that of each group. Repeated tokens of a group are counted before they are paired.
    """
    width = int(max(a.max(initial=0), b.max(initial=0))) + 1
    (key_a, times_a), (key_b, times_b) = counted(group_a * width + a), counted(group_b * width + b)
    group_a, a, group_b, b = key_a // width, key_a % width, key_b // width, key_b % width
    order = np.argsort(document[group_a] * width + a, kind="stable")
    group_a, a, times_a = group_a[order], a[order], times_a[order]
    start = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, side="right") - start
    owner = document[group_a] * width + a
    done = np.r_[0, partners.cumsum()]
    at = 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(done, done[at] + LINKS_AT_ONCE)) - 1)
        to = int(np.searchsorted(owner, owner[to - 1], side="right"))
        n = partners[at:to]
        own = np.repeat(np.arange(at, to), n)
        other = np.repeat(start[at:to] - done[at:to], n) + np.arange(done[at], done[to])
        keys, times = counted(owner[own] * width + b[other], times_a[own] * times_b[other])
        yield keys // width // width, keys // width % width, keys % width, times
        at = to


FOUND = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: long>>"
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


def aligned(tok: Tokenizers, ids: pa.Array, texts: list[str]):
    """Record batches of ``FOUND``: one with a row for each text, then those with the texts' links."""
    a, b = tok.encode(texts)
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
    a, b = np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])
    last_a, last_b = common_ends(tok.length_a[a], tok.length_b[b])
    group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
    document = np.repeat(np.arange(len(texts)), n_a)[last_a]
    links = np.bincount(group_a, minlength=len(document)) * np.bincount(group_b, minlength=len(document))
    groups = written_groups(tok, a, b, last_a, last_b, group_a, group_b, n_a + n_b)
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    n_groups, n_links = (np.bincount(document, w, len(texts)).astype(np.int64) for w in (None, links))
    nothing = pa.nulls(len(texts), pa.list_(LINK))
    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()), nothing], names)
    for doc, one, other, times in links_of(a, b, group_a, group_b, document):
        there, first = np.unique(doc, return_index=True)
        values = pa.StructArray.from_arrays([pa.array(x) for x in (one.astype(np.int32), other.astype(np.int32), times)], fields=list(LINK))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(doc)].astype(np.int32)), values)
        empty = [pa.nulls(len(there), pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(there)), *empty, pa.nulls(len(there), pa.string()), lists], names)


def align(docs: DataFrame, vocabulary: bytes, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token groups and links of every document.

    One row for each document has ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` and ``groups``
    (``a1,a2|b1;a3|b2,b3``). Further rows, whose ``n_a`` is null, have its different ``links`` with the number of
    their occurrences. Side A reads a space before the text, as side B adds one. Texts that are null or empty, or that
    a side doesn't give back byte by byte, have no tokens. Ids are not null and unique; other columns are not read.
    """

    def work(batches):
        tok = tokenizers_of(vocabulary, model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            at = 0
            while at < len(texts):
                done = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, done + BYTES_AT_ONCE, side="right")))
                yield from aligned(tok, batch.column(0)[at:to], texts[at:to])
                at = to

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(work, FOUND)


def link_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` that hold the link, ``best``: whether no other B token of ``a`` has more."""
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    # An A token has at most as many partners as side B has tokens.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """``links`` with the columns of ``counts``.

    The most frequent links' counts go to every executor. Only rows with a rare link are shuffled to their counts.
    """
    power = F.floor(F.log2("documents"))
    sizes = {r[0]: r[1] for r in counts.groupBy(power).count().collect()}  # at most 64 rows
    least = min((p for p in sizes if sum(n for q, n in sizes.items() if q >= p) <= FREQUENT), default=64)
    frequent = F.broadcast(counts.where(power >= least))
    common, rare = links.join(frequent, ["a", "b"]), links.join(frequent, ["a", "b"], "left_anti")
    return common.unionByName(rare.join(counts.where(power < least), ["a", "b"])) if least > min(sizes, default=64) else common


def load(name: str, path: str | None = None) -> bytes:
    """The file ``path``; by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, with the corpus-wide counts of their links."""
    found = align(read(spark, root, "documents"), load(BYTE_FILE), load(PIECE_FILE))
    written = F.coalesce(F.when(F.col("n_a") > 0, F.sha2("groups", 256)), F.lit("")).alias("groups_sha256")
    found = written_aside(found.select("id", "n_a", "n_b", "n_groups", "n_links", written, "links"), "alignment")
    links = found.where("n_a IS NULL").select("id", F.inline("links"))
    counts = settle(link_counts(links))
    sums = with_counts(links, counts).groupBy("id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    rows = found.where("n_a IS NOT NULL").drop("links").join(sums, "id", "left")
    return rows.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
