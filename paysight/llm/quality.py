"""Quality classifier: a small convolutional network over the bytes of a document.

Learned filters slide over the whole text in UTF-8, in chunks that overlap by
one filter width so that no position is missed. Each filter's strongest
response in a chunk is its mark for that chunk; the highest and the mean mark
over all chunks are combined into one probability. Written in numpy: training
takes a bounded sample, scoring runs in the tasks that hold the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import read, whole_text

WIDTH, STRIDE, CHUNK = 8, 2, 512  # bytes
EMBEDDING, FILTERS = 8, 16
AT_ONCE = 256  # chunks held in memory together


@dataclass
class ByteNetwork:
    """Weights of the network; ``prior`` moves the probability to the labels' real share."""

    table: np.ndarray  # a vector for each byte
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    prior: float = 0.0

    def responses(self, text: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in the chunks ``first`` to ``last``, and the byte where it is."""
        marks = np.empty((last - first, FILTERS), np.float32)
        where = np.empty((last - first, FILTERS), np.int64)
        full = min(last, max(first, (len(text) - WIDTH) // CHUNK))
        steps = np.arange(0, CHUNK, STRIDE)
        if full > first:
            part = self.table[text[first * CHUNK : full * CHUNK + WIDTH]]
            seen = np.lib.stride_tricks.sliding_window_view(part.reshape(-1), WIDTH * EMBEDDING)[:: STRIDE * EMBEDDING]
            out = (seen[: (full - first) * len(steps)] @ self.filters).reshape(full - first, len(steps), FILTERS)
            best = out.argmax(1)
            marks[: full - first] = np.take_along_axis(out, best[:, None], 1)[:, 0]
            where[: full - first] = steps[best] + CHUNK * np.arange(first, full)[:, None]
        for chunk in range(full, last):
            starts = np.arange(chunk * CHUNK, max(chunk * CHUNK + 1, min((chunk + 1) * CHUNK, len(text) - WIDTH + 1)), STRIDE)
            out = self.table[text[starts[:, None] + np.arange(WIDTH)]].reshape(len(starts), -1) @ self.filters
            best = out.argmax(0)
            marks[chunk - first], where[chunk - first] = out[best, np.arange(FILTERS)], starts[best]
        return np.maximum(marks + self.bias, 0), where

    def pooled(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of a document (highest and mean marks), with the marks of its chunks and where they are."""
        text = padded(data)
        chunks = max(1, -(-(len(text) - WIDTH + 1) // CHUNK))
        found = [self.responses(text, at, min(at + AT_ONCE, chunks)) for at in range(0, chunks, AT_ONCE)]
        marks, where = (np.concatenate(x) for x in zip(*found))
        return np.concatenate([marks.max(0), marks.mean(0)]), marks, where

    def score(self, data: bytes) -> float:
        """Probability that the document is labelled 1; an empty text has one, too."""
        return float(1 / (1 + np.exp(-(self.pooled(data)[0] @ self.weights + self.offset + self.prior))))


def padded(data: bytes) -> np.ndarray:
    """The bytes of a text, with zeros at its end so that the last filter position reaches the last byte."""
    text = np.frombuffer(data, np.uint8)
    missing = max(WIDTH - len(text), -len(text) % STRIDE)
    return np.concatenate([text, np.zeros(missing, np.uint8)]) if missing else text


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network by gradient steps (Adam). Only the strongest responses carry a gradient."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32),
        0.0,
    )
    names = ("table", "filters", "bias", "weights", "offset")
    means = {k: (np.zeros_like(getattr(net, k), dtype=np.float64), np.zeros_like(getattr(net, k), dtype=np.float64)) for k in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = {k: np.zeros_like(getattr(net, k), dtype=np.float64) for k in names}
            picked = order[at : at + batch]
            for i in picked:
                features, marks, where = net.pooled(texts[i])
                miss = (1 / (1 + np.exp(-(features @ net.weights + net.offset))) - labels[i]) / len(picked)
                grads["weights"] += miss * features
                grads["offset"] += miss
                flow = np.repeat(net.weights[None, FILTERS:] / len(marks), len(marks), 0)
                flow[marks.argmax(0), np.arange(FILTERS)] += net.weights[:FILTERS]
                flow = miss * flow * (marks > 0)
                grads["bias"] += flow.sum(0)
                seen = padded(texts[i])[where[..., None] + np.arange(WIDTH)]  # chunk, filter, byte
                vectors = net.table[seen].reshape(*where.shape, -1)
                grads["filters"] += np.einsum("cf,cfk->kf", flow, vectors)
                back = flow[..., None] * net.filters.T
                np.add.at(grads["table"], seen.reshape(-1), back.reshape(-1, EMBEDDING))
            step += 1
            for k in names:
                first, second = means[k]
                first += 0.1 * (grads[k] - first)
                second += 0.001 * (grads[k] ** 2 - second)
                change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                setattr(net, k, (getattr(net, k) - change).astype(np.float32) if k != "offset" else float(net.offset - change))
    return net


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    rows_per_class: int = 1500,
) -> ByteNetwork:
    """Train on at most ``rows_per_class`` documents of each label, chosen by a hash of the id.

    Rows whose label is neither 0 nor 1 are ignored. The share of each label is
    counted over all labelled rows and corrects the probability afterwards.
    Without any labelled document the network is untrained and scores near one half.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).where("_label in (0, 1)")
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    order = (F.xxhash64("_id"), F.col("_id"))
    sample = known.where("_label = 0").orderBy(*order).limit(rows_per_class)
    sample = sample.union(known.where("_label = 1").orderBy(*order).limit(rows_per_class))
    # The sample's size is bounded by the parameter.
    texts = docs.select(F.col(id_column).alias("_id"), whole_text(text_column).cast("binary").alias("_text"))
    rows = sorted(texts.join(F.broadcast(sample), "_id").collect(), key=lambda r: r["_id"])
    net = train([bytes(r["_text"]) for r in rows], np.array([r["_label"] for r in rows]))
    if rows and len(counts) == 2:
        used = sum(r["_label"] for r in rows), sum(1 - r["_label"] for r in rows)
        net.prior = float(np.log(counts[1] / counts[0]) - np.log(max(used[0], 1) / max(used[1], 1)))
    return net


def scores(docs: DataFrame, net: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``score`` for every document; a null text counts as empty. Only the text decides the score."""

    def work(batches):
        for batch in batches:
            found = [net.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(work, "id long, score double")


def held_out(id_column: str, folds: int = 5):
    """Whether a document is kept from training: one fold in ``folds``, by the CRC-32 of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0


def keep_good(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; the others keep all their columns."""
    net = fit(docs, labels.where(~held_out(id_column)), id_column, text_column)
    good = scores(docs, net, id_column, text_column).where(F.col("score") >= threshold).select(F.col("id").alias("_kept"))
    return docs.join(good, docs[id_column] == good["_kept"], "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, by a network that never saw the held-out fifth of the labels."""
    docs = read(spark, root, "documents")
    net = fit(docs, read(spark, root, "labels").where(~held_out("doc_id")))
    found = scores(docs, net).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
