"""Chat formatting: choose the best branches of reply trees and write each as one conversation.

Messages point to the message they answer. Self-joins that double the distance
they span find every message's way to its root, so a tree of depth d takes
log2(d) joins upwards and as many back down the chosen branches. Branches are
ranked by the sum of their messages' scores. Everything is DataFrame operations.

The template writes a turn as ``<|role|>``, a line break, the text and ``</s>``
with a line break. Inside roles and texts ``&`` and ``<`` (in roles also ``>``)
are written as character references, so that no text can end its turn or start
another, and reading them back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysight.llm.common import settle, whole_text

END = "</s>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on each tree's best ``per_tree`` root-to-leaf paths: ``tree``, ``leaf``, ``node``, ``depth``.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null for a root) and
    ``score`` (null counts as 0). A message whose parent is missing counts as a root.
    Of branches with equal scores the one with the smaller leaf comes first. Messages that answer
    each other in a circle have no root and raise an error.
    """
    rows = settle(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    longest = rows.count()
    known = rows.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    way = rows.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("steps"), "score"
    )
    jumps, span = [], 1
    while True:
        way = settle(way)
        jump = way.where("up is not null").select("tree", "node", "up")
        if jump.isEmpty():
            break
        if span > longest:
            raise ValueError("messages answer each other in a circle")
        jumps.append(jump)
        above = way.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("steps").alias("more"), F.col("score").alias("extra"))
        farther = way.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree",
            "node",
            F.col("top").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("score") + F.coalesce("extra", F.lit(0.0))).alias("score"),
        )
        way = way.where("up is null").select(farther.columns).union(farther)
        span *= 2
    answered = rows.select("tree", F.col("parent").alias("node")).where("node is not null")
    order = W.partitionBy("tree").orderBy(F.desc("score"), "node")
    leaves = way.join(answered, ["tree", "node"], "left_anti").withColumn("rank", F.row_number().over(order))
    paths = leaves.where(F.col("rank") <= per_tree).select("tree", F.col("node").alias("leaf"), "node")
    for jump in reversed(jumps):
        paths = settle(paths.union(paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))))
    return paths.join(way.select("tree", "node", F.col("steps").alias("depth")), ["tree", "node"])


def format_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One conversation for each chosen path: ``tree``, ``leaf``, ``formatted``, ``loss_spans``.

    ``messages`` also has ``role`` and ``text``; null counts as empty. ``loss_spans`` are the
    assistant's texts in ``formatted``, as code points ``start`` to ``end`` (exclusive): what a
    model is trained to write.
    """
    role = F.replace(escape(whole_text("role")), F.lit(">"), F.lit("&gt;"))
    turns = best_paths(messages, per_tree).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = turns.select(
        "tree",
        "leaf",
        "depth",
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
        escape(whole_text("text")).alias("body"),
        F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
    )
    earlier = W.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start.cast("long"))
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    joined = turns.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias("loss_spans"),
    )
    return joined.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role``, ``text``."""
    parts = F.split(formatted, END)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(3)), "|>\n", 1)).alias("role"),
            unescape(F.substr(turn, F.position(F.lit("|>\n"), turn) + 3)).alias("text"),
        ),
    )


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as reply trees: each row answers the one before it.

    Rows with the same turn follow each other by role and text, so repeated rows stay.
    """
    number = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", number.alias("node"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "node", parent.alias("parent"), F.lit(1.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: number of turns, digests of all turns and of what is trained on."""
    spoken = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    found = format_paths(settle(linear_threads(conversations))).select(
        "tree", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(spoken, "").alias("spoken")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("spoken").cast("long").alias("loss_chars"),
        F.sha2(F.col("spoken").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
