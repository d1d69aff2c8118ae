"""Mix sources to target weights, in blocks of a fixed number of words.

The words of each source form one long stream, cut into blocks. A source fills
as many slots of the mix as its target asks for. Every slot falls into one of
the output shards by chance, so the number of slots that a source gets in a
shard is a multinomial draw whose totals meet the targets. A pseudorandom
permutation of the source's block numbers says which block fills a slot; the
blocks are then joined by number. A source that is used more than once goes
through all its blocks before any comes again. The same documents and seed
always give the same mix. Everything is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysight.llm.common import WHITE_SPACE, read, settle, whole_text

WORD = f"[^{WHITE_SPACE}]+"
# A word with the white space after it; the first one also keeps what stands before it.
SPACED_WORD = f"(?:^[{WHITE_SPACE}]+)?{WORD}[{WHITE_SPACE}]*"
ROUNDS = 16
SLOTS_PER_ROW = 4096


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` (words) of every document; a null text has none."""
    size = F.regexp_count(whole_text(text_column), F.lit(WORD)).cast("long")
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), size.alias("size"))


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` (words to take) of every source.

    Sources in code point order, null last, take the ``weights`` in turn. Together they get
    ``share`` times all words. No target exceeds ``most`` times its source; what a source can't
    take goes to the others by weight.
    """
    order = W.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    # In order of the weight's worth at which each source is full: the level at which the
    # sources not yet full share what is left is highest where the first of them isn't.
    cap = most * F.col("source_size")
    filling = W.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    taken = F.coalesce(F.sum(cap).over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    total = share * F.sum("source_size").over(W.partitionBy())
    rows = rows.withColumn("level", (total - taken) / open_weight)
    level = F.max("level").over(W.partitionBy())
    return rows.select("source", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 to ``size`` - 1 that ``keys`` choose.

    In each round an index may swap places with its mirror image about a random point; both
    decide alike, by a hash of the larger of the two.
    """

    def swap(x, turn):
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - x, size)
        return F.when(F.xxhash64(turn, F.greatest(x, mirror), *keys) % 2 == 0, x).otherwise(mirror)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, swap)


def mix_plan(
    sizes: DataFrame, targets: DataFrame, block_words: int = 128, shard_blocks: int = 8192, seed: int = 11
) -> DataFrame:
    """What the mix takes from each document: one row for each piece of a document in each filled slot.

    ``shard``, ``place`` (order within the shard), ``offset`` (order within the block), ``source``, ``block``, ``id``,
    ``start`` and ``end`` (words of the document, end exclusive). A source's last block may be short.
    """
    full = sizes.where("size > 0")
    chunks = math.isqrt(max(full.count() - 1, 0)) + 1
    full = full.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(chunks)))
    # Where each document starts in its source: chunks of documents first, then within a chunk.
    before = W.partitionBy("source").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    heads = full.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    heads = heads.select(F.col("source").alias("_source"), F.col("chunk").alias("_chunk"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("head"))
    within = W.partitionBy("source", "chunk").orderBy("id").rowsBetween(W.unboundedPreceding, -1)
    placed = full.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(heads, F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk")))
    at, size = F.col("head") + F.col("at"), F.col("size")
    cut = F.explode(F.sequence(F.floor(at / block_words), F.floor((at + size - 1) / block_words)))
    pieces = placed.select("source", "id", at.alias("at"), "size", cut.alias("block")).select(
        "source",
        "block",
        "id",
        F.greatest(F.lit(0), F.col("at") - F.col("block") * block_words).alias("offset"),
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("at")).alias("start"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("at")).alias("end"),
    )

    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    filled = targets.where("source_size > 0").select(F.col("source").alias("_source"), blocks.alias("blocks"), slots.alias("slots"))
    shards = F.ceil(F.sum("slots").over(W.partitionBy()) / shard_blocks)
    filled = filled.withColumn("shards", shards).where("slots > 0")
    runs = filled.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))))
    slot = F.explode(F.sequence(F.col("run") * SLOTS_PER_ROW, F.least("slots", (F.col("run") + 1) * SLOTS_PER_ROW) - 1))
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = runs.repartition(tasks, "_source", "run").withColumn("slot", slot)
    pass_ = F.floor(F.col("slot") / F.col("blocks"))
    drawn = drawn.select(
        F.pmod(F.xxhash64("_source", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
        F.xxhash64("slot", "_source", F.lit(seed + 1)).alias("place"),
        "_source",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("_source"), pass_).alias("_block"),
    )
    met = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    # Both sides grow with the documents; the few rows that the slots come from must not make Spark broadcast them.
    return drawn.hint("merge").join(pieces, met).select("shard", "place", "offset", "source", "block", "id", "start", "end")


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mixed texts in their order: one row for each piece of a document in the mix, with the document's columns.

    The text is replaced by the piece. A shard's pieces follow one another in one partition, so a written table
    keeps the order. Documents without words have nothing to take, so none of their rows are in the mix. Columns may
    have any name.
    """
    sizes = settle(word_counts(docs, id_column, text_column, source_column))
    plan = mix_plan(sizes, source_targets(sizes), **options)
    plan = plan.groupBy("id").agg(F.collect_list(F.struct("shard", "place", "offset", "start", "end")).alias("pieces"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = whole.join(plan, F.col("doc")[id_column] == F.col("id"))
    # The words are split once for each document: they are bound before the pieces are cut.
    cut = F.flatten(
        F.transform(
            F.array(F.regexp_extract_all(F.col("doc")[text_column], F.lit(SPACED_WORD), F.lit(0))),
            lambda words: F.transform(
                "pieces",
                lambda p: F.struct(
                    p["shard"].alias("shard"),
                    p["place"].alias("place"),
                    p["offset"].alias("offset"),
                    F.array_join(F.slice(words, p["start"].cast("int") + 1, (p["end"] - p["start"]).cast("int")), "").alias("text"),
                ),
            ),
        )
    )
    rows = joined.select("doc", F.explode(cut).alias("piece"))
    rows = rows.repartition(F.col("piece.shard")).sortWithinPartitions("piece.shard", "piece.place", "piece.offset")
    return rows.select(*[(F.col("piece.text") if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns])


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes from it."""
    sizes = settle(word_counts(read(spark, root, "documents")))
    targets = settle(source_targets(sizes))
    taken = mix_plan(sizes, targets).groupBy(F.col("id").alias("_id")).agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    rows = sizes.join(taken, F.col("id") == F.col("_id"), "left")
    targets = targets.withColumnRenamed("source", "_source")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
