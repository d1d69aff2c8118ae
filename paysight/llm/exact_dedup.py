"""Exact duplicates by a stream with durable keyed state.

Each run digests the texts of its documents and lands one small row per
document (digest, id, content locator) in a table that a stream reads. The
stream keeps one state row per digest, on disk and without expiry: how many
documents have it, and which one stays. A state folder that is passed in is
kept between runs, so later documents are compared with all earlier ones.

Equal digests alone don't make a duplicate: texts that share one are compared
byte by byte, and those that differ are grouped by their text instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import lower_ascii, read, settle, whole_text
from paysight.session import run_folder

# State on disk, without reserving space ahead in each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LANDED = "digest binary, id long, locator string"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over what has landed since its last run; the state row of every digest."""
    table = os.path.join(folder, "state")

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={number}"))

    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        query = (
            spark.readStream.schema(LANDED)
            .parquet(os.path.join(folder, "landed", "*"))
            .groupBy("digest")
            .agg(F.max(F.struct("id", "locator")).alias("kept"), F.count("*").alias("copies"))
            .writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(folder, "stream"))
            .foreachBatch(append)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    rows = spark.read.schema("digest binary, kept struct<id: long, locator: string>, copies long").parquet(table)
    # The count of a digest only grows, so its newest row is the one with the largest.
    newest = rows.groupBy("digest").agg(F.max(F.struct("copies", "kept")).alias("s"))
    # Written, so that joins shuffle both their sides and a digest with many copies can be split.
    latest = os.path.join(folder, os.path.basename(run_folder(spark, "latest")))
    newest.select("digest", "s.copies", "s.kept").write.parquet(latest)
    return spark.read.schema(rows.schema).parquet(latest)


def duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    state_folder: str | None = None,
    digest=sha256,
) -> DataFrame:
    """``id``, ``digest``, ``keep_id``, ``copies``, ``locator`` for every document.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest id stays.
    ``locator`` names the file that holds the row that stays (empty if the
    documents don't come from files). Ids are not null and unique, also across
    the runs that share a ``state_folder``. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = state_folder or run_folder(spark, "exact-dedup")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), lower_ascii(whole_text(text_column)).alias("text"))
    landing = os.path.join(folder, "landed", os.path.basename(run_folder(spark, "run")))
    rows.select(digest(F.col("text")).alias("digest"), "id", F.input_file_name().alias("locator")).write.parquet(landing)
    state = _update_state(spark, folder)
    landed = spark.read.schema(LANDED).parquet(landing).select("digest", "id")
    found = landed.join(state, "digest").select("id", "digest", F.col("kept.id").alias("keep_id"), "copies", "kept.locator")

    # Full bytes: within a digest the least and the greatest text must be the same.
    hits = state.where("copies > 1").select("digest")
    # Dealt out anew by digest and id, so that no task gets all texts of a large group.
    texts = rows.withColumn("digest", digest(F.col("text"))).join(hits, "digest", "left_semi").repartition("digest", "id")
    clashes = settle(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("digest"))
    if clashes.isEmpty():
        return found
    clashing = texts.join(clashes, "digest", "left_semi").withColumn("locator", F.input_file_name())
    by_text = clashing.groupBy("text").agg(F.max(F.struct("id", "locator")).alias("kept"), F.count("*").alias("copies"))
    told_apart = clashing.select("id", "digest", "text").join(by_text, "text")
    return found.join(clashes, "digest", "left_anti").unionByName(
        told_apart.select("id", "digest", F.col("kept.id").alias("keep_id"), "copies", "kept.locator")
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without exact duplicates; the rows that stay keep all their columns."""
    kept = duplicates(docs, id_column, text_column, **options).where("id = keep_id").select(F.col("id").alias("_kept"))
    return docs.join(kept, docs[id_column] == kept["_kept"], "left_semi")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text, and how many share that text."""
    found = duplicates(read(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
