"""The most frequent texts of a stream, in small memory of a fixed size.

A summary holds a fixed number of texts with their counts. When there are more,
the count of the first one that doesn't fit is taken off all others and added to
the summary's possible error. So each text's exact count lies between its stored
count and that plus the error, however many different texts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paysight.functions.text import name_key
from paysight.sinks.tables import VersionedTable

# A row without a text holds the number of all texts, and the error.
SUMMARY = StructType([StructField("text", StringType()), StructField("count", LongType()), StructField("error", LongType())])


def merged(summary: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``summary`` with further ``counts`` (``text``, ``count``) taken in, in at most ``size`` rows and one."""
    totals = summary.where("text IS NULL").select("count", "error")
    totals = totals.unionByName(counts.select("count", F.lit(0).cast("long").alias("error")))
    totals = totals.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("all"), F.coalesce(F.sum("error"), F.lit(0)).alias("before"))
    both = summary.where("text IS NOT NULL").select("text", "count").unionByName(counts.select("text", "count"))
    top = both.groupBy("text").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "text").limit(size + 1)
    # At most size + 1 rows from here on.
    row = top.agg(F.sort_array(F.collect_list(F.struct("count", "text")), asc=False).alias("top")).crossJoin(totals)
    surplus = F.when(F.size("top") > size, F.element_at("top", -1)["count"]).otherwise(0)
    row = row.withColumn("surplus", surplus.cast("long"))
    kept = row.select("surplus", F.explode("top").alias("t")).select("t.text", (F.col("t.count") - F.col("surplus")).alias("count"), F.lit(0).cast("long").alias("error"))
    total = row.select(F.lit(None).cast("string").alias("text"), F.col("all").alias("count"), (F.col("before") + F.col("surplus")).alias("error"))
    return kept.where("count > 0").unionByName(total)


def stream_top_descriptions(adjustments: DataFrame, out: str, checkpoint: str, precision: float = 0.001, trigger_now: bool = True) -> StreamingQuery:
    """Keep a summary of the adjustments' descriptions current; the error stays within ``precision`` of their number.

    Case, white space and Unicode form don't matter; null descriptions are left out. Each micro-batch makes one version of the
    summary from that of the batch before, so a replay after a stop counts nothing twice.
    """
    table = VersionedTable(adjustments.sparkSession, out, SUMMARY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        texts = batch.where("description IS NOT NULL").select(name_key(F.col("description")).alias("text"))
        before = table.read(batch_id) if batch_id else table.spark.createDataFrame([], SUMMARY)
        table.replace(merged(before, texts.groupBy("text").count(), round(1 / precision)).coalesce(1), skip_empty=False, version=batch_id + 1)

    writer = adjustments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if trigger_now else writer.trigger(processingTime="60 seconds")).start()


def read_top_descriptions(spark: SparkSession, out: str, share: float = 0.01) -> DataFrame:
    """Every description with more than ``share`` of all adjustments, with bounds for its count."""
    summary = VersionedTable(spark, out, SUMMARY).read()
    total = summary.where("text IS NULL").select(F.col("count").alias("all"), F.col("error").alias("error_bound"))
    rows = summary.where("text IS NOT NULL").crossJoin(F.broadcast(total))  # one row
    high = F.col("count") + F.col("error_bound")
    return rows.where(high > F.col("all") * share).select(F.col("text").alias("description"), F.col("count").alias("count_low"), high.alias("count_high"))
