"""Clean-up of versions and logs, and the summary of frequent texts, on made-up rows."""

import os
import random
from collections import Counter
from datetime import timedelta

from pyspark.sql.types import LongType, StructField, StructType

from paysight.plans import streams
from paysight.schemas import ADJUSTMENTS
from paysight.sinks.tables import KeyedLog, VersionedTable
from paysight.sources.tables import Tables
from paysight.streaming import frequent, jobs
from tests.compare import data_dir

ROW = StructType([StructField("k", LongType()), StructField("v", LongType())])


def test_only_own_old_versions_go(spark, scratch_dir):
    first, second = VersionedTable(spark, scratch_dir, ROW), VersionedTable(spark, scratch_dir, ROW)
    first.replace(spark.createDataFrame([(1, 0)], ROW), published_at="2024-01-01")
    for day in range(2, 6):
        second.replace(spark.createDataFrame([(1, day)], ROW), published_at=f"2024-01-0{day}")
    assert second.clean_up(timedelta(days=2), "2024-01-05") == [2]
    assert second.clean_up(timedelta(0), "2024-02-01") == [3, 4] and second.clean_up(timedelta(0), "2024-02-01") == []
    assert [r.v for r in second.read().collect()] == [5]
    assert [r.v for r in first.read(1).collect()] == [0]


def test_merged_parts_of_a_log_go(spark, scratch_dir):
    log = KeyedLog(spark, scratch_dir, ROW, ["k"])
    for batch in range(3):
        log.append(spark.createDataFrame([(batch, batch), (9, batch)], ROW), batch)
    log.compact()
    log.append(spark.createDataFrame([(9, 3)], ROW), 3)
    log.clean_up()
    assert sorted(n for n in os.listdir(log.log_path) if n.startswith("batch")) == ["batch_id=3"]
    assert sorted(map(tuple, log.read().collect())) == [(0, 0), (1, 1), (2, 2), (9, 3)]
    log.compact()
    log.clean_up(timedelta(0))
    assert sorted(map(tuple, log.read().collect())) == [(0, 0), (1, 1), (2, 2), (9, 3)]


def test_frequent_texts_within_their_bounds(spark, scratch_dir):
    draw = random.Random(4)
    texts = ["Fee  refund"] * 300 + ["fee refund "] * 200 + ["chargeback"] * 90 + [f"case {draw.randrange(3000)}" for _ in range(2000)] + [None] * 50
    draw.shuffle(texts)
    folder = os.path.join(scratch_dir, "in")
    rows = [(i, 1, text, 1, None) for i, text in enumerate(texts)]
    names = ["adjustment_id", "merchant_id", "description", "amount", "created_at"]
    for at in range(0, len(rows), 700):
        part = spark.createDataFrame(rows[at : at + 700], "adjustment_id long, merchant_id long, description string, amount int, created_at timestamp")
        part.select(*[part[n].cast(ADJUSTMENTS[n].dataType) for n in names]).coalesce(1).write.mode("append").parquet(folder)
        stream = jobs.file_stream(spark, folder, ADJUSTMENTS)  # a restart for each part
        jobs.run(frequent.stream_top_descriptions(stream, scratch_dir + "/out", scratch_dir + "/chk", precision=0.01))
    exact = Counter(" ".join(t.lower().split()) for t in texts if t)
    total = sum(exact.values())
    found = {r.description: r for r in frequent.read_top_descriptions(spark, scratch_dir + "/out", share=0.03).collect()}
    assert set(found) == {"fee refund", "chargeback"}
    for text, row in found.items():
        assert row.count_low <= exact[text] <= row.count_high and row.count_high - row.count_low <= 0.01 * total
    assert VersionedTable(spark, scratch_dir + "/out", frequent.SUMMARY).read().count() <= 101


def test_frequent_descriptions_of_a_table(spark):
    root = data_dir("sf0.01")
    texts = [r[0] for r in Tables(spark, root).adjustments.select(frequent.name_key(frequent.F.col("description"))).collect()]
    exact = Counter(t for t in texts if t is not None)
    total = sum(exact.values())
    found = {r.description: (r.count_low, r.count_high) for r in streams.stream_top_descriptions(spark, root).collect()}
    assert {t for t, n in exact.items() if n > total / 100} <= set(found)
    assert all(low <= exact[t] <= high and exact[t] >= 0.009 * total for t, (low, high) in found.items())
