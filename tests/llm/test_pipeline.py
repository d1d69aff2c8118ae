"""The corpus pipeline over small tables, with documents that each stage has to drop or keep."""

import corpus_pipeline
from paysight.llm import mixing, quality, sentencepiece
from tests.compare import data_dir


def test_every_byte_reaches_the_filters():
    for size in range(1, 40):
        text = quality.padded(bytes(range(1, size + 1)))
        starts = range(0, len(text) - quality.WIDTH + 1, quality.STRIDE)
        assert {text[i] for at in starts for i in range(at, at + quality.WIDTH)} >= set(range(1, size + 1))


def test_mix_keeps_its_order_and_any_column(spark, scratch_dir):
    rows = [(i, "abc"[i % 3], " ".join(f"{i}.{n}" for n in range(i % 90)), i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _id long, piece string").withColumnRenamed("piece", "doc")
    options = {"block_words": 16, "shard_blocks": 64}
    mixing.mix(docs, **options).write.parquet(scratch_dir + "/mix")
    mixed = spark.read.parquet(scratch_dir + "/mix")
    assert mixed.columns == docs.columns and mixed.where("doc_id != _id OR doc != 'x'").isEmpty()
    sizes = mixing.word_counts(docs)
    plan = mixing.mix_plan(sizes, mixing.source_targets(sizes), **options).orderBy("shard", "place", "offset").collect()
    shards = {}
    for p in plan:
        shards.setdefault(p.shard, []).append(" ".join(f"{p.id}.{n}" for n in range(p.start, p.end)))
    written = " ".join(r.text.strip() for r in mixed.collect())
    assert len(shards) > 3 and all(" ".join(pieces) in written for pieces in shards.values())


def test_tokens_hold_the_mixed_documents(spark):
    root = data_dir("sf0.001")
    tokens = corpus_pipeline.run(spark, root)
    texts = {r.text for r in spark.read.parquet(root + "/documents.parquet").select("text").collect() if r.text}
    pieces = [r.text for r in sentencepiece.decode(tokens.withColumnRenamed("doc_id", "id"), sentencepiece.load()).limit(50).collect()]
    assert pieces and all(any(piece in text for text in texts) for piece in pieces)
