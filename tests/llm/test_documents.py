"""Document operators on small rows that the tests make up, against brute force and round trips."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysight.llm import exact_dedup, mixing, passages, personal_data, quality, sentencepiece, simhash
from paysight.llm.graph import join_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size long"


def documents(spark, texts, sources=("a", "b", None)):
    """Made-up documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), -1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    long = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(20)]
    near = [t.replace(t.split()[7], "other", 1) for t in long[:8]]
    return [*long, *near, long[0], long[0].upper(), None, "", "  ", "one", "É one", "é one", " ".join(words * 50)]


def test_exact_duplicates_match_grouping_by_text(spark, texts):
    found = {r["id"]: r for r in exact_dedup.duplicates(documents(spark, texts)).collect()}
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    for i, t in enumerate(lower):
        same = [j for j, other in enumerate(lower) if other == t]
        assert (found[i]["keep_id"], found[i]["copies"]) == (max(same), len(same))


def test_texts_with_one_digest_are_told_apart(spark, texts):
    weak = lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1).cast("binary")
    found = exact_dedup.duplicates(documents(spark, texts), digest=weak).collect()
    strong = exact_dedup.duplicates(documents(spark, texts)).collect()
    assert {(r["id"], r["keep_id"], r["copies"]) for r in found} == {(r["id"], r["keep_id"], r["copies"]) for r in strong}


def test_exact_duplicates_remember_earlier_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "state")
    docs = documents(spark, ["same", "same", "new"])
    exact_dedup.duplicates(docs.where("doc_id = 0"), state_folder=folder).collect()
    later = exact_dedup.duplicates(docs.where("doc_id > 0"), state_folder=folder).collect()
    assert {(r["id"], r["keep_id"], r["copies"]) for r in later} == {(1, 1, 2), (2, 2, 1)}


def test_near_duplicates_match_all_pairs(spark, texts):
    rows = simhash.near_duplicates(documents(spark, texts)).orderBy("id").collect()
    x = np.array([r["fp"] for r in rows], np.int64).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(x[:, None] ^ x) <= 3)
    assert [r["component"] for r in rows] == join_components(np.arange(len(x)), a, b).tolist()


def test_links_in_one_crowded_block_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (700, 4), dtype=np.uint64), axis=1)
    x = np.unique(np.uint64(0x0123456789ABCDEF) ^ flips)
    nodes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(x.view(np.int64))], "node long, fp long")
    edges = simhash.near_links(nodes).collect()
    got = join_components(np.arange(len(x)), np.array([e["a"] for e in edges], int), np.array([e["b"] for e in edges], int))
    a, b = np.nonzero(np.bitwise_count(x[:, None] ^ x) <= 3)
    assert (got == join_components(np.arange(len(x)), a, b)).all()


def test_mix_meets_targets_and_keeps_texts(spark, texts):
    docs = documents(spark, texts)
    sizes = mixing.word_counts(docs)
    targets = mixing.source_targets(sizes)
    plan = mixing.mix_plan(sizes, targets, block_words=4)
    taken = {r["id"]: r["n"] for r in plan.groupBy("id").agg(F.sum(F.col("end") - F.col("start")).alias("n")).collect()}
    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(taken.get(i, 0) <= 2 * size[i] for i in size)
    for r in targets.collect():
        own = sum(n for i, n in taken.items() if ("a", "b", None)[i % 3] == r["source"])
        assert r["target"] <= 2 * r["source_size"] and abs(own - r["target"]) <= 4
    assert sum(r["target"] for r in targets.collect()) == pytest.approx(1.5 * sum(size.values()))
    pieces = mixing.mix(docs, block_words=4).select("doc_id", "text").collect()
    assert all(r["text"] in texts[r["doc_id"]] for r in pieces)
    assert sum(len(r["text"].split()) for r in pieces) == sum(taken.values())


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_block_numbers_are_permuted(spark, size):
    row = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("x")).collect()
    assert sorted(r["x"] for r in row) == list(range(size))


def test_tokens_match_the_library_and_decode_to_the_text(spark, texts):
    library = pytest.importorskip("sentencepiece")
    model = sentencepiece.load()
    texts = [*texts, "a  b\n\n c", "日本 🙂", "\0 x", " ", "1,234.5"]
    docs = documents(spark, texts)
    rows = sentencepiece.decode(sentencepiece.encode(docs, model), model).orderBy("id").collect()
    assert [r["text"] for r in rows] == [t or "" for t in texts]
    wanted = library.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    assert [r["tokens"] for r in rows] == wanted
    pieces = sentencepiece.pieces_of(model)
    assert pieces.decode(pieces.encode("a▁b ▁").tolist()) == "a▁b ▁"


# Made-up personal data and near misses.
PRIVATE = [
    "mail a.b@c.de, x@y.org.z or p@q",
    "10.0.0.256 10.0.0.1 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (555) 010-9999 or +12 3",
    "a@b.c_x@y.z 🙂 +44 20 7946 0958",
    "7 " * 30_000,
    "",
    None,
]


def test_certain_personal_data_matches_python(spark):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    wanted = {
        (i, kind, m.start(), m.end())
        for i, t in enumerate(PRIVATE)
        for kind, (pattern, ok) in checks.items()
        for m in re.finditer(pattern, t or "")
        if ok(m[0])
    }
    found = personal_data.find(documents(spark, PRIVATE)).where("certain").collect()
    assert {(r["id"], r["kind"], r["start"], r["end"]) for r in found} == wanted


def test_quality_is_learned_and_every_text_has_a_score(spark, texts):
    rng = random.Random(3)
    words = ["the", "house", "river", "green", "walks", "slowly", "and"]
    made = [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    made += [" ".join(w.upper() + "!!" for w in rng.choices(words, k=40)) for _ in range(60)]
    docs = documents(spark, [*made, None, "", "x" * 300_000])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    scores = {r["id"]: r["score"] for r in quality.scores(docs, quality.fit(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 123
    assert np.mean([(scores[i] > 0.5) == (i < 60) for i in range(1, 120, 2)]) > 0.95


def test_shared_passages_are_found(spark):
    rng = random.Random(4)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage = fresh(80)
    changed = passage.split()
    changed[40] = "other"
    texts = [f"{fresh(30)} {passage} {fresh(50)}", fresh(200), f"{passage} {fresh(10)}", f"{fresh(5)} {' '.join(changed)}", None, ""]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r["id"] for r in rows} == {0, 2, 3} and {r["component"] for r in rows} == {0}
    at = next(r for r in rows if r["id"] == 0)
    # A fifth of the shingles may differ, so a few words around the passage can belong to it.
    assert abs(at["start"] - 30) <= 6 and abs(at["end"] - 110) <= 6


def test_short_passages_between_different_texts_are_found_whole(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    texts, wanted = [], {}
    for i in range(60):
        passage = fresh(50 + i % 11)
        for _ in range(2):
            before = rng.randint(20, 90)
            wanted[len(texts)] = (before, before + 50 + i % 11)
            texts.append(f"{fresh(before)} {passage} {fresh(rng.randint(20, 90))}")
    rows = {r["id"]: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert {i: r["peer"] for i, r in rows.items()} == {i: i ^ 1 for i in wanted}
    # The words next to a passage may belong to it, as a fifth of the shingles may differ.
    assert all(r["start"] <= wanted[i][0] and wanted[i][1] <= r["end"] for i, r in rows.items())
    assert all(r["start"] >= wanted[i][0] - 5 and r["end"] <= wanted[i][1] + 5 for i, r in rows.items())


def test_copies_are_found_behind_earlier_variants(spark):
    rng = random.Random(6)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts, copies = [], []
    for _ in range(12):
        passage = fresh(50)
        # Parts too short to be alike, which have most signatures of the whole.
        texts += [" ".join(fresh(60) + passage[at : at + 38] + fresh(60)) for at in (0, 4, 8, 12)]
        copies += [" ".join(fresh(60) + passage + fresh(60)) for _ in range(2)]
    found = {(r["id"], r["peer"]) for r in passages.repeated_passages(documents(spark, texts + copies)).collect()}
    first = len(texts)
    assert found == {(first + i, first + (i ^ 1)) for i in range(len(copies))}


def test_alike_stretches_share_a_mark_and_the_words_beside_it():
    rng = random.Random(7)
    total = 0
    while total < 1000:
        one = [f"w{rng.randrange(10**9)}" for _ in range(passages.PASSAGE)]
        other = list(one)
        other[rng.randrange(len(one))] = "other"
        around = [[f"w{rng.randrange(10**9)}" for _ in range(30)] for _ in range(4)]
        words = [passages.word_hashes(" ".join(w).encode()) for w in (one, other)]
        if len(np.intersect1d(*map(passages.shingle_hashes, words))) >= 0.8 * len(np.union1d(*map(passages.shingle_hashes, words))):
            total += 1
            texts = (around[0] + one + around[1], around[2] + other + around[3])
            met = []
            for text in texts:
                mark, _, before, after = passages.marks(passages.word_hashes(" ".join(text).encode()))
                met.append({(m, "before", b) for m, b in zip(mark, before)} | {(m, "after", a) for m, a in zip(mark, after)})
            assert met[0] & met[1]


def test_alike_stretches_match_sets_of_shingles():
    rng = np.random.default_rng(1)
    pairs = []
    for _ in range(200):
        # Few different shingles make texts with many repeats.
        size, kinds = rng.integers(40, 120), rng.choice([8, 60, 10**6])
        one = rng.integers(0, kinds, size).astype(np.uint32)
        other = one.copy()
        other[rng.integers(0, size, rng.integers(0, 12))] = rng.integers(0, kinds)
        pairs.append((one, other))
    numbers = np.repeat(np.arange(len(pairs)), [len(one) for one, _ in pairs])
    found = passages.alike(*(np.concatenate(side) for side in zip(*pairs)), numbers)
    wanted = []
    for one, other in pairs:
        for start in range(len(one)):
            a, b = (set(x[start : start + passages.WIDTH].tolist()) for x in (one, other))
            wanted.append(start + passages.WIDTH <= len(one) and len(a & b) >= 0.8 * len(a | b))
    assert found.tolist() == wanted


def test_chains_of_variants_are_one_group(spark):
    rng = random.Random(8)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for _ in range(60):
        passage = fresh(50)
        # Each variant is alike to the one before it, but not to those before that.
        for at in (None, 10, 25, 40):
            if at:
                passage = [*passage[:at], *fresh(1), *passage[at + 1 :]]
            texts.append(" ".join(fresh(60) + passage + fresh(60)))
    order = rng.sample(range(len(texts)), len(texts))
    rows = passages.repeated_passages(documents(spark, [texts[i] for i in order])).collect()
    groups = {}
    for place, i in enumerate(order):
        groups.setdefault(i // 4, []).append(place)
    assert {r["id"]: r["component"] for r in rows} == {i: min(g) for g in groups.values() for i in g}


def test_texts_with_a_common_line_are_not_sent_pair_by_pair(spark, monkeypatch):
    rng = random.Random(9)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    line, more = fresh(30), fresh(25)
    texts = [" ".join(fresh(40) + line + fresh(60)) for _ in range(60)]
    for at in (20, 45):
        texts.insert(at, " ".join(fresh(40) + line + more + fresh(40)))
    sent, verified = [], passages._verified
    monkeypatch.setattr(passages, "_verified", lambda pairs, shingles: sent.append(pairs.count()) or verified(pairs, shingles))
    monkeypatch.setattr(passages, "TOGETHER", 16, raising=False)
    found = {(r["id"], r["peer"]) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(20, 45), (45, 20)}
    assert sum(sent) < 16 * len(texts)


def test_members_with_equal_stretches_are_not_compared_with_each_other(monkeypatch):
    rng = np.random.default_rng(10)
    fresh = lambda *shape: rng.integers(1, 1 << 32, shape, "<u4")
    texts = fresh(600, passages.AROUND)
    # Ten passages of 50 words around the mark, each in 60 of the made-up texts.
    texts[:, 20 : 20 + passages.WIDTH] = np.repeat(fresh(10, passages.WIDTH), 60, 0)
    ids = np.arange(600)
    compared, alike = [], passages.alike
    monkeypatch.setattr(passages, "alike", lambda a, b, pair: compared.append(len(a) // passages.AROUND) or alike(a, b, pair))
    columns = (pa.array(x) for x in (ids, np.full(600, passages.REACH), -1 - ids, [t.tobytes() for t in texts]))
    rows = pa.Table.from_batches(passages._among(*columns, np.array([600]))).to_pylist()
    assert {(r["id"], r["start"], r["stop"]) for r in rows} == {(i, 15, 25) for i in range(600)}  # a fifth of the shingles may differ
    root = join_components(ids, *(np.array([r[side] for r in rows]) for side in ("id", "peer")))
    assert root.tolist() == (ids // 60 * 60).tolist()
    assert sum(compared) < 2 * 600


def test_only_texts_that_meet_others_are_hashed(spark):
    docs = documents(spark, [f"made up text {i}" for i in range(300)]).select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    ids = docs.where("id % 7 = 3").select("id")
    found = passages._shingles(docs, ids).collect()
    assert sorted(r["id"] for r in found) == list(range(3, 300, 7))


def test_operators_take_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_dedup.duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert personal_data.find(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert sentencepiece.encode(docs, sentencepiece.load()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.scores(docs, quality.fit(docs, labels)).count() == 0


def test_fingerprint_of_a_short_text_is_its_only_shingle(spark):
    import xxhash

    assert simhash.fingerprint(b"Two  WORDS") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0
    row = spark.sql("select xxhash64('two words') h").first()
    assert row["h"] == np.uint64(xxhash.xxh64_intdigest(b"two words", 42)).astype(np.int64)
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    # Made-up numbers; the card number is a well-known test number.
    texts = ["card 4111 1111 1111 1111 here", "order 1234 5678 9012 3456 here", "call +49 30 1234567 now", "part 12-34-56-78 now"]
    rows = personal_data.settle(personal_data.proposals(documents(spark, [texts[i % 4] for i in range(400)])))
    learned, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    personal_data.added_spans(rows)
    assert sum(learned) == rows.where("kind LIKE 'wide_%'").count() > 0
