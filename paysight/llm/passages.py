"""Passages that repeat, exactly or nearly, across documents.

Two stretches of 50 words with 0.8 of their 5-word shingles in common differ in about one place, so
they have a run of 25 words or more in common. A hash over the 12-word shingles gives each run of 25 words
a smallest one. The runs for which one shingle is the smallest form a compact window: from after the
last smaller hash before it to before the next one after it, that is, its subtree in the Cartesian tree of the
hashes. Copies of a run fall into windows of the same shingle, whatever stands around them.

A common run also goes on for 7 words or more on one side of that shingle, so documents meet only
where they agree in it and in the words next to it on that side. Windows of two documents at one distance
are joined into intervals, and each stretch in them is compared before it is reported.

Every document is first compared with one that stands for its meeting. Where this leaves documents apart, the
words around the mark of all of them are brought together, and they are compared there, without sending texts pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysight.llm.common import read, settle, whole_text
from paysight.llm.graph import connected_components, join_components
from paysight.session import run_folder

SHINGLE, PASSAGE, ALIKE = 5, 50, 0.8  # words, words, share of common shingles
WIDTH = PASSAGE - SHINGLE + 1  # shingles in a stretch
COMMON, ANCHOR = PASSAGE // 2, 12  # words in a row that alike stretches share, words of the shingles that mark them
BESIDE = (COMMON - ANCHOR + 1) // 2  # words that a common run has on one side of its mark at least
PART = 512  # shingles; texts are compared in parts of about this size
REACH = PASSAGE - ANCHOR  # words from the first stretch that holds a mark to the mark
AROUND = REACH + WIDTH  # shingles in all stretches that hold a mark
TOGETHER, PIVOTS = 1024, 16  # documents of a meeting that are brought together; those that all others are compared with at first
SLOTS = 1024  # shingles are told apart by as many slots before they are compared
WEIGHTS = np.random.default_rng(1).integers(1, 1 << 63, AROUND, np.uint64)  # of the shingles in the hash of a stretch
BITS = 1 << 24  # ids of documents that meet others are told apart by as many bits before texts are dealt out
CELL = 8  # words; places of passages already found are kept in cells of this size
PLACE = np.uint64((1 << 24) - 1)  # the low bits of a hash give way to the shingle's place


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word (A-Z lower-cased)."""
    return np.array([xxhash.xxh64_intdigest(w) for w in text.lower().split()], np.uint64)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of the shingle of ``size`` words that starts at each word; none if there are fewer words."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size if len(out) else 0):
        out = (out ^ words[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row: constant over the positions of a compact window."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[: len(out) - step], out[step:])
        reach += step
    return out


def marks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingle of each compact window: its hash, its place, and hashes of the words before and after it.

    The last two are 0 where the text has fewer than ``BESIDE`` words on that side.
    """
    hashes = shingle_hashes(words, ANCHOR)
    if len(words) < PASSAGE:
        return hashes[:0], *[np.empty(0, np.int32)] * 3
    least = smallest(hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), COMMON - ANCHOR + 1)
    places = (least[np.concatenate([[True], least[1:] != least[:-1]])] & PLACE).astype(np.int32)
    # Where a few words are repeated over and over, only the first and last of many equal marks are needed.
    turns = np.concatenate([[True], hashes[places[1:]] != hashes[places[:-1]], [True]])
    places = places[turns[1:] | turns[:-1]]
    near = np.pad(shingle_hashes(words, BESIDE).astype(np.uint32).view(np.int32) | 1, (BESIDE, ANCHOR + BESIDE))
    return hashes[places], places, near[places], near[places + ANCHOR + BESIDE]


def _sums(marked: np.ndarray) -> np.ndarray:
    """How many places of each stretch are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[WIDTH:] - total[:-WIDTH]


def alike(a: np.ndarray, b: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Whether the stretches that start at each place of ``a`` and ``b`` are alike.

    Both hold the shingles of many pairs of texts, one after the other; ``pair`` numbers them. A stretch lies within one pair.
    """
    if len(a) < WIDTH:
        return np.zeros(len(a), bool)
    whole = pair[WIDTH - 1 :] == pair[: len(pair) - WIDTH + 1]
    found = whole & (_sums(a == b) == WIDTH)
    # Different shingles of a stretch that the other text lacks altogether: where there are too many, the rest need no comparison.
    one, other = (np.unique(pair.astype(np.uint64) << np.uint64(32) | x, return_index=True) for x in (a, b))
    lacking = []
    for (own, first), (theirs, _) in ((one, other), (other, one)):
        alone = np.zeros(len(a), bool)
        alone[first[~np.isin(own, theirs, assume_unique=True)]] = True
        lacking.append(_sums(alone))
    most = (1 - ALIKE) * (WIDTH - np.maximum(*lacking)) + 1e-6
    rest = np.flatnonzero(whole & ~found & (ALIKE * (lacking[0] + lacking[1]) <= most))
    views = [np.lib.stride_tricks.sliding_window_view(x, WIDTH) for x in (a, b)]
    count = lambda x: 1 + (np.diff(np.sort(x, 1), axis=1) != 0).sum(1)
    for some in np.split(rest, range(1 << 14, len(rest), 1 << 14)):
        left, right = (view[some] for view in views)
        either = count(np.concatenate([left, right], 1))
        found[some] = count(left) + count(right) - either >= ALIKE * either
    return np.pad(found, (0, WIDTH - 1))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet, which takes a third of a checkpoint's space."""
    folder = run_folder(df.sparkSession, "passages")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _marks(docs: DataFrame) -> DataFrame:
    """``mark``, ``id``, ``place``, ``before``, ``after`` of each compact window."""

    def work(batches):
        for batch in batches:
            found = [
                (mark.view(np.int64), np.full(len(mark), key), *rest)
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for mark, *rest in [marks(word_hashes(text))]
            ]
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "id", "place", "before", "after"])

    return docs.mapInArrow(work, "mark long, id long, place int, before int, after int")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, ``shingles`` (half of each hash, which is enough to tell those of two stretches apart) of documents in ``ids``.

    A bit for each hash of an id, at most 2 MB in all, keeps most other texts from being hashed and dealt out.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(BITS)).alias("bit")
    words = ids.select(bit).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))"))
    words, values = (column.to_numpy() for column in words.toArrow().columns)
    known = np.zeros(BITS // 64, np.int64)
    known[words] = values

    def work(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(known[at // 64] >> at % 64 & 1 == 1))
            made = [shingle_hashes(word_hashes(text)).astype("<u4").tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["id", "shingles"])

    return docs.select("id", "text", bit).mapInArrow(work, "id long, shingles binary").join(ids, "id", "left_semi")


def _meetings(docs: DataFrame) -> DataFrame:
    """``meeting``, ``id``, ``place``: marks that several documents have with the same words before or after them.

    ``other`` is the ``id`` and ``place`` of the document that stands for the meeting.
    """
    # Both uses of the marks, and of the meetings, read all columns, so that Spark deals them out only once.
    found = _marks(docs).repartition("mark")
    shared = found.groupBy("mark").agg(F.min("id").alias("first"), F.max(F.struct("id", "place", "before", "after")).alias("last"))
    found = _stored(found.join(shared.where("first < last.id").select("mark"), "mark"))
    sides = F.array(*(F.when(F.col(c) != 0, F.xxhash64("mark", F.lit(c), c)) for c in ("before", "after")))
    found = found.select(F.explode(sides).alias("meeting"), "id", "place").where("meeting is not null")
    found = found.repartition("meeting")
    member = F.struct(F.xxhash64("id").alias("order"), "id", "place")
    shared = found.groupBy("meeting").agg(F.min(member).alias("member"), F.min("id").alias("first"), F.max("id").alias("last"))
    standing = shared.where("first < last").select("meeting", F.struct("member.id", "member.place").alias("other"))
    return _stored(found.join(standing, "meeting"))


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``id``, ``start``, ``stop``, ``peer``: alike stretches around the meetings of ``id`` and ``other``, seen from both sides."""
    shift = F.col("other.place") - F.col("place")
    low = F.greatest(F.col("place") - REACH, -shift, F.lit(0))
    pairs = pairs.select("id", F.col("other.id").alias("peer"), shift.alias("shift"), low.alias("low"), F.col("place").alias("high"))
    # Meetings of one pair of documents that lie near each other are compared in one go.
    near = pairs.where("low <= high").groupBy("id", "peer", "shift", F.floor(F.col("low") / 256).alias("near"))
    near = near.agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("near")
    # So are intervals at different distances, which texts with repeats have many of: each part of a text is sent once.
    there = F.col("low") + F.col("shift")
    parts = near.groupBy("id", "peer", F.floor(F.col("low") / PART).alias("part"), F.floor(there / PART).alias("there"))
    pairs = parts.agg(
        F.min("low").alias("own_at"),
        F.max("high").alias("own_to"),
        F.min(there).alias("other_at"),
        F.max(F.col("high") + F.col("shift")).alias("other_to"),
        F.collect_list("low").alias("low"),
        F.collect_list("high").alias("high"),
        F.collect_list("shift").alias("shift"),
    )
    pairs = _stored(pairs.drop("part", "there"))
    shingles = shingles.repartition("id")  # once for both sides of the pairs
    cut = lambda side: F.substring("shingles", 4 * F.col(f"{side}_at") + 1, 4 * (F.col(f"{side}_to") - F.col(f"{side}_at") + WIDTH))
    own = pairs.join(shingles, "id").select(*pairs.columns, cut("own").alias("own"))
    both = own.join(shingles.withColumnRenamed("id", "peer"), "peer")
    both = both.select("id", "peer", "own_at", "other_at", "low", "high", "shift", "own", cut("other").alias("other"))
    return _stored(both.mapInArrow(_compare, "id long, start int, stop int, peer long"))


def _compare(batches):
    """Alike stretches of each pair of parts, as rows of both texts."""
    for batch in batches:
        waiting, size = [], 0
        for key, peer, own_at, other_at, lows, highs, shifts, own, other in zip(*(column.to_pylist() for column in batch.columns)):
            own, other = np.frombuffer(own, "<u4"), np.frombuffer(other, "<u4")
            for low, high, shift in zip(lows, highs, shifts):
                a = own[low - own_at : high - own_at + WIDTH]
                b = other[low + shift - other_at : high + shift - other_at + WIDTH]
                length = min(len(a), len(b))
                if length >= WIDTH:
                    waiting.append((key, peer, low, shift, length, a[:length], b[:length]))
                    size += length
            if size > 1 << 20:
                yield _compared(waiting)
                waiting, size = [], 0
        if waiting:
            yield _compared(waiting)


def _compared(waiting: list[tuple]) -> pa.RecordBatch:
    keys, peers, lows, shifts, lengths, a, b = zip(*waiting)
    pair = np.repeat(np.arange(len(lengths)), lengths)
    found = alike(np.concatenate(a), np.concatenate(b), pair)
    return _of_both(found, pair, np.array(keys), np.array(peers), np.array(lows) - np.cumsum(lengths) + lengths, np.array(shifts))


def _of_both(found: np.ndarray, pair: np.ndarray, keys: np.ndarray, peers: np.ndarray, offsets: np.ndarray, shifts: np.ndarray):
    """Runs of places marked in ``found`` as rows of both texts of their pair.

    A pair's offset leads from places in ``found`` to those in its first text, its shift from there to the second.
    """
    edges = np.diff(found.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0) - 1
    of = pair[first]
    key, peer, shift, start, stop = keys[of], peers[of], shifts[of], first + offsets[of], last + offsets[of]
    columns = [(key, peer), (start, start + shift), (stop, stop + shift), (peer, key)]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(columns, types)], ["id", "start", "stop", "peer"])


def _together(left: DataFrame, shingles: DataFrame, parts: Column) -> DataFrame:
    """``id``, ``start``, ``stop``, ``peer``: alike stretches among the documents that are in one of the ``parts`` of a meeting."""
    low = F.greatest(F.col("place") - REACH, F.lit(0))
    around = F.substring("shingles", 4 * low + 1, 4 * (F.col("place") - low + WIDTH))
    rows = left.withColumn("parts", parts).join(shingles, "id").select("meeting", "parts", "id", "place", "group", around.alias("around"))
    rows = rows.select("meeting", F.explode("parts").alias("part"), F.struct("id", "place", "group", "around").alias("member"))
    members = rows.groupBy("meeting", "part").agg(F.sort_array(F.collect_list("member")).alias("members")).select("members")
    return _stored(members.mapInArrow(_compare_together, "id long, start int, stop int, peer long"))


def _compare_together(batches):
    """Alike stretches among the members of each row."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        # Rows are taken in portions of about 16,384 members.
        cuts = np.flatnonzero(np.diff(ends >> 14)) + 1
        for some in np.split(np.arange(len(sizes)), cuts):
            if len(some):
                members = batch.column(0).slice(some[0], len(some)).flatten()
                yield from _among(*(members.field(i) for i in range(4)), sizes[some])


def _first(*keys: np.ndarray) -> np.ndarray:
    """For each row, the first one with the same ``keys``."""
    sort = np.lexsort(keys)
    new = np.concatenate([[True], np.any([key[sort[1:]] != key[sort[:-1]] for key in keys], 0)])
    out = np.empty(len(sort), np.int64)
    out[sort] = sort[new][np.cumsum(new) - 1]
    return out


def _among(ids: pa.Array, places: pa.Array, groups: pa.Array, around: pa.Array, sizes: np.ndarray):
    """Alike stretches among members of meetings that have ``sizes`` members each and follow one another.

    Members that have a stretch in common word for word find each other by its hash. What is in different groups after that is compared
    with a few of its meeting, then with twice as many, as long as it stays apart.
    """
    ids, places, groups = (column.to_numpy() for column in (ids, places, groups))
    # Shingles with the marks in one column; 0 stands for those before and after the text.
    before = np.maximum(REACH - places, 0)
    rows = [(bytes(4 * n) + text).ljust(4 * AROUND, b"\0") for n, text in zip(before.tolist(), around.to_pylist())]
    texts = np.frombuffer(b"".join(rows), "<u4").reshape(-1, AROUND)
    after = before + np.array([len(text) // 4 for text in around.to_pylist()], np.int64)
    meeting = np.repeat(np.arange(len(sizes)), sizes)
    root = _first(groups, meeting)

    def compared(one, other):
        """Alike stretches of the members ``one`` and ``other``, whose groups become one."""
        nonlocal root
        for one, other in np.split(np.stack([one, other]), range(1 << 13, len(one), 1 << 13), 1):
            pair = np.repeat(np.arange(len(one)), AROUND)
            start = np.arange(AROUND)
            whole = start >= np.maximum(before[one], before[other])[:, None]
            whole &= start + WIDTH <= np.minimum(after[one], after[other])[:, None]
            found = alike(texts[one].ravel(), texts[other].ravel(), pair) & whole.ravel()
            offsets = places[one] - REACH - AROUND * np.arange(len(one))
            yield _of_both(found, pair, ids[one], ids[other], offsets, places[other] - places[one])
            linked = found.reshape(-1, AROUND).any(1)
            root = join_components(root, one[linked], other[linked])

    sums = np.pad(np.cumsum(texts * WEIGHTS, 1), ((0, 0), (1, 0)))
    for start in range(AROUND - WIDTH + 1):
        equal = sums[:, start + WIDTH] - sums[:, start]
        other = _first(equal, meeting)
        # A text that repeats itself is compared with the last one instead.
        other = np.where(ids == ids[other], len(ids) - 1 - _first(equal[::-1], meeting[::-1])[::-1], other)
        # The outermost and middle stretches also tell how far the passages of members that are linked already go.
        wanted = (root != root[other]) | (start % (REACH // 2) == 0)
        one = np.flatnonzero(wanted & (ids != ids[other]))
        if len(one):
            yield from compared(one, other[one])

    # Members of one group with the same words have the same in common with others, so one of them is enough.
    left = _first(sums[:, -1], root) == np.arange(len(ids))
    left = np.flatnonzero(left & np.isin(meeting, meeting[root != root[_first(meeting)]]))
    if not len(left):
        return
    sizes = np.unique(meeting[left], return_counts=True)[1]
    own = texts[left]
    order = np.argsort(own, 1, kind="stable")
    values = np.take_along_axis(own, order, 1)
    new = np.ones(own.shape, bool)
    np.put_along_axis(new, order[:, 1:], values[:, 1:] != values[:, :-1], 1)
    new &= own != 0
    slots = (own % SLOTS).astype(np.int32)
    has = np.zeros((len(own), SLOTS), bool)
    has[np.arange(len(own))[:, None], slots] = True

    def lacking(one, other):
        """How many different shingles of each stretch of ``one`` are certainly not in ``other``."""
        total = np.cumsum(new[one] & ~has[other[:, None], slots[one]], 1, dtype=np.int16)
        return total[:, WIDTH - 1 :] - np.pad(total[:, : AROUND - WIDTH], ((0, 0), (1, 0)))

    begin, size = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
    at, to = 0, PIVOTS
    while at < sizes.max():
        near = []
        for pivot in range(at, min(to, int(sizes.max()))):
            one = np.flatnonzero((pivot < size) & (np.arange(len(left)) > begin + pivot))
            other = begin[one] + pivot
            apart = (root[left[one]] != root[left[other]]) & (ids[left[one]] != ids[left[other]])
            one, other = one[apart], other[apart]
            for some in np.split(np.arange(len(one)), range(1 << 13, len(one), 1 << 13)):
                a, b = lacking(one[some], other[some]), lacking(other[some], one[some])
                may = (ALIKE * (a + b) <= (1 - ALIKE) * (WIDTH - np.maximum(a, b)) + 1e-6).any(1)
                near.append(np.stack([one[some][may], other[some][may]]))
        yield from compared(*left[np.concatenate(near, 1)])
        at, to = to, 2 * to


def _groups(found: DataFrame) -> DataFrame:
    return connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))


def _unsettled(meetings: DataFrame, found: DataFrame, compared: int) -> DataFrame:
    """Meetings of more than ``compared`` documents that are not all in one group yet.

    Each row has its ``group``, the number of ``rows`` of its meeting and the group that ``most`` of them are in, with their number.
    A document whose words there are in no passage so far counts as a group of its own.
    """
    cells = F.sequence(F.floor(F.col("start") / CELL), F.floor((F.col("stop") + PASSAGE - ANCHOR) / CELL))
    known = found.join(_groups(found).withColumnRenamed("node", "id"), "id").select("id", "component", F.explode(cells).alias("cell"))
    known = known.groupBy("id", "cell").agg(F.min("component").alias("component"))
    placed = meetings.select("meeting", "id", "place", F.floor(F.col("place") / CELL).alias("cell")).join(known, ["id", "cell"], "left")
    placed = _stored(placed.select("meeting", "id", "place", F.coalesce("component", -1 - F.col("id")).alias("group")))
    # Both uses read all columns, so that Spark deals the rows out only once.
    placed = placed.repartition("meeting")
    sizes = placed.groupBy("meeting", "group").agg(F.expr("count(id, place)").alias("rows"))
    sizes = sizes.groupBy("meeting").agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", "group")).alias("most"))
    return _stored(placed.join(sizes.where(f"most.rows < rows and rows > {compared}"), "meeting"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``start``, ``end`` (words, end exclusive), ``peer``, ``component`` of each repeated passage.

    ``peer`` is a document that has the passage, too, and ``component`` the smallest id among the
    documents that share passages, directly or through others. A passage has 50 words or more and at least 0.8
    of its 5-word shingles in common with the peer's. Touching stretches are one passage. Where one text
    repeats a few words far longer than the other, its ends count and its middle may not. Ids are not null and unique;
    null and short texts have no passages.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).cast("binary").alias("text"))
    left = _meetings(texts)
    shingles = settle(_shingles(texts, _stored(left.select("id").distinct())))

    # Every document is compared with one that stands for the meeting.
    found = _verified(left.where("id != other.id"), shingles)

    # Those that are still apart are compared with all in their part of the meeting.
    left = _unsettled(left, found, compared=2)
    count = lambda rows: F.ceil(rows / TOGETHER)
    part = lambda parts: F.pmod(F.xxhash64("id", "place"), parts)
    found = found.union(_together(left, shingles, F.array(part(count(F.col("rows"))))))

    # In larger meetings, at last, each part of those outside the largest group meets each part of all.
    left = _unsettled(left, found, compared=TOGETHER)
    few, all_ = count(F.col("rows") - F.col("most.rows")), count(F.col("rows"))
    pairs = F.transform(F.sequence(F.lit(0), few - 1), lambda n: n * all_ + part(all_))
    outside = F.transform(F.sequence(F.lit(0), all_ - 1), lambda n: part(few) * all_ + n)
    pairs = F.when(F.col("group") == F.col("most.group"), pairs).otherwise(F.array_union(pairs, outside))
    found = found.union(_together(left, shingles, pairs))
    groups = _groups(found)

    # Stretches that touch or overlap are one passage.
    true = found.select("id", "start", (F.col("stop") + PASSAGE).alias("end"), "peer")
    order = W.partitionBy("id").orderBy("start", "end", "peer")
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    parts = true.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
    parts = parts.withColumn("part", F.sum("apart").over(order.rowsBetween(W.unboundedPreceding, 0)))
    merged = parts.groupBy("id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("peer").alias("peer"))
    return merged.join(groups, F.col("id") == F.col("node")).select("id", "start", "end", "peer", "component")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated passage of the documents, with a document that shares it and the group they belong to."""
    found = repeated_passages(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "end", F.col("peer").alias("peer_id"), F.col("component").alias("component_id"))
