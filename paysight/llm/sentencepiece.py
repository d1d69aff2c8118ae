"""SentencePiece encoding and decoding with a given model file.

An Aho-Corasick automaton over all pieces runs once over the text. At each
position its output links name every piece that ends there, and each of them
may improve the best score of a segmentation up to that position (Viterbi).

For a unigram model the best segmentation has the highest sum of scores. For a
BPE model the scores say which pair merges first, so a piece may only follow
one from which merging would have kept it apart; then exactly one segmentation
is left, the one that merging gives. Characters without a piece become bytes.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.common import read, whole_text

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NORMAL, UNKNOWN, USER_DEFINED, BYTE, BPE = 1, 2, 4, 6, 2
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1 << 18  # words, and pairs of pieces, that a worker keeps the answer for: some 100 MB
ROWS_AT_ONCE = 500


def fields(message: bytes):
    """Number and value of each field of a protocol buffers message."""

    def varint(at):
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value, at

    at = 0
    while at < len(message):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ((8 if key & 7 == 1 else 4), at)
            value, at = message[at : at + size], at + size
        yield key >> 3, value


class Pieces:
    """The vocabulary of a model, ready to encode and decode."""

    def __init__(self, model: bytes):
        parts = list(fields(model))
        found = [dict(fields(v)) for k, v in parts if k == 1]
        self.names = [p[1].decode() for p in found]
        self.scores = [struct.unpack("<f", p.get(2, b"\0" * 4))[0] for p in found]
        kinds = [p.get(3, NORMAL) for p in found]
        self.merges = next((dict(fields(v)).get(3, 1) for k, v in parts if k == 2), 1) == BPE
        self.ids = {name: i for i, name in enumerate(self.names) if kinds[i] in (NORMAL, USER_DEFINED)}
        self.unknown = kinds.index(UNKNOWN)
        self.bytes = {int(self.names[i][1:-1], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
        self.lowest = min(self.scores[i] for i in self.ids.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}  # what a piece is merged from
        for name, i in self.ids.items():
            if not self.merges or self.merged(name) == [name]:
                self.automaton.add_word(name, (len(name), i))
        rank = lambda name: -self.scores[self.ids[name]] if name in self.halves else -np.inf
        # Pieces that don't come after all that they are merged from, such as runs of white space with one score.
        self.unordered: set[str] = set()
        for name in sorted(self.halves, key=len):
            halves = self.halves[name]
            if rank(name) <= max(map(rank, halves)) or not self.unordered.isdisjoint(halves):
                self.unordered.add(name)
        self.edges: tuple[dict[str, list], dict[str, list]] = {}, {}
        self.automaton.make_automaton()
        self.spelled = [n.replace(SPACE, " ").encode() for n in self.names]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        # No piece spans a white-space mark after other characters, or a line break, so texts may be cut there.
        crossed = any(SPACE in n.lstrip(SPACE) or ("\n" in n and len(n) > 1) for n in self.ids)
        self.cut = re.compile("(?s).+" if crossed else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first, until no pair is a piece."""
        parts = list(text)
        while True:
            found = [(-self.scores[i], at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not found:
                return parts
            at = min(found)[1]
            if len(parts) == 2:
                self.halves[text] = parts[0], parts[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def edge(self, name: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece (0: left, 1: right) while it is merged, each with the rank that ends it."""
        known = self.edges[side].get(name)
        if known is None:
            parts = [(name, np.inf)]
            while parts[-1][0] in self.halves:
                last = parts[-1][0]
                parts.append((self.halves[last][side], -self.scores[self.ids[last]]))
            known = self.edges[side][name] = parts[::-1]
        return known

    def kept_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never joins what meets at their border.

        A pair there is merged if its turn comes before either part is merged with its own side; of equals the left one is first.
        """
        if left in self.unordered or right in self.unordered:
            return self.merged(left + right) == [left, right]
        ends, starts, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (one, one_until), (other, other_until) = ends[i], starts[j]
            joined = self.ids.get(one + other)
            if joined is not None and -self.scores[joined] < one_until and -self.scores[joined] <= other_until:
                return False
            if one_until == other_until == np.inf:
                return True
            if one_until <= other_until:
                i += 1
            else:
                j += 1

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves ``right`` as it is after ``left`` (-1: at the start)."""
        if left in (-1, self.unknown):
            return True
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left << 32 | right] = self.kept_apart(self.names[left], self.names[right])
        return known

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation, in one pass over the word."""
        last, start = self.merged_ends(word) if self.merges else self.scored_ends(word)
        out, at = [], len(word)
        while at:
            if last[at] == self.unknown and self.bytes:
                out += [self.bytes[b] for b in reversed(word[start[at] : at].encode())]
            else:
                out.append(last[at])
            at = start[at]
        return out[::-1]

    def merged_ends(self, word: str) -> tuple[list[int], list[int]]:
        """For each position the piece that ends there, and where it begins.

        Only one piece may end at a position, whatever its score, so the first that may follow is it.
        """
        last, start = [self.unknown] * (len(word) + 1), list(range(-1, len(word)))
        last[0], pairs, found = -1, self.pairs, -1
        for end, (size, i) in self.automaton.iter(word):
            if end == found:
                continue
            left = last[end + 1 - size]
            known = pairs.get(left << 32 | i)
            if known or (known is None and self.may_follow(left, i)):
                last[end + 1], start[end + 1], found = i, end + 1 - size, end
        return last, start

    def scored_ends(self, word: str) -> tuple[list[int], list[int]]:
        """For each position the last piece of the segmentation up to there with the highest sum of scores, and where it begins."""
        ends: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best, last, start = [0.0], [-1], [0]
        for end, pieces in enumerate(ends, 1):
            top, piece, begin, known = -np.inf, self.unknown, end - 1, False
            for size, i in pieces:
                known = known or size == 1
                score = best[end - size] + self.scores[i]
                if score > top:
                    top, piece, begin = score, i, end - size
            if not known and best[end - 1] + self.lowest >= top:
                top, piece, begin = best[end - 1] + self.lowest, self.unknown, end - 1
            best.append(top)
            last.append(piece)
            start.append(begin)
        return last, start

    def packed(self, text: str) -> bytes:
        out = []
        for word in self.cut.findall(text):
            ids = self.words.get(word)
            if ids is None:
                if 2 * len(self.words) >= REMEMBERED:  # words not seen since the last time are forgotten
                    self.words, self.older = {}, self.words
                ids = self.older.get(word) or array("i", self.segment(word)).tobytes()
                self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which starts with a white-space mark; none for an empty text.

        The mark itself, where it stands in the text, is written in bytes to tell it from a space.
        """
        if not text:
            return np.empty(0, np.int32)
        mark = np.array([self.bytes.get(b, self.unknown) for b in SPACE.encode()], np.int32).tobytes()
        first, *more = [part.replace(" ", SPACE) for part in text.split(SPACE)]
        parts = [self.packed(SPACE + first), *(mark + self.packed(part) for part in more)]
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids) -> str:
        """The text of piece ids, without the white-space mark at its start."""
        data = b"".join([self.spelled[i] for i in ids])
        return (data[1:] if data.startswith(b" ") else data).decode("utf-8", "replace")


def small(batches):
    """The same rows in batches of few, as tokens and texts of a whole batch would fill a worker's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


@functools.lru_cache(2)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a model, with the words it has seen: kept by a Python worker from task to task."""
    return Pieces(model)


def load(path: str | None = None) -> bytes:
    """The model file ``path``; by default the 32k BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``tokens`` (piece ids) of every document; null and empty texts have none."""

    def work(batches):
        pieces = pieces_of(model)
        for batch in small(batches):
            found = [pieces.encode(t.as_py()) for t in batch.column(1)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["id", "tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(work, "id long, tokens array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``id``, ``tokens``, ``text`` of encoded documents."""

    def work(batches):
        pieces = pieces_of(model)
        for batch in small(batches):
            tokens = batch.column(1)
            flat, ends = tokens.flatten().to_numpy(), tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
            texts = [pieces.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    return encoded.select("id", "tokens").mapInArrow(work, "id long, tokens array<int>, text string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, their number, and the text that they decode to."""
    model = load()
    found = decode(encode(read(spark, root, "documents"), model), model)
    return found.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").alias("n_tokens"), "text")
