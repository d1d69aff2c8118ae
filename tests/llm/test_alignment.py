"""Aligned tokens against the tokenizers' own libraries and plain loops over every pair."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paysight.llm import alignment
from paysight.sources.tables import table_path
from tests.compare import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def tokens(texts):
    """Ids and bytes of both sides' tokens, straight from the libraries."""
    one = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    for text in texts:
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in other.encode(text):
            name = other.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if other.is_byte(i) else name.replace("▁", " ").encode()))
        whole = b" " + text.encode()
        yield (a, b) if text and all(b"".join(x for _, x in side) == whole for side in (a, b)) else ([], [])


def groups(a, b):
    found, left, right, i, j = [], [], [], 0, 0
    while i < len(a) or j < len(b):
        if sum(len(x) for _, x in left) <= sum(len(x) for _, x in right) and i < len(a):
            left.append(a[i])
            i += 1
        else:
            right.append(b[j])
            j += 1
        if left and right and sum(len(x) for _, x in left) == sum(len(x) for _, x in right):
            found.append(([n for n, _ in left], [n for n, _ in right]))
            left, right = [], []
    return found


def expected(rows):
    found = {i: (a, b, groups(a, b)) for (i, _), (a, b) in zip(rows, tokens([t or "" for _, t in rows]))}
    links = {i: Counter((x, y) for left, right in g for x in left for y in right) for i, (_, _, g) in found.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = {}
    for i, (a, b, g) in found.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        own = links[i].items()
        out[i] = (
            len(a), len(b), len(g), sum(links[i].values()), sum(n for p, n in own if counts[p] == best[p[0]]),
            sum(n * counts[p] for p, n in own), hashlib.sha256(text.encode()).hexdigest() if a else "",
        )
    return out


# Made-up texts: control strings as plain text, bytes without pieces, white space of all kinds, one endless word.
ODD = [
    None, "", " ", "\n", "a", "<|endoftext|> </s> <unk>", "▁mark", "éé \U0001f600 中文 \x00\x07", "  two  spaces \t\r\n x ",
    "ab" * 3000, "1234567890 " * 50, "don't we'll <0x41>", "a" * 5000,
]


def test_links_in_small_parts(monkeypatch):
    a, b = np.arange(60) % 7, np.arange(80) % 5
    sides = a, b, np.sort(np.arange(60) % 9), np.sort(np.arange(80) % 9), np.arange(9) // 4
    whole = [np.concatenate(x).tolist() for x in zip(*alignment.links_of(*sides))]
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 7)
    parts = list(alignment.links_of(*sides))
    assert len(parts) > 5
    assert [np.concatenate(x).tolist() for x in zip(*parts)] == whole


@pytest.mark.parametrize("frequent", [40, alignment.FREQUENT])
def test_same_as_all_pairs(spark, scratch_dir, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rows = list(enumerate([*ODD, *ODD[4:8]]))
    if frequent > 40:
        documents = spark.read.parquet(table_path(data_dir("sf0.001"), "documents"))
        rows += [(100_000 + r.doc_id, r.text) for r in documents.collect()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(table_path(scratch_dir, "documents"))
    found = {r[0]: tuple(r)[1:] for r in alignment.document_alignment(spark, scratch_dir).collect()}
    want = expected(rows)
    assert len(found) == len(rows)
    assert {i: (r, want[i]) for i, r in found.items() if r != want[i]} == {}


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, n_a int").write.parquet(table_path(scratch_dir, "documents"))
    assert alignment.document_alignment(spark, scratch_dir).isEmpty()
