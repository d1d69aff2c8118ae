"""The hash tree against one built with plain lists, on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from paysight.llm import manifest
from paysight.sources.tables import table_path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes, fanout):
    """Levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
    return levels


def path(levels, at, fanout):
    found = []
    for nodes in levels[:-1]:
        start = at - at % fanout
        found.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + fanout])))
        at //= fanout
    return found


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_same_proofs_as_lists(spark, fanout):
    sizes = {None: 1, "": 2, "a": 37, "é": 300, "z": 17}
    rows = [(group, i * 7 % 1009, sha(f"{group}/{i}")) for group, size in sizes.items() for i in range(size)]
    found = manifest.prove(spark.createDataFrame(rows, "group string, id long, hash string"), fanout).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grow([h for _, _, h in sorted(r for r in rows if r[0] == g)] if g is not None else [r[2] for r in rows if r[0] is None], fanout) for g in order}
    top = grow([trees[g][-1][0] for g in order], fanout)
    places = {g: [r[1] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])] for g in order}
    assert len(found) == len(rows)
    for row in found:
        want = path(trees[row.group], places[row.group].index(row.id), fanout) + path(top, order.index(row.group), fanout)
        assert (row.subroot, row.root) == (trees[row.group][-1][0], top[-1][0])
        assert [tuple(step) for step in row.proof] == want


def test_repeated_rows_and_empty_table(spark):
    rows = [("a", 1, sha("x")), ("a", 1, sha("x")), ("a", None, sha("y"))]
    leaves = spark.createDataFrame(rows, "group string, id long, hash string").withColumn("at", F.lit(1))
    found = manifest.prove(leaves)
    assert found.count() == 3
    assert found.where(manifest.fold(F.col("hash"), F.col("proof")) != F.col("root")).isEmpty()
    assert manifest.prove(leaves.limit(0)).isEmpty()


def test_documents_with_odd_values(spark, scratch_dir):
    rows = [(1, "a|b", "en", 3, None), (2, None, None, None, "é" * 4), (3, "", "en", 5, "x" * 200_000)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(table_path(scratch_dir, "documents"))
    found = {r.doc_id: r for r in manifest.document_proofs(spark, scratch_dir).collect()}
    assert found[1].leaf == sha("1:13:a|b2:en1:3-")
    assert found[2].leaf == found[2].subroot == sha("1:2---8:" + "é" * 4)
    assert found[1].subroot == sha(found[1].leaf + found[3].leaf)
    assert found[3].root == sha(found[2].subroot + found[1].subroot)
    assert found[3].proof_sha256 == sha(found[1].leaf + found[2].subroot)


def test_a_changed_row_is_found_out(spark):
    rows = [("a", i, sha(str(i))) for i in range(50)]
    found = manifest.prove(spark.createDataFrame(rows, "group string, id long, hash string"))
    changed = F.when(F.col("id") == 7, F.lit(sha("other"))).otherwise(F.col("hash"))
    assert [r.id for r in found.where(manifest.fold(changed, F.col("proof")) != F.col("root")).collect()] == [7]
