"""Hash trees over a table, to prove that a row belongs to a published version of it.

The rows of each group (for example a language) are the leaves of a tree, in
order of their ids; the trees' roots are the leaves of one more tree, whose
root stands for the whole table. A row is proved by hashing it and then, level
by level, together with the nodes beside it, up to that root.

Neighbouring nodes meet in one grouping: conditional aggregates spread a
parent's children over one column for each slot. The columns together give the
parent, and those beside a child's own are what its proof needs. A grouping
takes in as many levels as ``SLOTS`` columns allow, so a billion rows take
eight of them, each over a sixteenth of the rows before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.common import read, settle

SLOTS = 16
STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value with its length in bytes, or a dash for null, so no two rows read the same."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _levels_at_once(fanout: int) -> int:
    """How many levels fit the columns of one grouping, at least one."""
    return max(1, max(depth for depth in range(SLOTS) if fanout**depth <= SLOTS))


def _numbered(nodes: DataFrame, fanout: int, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the tree's ``height`` in levels.

    Rows are dealt out by ranges of tree and order, so even a tree with most of the rows is numbered by many tasks.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    powers = [fanout**n for n in range(64) if fanout**n < 2**63]
    height = F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < F.sum("size").over(tree)))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), height.alias("height"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _side(names: list[str]) -> str:
    """SQL for the hashes of neighbouring nodes, one after the other; those that don't exist add nothing."""
    return "concat('', " + ", ".join(f"coalesce({name}, '')" for name in names) + ")" if names else "''"


def _joined(blocks: DataFrame, fanout: int, depth: int, level: int) -> DataFrame:
    """``blocks`` with the nodes above its slots: column ``n<steps up>_<place>``, null where there are none."""
    for step in range(depth):
        parents = []
        for at in range(fanout ** (depth - step - 1)):
            run = [f"n{step}_{at * fanout + i}" for i in range(fanout)]
            # A tree that has only one node left is complete.
            grown = f"height > {level + step} AND {run[0]} IS NOT NULL"
            parents.append(f"CASE WHEN {grown} THEN sha2({_side(run)}, 256) ELSE {run[0]} END AS n{step + 1}_{at}")
        blocks = blocks.selectExpr("*", *parents)
    return blocks


def _climb(nodes: DataFrame, fanout: int, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of neighbouring nodes from the leaves up, and ``tree``, ``hash`` of each tree's root."""
    depth = _levels_at_once(fanout)
    width = fanout**depth
    highest = nodes.agg(F.max("height")).first()[0] or 0
    levels = []
    for level in range(0, max(highest, 1), depth):
        own = ", ".join(f"`{name}`" for name in ["hash", *(carried if level == 0 else [])])
        slots = [F.expr(f"max(CASE WHEN place % {width} = {i} THEN struct({own}) END) AS s{i}") for i in range(width)]
        blocks = nodes.groupBy("tree", F.expr(f"place div {width}").alias("block")).agg(F.max("height").alias("height"), *slots)
        blocks = blocks.selectExpr("*", *[f"s{i}.hash AS n0_{i}" for i in range(width)])
        levels.append(settle(_joined(blocks, fanout, depth, level)))
        nodes = levels[-1].select("tree", F.col("block").alias("place"), "height", F.col(f"n{depth}_0").alias("hash"))
    return levels, nodes.select("tree", "hash")


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int, known: list[str]) -> DataFrame:
    """Every leaf with its ``proof``; ``tops`` has a row for each tree: ``tree``, the ``proof`` of its root, ``known``."""
    depth = _levels_at_once(fanout)
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for number in reversed(range(len(levels))):
        children = []
        for i in range(fanout**depth):
            steps = []
            for step in range(depth):
                at = i // fanout**step
                first = at - at % fanout
                before, after = ([f"n{step}_{n}" for n in side] for side in (range(first, at), range(at + 1, first + fanout)))
                steps.append(f"struct({_side(before)} AS before, {_side(after)} AS after)")
            used = f"greatest(least(height - {number * depth}, {depth}), 0)"
            proof = f"concat(slice(array({', '.join(steps)}), 1, {used}), proof)"
            place = f"block * {fanout**depth} + {i}"
            children.append(f"CASE WHEN s{i} IS NOT NULL THEN struct(s{i} AS node, {place} AS block, {proof} AS proof) END")
        rows = levels[number].join(above, ["tree", "block"]).selectExpr("tree", *known, f"explode(array({', '.join(children)})) AS c")
        above = rows.where("c IS NOT NULL").select("tree", *known, "c.node.*", "c.block", "c.proof")
        if number:
            above = above.drop("hash")
    return above.drop("block")


def prove(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` (of the table) and ``proof``.

    ``leaves`` has ``group`` (text, may be null), ``id`` and ``hash``; other columns are carried
    along and may have any name but those of this module's own: tree, place, height, block, proof, root, subroot.
    Rows with one id go by their hash. Every ``fanout`` consecutive nodes make a parent, the last ones
    fewer. ``proof`` lists for each level the hashes before and after the row's own, from the leaf to the root.
    An empty table has no rows and no root.
    """
    carried = [name for name in leaves.columns if name != "hash"]
    # Null sorts before every text, the empty one too.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    levels, tops = _climb(_numbered(settle(leaves.withColumn("tree", tree)), fanout, "id", "hash"), fanout, carried)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash")
    upper, top = _climb(_numbered(groups, fanout, "of"), fanout, ["of"])
    top = top.select("tree", F.col("hash").alias("root"), F.array().cast(STEPS).alias("proof"))
    tops = _descend(upper, top, fanout, ["root"]).select(F.col("of").alias("tree"), "root", F.col("hash").alias("subroot"), "proof")
    return _descend(levels, tops, fanout, ["root", "subroot"]).drop("tree")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash leads to with a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The documents' manifest by language, with a check in which every seventh row claims one character too many."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    values = {name: F.col(name) for name in columns}
    claimed = leaf_hash(*(values | {"n_chars": F.col("n_chars") + 1}).values())
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = read(spark, root, "documents").select(
        F.col("lang").alias("group"),
        F.col("doc_id").alias("id"),
        leaf_hash(*values.values()).alias("hash"),
        F.when(changed, claimed).alias("claimed"),
    )
    rows = prove(leaves).withColumn("folded_root", fold(F.coalesce("claimed", "hash"), F.col("proof")))
    return rows.select(
        F.col("id").alias("doc_id"),
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        digest(F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
