"""Personal data in texts: wide generators, boosted trees, calibrated thresholds.

Patterns for e-mail addresses, IP addresses, card and phone numbers find the
spans that are certain (checksums and lengths are verified). Wider generators
propose everything that merely looks like a number or an address. Boosted
trees learn from format and context which proposals look like the certain
spans, without seeing the checks themselves, and a threshold calibrated on
rows kept from training decides which are redacted as well. Everything is
DataFrame operations and Spark's own boosted trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paysight.llm.common import read, settle, whole_text

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts only where a longer match could not have started before, and never
# gives back what it has read, so that long runs of one character take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "wide_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]{2,63}+){1,4}+",
    "wide_number": r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,24}+(?![0-9A-Za-z])",
}
NEEDED = {"email": "@", "wide_email": "at", "phone": "+"}
CONTEXT = {"mail": "mail|write|contact", "phone": "phone|tel|call|fax|mobil|whats", "card": "card|visa|credit|pay", "net": "ip|host|server|addr"}
CONTEXT_CHARS = 24
FEATURES = ("digits", "letters", "marks", "spaces", "points", "dashes", "brackets", "plus", "groups", "longest", "at", *CONTEXT)


def _proposals(text: Column, kind: str) -> Column:
    """Matches of one pattern: what each is, how far it is from the one before, and what stands before it.

    The text between matches comes from splitting at the pattern. Both arrays are bound once, so the
    pattern isn't run again for each match.
    """
    pattern = PATTERNS[kind]
    both = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))

    def each(b):
        return F.transform(
            b["found"],
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("number"),
                F.length(b["gaps"][i]).cast("long").alias("gap"),
                m.alias("match"),
                F.lower(F.right(b["gaps"][i], F.lit(CONTEXT_CHARS))).alias("before"),
            ),
        )

    found = F.flatten(F.transform(both, each))
    return F.when(F.contains(text, F.lit(NEEDED[kind])), found) if kind in ("email", "phone") else found


def _certain(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    part = "0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5]|)"
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", count.between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(False)
    )


def proposals(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every proposed span: ``id``, ``kind``, ``start``, ``end`` (code points), ``match``, ``before``, ``certain``."""
    text = whole_text(text_column)
    arrays = [F.coalesce(_proposals(text, kind), F.array()) for kind in PATTERNS]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.inline(F.concat(*arrays)))
    upto = W.partitionBy("id", "kind").orderBy("number").rowsBetween(W.unboundedPreceding, 0)
    size = F.length("match")
    end = F.sum(F.col("gap") + size).over(upto)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - size)
    return rows.select("id", "kind", "start", "end", "match", "before", _certain(F.col("kind"), F.col("match")).alias("certain"))


def _features(rows: DataFrame) -> DataFrame:
    """Format and context of a proposal, as numbers."""
    match = F.col("match")
    count = lambda pattern: F.regexp_count(match, F.lit(pattern))
    longest = F.array_max(F.transform(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0)), F.length))
    made = {
        "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "marks": F.length(match), "spaces": count(" "),
        "points": count("[.]"), "dashes": count("-"), "brackets": count("[()]"), "plus": count("[+]"),
        "groups": count("[0-9]+"), "longest": F.coalesce(longest, F.lit(0)), "at": count("@"),
    }
    made |= {name: F.col("before").rlike(words) for name, words in CONTEXT.items()}
    return rows.withColumns({k: v.cast("double") for k, v in made.items()})


def added_spans(rows: DataFrame, precision: float = 0.99) -> DataFrame | None:
    """Wide proposals outside the certain spans that the trees accept; ``kind`` is the certain kind they resemble.

    All wide proposals are examples: those that hold a certain span for it, the others against it.
    They are dealt to two halves by hash, and each half is scored by trees that learned from the other one. The
    threshold is the lowest score from which on at least ``precision`` of all proposals are right.
    Without examples of both sorts in both halves nothing is added.
    """
    order = W.partitionBy("id").orderBy("start", "end", "kind")
    sure = F.col("certain")
    rows = rows.withColumns(
        {
            "reached": F.max(F.when(sure, F.col("end"))).over(order.rowsBetween(W.unboundedPreceding, -1)),
            "next": F.min(F.when(sure, F.col("start"))).over(order.rowsBetween(1, W.unboundedFollowing)),
        }
    )
    held = F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    wide = _features(rows.where(F.col("kind").startswith("wide_")).withColumn("label", held.cast("double")))
    wide = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(wide.withColumn("half", F.xxhash64("start", "id") % 2 == 0))
    wide = settle(wide.select("id", "kind", "start", "end", "match", "label", "half", "features"))
    sorts = {(r["half"], r["label"]) for r in wide.select("half", "label").distinct().collect()}
    if len(sorts) < 4:
        return None
    score = F.round(vector_to_array("probability")[1], 3)
    trees = GBTClassifier(maxDepth=4, maxIter=8, seed=3)
    one, other = wide.where("half"), wide.where("not half")
    scored = trees.fit(one).transform(other).union(trees.fit(other).transform(one))
    scored = settle(scored.select("id", "kind", "start", "end", "match", "label", score.alias("score")))
    levels = scored.groupBy("score").agg(F.count("*").alias("n"), F.sum("label").alias("right"))
    above = W.orderBy(F.desc("score"))
    levels = levels.select("score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
    threshold = levels.where(F.col("precision") >= precision).agg(F.min("score")).first()[0]
    if threshold is None:
        return None
    kind = F.when(F.col("kind") == "wide_email", "email").when(F.regexp_count("match", F.lit("[0-9]")) >= 13, "card").otherwise("phone")
    chosen = scored.where((F.col("label") == 0) & (F.col("score") >= threshold))
    return chosen.select("id", kind.alias("kind"), "start", "end", F.lit(False).alias("certain"))


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Spans to redact: ``id``, ``kind``, ``start``, ``end``, ``certain`` (found by pattern and checks).

    Positions are code points, ``end`` exclusive. Null and empty texts have none.
    """
    rows = settle(proposals(docs, id_column, text_column))
    certain = rows.where("certain").select("id", "kind", "start", "end", "certain")
    more = added_spans(rows, **options)
    return certain if more is None else certain.union(more)


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of certain spans by kind, their digest, and all its spans."""
    docs = read(spark, root, "documents")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    name = F.concat_ws(":", "kind", "start", "end")
    spans = find(docs).select("id", "kind", "certain", F.struct(place.alias("place"), "start", "end", name.alias("name")).alias("span"))
    counts = [F.count_if(F.col("certain") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    joined = lambda spans: F.array_join(F.array_sort(spans)["name"], ",")
    found = spans.groupBy("id").agg(
        *counts, joined(F.collect_list(F.when(F.col("certain"), F.col("span")))).alias("base"), joined(F.collect_list("span")).alias("spans")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(found, F.col("doc_id") == F.col("id"), "left")
    return rows.select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
