"""Amount parsing against a plain-Python reading of the same rules, on generated texts.

The texts are random strings made up for the test.
"""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from paysight.operators import quality

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_parse(raw):
    if raw is None:
        return 0.0, False
    text = raw.strip()
    if text == "" or text.lower() in ("none", "nan"):
        return 0.0, False
    if NUMBER.fullmatch(text):
        value = float(text)
        if math.isfinite(value):
            return value, False
    return 0.0, True


PIECES = st.sampled_from(
    ["0", "1", "7", "12", "5", ".", ",", "-", "+", "e", "E", "e-", "e+", "999", " ", "\t", " ", "　",
     " ", "\n", "nan", "NaN", "None", "inf", "_", "R$", "１", "−", "x", "d"]
)
TEXTS = st.one_of(st.none(), st.lists(PIECES, min_size=0, max_size=6).map("".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_parse_amount_matches_plain_python(spark, texts):
    rows = [(i, 1, "balance", t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "row_id bigint, merchant_id bigint, field string, raw string, exported_at timestamp")
    got = {r.row_id: (r.value, r.raw_invalid) for r in quality.clean_numeric(df).collect()}
    for i, t in enumerate(texts):
        want = expected_parse(t)
        assert got[i][1] == want[1], (t, got[i], want)
        assert got[i][0] == want[0] or math.isclose(got[i][0], want[0], rel_tol=1e-15), (t, got[i], want)
