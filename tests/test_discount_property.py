"""Discount parsing matches a plain Python reading of the rule on random odd spellings.

The texts are made up by Hypothesis from digits, dots, colons (ASCII and
full-width), spaces and letters that other number formats allow.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from couponflow.functions.discount import discount_is_threshold, discount_rate, discount_reduction, discount_threshold

NUMBER = re.compile(r"^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")


def number(text):
    m = NUMBER.match(text)
    return float(m.group(1)) if m else None


def reference(text):
    """(rate, is_threshold, threshold, reduction) by the stated rule."""
    if text is None:
        return None, 0, 0.0, 0.0
    if ":" in text:
        a, b = text.split(":", 1)
        a, b = number(a), number(b)
        rate = None if a is None or b is None or a == 0 else 1 - b / a
        return rate, 1, a, b
    return number(text), 0, 0.0, 0.0


TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.: ：adf", max_size=8),
    st.sampled_from(["10d", "0.8f", "100f:10", "NaN", "100:NaN", "Infinity", "-Infinity:5"]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_discount_terms_match_reference(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, discount_rate STRING")
    rows = df.select(
        "i", discount_rate().alias("rate"), discount_is_threshold().alias("k"),
        discount_threshold().alias("a"), discount_reduction().alias("b"),
    ).collect()
    for r in rows:
        rate, k, a, b = reference(texts[r["i"]])
        assert r["k"] == k and r["a"] == a and r["b"] == b, (texts[r["i"]], r)
        if rate is None:
            assert r["rate"] is None, (texts[r["i"]], r)
        else:
            assert r["rate"] is not None and abs(r["rate"] - rate) <= 5e-6, (texts[r["i"]], r, rate)
