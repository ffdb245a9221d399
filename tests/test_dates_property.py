"""Day parsing matches Python's calendar on random eight-digit strings and other made-up text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from couponflow.functions.dates import date_key, day_of_month, iso_weekday, parse_day


def reference(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


EIGHT_DIGITS = st.builds(lambda c, rest: c + rest, st.sampled_from(["19", "20"]), st.text("0123456789", min_size=6, max_size=6))
OTHER = st.text(alphabet="0123456789-n ", max_size=10)
TEXT = st.one_of(st.none(), EIGHT_DIGITS, OTHER)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=25))
def test_parse_day_matches_calendar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, s STRING")
    out = df.select("i", parse_day("s").alias("d")).select(
        "i", "d", iso_weekday("d").alias("w"), day_of_month("d").alias("m"), date_key("d").alias("k")
    )
    for r in out.collect():
        want = reference(texts[r["i"]])
        assert r["d"] == want, (texts[r["i"]], r)
        if want is None:
            assert (r["w"], r["m"], r["k"]) == (3, 0, None)
        else:
            assert (r["w"], r["m"], r["k"]) == (want.isoweekday(), want.day, int(want.strftime("%Y%m%d")))
