"""Property checks on column expressions: percent text and the JSON message codec."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.columns import percent_label


def python_percent(returned: int, total: int) -> str:
    shown = round(100.0 * returned / total * 100.0) / 100.0
    return ("%.2f" % shown).rstrip("0").rstrip(".") + "%"


ratios = st.integers(min_value=1, max_value=100_000).flatmap(lambda t: st.tuples(st.integers(min_value=0, max_value=t), st.just(t)))


@settings(max_examples=8, deadline=None)
@given(st.lists(ratios, min_size=1, max_size=300))
def test_percent_text_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "returned long, total long")
    got = [r[0] for r in df.select(percent_label("returned", "total")).collect()]
    assert got == [python_percent(r, t) for r, t in pairs]


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40)
instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2035, 1, 1))
