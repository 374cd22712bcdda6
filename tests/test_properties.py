"""Property tests of the column helpers against plain Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablecraft.functions import expressions as X

TEXT = st.text(alphabet=st.sampled_from(list("ab.,  -19")), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def parsename(text, n):
    if text is None:
        return None
    parts = text.replace(",", ".").split(".")
    if len(parts) > 4 or len(parts) < n:
        return None
    part = parts[-n]
    return part or None


def parse_count(text):
    if text is None:
        return None
    t = text.strip()
    if not t or not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def split_first(text):
    if text is None:
        return (None, None)
    i = text.find(",")
    return (text, None) if i < 0 else (text[:i], text[i + 1:])


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_column_helpers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    before, after = X.split_first("t")
    rows = df.select(
        X.part_from_right("t", 1, ",."), X.part_from_right("t", 2, ",."), X.part_from_right("t", 3, ",."),
        X.parse_count("t"), before, after,
    ).collect()
    for v, r in zip(values, rows):
        assert tuple(r) == (parsename(v, 1), parsename(v, 2), parsename(v, 3), parse_count(v), *split_first(v))


@SETTINGS
@given(st.lists(st.sampled_from(["Y", "N", "Yes", "No", "y", " No", None]), min_size=1, max_size=20))
def test_recode_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(X.recode("v", {"Y": "Yes", "N": "No"}).alias("v"))
    twice = once.select(X.recode("v", {"Y": "Yes", "N": "No"}).alias("v"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    assert [r[0] for r in once.collect()] == [{"Y": "Yes", "N": "No"}.get(v, v) for v in values]


RECORDS = st.lists(
    st.tuples(st.sampled_from(["P1", "P2", "P3", None]), st.sampled_from(["A", "B", "C", None])),
    min_size=1, max_size=25,
)


@SETTINGS
@given(RECORDS)
def test_fill_properties(spark, records):
    from tablecraft.plans.cleaning import fill_from_siblings

    rows = [(i, p, a) for i, (p, a) in enumerate(records)]
    df = spark.createDataFrame(rows, "unique_id bigint, parcel_id string, property_address string")
    once = fill_from_siblings(df, "parcel_id", "unique_id", "property_address")
    twice = fill_from_siblings(once, "parcel_id", "unique_id", "property_address")
    got = {r.unique_id: r.property_address for r in once.collect()}
    assert len(got) == len(rows) == once.count()
    assert got == {r.unique_id: r.property_address for r in twice.collect()}
    for i, p, a in rows:
        donors = sorted((j, b) for j, q, b in rows if q == p and p is not None and b is not None)
        want = a if a is not None else (donors[0][1] if donors else None)
        assert got[i] == want
