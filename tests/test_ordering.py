"""The skew-safe ordering helpers against direct computation on random rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from easel.operators.ordering import prior_aggregate, rank_within

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=30,
)


def _expected(rows, how, following):
    out = {}
    for i, (key, _) in enumerate(rows):
        others = [v for j, (k, v) in enumerate(rows) if k == key and (j > i if following else j < i) and v is not None]
        if not others:
            out[i] = None
        else:
            out[i] = {"max": max, "min": min, "sum": sum}[how](others)
    return out


@settings(max_examples=12, deadline=None)
@given(ROWS, st.sampled_from(["max", "min", "sum"]), st.booleans())
def test_prior_aggregate(spark, rows, how, following):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k string, o bigint, v bigint")
    got = {r.o: r.out for r in prior_aggregate(df, ["k"], "o", "v", "out", how=how, following=following,
                                               chunk=3).collect()}
    assert got == _expected(rows, how, following)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", None]), min_size=1, max_size=40))
def test_rank_within(spark, groups):
    df = spark.createDataFrame([(g, i) for i, g in enumerate(groups)], "g string, o bigint")
    got = {r.o: r.rank for r in rank_within(df, ["g"], ["o"], partitions=3).collect()}
    expected = {}
    seen = {}
    for i, g in enumerate(groups):
        expected[i] = seen.get(g, 0)
        seen[g] = seen.get(g, 0) + 1
    assert got == expected
