"""Operators against brute-force Python statements of their semantics, on generated small tables.

The generated rows are made up for the test; they include nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assay.operators.audit import key_checks
from assay.operators.reconcile import reconcile
from assay.operators.rows import surplus_rows

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from("ab")))
ROWS = st.lists(ROW, max_size=12)
SCHEMA = "k int, v string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_reconcile(expected, actual):
    qa, dev = len(expected), len(actual)
    bk = len({r[0] for r in expected} & {r[0] for r in actual})
    matched = len(set(expected) & set(actual))
    return (
        qa, dev, "PASS" if qa == dev else "FAIL",
        bk, qa - bk, "PASS" if bk == qa and qa - bk == 0 else "FAIL",
        matched, qa - matched, "PASS" if matched == dev and qa - matched == 0 else "FAIL",
    )


@SETTINGS
@given(expected=ROWS, actual=ROWS)
def test_reconcile_matches_brute_force(spark, expected, actual):
    got = reconcile(spark.createDataFrame(expected, SCHEMA), spark.createDataFrame(actual, SCHEMA), ["k"])
    assert tuple(got.first()) == brute_reconcile(expected, actual)


@SETTINGS
@given(rows=ROWS)
def test_surplus_rows_leave_exactly_one_per_key(spark, rows):
    got = Counter(tuple(r) for r in surplus_rows(spark.createDataFrame(rows, SCHEMA), ["k"], ["k", "v"]).collect())
    source = Counter(rows)
    assert not got - source
    per_key = Counter(k for k, _ in rows)
    assert Counter(k for (k, _), n in got.items() for _ in range(n)) == Counter(
        {k: n - 1 for k, n in per_key.items() if n > 1})


@SETTINGS
@given(rows=ROWS)
def test_key_checks_match_brute_force(spark, rows):
    got = Counter(tuple(r) for r in key_checks(spark.createDataFrame(rows, SCHEMA), ["k", "v"]).collect())
    counts = Counter(rows)
    want = Counter()
    for (k, v), n in counts.items():
        if n > 1:
            want[("duplicate_key", k, v, n)] += 1
        if k is None or v is None:
            want[("null_key_part", k, v, None)] += n
    assert got == want


POST = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    st.one_of(st.none(), st.integers(-1, 5)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(0, 2)),
)
CHANNEL = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "d"])),
    st.one_of(st.none(), st.integers(0, 9)),
    st.one_of(st.none(), st.integers(0, 9)),
)


def brute_cross(posts, channels, fan_out, k=2):
    kept = [p for p in posts if all(x is not None and x > 0 for x in p[1:])]
    names = sorted({p[0] for p in kept}, key=lambda n: (n is None, n or ""))[:k]
    out = []
    for name in names:
        rows = [p for p in kept if p[0] == name]
        match = [c for c in channels if name is not None and c[0] == name]
        if fan_out:
            likes = sum(p[1] * max(len(match), 1) for p in rows)
            subs = sum(c[1] for _ in rows for c in match if c[1] is not None)
            views = sum(c[2] for _ in rows for c in match if c[2] is not None)
        else:
            likes = sum(p[1] for p in rows)
            subs = sum(c[1] for c in match if c[1] is not None)
            views = sum(c[2] for c in match if c[2] is not None)
        out.append((name, likes, subs, views))
    return out


@SETTINGS
@given(posts=st.lists(POST, max_size=10), channels=st.lists(CHANNEL, max_size=6), fan_out=st.booleans())
def test_cross_totals_match_nested_loop_join(spark, posts, channels, fan_out):
    from assay.operators.explore import cross_source_totals

    p = spark.createDataFrame(posts, "username string, like_count long, comments_count long, follower_count long")
    c = spark.createDataFrame(channels, "username string, subscriber_count long, total_view_count long")
    got = cross_source_totals(
        p, c, "username", ["like_count", "comments_count", "follower_count"],
        {"total_insta_likes": "like_count"},
        {"total_subscriber": "subscriber_count", "total_youtube_view": "total_view_count"},
        k=2, fan_out=fan_out,
    )
    assert [tuple(r) for r in got.collect()] == brute_cross(posts, channels, fan_out)


LOAD = st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 4), st.integers(0, 99))


@SETTINGS
@given(rows=st.lists(LOAD, max_size=12), latest=st.booleans())
def test_snapshot_keeps_the_extreme_load_per_key(spark, rows, latest):
    from assay.operators.staging import snapshot

    df = spark.createDataFrame(rows, "k int, t int, payload int")
    got = snapshot(df, ["k"], "t", latest=latest)
    pick = max if latest else min
    want = {k: pick(t for kk, t, _ in rows if kk == k) for k in {r[0] for r in rows}}
    out = got.collect()
    assert {r.k: r.t for r in out} == want and len(out) == len(want)
    assert all((r.k, r.t, r.payload) in set(rows) and r.rnb == 1 for r in out)
