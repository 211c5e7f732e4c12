"""Jobs that compare, rank and link, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from assay.operators.compare import column_differences
from assay.operators.running import running_totals, with_rank
from assay.operators.validity import gaps_and_overlaps
from assay.plans import posts, quote_jobs
from assay.plans.quote_model import BUSINESS_KEY
from assay.sources import read_table
from tests.conftest import spark_rows


def test_running_totals_of_a_large_group(spark):
    rows = [("a" if i % 7 else None, i // 3, i % 5) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, at int, n int").repartition(6)
    got = running_totals(df, ["g"], F.col("at"), "n", "total").collect()
    sums = Counter()
    for g, at, n in rows:
        sums[g, at] += n
    want = {(g, at): sum(n for (h, t), n in sums.items() if h == g and t <= at) for g, at in sums}
    assert len(got) == len(rows) and all(r.total == want[r.g, r.at] for r in got)


def test_rank_counts_larger_values(spark):
    values = [1.5, 2.0, 2.0, 0.1, 3.0, 2.0, 0.1]
    got = with_rank(spark.createDataFrame([(v,) for v in values], "v double"), "v", "place").collect()
    assert Counter(map(tuple, got)) == Counter((v, 1 + sum(w > v for w in values)) for v in values)


def test_column_differences_on_odd_rows(spark):
    schema = "k string, a int, b string, flag string"
    # Made-up rows: a null key, repeated rows, equal sets in another order, a null against a value.
    expected = [("x", 1, "p", "0"), ("x", 2, "p", "0"), ("x", 2, "p", "0"), (None, None, "q", "0"), ("only", 1, "p", "0"), ("y", 1, None, "0")]
    actual = [("x", 2, "p", "1"), ("x", 1, "P", "1"), (None, 3, "q", "1"), ("y", 1, None, "1"), ("other", 1, "p", "1")]
    found = column_differences(spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema), ["k"], skip=["flag"])
    assert {(r.k, r.column_name, tuple(r.expected_values), tuple(r.actual_values)) for r in found.collect()} == {
        ("x", "b", ("p",), ("P", "p")), (None, "a", (None,), ("3",)),
    }


def test_schedule_item_differences_and_key_findings(spark, data_dir, tmp_path):
    # Stored once, so that both checks and the loops see the same choice among tied loads.
    built = quote_jobs.schedule_item_expected_from_snapshots(spark, data_dir)
    built.write.parquet(str(tmp_path / "expected"))
    expected = [r.asDict() for r in spark.read.parquet(str(tmp_path / "expected")).collect()]
    loaded = [r.asDict() for r in read_table(spark, data_dir, quote_jobs.LOADED).where("Source_System_Code = 'GIS'").collect()]
    sides = [defaultdict(lambda: defaultdict(set)) for _ in range(2)]
    columns = [c for c in built.columns if c not in {*quote_jobs.ITEM_COVERAGE, "Audit_Is_Active_Record", "Audit_Is_Delete_Record"}]
    for side, rows in zip(sides, (expected, loaded), strict=True):
        for r in rows:
            for c in columns:
                side[tuple(r[k] for k in quote_jobs.ITEM_COVERAGE)][c].add(r[c])
    want = {(*key, c) for key in sides[0].keys() & sides[1].keys() for c in columns if sides[0][key][c] != sides[1][key][c]}
    got = [tuple(r)[:5] for r in quote_jobs.schedule_item_column_differences(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want

    recent = [r for r in loaded if r["Record_Effective_Date"] is None or r["Record_Effective_Date"].date() >= quote_jobs.DEFAULT_CUTOFF]
    findings = set()
    for side, rows in (("expected", expected), ("loaded", recent)):
        for key, n in Counter(tuple(r[k] for k in BUSINESS_KEY) for r in rows).items():
            findings |= {(side, "duplicate", *key, n)} if n > 1 else set()
            findings |= {(side, "null", *key, n)} if None in key else set()
    got = spark_rows(quote_jobs.schedule_item_key_findings(spark, data_dir))
    assert len(got) == len(findings) and set(got) == findings


def swept(periods: list[tuple[int, int]]) -> set[tuple]:
    """Gaps and overlaps of whole-number periods, instant by instant."""
    depth = [sum(a <= t <= b for a, b in periods) for t in range(min(a for a, _ in periods), max(b for _, b in periods) + 1)]
    found, first = set(), min(a for a, _ in periods)
    for finding, hit in (("overlap", lambda d: d > 1), ("gap", lambda d: d == 0)):
        start = None
        for t, d in enumerate([*depth, 1], first):
            if hit(d) and start is None:
                start = t
            elif not hit(d) and start is not None:
                found.add((finding, start, t - 1))
                start = None
    return found


def test_gaps_and_overlaps_instant_by_instant(spark):
    base, tick = dt.datetime(2024, 1, 1), dt.timedelta(microseconds=1)
    periods = {
        "one": [(0, 5)], "touching": [(0, 5), (6, 9)], "gap": [(0, 2), (5, 9), (20, 21)], "repeated": [(1, 4), (1, 4)],
        "nested": [(0, 30), (3, 8), (5, 10), (12, 12), (13, 14)], None: [(0, 3), (3, 6), (9, 9)], "moment": [(4, 4), (4, 4), (5, 5)],
    }
    rows = [(k, base + a * tick, base + b * tick) for k, held in periods.items() for a, b in held]
    rows += [("one", base + 9 * tick, None), ("one", base + 9 * tick, base + 8 * tick)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    got = {(r.k, r.finding, (r.from_time - base) // tick, (r.to_time - base) // tick) for r in gaps_and_overlaps(df, ["k"], "s", "e").collect()}
    assert got == {(k, *x) for k, held in periods.items() for x in swept(held)}


def test_header_findings_cover_open_rows(spark, data_dir):
    got = quote_jobs.header_validity_gaps_and_overlaps(spark, data_dir).collect()
    assert got and all(r.from_time <= r.to_time for r in got)


def test_ranking_and_links_equal_loops(spark, data_dir):
    scraped = read_table(spark, data_dir, "influencer_instagram").collect()
    channels = read_table(spark, data_dir, "influencer_youtube").collect()
    likes, views = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for p in scraped:
        if p.username is not None and all((x or 0) > 0 for x in (p.like_count, p.comments_count, p.follower_count)):
            likes[p.username][0] += p.like_count + p.comments_count
            likes[p.username][1] += p.follower_count
    for c in channels:
        if c.username is not None and (c.subscriber_count or 0) > 0 and c.total_view_count is not None:
            views[c.username][0] += c.total_view_count
            views[c.username][1] += c.subscriber_count
    rates = {n: (likes[n][0] / likes[n][1], views[n][0] / views[n][1]) for n in likes.keys() & views.keys()}
    want = {(n, *r, *(1 + sum(o[i] > r[i] for o in rates.values()) for i in (0, 1))) for n, r in rates.items()}
    got = spark_rows(posts.influencer_engagement_ranking(spark, data_dir))
    assert len(got) == len(want) and set(got) == want

    def key(name):
        return unicodedata.normalize("NFC", name or "").lower().strip(" ")

    names = defaultdict(set)
    for c in channels:
        names[key(c.username)].add(c.username)
    links = defaultdict(bool)
    for p in scraped:
        if p.user_id is not None and key(p.username):
            for channel in names.get(key(p.username), ()):
                links[p.user_id, channel] |= p.username == channel
    got = spark_rows(posts.cross_platform_identity_links(spark, data_dir))
    assert len(got) == len(links) and {(u, c): e for u, c, e in got} == links


def test_monthly_growth_equals_a_loop(spark, data_dir):
    held = defaultdict(list)
    for p in read_table(spark, data_dir, "influencer_instagram").collect():
        if p.user_id is not None and p.timestamp is not None:
            held[p.user_id, p.post_id].append(p)
    months = defaultdict(list)
    for (user, _), rows in held.items():
        most = [max((x for r in rows if (x := r[c]) is not None), default=None) for c in ("like_count", "comments_count", "follower_count")]
        months[user, min(r.timestamp for r in rows).date().replace(day=1)].append(most)
    want, last = set(), {}
    for (user, month), rows in sorted(months.items()):
        peak = max((f for *_, f in rows if f is not None), default=None)
        growth = None if peak is None or user not in last else peak - last[user]
        want.add((user, month, len(rows), sum(r[0] or 0 for r in rows), sum(r[1] or 0 for r in rows), peak, growth))
        if peak is not None:
            last[user] = peak
    got = spark_rows(posts.influencer_monthly_growth(spark, data_dir))
    assert len(got) == len(want) and set(got) == want


def test_schedule_changes_equal_a_loop(spark, data_dir):
    limits, versions = defaultdict(dict), defaultdict(set)
    for h in read_table(spark, data_dir, "quote_header").collect():
        versions[h.Source_System_Code, h.Quote_Policy_Number].add(h.policy_version_date)
    for r in read_table(spark, data_dir, quote_jobs.LOADED).collect():
        if r.Quote_Policy_Number is not None and r.Record_Effective_Date is not None:
            policy, entry = (r.Source_System_Code, r.Quote_Policy_Number), (r.Quote_Line_Scheduled_Item_Unique_Key, r.Quote_Line_Coverage_ID)
            versions[policy].add(r.Record_Effective_Date)
            held = limits[policy, r.Record_Effective_Date]
            held[entry] = max((x for x in (held.get(entry), r.Limit_Amount) if x is not None), default=None)
    want = set()
    for policy, dates in versions.items():
        dates = sorted(dates)
        for before, now in zip(dates, dates[1:]):
            old, new = limits.get((policy, before), {}), limits.get((policy, now), {})
            for entry in old.keys() | new.keys():
                change = "added" if entry not in old else "removed" if entry not in new else "limit" if old[entry] != new[entry] else None
                if change:
                    want.add((*policy, now, before, *entry, change, old.get(entry), new.get(entry)))
    got = spark_rows(quote_jobs.policy_schedule_changes(spark, data_dir))
    assert want and len(got) == len(want) and set(got) == want
