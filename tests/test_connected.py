"""Groups of linked nodes and the creators they make, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict

from assay.operators.connected import connected_groups
from assay.plans import posts
from assay.plans.posts import CHANNELS, POSTS
from assay.sources import read_table


def smallest_reachable(links) -> dict:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    loose = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = chain + star + loose + loose[:5]
    rng.shuffle(links)
    want = {n: g for n, g in smallest_reachable(links).items() if n != g}
    df = spark.createDataFrame([*links, (None, 3), (4, None), (7, 7)], "x long, y long")
    got = connected_groups(df).collect()
    assert {r.node: r.group_id for r in got} == want and len(got) == len(want)
    assert connected_groups(df.limit(0)).collect() == []


def test_creators_equal_plain_loops(spark, data_dir):
    followers, subscribers = defaultdict(int), defaultdict(set)
    for r in read_table(spark, data_dir, POSTS).where("user_id is not null").collect():
        followers[r.user_id] = max(followers[r.user_id], r.follower_count or 0)
    for r in read_table(spark, data_dir, CHANNELS).where("username is not null").collect():
        subscribers[r.username].add(r.subscriber_count)
    links = [(r.user_id, r.channel_username) for r in posts.cross_platform_identity_links(spark, data_dir).collect()]
    group = smallest_reachable([((0, a), (1, c)) for a, c in links])
    want = defaultdict(lambda: [0, 0, 0, 0])
    for account, peak in followers.items():
        row = want[group.get((0, account), (0, account))[1]]
        row[0] += 1
        row[2] += peak
    for channel in {c for _, c in links}:
        row = want[group[1, channel][1]]
        row[1] += 1
        row[3] += sum(n or 0 for n in subscribers[channel])
    got = posts.creator_total_audience(spark, data_dir).collect()
    assert {r.creator_id: list(r)[1:] for r in got} == dict(want) and len(got) == len(want)
    assert any(r.channel_count for r in got)
