"""Address rules and vector groups against brute force; addresses and vectors are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np

from assay.llm import urls, vectors


def test_addresses_by_hand(spark):
    cases = {
        "http://WWW.Example.org/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/123?q": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://casino-win.net/": ("casino-win.net", "/", None, "block"),
        "http://casinowin.net": ("casinowin.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:5] for r in urls.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0)).collect() == []


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + 0.15 * rng.standard_normal(16)).astype(np.float32).tolist(), i % 3) for i in range(600)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, rows[0][1], None),
             (705, [1.0, 2.0], 1), (706, [], 1), rows[5]]
    got = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    usable = rows[:600] + rows[-1:]
    units = np.array([r[1] for r in usable], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    close = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.array([r[0] for r in usable])
    for _ in range(50):
        group = np.where(close, group, 10**6).min(1)
    expected = Counter((r[0], int(n) - 1, int(g)) for r, n, g in zip(usable, close.sum(1), group, strict=True))
    expected.update((r[0], 0, r[0]) for r in rows[600:-1])
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == expected


def test_pairs_with_a_common_direction_are_found(spark):
    """Isolated pairs just above the threshold among vectors at a mean cosine of 0.8."""
    rng = np.random.default_rng(3)
    units = rng.standard_normal((30000, 64))
    units[:, 0] = 0
    units *= np.sqrt(0.2) / np.linalg.norm(units, axis=1, keepdims=True)
    units[:, 0] = np.sqrt(0.8)
    aside = rng.standard_normal((1000, 64))
    aside[:, 0] = 0
    own = units[:1000, 1:] / np.sqrt(0.2)
    aside[:, 1:] -= (aside[:, 1:] * own).sum(1, keepdims=True) * own
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    turn = 1 - (1 - 0.935) / 0.2  # the cosine without the common direction
    units[1000:2000, 1:] = np.sqrt(0.2) * (turn * own + np.sqrt(1 - turn**2) * aside[:, 1:])
    table = spark.createDataFrame([(i, x, 1) for i, x in enumerate(units.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vector_groups(table).collect()}
    assert sum(got[i] > 0 for i in range(1000, 2000)) >= 985


def test_pairs_across_partitions_are_found(spark):
    """Neighbours in one sorted pass, with a partition's end between them."""
    rows = [(0, 1, 2, i, bytes([i]), [float(np.cos(i // 2)), float(np.sin(i // 2))]) for i in range(6)]
    schema = "pass int, label int, size int, code long, key binary, embedding array<double>"
    passes = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    links = {frozenset((bytes(r.a), bytes(r.b))) for r in vectors.window_links(passes, 0.999).collect()}
    assert links == {frozenset((bytes([i]), bytes([i + 1]))) for i in (0, 2, 4)}
