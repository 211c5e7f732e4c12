"""The signed manifest against trees built by hand.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from assay.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, low int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root over ``nodes`` and for each its siblings, level by level."""
    proofs, held = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(held):
            first = i - i % fanout
            for m in members:
                proofs[m] += "".join(nodes[j] for j in range(first, min(first + fanout, len(nodes))) if j != i)
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        held = [sum(held[i : i + fanout], []) for i in range(0, len(held), fanout)]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> Counter:
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(*r[:5]), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climbed([x[2] for x in sorted(groups[g], key=lambda x: x[:3])], fanout) for g in order}
    root, upper = climbed([trees[g][0] for g in order], fanout)
    out = Counter()
    for g, above in zip(order, upper, strict=True):
        for x, proof in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1], strict=True):
            out[(x[3][0], x[2], trees[g][0], root, sha(proof + above))] += 1
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sizes = {None: 3, "de": 1, "en": 150, "Zz": 64, "é": 65, "": 2}
    rows = [(7 * i + k, f"s{i % 3}", lang, i, f"text {i}\n", "t", 1, "x") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    return rows + [rows[5], rows[5], (None, None, "en", None, None, None, None, None), (9000, "", "en", 0, "é" * 50_000, "t", 1, "x")]


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_trees_built_by_hand(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    records = docs.withColumn("leaf", manifest.record_digest("doc_id", "source", "lang", "n_chars", "text"))
    found = manifest.dataset_manifest(records, "leaf", "lang", ["doc_id"], fanout)
    assert found.columns == [*records.columns, "subroot", "root", "path"]
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(), manifest.folded("leaf")).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected(rows, fanout)
    assert all(r[5] == r.root for r in got)


def test_tampered_documents_do_not_verify(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.documents_with_proofs(spark, str(tmp_path)).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected(rows, 2)
    for r in got:
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_small_tables(spark):
    records = spark.createDataFrame([(1, "a", "d1")], "doc_id long, lang string, leaf string")
    only = manifest.dataset_manifest(records, "leaf", "lang", ["doc_id"]).first()
    assert (only.subroot, only.root, only.path) == ("d1", "d1", [])
    assert manifest.dataset_manifest(records.limit(0), "leaf", "lang", ["doc_id"]).collect() == []
