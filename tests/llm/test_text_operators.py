"""Text operators against brute force on small rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import time
from tokenizers import Tokenizer

from assay.llm import language, lines, mixing, near_duplicates, packing, passages, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, document string"
ODD = [None, "", "   ", "\n\n", "one", "one two", "Same line\nother", "<|endoftext|> tail", "é ü\tñ"]


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bcdfgl") + rng.choice("aeiou") + rng.choice("mnrst") + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact copies, near copies, a shared passage, repeated rows and clashing column names."""
    base, shared = made_up(1, 80), made_up(2, 60) + "."
    texts = [*ODD, base, base, base.replace(" ", "  "), base + " extra", "start " + base]
    texts += [f"{made_up(10 + i, 30)}\nA shared footer\n{shared}" for i in range(12)] + [made_up(50, 9000)]
    rows = [(i, text, "xx", f"s{i % 3}" if i % 4 else None, "7", "d") for i, text in enumerate(texts)]
    rows += [rows[9], rows[9], (None, "no id here", None, None, None, None), (3, "other text, same id", None, "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


@pytest.mark.parametrize("job", [
    mixing.mix_report, mixing.mix_documents, lines.line_report, lines.drop_repeated_lines, language.in_known_language,
    near_duplicates.near_duplicate_groups, near_duplicates.one_of_each_group, passages.shared_passages,
    packing.pack_documents, lambda d: toxicity.score_toxicity(d, None), lambda d: quality.judge_quality(d, np.zeros(quality.CELLS)),
])
def test_empty_table_gives_no_rows(docs, job):
    assert job(docs.limit(0)).collect() == []


def test_mix_meets_targets(docs, rows):
    got = mixing.mix_report(docs).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix_report(docs.repartition(3)).collect()))
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r.doc_id, len((r.text or "").encode().split())) for r in rows)
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(sum(r["size"] for r in got))


def test_many_small_documents_come_close_to_every_target(spark):
    table = spark.createDataFrame([(i, made_up(i, 5 + i % 9), "abc"[min(i % 6, 2)]) for i in range(3000)], "doc_id long, text string, source string")
    taken = defaultdict(int)
    for r in mixing.mix_report(table).collect():
        taken[r.target] += r.taken
    assert len(taken) == 3
    assert all(words == pytest.approx(target, abs=8) for target, words in taken.items())


def test_lines_match_brute_force(docs, rows):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line).strip(" \t\n\x0b\x0c\r")

    found = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            found[key(line)].add(r.doc_id)
    expected = Counter()
    for r in rows:
        held = (r.text or "").split("\n")
        kept = [x for x in held if not (key(x) and len(found[key(x)]) >= 10)]
        expected[r.doc_id, len(held), len(held) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, lines.line_report(docs).collect())) == expected
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, bool(words))))


@pytest.mark.parametrize(("k", "threshold"), [(3, 0.85), (5, 0.8)])
def test_near_copies_match_brute_force(docs, rows, k, threshold):
    sets = [shingles(r.text, k) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, x in zip(rows, group, strict=True) if x == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    got = near_duplicates.near_duplicate_groups(docs, words_per_shingle=k, threshold=threshold).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


@pytest.mark.parametrize("threshold", [0.85, 0.8])
def test_pairs_just_above_the_threshold_are_linked(spark, threshold):
    """Sets about as large as a sketch, whose union is larger: every pair with its exact similarity."""
    rows, linked = [], set()
    for i in range(400):
        n = 60 + i % 21
        common = int(np.ceil(2 * n * threshold / (1 + threshold))) - (i % 5 == 0)
        for side in range(2):
            words = [f"w{i}x{j}" for j in range(common)] + [f"w{i}x{j}s{side}" for j in range(common, n)]
            rows.append((2 * i + side, " ".join(words)))
        if common >= threshold * (2 * n - common) - 1e-9:
            linked.add(2 * i + 1)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(table, words_per_shingle=1, threshold=threshold).collect()
    assert {r.doc_id for r in got if r.component_id != r.doc_id} == linked


def test_long_lists_lose_no_group(spark):
    """Hundreds of copies, each with its own changed word, are linked only through their original."""
    words = made_up(3, 90).split()
    texts = [" ".join(words)] + [" ".join([*words[:i % 85 + 2], f"new{i}", *words[i % 85 + 3 :]]) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(table, words_per_shingle=3, threshold=0.85).collect()
    assert {r.component_id for r in got} == {0}


def test_shared_passage_is_found_and_clean_text_left(docs, rows):
    found = passages.shared_passages(docs).collect()
    sharing = {r.doc_id for r in rows if r.text and "A shared footer" in r.text}
    assert sharing <= {r.doc_id for r in found}
    assert not {r.doc_id for r in rows if r.text in ODD or r.text == "no id here"} & {r.doc_id for r in found}
    assert sum(not r.removed for r in found if r.doc_id in sharing) >= 1


def test_edited_copies_of_a_passage_are_linked_through_their_original(spark):
    """Any two copies differ too much; only the text they were made from is similar to all."""
    words = made_up(3, 54).split()
    texts = [" ".join([*words[: i % 54], f"new{i}", *words[i % 54 + 1 :]]) for i in range(320)]
    texts = [x for x in [*texts[:200], " ".join(words), *texts[200:]] if len(passages.paragraph_ends(x)[1]) == 1]
    assert len(texts) > 300 and " ".join(words) in texts
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    # A change in the middle leaves 45 of 55 shingles in common with the original.
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i, 0) for i in range(len(texts))}


@pytest.mark.parametrize("line", [1, 4, 9, 15])
def test_shared_passage_of_short_lines_is_found_whole(spark, line):
    words = made_up(4, 60).split()
    shared = "\n".join(" ".join(words[i : i + line]) for i in range(0, 60, line))
    texts = [f"{made_up(20 + i, 30 + i)}\n{shared}\n{made_up(30 + i, 30)}" for i in range(3)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.n_words, r.first_doc_id) for r in found} == {(i, 30 + i, 60, 0) for i in range(3)}


def test_tokens_stay_out_of_python_while_they_are_placed(docs):
    plan = packing.pack_documents(docs, with_tokens=True)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "ArrowEvalPython [place(length" in plan


def test_packing_keeps_every_token(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for r in rows:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        starts = packing.cut_points(len(ids), 512)
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            expected[r.doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got = packing.pack_documents(docs, capacity=512, with_tokens=True).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        assert zlib.crc32(np.array(r.tokens, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512


def fewest_sequences(counts):
    """A lower bound: pieces over half a sequence need one each, and the others fill what those leave."""
    capacity, size = len(counts) - 1, np.arange(len(counts))
    best = -(-int((counts * size).sum()) // capacity)
    for least in range(capacity // 2 + 1):
        alone, half = size > capacity - least, (2 * size > capacity) & (size <= capacity - least)
        small = (size >= least) & (2 * size <= capacity)
        spare = capacity * counts[half].sum() - (counts * size)[half].sum()
        more = max(0, -(-int((counts * size)[small].sum() - spare) // capacity))
        best = max(best, int(counts[alone].sum() + counts[half].sum()) + more)
    return best


@pytest.mark.parametrize("shape", ["even", "small", "large"])
def test_patterns_place_every_piece_in_few_sequences(shape):
    counts = np.random.default_rng(1).integers(0, 400, 257)
    counts[0] = 0
    counts[{"even": 0, "small": 100, "large": 0}[shape] or 257 :] = 0
    counts[: 120 if shape == "large" else 0] = 0
    plan = packing.plan_patterns(counts)
    placed = np.zeros(257, np.int64)
    for times, pattern in plan:
        assert pattern.sum() <= 256
        np.add.at(placed, pattern, times)
    assert (placed == counts).all()
    assert sum(times for times, _ in plan) <= 1.01 * fewest_sequences(counts) + 1


def test_languages_on_held_out_text(spark):
    alphabets = {"aa": ["ba", "ko", "lu"], "bb": ["shi", "tre", "ön"]}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(alphabets[x], k=3)) for _ in range(8)), x) for i in range(80) for x in alphabets]
    tree = language.learn_languages(spark.createDataFrame(rows[:100], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([*rows[100:], (900, None, "aa"), (901, "12 !", "aa")], "doc_id long, text string, lang string")
    got = language.identify_languages(tests, tree).collect()
    assert all(r.lang_pred == ("und" if r.document.doc_id >= 900 else r.document.lang) and 0 <= r.score <= 1 for r in got)


def test_toxicity_on_held_out_text(spark):
    """The insults are invented words."""
    def text(i, toxic):
        words = made_up(i, 20).split()
        return " ".join([*words[:9], *(["zwurgle", "plonkhead"][i % 2 :][:1] if toxic else []), *words[9:]])

    labelled = spark.createDataFrame([(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled)
    tests = [(i, text(i, i % 2 == 0)) for i in range(1000, 1060)] + [(2001, "you zwurrgle"), (2003, None), (2005, "")]
    scored = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    right = sum(r.predicted == int(r.doc_id % 2 == 0) for r in scored if r.doc_id < 2000)
    assert right >= 58
    assert {r.doc_id: r.score for r in scored}[2003] == 0


def test_quality_figures_by_hand(spark):
    repeated = "a b c d e f a b c d e"
    rows = [(1, repeated), (2, "x #1\nx #1\n\n"), (3, None), (4, made_up(5, 40))]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), np.zeros(quality.CELLS)).collect()}
    assert tuple(got[1])[1:6] == (11, 11, 0, 0, 10) and got[1].base_failed
    assert tuple(got[2])[1:6] == (4, 6, 2, 1, 0) and not got[2].kept
    assert tuple(got[3])[1:6] == (0, 0, 0, 0, 0) and got[4].kept


def test_text_of_very_many_shared_lines_is_cut_quickly(spark):
    shared = "\n".join(f"line {i}" for i in range(60_000))
    rows = [(i, shared if i < 10 else "alone") for i in range(11)] + [(11, shared + "\nits own\n\nend")]
    started = time.monotonic()
    got = {r.doc_id: r for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("document.doc_id", "n_dropped", "kept_text").collect()}
    assert got[0].kept_text == "" and got[0].n_dropped == 60_000
    assert got[10].kept_text == "alone" and got[11].kept_text == "its own\n\nend"
    assert time.monotonic() - started < 60  # a scan of the dropped positions for every line takes minutes
