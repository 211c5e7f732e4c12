"""Score toxicity with a support vector machine on a subsequence string kernel.

The kernel compares words by the letter runs they have in common, where a run may skip one letter at a
discount, so ``idxiot`` and ``i-d-i-o-t`` stay close to the insult they hide.  Nyström landmarks, a
sample of the training words, span the space the machine is trained in.  As its decision is linear in
the run features, it folds into one table of weights, and scoring a word is a sum of look-ups.

Labels are given for whole texts, yet one insult makes a text toxic.  Training therefore picks a witness
word for each toxic text, first by how unevenly words occur under the labels and then by the machine's
own scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.language import in_fold
from assay.llm.samples import sampled_ids
from assay.sources import read_table

RUNS = (3, 4, 5)  # letters in a run
SKIP = 0.6  # weight of a run that skips a letter
FEATURES = 1 << 16
LANDMARKS = 600
MISTAKE = 20.0  # weight of a clean word for each clean text that it made look toxic
SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]+){2,}\w(?!\S)")


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    middle: float


def words_of(text: str) -> set[str]:
    """Distinct words as letters only, in lower case; single letters set apart are joined to a word."""
    lowered = text.lower()
    joined = (re.sub(r"\W|_", "", spaced) for spaced in SPACED.findall(lowered))
    plain = {re.sub(r"[\W\d_]+", "", word) if not word.isalpha() else word for word in {*lowered.split(), *joined}}
    return {word for word in plain if len(word) > 2}


def run_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and weights of the runs of all words, and where each word's begin.

    Every word is scaled to length 1, so long words don't outweigh short ones.
    """
    text = "".join(f"^{word}$" for word in words)
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(word) + 2 for word in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    features, weights, owners = [], [], []
    for length in RUNS:
        for skipped in (None, *range(1, length)):
            offsets = [i + (skipped is not None and i >= skipped) for i in range(length)]
            n = len(letters) - offsets[-1]
            if n <= 0:
                continue
            inside = np.flatnonzero(owner[:n] == owner[offsets[-1] :])
            mixed = np.full(len(inside), length, np.uint64)
            for offset in offsets:
                mixed = (mixed ^ letters[inside + offset]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            features.append((mixed % np.uint64(FEATURES)).astype(np.int64))
            weights.append(np.full(len(inside), 1.0 if skipped is None else SKIP))
            owners.append(owner[inside])
    features, weights, owners = (np.concatenate(x) for x in (features, weights, owners))
    order = np.argsort(owners, kind="stable")
    features, weights, owners = features[order], weights[order], owners[order]
    weights = weights / np.sqrt(np.bincount(owners, weights**2, len(words)))[owners]
    return features, weights, owners


def word_scores(words: list[str], model: ToxicityModel) -> np.ndarray:
    if not words:
        return np.empty(0)
    features, weights, owners = run_features(words)
    return np.bincount(owners, weights * model.weights[features], len(words)) + model.bias


def train_machine(words: list[str], toxic: np.ndarray, counts: np.ndarray, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias of a squared-hinge support vector machine in the space of the landmarks."""
    features, weights, owners = run_features(words)
    rng = np.random.default_rng(seed)
    halves = [np.flatnonzero(toxic), np.flatnonzero(~toxic)]
    landmarks = np.concatenate([rng.permutation(h)[: LANDMARKS // 2] for h in halves])
    table = np.zeros((FEATURES, len(landmarks)), np.float32)
    for column, word in enumerate(landmarks):
        held = owners == word
        np.add.at(table[:, column], features[held], weights[held])
    kernel = np.zeros((len(words), len(landmarks)))
    bounds = np.searchsorted(owners, np.arange(len(words) + 1))
    for word, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        kernel[word] = weights[a:b] @ table[features[a:b]]
    values, vectors = np.linalg.eigh(kernel[landmarks])
    held = values > 1e-6 * values.max()
    whiten = vectors[:, held] / np.sqrt(values[held])
    inputs = np.column_stack([kernel @ whiten, np.ones(len(words))])
    sign, v = np.where(toxic, 1.0, -1.0), np.zeros(inputs.shape[1])
    cost = counts / np.where(toxic, counts[toxic].sum(), counts[~toxic].sum()) * len(words)
    for _ in range(20):  # Newton steps on the words inside the margin
        active = sign * (inputs @ v) < 1
        scaled = inputs[active] * cost[active, None]
        new = np.linalg.solve(np.eye(len(v)) + scaled.T @ inputs[active], scaled.T @ sign[active])
        if np.allclose(new, v, atol=1e-6):
            break
        v = new
    return (table @ (whiten @ v[:-1])).astype(np.float32), float(v[-1])


def learn_toxicity(labelled: DataFrame, texts_per_label: int = 2000, other_words: int = 6000) -> ToxicityModel | None:
    """Train on at most about ``texts_per_label`` texts of each label (``text``, ``toxic``).

    Only the sample's distinct words reach the driver.  None if a label has no text with a word.
    """
    usable = labelled.where((F.length("text") > 0) & F.col("toxic").isin(0, 1))
    sizes = dict(map(tuple, usable.groupBy("toxic").count().collect()))
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, texts_per_label / sizes[1]).otherwise(texts_per_label / sizes[0])
    sample = usable.where(F.shiftrightunsigned(F.xxhash64(F.lit("toxic"), "text"), 12) / float(2**52) < share)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(words_of(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch["toxic"].cast(pa.int32())], ["words", "toxic"])

    rows = sorted((toxic, words) for words, toxic in sample.select("text", "toxic").mapInArrow(split, "words array<string>, toxic int").collect() if words)
    texts = {label: [words for toxic, words in rows if toxic == label] for label in (0, 1)}
    return learn_from_words(texts, other_words) if texts[0] and texts[1] else None


def learn_from_words(texts: dict[int, list[list[str]]], other_words: int = 6000) -> ToxicityModel:
    """Train on the words of clean texts (0) and toxic ones (1), with about ``other_words`` clean words."""
    seen = {label: Counter(word for words in texts[label] for word in words) for label in (0, 1)}
    clean = [word for word, _ in sorted(seen[0].items(), key=lambda x: (-x[1], hash_of(x[0])))]
    half = other_words // 2
    clean = clean[:half] + sorted(clean[half:], key=hash_of)[:half]

    def unevenness(word: str) -> float:
        return seen[1][word] * np.log((seen[1][word] + 0.5) / (seen[0][word] * len(texts[1]) / len(texts[0]) + 0.5))

    witnesses = Counter(max(words, key=lambda w: (unevenness(w), w)) for words in texts[1])
    witnesses = Counter({w: n for w, n in witnesses.items() if n > 1 and not seen[0][w]}) or witnesses
    mistaken = Counter()
    for _ in range(4):
        held = [w for w in clean if w not in witnesses]
        words = [*witnesses, *held]
        counts = np.array([*witnesses.values(), *(1.0 + MISTAKE * mistaken[w] for w in held)])
        model = ToxicityModel(*train_machine(words, np.arange(len(words)) < len(witnesses), counts), 1.0, 0.0)
        tops = {label: [word_scores(words, model) for words in texts[label]] for label in (0, 1)}
        picked = Counter(words[int(s.argmax())] for words, s in zip(texts[1], tops[1], strict=True) if s.max() > 0)
        witnesses = Counter({w: n for w, n in (picked + witnesses).items() if seen[0][w] <= 0.05 * seen[1][w]}) or witnesses
        # Clean words that look toxic are the ones worth training against.
        mistaken.update(words[int(s.argmax())] for words, s in zip(texts[0], tops[0], strict=True) if s.max() > -0.5)
        clean = sorted({*clean, *mistaken})
    highest = {label: np.array([s.max() for s in tops[label]]) for label in (0, 1)}
    return ToxicityModel(model.weights, model.bias, *calibrated(highest[0], highest[1]))


def hash_of(word: str) -> int:
    return crc32(word.encode())


def calibrated(clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that turns a text's top score into a probability."""
    steps = np.unique(np.concatenate([clean, toxic]))
    wrong = np.searchsorted(np.sort(toxic), steps) / len(toxic) + 1 - np.searchsorted(np.sort(clean), steps) / len(clean)
    best = steps[wrong <= wrong.min() + 1e-12]
    below = clean[clean < best[-1]]
    return 6.0, float((best[-1] + (below.max() if len(below) else best[-1])) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, least_score: float = 0.7) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``least_score`` on).

    A whole text scores as its most toxic word.  Texts that are null or have no word score 0, as does
    everything without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value) if shared.value else None
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                words = words_of(text or "") if model else ()
                if new := [word for word in words if word not in known]:
                    if len(known) > 1_000_000:  # a cache only: forgotten words are scored again
                        known.clear()
                        new = list(words)
                    known.update(zip(new, word_scores(new, model).tolist(), strict=True))
                top = max((known[word] for word in words), default=None)
                scores.append(0.0 if top is None else 1 / (1 + np.exp(-np.clip(model.slope * (top - model.middle), -50, 50))))
            column = np.array(scores, np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(column), pa.array((column >= least_score).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def documents_scored_for_toxicity(spark: SparkSession, data_dir: str, texts_per_label: int = 2000) -> DataFrame:
    """Score all ``documents``, learning from the labels of two thirds of them.

    About ``texts_per_label`` labelled documents of each kind are read for training.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("doc_id is not null").where(~in_fold(F.col("doc_id"), 3, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (sampled_ids(labels.where(F.col("toxic") == label), texts_per_label) for label in (1, 0))
    model = learn_toxicity(docs.join(F.broadcast(toxic.unionByName(clean)), "doc_id"), texts_per_label)
    return score_toxicity(docs, model).select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted")
