"""Pack tokenised documents into sequences of a fixed length with as few sequences as possible.

The histogram of piece lengths has at most one entry per length, whatever the corpus' size.  On it a
configuration linear program is solved by multiplicative weights: lengths that earlier patterns cover
poorly gain weight, and a knapsack dynamic program prices the next pattern.  Rounded down, the
patterns take most pieces; what is left is packed largest first.  Spark then numbers the pieces of
each length and every piece looks up its place.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.store import stored
from assay.sources import read_table

#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, ordinal long"
)


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(rank_lines: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoder from lines of base64 token and rank."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: all but the first are ``capacity`` long."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def tokenised_pieces(docs: DataFrame, capacity: int, ranks_file: str, with_tokens: bool) -> DataFrame:
    """Cut every document's tokens and number the pieces of each length within their task."""
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encode = encoder(ranks.value).encode_ordinary
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, tokens = [], []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, 256).columns), strict=True):
                    ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                    starts = cut_points(len(ids), capacity)
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                        seen[b - a] += 1
                        if with_tokens:
                            tokens.append(ids[a:b].astype(np.int32))
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                if with_tokens:
                    columns.append(pa.array(tokens, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECES + ", tokens array<int>" * with_tokens
    names = [column.split()[0] for column in schema.split(", ")]
    whole = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(whole.mapInArrow(pieces, schema), "token-pieces")


def priciest_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: the lengths of the most valuable pattern that fits."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room], choice[room] = best[room - 1], -1
        if k := fits[room]:
            worth = best[room - lengths[:k]] + values[:k]
            if worth[i := int(worth.argmax())] > best[room]:
                best[room], choice[room] = worth[i], i
    pattern, room = [], capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern.append(choice[room])
            room -= lengths[choice[room]]
    return np.array(pattern, np.int64)


def largest_first(left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Best-fit patterns: each gap takes the largest piece that fits, and a pattern repeats while it can."""
    left, plan = left.copy(), []
    while left.any():
        pattern, room, free = [], len(left) - 1, left.copy()
        while len(fitting := np.flatnonzero(free[: room + 1])):
            length = int(fitting[-1])
            pattern.append(length)
            free[length] -= 1
            room -= length
        held, each = np.unique(pattern, return_counts=True)
        times = int((left[held] // each).min())
        left[held] -= times * each
        plan.append((times, np.array(pattern)))
    return plan


def weighted_patterns(counts: np.ndarray, rounds: int, rate: float) -> list[tuple[int, np.ndarray]]:
    """The configuration program's patterns by multiplicative weights, rounded down to whole uses."""
    capacity, left, plan = len(counts) - 1, counts.copy(), []
    lengths = np.flatnonzero(counts)
    demand = counts[lengths].astype(float)
    step = float((demand * lengths).sum() / capacity) / rounds
    if step < 1:
        return []  # fewer sequences than rounds: every use would round down to none
    # First prices: the room a piece fills, or a whole sequence if no two such pieces share one.
    price = np.where(2 * lengths > capacity, 1.0, lengths / capacity)
    covered, chosen = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        pattern = priciest_pattern(lengths, price * np.exp(-rate * np.minimum(covered, 50)), capacity)
        np.add.at(covered, pattern, step / demand[pattern])
        chosen[tuple(sorted(lengths[pattern].tolist(), reverse=True))] += 1
    for pattern, picked in chosen.items():
        held, each = np.unique(pattern, return_counts=True)
        times = min(int(step * picked), int((left[held] // each).min()))
        if times:
            left[held] -= times * each
            plan.append((times, np.array(pattern)))
    return plan


def plan_patterns(counts: np.ndarray, rounds: int = 150, rate: float = 1.0) -> list[tuple[int, np.ndarray]]:
    """Patterns (times used, piece lengths) that place ``counts[length]`` pieces of every length.

    ``counts`` has ``capacity + 1`` entries.  Work depends on the capacity, not on the counts.  What
    rounding leaves is packed largest first.  With few rounds the program's solution is approximate, so
    packing everything largest first is tried too and the plan with fewer sequences is returned.
    """
    counts = counts.astype(np.int64)
    if not counts.any():
        return []
    plan = weighted_patterns(counts, rounds, rate)
    left = counts.copy()
    for times, pattern in plan:
        np.subtract.at(left, pattern, times)
    return min(plan + largest_first(left), largest_first(counts), key=lambda p: sum(times for times, _ in p))


def lay_out(plan: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Runs of places, sorted by length and first rank.

    Columns: length, first rank, pieces per sequence, first sequence, first offset.
    """
    runs, ranks, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length, each in zip(*(x[::-1].tolist() for x in np.unique(pattern, return_counts=True)), strict=True):
            first = ranks.get(length, 0)
            runs.append((length, first, each, sequence, offset))
            ranks[length] = first + each * times
            offset += length * each
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, with_tokens: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, if asked for, ``tokens``.  Every document ends with token 0, so a
    null or empty text is one token.  Only documents longer than a sequence are cut.  Repeated rows
    are packed each on their own; an empty table gives no rows.
    """
    pieces = tokenised_pieces(docs, capacity, ranks_file or default_ranks_file(), with_tokens)
    by_part = pieces.groupBy("part", "length").agg((F.max("ordinal") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = stored(
        by_part.withColumn("first_rank", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "length-ranks"
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in first_rank.groupBy("length").agg(F.sum("n")).collect():  # at most one row a length
        counts[length] = n
    runs = lay_out(plan_patterns(counts))
    # One sortable number per run; ranks stay below 2**50.
    starts = (runs[:, 0] << 50) + runs[:, 1]

    # Only lengths and ranks go to Python workers; the tokens stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(starts, (length << 50) + rank, "right") - 1]
        within = rank - run[:, 1]
        sequence, offset = run[:, 3] + within // run[:, 2], run[:, 4] + within % run[:, 2] * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *["tokens"] * with_tokens]
    ranked = pieces.join(first_rank.drop("n"), ["part", "length"])
    placed = ranked.select(*kept, place("length", F.col("first_rank") + F.col("ordinal")).alias("place"))
    return placed.select(*kept, "place.sequence_id", "place.offset")


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
