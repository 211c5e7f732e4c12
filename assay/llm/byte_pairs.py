"""Encode texts with byte-level BPE, each distinct word of the corpus once, and decode them again.

Texts are split into words, held in chunks: a chunk lists its distinct words once and its texts as numbers of
these words, by position.  The words of all chunks are made distinct across the corpus and encoded; their ids
are sent back to each chunk, where they take their words' positions.  Only words and compressed positions are
shuffled, never one row for each word of the text, and a task holds one chunk's distinct words and a few texts.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64

from assay.llm.packing import SPLIT, encoder
from assay.sources import read_table

#: Words of a chunk, but for its last text, which is never cut.
CHUNK_WORDS = 1 << 23
#: Words that are sent or put together at once, but for the last text.
WORDS_TOGETHER = 1 << 17
#: A few texts of a chunk.  They travel serialised: a nested column costs time in every row, most of which are words.
TEXTS = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("positions", pa.binary())])


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(ranks_file: str) -> bytes:
    with open(ranks_file, "rb") as f:
        return f.read()


def word_chunks(docs: DataFrame, texts: bool) -> DataFrame:
    """The distinct words of each chunk (``chunk``, ``number``, ``word``), or its ``texts``, a few a row.

    ``texts`` is a serialised row of ``TEXTS``: ``lengths`` in words and compressed ``positions``, which are numbers of words.
    ``chunk`` is a digest of what the chunk holds, so it is the same whenever the rows are read again.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT).findall

        def chunk() -> Iterator[pa.RecordBatch]:
            lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
            held, words = np.concatenate(numbers), np.array(list(number), object)
            # Frequent words first: most numbers are then small, and compress well byte by byte.
            order = np.bincount(held, minlength=len(words)).argsort(kind="stable")[::-1]
            place = np.empty(len(words), "<u4")
            place[order] = np.arange(len(words))
            held = place[held]
            digest = xxh3_64(repr((doc_ids, lengths.tolist())).encode())
            digest.update(held)
            digest = digest.intdigest() >> 2
            if not texts:
                for a in range(0, len(words), WORDS_TOGETHER):
                    some = pa.array(words[order[a : a + WORDS_TOGETHER]], pa.string())
                    columns = [np.full(len(some), digest), np.arange(a, a + len(some), dtype=np.int32), some]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "number", "word"])
                return
            ends = np.concatenate([[0], lengths.cumsum()])
            cuts = np.flatnonzero(np.diff((lengths + 1).cumsum() // WORDS_TOGETHER)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(lengths)], strict=True):
                planes = held[ends[a] : ends[b]].view(np.uint8).reshape(-1, 4).T.tobytes()
                packed = pa.compress(planes, codec="zstd", asbytes=True)
                row = pa.record_batch([[doc_ids[a:b]], [lengths[a:b]], [packed]], TEXTS).serialize().to_pybytes()
                yield pa.record_batch([[digest], [row]], ["chunk", "texts"])

        def fresh() -> tuple[defaultdict, list, list]:
            number = defaultdict()
            number.default_factory = number.__len__  # a new word takes the next number
            return number, [], []

        (number, doc_ids, numbers), size = fresh(), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = split(text.as_py() or "")
                doc_ids.append(doc_id)
                numbers.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                size += len(words) + 1
                if size >= CHUNK_WORDS:
                    yield from chunk()
                    (number, doc_ids, numbers), size = fresh(), 0
        if doc_ids:
            yield from chunk()

    schema = "chunk long, " + ("texts binary" if texts else "number int, word string")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(chunked, schema)


def id_type(ranks: bytes) -> np.dtype:
    """The narrowest type that holds every id of a vocabulary, in which ids are packed while shuffled."""
    return np.min_scalar_type(max((int(line.split()[1]) for line in ranks.splitlines() if line), default=0))


def encoded_words(held: DataFrame, ranks: bytes) -> DataFrame:
    """``chunk``, ``number`` and packed ``ids`` for every ``word`` of ``held``.

    Equal words meet in one task, side by side, and are encoded once.  No word is in a chunk twice, so none
    has more than a small share of the rows.
    """
    kind, ranks = id_type(ranks), held.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, ids = encoder(ranks.value).encode_ordinary, None, None
        for batch in batches:
            column = []
            for word in batch["word"].to_pylist():
                if word != last:
                    last, ids = word, np.array(encode(word), kind).tobytes()
                column.append(ids)
            columns = [batch["chunk"], batch["number"], pa.array(column, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "number", "ids"])

    together = held.repartition("word").sortWithinPartitions("word")
    return together.mapInArrow(encoded, "chunk long, number int, ids binary")


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all runs of ``lengths`` from ``starts``, one run after the other."""
    ends = lengths.cumsum()
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def ids_by_number(numbers: list[np.ndarray], ids: list[pa.Array], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word of a chunk has, by the word's number, and the ids of all, one word after the other."""
    if not ids:
        return np.empty(0, np.int64), np.empty(0, kind)
    # Equal chunks have one digest and each bring the same words.
    ids = pa.concat_arrays(ids).take(pa.array(np.unique(np.concatenate(numbers), return_index=True)[1]))
    tokens_of = pc.binary_length(ids).to_numpy().astype(np.int64) // kind.itemsize
    return tokens_of, np.frombuffer(ids.buffers()[2], kind, tokens_of.sum())


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``, by the ranks in a vocabulary file.

    Whole texts are encoded, without special tokens.  A null or empty text has no ids.  Repeated rows are
    encoded each on their own; an empty table gives no rows.  ``docs`` is read twice, which costs less than
    storing the positions of all words, so it must give the same rows in the same order both times.
    """
    ranks = read_ranks(ranks_file or default_ranks_file())
    words, kind = encoded_words(word_chunks(docs, texts=False), ranks), id_type(ranks)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, numbers, ids = None, [], []
        for batch in batches:
            turns = batch["turn"].to_numpy()
            cuts = (np.flatnonzero(np.diff(turns)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(turns)], strict=True):
                if turns[a] >> 1 != chunk:
                    chunk, numbers, ids, ready = turns[a] >> 1, [], [], False
                if not turns[a] & 1:
                    numbers.append(batch["number"][a:b].to_numpy())
                    ids.append(batch["packed"][a:b])
                    continue
                if not ready:
                    tokens_of, values = ids_by_number(numbers, ids, kind)
                    first, ready = tokens_of.cumsum() - tokens_of, True
                    numbers, ids = [], []
                for texts in batch["packed"][a:b]:
                    (row,) = pa.ipc.read_record_batch(texts.as_buffer(), TEXTS).to_pylist()
                    doc_ids, lengths, packed = row.values()
                    planes = pa.decompress(packed, 4 * sum(lengths), codec="zstd", asbytes=True)
                    here = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                    if len(here) and here.max() >= len(tokens_of):
                        raise ValueError("the documents changed between two reads; store them first")
                    tokens = tokens_of[here]
                    offsets = np.concatenate([[0], tokens.cumsum()])[np.cumsum([0, *lengths])]
                    laid_out = values[runs(first[here], tokens)].astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(laid_out))
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists], ["doc_id", "ids"])

    # By turn, all words of a chunk come before its texts.
    words = words.select((F.col("chunk") * 2).alias("turn"), "number", F.col("ids").alias("packed"))
    texts = word_chunks(docs, texts=True).select(F.col("chunk") * 2 + 1, F.lit(0), "texts")
    together = words.union(texts).repartition(F.shiftright("turn", 1)).sortWithinPartitions("turn")
    return together.mapInArrow(placed, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``ids``) with the ``decoded`` bytes of their ``ids``.

    Ids are joined with the table of token bytes, which is as small as the vocabulary and is broadcast.
    Null ids have null bytes, no ids have none.  An id that the vocabulary lacks is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file or default_ranks_file()))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                ids = rows["ids"]
                tokens = table.take(ids.flatten())
                ends = np.concatenate([[0], np.diff(ids.offsets.to_numpy()).cumsum()])
                data, places = tokens.buffers()[2], np.frombuffer(tokens.buffers()[1], np.int64)[ends]
                whole = [data[a:b].to_pybytes() for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
                whole = [x if known else None for x, known in zip(whole, ids.is_valid().to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids, pa.array(whole, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of every token, by id."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all ``documents`` for many languages, decode them again, and give digests of both."""
    both_ways = decode_texts(encode_texts(read_table(spark, data_dir, "documents")))
    return both_ways.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
