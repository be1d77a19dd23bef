"""Byte-level byte-pair encoding and decoding.

A text is split into words; each distinct word's bytes are folded by ranked merges: the
neighbours with the lowest rank join until no neighbours are in the rank map. Decoding
concatenates the pieces' bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from regimeframe.llm.batches import row_steps
from regimeframe.llm.vocabulary import SPLIT_PATTERN, ranks

# Distinct words that a worker remembers before it starts afresh.
WORD_LIMIT = 300_000
# Longer words, in bytes, are merged with a queue.
LONG_WORD = 200
# Texts are encoded in steps of this many characters, so their ids stay few at a time.
STEP_CHARS = 1 << 23

_WORDS = regex.compile(SPLIT_PATTERN)


def merge_ranked(word: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """Ids of one word after folding all merges, lowest rank first and leftmost on ties."""
    if word in rank_of:
        return [rank_of[word]]
    if len(word) > LONG_WORD:
        return _merge_long(word, rank_of)
    none = len(rank_of) + 1
    parts = [word[k : k + 1] for k in range(len(word))]
    pairs = [rank_of.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (lowest := min(pairs)) < none:
        k = pairs.index(lowest)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
        del pairs[k]
        if k < len(pairs):
            pairs[k] = rank_of.get(parts[k] + parts[k + 1], none)
        if k:
            pairs[k - 1] = rank_of.get(parts[k - 1] + parts[k], none)
    return [rank_of[part] for part in parts]


def _merge_long(word: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """The same for long words: a queue holds the pairs, and joined parts are skipped over."""
    end = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < len(word) and (rank := rank_of.get(word[start : end[middle]])) is not None:
            heappush(queue, (rank, start, end[middle]))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, stop = heappop(queue)
        middle = end[start]
        # Parts that have been joined since the pair was offered have another end, or none.
        if not 0 < middle < len(word) or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < len(word):
            before[stop] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    parts, start = [], 0
    while start < len(word):
        parts.append(rank_of[word[start : end[start]]])
        start = end[start]
    return parts


class _WordIds(dict):
    """Ids of words already seen by this worker, as bytes of 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        self.rank_of = ranks(vocabulary)

    def __missing__(self, word: str) -> bytes:
        if len(self) > WORD_LIMIT:
            self.clear()
        self[word] = found = np.array(merge_ranked(word.encode(), self.rank_of), dtype=np.int32).tobytes()
        return found


@lru_cache(maxsize=1)
def _worker_ids(vocabulary: bytes) -> _WordIds:
    return _WordIds(vocabulary)


@lru_cache(maxsize=1)
def _pieces(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: piece for piece, rank in ranks(vocabulary).items()}


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every text; null and empty texts have no ids.

    `vocabulary` is the content of a `.tiktoken` rank file or a byte-level `.json` file. Special
    tokens' strings are ordinary text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _worker_ids(shipped.value)
        for whole in batches:
            lengths = np.array([len(text or "") for text in whole.column("text").to_pylist()])
            for batch in row_steps(whole, lengths, STEP_CHARS):
                ids = [b"".join(map(ids_of.__getitem__, _WORDS.findall(text or ""))) for text in batch.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["doc_id", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds `decoded`, the bytes that the `ids` stand for, to `doc_id` and `ids`."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_of = _pieces(shipped.value)
        for batch in batches:
            column = batch.column("ids")
            ids, bounds = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[:-1]
            decoded = [b"".join(map(piece_of.__getitem__, part.tolist())) for part in np.split(ids, bounds)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
