"""Packing tokenized documents into fixed-length sequences by the sum-of-squares rule.

Each document piece goes where the squared counts of open sequences per remaining gap become
smallest, which keeps gaps of many sizes available for later pieces. Pieces come longest first
and a new sequence starts only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.staging import staged
from regimeframe.llm.vocabulary import byte_encoder, encode_ids

# Pieces that one task packs; every such group leaves only a few sequences partly empty.
GROUP_PIECES = 32_768


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to `capacity`."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)
    used = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        gaps = np.flatnonzero(counts[size:capacity]) + size
        if len(gaps):
            change = counts[gaps - size] - counts[gaps]
            if gaps[0] == size:  # a filled sequence leaves the count of gaps
                change[0] = -counts[size] - 1
            gap = int(gaps[np.argmin(change)])
            counts[gap] -= 1
            sequence[k] = open_with[gap].pop()
        else:
            gap, sequence[k] = capacity, used
            used += 1
        offset[k] = capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_with[gap - size].append(int(sequence[k]))
    return sequence, offset


def document_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's token ids, with `end_id` added, into pieces of at most `capacity`.

    Only the first piece of a longer document may be shorter. Columns: `doc_id`, `piece`,
    `start`, `length` and `ids_crc32`, the checksum of the ids as little-endian 32-bit integers.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shipped.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode_ids(encoder, text or ""), end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all documents in sequences of at most `capacity` tokens.

    `docs` needs `doc_id` (long) and `text`; `vocabulary` is the content of a byte-level `.json`
    vocabulary. Adds `sequence_id` and `offset` to the columns of `document_pieces`. A null or
    empty text is a piece of one token, the end. Repeated rows are packed once each.
    """
    pieces = staged(
        document_pieces(docs, vocabulary, capacity, end_id).withColumn("row", F.monotonically_increasing_id()), "document-pieces"
    )
    groups = max(1, ceil(pieces.count() / GROUP_PIECES))

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(group.column("length").to_numpy(), capacity)
        number = group.column("group")[0].as_py()
        return group.drop(["row", "group"]).append_column("sequence_id", pa.array(sequence + (number << 32))).append_column("offset", pa.array(offset))

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
