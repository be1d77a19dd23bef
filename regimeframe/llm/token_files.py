"""Token-id files compressed by pair grammars (Re-Pair), readable document by document.

Documents are ordered by id and gathered into blocks. In each block, frequent pairs of
neighbouring ids are replaced by new symbols again and again; a pair never reaches across two
documents. The file keeps each block's rules with the lengths they expand to, the remaining
symbols, and how many symbols and ids each document has, so one document can be expanded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.llm.vocabulary import byte_encoder, encode_ids

BLOCK_IDS = 1 << 18
# A pair must occur this often in a block to become a rule.
LEAST_USES = 24

FILE_SCHEMA = (
    "shard int, shard_start long, n_ids long, doc_ids array<long>, doc_sizes array<int>, doc_symbols array<int>, "
    "first_rule int, rules binary, rule_lengths binary, symbols binary"
)


def compress(ids: np.ndarray, sizes: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols), remaining symbols and symbols per document of one block.

    `sizes` holds the documents' numbers of ids; symbols from `first_rule` on stand for rules.
    """
    end = len(ids)
    symbols = np.append(ids.astype(np.int32), np.int32(-1))
    # Symbols stay in place and know their neighbours in the same document, so a round costs what it changes.
    after = np.arange(1, end + 2, dtype=np.int32)
    after[np.cumsum(sizes) - 1] = after[end] = end
    before = np.full(end + 1, end, dtype=np.int32)
    before[after[:end]] = np.arange(end, dtype=np.int32)
    before[end] = end
    weight, marked = np.zeros(end + 1, dtype=np.int32), np.zeros(end + 1, dtype=bool)
    rules: list[np.ndarray] = [np.zeros((0, 2), dtype=np.int32)]
    following, mixer = first_rule, 0x9E3779B1
    # Where a pair may be frequent. Later that can only be next to new symbols, or where a frequent pair was left.
    open_at = np.flatnonzero(after[:end] != end)
    while len(open_at):
        left, right = symbols[open_at], symbols[after[open_at]]
        bits = max(8, len(open_at).bit_length())
        mixed = (left.view(np.uint32) * np.uint32(mixer) ^ right.view(np.uint32)) * np.uint32(0x85EBCA6B)
        slot = (mixed >> np.uint32(32 - bits)).astype(np.intp)
        often = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] >= LEAST_USES)
        common, left, right, slot = open_at[often], left[often], right[often], slot[often]
        # Each slot counts one of its pairs; others wait for the next round, whose slots differ.
        holder = np.zeros(1 << bits, dtype=np.int32)
        holder[slot] = np.arange(len(slot), dtype=np.int32)
        counted = (left[holder[slot]] == left) & (right[holder[slot]] == right)
        mixer = mixer * 5 & 0xFFFFFFFF
        uses = np.bincount(slot[counted], minlength=1 << bits)
        chosen = np.flatnonzero(uses >= LEAST_USES)
        chosen = chosen[np.argsort(uses[chosen], kind="stable")]
        order = np.zeros(1 << bits, dtype=np.int32)
        order[chosen] = np.arange(1, len(chosen) + 1)
        # Of overlapping pairs the most frequent one is replaced; in a run of one pair, every second.
        own = order[slot] * counted
        weight[common] = own
        earlier, place = weight[before[common]], np.arange(len(common))
        second = (place - np.maximum.accumulate(np.where(own == earlier, 0, place))) % 2 == 1
        taken = (own > 0) & (own >= earlier) & (own >= weight[after[common]]) & ~second
        weight[common] = 0
        kept, left_over = common[taken], common[~taken & ((own > 0) | ~counted)]
        symbols[kept] = own[taken] + (following - 1)
        gone = after[kept]
        after[kept] = after[gone]
        before[after[kept]] = kept
        before[end] = end
        symbols[gone] = -1
        for places in (kept, before[kept], left_over):
            marked[places] = True
        open_at = np.flatnonzero(marked)
        marked[open_at] = False
        open_at = open_at[(symbols[open_at] >= 0) & (after[open_at] != end)]
        rules.append(np.stack([left[holder[chosen]], right[holder[chosen]]], axis=1))
        following += len(chosen)
    stays = symbols[:end] >= 0
    per_document = np.add.reduceat(stays, np.cumsum(sizes) - sizes, dtype=np.int64)
    return np.concatenate(rules), symbols[:end][stays], per_document


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule expands to."""
    lengths = np.zeros(len(rules), dtype=np.int64)
    waiting = np.arange(len(rules))
    while len(waiting):
        parts = rules[waiting] - first_rule
        known = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        ready = (known > 0).all(axis=1)
        lengths[waiting[ready]] = known[ready].sum(axis=1)
        waiting = waiting[~ready]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that a run of symbols stands for."""
    # Rules use earlier rules only, so each is spelled out once.
    spelled: list[list[int]] = []
    for left, right in rules.tolist():
        spelled.append((spelled[left - first_rule] if left >= first_rule else [left]) + (spelled[right - first_rule] if right >= first_rule else [right]))
    flat = np.fromiter(chain.from_iterable(spelled), dtype=np.uint32)
    lengths = np.array([len(ids) for ids in spelled], dtype=np.int64)
    ruled = np.flatnonzero(symbols >= first_rule)
    which = symbols[ruled].astype(np.int64) - first_rule
    sizes = np.ones(len(symbols), dtype=np.int64)
    sizes[ruled] = size = lengths[which]
    found = np.repeat(symbols.astype(np.uint32), sizes)
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    found[np.repeat((np.cumsum(sizes) - sizes)[ruled], size) + inside] = flat[np.repeat((np.cumsum(lengths) - lengths)[which], size) + inside]
    return found


def write_token_files(docs: DataFrame, vocabulary: bytes, path: str, end_id: int) -> None:
    """Write the token ids of all texts, each followed by `end_id`, in ascending order of `doc_id`.

    `docs` needs `doc_id` (long) and `text`; null and empty texts have only the end id. Rows
    without `doc_id` come first, repeated rows follow each other. `path` must not exist.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shipped.value)
        shard, first_rule, done = TaskContext.get().partitionId(), encoder.max_token_value + 1, 0
        doc_ids: list[int | None] = []
        found: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids, sizes = np.concatenate(found), np.array([len(f) for f in found])
            rules, symbols, doc_symbols = compress(ids, sizes, first_rule)
            width = "<u2" if first_rule + len(rules) <= 1 << 16 else "<u4"
            row = (shard, done, len(ids), doc_ids, sizes, doc_symbols, first_rule)
            data = (rules.astype("<u4"), rule_lengths(rules, first_rule).astype("<u4"), symbols.astype(width))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32())
            names = [part.split()[0] for part in FILE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(
                [*(pa.array([x], t) for x, t in zip(row, types, strict=True)), *(pa.array([d.tobytes()], pa.binary()) for d in data)], names=names
            )

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                found.append(np.append(encode_ids(encoder, text or ""), np.uint32(end_id)))
                waiting += len(found[-1])
                if waiting >= BLOCK_IDS:
                    yield block()
                    done, waiting, doc_ids, found = done + waiting, 0, [], []
        if found:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, FILE_SCHEMA).write.parquet(path)


def _symbols(row: dict) -> tuple[np.ndarray, np.ndarray]:
    rules = np.frombuffer(row["rules"], dtype="<u4").astype(np.int64).reshape(-1, 2)
    width = "<u2" if row["first_rule"] + len(rules) <= 1 << 16 else "<u4"
    return rules, np.frombuffer(row["symbols"], dtype=width)


def block_documents(row: dict, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Position in the block, offset in ids, and ids of the documents of one block.

    With `wanted`, only those documents are expanded.
    """
    rules, symbols = _symbols(row)
    offsets = np.cumsum([0, *row["doc_sizes"]])
    chosen = np.array([wanted is None or doc_id in wanted for doc_id in row["doc_ids"]])
    ids = expand(symbols[np.repeat(chosen, row["doc_symbols"])], rules, row["first_rule"])
    done = 0
    for k in np.flatnonzero(chosen).tolist():
        size = row["doc_sizes"][k]
        yield k, int(offsets[k]), ids[done : done + size]
        done += size


def read_token_files(blocks: DataFrame, wanted: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of token files read as `blocks`, or only the `wanted` ones.

    Columns: `doc_id`, `start` (ids of all documents before it), `n_tokens`, and `ids_crc32`, the
    checksum of the ids as little-endian unsigned 32-bit integers, and `ids`, unless only the others are needed.
    """
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.join(F.broadcast(totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))), "shard")
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                first = row["before"] + row["shard_start"]
                found = [
                    (row["doc_ids"][at], first + offset, len(ids), zlib.crc32(ids.astype("<u4")), *([ids.astype(np.int32)] * with_ids))
                    for at, offset, ids in block_documents(row, chosen)
                ]
                if found:
                    columns = list(zip(*found, strict=True))
                    types = [*[pa.int64()] * 4, *[pa.list_(pa.int32())] * with_ids]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    fields = ["doc_id long", "start long", "n_tokens long", "ids_crc32 long", *["ids array<int>"] * with_ids]
    names = [field.split()[0] for field in fields]
    return placed.mapInArrow(read, ", ".join(fields))
