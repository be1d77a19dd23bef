"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

The documents and their n-grams form a sparse incidence matrix. Its product with its own
transpose holds the overlap of every pair, but almost all of it can be ruled out by size:

* Two sets of sizes x <= y with similarity t or more differ in at most (1 - t) / t * x members.
  If the n-gram columns are cut into more blocks than that, a linked pair agrees completely in
  at least one block. Documents that share no block content are never multiplied. Columns that
  very many documents share can be left out of the blocks, because that only removes differences.
* Short texts that share a sentence can join into very large groups. There every set is first
  compared by the parities of its members' counts in hashed slots: two sets differ in at least as
  many members as parities. This takes a few bytes a text, and only pairs it leaves stay together.
* Within the remaining groups the product runs block by block. Rare columns come first: a pair
  without overlap in them cannot reach the bound any more and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.llm.batches import hashed_sample, row_steps
from regimeframe.llm.components import connected_components
from regimeframe.llm.hashed_words import mix, shingle_hashes, word_hashes
from regimeframe.llm.staging import staged

# Size classes grow by this factor; a class has one number of column blocks.
CLASS_GROWTH = 1.3
# Limits of one product: documents in it and members of their sets, for each side.
BLOCK_DOCUMENTS = 4096
BLOCK_MEMBERS = 1_000_000
# The same for comparisons of parities, which are much smaller than texts.
PARITY_DOCUMENTS = 16_384
PARITY_MEMBERS = 100_000_000
# Block contents are gathered over texts of this many characters before they are shuffled.
STEP_CHARS = 1 << 23
# Columns are left out of the blocks if this many of about SAMPLE_ROWS documents have them. The
# choice changes how many documents are multiplied, never the result.
SAMPLE_ROWS = 10_000
COMMON_ROWS = 4


def _size_classes(percent: int) -> list[int]:
    """Upper sizes of the classes. Up to the first one, linked sets are always equal."""
    sizes = [(percent - 1) // (100 - percent)]
    while sizes[-1] < 1 << 40:
        sizes.append(ceil(sizes[-1] * max(CLASS_GROWTH, 101 / percent) + 1))
    return sizes


def _block_contents(members: np.ndarray, percent: int, classes: list[int], common: np.ndarray) -> np.ndarray:
    """Hashes of a set's column blocks, for its size class and the one below if it reaches there."""
    size = len(members)
    rare = members
    if len(common):
        rare = members[common[np.minimum(np.searchsorted(common, members), len(common) - 1)] != members]
    own = int(np.searchsorted(classes, size))
    found = []

    def sums(of: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """Sum of each block's scattered members, and whether it has any."""
        cuts = np.searchsorted(of >> np.uint64(32), (np.arange(blocks + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(blocks))
        scattered = np.concatenate([[np.uint64(0)], np.cumsum(mix(of ^ np.uint64(0x5DEECE66D)))])
        return np.diff(scattered[cuts]), np.diff(cuts) > 0

    for k in (own, own - 1):
        if k < 1 or (k < own and size * percent > 100 * classes[k]):
            continue
        most = classes[k] * (100 - percent) // percent
        # Small sets often leave some blocks empty, so they need a few spare ones too.
        spare = most // 8 + 4
        blocks = most + 1 + spare
        content, filled = sums(rare, blocks)
        # A linked pair agrees in more than `spare` blocks, so up to `spare` empty ones can be left out.
        # If there are more, blocks of common columns only count with these; otherwise all would look alike.
        if blocks - np.count_nonzero(filled) > spare:
            whole, present = sums(members, blocks)
            content = np.where(filled, content, whole)
            filled = present if blocks - np.count_nonzero(present) <= spare else np.ones(blocks, dtype=bool)
        contents = mix(content + np.arange(blocks, dtype=np.uint64) + (np.uint64(k) << np.uint64(40)))
        found.append(contents[filled])
    return np.concatenate(found) if found else members[:0]


def _common_columns(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the runs that many documents of a bounded sample share."""

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashed in word_hashes(batch.column("text").to_pylist(), fold_case=True):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_hashes(hashed, words).view(np.int64))], names=["column"])

    # Exact copies count once, since they never need to be multiplied.
    sample = hashed_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_ROWS).dropDuplicates(["text"])
    counted = sample.mapInArrow(columns, "column long").groupBy("column").count().where(F.col("count") >= COMMON_ROWS)
    return np.sort(counted.toPandas()["column"].to_numpy(dtype=np.int64).view(np.uint64))


def _parities(members: np.ndarray) -> bytes:
    """One bit for each slot that says whether an odd number of members falls there; about one slot a member."""
    slots = max(256, 1 << len(members).bit_length())
    counts = np.bincount((members & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, len(batch)), dtype=np.uint64)
            parities = []
            for k, hashed in enumerate(word_hashes(batch.column("text").to_pylist(), fold_case=True)):
                members = shingle_hashes(hashed, words)
                found[:, k] = len(members), members.sum(dtype=np.uint64), mix(members).sum(dtype=np.uint64)
                parities.append(_parities(members))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found.view(np.int64)), pa.array(parities, pa.binary())],
                names=["doc_id", "n_shingles", "sum_1", "sum_2", "parities"],
            )

    return measure


def _first_holders(contents: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id with each content, and every other holder once for each smallest id.

    A pair of holders becomes a content of its own that only these two have, so a content that
    very many documents share leaves a task as one row.
    """
    order = np.lexsort((ids, contents))
    contents, ids = contents[order], ids[order]
    first = np.diff(contents, prepend=~contents[:1]) != 0
    lowest = ids[first][np.cumsum(first) - 1]
    a, b = np.unique(np.stack([lowest, ids])[:, lowest != ids], axis=1)
    pair = mix(mix(a.view(np.uint64)) + b.view(np.uint64))
    return np.concatenate([contents[first], pair, pair]), np.concatenate([ids[first], a, b])


def _hold(words: int, percent: int, common: Broadcast):
    classes = _size_classes(percent)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = np.array([len(text) for text in whole.column("text").to_pylist()])
            for batch in row_steps(whole, lengths, STEP_CHARS):
                hashed = word_hashes(batch.column("text").to_pylist(), fold_case=True)
                blocks = [_block_contents(shingle_hashes(h, words), percent, classes, common.value) for h in hashed]
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(b) for b in blocks])
                contents, ids = _first_holders(np.concatenate(blocks), ids)
                yield pa.RecordBatch.from_arrays([pa.array(contents.view(np.int64)), pa.array(ids)], names=["content", "doc_id"])

    return hold


def _near_pairs(ids: np.ndarray, sizes: np.ndarray, parities: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all documents whose parities allow a similarity of `percent`."""
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    # Larger sets have more slots, a multiple of the smallest number; they are folded to it.
    words = min(map(len, parities)) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(parities[i], np.uint64).reshape(-1, words)) for i in order], axis=1)
    lowest = np.searchsorted(sizes * 100, sizes * percent)
    group = np.arange(len(ids))
    for i, low in enumerate(lowest):
        differing = np.bitwise_count(bits[:, low:i] ^ bits[:, i, None]).sum(axis=0, dtype=np.int64)
        near = low + np.flatnonzero(differing * (100 + percent) <= (sizes[low:i] + sizes[i]) * (100 - percent))
        joined, first = np.unique(group[near], return_index=True)
        if len(joined):
            group[i] = joined[0]
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            yield from ((int(ids[i]), int(ids[j])) for j in near[first])


def _compare_parities(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        ids, sizes = (block.column(name).to_numpy() for name in ("doc_id", "n_shingles"))
        found = np.array(list(_near_pairs(ids, sizes, block.column("parities").to_pylist(), percent)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return compare


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all documents of one block whose similarity reaches `percent`.

    Pairs that earlier links already connect are not multiplied again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    rows = np.repeat(np.arange(len(order)), sizes)
    _, columns, spread = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(spread), dtype=np.int64)
    rarity[np.argsort(spread, kind="stable")] = np.arange(len(spread))
    entries = np.lexsort((rarity[columns], rows))
    columns = columns[entries]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    needed = -(-sizes * percent // 100)
    rare = (np.arange(len(columns)) - starts[rows] <= (sizes - needed)[rows]) & (spread[columns] > 1)
    by_column = np.flatnonzero(rare)[np.argsort(columns[rare], kind="stable")]
    column_rows, column_starts = rows[by_column], np.searchsorted(columns[by_column], np.arange(len(spread) + 1))
    group = np.arange(len(order))
    marked = np.zeros(len(spread), dtype=bool)
    for i in range(len(order)):
        own = columns[starts[i] : starts[i + 1]]
        postings = [column_rows[column_starts[c] : column_starts[c + 1]] for c in own[rare[starts[i] : starts[i + 1]]]]
        if not postings:
            continue
        near = np.unique(np.concatenate(postings))
        near = near[(near < i) & (sizes[near] * 100 >= sizes[i] * percent) & (group[near] != group[i])]
        marked[own] = True
        for j in near:
            if group[j] != group[i]:
                shared = int(np.count_nonzero(marked[columns[starts[j] : starts[j + 1]]]))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
                    yield int(ids[order[i]]), int(ids[order[j]])
        marked[own] = False


def _multiply(words: int, percent: int):
    def multiply(block: pa.Table) -> pa.Table:
        sets = [shingle_hashes(h, words) for h in word_hashes(block.column("text").to_pylist(), fold_case=True)]
        found = np.array(list(linked_pairs(block.column("doc_id").to_numpy(), sets, percent)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return multiply


def _chunked(sizes: DataFrame, documents: int, members: int) -> DataFrame:
    """`component` and its number of `chunks` within the limits, from the `n_shingles` of its documents."""
    groups = sizes.groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    chunks = F.ceil(F.greatest(F.col("members") / documents, F.col("total") / members))
    return staged(groups.withColumn("chunks", chunks), "candidate-groups")


def _placed(sizes: DataFrame, groups: DataFrame, documents: int, members: int) -> DataFrame:
    """The blocks of each document: one that small groups share, or all pairs of chunks with its own if its group is large."""
    small = groups.where("chunks = 1").agg(F.sum("members"), F.sum("total")).first()
    shared_blocks = max(ceil((small[0] or 0) / documents), ceil((small[1] or 0) / members), 1)
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    return (
        sizes.join(groups, "component")
        .select("id", "component", "chunks", chunk.alias("chunk"), other.alias("other"))
        .select(
            F.col("id").alias("doc_id"),
            F.when(F.col("chunks") == 1, F.struct(F.lit(-1).cast("long").alias("group"), F.pmod(F.xxhash64("component"), F.lit(shared_blocks)).alias("i"), F.lit(0).cast("long").alias("j")))
            .otherwise(F.struct(F.col("component").alias("group"), F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")))
            .alias("block"),
        )
    )


def _split_large_groups(sizes: DataFrame, groups: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """`sizes` with groups of more than one chunk split into those that parities leave together."""
    large = groups.where("chunks > 1").select("component")
    # Sizes of linked sets are in the same band or in neighbouring ones, so each band also gets the next one's sets.
    band = F.floor(F.log("n_shingles") / F.log(F.lit(101 / percent)))
    bands = sizes.join(large, "component").select("id", "n_shingles", "component", F.explode(F.array(band, band - 1)).alias("band"))
    bands = bands.select("id", "n_shingles", F.xxhash64("component", "band").alias("component"))
    limits = PARITY_DOCUMENTS, PARITY_MEMBERS
    placed = _placed(bands, _chunked(bands, *limits), *limits).distinct()
    compared = measured.where("n_shingles > 0").select("doc_id", "n_shingles", "parities").join(placed, "doc_id")
    near = connected_components(compared.groupBy("block").applyInArrow(_compare_parities(percent), "a long, b long"))
    split = sizes.select("id", "n_shingles", F.col("component").alias("whole")).join(large.withColumnRenamed("component", "whole"), "whole").join(near, "id")
    return staged(sizes.join(large, "component", "left_anti").unionByName(split.select("id", "component", "n_shingles")), "candidates")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more.

    `docs` needs `doc_id` (long) and `text`; other columns are ignored. A document's set holds
    its distinct runs of `words` words, A to Z in lower case; a shorter text is one run.

    Returns `doc_id`, `n_shingles` (size of the set) and `component_id`, the smallest `doc_id`
    reachable by links. Null, empty and blank texts have size 0 and are linked with nothing.
    Repeated rows keep one result row each. A row without `doc_id` has no component.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_columns(docs, words))
    texts = docs.select("doc_id", "text")
    measured = staged(texts.mapInArrow(_measure(words), "doc_id long, n_shingles long, sum_1 long, sum_2 long, parities binary"), "document-sets")
    same = ["n_shingles", "sum_1", "sum_2"]
    sized = measured.where("n_shingles > 0 and doc_id is not null")
    copies = staged(sized.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "document-copies")
    # Copies are held too: they agree with their first document, and leaving them out would shuffle all texts.
    held = texts.where("text is not null and doc_id is not null").mapInArrow(_hold(words, percent, common), "content long, doc_id long")
    earlier = Window.partitionBy("content").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = connected_components(held.select(F.col("doc_id").alias("a"), F.first("doc_id").over(earlier).alias("b")))

    # Each candidate group is multiplied within one block, or as pairs of chunks if it is large.
    sizes = candidates.join(copies.select(F.col("first_id").alias("id"), "n_shingles"), "id")
    limits = BLOCK_DOCUMENTS, BLOCK_MEMBERS
    groups = _chunked(sizes, *limits)
    if not groups.where("chunks > 1").isEmpty():
        sizes = _split_large_groups(sizes, groups, measured, percent)
        groups = _chunked(sizes, *limits)
    # Only first copies are compared; the last join gives the others their first document's component.
    placed = _placed(sizes, groups, *limits)
    # The texts travel, because they are smaller than their sets. One shuffle serves both steps.
    members = texts.where("text is not null").join(placed, "doc_id").repartition("block").distinct()
    links = members.groupBy("block").applyInArrow(_multiply(words, percent), "a long, b long")
    components = connected_components(links)
    return (
        measured
        .join(copies, same, "left")
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
    )
