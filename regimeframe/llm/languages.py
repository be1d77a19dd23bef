"""Languages of texts, span by span.

Every word, a run of letters, gets a score in each language from its character trigrams. The
script of its letters narrows the languages that it can have. A Viterbi pass with a penalty for
each change of language then labels the words, so that mixed texts fall into spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.batches import hashed_sample, row_steps

# First code points of blocks that tell scripts apart, with a number for each script.
SCRIPTS = [
    (0x0000, 0),  # Latin
    (0x0370, 1),  # Greek
    (0x0400, 2),  # Cyrillic
    (0x0530, 3),  # Armenian
    (0x0590, 4),  # Hebrew
    (0x0600, 5),  # Arabic
    (0x0900, 6),  # Indic scripts
    (0x0E00, 7),  # Thai and neighbours
    (0x10A0, 8),  # Georgian
    (0x1100, 9),  # Hangul
    (0x1200, 10),  # other scripts
    (0x1E00, 0),  # Latin with diacritics
    (0x1F00, 1),  # Greek with diacritics
    (0x2000, 10),
    (0x3040, 11),  # Kana
    (0x3100, 12),  # Han
    (0xAC00, 9),
    (0xD7B0, 10),
    (0xF900, 12),
    (0xFB50, 5),
    (0xFF00, 10),
    (0x20000, 12),
]
SLOTS = 1 << 15
SCRIPT_COUNT = 13
STEP_CHARS = 1 << 21
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of trigram slots by language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses_script: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and its lower-case letter or 0."""
    points = range(0x110000)
    letter = np.fromiter((unicodedata.category(chr(p))[0] == "L" for p in points), dtype=bool, count=0x110000)
    lower = np.fromiter((ord(chr(p).lower()[0]) for p in points), dtype=np.uint32, count=0x110000)
    return letter, np.where(letter, lower, 0).astype(np.uint32)


def _letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in the joined texts, each text's first position, trigram slots and scripts."""
    _, lower = _characters()
    joined = "\n".join(text or "" for text in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    folded = lower[points]
    edge = np.flatnonzero(np.diff((folded > 0).view(np.int8), prepend=np.int8(0)))
    starts, ends = edge[::2], edge[1::2]
    padded = np.concatenate([[0], folded, [0]]).astype(np.uint64)
    slots = (padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + padded[2:] * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - 15)
    block = np.searchsorted([first for first, _ in SCRIPTS], points[starts], side="right") - 1
    firsts = np.cumsum([0, *(len(text or "") + 1 for text in texts)])
    return starts, ends, firsts, slots.astype(np.int64), np.array([script for _, script in SCRIPTS])[block]


def fit_language_model(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn trigram and script frequencies from the `text` and `lang` of `docs`.

    About `sample_rows` rows are read, chosen by a hash of `doc_id`. Rows without text or
    language are ignored. The counts are summed by Spark; only the finished table, of at most
    SLOTS rows for each language, reaches the driver.
    """
    known = hashed_sample(docs.where("lang is not null"), "doc_id", sample_rows).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for whole in batches:
            lengths = np.array([len(text) for text in whole.column("text").to_pylist()])
            for batch in row_steps(whole, lengths, STEP_CHARS):
                languages = np.array(batch.column("lang").to_pylist())
                starts, ends, firsts, slots, scripts = _letter_runs(batch.column("text").to_pylist())
                word_language = languages[np.searchsorted(firsts, starts, side="right") - 1]
                inside = np.repeat(np.arange(len(starts)), ends - starts)
                position = np.arange(len(inside)) + np.repeat(starts - np.concatenate([[0], np.cumsum(ends - starts)[:-1]]), ends - starts)
                for language in np.unique(word_language):
                    mine = word_language == language
                    counts = totals.setdefault(str(language), np.zeros(SLOTS + SCRIPT_COUNT, dtype=np.int64))
                    counts[:SLOTS] += np.bincount(slots[position[mine[inside]]], minlength=SLOTS)
                    counts[SLOTS:] += np.bincount(scripts[mine], minlength=SCRIPT_COUNT)
        for language, counts in totals.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slot)), pa.array(slot), pa.array(counts[slot])], names=["lang", "slot", "n"])

    summed = known.select("text", "lang").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((SLOTS + SCRIPT_COUNT, len(languages)))
    counts[summed["slot"], summed["lang"].map({name: k for k, name in enumerate(languages)})] = summed["n"]
    smooth = counts[:SLOTS] + 0.5
    words = counts[SLOTS:]
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32), words > 0.01 * words.sum(axis=0))


def best_labels(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word under a penalty for each change between neighbouring words.

    `scores` has a row per word and a column per label; sequence k has `count[k]` words from
    `first[k]`. All sequences advance together, one word at a time.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = len(count) - np.searchsorted(count[::-1], np.arange(1, (count[0] if len(count) else 0) + 1))
    labels = np.zeros(len(scores), dtype=np.int32)
    changed = np.zeros(scores.shape, dtype=bool)
    before = np.zeros(len(scores), dtype=np.int32)
    total = np.zeros((len(count), scores.shape[1]), dtype=np.float64)
    for step, n in enumerate(active.tolist()):
        word, sums = first[:n] + step, total[:n]
        if step:
            best = sums.argmax(axis=1)
            jump = sums[np.arange(n), best][:, None] - penalty
            before[word], changed[word] = best, sums < jump
            sums = np.maximum(sums, jump)
        total[:n] = sums + scores[word]
    label = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = int(active[step])
        word = first[:n] + step
        labels[word] = label[:n]
        label[:n] = np.where(changed[word, label[:n]], before[word], label[:n])
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0) -> DataFrame:
    """Languages of every whole text.

    Columns: `doc_id`; `lang_pred`, the language of most letters; `score`, its share of the
    letters; and `spans`, the stretches of one language with their first and last character
    positions. A null text or one without letters is `und` with score 0 and no spans, and so is
    every text if the model has learned no language. Every input row gives one result row; other columns are ignored.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    if not model.languages:
        nothing = F.array().cast("array<struct<start: bigint, end: bigint, lang: string>>")
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("spans"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        names = [*model.languages, UNDETERMINED]
        for whole in batches:
            lengths = np.array([len(text or "") for text in whole.column("text").to_pylist()])
            for batch in row_steps(whole, lengths, STEP_CHARS):
                starts, ends, firsts, slots, scripts = _letter_runs(batch.column("text").to_pylist())
                bounds = np.searchsorted(starts, firsts)
                sums = np.zeros((len(slots) + 1, len(model.languages)))
                np.cumsum(model.scores[slots], axis=0, dtype=np.float64, out=sums[1:])
                scores = sums[ends] - sums[starts]
                possible = model.uses_script[scripts]
                scores[~possible & possible.any(axis=1)[:, None]] = -1e9
                scores[~possible.any(axis=1)] = 0
                labels = best_labels(scores, bounds[:-1], np.diff(bounds), penalty)
                rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
                letters = np.bincount(rows * len(names) + labels, weights=ends - starts, minlength=len(batch) * len(names)).reshape(len(batch), -1)
                total = letters.sum(axis=1)
                best = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
                share = letters[np.arange(len(batch)), best] / np.maximum(total, 1)
                new = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
                last = np.append(new[1:], len(labels)) - 1 if len(new) else new
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(starts[new] - firsts[rows[new]], pa.int64()),
                        pa.array(ends[last] - firsts[rows[new]], pa.int64()),
                        pa.array([names[k] for k in labels[new]], pa.string()),
                    ],
                    names=["start", "end", "lang"],
                )
                offsets = np.searchsorted(rows[new], np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([names[k] for k in best], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    names=["doc_id", "lang_pred", "score", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(label, schema)
