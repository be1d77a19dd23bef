"""Quality of texts by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one measure at a time, then on pairs of measures. Because a
tree on one measure only depends on the measure's bin, all its trees add up to one lookup table.
A text's score is the sum of its bins' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.batches import hashed_sample
from regimeframe.llm.hashed_words import shingle_hashes, word_hashes

MEASURES = [
    "log_words",
    "word_length",
    "upper_share",
    "exclamations",
    "symbols",
    "bars",
    "digits",
    "stops",
    "lines",
    "distinct_words",
    "repeated_neighbours",
    "repeated_runs",
    "top_word_share",
]


def text_measures(texts: list[str | None]) -> np.ndarray:
    """One row of MEASURES for each text; null and empty texts have zeros."""
    found = np.zeros((len(texts), len(MEASURES)))

    def count(characters: str) -> int:
        return int(seen[list(characters.encode())].sum())

    for k, (text, words) in enumerate(zip(texts, word_hashes(texts), strict=True)):
        if not len(words):
            continue
        seen = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
        upper, lower, n = int(seen[65:91].sum()), int(seen[97:123].sum()), len(words)
        _, times = np.unique(words, return_counts=True)
        found[k] = (
            np.log1p(n),
            (len(text) - count(" \t\n\r")) / n,
            upper / max(1, upper + lower),
            count("!") / n,
            count("#*$%&<>") / n,
            count("|") / n,
            int(seen[48:58].sum()) / n,
            count(".,;:?") / n,
            count("\n") / n,
            len(times) / n,
            np.count_nonzero(words[1:] == words[:-1]) / n,
            1 - len(shingle_hashes(words, 3)) / max(1, n - 2),
            times.max() / n,
        )
    return found


@dataclass
class AdditiveModel:
    """Bin edges of each measure and the lookup tables of measures and pairs of measures."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[k]]
        for (i, j), table in self.pair_tables.items():
            total += table[bins[i], bins[j]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(values))))


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best cut of neighbouring bins in two."""
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if not len(s):
        return 0.0, 0
    total, mass = slope.sum(), weight.sum()
    gain = s**2 / (w + 1) + (total - s) ** 2 / (mass - w + 1) - total**2 / (mass + 1)
    gain[(w < 1) | (mass - w < 1)] = 0
    best = int(gain.argmax())
    return float(gain[best]), best + 1


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree with up to three leaves over neighbouring bins."""
    cuts = [0, len(slope)]
    for _ in range(2):
        gain, at = max((g, a + p) for a, b in zip(cuts, cuts[1:], strict=False) for g, p in [_cut(slope[a:b], weight[a:b])])
        if gain > 0:
            cuts = sorted({*cuts, at})
    leaf = np.zeros(len(slope))
    for a, b in zip(cuts, cuts[1:], strict=False):
        leaf[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return leaf


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one measure and then the other on each side."""
    _, at = max((_cut(slope[:, j:].sum(axis=1), weight[:, j:].sum(axis=1)) for j in (0, slope.shape[1] // 2)), key=lambda c: c[0])
    leaf, gain = np.zeros(slope.shape), 0.0
    for side in (slice(0, at), slice(at, None)):
        s, w = slope[side].sum(axis=0), weight[side].sum(axis=0)
        _, cut = _cut(s, w)
        for part in (slice(0, cut), slice(cut, None)):
            leaf[side, part] = s[part].sum() / (w[part].sum() + 1)
            gain += s[part].sum() ** 2 / (w[part].sum() + 1)
    return gain, leaf


def fit_additive_model(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost one shallow tree per measure in turn, then one per pair of the most useful pairs."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in values.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins = model.bins(values)
    total = np.full(len(labels), model.base)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _tree(*sums(bins[k], len(table)))
            table += step
            total += step[bins[k]]
    shapes = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        rows, columns = shapes[pair]
        slope, weight = sums(bins[pair[0]] * columns + bins[pair[1]], rows * columns)
        return _pair_tree(slope.reshape(rows, columns), weight.reshape(rows, columns))

    for pair in sorted(shapes, key=lambda p: -pair_tree(p)[0])[:pairs]:
        model.pair_tables[pair] = np.zeros(shapes[pair])
    for _ in range(rounds // 3):
        for pair, table in model.pair_tables.items():
            step = rate * pair_tree(pair)[1]
            table += step
            total += step[bins[pair[0]], bins[pair[1]]]
    return model


def _measured(docs: DataFrame, extra: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_measures(batch.column("text").to_pylist())
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(extra), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], names=[extra, "measures"])

    return docs.select(extra, "text").mapInArrow(measure, f"{extra} long, measures array<double>")


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Learn from `labels` (`doc_id`, `label` 0 or 1) what good texts of `docs` look like.

    About `sample_rows` labelled rows are used, chosen by a hash of `doc_id`, so the ids fit a
    broadcast and the measures, but no texts, fit the driver. Null labels are ignored. Without
    any usable label, every text scores 0.5.
    """
    known = hashed_sample(labels.where("label is not null and doc_id is not null"), "doc_id", sample_rows)
    chosen = known.groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
    rows = _measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "label").toPandas()
    values = np.array(rows["measures"].tolist()).reshape(-1, len(MEASURES))
    if not len(values):
        return AdditiveModel([np.zeros(0)] * len(MEASURES), 0.0, [np.zeros(1)] * len(MEASURES))
    return fit_additive_model(values, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher for better texts) of every text.

    Null and empty texts are scored as texts without words. Every input row gives one result row;
    other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shipped.value.score(text_measures(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least_score: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores at least `least_score`."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shipped.value.score(text_measures(batch.column("text").to_pylist()))
            yield batch.filter(pa.array(scores >= least_score))

    return docs.mapInArrow(keep, docs.schema)
