"""Token counts by a deterministic transducer compiled from a byte-pair vocabulary.

Which pieces a text splits into can be decided from left to right: the pieces of a longer text
are those of some prefix plus one last piece, and that piece is right exactly if it and the piece
before it also stay apart on their own. So a finite state suffices: for each end of the text
that can still grow into a piece, its node in the vocabulary's trie, the piece before it and the
difference in count. Transitions carry the change in the number of tokens. States and
transitions are compiled when a text first needs them.

No piece holds a word's end together with the next word's mark, and none holds a newline. At
those places every state changes to the start state, so the state map of a chunk between two of
them is constant and the scan over a text's chunks is the sum of their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
NORMAL_PIECE = 1

# Compiled states and remembered words of one worker; beyond these it starts afresh.
STATE_LIMIT = 400_000
WORD_LIMIT = 400_000


class CountingTransducer:
    """Transitions annotated with the change in token count."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.alphabet = {c for piece in scores for c in piece}
        self.children: list[dict[str, int]] = [{}]
        self.piece_at: list[str | None] = [None]
        for piece in scores:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.piece_at.append(None)
                node = self.children[node][c]
            self.piece_at[node] = piece
        self._restart()

    def _restart(self) -> None:
        self._apart: dict[tuple[str | None, str], bool] = {}
        start = ((0, None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]

    def _merged(self, text: str) -> list[str]:
        """Pieces after merging the best-scored neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not joined:
                break
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, before: str | None, piece: str) -> bool:
        known = self._apart.get((before, piece))
        if known is None:
            expected = [piece] if before is None else [before, piece]
            known = self._apart[before, piece] = self._merged((before or "") + piece) == expected
        return known

    def _compile(self, number: int, c: str) -> tuple[int, int]:
        if c not in self.alphabet:  # one token for each byte; nothing merges across it
            following, change = 0, len(c.encode("utf-8", "surrogatepass"))
        else:
            growing, last = [], None
            for node, before, count in self.states[number]:
                if (node := self.children[node].get(c)) is not None:
                    growing.append((node, before, count))
                    piece = self.piece_at[node]
                    if last is None and piece is not None and self._stay_apart(before, piece):
                        last = (piece, count + 1)
            piece, change = last
            state = (*((node, before, count - change) for node, before, count in growing), (0, piece, 0))
            following = self.numbers.setdefault(state, len(self.states))
            if following == len(self.states):
                self.states.append(state)
                self.transitions.append({})
        self.transitions[number][c] = following, change
        return following, change

    def count(self, chunk: str) -> int:
        """Number of tokens of a chunk that begins in the start state."""
        if len(self.states) > STATE_LIMIT:
            self._restart()
        number = total = 0
        for c in chunk:
            number, change = self.transitions[number].get(c) or self._compile(number, c)
            total += change
        return total


class _WordCounts(dict):
    """Token counts of chunks already seen by this worker."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.transducer = CountingTransducer({p.piece: p.score for p in proto.pieces if p.type == NORMAL_PIECE})

    def __missing__(self, chunk: str) -> int:
        if len(self) > WORD_LIMIT:
            self.clear()
        self[chunk] = found = self.transducer.count(chunk)
        return found


@lru_cache(maxsize=1)
def _worker_counts(model: bytes) -> _WordCounts:
    return _WordCounts(model)


_CHUNKS = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")


def count_tokens(text: str | None, counts: dict[str, int]) -> int:
    """Tokens of a whole text, without begin or end tokens."""
    if not text:
        return 0
    return sum(map(counts.__getitem__, _CHUNKS.findall(MARK + text.replace(" ", MARK))))


def with_token_counts(docs: DataFrame, model: bytes, limit: int) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit`) of every text.

    `model` is the content of a byte-pair model file with byte fallback. Null and empty texts
    have 0 tokens. Every input row gives one result row; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _worker_counts(shipped.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = [count_tokens(text, counts) for text in texts]
            sizes = [len((text or "").encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
