"""Public tokenizer vocabularies, read from files and shared by the tokens operators."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# The pattern that splits text into words before byte-pair merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space beyond this length would exhaust the matcher of the pattern above.
_LONG = 50_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{_LONG},}}+")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in JSON vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def ranks(data: bytes) -> dict[bytes, int]:
    """Byte pieces and their ranks from the content of a `.tiktoken` or byte-level `.json` file."""
    if data.lstrip()[:1] != b"{":
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines())}
    content = json.loads(data)
    special = {token["content"] for token in content["added_tokens"]}
    byte_of = _printable_bytes()
    return {bytes(map(byte_of.__getitem__, piece)): rank for piece, rank in content["model"]["vocab"].items() if piece not in special}


@lru_cache(maxsize=4)
def byte_encoder(data: bytes) -> tiktoken.Encoding:
    """Encoder with the ids of a byte-level `.json` vocabulary, its added tokens included."""
    added = {token["content"]: token["id"] for token in json.loads(data)["added_tokens"]}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(data), special_tokens=added)


def encode_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text with its special tokens; very long white space is merged on its own.

    The pattern makes one word of white space, but leaves the last character to the word that follows.
    """
    if len(text) < _LONG:
        return encoder.encode_to_numpy(text, allowed_special="all")
    found, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or any(text.startswith(token, run.end()) for token in encoder.special_tokens_set)
        end = run.end() - (not ends)
        found.append(encoder.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        found.append(np.array(encoder._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
        done = end
    found.append(encoder.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(found)
