"""Token operators against the public tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from regimeframe.llm.byte_pairs import decode_ids, encode_texts, merge_ranked
from regimeframe.llm.packing import pack_documents, pack_lengths
from regimeframe.llm.token_counts import with_token_counts
from regimeframe.llm.token_files import FILE_SCHEMA, LEAST_USES, compress, expand, read_token_files, rule_lengths, write_token_files
from regimeframe.llm.vocabulary import SPLIT_PATTERN, byte_encoder, encode_ids, ranks, vocabulary_file


@pytest.fixture(scope="module")
def token_ids(odd_texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids for text in odd_texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_counts_equal_the_library(odd_docs, odd_texts, no_docs):
    model = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = with_token_counts(odd_docs, model, limit=100).collect()
    assert len(rows) == len(odd_texts) + 1
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)
    assert with_token_counts(no_docs, model, limit=100).collect() == []


def test_byte_pairs_equal_the_library_and_round_trip(odd_docs, odd_texts, no_docs):
    vocabulary = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(vocabulary), special_tokens={})
    for r in decode_ids(encode_texts(odd_docs, vocabulary), vocabulary).collect():
        assert r.ids == library.encode_ordinary(odd_texts[r.doc_id] or "")
        assert bytes(r.decoded) == (odd_texts[r.doc_id] or "").encode()
    assert decode_ids(encode_texts(no_docs, vocabulary), vocabulary).collect() == []


def test_packing_covers_every_token_once(odd_docs, token_ids, no_docs):
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    rows = pack_documents(odd_docs.dropDuplicates(["doc_id"]), vocabulary, capacity=64).collect()
    sequences = {}
    for r in rows:
        ids = [*token_ids[r.doc_id], 0]
        assert r.ids_crc32 == checksum(ids[r.start : r.start + r.length])
        assert r.piece == 0 or r.length == 64
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(ids) + 1 for ids in token_ids)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 2049, size=5_000)
    sequence, _ = pack_lengths(lengths, 2048)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_files_give_back_every_document(spark, odd_docs, token_ids, no_docs, scratch):
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    write_token_files(odd_docs.dropDuplicates(["doc_id"]), vocabulary, f"{scratch}/files", end_id=2)
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{scratch}/files")
    rows = sorted(read_token_files(files).collect())
    start = 0
    for r, ids in zip(rows, token_ids, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (start, len(ids) + 1, checksum([*ids, 2]), [*ids, 2])
        start += len(ids) + 1
    assert sorted(read_token_files(files, wanted=[7, 10]).collect()) == [rows[7], rows[10]]
    write_token_files(no_docs, vocabulary, f"{scratch}/none", end_id=2)
    assert read_token_files(spark.read.schema(FILE_SCHEMA).parquet(f"{scratch}/none")).collect() == []


def test_grammar_expands_to_the_ids_and_saves_space():
    ids = np.tile(np.random.default_rng(0).integers(0, 50, size=400), 50)
    sizes = np.full(50, 400)
    rules, symbols, per_document = compress(ids, sizes, first_rule=50)
    assert (expand(symbols, rules, 50) == ids).all() and len(symbols) < len(ids) / 10
    assert rule_lengths(rules, 50)[-1] == len(expand(np.array([50 + len(rules) - 1]), rules, 50))
    assert (expand(symbols[: per_document[0]], rules, 50) == ids[:400]).all()


def test_very_long_runs_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = byte_encoder(vocabulary_file("byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" + " \n" * 60_000 + "\ty", "q" + " " * 70_000 + "<|endoftext|>z", "x" * 1_000_000]
    for text in texts:
        assert encode_ids(encoder, text).tolist() == library.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame(list(enumerate(texts[:2])), "doc_id long, text string")
    packed = pack_documents(docs, vocabulary_file("byte_bpe_50k.json")).groupBy("doc_id").sum("length").collect()
    assert dict(packed) == {k: len(encode_ids(encoder, text)) + 1 for k, text in enumerate(texts[:2])}


def test_long_words_merge_as_short_ones_do():
    vocabulary = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(vocabulary), special_tokens={})
    rng = np.random.default_rng(6)
    for _ in range(100):
        word = "".join(rng.choice(["the", "an", "x", "é", "ing", "q"], size=rng.integers(70, 400)))
        assert merge_ranked(word.encode(), ranks(vocabulary)) == library.encode_ordinary(word)


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 1_000, 700)
    documents = [np.concatenate([rng.integers(0, 1_000, 20), passage]) for _ in range(60)] + [np.zeros(5_000, dtype=np.int64)]
    sizes = np.array([len(d) for d in documents])
    rules, symbols, per_document = compress(np.concatenate(documents), sizes, first_rule=1_000)
    assert (expand(symbols, rules, 1_000) == np.concatenate(documents)).all()
    owner = np.repeat(np.arange(len(sizes)), per_document)
    inside = owner[:-1] == owner[1:]
    pairs, uses = np.unique(np.stack([symbols[:-1], symbols[1:]])[:, inside], axis=1, return_counts=True)
    assert uses.max() < 2 * LEAST_USES and per_document[:60].max() <= 25
