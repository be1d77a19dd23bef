"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from regimeframe.llm import jaccard_join
from regimeframe.llm.components import connected_components
from regimeframe.llm.jaccard_join import similar_documents
from tests.llm.conftest import prose


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def expected_groups(texts, words, percent):
    sets = {k: shingles(text, words) for k, text in texts.items()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited(rng, text):
    words = text.split()
    for _ in range(rng.randint(0, 6)):
        words[rng.randrange(len(words))] = "edit" + str(rng.randrange(1000))
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = {k: edited(rng, prose(k % 12, 15 + 20 * (k % 12))) for k in range(240)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == expected_groups(texts, words, percent)


def test_large_groups_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(5)
    texts = {k: edited(rng, prose(1, 80)) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 90).collect()}
    assert got == expected_groups(texts, 3, 90)


def test_texts_with_a_shared_sentence_are_not_sent_to_be_compared(spark, monkeypatch):
    multiply = jaccard_join._multiply

    def limited(words, percent):
        whole = multiply(words, percent)

        def checked(block):
            assert len(block) <= 2, f"{len(block)} texts in one product"
            return whole(block)

        return checked

    monkeypatch.setattr(jaccard_join, "_multiply", limited)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "PARITY_DOCUMENTS", 32)
    rng = random.Random(6)
    shared = prose(1, 12)
    texts = {k: f"{shared} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for k in range(150)}
    texts[150] = texts[70] + " more"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 5, 80).collect()}
    assert got == expected_groups(texts, 5, 80)
    assert got[150][1] == 70


def test_linked_sets_differ_in_few_parities():
    rng = np.random.default_rng(1)
    for size in [*range(5, 60), *range(60, 3000, 97)]:
        members = rng.integers(1 << 64, size=size, dtype=np.uint64)
        sets = [members, members[: -(-size * 80 // 100)], rng.integers(1 << 64, size=size, dtype=np.uint64)]
        pairs = jaccard_join._near_pairs(np.arange(3), np.array([len(s) for s in sets]), [jaccard_join._parities(s) for s in sets], 80)
        assert [sorted(pair) for pair in pairs] == [[0, 1]]


def test_exact_copies_are_compared_once(spark, monkeypatch):
    multiply = jaccard_join._multiply

    def limited(words, percent):
        whole = multiply(words, percent)

        def checked(block):
            assert len(block) <= 2, f"{len(block)} texts in one product"
            return whole(block)

        return checked

    monkeypatch.setattr(jaccard_join, "_multiply", limited)
    text = prose(3, 80)
    texts = {k: text for k in range(40)} | {40: text + " more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 90).collect()}
    assert got == expected_groups(texts, 3, 90)


@pytest.mark.parametrize(("size", "n_common"), [(400, 380), (20, 0)])
def test_unrelated_documents_share_no_block_content(size, n_common):
    rng = np.random.default_rng(size)
    sets = [np.unique(rng.integers(1 << 64, size=size, dtype=np.uint64)) for _ in range(100)]
    common = np.unique(np.concatenate([rng.permutation(s)[:n_common] for s in sets]))
    contents = np.concatenate([np.unique(jaccard_join._block_contents(s, 80, jaccard_join._size_classes(80), common)) for s in sets])
    assert len(np.unique(contents)) == len(contents)


def test_linked_documents_share_a_block_content():
    rng = np.random.default_rng(0)
    classes = jaccard_join._size_classes(80)
    for size in [*range(5, 60), *range(60, 900, 7)] * 5:
        members = rng.integers(1 << 64, size=size, dtype=np.uint64)
        common = np.sort(members[rng.random(size) < rng.random()])
        less = members[: -(-size * 80 // 100)]
        held = [jaccard_join._block_contents(np.sort(s), 80, classes, common) for s in (members, less)]
        assert len(np.intersect1d(*held))


def test_odd_rows(odd_docs, odd_texts, no_docs):
    rows = similar_documents(odd_docs, 3, 90).collect()
    assert len(rows) == len(odd_texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_groups(dict(enumerate(odd_texts)), 3, 90)
    assert similar_documents(no_docs).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    shuffled = [edges[k] for k in np.random.default_rng(0).permutation(len(edges))]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(shuffled, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 140)}
