"""Quality rules, quality model, languages and licenses on made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeframe.llm.languages import UNDETERMINED, best_labels, fit_language_model, label_languages
from regimeframe.llm.licenses import NOTICES, find_licenses
from regimeframe.llm.quality_model import fit_quality_model, keep_good, score_quality
from regimeframe.llm.quality_rules import Rule, judge_quality, ordered_by_benefit
from tests.llm.conftest import prose

# Made-up vocabularies of three invented languages.
VOCABULARIES = {"aa": "tha wen ing ould ther", "bb": "sch ung keit ein der", "cc": "мир слово дом река лес"}


def sentence(lang: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARIES[lang].split()) + rng.choice(VOCABULARIES[lang].split()) for _ in range(words))


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_and_verdicts(odd_docs, odd_texts, no_docs):
    rows = judge_quality(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(odd_texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (r.rejected_by is None) and not (r.base_failed and r.kept)
    assert judge_quality(no_docs).collect() == []


def test_rules_run_by_benefit_and_order_does_not_matter(spark):
    docs = spark.createDataFrame([(k, prose(k, 80) + (" ###" * 40 if k % 2 else "")) for k in range(40)], "doc_id long, text string")
    rules = [Rule("never", F.length("text") < 0), Rule("symbols", F.contains("text", F.lit("###")))]
    assert [rule.name for rule in ordered_by_benefit(docs, rules)] == ["symbols", "never"]
    assert {r.doc_id: r.kept for r in judge_quality(docs, rules).collect()} == {k: k % 2 == 0 for k in range(40)}


def test_quality_model_on_unseen_texts(spark, odd_docs, odd_texts, no_docs):
    texts = [(k, prose(k, 60 + k % 50) if k % 3 else f"{prose(k, 20)} {prose(k, 1)} " + "BUY!! NOW!! " * 30) for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    model = fit_quality_model(docs, labels)
    unseen = docs.where("doc_id >= 400")
    scores = {r.doc_id: r.score for r in score_quality(unseen, model).collect()}
    assert all((score >= 0.5) == (k % 3 > 0) for k, score in scores.items())
    assert {r.doc_id for r in keep_good(unseen, model).collect()} == {k for k in scores if k % 3}
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(no_docs, fit_quality_model(no_docs, no_docs.select("doc_id", F.lit(1).alias("label")))).collect() == []


def test_languages_and_spans(spark, odd_docs, odd_texts, no_docs):
    known = [(k, sentence(lang, k), lang) for k, lang in enumerate([*VOCABULARIES] * 40)]
    model = fit_language_model(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    first, second = sentence("aa", 999, 40), sentence("bb", 998, 20)
    docs = spark.createDataFrame([(1, first + " " + second), (2, "12 !?"), (3, None), (4, "мирдом")], "doc_id long, text string")
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [(s.start, s.end, s.lang) for s in got[1].spans] == [(0, len(first), "aa"), (len(first) + 1, len(first) + 1 + len(second), "bb")]
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred, got[4].lang_pred) == ("aa", UNDETERMINED, UNDETERMINED, "cc")
    rows = label_languages(odd_docs, model).collect()
    assert len(rows) == len(odd_texts) + 1 and all(0 <= r.score <= 1 for r in rows)
    assert label_languages(no_docs, model).collect() == []


def test_licenses_are_found_anywhere_in_a_text(spark, odd_docs, no_docs):
    texts = [f"{prose(k, 37 * k)}\n{notice.upper() if k % 2 else notice}\n{prose(k + 50, 90)}" for k, (_, notice) in enumerate(NOTICES)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licenses(docs).collect()
    assert {(k, k) for k in range(len(NOTICES))} <= {(r.doc_id, r.notice) for r in rows}
    assert all(r.license == NOTICES[r.doc_id][0] and r.share >= 0.8 for r in rows)
    changed = NOTICES[7][1].replace("restriction", "limits")  # one changed word breaks five of its runs
    assert [r.notice for r in find_licenses(spark.createDataFrame([(1, changed)], "doc_id long, text string")).collect()] == [7]
    assert find_licenses(odd_docs).collect() == [] and find_licenses(no_docs).collect() == []


BSD_START = """Copyright (c) 2020, Example. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
BSD_THIRD = """3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
GNU_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""


def test_variants_of_a_license_are_told_apart(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    # Made-up files with the usual license headers.
    expected = [
        (BSD_START + BSD_END, {"BSD", "BSD-2-Clause", reserved}),
        (BSD_START + BSD_THIRD + BSD_END, {"BSD", "BSD-3-Clause", reserved}),
        (GNU_HEADER.format("General Public License", "2"), {"GPL-2.0"}),
        (GNU_HEADER.format("General Public License", "3"), {"GPL-3.0"}),
        (GNU_HEADER.format("Lesser General Public License", "2.1"), {"LGPL-2.1"}),
        (GNU_HEADER.format("Lesser General Public License", "3"), {"LGPL-3.0"}),
        (GNU_HEADER.format("Affero General Public License", "3"), {"AGPL-3.0"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", {"GPL-2.0"}),
        ("All rights reserved.", {reserved}),
        ("All rights are reserved", set()),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = {k: set() for k in range(len(expected))}
    for row in find_licenses(docs).collect():
        found[row.doc_id].add(row.license)
    assert found == {k: licenses for k, (_, licenses) in enumerate(expected)}


def test_without_a_learned_language_every_text_is_undetermined(spark, odd_docs):
    model = fit_language_model(odd_docs)
    rows = label_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {(row.lang_pred, row.score, len(row.spans)) for row in rows} == {("und", 0.0, 0)}


def test_word_labels_equal_a_search_through_all_of_them():
    rng = np.random.default_rng(2)
    for _ in range(30):
        scores = rng.normal(size=(5, 3)) * 3
        penalty = float(rng.uniform(0, 4))
        labels = best_labels(scores, np.array([0]), np.array([5]), penalty)

        def worth(path, scores=scores, penalty=penalty):
            return scores[np.arange(5), path].sum() - penalty * np.count_nonzero(np.diff(path))

        assert worth(labels) == pytest.approx(max(worth(np.array(path)) for path in itertools.product(range(3), repeat=5)))


def test_many_languages_keep_their_numbers():
    scores = np.zeros((2, 300))
    scores[:, 280] = 1.0
    assert best_labels(scores, np.array([0]), np.array([2]), 1.0).tolist() == [280, 280]
