"""Personal data by pattern against plain regular expressions, and terms that stand near the same entity."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from regimeframe.llm.personal_data import SIGNS, Disclosure, find_personal_data, of_kind, sanitised, span_texts
from tests.llm.conftest import prose


def _luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def expected(text: str | None) -> str:
    found = [
        (m.start(), number, m.end(), kind)
        for number, (kind, pattern, valid) in enumerate(KINDS)
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_entities_equal_plain_patterns(spark, odd_docs):
    # Made-up fragments of addresses and numbers, glued together at random.
    rng = random.Random(4)
    parts = ["a.b", "@", "x-1", ".", "co", "_", " ", "+1", "(20) ", "555-0199", "1", "255", "300", "4929348385146306", "-", "é😀", "\n", "012"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    glued = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(glued)
    rows = find_personal_data(docs).select("doc_id", span_texts(of_kind(F.col("spans"), *[kind for kind, *_ in KINDS])).alias("found")).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(rows) == docs.count()
    assert [(row.doc_id, row.found) for row in rows] == [(row.doc_id, expected(texts[row.doc_id])) for row in rows]


def test_texts_without_signs_of_an_entity_are_not_searched(spark):
    texts = [None, "", "at 5 + 6 or 1.2.3, in 12 345 678 901", "a@b", "+1", "1.2.3.400", "4929 3483 8514 6307"]
    # Made-up addresses and numbers of the shortest valid forms.
    texts += ["a@b.c", "1.2.3.4", "000000000000", "+12345678 9"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [row.found for row in found.select("doc_id", span_texts(F.col("spans")).alias("found")).orderBy("doc_id").collect()] == [*map(expected, texts)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all(f", {sign})" in plan for sign in SIGNS.values())


def test_long_runs_take_little_time(spark):
    texts = ["x" * 1_000_000, "1" * 1_000_000, "+1" + " " * 1_000_000, "7 " * 300_000, "a@b.co " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {row.doc_id: row.n for row in find_personal_data(docs).select("doc_id", F.size("spans").alias("n")).collect()}
    assert sizes == {0: 0, 1: 0, 2: 0, 3: 0, 4: 20_000}


def test_terms_that_reveal_an_entity_are_found_everywhere(spark):
    # A made-up person whose name stands near the same made-up address in different texts.
    mail = "kq.77@mail.example.org"
    texts = [f"{prose(k, 30)} Zorvath wrote from {mail} {prose(50 + k, 30)}" for k in range(5)]
    texts += ["Only Zorvath is named here.", "wrote from", "Zorvathian", *[f"{prose(90 + k, 20)} wrote from home" for k in range(20)]]
    copied = f"{prose(7, 30)} Unrelated words Quibble {mail} {prose(8, 30)}"
    docs = spark.createDataFrame(list(enumerate([*texts, *[copied] * 6])), "doc_id long, text string")
    found = find_personal_data(docs)
    values = found.select("doc_id", F.explode(of_kind("spans", "term")).alias("m")).select("doc_id", "m.value", "m.start").collect()
    assert {row.value for row in values} == {"Zorvath"}
    assert {row.doc_id for row in values} == {0, 1, 2, 3, 4, 5}
    assert next(row.start for row in values if row.doc_id == 5) == 5

    clean = {row.doc_id: row.clean for row in found.select("doc_id", sanitised(F.col("text"), F.col("terms")).alias("clean")).collect()}
    assert clean[5] == "Only  is named here."
    assert " wrote from [EMAIL] " in clean[0] and "Zorvath" not in clean[0]
    assert clean[7] == "Zorvathian"
    classed = find_personal_data(docs, Disclosure(removed_bits=-1)).where("doc_id = 5").select(sanitised(F.col("text"), F.col("terms"))).first()[0]
    assert classed == "Only [NAME] is named here."


def test_no_documents(no_docs):
    assert find_personal_data(no_docs).count() == 0
