"""Quality rules for texts as a short-circuit cascade of column expressions.

Each rule rejects some texts at some cost. Both are measured on a sample, and the rules run in
the order of rejection per cost, so that most bad texts never reach the expensive rules. The
order changes the time that a run takes, never its result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.batches import hashed_sample

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 1_000
LEAST_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text is rejected; a null condition rejects nothing."""

    name: str
    rejects: Column


def share_above(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part > percent * whole


def default_rules(text: str = "text") -> list[Rule]:
    """Rules for shouting, symbol noise, tables, exclamations and poor vocabulary."""
    content = F.coalesce(F.col(text), F.lit(""))
    n_words = F.regexp_count(content, F.lit(r"[^\x20\x09-\x0D]+"))
    # The vocabulary of a text grows faster than the square root of its length.
    distinct = F.size(F.array_distinct(F.split(content, WHITE_SPACE))).cast("long")
    return [
        Rule("upper_case", share_above(F.regexp_count(content, F.lit(r"\p{Lu}")), F.regexp_count(content, F.lit(r"\p{L}")), 30)),
        Rule("symbols", share_above(F.length(content) - F.length(F.translate(content, "#*$%&|<>", "")), n_words, 25)),
        Rule("exclamations", share_above(F.length(content) - F.length(F.translate(content, "!", "")), n_words, 25)),
        Rule("few_distinct_words", distinct * distinct < 4 * n_words),
    ]


def ordered_by_benefit(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by measured rejection per second on about `sample_rows` rows of `docs`."""
    sample = hashed_sample(docs, "doc_id", sample_rows).persist()

    def timed(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.where(condition).count(), time.perf_counter() - began

    timed(F.lit(True))
    _, idle = timed(F.col("text").isNotNull())
    benefit = {}
    for rule in rules:
        rejected, seconds = timed(rule.rejects)
        benefit[rule.name] = rejected / max(LEAST_SECONDS, seconds - idle)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -benefit[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a text, or null; later rules are then not evaluated."""
    first, *others = rules
    return reduce(lambda chain, rule: chain.when(rule.rejects, rule.name), others, F.when(first.rejects, first.name))


def _runs_of_three(words: str) -> Column:
    """Hashes of all runs of three words, in order."""
    n = F.size(words)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, F.slice(words, 3, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.slice(runs, 1, F.greatest(n - 2, F.lit(0)))


def measured(docs: DataFrame) -> DataFrame:
    """Measures of each whole text, with `doc_id`, `text` and the input row as `row`.

    `n_words`; `word_chars`, characters in words; `n_symbols`, characters of `#*$%&|<>`;
    `n_dup_lines`, lines with a word that equal an earlier line; `n_repeat_words`, words in runs
    of three words found twice or more. All are 0 for null and empty texts.
    """
    content = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"), F.array_remove(F.split(content, WHITE_SPACE), "").alias("words"), lines.alias("lines"))
    runs = split.withColumn("runs", _runs_of_three("words"))
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    repeats = runs.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    same = F.zip_with(
        "placed",
        F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
        lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(same)), lambda at: F.array(at, at + 1, at + 2)))
    symbols = F.length(content) - F.length(F.translate(content, "#*$%&|<>", ""))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
    )
    # A generator, because later filters would be pushed below plain columns and compute them anew.
    return repeats.select("doc_id", "text", "row", F.explode_outer(F.array(measures)).alias("measures")).select("doc_id", "text", "row", "measures.*")


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """Measures of every text, whether it fails the base rules, and the verdict of all rules.

    `docs` needs `doc_id` and `text`. Every row gives one result row, which holds the input row as
    the struct `row`, so that a filter needs no join. `base_failed` holds for fewer than `least_words` words or a larger share of repeated
    words; `rejected_by` names the first rule of the cascade that rejects the text, and `kept`
    holds if neither does. Null and empty texts fail the base rules.
    """
    rules = ordered_by_benefit(docs, default_rules() if rules is None else rules)
    failed = (F.col("n_words") < least_words) | share_above(F.col("n_repeat_words"), F.col("n_words"), most_repeated_percent)
    judged = measured(docs).withColumn("base_failed", failed)
    judged = judged.withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(first_rejection(rules)))
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("text")
