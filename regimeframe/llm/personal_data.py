"""Personal data in texts: addresses and numbers by pattern, and the terms that give them away.

E-mail and IP addresses, card and phone numbers follow patterns. A name or a customer number
follows none, but it reveals such an entity if the corpus shows both together again and again. The
words around all entities are counted, and a term is disclosed if someone who reads it needs at most
`removed_bits` or `generalised_bits` more to know the entity: the logarithm of the texts that hold the term
per text where it stands near that entity. Terms need several different surroundings, so copied passages
prove nothing.

Everything is a DataFrame expression. Patterns never back up over what they have read, except
for the end of phone numbers, so their time grows with the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.staging import staged

# A match starts at the first character that can belong to it; `\G` is where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every entity of a kind holds; texts without it need no closer look.
SIGNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){11}",
    "phone": r"\+[0-9]",
}
TERM = "term"
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_WORD = r"\p{L}\p{M}\p{N}"
_KIND = {kind: number for number, kind in enumerate((*PATTERNS, TERM))}


@dataclass(frozen=True)
class Disclosure:
    """When a term gives an entity away."""

    removed_bits: float = 0.5  # missing information up to which a term is removed ...
    generalised_bits: float = 1.0  # ... and up to which it is replaced by its class
    surroundings: int = 3  # different ones in which term and entity must stand together
    reach: int = 80  # characters on either side of an entity that are its surroundings
    least_length: int = 3  # shorter words are no terms


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is an entity: number ranges, digit counts and the card's check digit."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def luhn(number: Column) -> Column:
        doubled = F.transform(
            F.filter(F.split(F.reverse(number), ""), lambda d: d != ""),
            lambda digit, place: digit.cast("int") * (1 + place % 2) - F.when((place % 2 == 1) & (digit.cast("int") > 4), 9).otherwise(0),
        )
        return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0

    return F.when(F.length(digits).between(12, 19), _let(digits, luhn)).otherwise(False)


def _running_sums(values: Column, block: int = 512) -> Column:
    """Inclusive running sums of an array of numbers, block by block so that long arrays stay cheap."""

    def sums(part: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.slice(F.aggregate(part, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))), 2, F.greatest(F.size(part), F.lit(1)))

    def all_sums(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / block).cast("int"))
        blocks = F.transform(starts, lambda b: sums(F.slice(whole, b * block + 1, F.lit(block))))
        ends = sums(F.transform(starts, lambda b: F.aggregate(F.slice(whole, b * block + 1, F.lit(block)), F.lit(0).cast("long"), lambda t, x: t + x)))
        before = F.concat(F.array(F.lit(0).cast("long")), ends)
        return F.flatten(F.zip_with(blocks, before, lambda part, start: F.transform(F.coalesce(part, F.array().cast("array<bigint>")), lambda x: x + start)))

    return _let(values, all_sums)


def _matches(text: Column, kind: str, pattern: Column, reach: int = 0) -> Column:
    """Matches as structs (start, kind, end, value, around); positions in code points, `around` up to `reach` away."""

    def placed(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        steps = F.zip_with(gaps, F.concat(F.array(F.lit("")), found), lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
        rows = F.arrays_zip(
            found.alias("value"),
            _running_sums(steps).alias("start"),
            F.transform(gaps, lambda gap: F.right(gap, F.lit(reach))).alias("before"),
            F.slice(F.transform(gaps, lambda gap: F.left(gap, F.lit(reach))), 2, F.size(found)).alias("after"),
        )
        return F.transform(
            F.slice(rows, 1, F.size(found)),
            lambda row: F.struct(
                row["start"].alias("start"),
                F.lit(_KIND[kind]).alias("kind"),
                (row["start"] + F.length(row["value"])).alias("end"),
                row["value"].alias("value"),
                F.concat_ws(" ", row["before"], row["after"]).alias("around"),
            ),
        )

    return _let(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")), placed)


def _entities(text: Column, reach: int = 0) -> Column:
    """Valid matches of all patterns."""

    def of(kind: str) -> Column:
        searched = F.when(text.rlike(SIGNS[kind]), text).otherwise("")
        matches = _let(searched, lambda text: _matches(text, kind, F.lit(PATTERNS[kind]), reach))
        return F.filter(matches, lambda m: _valid(kind, m["value"]))

    return F.concat(*map(of, PATTERNS))


def _words(text: Column, least: int) -> Column:
    return F.filter(F.array_distinct(F.split(text, f"[^{_WORD}]+")), lambda word: F.length(word) >= least)


def _near_entities(texts: DataFrame, rules: Disclosure) -> DataFrame:
    """Terms around entities: text_key, entity, term and a hash of the other words there."""
    found = texts.select("text_key", F.explode(_entities(F.col("text"), rules.reach)).alias("m"))
    digits = F.regexp_replace("m.value", "[^0-9]", "")
    entity = F.when(F.col("m.kind").isin(_KIND["card"], _KIND["phone"]), digits).otherwise(F.lower("m.value"))
    around = found.select("text_key", entity.alias("entity"), _words(F.col("m.around"), rules.least_length).alias("words"))
    terms = around.select("*", F.explode("words").alias("term"))
    others = F.array_min(F.transform(F.array_remove("words", F.col("term")), lambda word: F.xxhash64(word)))
    return terms.select("text_key", "entity", "term", others.alias("others"))


def disclosing_terms(docs: DataFrame, rules: Disclosure = Disclosure()) -> DataFrame:
    """The terms of each text that give an entity away: text_key (MD5 of the text) and its `terms`.

    Each term comes with `removed`: false if it is only replaced by its class. Equal texts count once.
    Most words stand near many entities and can't reveal any; only the others are counted in all texts.
    """
    texts = docs.where("text is not null").select(F.md5("text").alias("text_key"), "text")
    near = staged(_near_entities(texts, rules), "terms-near-entities")
    together = near.groupBy("entity", "term").agg(F.count_distinct("text_key").alias("together"), F.count_distinct("others").alias("varied"))
    somewhere = near.groupBy("term").agg(F.count_distinct("text_key").alias("texts"))
    bits = F.log2(F.col("texts") / F.col("together"))
    varied = together.where((F.col("varied") >= rules.surroundings) & (F.col("varied") * 2 >= F.col("together")))
    candidates = staged(varied.join(somewhere, "term").where(bits <= rules.generalised_bits).select("term", "together"), "disclosure-candidates")

    held = texts.select("text_key", F.explode(_words(F.col("text"), rules.least_length)).alias("term"))
    holding = staged(held.join(candidates.select("term").distinct(), "term").distinct(), "texts-with-candidates")
    counted = holding.groupBy("term").agg(F.count("*").alias("texts"))
    disclosed = candidates.join(counted, "term").groupBy("term").agg(F.min(bits).alias("bits")).where(F.col("bits") <= rules.generalised_bits)
    term = F.struct("term", (F.col("bits") <= rules.removed_bits).alias("removed"))
    return staged(holding.join(disclosed, "term").groupBy("text_key").agg(F.array_sort(F.collect_list(term)).alias("terms")), "disclosing-terms")


def find_personal_data(docs: DataFrame, rules: Disclosure = Disclosure()) -> DataFrame:
    """Where the texts of `docs` (doc_id, text) hold personal data, one row per row of `docs`.

    Columns doc_id, text, terms and spans: structs (start, kind, end, value) in code points, by start and kind.
    Kinds are numbered as in `PATTERNS`, then comes that of disclosing terms, see :func:`span_texts`.
    Entities of different kinds may overlap; terms within an entity are left out. A missing text is empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.md5("text").alias("text_key"))
    known = rows.join(disclosing_terms(docs, rules), "text_key", "left").drop("text_key")
    names = F.col("terms.term")
    entities = "|".join([PATTERNS["email"], PATTERNS["ip"], PATTERNS["phone"], r"[0-9](?:[\x20-]?[0-9]){11,}+"])
    pattern = F.concat(F.lit(f"{entities}|(?<![{_WORD}])(?:"), F.array_join(names, "|"), F.lit(f")(?![{_WORD}])"))
    terms = F.filter(_matches(F.col("text"), TERM, pattern), lambda m: F.array_contains(names, m["value"]))
    base = _entities(F.col("text"))
    spans = F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, terms))
    return known.select("doc_id", "text", "terms", F.transform(F.array_sort(spans), lambda m: m.dropFields("around")).alias("spans"))


def span_texts(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in _KIND])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"], m["end"])), ",")


def of_kind(spans: Column | str, *kinds: str) -> Column:
    """Only the spans of some kinds."""
    return F.filter(spans, lambda m: m["kind"].isin([_KIND[kind] for kind in kinds]))


def sanitised(text: Column, terms: Column) -> Column:
    """The text with entities replaced by their kind, and disclosing terms removed or replaced by their class.

    Classes are [NUMBER] for words with a digit, [NAME] for capitalised words and [WORD].
    """

    def replaced(text: Column, pattern: Column, use) -> Column:
        parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

        def joined(gap: Column, match: Column) -> Column:
            # The text after the last match has no partner.
            return F.concat(gap, F.when(match.isNull(), "").otherwise(use(match)))

        return _let(parts, lambda p: F.array_join(F.zip_with(p["gaps"], p["found"], joined), ""))

    def masked(text: Column, kind: str) -> Column:
        return replaced(text, F.lit(PATTERNS[kind]), lambda m: F.when(_valid(kind, m), PLACEHOLDERS[kind]).otherwise(m))

    masks = reduce(masked, PATTERNS, text)
    marks = "|".join(rf"\[{mark[1:-1]}\]" for mark in PLACEHOLDERS.values())
    pattern = F.concat(F.lit(f"{marks}|(?<![{_WORD}])(?:"), F.array_join(terms["term"], "|"), F.lit(f")(?![{_WORD}])"))
    removed = F.filter(terms, lambda t: t["removed"])["term"]

    def hidden(word: Column) -> Column:
        named = F.when(word.rlike("[0-9]"), "[NUMBER]").when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
        return F.when(word.startswith("["), word).when(F.array_contains(removed, word), "").otherwise(named)

    return F.when(terms.isNull(), masks).otherwise(replaced(masks, pattern, hidden))
