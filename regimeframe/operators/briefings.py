"""Briefings: contradiction alerts, the refresh decision, prompts, text generation and fallback text."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, AlertRules
from regimeframe.functions import count_char, number_text, strip_whitespace

BRIEFING_FIELDS = ("regime_date", "dominant", "confidence", "probs", "narrative", "indicators", "implications", "generated_at")


def latest_briefing(stored: DataFrame) -> DataFrame:
    """Each entity's stored briefing with the greatest regime date (copies are identical)."""
    return stored.groupBy(ENTITY).agg(
        F.max_by(F.struct(*BRIEFING_FIELDS), F.col("regime_date")).alias("_b")
    ).select(ENTITY, "_b.*")


def _alert_structs(rules: AlertRules) -> Column:
    """One struct per rule: (rule, alert_type, fired, message); a null indicator counts as 0."""

    def v(name: str) -> Column:
        return F.coalesce(F.col(f"indicators.{name}"), F.lit(0.0))

    spread, recession = v("spread_3m10y"), v("recession_prob")
    unemployment, cpi, gap, breakeven = v("unemployment"), v("cpi_yoy"), v("breakeven_gap"), v("breakeven_5y")
    direction = F.when(gap > 0, "above").otherwise("below")
    return F.array(
        F.struct(
            F.lit(1).alias("rule"),
            F.lit("Curve vs recession prob").alias("alert_type"),
            ((spread > rules.curve_spread) & (recession > rules.curve_recession)).alias("fired"),
            F.concat(
                F.lit("The 3M/10Y spread is positive at "), number_text(spread),
                F.lit("% while the recession probability stands at "), number_text(recession), F.lit("%."),
            ).alias("message"),
        ),
        F.struct(
            F.lit(2).alias("rule"),
            F.lit("Deflation + tight labour market").alias("alert_type"),
            (F.coalesce(F.col("dominant") == "Deflation", F.lit(False)) & (unemployment < rules.tight_unemployment)).alias(
                "fired"
            ),
            F.concat(
                F.lit("A Deflation call sits uneasily with unemployment of only "), number_text(unemployment), F.lit("%."),
            ).alias("message"),
        ),
        F.struct(
            F.lit(3).alias("rule"),
            F.lit("Breakeven gap").alias("alert_type"),
            (F.abs(gap) > rules.breakeven_gap).alias("fired"),
            F.concat(
                F.lit("CPI inflation of "), number_text(cpi), F.lit("% runs "), number_text(F.abs(gap)),
                F.lit(" points "), direction, F.lit(" the 5-year breakeven of "), number_text(breakeven), F.lit("%."),
            ).alias("message"),
        ),
    )


def detect_anomalies(latest: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """One row per fired rule of each entity's latest briefing, in rule order."""
    fired = F.filter(_alert_structs(rules), lambda a: a["fired"])
    return latest.select(ENTITY, "regime_date", F.inline(fired)).select(
        ENTITY, "regime_date", "rule", "alert_type", "message"
    )


def alert_summary(latest: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Alert count, whether any fired and their types, for every entity with a briefing."""
    fired = F.filter(_alert_structs(rules), lambda a: a["fired"])
    return latest.select(
        ENTITY,
        "regime_date",
        F.size(fired).cast("int").alias("alert_count"),
        (F.size(fired) > 0).alias("has_alerts"),
        F.transform(fired, lambda a: a["alert_type"]).alias("types"),
    )


def stale_briefings(current: DataFrame, stored: DataFrame, force: bool = False) -> DataFrame:
    """Entities whose stored briefings miss the date of their current call (or all, if forced).

    The cache key is the date alone: a stored briefing for the same month is reused even if
    the data behind it was revised.
    """
    per_entity = current.select(ENTITY, "date").join(stored.select(ENTITY, "regime_date"), ENTITY, "left")
    folded = per_entity.groupBy(ENTITY).agg(
        F.first("date").alias("date"),
        F.max("regime_date").alias("stored_date"),
        F.max(F.coalesce(F.col("regime_date") == F.col("date"), F.lit(False))).alias("_current"),
    )
    reason = (
        F.when(F.lit(force), "forced")
        .when(F.col("stored_date").isNull(), "none stored")
        .when(~F.col("_current"), "older")
    )
    return folded.select(
        ENTITY, F.col("date").alias("regime_date"), "stored_date", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def asset_implications(current: DataFrame, views: DataFrame) -> DataFrame:
    """The six ordered asset views of each entity's dominant regime (exact, case-sensitive match)."""
    dim = views.select("regime", "ordinal", "asset", "view")
    return current.select(ENTITY, F.col("dominant").alias("regime")).join(dim, "regime").select(
        ENTITY, "regime", "ordinal", "asset", "view"
    )


def regime_view_lists(views: DataFrame) -> DataFrame:
    """(regime, views): each regime's asset views as one ordered array, a tiny dimension."""
    return views.groupBy("regime").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("ordinal", "asset", "view"))),
            lambda e: F.struct(e["asset"].alias("asset"), e["view"].alias("view")),
        ).alias("views")
    )


DEFAULT_PROMPT = (
    "You are a macro strategist. Write a briefing of exactly three sentences on the economy "
    "for {month}: the current state, the main tension, and the next data release to watch.\n"
    "Model call: {dominant} with {confidence}% confidence.\n"
    "Probabilities: {probabilities}.\n"
    "Indicators: {indicators}.\n"
    "Yield curve: {curve}\n"
    "Asset views for this regime: {views}."
)


def build_prompts(stale: DataFrame, current: DataFrame, snapshot: DataFrame, views: DataFrame) -> DataFrame:
    """The text request of every stale entity, built with native string functions.

    The template carries the snapshot month, the call and its confidence, the ranked
    probabilities, the nine rounded indicators, a curve sentence (the run length only when
    inverted) and the six asset views of the called regime. A GDP of exactly 0.0 reads as
    pending.
    """
    probs = F.array_join(
        F.transform("probs", lambda e: F.concat(e["regime"], F.lit(" "), number_text(e["pct"]), F.lit("%"))), " · "
    )

    def ind(label: str, col: str, unit: str = "%") -> Column:
        return F.concat(F.lit(f"{label} "), number_text(F.col(col)), F.lit(unit))

    gdp = F.when(F.col("gdp_yoy") == 0.0, F.lit("GDP growth pending")).otherwise(ind("GDP growth", "gdp_yoy"))
    indicators = F.concat_ws(
        ", ",
        ind("3M/10Y spread", "spread_3m10y", " pts"),
        ind("2Y/10Y spread", "spread_2y10y", " pts"),
        ind("CPI inflation", "cpi_yoy"),
        ind("core CPI inflation", "core_cpi_yoy"),
        ind("5Y breakeven", "breakeven_5y"),
        ind("unemployment", "unemployment"),
        gdp,
        ind("recession probability", "recession_prob"),
        ind("breakeven gap", "breakeven_gap", " pts"),
    )
    curve = F.when(
        F.col("inversion_flag") == 1,
        F.concat(F.lit("inverted for "), F.col("inversion_duration").cast("string"), F.lit(" consecutive months.")),
    ).otherwise(F.lit("not inverted."))
    view_text = F.array_join(F.transform("views", lambda e: F.concat(e["asset"], F.lit(": "), e["view"])), "; ")
    joined = (
        stale.select(ENTITY, "regime_date")
        .join(current.select(ENTITY, "dominant", "confidence", "probs"), ENTITY)
        .join(snapshot, ENTITY, "left")
        .join(regime_view_lists(views).withColumnRenamed("regime", "dominant"), "dominant", "left")
    )
    prompt = F.format_string(
        DEFAULT_PROMPT.replace("%", "%%").replace("{month}", "%1$s").replace("{dominant}", "%2$s").replace("{confidence}", "%3$s")
        .replace("{probabilities}", "%4$s").replace("{indicators}", "%5$s").replace("{curve}", "%6$s")
        .replace("{views}", "%7$s"),
        F.coalesce(F.col("date"), F.lit("unknown")),
        F.col("dominant"),
        number_text(F.col("confidence")),
        probs,
        indicators,
        curve,
        F.coalesce(view_text, F.lit("none")),
    )
    return joined.select(ENTITY, "regime_date", prompt.alias("prompt"))


def fallback_narrative(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Three templated sentences citing regime, confidence, month, CPI and the 3M/10Y spread."""
    joined = current.select(ENTITY, "dominant", "confidence").join(
        snapshot.select(ENTITY, "date", "cpi_yoy", "spread_3m10y"), ENTITY, "left"
    )
    return joined.select(ENTITY, fallback_text().alias("narrative"))


def fallback_text() -> Column:
    """The fallback sentence from dominant, confidence, date, cpi_yoy and spread_3m10y columns."""
    return F.concat(
        F.col("dominant"),
        F.lit(" regime with "),
        number_text(F.col("confidence")),
        F.lit("% confidence as of "),
        F.coalesce(F.col("date"), F.lit("unknown")),
        F.lit(". CPI inflation is "),
        number_text(F.coalesce(F.col("cpi_yoy"), F.lit(0.0))),
        F.lit("% and the 3M/10Y spread is "),
        number_text(F.coalesce(F.col("spread_3m10y"), F.lit(0.0))),
        F.lit("%. Watch the next inflation and jobs releases for signs of a regime change."),
    )


def briefing_text_stats(stored: DataFrame) -> DataFrame:
    """Trimmed text, its length in code points, whether it was padded, and its '.' count."""
    trimmed = strip_whitespace("narrative")
    return stored.select(ENTITY, "regime_date", "narrative", trimmed.alias("trimmed")).select(
        ENTITY,
        "regime_date",
        "trimmed",
        F.length("trimmed").cast("int").alias("n_chars"),
        (F.col("trimmed") != F.col("narrative")).alias("padded"),
        count_char("trimmed", ".").alias("n_sentences"),
    )


TextClient = Callable[[str], str]


def _ship_by_value(func: Callable) -> None:
    """Serialise the client's module with the task, so workers need not have it installed."""
    module = sys.modules.get(getattr(func, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        if not module.__name__.startswith(("pyspark", "pandas", "numpy")):
            cloudpickle.register_pickle_by_value(module)


def generate_text(
    prompts: DataFrame, client_factory: Callable[[], TextClient], partitions: int = 16
) -> DataFrame:
    """Send each prompt to a text service and keep the stripped reply, or the error.

    Runs in Python workers with Arrow batches: ``client_factory`` builds one client per
    partition, so up to ``partitions`` calls run at a time. Task retries repeat calls,
    so callers should generate only for stale entities and store the result once.
    """
    df = prompts.repartition(partitions, ENTITY)
    _ship_by_value(client_factory)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            texts, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    texts.append(str(client(prompt)).strip())
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {ENTITY: batch[ENTITY], "regime_date": batch["regime_date"], "text": texts, "error": errors}
            )

    schema = f"{ENTITY} bigint, regime_date date, text string, error string"
    return df.select(ENTITY, "regime_date", "prompt").mapInPandas(call, schema)


def _indicator_struct() -> Column:
    from regimeframe.sources.schemas import INDICATORS

    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INDICATORS.fields])


def assemble_briefings(
    calls: DataFrame,
    snapshot: DataFrame,
    views: DataFrame,
    texts: DataFrame,
    generated_at: Column,
) -> DataFrame:
    """Briefing rows in the stored layout for the entities in ``calls``.

    ``calls``: (entity, regime_date, dominant, confidence, probs); ``texts``: (entity, text).
    The narrative is the generated text, or the fallback sentences when generation failed or
    returned nothing. Implications are the called regime's asset views in order.
    """
    implications = (
        regime_view_lists(views).select(F.col("regime").alias("dominant"), F.col("views").alias("implications"))
    )
    joined = (
        calls.join(snapshot, ENTITY, "left")
        .join(texts.select(ENTITY, "text"), ENTITY, "left")
        .join(implications, "dominant", "left")
    )
    generated = F.when(F.length(F.coalesce(F.col("text"), F.lit(""))) > 0, F.col("text"))
    return joined.select(
        ENTITY,
        "regime_date",
        "dominant",
        "confidence",
        "probs",
        F.coalesce(generated, fallback_text()).alias("narrative"),
        F.when(F.col("date").isNotNull(), _indicator_struct()).alias("indicators"),
        F.coalesce("implications", F.array().cast("array<struct<asset:string,view:string>>")).alias("implications"),
        generated_at.alias("generated_at"),
    )


def refresh_briefings(
    current: DataFrame,
    stored: DataFrame,
    snapshot: DataFrame,
    views: DataFrame,
    client_factory: Callable[[], TextClient],
    force: bool = False,
    generated_at: Column | None = None,
) -> DataFrame:
    """The briefing table after one refresh: new briefings for stale entities, the rest reused.

    Only stale entities reach the text service; their stored rows are replaced, every other
    stored row is kept as it was. Write the result to a new location: the stored briefings
    are an input of the same plan.
    """
    stale = stale_briefings(current, stored, force)
    prompts = build_prompts(stale, current, snapshot, views)
    texts = generate_text(prompts, client_factory)
    calls = stale.select(ENTITY, "regime_date").join(current.select(ENTITY, "dominant", "confidence", "probs"), ENTITY)
    fresh = assemble_briefings(calls, snapshot, views, texts, generated_at if generated_at is not None else F.current_timestamp())
    kept = stored.join(stale.select(ENTITY), ENTITY, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)
