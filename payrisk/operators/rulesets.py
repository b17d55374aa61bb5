"""Versioned rule sets: resolution, configured scoring, back-tests and label movement.

Rule-set tables are configuration: a handful of versions. They are read to the
driver once and compiled into literals, so scoring a feed
under every version is one projection and one aggregate, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.rules import (
    DEFAULT_EDD_THRESHOLD,
    DEFAULT_HIGH_RISK_COUNTRIES,
    DEFAULT_HIGH_RISK_MERCHANT_CATEGORIES,
    DEFAULT_HIGH_VALUE_THRESHOLD,
    DEFAULT_RULES,
    DEFAULT_SAR_THRESHOLD,
    DEFAULT_WEIGHTS,
    RuleSet,
    flag_columns,
    flags_string,
    label_expr,
    score_expr,
    score_transactions,
)
from payrisk.schema import FLAG_COLUMNS



def effective_rule_set(rule_sets: DataFrame) -> DataFrame:
    """The active version with every NULL replaced by its default; lists sorted."""
    w = "weights"

    def dflt(c, v):
        return F.coalesce(c, F.lit(float(v))).alias

    def arr(values):
        return F.array(*[F.lit(v) for v in values])

    active = rule_sets.filter(F.col("is_active") == F.lit(True))
    return active.select(
        "rule_set_id",
        "version",
        dflt(F.col("high_value_threshold_gbp"), DEFAULT_HIGH_VALUE_THRESHOLD)("high_value_threshold_gbp"),
        dflt(F.col("sar_score_threshold"), DEFAULT_SAR_THRESHOLD)("sar_score_threshold"),
        dflt(F.col("edd_score_threshold"), DEFAULT_EDD_THRESHOLD)("edd_score_threshold"),
        dflt(F.col(f"{w}.high_value_weight"), DEFAULT_WEIGHTS["high_value_weight"])("high_value_weight"),
        dflt(F.col(f"{w}.international_weight"), DEFAULT_WEIGHTS["international_weight"])("international_weight"),
        dflt(F.col(f"{w}.high_risk_category_weight"), DEFAULT_WEIGHTS["high_risk_category_weight"])(
            "high_risk_category_weight"
        ),
        dflt(F.col(f"{w}.velocity_weight"), DEFAULT_WEIGHTS["round_amount_weight"])("round_amount_weight"),
        dflt(F.col(f"{w}.geo_mismatch_weight"), DEFAULT_WEIGHTS["geo_mismatch_weight"])("geo_mismatch_weight"),
        F.array_sort(
            F.coalesce(F.col("high_risk_merchant_categories"), arr(DEFAULT_HIGH_RISK_MERCHANT_CATEGORIES))
        ).alias("high_risk_merchant_categories"),
        F.array_sort(F.coalesce(F.col("high_risk_countries"), arr(DEFAULT_HIGH_RISK_COUNTRIES))).alias(
            "high_risk_countries"
        ),
    )


def load_rule_sets(rule_sets: DataFrame, active_only: bool = False) -> list[RuleSet]:
    """Compile every rule-set row, fetched one partition at a time."""
    df = rule_sets.filter(F.col("is_active") == F.lit(True)) if active_only else rule_sets
    return [
        RuleSet.from_mapping(r.asDict(recursive=True), rule_set_id=r["rule_set_id"], version=r["version"])
        for r in sorted(df.toLocalIterator(), key=lambda r: r["rule_set_id"])
    ]


def active_rule_set(rule_sets: DataFrame) -> RuleSet:
    active = rule_sets.filter(F.col("is_active") == F.lit(True))
    found = load_rule_sets(active.limit(2))
    if len(found) != 1:
        raise ValueError("expected exactly one active rule set, found " + ("none" if not found else "several"))
    return found[0]


def configured_scoring(feed: DataFrame, rules: RuleSet) -> DataFrame:
    """Score under a resolved rule set and tag rows with its id."""
    return score_transactions(feed, rules).withColumn("rule_set_id", F.lit(rules.rule_set_id).cast("bigint"))


def _feature_patterns(valid: DataFrame, rule_sets: list[RuleSet]) -> tuple[DataFrame, dict[float, str]]:
    """Reduce rows to one per distinct pattern of the inputs any version's rules read.

    Versions differ only in the high-value threshold, the two lists, weights and
    label thresholds, so each row is described by: which thresholds its amount
    reaches, the producer flag, the country, the upper-cased category, and the
    two rule-independent flags. The grouped table (with row count and amount
    sum) is small, and scoring many versions over it costs next to nothing.
    """
    thresholds = sorted({float(rs.high_value_threshold_gbp) for rs in rule_sets})
    reach = {t: f"_reach{i}" for i, t in enumerate(thresholds)}
    flags = flag_columns(DEFAULT_RULES)
    features = valid.select(
        *[(F.col("amount_gbp") >= F.lit(t)).alias(name) for t, name in reach.items()],
        "is_international",
        "country_code",
        F.upper(F.col("merchant_category")).alias("_category"),
        flags["risk_geo_mismatch"].alias("risk_geo_mismatch"),
        flags["risk_round_amount"].alias("risk_round_amount"),
        "amount_gbp",
    )
    keys = [c for c in features.columns if c != "amount_gbp"]
    grouped = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount_gbp").alias("_amount"))
    return grouped, reach


def _pattern_label(rs: RuleSet, reach: dict[float, str]):
    """A version's label over a feature-pattern row (same rules as `flag_columns`)."""

    def flag(cond):
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    flags = {
        "risk_high_value": flag(F.col(reach[float(rs.high_value_threshold_gbp)])),
        "risk_international": flag(F.col("is_international") | F.col("country_code").isin(list(rs.high_risk_countries))),
        "risk_merchant_category": flag(F.col("_category").isin(list(rs.high_risk_merchant_categories))),
        "risk_geo_mismatch": F.col("risk_geo_mismatch"),
        "risk_round_amount": F.col("risk_round_amount"),
    }
    return label_expr(score_expr(rs, flags), rs)


def rule_set_backtest(valid: DataFrame, rule_sets: list[RuleSet]) -> DataFrame:
    """Label counts and value per rule-set version over the same rows.

    The feed is reduced to feature patterns first; each version's label is then
    one expression over that small table, exploded into (version, label) pairs.
    """
    patterns, reach = _feature_patterns(valid, rule_sets)
    per_version = F.array(
        *[
            F.struct(
                F.lit(rs.rule_set_id).cast("bigint").alias("rule_set_id"),
                F.lit(rs.version).alias("version"),
                _pattern_label(rs, reach).alias("risk_label"),
            )
            for rs in rule_sets
        ]
    )
    exploded = patterns.select(F.inline(per_version), "_rows", "_amount")
    return exploded.groupBy("rule_set_id", "version", "risk_label").agg(
        F.sum("_rows").cast("bigint").alias("transaction_count"), F.sum("_amount").alias("total_amount_gbp")
    )


def rule_change_impact(valid: DataFrame, active: RuleSet, baseline: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Counts and value per (baseline label, active label) pair, scored over feature patterns."""
    patterns, reach = _feature_patterns(valid, [baseline, active])
    return (
        patterns.select(
            _pattern_label(baseline, reach).alias("default_label"),
            _pattern_label(active, reach).alias("active_label"),
            "_rows",
            "_amount",
        )
        .groupBy("default_label", "active_label")
        .agg(F.sum("_rows").cast("bigint").alias("transaction_count"), F.sum("_amount").alias("total_amount_gbp"))
    )


def flag_combination_profile(scored: DataFrame) -> DataFrame:
    """Rows per combination of the five flags, with its score and label."""
    return scored.groupBy(flags_string(FLAG_COLUMNS).alias("flags"), "risk_score", "risk_label").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
