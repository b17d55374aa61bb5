"""Weighted risk rules, held as data and compiled into Column expressions.

A rule set carries the high-value threshold, five weights, two lists and the
label thresholds. `flag_columns` turns it into five 0.0/1.0 flags; `score_columns`
adds the weighted score (rounded half up to 4 places) and the label. Everything
compiles to literals inside one projection, so scoring stays in generated code.
"""

from __future__ import annotations

import dataclasses
import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.schema import FLAG_COLUMNS, LABEL_EDD, LABEL_ELEVATED, LABEL_LOW, LABEL_SAR

# Default rule values. Money-laundering guidance sets the 5,000 GBP high-value line.
DEFAULT_HIGH_VALUE_THRESHOLD = 5000.0
DEFAULT_SAR_THRESHOLD = 0.6
DEFAULT_EDD_THRESHOLD = 0.4
ELEVATED_THRESHOLD = 0.2
ROUND_AMOUNT_MINIMUM = 1000.0
ROUND_AMOUNT_UNIT = 1000.0

# Default weight per flag, keyed by the rule-file names. The round-amount flag
# is weighted by the key historically called "velocity_weight".
DEFAULT_WEIGHTS = {
    "high_value_weight": 0.35,
    "international_weight": 0.20,
    "high_risk_category_weight": 0.20,
    "geo_mismatch_weight": 0.10,
    "round_amount_weight": 0.15,
}

# High-risk merchant categories, matched after upper-casing.
DEFAULT_HIGH_RISK_MERCHANT_CATEGORIES = [
    "CRYPTO", "GAMBLING", "MONEY_TRANSFER", "WIRE_TRANSFER",
    "PREPAID_CARDS", "FOREIGN_EXCHANGE", "JEWELLERY",
]

# High-risk countries (ISO-2), matched case-sensitively.
DEFAULT_HIGH_RISK_COUNTRIES = [
    "KP", "IR", "MM", "BY", "RU", "SY", "CU", "VE", "YE", "LY", "SO", "SD",
]

# Which weight multiplies which flag.
FLAG_WEIGHT_KEYS = {
    "risk_high_value": "high_value_weight",
    "risk_international": "international_weight",
    "risk_merchant_category": "high_risk_category_weight",
    "risk_geo_mismatch": "geo_mismatch_weight",
    "risk_round_amount": "round_amount_weight",
}


@dataclasses.dataclass(frozen=True)
class RuleSet:
    """Everything scoring needs; defaults reproduce the standard rules."""

    high_value_threshold_gbp: float = DEFAULT_HIGH_VALUE_THRESHOLD
    sar_score_threshold: float = DEFAULT_SAR_THRESHOLD
    edd_score_threshold: float = DEFAULT_EDD_THRESHOLD
    elevated_score_threshold: float = ELEVATED_THRESHOLD
    weights: Mapping[str, float] = dataclasses.field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    high_risk_merchant_categories: Sequence[str] = tuple(DEFAULT_HIGH_RISK_MERCHANT_CATEGORIES)
    high_risk_countries: Sequence[str] = tuple(DEFAULT_HIGH_RISK_COUNTRIES)
    rule_set_id: int | None = None
    version: str | None = None

    def weight(self, flag: str) -> float:
        return float(self.weights[FLAG_WEIGHT_KEYS[flag]])

    @classmethod
    def from_mapping(cls, m: Mapping, **extra) -> RuleSet:
        """Build from a rule-file or table-row mapping; a missing or NULL value takes its default.

        Weights may sit at the top level or under "weights"; "velocity_weight" is
        accepted as the round-amount weight.
        """
        nested = m.get("weights") or {}
        if not isinstance(nested, Mapping):
            nested = nested.asDict() if hasattr(nested, "asDict") else dict(nested)

        def pick(key, default):
            for source in (nested, m):
                v = source.get(key)
                if v is not None:
                    return v
            return default

        weights = {}
        for key, default in DEFAULT_WEIGHTS.items():
            v = pick(key, None)
            if v is None and key == "round_amount_weight":
                v = pick("velocity_weight", None)
            weights[key] = float(default if v is None else v)

        def lst(key, default):
            v = m.get(key)
            return tuple(default if v is None else v)

        def num(key, default):
            v = m.get(key)
            return float(default if v is None else v)

        return cls(
            high_value_threshold_gbp=num("high_value_threshold_gbp", DEFAULT_HIGH_VALUE_THRESHOLD),
            sar_score_threshold=num("sar_score_threshold", DEFAULT_SAR_THRESHOLD),
            edd_score_threshold=num("edd_score_threshold", DEFAULT_EDD_THRESHOLD),
            weights=weights,
            high_risk_merchant_categories=lst("high_risk_merchant_categories", DEFAULT_HIGH_RISK_MERCHANT_CATEGORIES),
            high_risk_countries=lst("high_risk_countries", DEFAULT_HIGH_RISK_COUNTRIES),
            **extra,
        )


DEFAULT_RULES = RuleSet()


def load_rule_file(path: str | None = None) -> RuleSet:
    """Read a JSON rule file; no path means the defaults, a missing file is an error."""
    if path is None:
        return DEFAULT_RULES
    if not os.path.exists(path):
        raise FileNotFoundError(f"rule file not found: {path}")
    with open(path, encoding="utf-8") as fh:
        return RuleSet.from_mapping(json.load(fh))


def flag_columns(rules: RuleSet = DEFAULT_RULES) -> dict[str, Column]:
    """The five flags as 1.0/0.0 doubles; a NULL condition gives 0.0.

    NaN compares greater than every number in Spark, so a NaN amount is high value,
    while NaN % 1000 is NaN and never a round amount.
    """
    amount = F.col("amount_gbp")

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    return {
        "risk_high_value": flag(amount >= F.lit(float(rules.high_value_threshold_gbp))),
        "risk_international": flag(
            F.col("is_international") | F.col("country_code").isin(list(rules.high_risk_countries))
        ),
        "risk_merchant_category": flag(
            F.upper(F.col("merchant_category")).isin(list(rules.high_risk_merchant_categories))
        ),
        "risk_geo_mismatch": flag(
            F.col("ip_country").isNotNull()
            & F.col("country_code").isNotNull()
            & (F.col("ip_country") != F.col("country_code"))
        ),
        "risk_round_amount": flag(
            (amount >= F.lit(ROUND_AMOUNT_MINIMUM)) & ((amount % F.lit(ROUND_AMOUNT_UNIT)) == F.lit(0.0))
        ),
    }


def weighted_flags(rules: RuleSet = DEFAULT_RULES, flags: Mapping[str, Column] | None = None) -> Column:
    """Weighted sum of the flags, not rounded."""
    flags = flags or {f: F.col(f) for f in FLAG_COLUMNS}
    total = None
    for f in FLAG_COLUMNS:
        term = flags[f] * F.lit(rules.weight(f))
        total = term if total is None else total + term
    return total


def score_expr(rules: RuleSet = DEFAULT_RULES, flags: Mapping[str, Column] | None = None) -> Column:
    """Weighted sum of the flags, rounded half up to 4 places."""
    return F.round(weighted_flags(rules, flags), 4).cast("double")


def label_expr(score: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Risk label from the rounded score, highest band first."""
    return (
        F.when(score >= F.lit(rules.sar_score_threshold), F.lit(LABEL_SAR))
        .when(score >= F.lit(rules.edd_score_threshold), F.lit(LABEL_EDD))
        .when(score >= F.lit(rules.elevated_score_threshold), F.lit(LABEL_ELEVATED))
        .otherwise(F.lit(LABEL_LOW))
    )


def score_transactions(df: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Append the five flags, `risk_score` and `risk_label` in one projection."""
    flags = flag_columns(rules)
    flagged = df.withColumns(flags)
    score = score_expr(rules)
    return flagged.withColumn("risk_score", score).withColumn("risk_label", label_expr(F.col("risk_score"), rules))


def score_with_rule_file(df: DataFrame, path: str | None = None) -> DataFrame:
    """Score under the rules in a JSON file (the defaults when no path is given)."""
    return score_transactions(df, load_rule_file(path))


def flags_string(cols: Sequence[str] = FLAG_COLUMNS) -> Column:
    """The flags as a string of 0 and 1 in rule order, e.g. '10111'."""
    return F.concat(*[F.col(c).cast("int").cast("string") for c in cols])
