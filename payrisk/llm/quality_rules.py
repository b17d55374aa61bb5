"""Host-level quality rules in SQL functions only.

Each document is measured once. How often a host's documents break the rules is shrunk towards the
rate of all hosts with a beta prior fitted to the hosts themselves, so a host with three documents
isn't judged by one of them. Documents of a distrusted host must meet stricter limits.

Odd rows: a null or empty text has no words and fails; a null source is a host of its own; repeated
rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.store import saved
from payrisk.llm.text import WORD_PATTERN

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    """Limits for a document; a distrusted host's documents get the shares times ``strict``."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.2
    max_dup_lines_per_word: float = 0.05
    max_word_chars: float = 15.0
    max_host_failures: float = 0.5
    strict: float = 0.5


def _pair_up(runs: Column, step: int) -> Column:
    """Hash each run of words with the one ``step`` words on, which makes runs twice as long."""
    n = F.greatest(F.size(runs) - step, F.lit(0))
    return F.zip_with(F.slice(runs, F.lit(1), n), F.slice(runs, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


def _covered_words(sorted_at: Column) -> Column:
    """Words covered by windows that occur twice or more, from (hash, position) pairs in order."""
    n = F.size(sorted_at)
    twins = F.zip_with(
        F.slice(sorted_at, F.lit(1), n - 1),
        F.slice(sorted_at, F.lit(2), n - 1),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))),
        start,
        lambda s, i: F.struct((s.n + F.least(F.lit(WINDOW), i - s.last)).alias("n"), i.alias("last")),
        lambda s: s.n,
    )


def measure_texts(documents: DataFrame, *keys: str) -> DataFrame:
    """Words, characters, symbols, repeated lines and repeated 8-word windows of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, SPACES, "") != "")
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    hashed = documents.select(
        *keys,
        words.alias("_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    measures = ("word_chars", "n_symbols", "n_dup_lines")
    n = F.size("_words")
    for step in (1, 2, 4):
        hashed = hashed.withColumn("_runs", _pair_up(F.col("_words" if step == 1 else "_runs"), step))
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    at = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    cut = hashed.select(*keys, *measures, n.cast("long").alias("n_words"), F.when(repeated, at).alias("_at"))
    repeats = F.when(F.col("_at").isNull(), F.lit(0).cast("long")).otherwise(_covered_words(F.col("_at")))
    return cut.select(*keys, "n_words", *measures, repeats.alias("n_repeat_words"))


def _breaks(limits: QualityLimits, strict: float) -> Column:
    return (
        (F.col("n_symbols") > limits.max_symbols_per_word * strict * F.col("n_words"))
        | (F.col("n_dup_lines") > limits.max_dup_lines_per_word * strict * F.col("n_words"))
        | (F.col("word_chars") > limits.max_word_chars * F.col("n_words"))
    )


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk with a beta prior fitted to all hosts by moments."""
    hosts = judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    mean, spread = hosts.agg(F.sum("failures") / F.sum("documents"), F.coalesce(F.var_samp(rate), F.lit(0.0))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    weight = max(mean * (1 - mean) / max(spread, 1e-6) - 1, 1.0)
    return hosts.select(
        "source", ((F.col("failures") + mean * weight) / (F.col("documents") + weight)).alias("host_failure_rate")
    )


def judge_quality(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Measures and verdict of each document (columns ``doc_id``, ``text`` and ``source`` are read)."""
    base = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    measured = measure_texts(documents, "doc_id", "source").withColumn("base_failed", base)
    judged = saved(measured.withColumn("failed", F.col("base_failed") | _breaks(limits, 1.0)))
    rates = host_failure_rates(judged).withColumnRenamed("source", "_host")
    distrusted = F.col("host_failure_rate") > limits.max_host_failures
    return judged.join(rates, F.col("source").eqNullSafe(F.col("_host"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("failed") & ~(distrusted & _breaks(limits, limits.strict))).alias("kept"),
        "host_failure_rate",
    )
