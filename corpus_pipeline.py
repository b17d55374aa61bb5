"""Clean, de-duplicate, decontaminate and mix a corpus of documents, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import find_items
from payrisk.llm.ngram_join import ngram_components
from payrisk.llm.passage_dedup import remove_repeated_passages
from payrisk.llm.quality_rules import judge_quality
from payrisk.llm.source_mixing import mix_sources
from payrisk.sources.tables import new_run_dir, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose doc_id isn't rejected; a row without doc_id can't be named and stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return _without(docs, judge_quality(docs).filter("NOT kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return _without(docs, ngram_components(docs).filter("component_id <> doc_id"))


def repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out passages that earlier documents have; a document with nothing left goes."""
    changed = remove_repeated_passages(docs).filter("n_removed > 0").select("row_key", F.col("text").alias("left")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    rest = rows.join(changed, "row_key", "left").filter("left IS NULL OR trim(left) <> ''")
    new = {"text": F.coalesce("left", "row.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("left"), "row.n_chars")
    return rest.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return _without(docs, find_items(docs, read_table(spark, base_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """How many words to take from each document that is left."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    docs, out = read_table(spark, base_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
