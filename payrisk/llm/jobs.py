"""Corpus jobs over a folder of tables, each a function of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.class_ngrams import score_texts
from payrisk.llm.collocations import mine_phrases
from payrisk.llm.decontamination import find_items
from payrisk.llm.html_wrappers import extract_text
from payrisk.llm.language_codes import identify_languages, learn_languages
from payrisk.llm.ngram_join import ngram_components
from payrisk.llm.passage_dedup import remove_repeated_passages
from payrisk.llm.quality_classifier import score_quality
from payrisk.llm.quality_rules import judge_quality
from payrisk.llm.source_mixing import mix_sources
from payrisk.llm.substring_columns import remove_repeated_strings
from payrisk.llm.token_alignment import TokenizerPair, align_tokens
from payrisk.llm.url_filters import UrlRule, judge_urls
from payrisk.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents meet the quality rules, given how their source does."""
    return judge_quality(read_table(spark, base_dir, "documents"))


def url_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words to take from each document so that the sources meet their weights."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labels."""
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(documents, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def html_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages"))


def ngram_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return ngram_components(read_table(spark, base_dir, "documents"))


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def lm_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all texts under a class model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, base_dir, "documents"), held_out)


def suffix_array_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each text without the 50-byte strings that earlier documents have."""
    found = remove_repeated_strings(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece-based tokenizer line up in each text.

    Their files lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, base_dir, "documents"), tokenizers)


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each text, learnt from three quarters of the documents with a known one."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, learn_languages(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(read_table(spark, base_dir, "documents"))
