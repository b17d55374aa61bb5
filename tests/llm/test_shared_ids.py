"""Rows that share a doc_id keep their own text, and columns of any name survive the pipeline's stages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payrisk.llm.passage_dedup import remove_repeated_passages
from payrisk.llm.quality_classifier import isotonic
from payrisk.llm.substring_columns import _deal_anchors, _shared_anchors, remove_repeated_strings

TWICE = " ".join(f"twice{i}" for i in range(60)) + "."
ONCE = " ".join(f"once{i}" for i in range(30)) + "."
SHORT = "A short text that nobody else has, but of more than fifty bytes."


def test_strings_of_rows_with_one_id(spark):
    rows = [(1, TWICE), (5, TWICE), (5, ONCE), (5, SHORT), (5, f"{SHORT} {TWICE}"), (5, ONCE)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.kept.decode()) for r in remove_repeated_strings(documents).collect())
    assert got == sorted([(1, TWICE), (5, ""), (5, ONCE), (5, SHORT), (5, f"{SHORT} "), (5, ONCE)])


def test_rows_of_shared_anchors_do_not_grow_with_buckets():
    batch = pa.RecordBatch.from_pydict({"key": [7, 8, 9], "text": [TWICE, f"{ONCE} {TWICE}", ONCE]})

    def made(buckets):
        dealt = pa.Table.from_batches(_deal_anchors(buckets)([batch]))
        groups = [dealt.filter(pa.array(dealt.column("bucket").to_numpy() == b)) for b in range(buckets)]
        return [row for g in groups if len(g) for row in zip(*_shared_anchors(g).to_pydict().values(), strict=True)]

    assert sorted(made(2)) == sorted(made(100))


def test_passages_of_rows_with_one_id(spark):
    rows = [(1, TWICE), (5, TWICE), (5, ONCE), (5, SHORT), (5, f"{SHORT}\n{TWICE}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in remove_repeated_passages(documents).collect())
    assert got == sorted([(1, TWICE), (5, ""), (5, ONCE), (5, SHORT), (5, f"{SHORT}\n")])


def test_pipeline_stage_with_clashing_columns(spark):
    import corpus_pipeline

    rows = [(1, TWICE, 9, "x", 1), (2, f"{ONCE}\n{TWICE}", 9, "y", 2), (3, TWICE, 9, "z", 3), (3, SHORT, 9, "z", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, left string, row_key int")
    found = corpus_pipeline.repeated_passages(spark, documents, "").orderBy(F.col("row_key"))
    assert found.columns == documents.columns
    left = [tuple(r) for r in found.collect()]
    assert left[0] == rows[0] and left[1] == (2, f"{ONCE}\n", len(ONCE) + 1, "y", 2)
    assert [r[4] for r in left] == [1, 2, 4]  # the third text stands in the first


def test_calibrated_rates_rise(spark):
    centres, rates = isotonic(np.arange(4.0), np.array([0, 98, 99, 1]), np.array([50, 100, 100, 1.0]))
    assert (np.diff(centres) > 0).all() and (np.diff(rates) > 0).all() and 0 < rates[0] < rates[-1] < 1
