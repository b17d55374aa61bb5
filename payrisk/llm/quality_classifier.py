"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text becomes about twenty statistics. Random cosine features approximate a Gaussian kernel over
them. Every partition adds up its part of the normal equations, so training moves one small matrix
whatever the number of labelled rows. Raw scores become probabilities by isotonic regression over
score bins.

Odd rows: a null text counts as empty and is scored like one; rows without a label are only scored; a
label given several times counts with its mean; without any label, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.store import saved
from payrisk.llm.text import find_words, hash_spans, shingles, slices, sort_in_rows, text_bytes

#: Kinds of bytes whose shares of a text are statistics.
BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]()=/\\_~^+@",
    b"\"'`-",
    b" ",
    b"\n",
    b"\t\r\x0b\x0c",
    bytes(range(0x80, 0x100)),
)
SCORE_BINS = 1000


@dataclass(frozen=True)
class KernelSettings:
    features: int = 384
    width: float = 3.0
    ridge: float = 1.0
    seed: int = 11


def _most_frequent(value: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, and how often its most frequent one occurs."""
    value, row = sort_in_rows(value, row)
    start = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])]) if len(value) else []
    run, owner = np.diff(np.r_[start, len(value)]), row[start] if len(value) else []
    most = np.zeros(rows)
    np.maximum.at(most, owner, run)
    return np.bincount(owner, minlength=rows) if len(value) else np.zeros(rows), most


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    raw, offsets = text_bytes(column)
    rows, size = len(column), np.maximum(np.diff(offsets), 1)
    words = find_words(raw, offsets)
    count = np.diff(words.first)
    found = [np.log1p(np.diff(offsets)), np.log1p(count)]
    for kind in BYTE_KINDS:
        member = np.zeros(256, np.int32)
        member[list(kind)] = 1
        total = np.r_[0, np.cumsum(member[raw])]
        found.append(np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / size))
    hashes, some = hash_spans(raw, words.start, words.end), np.maximum(count, 1)
    distinct, most = _most_frequent(hashes, words.row, rows)
    value, row = shingles(hashes, words, 5)
    runs, most_run = _most_frequent(value, row, rows)
    each = np.maximum(np.bincount(row, minlength=rows), 1)
    found += [distinct / some, most / some, runs / each, most_run / each, np.log1p(size / some)]
    return np.stack(found, axis=1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values = pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "x"])


def _pool(score: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pool neighbours until rates rise with the score; returns the blocks' centres, positives and weights."""
    blocks: list[list[float]] = []
    for s, p, w in zip(score, positive, weight, strict=True):
        blocks.append([s * w, p, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total, good, weights = np.array(blocks).T
    return total / weights, good, weights


def isotonic(score: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and smoothed rates of blocks whose rates rise with the score.

    Smoothing moves small blocks most, which can break the order, so the smoothed blocks are pooled once more.
    """
    centres, good, weights = _pool(score, positive, weight)
    centres, good, weights = _pool(centres, good + 0.5, weights + 1)
    return centres, good / weights


def score_quality(documents: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()) -> DataFrame:
    """Probability of label 1 for each document.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (0 or 1) of the
    rows to learn from.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.avg("label").alias("label"))
    rows = saved(documents.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>"))
    learn = saved(rows.join(known, "doc_id"))  # about twenty numbers for each labelled text
    vector = array_to_vector("x")
    if not learn.head(1):
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    scale = learn.agg(Summarizer.mean(vector), Summarizer.std(vector), F.avg("label")).first()
    centre, spread, base = scale[0].toArray(), np.maximum(scale[1].toArray(), 1e-6), scale[2]
    draw = np.random.default_rng(settings.seed)
    direction = draw.normal(size=(len(centre), settings.features)) / (settings.width * spread[:, None])
    phase = draw.uniform(0, 2 * np.pi, settings.features) - centre @ direction

    def features(x: pa.Array) -> np.ndarray:
        values = x.flatten().to_numpy().reshape(-1, len(centre))
        return np.c_[np.sqrt(2 / settings.features) * np.cos(values @ direction + phase), np.ones(len(values))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((settings.features + 1, settings.features + 2))
        for batch in batches:
            z = features(batch.column("x"))
            total += z.T @ np.c_[z, batch.column("label").to_numpy() - base]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "v"])

    sums = learn.mapInArrow(add_up, "i long, v array<double>").groupBy("i").agg(Summarizer.sum(array_to_vector("v")))
    normal = np.stack([r[1].toArray() for r in sorted(sums.collect(), key=lambda r: r[0])])
    coefficients = np.linalg.solve(normal[:, :-1] + settings.ridge * np.eye(len(normal)), normal[:, -1])

    def raw_scores(batch: pa.RecordBatch) -> np.ndarray:
        return features(batch.column("x")) @ coefficients + base

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw_scores(batch))], ["label", "raw"])

    bins = (
        learn.mapInArrow(predict, "label double, raw double")
        .groupBy(F.floor(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * SCORE_BINS).alias("bin"))
        .agg(F.avg("raw").alias("score"), F.sum("label").alias("positive"), F.count(F.lit(1)).alias("weight"))
        .orderBy("bin")
        .toPandas()
    )
    centres, rates = isotonic(bins.score.to_numpy(), bins.positive.to_numpy(), bins.weight.to_numpy(float))

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.interp(raw_scores(batch), centres, rates)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return rows.mapInArrow(calibrate, "doc_id long, score double")
