"""Language of texts by error-correcting output codes over byte n-grams.

Every learnt language gets a codeword of bits. Each bit splits the languages into two halves, and a linear
classifier over hashed n-grams tells the halves apart: an n-gram weighs the log of how much more frequent it
is in one half, where each language counts the same whatever its number of texts. A text's bits are decoded
with an exponential loss: each language loses where its bits disagree with the text, weighted by how clearly
the bit's classifier knows that language. The language that loses least wins. Several bits must fail before a
neighbour's codeword is nearer.

All training texts count, each whole. Odd rows: a text that is null or has no letter gets ``und`` and the
score 0, as do all texts if nothing could be learnt; with one learnt language every other text gets it. Very
long texts are read in one piece. Repeated rows count, and are returned, each for itself; of languages that
lose equally the first by name wins. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.store import saved
from payrisk.llm.text import hash_windows, lower_ascii, slices, text_bytes

UNKNOWN = "und"
#: Lengths of the n-grams in bytes, and the number of features that they are hashed to.
WIDTHS = (2, 3, 4)
FEATURES = 1 << 15
#: Added to each feature's count, so that an unseen one doesn't decide alone.
SMOOTHING = 0.5
#: Bytes of text handled at once.
SLICE = 1 << 19
#: Languages that a task counts before it passes their counts on.
HELD_LANGUAGES = 64
#: How sharply a difference of losses turns into a score, and the difference below which a text is ambiguous.
SHARPNESS, CLEAR = 4.0, 0.25


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of one width after another, with the row of each; none reaches across two texts."""
    raw, offsets = text_bytes(texts)
    raw = lower_ascii(raw)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    for width in WIDTHS:
        if len(raw) >= width:
            inside = row[width - 1 :] == row[: len(row) - width + 1]
            feature = (hash_windows(raw, width) % np.uint64(FEATURES)).astype(np.int64)
            yield feature[inside], row[: len(inside)][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each language, summed in each task."""
    held: dict[str, np.ndarray] = {}

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array(list(held.values()))], ["lang", "counts"])

    for batch in batches:
        for part in slices(batch, limit=SLICE):
            langs = part.column("lang").dictionary_encode()
            code, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
            total = np.zeros(len(names) * FEATURES)
            for feature, row in _grams(part.column("text")):
                total += np.bincount(code[row] * FEATURES + feature, minlength=len(total))
            for name, own in zip(names, total.reshape(-1, FEATURES), strict=True):
                held[name] = held[name] + own if name in held else own.copy()
            if len(held) >= HELD_LANGUAGES:
                yield rows()
                held.clear()
    if held:
        yield rows()


def codewords(languages: int) -> np.ndarray:
    """A row of 1 and -1 for each language, with rows far apart: all splits of few languages, else random ones."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    draw, best, apart = np.random.default_rng(11), None, -1
    for _ in range(20):
        code = draw.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        code = code[:, np.abs(code.sum(0)) < languages]
        alike = code @ code.T - 2 * code.shape[1] * np.eye(languages, dtype=int)
        if best is None or code.shape[1] - alike.max() > apart:
            best, apart = code, code.shape[1] - alike.max()
    return best


class LanguageModel(NamedTuple):
    """Languages by name, codewords, n-gram weights of each bit, and each language's usual margin on each bit."""

    names: list[str]
    code: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Loss of each language (column) for texts with these mean weights on each bit."""
        known = np.maximum(self.margins * self.code, 1e-6)
        usual = known.mean(0)
        trust = known / known.sum(1, keepdims=True)
        wrong = np.exp(-np.clip(margins / usual, -3, 3)), np.exp(np.clip(margins / usual, -3, 3))
        return wrong[0] @ np.where(self.code > 0, trust, 0).T + wrong[1] @ np.where(self.code < 0, trust, 0).T


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts + SMOOTHING) / (counts.sum() + SMOOTHING * len(counts))


def learn_languages(texts: DataFrame) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; those without a language are left out.

    N-gram counts of the languages stay in Spark. The driver gets one vector for each bit and, for each
    language, its codeword and margins.
    """
    rows = texts.select("text", "lang").filter("lang IS NOT NULL")
    counted = rows.mapInArrow(_count, "lang string, counts array<double>")
    summed = counted.groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts"))
    counts = saved(summed)
    names = sorted(row.lang for row in counts.select("lang").collect())
    code = codewords(len(names))
    number = {name: n for n, name in enumerate(names)}

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shares of the n-grams, summed over the languages on each side of each bit."""
        total = np.zeros((2, code.shape[1], FEATURES))
        for batch in batches:
            for name, own in zip(batch.column("lang").to_pylist(), batch.column("counts"), strict=True):
                word = code[number[name]]
                total += np.stack([word > 0, word < 0])[:, :, None] * _shares(own.values.to_numpy())
        if total.any():
            flat = total.reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat))), pa.array(list(flat))], ["side", "shares"])

    sides = counts.mapInArrow(halves, "side long, shares array<double>").groupBy("side")
    sums = sorted(sides.agg(Summarizer.sum(array_to_vector("shares"))).collect(), key=lambda row: row[0])
    shares = np.array([row[1].toArray() for row in sums]).reshape(2, code.shape[1], FEATURES)
    members = np.stack([(code > 0).sum(0), (code < 0).sum(0)])[:, :, None]
    weights = np.subtract(*np.log(shares / members)).astype(np.float32) if names else np.zeros((0, FEATURES), np.float32)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [weights @ _shares(counts.values.to_numpy()) for counts in batch.column("counts")]
            columns = [batch.column("lang"), pa.array([x.tolist() for x in own], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "margins"])

    usual = sorted(counts.mapInArrow(margins, "lang string, margins array<double>").collect(), key=lambda row: row.lang)
    return LanguageModel(names, code, weights, np.array([row.margins for row in usual]).reshape(code.shape))


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = model.value
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                texts, n = part.column("text"), part.num_rows
                total, grams = np.zeros((n, len(known.weights))), np.zeros(n)
                for feature, row in _grams(texts):
                    grams += np.bincount(row, minlength=n)
                    for bit, weights in enumerate(known.weights):
                        total[:, bit] += np.bincount(row, weights[feature], minlength=n)
                names, scores, unclear = [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if known.names:
                    losses = known.losses(total / np.maximum(grams, 1)[:, None])
                    best = losses.argmin(1)
                    behind = losses - losses.min(1, keepdims=True)
                    scores = np.where(letters, 1 / np.exp(-SHARPNESS * behind).sum(1), 0)
                    unclear = ~letters | ((behind < CLEAR).sum(1) > 1)
                    names = [known.names[k] if some else UNKNOWN for k, some in zip(best, letters, strict=True)]
                columns = [part.column("doc_id"), pa.array(names), pa.array(scores), pa.array(unclear)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    return predict


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (another language loses hardly more) of each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, lang_pred string, score double, ambiguous boolean"
    return documents.select(F.col("doc_id"), F.col("text")).mapInArrow(_predict(shared), schema)
