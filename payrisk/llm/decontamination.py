"""Find documents that hold benchmark items, also reworded, by latent semantic retrieval.

Texts are cut into overlapping passages. One pass adds up how often each hashed word occurs, a second
one sketches the TF-IDF matrix of all passages for a randomised SVD (Nystroem's method, so the sketch is
all that leaves the tasks). Items and passages are compared by cosine in the latent space. Close pairs
must also share words of enough weight. Such a pair counts if most of the item's words follow in order, or a good part of them and all of its answer.

Odd rows: null or empty texts and items match nothing; items of fewer than ``least`` words are left out,
as they occur by chance; rows that share a ``doc_id`` count as one document; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.matrix_sums import sum_over_texts
from payrisk.llm.text import find_words, hash_spans, lower_ascii, slices, text_bytes

FEATURES = 1 << 13
SLICE = 1 << 19
MATCHES = "doc_id long, item_id long, cosine double, in_order double"
KINDS = (pa.int64(), pa.int64(), pa.float64(), pa.float64())


@dataclass(frozen=True)
class MatchSettings:
    """Words of a half passage, dimensions, least cosine and shared weight, shares of an item in order, words of an answer."""

    half: int = 16
    rank: int = 64
    cosine: float = 0.5
    shared: float = 0.35
    in_order: float = 0.6
    with_answer: float = 0.45
    answer: int = 6
    least: int = 8


class Passages:
    """Passages of two neighbouring halves; the last half of a text is also one alone."""

    def __init__(self, column: pa.Array, half: int) -> None:
        raw, offsets = text_bytes(column)
        raw = lower_ascii(raw)
        words = find_words(raw, offsets)
        self.hashes, self.row, self.first = hash_spans(raw, words.start, words.end), words.row, words.first
        self.feature = (self.hashes % np.uint64(FEATURES)).astype(np.int16)
        inside = np.arange(len(self.row)) - self.first[self.row]
        self.start = np.flatnonzero(inside % half == 0)
        self.half = np.cumsum(inside % half == 0) - 1
        self.places = np.full((len(self.start), half), FEATURES, np.int16)
        self.places[self.half, inside % half] = self.feature
        owner = self.row[self.start]
        self.joined = np.r_[owner[1:] == owner[:-1], False][: len(owner)]

    def vectors(self, directions: np.ndarray) -> np.ndarray:
        """Sum of the directions of each passage's words."""
        directions = np.concatenate([directions, np.zeros_like(directions[:1])])
        halves = directions[self.places[:, 0]]
        for place in self.places.T[1:]:
            halves += directions[place]
        halves[:-1] += np.where(self.joined[:-1, None], halves[1:], 0)
        return halves

    def spread(self, vectors: np.ndarray) -> np.ndarray:
        """Transposed product: for each feature, the sum of the passages that its words are in."""
        halves = vectors.copy()
        halves[1:] += np.where(self.joined[:-1, None], vectors[:-1], 0)
        columns = np.ascontiguousarray(halves.T)
        return np.stack([np.bincount(self.feature, x[self.half], FEATURES) for x in columns], axis=1)


def latent_directions(documents: DataFrame, settings: MatchSettings) -> tuple[np.ndarray, np.ndarray]:
    """Weighted direction of each hashed word in the latent space, and its inverse frequency weight."""

    def count(total: np.ndarray, texts: pa.Array) -> None:
        total[:, 0] += np.bincount(Passages(texts, settings.half).feature, minlength=FEATURES)

    seen = sum_over_texts(documents, (FEATURES, 1), count, SLICE)
    weight = np.log((seen.sum() + 1) / (seen + 1))
    draw = np.random.default_rng(3).normal(size=(FEATURES, settings.rank))
    test = (weight * draw).astype(np.float32)

    def sketch(total: np.ndarray, texts: pa.Array) -> None:
        passages = Passages(texts, settings.half)
        if len(passages.start):
            total += passages.spread(passages.vectors(test))

    sketched = weight * sum_over_texts(documents, (FEATURES, settings.rank), sketch, SLICE)
    core = draw.T @ sketched
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(), 1e-9)
    left, singular, _ = np.linalg.svd(sketched @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (weight * left / np.maximum(singular, 1e-9)).astype(np.float32), weight[:, 0].astype(np.float32)


def in_order(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has a bit for each place of a word."""
    full = (1 << size) - 1
    row = full
    for word in words:
        same = row & item.get(word, 0)
        row = ((row + same) | (row - same)) & full
    return size - row.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for k, word in enumerate(words):
        places[word] = places.get(word, 0) | (1 << k)
    return places


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def find_items(documents: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()) -> DataFrame:
    """``doc_id``, ``item_id``, best ``cosine`` and share of the item ``in_order`` for each match.

    ``items`` (``item_id``, ``text``) is the benchmark's own list, which the caller holds and sends to all tasks.
    """
    directions, weight = latent_directions(documents, settings)
    known = items.select("item_id", "text").filter("text IS NOT NULL AND item_id IS NOT NULL").toPandas()
    targets, owner, wanted, has = [], [], [], []
    for name, text in zip(known.item_id, known.text, strict=True):
        passages = Passages(pa.array([text]), settings.half)
        words = passages.hashes.tolist()
        if len(words) < settings.least:
            continue
        rare = np.argsort(-weight[passages.feature], kind="stable")[: settings.answer]
        vectors = passages.vectors(directions)
        keep = passages.joined if len(vectors) > 1 else slice(None)
        targets.append(vectors[keep])
        owner += [len(wanted)] * len(targets[-1])
        has.append(np.where(np.bincount(passages.feature, minlength=FEATURES) > 0, weight, 0))
        wanted.append((int(name), len(words), _places(words), {words[k] for k in rare}))
    if not wanted:
        return documents.sparkSession.createDataFrame([], MATCHES)
    model = (directions, weight, _unit(np.concatenate(targets)), np.array(owner), np.stack(has), wanted)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, weight, targets, owner, has, wanted = shared.value
        item_weight = has.sum(axis=1)
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                passages = Passages(part.column("text"), settings.half)
                if not len(passages.start):
                    continue
                cosine = _unit(passages.vectors(directions)) @ targets.T
                place, target = np.nonzero(cosine >= settings.cosine)
                common = np.zeros(len(place), np.float32)
                total = passages.vectors(weight[:, None])[:, 0]
                stop = passages.first[passages.row[passages.start] + 1]
                for k in range(2 * settings.half):
                    at = passages.start[place] + k
                    inside = at < stop[place]
                    common[inside] += has[owner[target[inside]], passages.feature[at[inside]]]
                near = common >= settings.shared * np.minimum(total[place], item_weight[owner[target]])
                place, target = place[near], target[near]
                ids, found = part.column("doc_id"), []
                for p, t in zip(place.tolist(), target.tolist(), strict=True):
                    name, size, places, answer = wanted[owner[t]]
                    row, at = passages.row[passages.start[p]], passages.start[p]
                    low = max(at - size, passages.first[row])
                    words = passages.hashes[low : min(at + 2 * settings.half + size, passages.first[row + 1])].tolist()
                    share = in_order(places, size, words) / size
                    if share >= settings.in_order or (share >= settings.with_answer and answer.issubset(words)):
                        found.append((ids[int(row)].as_py(), name, float(cosine[p, t]), share))
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), KINDS, strict=True)] if found else []
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "in_order"])

    matches = documents.select("doc_id", "text").mapInArrow(search, MATCHES)
    return matches.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("in_order").alias("in_order"))
