"""Phrases whose words stand together more often than their parts do.

A text is cut into pieces at punctuation and line ends, and a phrase is a run of words within a piece. Words
are the first units. Two units that follow each other at a distance of one word make a pair, which is a
phrase of one more word; the frequent pairs are the units of the next pass. Within a task the most frequent
units have ranks, and their pairs are counted in dense tiles addressed by both ranks; where few pairs fall
into a tile, or a unit has no rank, the pairs are sorted and counted as 64-bit keys. A filter of fixed size
tells which units are frequent; it may let a rare one through to the exact count, but never holds a frequent
one back. As each pair knows its two units, all parts of a phrase are found by joining the counts. Only the
phrases that are returned are looked up in the texts once more, for their words.

Every count is exact and covers all texts (two phrases would share a key in one of about 10^19 pairs). Odd
rows: a null or empty text has no words; a null language counts as ``und``; very long texts are read in one
piece; repeated rows count each; ties are broken as ``mine_phrases`` says; an empty table gives no phrases.
Only ``text`` and ``lang`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.key_counts import KeyCounts
from payrisk.llm.store import saved
from payrisk.llm.text import hash_spans, lower_ascii, mix, slices, text_bytes

UNKNOWN = "und"
#: Units that have a rank, ranks along one side of a tile, and pairs of a slice that make a tile dense.
RANKS, TILE, DENSE = 2048, 256, 1024
#: The filter of frequent phrases has 2 to this power bits (16 MB).
FILTER_BITS = 27

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[0x09, 0x20]] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhraseSettings:
    """Most words of a phrase, least occurrences, percent of them in a longer phrase that make it part of that, phrases kept."""

    words: int = 4
    least: int = 30
    part_percent: int = 80
    top: int = 2000


@lru_cache(maxsize=1 << 16)
def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase that two units make."""
    return mix(left * _STEP + right)


class Runs(NamedTuple):
    """Words of a slice in text order, and the keys of the phrases of 0, 1, 2, ... words that begin at each.

    ``reach`` counts the words from each on to the end of its piece, up to the longest phrase.
    """

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    reach: np.ndarray
    keys: list[np.ndarray]

    def at(self, size: int) -> np.ndarray:
        """Words at which a phrase of so many words begins."""
        return np.flatnonzero(self.reach >= size)


def find_runs(part: pa.RecordBatch, longest: int) -> Runs:
    """Words and phrase keys of all texts of a slice."""
    raw, offsets = text_bytes(part.column("text"))
    raw = lower_ascii(raw)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = kind == _WORD
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    row = np.searchsorted(offsets, start, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), start)
    reach = np.ones(len(start), np.int64)
    for size in range(2, longest + 1):
        whole = (row[size - 1 :] == row[: len(row) - size + 1]) & (piece[size - 1 :] == piece[: len(row) - size + 1])
        reach[: len(whole)] += whole
    langs = part.column("lang").dictionary_encode()
    names = np.array([_language_key(name) for name in langs.dictionary.to_pylist()], np.uint64)
    keys = [names[langs.indices.to_numpy()[row]]] if len(row) else [np.empty(0, np.uint64)]
    keys.append(mix(keys[0] + hash_spans(raw, start, end)))
    for _ in range(2, longest + 1):
        keys.append(_join(keys[-1][:-1], keys[-1][1:]))
    return Runs(raw, start, end, row, reach, keys)


class PairTiles:
    """Counts of pairs of units, ranked by frequency, in dense tiles where many fall."""

    def __init__(self, ranked: np.ndarray):
        self.ranked, self.order = ranked, np.argsort(ranked)
        self.tiles: dict[int, np.ndarray] = {}

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.ranked, keys, sorter=self.order), len(self.ranked) - 1)
        return np.where(self.ranked[self.order[at]] == keys, self.order[at], -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count what falls into dense tiles; return which pairs are left over."""
        rest = np.ones(len(left), bool)
        if not len(self.ranked):
            return rest
        i, j = self._rank(left), self._rank(right)
        ranked = np.flatnonzero((i >= 0) & (j >= 0))
        i, j = i[ranked], j[ranked]
        side = RANKS // TILE
        tile, cell = i // TILE * side + j // TILE, i % TILE * TILE + j % TILE
        order = np.argsort(tile, kind="stable")
        bounds = np.searchsorted(tile[order], np.arange(side * side + 1))
        for number, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if stop > start and (stop - start >= DENSE or number in self.tiles):
                here = order[start:stop]
                self.tiles[number] = self.tiles.get(number, 0) + np.bincount(cell[here], minlength=TILE * TILE)
                rest[ranked[here]] = False
        return rest

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Both units of each pair and its count, tile by tile."""
        for number, counts in self.tiles.items():
            cell = np.flatnonzero(counts)
            i, j = number // (RANKS // TILE) * TILE + cell // TILE, number % (RANKS // TILE) * TILE + cell % TILE
            yield self.ranked[i], self.ranked[j], counts[cell]


class Units(NamedTuple):
    """What tasks know of the frequent phrases of one length: the bits of the filter, and the keys with a rank."""

    bits: np.ndarray
    ranked: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be one of a frequent phrase."""
        bit = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each key, at its upper ``FILTER_BITS`` bits."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    one = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 AS INT))")
    words = phrases.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def _units(level: DataFrame) -> Units:
    ranked = level.orderBy(F.desc("n"), "key").limit(RANKS).collect()
    return Units(_filter(level), np.array([row.key for row in ranked], np.int64).view(np.uint64))


def _rows(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    for _, counts, left, right in found:
        columns = [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["left", "right", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word beside its language, and of all words of a language beside 0."""
    held = KeyCounts()
    for batch in batches:
        for part in slices(batch):
            lang, word = find_runs(part, 1).keys
            held.add(lang, np.zeros_like(lang), lang)
            held.add(word, lang, word)
            yield from _rows(held.overflow())
    yield from _rows(held.rest())


def _count_pairs(size: int, units):
    """Occurrences of the pairs of frequent units that make phrases of ``size`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tiles = KeyCounts(), PairTiles(units.value.ranked)
        for batch in batches:
            for part in slices(batch):
                runs = find_runs(part, size)
                at, unit = runs.at(size), runs.keys[size - 1]
                known = units.value.has(unit)
                at = at[known[at] & known[at + 1]]
                at = at[tiles.add(unit[at], unit[at + 1])]
                held.add(runs.keys[size][at], unit[at], unit[at + 1])
                yield from _rows(held.overflow())
        for left, right, counts in tiles.counts():
            held.add(_join(left, right), left, right, counts=counts)
        yield from _rows(held.rest())

    return count


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the phrases that frequent pairs make."""
    for batch in batches:
        key = _join(*(batch.column(side).to_numpy().view(np.uint64) for side in ("left", "right")))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns], ["key", *batch.schema.names])


def _name(longest: int, wanted):
    """The words of phrases that the filter lets through, each once in a task."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for part in slices(batch):
                runs = find_runs(part, longest)
                langs, rows = part.column("lang").to_pylist(), []
                for size in range(2, longest + 1):
                    at = runs.at(size)
                    at = at[wanted.value.has(runs.keys[size][at])]
                    keys, first = np.unique(runs.keys[size][at], return_index=True)
                    new = ~np.isin(keys, seen)
                    seen = np.concatenate([seen, keys[new]])
                    for key, p in zip(keys[new].view(np.int64).tolist(), at[first[new]].tolist(), strict=True):
                        words = runs.raw[runs.start[p] : runs.end[p + size - 1]].tobytes().split()
                        rows.append((key, langs[runs.row[p]], b" ".join(words).decode()))
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                kinds = (pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "lang", "phrase"])

    return name


def _cuts(level: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """A level with the keys of both sides of every cut, first cut first, and with the key of its language."""
    if shorter is None:
        return level.select("*", F.array("left").alias("lefts"), F.array("right").alias("rights"))
    first = shorter.select(F.col("key").alias("left"), F.col("lefts").alias("_lefts"))
    last = shorter.select(F.col("key").alias("right"), F.col("rights").alias("_rights"))
    lefts, rights = F.concat("_lefts", F.array("left")), F.concat(F.array("right"), "_rights")
    return level.join(first, "left").join(last, "right").select(*level.columns, lefts.alias("lefts"), rights.alias("rights"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The lowest score over all cuts of each phrase, of equal ones that of the first cut, with its language's key."""
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "sides"))
    left = counts.select(F.col("key").alias("first"), F.col("n").alias("l"), F.col("left").alias("lang_key"))
    right = counts.select(F.col("key").alias("last"), F.col("n").alias("r"))
    both = cuts.select("key", "a", "cut", F.col("sides.lefts").alias("first"), F.col("sides.rights").alias("last"))
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV (CAST(l AS DECIMAL(20)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    lang = F.max(F.when(F.col("cut") == 0, F.col("lang_key"))).alias("lang_key")  # the first cut's left side is a word
    scored = both.join(left, "first").join(right, "last").groupBy("key", "a").agg(lowest, lang)
    return scored.select("key", "a", "lang_key", "lowest.score", "lowest.l", "lowest.r")


def _best(texts: DataFrame, scored: DataFrame, words: DataFrame, settings: PhraseSettings) -> DataFrame:
    """The best of each language in words. All that tie with the last one are looked up, as their words decide."""
    by_score = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"))
    best = saved(scored.withColumn("rank", F.rank().over(by_score)).filter(F.col("rank") <= settings.top).drop("rank"))
    wanted = texts.sparkSession.sparkContext.broadcast(Units(_filter(best), np.empty(0, np.uint64)))
    named = texts.mapInArrow(_name(settings.words, wanted), "key long, lang string, phrase string").distinct()
    order = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.join(named, "key").withColumn("rank", F.row_number().over(order).cast("long"))
    total = words.select(F.col("key").alias("lang_key"), "n")
    chosen = ranked.filter(F.col("rank") <= settings.top).join(total, "lang_key")
    return chosen.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(documents: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The best phrases of each language.

    Columns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two parts that it
    is cut into), ``n`` (words of the language) and ``score``: 2,000,000 a / (l + r), rounded down, for the cut that
    makes it lowest. A phrase is left out if a longer one with at least ``part_percent`` of its occurrences holds it.
    Equal scores are ordered by ``a``, then by the phrase.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")

    def frequent(found: DataFrame) -> DataFrame:
        return found.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= settings.least)

    pair = "left long, right long, n long"
    words = saved(frequent(texts.mapInArrow(_count_words, pair)).select(F.col("right").alias("key"), "left", "right", "n"))
    levels = [words]
    for size in range(2, settings.words + 1):
        units = context.broadcast(_units(levels[-1]))
        pairs = frequent(texts.mapInArrow(_count_pairs(size, units), pair))
        levels.append(saved(pairs.mapInArrow(_add_keys, f"key long, {pair}")))
        units.unpersist()

    counts, phrases, shorter = words, None, None
    part = F.expr(f"100 * CAST(longer AS DECIMAL(20)) >= {settings.part_percent} * CAST(n AS DECIMAL(20))")
    for size, level in enumerate(levels[1:], 2):
        counts = counts.unionAll(level)
        shorter = _cuts(level, shorter)
        alone = shorter
        if size < settings.words:  # no longer phrase is more frequent than those of one more word
            longer = levels[size].select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("longer"))
            alone = alone.join(longer.groupBy("key").agg(F.max("longer").alias("longer")), "key", "left")
            alone = alone.filter(~F.coalesce(part, F.lit(False))).drop("longer")
        phrases = alone if phrases is None else phrases.unionAll(alone)
    return _best(texts, _scored(phrases.withColumnRenamed("n", "a"), counts), words, settings)
