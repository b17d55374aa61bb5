"""Remove passages that repeat across documents: MinHash banding, exact Jaccard, components.

Passages are paragraphs and runs of sentences that other documents have too, so that a passage pasted into
a longer paragraph is found as well. A run goes on while its neighbouring sentences follow each other
elsewhere too, whichever documents have the single sentences, and also across one changed, added or missing
sentence. It is tried as a whole and cut where its owners change. Passages that collide in a MinHash band are compared
exactly. In each component of similar passages, those of the smallest ``doc_id`` stay and the others are
cut out of their texts. Passages below the least number of words stay, as they are common phrases.

Odd rows: a null text stays null; a row without ``doc_id`` keeps its text; rows that share a ``doc_id``
count as one document; repeats inside one document stay; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.ngram_join import JoinSettings, ngram_components
from payrisk.llm.store import saved, stored
from payrisk.llm.text import find_words, hash_spans, lower_ascii, slices, text_bytes

#: Ten bands of two rows miss a pair at the threshold with a probability of 0.0003.
PASSAGES = JoinSettings(bands=10, rows=2)
MIN_WORDS = 25
#: A passage's id is its document's place in the order of ids and its number in the text.
NUMBERS = 1 << 20
#: Shorter sentences occur everywhere by chance and belong to the run they follow.
TELLING_WORDS = 5
#: Lower bits of a shared sentence's entry tell which documents have it, the others are its number.
OWNER_BITS = 40

#: Neighbours among a document's shared sentences with at most one other sentence between them.
_NEIGHBOURS = """flatten(transform(found, (x, i) -> transform(
    filter(slice(found, i + 2, 2), y -> y.number - x.number BETWEEN 1 AND 2),
    y -> named_struct('number', 2 * x.number + y.number - x.number - 1, 'hash', xxhash64(x.hash, y.hash)))))"""

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def _runs(mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of each run of one mark; negative marks don't count."""
    new = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]][: len(mark)])
    stop = np.r_[new[1:], len(mark)][: len(new)]
    return new[mark[new] >= 0], stop[mark[new] >= 0]


class Sentences:
    """Sentences of a slice: byte range, words, row, and whether one begins a line."""

    def __init__(self, column: pa.Array) -> None:
        self.raw, self.offsets = text_bytes(column)
        words = find_words(self.raw, self.offsets)
        lines = np.r_[0, np.cumsum(self.raw == ord("\n"))]
        row, line = words.row, lines[words.start]
        new_line = np.r_[True, (line[1:] != line[:-1]) | (row[1:] != row[:-1])][: len(row)]
        new = new_line.copy()
        new[1:] |= _ENDS_SENTENCE[self.raw[words.end[:-1] - 1]]
        at = np.flatnonzero(new)
        stop = np.r_[at[1:], len(row)][: len(at)]
        self.start, self.end = words.start[at], words.end[stop - 1]
        self.words, self.row, self.new_line = stop - at, row[at], new_line[at]
        self.first = np.searchsorted(self.row, np.arange(len(column) + 1))

    def _links(self, links: list[np.ndarray | None]) -> np.ndarray:
        """For each sentence, which documents have it in one run with the sentence before; -1 for none."""
        found = np.full(len(self.row), -1)
        for first, stop, entries in zip(self.first[:-1], self.first[1:], links, strict=True):
            if entries is not None:
                entries = np.sort(entries)
                at, owners = entries >> OWNER_BITS, entries & ((1 << OWNER_BITS) - 1)
                number, far = first + (at >> 1) + 1, at & 1
                inside = number + far < stop
                for kind, step in ((1, 1), (1, 0), (0, 0)):
                    chosen = inside & (far == kind)
                    found[number[chosen] + step] = owners[chosen]
        return found

    def passages(
        self, shared: list[np.ndarray | None], links: list[np.ndarray | None], least: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and byte range of each passage.

        ``shared`` lists each row's sentences found elsewhere too, and ``links`` those that follow each other there.
        """
        count = len(self.row)
        owners = np.full(count, -1)
        for first, entries in zip(self.first, shared, strict=False):
            if entries is not None:
                owners[first + (entries >> OWNER_BITS)] = entries & ((1 << OWNER_BITS) - 1)
        telling = (self.words >= TELLING_WORDS) | (np.arange(count) == self.first[self.row])
        owners = owners[np.maximum.accumulate(np.where(telling, np.arange(count), 0))]
        new = np.r_[True, (owners[1:] != owners[:-1]) | (self.row[1:] != self.row[:-1])][:count]
        run_start = np.flatnonzero(new)
        run_stop = np.r_[run_start[1:], count][: len(run_start)]
        run_start, run_stop = run_start[owners[run_start] >= 0], run_stop[owners[run_start] >= 0]
        line_start = np.flatnonzero(self.new_line)
        line_stop = np.r_[line_start[1:], count][: len(line_start)]
        linked = self._links(links)
        whole_start, whole_stop = _runs(np.minimum(linked, 0))
        part_start, part_stop = _runs(linked)
        starts = np.r_[line_start, run_start, whole_start - 1, part_start - 1]
        pairs = np.unique(np.c_[starts, np.r_[line_stop, run_stop, whole_stop, part_stop]], axis=0)
        total = np.r_[0, np.cumsum(self.words)]
        start, stop = pairs[total[pairs[:, 1]] - total[pairs[:, 0]] >= least].T
        return self.row[start], self.start[start], self.end[stop - 1]


def _sentence_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = Sentences(part.column("text"))
            hashes = hash_spans(lower_ascii(found.raw), found.start, found.end).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "hashes"])


def _elsewhere(rows: DataFrame) -> DataFrame:
    """Rows whose hash other documents have too, with an entry of number and a mark of the first and last of them."""
    seen = rows.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    entry = F.shiftleft(F.col("number").cast("long"), OWNER_BITS) + F.shiftrightunsigned(F.xxhash64("a", "b"), 64 - OWNER_BITS)
    return rows.join(seen, "hash").select("doc_id", "number", "hash", entry.alias("entry"))


def shared_sentences(documents: DataFrame) -> DataFrame:
    """Sentences of each document that other documents have too, and which of them follow each other there."""
    hashes = documents.mapInArrow(_sentence_hashes, "doc_id long, hashes array<long>")
    rows = hashes.select("doc_id", F.posexplode("hashes").alias("number", "hash"))
    found = F.array_sort(F.collect_set(F.struct("number", "hash", "entry"))).alias("found")
    shared = saved(_elsewhere(rows).groupBy("doc_id").agg(found))
    neighbours = shared.select("doc_id", F.explode(F.expr(_NEIGHBOURS)).alias("pair")).select("doc_id", "pair.*")
    links = _elsewhere(neighbours).groupBy("doc_id").agg(F.collect_set("entry").alias("links"))
    return shared.join(links, "doc_id", "left").select("doc_id", F.col("found.entry").alias("shared"), "links")


def places(texts: DataFrame) -> DataFrame:
    """Each ``row_key`` with its ``place``: small numbers in the order of ``doc_id``, however large those are."""
    ids = texts.select("doc_id", "row_key").distinct().sort("doc_id", "row_key")
    ids = saved(ids.select("row_key", F.monotonically_increasing_id().alias("at")))
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    most = ids.agg(F.max(row)).first()[0] or 0
    return ids.select("row_key", (part * (most + 1) + row).alias("place"))


def _numbers(column: pa.Array) -> list[np.ndarray | None]:
    return [None if x is None else np.array(x, np.int64) for x in column.to_pylist()]


def _numbered(row: np.ndarray, rows: int) -> np.ndarray:
    return np.arange(len(row)) - np.searchsorted(row, np.arange(rows))[row]


def _cut(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Sentences(part.column("text"))
                row, start, end = found.passages(_numbers(part.column("shared")), _numbers(part.column("links")), least)
                ids = part.column("place").to_numpy()[row] * NUMBERS + _numbered(row, part.num_rows)
                texts = [found.raw[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return cut


def _remove(least: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Sentences(part.column("text"))
                row, start, end = found.passages(_numbers(part.column("shared")), _numbers(part.column("links")), least)
                first = np.searchsorted(row, np.arange(part.num_rows))
                change = np.zeros(len(found.raw) + 1, np.int32)
                removed = np.zeros(part.num_rows, np.int64)
                for r, numbers in enumerate(_numbers(part.column("repeated"))):
                    if numbers is not None:
                        removed[r] = len(numbers)
                        np.add.at(change, start[first[r] + numbers], 1)
                        np.add.at(change, end[first[r] + numbers], -1)
                keep = np.cumsum(change[:-1]) == 0
                left = np.r_[0, np.cumsum(keep)][found.offsets]
                texts = pa.LargeStringArray.from_buffers(
                    part.num_rows, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(found.raw[keep].tobytes())
                )
                passages = np.bincount(row, minlength=part.num_rows)
                columns = [part.column("doc_id"), pa.array(passages), pa.array(removed), texts.cast(pa.string()), part.column("row_key")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_passages", "n_removed", "text", "row_key"])

    return remove


def remove_repeated_passages(documents: DataFrame, least: int = MIN_WORDS, settings: JoinSettings = PASSAGES) -> DataFrame:
    """``doc_id``, ``n_passages``, ``n_removed`` and the ``text`` that is left of each document.

    Rows that share a ``doc_id`` are documents of their own; ``row_key`` tells them apart, the hash of both columns.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    known = texts.filter("doc_id IS NOT NULL")
    order = places(known)
    shared = shared_sentences(known.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    marked = stored(texts.join(saved(order.join(shared, "row_key", "left")), "row_key", "left"), "passages")
    similar = ngram_components(marked.filter("doc_id IS NOT NULL"), settings, _cut(least))
    own, first = F.shiftright("doc_id", 20), F.shiftright("component_id", 20)
    repeated = (
        similar.filter(first < own)
        .select(own.alias("place"), (F.col("doc_id") - own * NUMBERS).alias("number"))
        .groupBy("place")
        .agg(F.collect_set("number").alias("repeated"))
        .join(order, "place")
        .select("row_key", "repeated")
    )
    return marked.join(saved(repeated), "row_key", "left").mapInArrow(
        _remove(least), "doc_id long, n_passages long, n_removed long, text string, row_key long"
    )
