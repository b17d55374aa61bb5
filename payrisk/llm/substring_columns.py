"""Remove every byte string of a given length that an earlier document has, found column by column.

Any two equal strings of 50 bytes hold the same anchor: the 24-byte piece with the least hash, leftmost
if it repeats. Texts are cut into segments of neighbouring strings with one anchor. Segments whose anchor
occurs in one text only can't repeat and are left out. The others are dealt out by anchor and lined up at
it, so equal strings begin in the same column.

Their Burrows-Wheeler order is then built for all segments at once, from the last column to the first:
each round puts one symbol in front of each segment, which changes their order and the lengths of their
common prefixes. Neighbours with a common prefix of 50 bytes hold the same string there.

Exact copies of a text are settled before; equal segments are merged before they are dealt out.

Odd rows: a null or empty text has no bytes; a text shorter than the length keeps all of them; rows that
share a ``doc_id`` count as one document; a row without ``doc_id`` keeps its text and removes nothing
elsewhere; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.store import saved
from payrisk.llm.text import SLICE_ROWS, hash_windows, slices, text_bytes

LENGTH, ANCHOR = 50, 24
STARTS = LENGTH - ANCHOR + 1
COLUMNS = STARTS - 1 + LENGTH
SLICE = 1 << 20
#: Never occurs in UTF-8.
ABSENT = 0xFF
#: Segments ordered together; those of one anchor are never parted.
ORDERED = 50_000


class Segments:
    """Runs of neighbouring strings with one anchor: row, anchor, and positions of strings and anchor."""

    def __init__(self, column: pa.Array) -> None:
        self.raw, self.offsets = text_bytes(column)
        size = len(self.raw) - LENGTH + 1
        self.row = self.start = self.stop = np.empty(0, np.int64)
        self.anchor = np.empty(0, np.uint64)
        if size < 1:
            return
        piece = hash_windows(self.raw, ANCHOR) >> np.uint64(12)
        least, width = piece, 1
        while 2 * width <= STARTS:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = STARTS - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        row = np.repeat(np.arange(len(column)), np.diff(self.offsets))[:size]
        whole = np.arange(size) + LENGTH <= self.offsets[row + 1]
        at_start = piece[:size] == least
        new = np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | at_start[:-1] | ~whole[:-1]] & whole
        start = np.flatnonzero(new)
        ends = np.flatnonzero(np.r_[new[1:] | ~whole[1:], True] & whole)
        self.row, self.anchor, self.start, self.stop = row[start], least[start], start, ends + 1
        self.piece = piece

    def places(self, some: np.ndarray) -> np.ndarray:
        """Position of the anchor in the text of some segments."""
        last = self.stop[some] - 1
        near = last[:, None] + np.arange(STARTS)
        same = self.piece[np.minimum(near, len(self.piece) - 1)] == self.anchor[some][:, None]
        return last + same.argmax(axis=1)


def _lists(values: tuple[np.ndarray, ...], by: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Distinct values of ``by``, which is in order, and the other arrays as a list for each."""
    at = np.flatnonzero(np.r_[True, by[1:] != by[:-1]][: len(by)])
    cuts = pa.array(np.r_[at, len(by)], pa.int32())
    return by[at], [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in values]


def _deal_anchors(buckets: int):
    """Anchors of each text by bucket.

    An anchor that two texts of a slice have is shared for sure. Only the texts with the least and greatest
    key go to the anchor's bucket, to tell other slices, so a very common anchor doesn't fill it.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                found = Segments(part.column("text"))
                keys = part.column("key").to_numpy()
                pair = np.unique((found.anchor << np.uint64(12)) | found.row.astype(np.uint64))
                anchor = (pair >> np.uint64(12)).astype(np.int64)
                key = keys[(pair & np.uint64(SLICE_ROWS - 1)).astype(np.int64)]
                order = np.lexsort((key, anchor))
                anchor, key = anchor[order], key[order]
                at = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)])
                last = np.r_[at[1:], len(anchor)][: len(at)] - 1
                sure = np.repeat(key[at] != key[last], last - at + 1).astype(np.int64)
                bucket = key % buckets
                bucket[at], bucket[last] = anchor[at] % buckets, anchor[last] % buckets
                order = np.argsort(bucket, kind="stable")
                bucket, lists = _lists((anchor[order], key[order], sure[order]), bucket[order])
                yield pa.RecordBatch.from_arrays([pa.array(bucket), *lists], ["bucket", "anchors", "keys", "sure"])

    return deal


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Each text and anchor of a bucket where another text has the anchor too.

    The anchors of one text lie in many buckets, more of them the larger the corpus is, so there is one row for each
    anchor rather than one for each text and bucket.
    """
    columns = (table.column(n).chunks for n in ("anchors", "keys", "sure"))
    anchor, key, sure = (np.concatenate([c.flatten().to_numpy() for c in chunks]) for chunks in columns)
    order = np.lexsort((key, anchor))
    anchor, key, sure = anchor[order], key[order], sure[order].astype(bool)
    new = np.r_[True, anchor[1:] != anchor[:-1]][: len(anchor)]
    at = np.flatnonzero(new)
    if len(at):
        sure |= (np.minimum.reduceat(key, at) != np.maximum.reduceat(key, at))[np.cumsum(new) - 1]
    anchor, key = anchor[sure], key[sure]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1])][: len(key)]  # equal texts have one key
    return pa.table({"key": key[new], "anchor": anchor[new]})


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with a shared anchor: document, place in its text, bytes before the anchor, and all bytes."""
    for batch in batches:
        for part in slices(batch, limit=SLICE):
            found = Segments(part.column("text"))
            shared = part.column("anchors")
            owner = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            wanted = (shared.flatten().to_numpy().astype(np.uint64) << np.uint64(12)) | owner.astype(np.uint64)
            some = np.flatnonzero(np.isin((found.anchor << np.uint64(12)) | found.row.astype(np.uint64), wanted))
            if len(some):
                start, row = found.start[some], found.row[some]
                size = found.stop[some] - 1 + LENGTH - start
                ends = np.r_[0, np.cumsum(size)]
                taken = found.raw[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
                data = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)])
                columns = [part.column("doc_id").to_numpy()[row], part.column("key").to_numpy()[row], start - found.offsets[row], found.anchor[some].astype(np.int64), found.places(some) - start]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), data], ["doc_id", "key", "start", "anchor", "lead", "bytes"])


def common_strings(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column where strings begin, the segments in order and the length of their common prefixes.

    ``symbols`` has a row for each segment. Rounds go from the last column to the first.
    """
    order = np.arange(len(symbols))
    common = np.zeros(len(symbols) + 1, np.uint8)
    for column in range(symbols.shape[1] - 1, -1, -1):
        symbol = symbols[order, column]
        new = np.argsort(symbol, kind="stable")
        follows = np.r_[False, symbol[new[1:]] == symbol[new[:-1]]]
        after = np.flatnonzero(follows)
        between = np.stack([new[after - 1] + 1, new[after] + 1], axis=1).ravel()
        least = np.minimum.reduceat(common, between)[::2] if len(after) else common[:0]
        common = np.zeros(len(symbols) + 1, np.uint8)
        common[after] = np.minimum(least, LENGTH - 1) + 1
        order = order[new]
        if column < STARTS:
            yield column, order, common[:-1]


def _first_owners(table: pa.Table) -> pa.Table:
    """For each segment of a bucket, runs of strings and the smallest document that has them, if not its own."""
    table = table.sort_by("anchor").combine_chunks()
    anchor, first, last, lead = (table.column(n).to_numpy() for n in ("anchor", "first", "last", "lead"))
    parts, at = [], 0
    while at < len(anchor):
        stop = int(np.searchsorted(anchor, anchor[min(at + ORDERED, len(anchor)) - 1], "right"))
        data = table.column("bytes").slice(at, stop - at).combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        size, shift = np.diff(ends), STARTS - 1 - lead[at:stop]
        raw = np.frombuffer(data.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        row = np.repeat(np.arange(len(size)), size)
        symbols = np.full((len(size), COLUMNS), ABSENT, np.uint8)
        symbols[row, np.arange(len(raw)) - np.repeat(ends[:-1] - ends[0] - shift, size)] = raw
        owner = np.repeat(last[at:stop, None], STARTS, axis=1)
        for column, order, common in common_strings(symbols):
            group = np.flatnonzero(common < LENGTH)
            least = np.minimum.reduceat(first[at:stop][order], group)
            owner[order, column] = np.repeat(least, np.diff(np.r_[group, len(order)]))
        columns = np.arange(STARTS)
        inside = (columns >= shift[:, None]) & (columns + LENGTH <= (shift + size)[:, None]) & (owner < last[at:stop, None])
        row, column = np.nonzero(inside)
        new = np.r_[True, (row[1:] != row[:-1]) | (column[1:] != column[:-1] + 1) | (owner[inside][1:] != owner[inside][:-1])][: len(row)]
        begin = np.flatnonzero(new)
        end = np.r_[begin[1:], len(row)][: len(begin)] - 1
        parts.append((row[begin] + at, column[begin] - shift[row[begin]], column[end] - shift[row[begin]], owner[inside][begin]))
        at = stop
    row, begin, end, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
    pieces = table.column("piece").to_numpy()[row]
    return pa.table({"anchor": anchor[row], "piece": pieces, "begin": begin, "end": end, "owner": owner})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in slices(batch, limit=SLICE):
            raw, offsets = text_bytes(part.column("text"))
            size, spans, kept = np.diff(offsets), [], []
            for k, (found, copy) in enumerate(zip(part.column("found").to_pylist(), part.column("copy").to_pylist(), strict=True)):
                change = np.zeros(size[k] + 1, np.int64)
                if copy and size[k] >= LENGTH:
                    found = [{"start": 0, "end": int(size[k])}]
                if found:
                    np.add.at(change, [x["start"] for x in found], 1)
                    np.add.at(change, [x["end"] for x in found], -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
                spans.append([{"start": a, "end": b} for a, b in edges])
                kept.append(raw[offsets[k] : offsets[k + 1]][~gone].tobytes())
            columns = [part.column("doc_id"), pa.array(size), pa.array(spans, spans_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` of bytes and the bytes ``kept`` of each text."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))  # rows may share a doc_id
    named = texts.filter("doc_id IS NOT NULL AND octet_length(text) >= 50")
    digests = named.select("doc_id", "key", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = saved(digests.join(firsts, "digest").filter("doc_id > first").select("doc_id", "key").distinct())
    dealt = named.select("key", "text").mapInArrow(
        _deal_anchors(buckets), "bucket long, anchors array<long>, keys array<long>, sure array<long>"
    )
    shared = dealt.groupBy("bucket").applyInArrow(_shared_anchors, "key long, anchor long")
    shared = shared.groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    # Of equal texts only the first has segments. Its id joins the anchors, so that texts are shuffled once.
    shared = saved(shared.join(named.groupBy("key").agg(F.min("doc_id").alias("first")), "key"))
    segments = (
        named.join(shared, "key")
        .filter("doc_id = first")
        .select("doc_id", "key", "text", "anchors")
        .mapInArrow(_cut_segments, "doc_id long, key long, start long, anchor long, lead long, bytes binary")
    )
    distinct = segments.groupBy("anchor", "lead", "bytes").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    owners = saved(
        distinct.withColumn("piece", F.xxhash64("bytes"))
        .groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_first_owners, "anchor long, piece long, begin long, end long, owner long")
    )
    repeats = (
        segments.select("doc_id", "key", "start", "anchor", F.xxhash64("bytes").alias("piece"))
        .join(owners, ["anchor", "piece"])
        .filter("owner < doc_id")
        .select("doc_id", "key", F.struct((F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end") + LENGTH).alias("end")).alias("span"))
    )
    found = saved(repeats.groupBy("doc_id", "key").agg(F.collect_set("span").alias("found")))
    own = ["doc_id", "key"]
    marked = texts.join(found, own, "left").join(copies.withColumn("copy", F.lit(True)), own, "left")
    return marked.mapInArrow(_remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
