"""Score texts with a class-based bigram model.

Every word that is learnt has a class. The most frequent words get theirs by exchange clustering: each word
moves to the class that makes the class bigrams most likely, until none moves or the rounds end. Each other
word then takes the class that gains most from the classes around it. A word's probability is that of its
class after the previous word's class, times its share of the class, both smoothed by one.

Counts of frequent words are summed in a matrix of fixed size. All other words are dealt out by their
hash, so each task counts and classifies its own part of the vocabulary, and their classes return to the texts.

Odd rows: a null or empty text is one end token; repeated rows are learnt from and scored each; a row
without ``doc_id`` is learnt from; a very long text is handled alone; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.matrix_sums import STRIPES, sum_over_texts
from payrisk.llm.store import stored
from payrisk.llm.text import SLICE_BYTES, find_words, hash_spans, lower_ascii, slices, text_bytes

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0)
#: Added to a class where a word is counted as one of its distinct words.
NEW = 64
#: Other words that one task counts.
BUCKET_TOKENS = 1 << 21
OWN_COLUMNS = (("doc_id", pa.int64()), ("held_out", pa.bool_()))


@dataclass(frozen=True)
class ClassSettings:
    """Words that are clustered by exchange, number of classes (at most 62), most rounds of exchange."""

    words: int = STRIPES * 14 - 2
    classes: int = 48
    rounds: int = 12


def read_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each lower-cased word, and an end after the words of each text."""
    raw, offsets = text_bytes(column)
    raw = lower_ascii(raw)
    words = find_words(raw, offsets)
    at = words.first[1:]
    return np.insert(hash_spans(raw, words.start, words.end), at, END), np.insert(words.row, at, np.arange(len(column)))


def frequent_words(texts: DataFrame, words: int) -> np.ndarray:
    """The words that are most frequent in the sum of all tasks' most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                word, n = np.unique(read_tokens(part.column("text"))[0], return_counts=True)
                top = np.argsort(-n, kind="stable")[: 4 * words]
                yield pa.RecordBatch.from_arrays([pa.array(word[top].view(np.int64)), pa.array(n[top])], ["word", "n"])

    sums = texts.select("text").mapInArrow(count, "word long, n long").filter("word <> 0").groupBy("word").agg(F.sum("n").alias("n"))
    top = sums.orderBy(F.desc("n"), "word").limit(words).collect()
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def look_up(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token: 0 for an end, 1 for other words, 2 and up for frequent words."""
    if not len(words):
        return np.where(tokens == END, 0, 1)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(tokens == END, 0, np.where(words[at] == tokens, at + 2, 1))


def _gain(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, counts * np.log(np.maximum(counts, 1)), 0.0)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """Class of each word from bigram counts. The end and the other words keep classes 0 and 1.

    A word takes the class with the greatest sum of n log n over class bigrams less that over classes.
    """
    size, total = len(pairs), classes + 2
    order = np.argsort(-pairs.sum(axis=1)[2:], kind="stable") + 2
    label = np.r_[0, 1, np.zeros(size - 2, np.int64)]
    label[order] = 2 + np.arange(size - 2) % classes
    member = np.eye(total)[label]
    after, before = pairs @ member, pairs.T @ member
    grid, mass = member.T @ after, pairs.sum(axis=1)
    left, right = grid.sum(axis=1), grid.sum(axis=0)
    choices = np.arange(2, total)
    for _ in range(rounds):
        moved = 0
        for w in order:
            old, own = label[w], pairs[w, w]
            out, into, arrive = after[w].copy(), before[w].copy(), pairs[:, w].sum()
            out[old] -= own
            into[old] -= own
            grid[old] -= out
            grid[:, old] -= into
            grid[old, old] -= own
            left[old] -= mass[w]
            right[old] -= arrive
            rows = _gain(grid[2:] + out) - _gain(grid[2:])
            columns = _gain(grid[:, 2:] + into[:, None]) - _gain(grid[:, 2:])
            corner = grid[choices, choices]
            exact = _gain(corner + out[choices] + into[choices] + own) - _gain(corner)
            score = rows.sum(axis=1) + columns.sum(axis=0) + exact - rows[choices - 2, choices] - columns[choices, choices - 2]
            score -= _gain(left[2:] + mass[w]) - _gain(left[2:]) + _gain(right[2:] + arrive) - _gain(right[2:])
            new = int(choices[np.argmax(score)]) if mass[w] else old
            grid[new] += out
            grid[:, new] += into
            grid[new, new] += own
            left[new] += mass[w]
            right[new] += arrive
            if new != old:
                moved += 1
                label[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return label


def _deal_out(words: np.ndarray, label: np.ndarray, buckets: int):
    """Cut texts into slices, and deal their other words out by hash bucket.

    A slice itself is one row: its ``places``, where other words have their bucket's number after all places. Such
    words travel in the order of the slice, with the classes before and after them and whether to learn.
    """
    size = len(label)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                tokens, row = read_tokens(part.column("text"))
                place = look_up(words, tokens)
                kind, rest = label[place], np.flatnonzero(place == 1)
                bucket = (tokens[rest] % np.uint64(buckets)).astype(np.int64)
                place[rest] = size + bucket
                order = np.argsort(bucket, kind="stable")
                rest, bucket = rest[order], bucket[order]
                learn = part.column("learn").to_numpy(zero_copy_only=False)[row[rest]]
                around = (learn * 4096 + np.r_[0, kind][rest] * 64 + kind[rest + 1]).astype(np.int16)
                at = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
                none, cuts = len(at), pa.array(np.r_[at, len(bucket)], pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (tokens[rest].view(np.int64), around)]
                packed = place.astype(np.min_scalar_type(size + buckets)).tobytes()
                rows = [
                    pa.array(np.r_[bucket[at], number % buckets]),
                    pa.array(np.full(none + 1, number)),
                    *(pa.concat_arrays([x, pa.nulls(1, x.type)]) for x in lists),
                    pa.array([None] * none + [packed], pa.binary()),
                    *(pa.array([None] * none + [part.column(c).to_pylist()], pa.list_(t)) for c, t in OWN_COLUMNS),
                ]
                yield pa.RecordBatch.from_arrays(rows, ["bucket", "slice", "words", "around", "places", "doc_id", "held_out"])
                number += 1

    return deal


def _choose_classes(grid: np.ndarray):
    """Give each word of a bucket the class that gains most likelihood from the classes around the word.

    Words that were never learnt keep class 1. One learnt occurrence of each word is marked by ``NEW``.
    """
    into, out = np.log(grid + 1), np.log(grid.sum(axis=0) + 1) + np.log(grid.sum(axis=1) + 1)
    fit = np.zeros((len(grid), 64, 64))
    fit[:, : len(grid), : len(grid)] = into.T[:, :, None] + into[:, None, :] - out[:, None, None]
    fit = fit.reshape(len(grid), -1)

    def choose(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_valid(table.column("places"))).select(["slice", "bucket", "places", "doc_id", "held_out"])
        dealt = table.filter(pc.is_valid(table.column("words"))).combine_chunks()
        if not dealt.num_rows:
            return _in_columns(whole)
        words, around = (np.concatenate([c.flatten().to_numpy() for c in dealt.column(n).chunks]) for n in ("words", "around"))
        distinct, place = np.unique(words, return_inverse=True)
        learnt = np.flatnonzero(around >> 12)
        count = np.bincount(place[learnt], minlength=len(distinct))
        best, most = np.ones(len(distinct), np.uint8), np.full(len(distinct), -np.inf)
        for kind in range(2, len(grid)):
            gain = np.bincount(place[learnt], weights=fit[kind][around[learnt] & 4095], minlength=len(distinct))
            better = (gain > most) & (count > 0)
            best[better], most[better] = kind, gain[better]
        kinds = best[place]
        kinds[learnt[np.unique(place[learnt], return_index=True)[1]]] |= NEW
        sizes = pc.list_value_length(dealt.column("words").combine_chunks()).to_numpy()
        cuts = np.r_[0, np.cumsum(sizes)]
        found = pa.table(
            {
                "slice": dealt.column("slice"),
                "bucket": dealt.column("bucket"),
                "kinds": pa.array([kinds[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                "counts": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(count[place])),
            }
        )
        return _in_columns(pa.concat_tables([whole, found], promote_options="default"))

    return choose


def _in_columns(table: pa.Table) -> pa.Table:
    for name, kind in (("kinds", pa.binary()), ("counts", pa.list_(pa.int64())), ("places", pa.binary()), *((c, pa.list_(t)) for c, t in OWN_COLUMNS)):
        if name not in table.column_names:
            table = table.append_column(name, pa.nulls(table.num_rows, kind))
    return table.select(["slice", "bucket", "kinds", "counts", "places", "doc_id", "held_out"])


def _put_together(label: np.ndarray, count: np.ndarray, buckets: int):
    """Classes of all tokens of a slice, one text after another."""
    size = len(label)

    def put(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_valid(table.column("places")))
        parts = table.filter(pc.is_valid(table.column("kinds"))).sort_by("bucket")
        place = np.frombuffer(whole.column("places")[0].as_py(), np.min_scalar_type(size + buckets)).astype(np.int64)
        rest = np.flatnonzero(place >= size)
        rest = rest[np.argsort(place[rest], kind="stable")]
        place[rest] = 1
        kinds, times = label[place].astype(np.uint8), count[place]
        if len(rest):
            kinds[rest] = np.frombuffer(b"".join(parts.column("kinds").to_pylist()), np.uint8)
            times[rest] = np.concatenate([c.flatten().to_numpy() for c in parts.column("counts").chunks])
        stop = np.flatnonzero(place == 0) + 1
        start = np.r_[0, stop[:-1]]
        return pa.table(
            {
                "doc_id": whole.column("doc_id").combine_chunks().flatten(),
                "held_out": whole.column("held_out").combine_chunks().flatten(),
                "text": pa.array([kinds[a:b].tobytes() for a, b in zip(start, stop, strict=True)], pa.binary()),
                "logs": np.add.reduceat(np.log10(times + 1), start),
                "known": np.add.reduceat((times > 0).astype(np.int64), start),
            }
        )

    return put


def _read_classes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each token, the class before it, and its row; marks stay on the first."""
    raw, offsets = text_bytes(column)
    kinds = (raw & (NEW - 1)).astype(np.int64)
    return raw, np.r_[0, kinds[:-1]] * 64 + kinds, np.repeat(np.arange(len(column)), np.diff(offsets))


def _add_classes(total: np.ndarray, column: pa.Array) -> None:
    """Add up bigrams of classes, and below them the distinct words of each class."""
    raw, pair, _ = _read_classes(column)
    total[:64] += np.bincount(pair, minlength=4096).reshape(64, 64)
    total[64] += np.bincount(raw[raw >= NEW] - NEW, minlength=64)


def score_texts(documents: DataFrame, held_out: Column, settings: ClassSettings = ClassSettings()) -> DataFrame:
    """Log10 probability of each text, learnt from the rows that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single
    words, smoothed by one) and ``score`` (the class model). ``documents`` must come from a stored table, whose
    rows keep their order when a lost task runs again.
    """
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).withColumn("learn", ~F.col("held_out"))
    learnt = texts.filter("learn")
    words = frequent_words(learnt, settings.words)
    size = settings.words + 2

    def add_pairs(total: np.ndarray, column: pa.Array) -> None:
        place = look_up(words, read_tokens(column)[0])
        total += np.bincount(np.r_[0, place[:-1]] * size + place, minlength=size * size).reshape(size, size)

    pairs = np.rint(sum_over_texts(learnt, (size, size), add_pairs, SLICE_BYTES))
    count = pairs.sum(axis=0).astype(np.int64)
    label = exchange_classes(pairs, settings.classes, settings.rounds)
    member = np.eye(settings.classes + 2)[label]
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(count[1]) // BUCKET_TOKENS)

    dealt = texts.mapInArrow(
        _deal_out(words, label, buckets),
        "bucket long, slice long, words array<long>, around array<short>, places binary, doc_id array<long>, held_out array<boolean>",
    )
    chosen = dealt.groupBy("bucket").applyInArrow(
        _choose_classes(member.T @ pairs @ member),
        "slice long, bucket long, kinds binary, counts array<long>, places binary, doc_id array<long>, held_out array<boolean>",
    )
    schema = "doc_id long, held_out boolean, text binary, logs double, known long"
    read = stored(chosen.groupBy("slice").applyInArrow(_put_together(label, count, buckets), schema), "word-classes")

    sums = np.rint(sum_over_texts(read.filter("NOT held_out"), (128, 64), _add_classes, SLICE_BYTES))
    grid, types = sums[:64], sums[64]
    own = (count > 0) & (np.arange(size) != 1)
    types[: settings.classes + 2] += member.T @ own
    distinct, tokens = int(types.sum()), int(count.sum())
    step = np.log10((grid + 1) / (grid.sum(axis=1, keepdims=True) + settings.classes + 2))
    step = (step - np.log10(grid.sum(axis=0) + types + 1)).ravel()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, pair, row = _read_classes(part.column("text"))
                gone = pa.array(np.bincount(row, weights=step[pair], minlength=part.num_rows))
                n_tokens = pa.array(np.bincount(row, minlength=part.num_rows))
                columns = [*(part.column(c) for c in ("doc_id", "held_out", "logs", "known")), n_tokens, gone]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "logs", "n_known", "n_tokens", "gone"])

    walked = read.mapInArrow(walk, "doc_id long, held_out boolean, logs double, n_known long, n_tokens long, gone double")
    return walked.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("logs") + F.col("gone")).alias("score"),
    )
