"""Mix overlapping sources to target weights with a min-cost flow.

The same text often lies in several sources. Documents are grouped by membership pattern: the set of
sources that hold their text. Words flow from patterns to source quotas. The first use of a text is
free and each further use costs more, so quotas draw on fresh texts before they repeat others. The
graph has one node for each pattern and source, never one for each document. Each quota then becomes
whole documents in a seeded order, the last of which is cut to fit.

Odd rows: a null or empty text has no words and is never taken; a null source is a source of its own,
sorted last; repeated rows are separate documents with one text; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.store import saved
from payrisk.llm.text import WORD_PATTERN

#: Groups of documents are cut in this many seeded bins, so only one bin has to be sorted.
BINS = 4096


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share all words by weight; what exceeds ``most`` times a source's size is shared again."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(size)), np.ones(len(size), bool)
    while open_.any():
        target[open_] = (size.sum() - target[~open_].sum()) * weight[open_] / weight[open_].sum()
        over = open_ & (target > most * size)
        if not over.any():
            break
        target[over] = most * size[over]
        open_ &= ~over
    return target.tolist()


def _push(supply: np.ndarray, flow: np.ndarray, room: np.ndarray, quota: np.ndarray) -> None:
    """Augment until no pattern with supply reaches an open quota, moving earlier flow where that helps."""
    for p in np.flatnonzero(supply > 0.5):
        while supply[p] > 0.5:
            came: dict[int, tuple[int, int]] = {int(s): (int(p), -1) for s in np.flatnonzero(room[p] - flow[p] > 0.5)}
            queue = list(came)
            end = next((s for s in queue if quota[s] > 0.5), None)
            for s in queue:
                if end is not None:
                    break
                for q in np.flatnonzero(flow[:, s] > 0.5):
                    for t in np.flatnonzero(room[q] - flow[q] > 0.5):
                        if int(t) not in came:
                            came[int(t)] = (int(q), s)
                            queue.append(int(t))
                            if end is None and quota[t] > 0.5:
                                end = int(t)
            if end is None:
                break
            path, s = [], end
            while s >= 0:
                path.append((*came[s], s))
                s = came[s][1]
            amount = min(
                supply[p], quota[end], *(room[q, t] - flow[q, t] for q, _, t in path), *(flow[q, s] for q, s, _ in path if s >= 0)
            )
            for q, before, t in path:
                flow[q, t] += amount
                if before >= 0:
                    flow[q, before] -= amount
            supply[p] -= amount
            quota[end] -= amount


def route_words(fresh: np.ndarray, room: np.ndarray, quota: np.ndarray) -> np.ndarray:
    """Words that each pattern (row) gives to each source (column) at the least cost of repetition.

    ``fresh``: words of a pattern's distinct texts; ``room``: most words an edge may carry. Costs lie on
    the patterns alone and rise, so filling the cheapest level first is optimal. Level k doubles what a
    pattern has given so far.
    """
    flow, quota, offered = np.zeros(room.shape), np.array(quota, float), np.zeros(len(fresh))
    while (offered < room.sum(axis=1)).any() and (quota > 0.5).any():
        level = np.where(offered == 0, np.maximum(fresh, 1.0), offered)
        offered += level
        _push(np.minimum(offered, room.sum(axis=1)) - flow.sum(axis=1), flow, room, quota)
    return flow


def _with_patterns(rows: DataFrame) -> DataFrame:
    """Add the sources that share a row's text, and how many rows do."""
    shared = (
        rows.filter("size > 0")
        .groupBy("_text")
        .agg(F.count(F.lit(1)).alias("_copies"), F.sort_array(F.collect_set("_source")).alias("_pattern"))
        .filter("_copies > 1")
    )
    return rows.join(shared, "_text", "left").select(
        "doc_id",
        "size",
        "_source",
        F.coalesce("_pattern", F.array("_source")).alias("_pattern"),
        (F.col("size") / F.coalesce("_copies", F.lit(1))).alias("_fresh"),
        F.pmod(F.xxhash64("doc_id", "_seed"), F.lit(1 << 40)).alias("_draw"),
    )


def _take(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Words taken from each row so that each group meets its quota to the word."""
    group = ["_pattern", "_source"]
    rows = rows.withColumn("_bin", F.col("_draw") % BINS).join(F.broadcast(quotas), group)
    bins = rows.groupBy(*group, "_bin", "_part").agg(F.sum("size").alias("_words"))
    running = F.sum("_words").over(Window.partitionBy(*group).orderBy("_bin")) - F.col("_words")
    cuts = (
        bins.withColumn("_before", running)
        .filter(F.col("_before") <= F.col("_part"))
        .groupBy(*group)
        .agg(F.max(F.struct("_bin", "_before")).alias("_cut"))
    )
    rows = rows.join(cuts, group)
    last = rows.filter(F.col("_bin") == F.col("_cut._bin"))
    order = Window.partitionBy(*group).orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_part") - F.col("_cut._before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = last.withColumn("_more", F.greatest(F.lit(0), F.least("size", left)))
    others = rows.filter(F.col("_bin") != F.col("_cut._bin")).withColumn(
        "_more", F.when(F.col("_bin") < F.col("_cut._bin"), F.col("size")).otherwise(0)
    )
    return last.unionByName(others).withColumn("taken", (F.col("size") * F.col("_times") + F.col("_more")).cast("long"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """Words to take from each document (columns ``doc_id``, ``text`` and ``source`` are read).

    Sources, in code point order with null last, get the weights in turn. ``taken`` may exceed ``size``
    up to ``most`` times: the document is then repeated.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    rows = saved(documents.select("doc_id", "source", size.alias("size"), F.xxhash64(text).alias("_text")))
    found = sorted(rows.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    schema = "_name string, _source int, source_size long, target double"
    sources = spark.createDataFrame([(r[0], i, r[1], targets[i]) for i, r in enumerate(found)], schema)
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))).withColumn("_seed", F.lit(seed))
    rows = saved(_with_patterns(rows).withColumn("_pattern", F.col("_pattern").cast("string")))
    edges = rows.groupBy("_pattern", "_source").agg(F.sum("size"), F.sum("_fresh")).collect()
    patterns = {p: i for i, p in enumerate(sorted({e[0] for e in edges}))}
    room, fresh = np.zeros((len(patterns), len(found))), np.zeros(len(patterns))
    for pattern, source, words, distinct in edges:
        room[patterns[pattern], source] = most * words
        fresh[patterns[pattern]] += distinct
    flow = route_words(fresh, room, np.array(targets))
    quotas = []
    for pattern, source, words, _ in edges:
        given = min(round(flow[patterns[pattern], source]), int(most * words))
        quotas.append((pattern, source, given // words if words else 0, given % words if words else 0))
    quotas = spark.createDataFrame(quotas, "_pattern string, _source int, _times long, _part long")
    return _take(rows, quotas).join(F.broadcast(sources), "_source").select("doc_id", "size", "source_size", "target", "taken")
