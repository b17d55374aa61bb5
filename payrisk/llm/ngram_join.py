"""Near-duplicate documents: an exact Jaccard join on word shingles with signature trees.

Documents with the same set of shingles are one set. MinHash bands bring together sets that may be
similar; a pair at the threshold is missed with a probability under 1e-9. Sets connected by shared bands
form a family. Each family is joined exactly in a signature tree, and a family too large for one task is
cut into blocks of which every two meet. Families grow with the corpus, as loosely related texts chain up. In a
very large one only sets that share a band meet, so that no set is sent out more often than it has bands.
The links give components.

Odd rows: a null or empty text, or one without words, has no shingles and is linked with nothing; a text
of fewer words than a shingle is one shingle; rows that share a ``doc_id`` count as one document; a row
without ``doc_id`` gets no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.signature_tree import join_group
from payrisk.llm.store import saved
from payrisk.llm.text import mix, shingle_sets, slices
from payrisk.operators.graph import connected_components

#: Makes texts with ids from the rows of a task.
Cut = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class JoinSettings:
    """Words of a shingle, least similarity, MinHash bands of so many rows, most sets of a block."""

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 3
    block: int = 10_000


def band_keys(tokens: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys of each non-empty set: equal keys mean equal minima in a band."""
    draw = np.random.default_rng(5)
    keys = np.empty((len(offsets) - 1, bands), np.uint64)
    at, spread = offsets[:-1], mix(tokens)
    for band in range(bands):
        key = np.full(len(at), band, np.uint64)
        for factor in draw.integers(0, 2**63, rows, dtype=np.uint64):
            key = mix(key ^ np.minimum.reduceat(spread * (factor * np.uint64(2) + np.uint64(1)), at))
        keys[:, band] = key
    return keys.view(np.int64)


def _sign(settings: JoinSettings):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tokens, offsets = shingle_sets(part.column("text"), settings.words)
                size = np.diff(offsets)
                some = np.flatnonzero(size)
                keys: list = [None] * len(size)
                one, two = np.zeros((2, len(size)), np.uint64)
                if len(some):
                    at = offsets[:-1][some]
                    found = band_keys(tokens, np.r_[at, offsets[-1]], settings.bands, settings.rows)
                    for row, own in zip(some, found, strict=True):
                        keys[row] = own
                    one[some] = np.add.reduceat(mix(tokens), at)
                    two[some] = np.add.reduceat(mix(~tokens), at)
                columns = [part.column("doc_id"), size, one.view(np.int64), two.view(np.int64), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_shingles", "one", "two", "keys"])

    return sign


def _link_groups(settings: JoinSettings):
    """Join each run of rows with one group number; a run may reach over several batches."""

    def linked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids, parts, base = table.column("doc_id").to_numpy(), [], 0
        sizes = []
        for batch in table.to_batches():
            for part in slices(batch):
                tokens, offsets = shingle_sets(part.column("text"), settings.words)
                parts.append(tokens)
                sizes.append(np.diff(offsets))
        offsets = np.r_[0, np.cumsum(np.concatenate(sizes))]
        root = join_group(np.concatenate(parts), offsets, settings.percent)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], ["src", "dst"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if held and stop > start and held[-1].column("group")[0].as_py() != group[start]:
                    yield linked(held)
                    held = []
                held.append(batch.slice(start, stop - start))
        if held:
            yield linked(held)

    return link


def _split_families(families: DataFrame, bands: DataFrame, most: int) -> DataFrame:
    """Put the sets that share a band in place of each family of over ``most`` sets; a set may then be in several."""
    large = saved(families.groupBy("family").count().filter(F.col("count") > most).select("family"))
    if large.isEmpty():
        return families
    members = families.join(large, "family", "left_semi").select("doc_id")
    shared = bands.join(members, F.col("first") == F.col("doc_id")).select("doc_id", F.col("key").alias("family"))
    return saved(families.join(large, "family", "left_anti").select("doc_id", "family").unionByName(shared))


def _groups(families: DataFrame, block: int) -> DataFrame:
    """Number the groups to join: a family, or every two blocks of a large one."""
    count = F.count(F.lit(1))
    sizes = families.groupBy("family").agg(F.ceil(count / block).cast("int").alias("blocks"), count.alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))
    )
    pairs = families.join(sizes, "family").select("doc_id", "family", F.explode(others).alias("pair"))
    return pairs.select("doc_id", F.xxhash64("family", "pair.i", "pair.j").alias("group"))


def ngram_components(documents: DataFrame, settings: JoinSettings = JoinSettings(), cut: Cut | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links) of each row.

    Columns ``doc_id`` and ``text`` are read. If ``cut`` is given, it makes them from the rows. It is called in the
    same Python worker that signs the texts, as a second worker for each task would take as much memory again.
    """
    schema = "doc_id long, n_shingles long, one long, two long, keys array<long>"
    sign = _sign(settings)
    if cut:
        texts = documents.mapInArrow(cut, "doc_id long, text string")
        signed = saved(documents.mapInArrow(lambda batches: sign(cut(batches)), schema))
    else:
        texts = documents.select("doc_id", "text")
        signed = saved(texts.mapInArrow(sign, schema))
    sets = (
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("one", "two")
        .agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    )
    bands = sets.select("first", F.explode("keys").alias("key"))
    hubs = bands.groupBy("key").agg(F.min("first").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = bands.join(hubs, "key").filter("first <> hub").select(F.col("first").alias("src"), F.col("hub").alias("dst"))
    near = saved(near.distinct())
    nodes = near.select(F.explode(F.array("src", "dst")).alias("node"))
    families = connected_components(near, nodes, checkpoint_input=False).select(
        F.col("node").alias("doc_id"), F.col("component_id").alias("family")
    )
    # Up to this size, a family has no more blocks than a set has bands.
    families = _split_families(saved(families), bands, settings.block * settings.bands)
    groups = _groups(families, settings.block)
    members = texts.join(groups, "doc_id").repartition("group").sortWithinPartitions("group", "doc_id")
    links = saved(members.mapInArrow(_link_groups(settings), "src long, dst long").filter("src <> dst"))
    linked = connected_components(links, links.select(F.explode(F.array("src", "dst")).alias("node")), checkpoint_input=False)
    firsts = sets.select("one", "two", "first").join(linked, F.col("first") == F.col("node"), "left")
    labels = firsts.select("one", "two", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(labels, ["one", "two"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
