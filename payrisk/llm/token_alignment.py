"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes (the text after one space), so their tokens can be matched by byte
offsets. Two tokens whose byte ranges overlap are linked; offsets where both tokenizers end a token cut a
text into groups. A pair of ids counts how many links of the whole corpus hold it.

Texts are tokenized once. Distinct id pairs get positions 0 to n - 1 from a minimal perfect hash, built in
segments by id of the second tokenizer. Tasks add their counts up in dense vectors over these positions,
which Spark sums. A second pass aligns the stored tokens again and looks the counts up; every position
holds its pair, so a pair that was never counted gives 0 rather than another pair's count. Pairs beyond
``PART_PAIRS`` are looked up in further passes, whose results add up.

Odd rows: a text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no tokens:
all numbers are 0 and the groups are empty. Texts of any length are taken whole. Repeated rows count, and are
returned, each for itself. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.key_counts import KeyCounts
from payrisk.llm.perfect_hash import PerfectHash, build_segment
from payrisk.llm.store import saved
from payrisk.llm.text import slices
from payrisk.sources.tables import new_run_dir

#: How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Segments of the perfect hash; each holds the pairs of a few ids of the second tokenizer.
SEGMENTS = 1024
#: Pairs whose counts are sent to the tasks at once, at about 17 bytes each.
PART_PAIRS = 1 << 22
#: Positions that one row of a count vector covers.
STRIPE = 1 << 16
#: Bytes of text, or of stored tokens, handled at once.
TEXT_SLICE, TOKEN_SLICE = 1 << 22, 1 << 20


class TokenizerPair(NamedTuple):
    """Contents of a byte-level BPE file (JSON) and of a BPE model with byte fallback and word-start marks."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> TokenizerPair:
        """Read both files on the driver; tasks get their contents."""
        with open(byte_level_path, "rb") as one, open(pieces_path, "rb") as two:
            return cls(one.read(), two.read())


class _Loaded(NamedTuple):
    encoding: tiktoken.Encoding
    model: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _load(pair: TokenizerPair) -> _Loaded:
    """Both tokenizers with the bytes of each id. Merges of a byte-level vocabulary are in the order of its ids."""
    letters, file = _byte_letters(), json.loads(pair.byte_level)
    special = {token["content"] for token in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): n for token, n in file["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        a_bytes[n] = token
    model = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
    b_bytes = [
        bytes([int(model.id_to_piece(n)[3:5], 16)]) if model.is_byte(n) else model.id_to_piece(n).replace("▁", " ").encode()
        for n in range(model.get_piece_size())
    ]
    return _Loaded(encoding, model, a_bytes, b_bytes)


def _tokenize(pair) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of both tokenizers for each text, as 32-bit or, where they fit, 16-bit numbers."""

    def ids_of(texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        encoding, model, a_bytes, b_bytes = _load(pair.value)
        kind = _id_type(pair.value)
        one, two = [], []
        for text, b in zip(texts, model.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            a = encoding.encode_ordinary(whole) if text else []
            same = text and b"".join(map(a_bytes.__getitem__, a)) == b"".join(map(b_bytes.__getitem__, b)) == whole.encode()
            one.append(np.array(a if same else [], kind).tobytes())
            two.append(np.array(b if same else [], kind).tobytes())
        return one, two

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=TEXT_SLICE):
                one, two = ids_of([text or "" for text in part.column("text").to_pylist()])
                nothing = pa.array(np.zeros(part.num_rows, np.int64))
                columns = [part.column("doc_id"), pa.array(one, pa.binary()), pa.array(two, pa.binary()), nothing, nothing]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b", "n_best", "count_sum"])

    return tokenize


def _id_type(pair: TokenizerPair) -> type:
    loaded = _load(pair)
    return np.uint16 if max(len(loaded.a_bytes), len(loaded.b_bytes)) <= 1 << 16 else np.uint32


class Links(NamedTuple):
    """Linked tokens of a slice of texts in text order.

    ``a`` and ``b`` hold all ids, ``at_a`` and ``at_b`` the two tokens of each link, ``ends`` whether a token of
    the first (1), of the second (2) or of both (3) ends with it; ``rows`` the number of each text's first link.
    """

    a: np.ndarray
    b: np.ndarray
    a_rows: np.ndarray
    b_rows: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def _ids(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of stored tokens, and where each text's begin, with the total at the end."""
    values = column.to_pylist()
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(values), kind).astype(np.int64), np.r_[0, np.cumsum(sizes)]


def link_tokens(batch: pa.RecordBatch, kind: type, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Match the tokens of all texts at once; each text's bytes are the same for both tokenizers."""
    (a, a_rows), (b, b_rows) = _ids(batch.column("a"), kind), _ids(batch.column("b"), kind)
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    mark = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
    mark[a_ends] = 1
    mark[b_ends] |= 2
    at = np.flatnonzero(mark)
    ends = mark[at]
    ended_a, ended_b = ends & 1, ends >> 1
    start = np.r_[0, a_ends][a_rows]
    return Links(
        a, b, a_rows, b_rows,
        np.cumsum(ended_a, dtype=np.int64) - ended_a, np.cumsum(ended_b, dtype=np.int64) - ended_b,
        ends, np.searchsorted(at, start, "right"),
    )


def _reader(pair):
    """Cut batches of stored tokens into slices and link them."""
    loaded, kind = _load(pair.value), _id_type(pair.value)
    sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in (loaded.a_bytes, loaded.b_bytes)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Links, np.ndarray]]:
        for batch in batches:
            for part in slices(batch, "a", TOKEN_SLICE):
                links = link_tokens(part, kind, *sizes)
                yield part, links, links.b[links.at_b] * len(loaded.a_bytes) + links.a[links.at_a]

    return read, len(loaded.a_bytes)


def _count(pair):
    """Links that hold each pair of ids, summed in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, a_ids = _reader(pair)
        held = KeyCounts()

        def rows(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for pairs, counts in found:
                columns = [(pairs // a_ids % SEGMENTS).astype(np.int32), pairs, counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "pair", "n"])

        for _, _, keys in read(batches):
            held.add(keys)
            yield from rows(held.overflow())
        yield from rows(held.rest())

    return count


def _hash_segment(group: pa.Table) -> pa.Table:
    """The perfect hash of one segment's pairs, and the pairs in the order of their positions."""
    pairs = group.column("pair").to_numpy()
    sizes, words = build_segment(pairs)
    placed = np.empty(len(pairs), np.int64)
    placed[PerfectHash([(sizes, words)]).find(pairs, np.zeros(len(pairs), np.int64))] = pairs
    row = {"segment": [group.column("segment")[0].as_py()], "n": [len(pairs)], "sizes": [sizes]}
    return pa.table(row | {"words": [words.tobytes()], "pairs": [placed.tobytes()]}, _HASH_ARROW)


_HASH_SCHEMA = "segment int, n long, sizes array<long>, words binary, pairs binary"
_HASH_ARROW = pa.schema(
    {"segment": pa.int32(), "n": pa.int64(), "sizes": pa.list_(pa.int64()), "words": pa.binary(), "pairs": pa.binary()}
)


class PairIndex(NamedTuple):
    """Counts of a part of all pairs: the pair at each position verifies a hit.

    ``segments`` gives the number of a segment within the part, or -1.
    """

    positions: PerfectHash
    segments: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def find(self, pairs: np.ndarray, a_ids: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of those pairs that the part holds, and their positions."""
        segment = self.segments[pairs // a_ids % SEGMENTS]
        here = np.flatnonzero(segment >= 0)
        at = self.positions.find(pairs[here], segment[here])
        known = (at >= 0) & (self.pairs[at] == pairs[here])
        return here[known], at[known]


def _add_counts(index, a_ids: int):
    """A task's counts as a dense vector over the positions, cut into rows of ``STRIPE`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.value.pairs))
        for batch in batches:
            rows, at = index.value.find(batch.column("pair").to_numpy(), a_ids)
            np.add.at(total, at, batch.column("n").to_numpy()[rows])
        for number, start in enumerate(range(0, len(total), STRIPE)):
            if (part := total[start : start + STRIPE]).any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part])], ["stripe", "total"])

    return add


def _parts(hashes: DataFrame) -> Iterator[PairIndex]:
    """The pairs in parts of bounded size, without their counts."""
    sizes = sorted((row.segment, row.n) for row in hashes.select("segment", "n").collect())
    start = total = 0
    cuts = []
    for number, (_, n) in enumerate(sizes):
        if number > start and total + n > PART_PAIRS:
            cuts.append(sizes[start:number])
            start, total = number, 0
        total += n
    for part in [*cuts, sizes[start:]] if sizes else []:
        rows = sorted(hashes.filter(F.col("segment").between(part[0][0], part[-1][0])).collect(), key=lambda r: r.segment)
        segments = np.full(SEGMENTS, -1, np.int64)
        segments[[row.segment for row in rows]] = np.arange(len(rows))
        positions = PerfectHash([(row.sizes, np.frombuffer(row.words, np.uint64)) for row in rows])
        pairs = np.concatenate([np.frombuffer(row.pairs, np.int64) for row in rows])
        yield PairIndex(positions, segments, pairs, np.empty(0, np.int64), np.empty(0, bool))


def _with_counts(partial: DataFrame, index: PairIndex, a_ids: int) -> PairIndex:
    """Sum the tasks' vectors. As many tasks make one as leave no vector longer than the counts it adds up."""
    context = partial.sparkSession.sparkContext
    shared = context.broadcast(index)
    tasks = max(1, partial.count() // len(index.pairs))
    vectors = partial.coalesce(tasks).mapInArrow(_add_counts(shared, a_ids), "stripe long, total array<double>")
    sums = vectors.groupBy("stripe").agg(Summarizer.sum(array_to_vector("total"))).collect()
    counts = np.concatenate([row[1].toArray() for row in sorted(sums, key=lambda row: row[0])])
    counts = np.rint(counts).astype(np.int64)  # Spark's sums of vectors are a little off
    shared.destroy()
    second = index.pairs // a_ids
    most = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return index._replace(counts=counts, best=counts == most[second])


def _group_texts(links: Links, loaded: _Loaded, tokens: list[bytes]) -> list[bytes]:
    """The ids of each text, group by group: those of the first tokenizer, a bar, those of the second."""
    both = links.ends == 3
    group = np.cumsum(both) - both
    a_group, b_group = group[links.ends & 1 == 1], group[links.ends >= 2]
    a_last, b_last = both[links.ends & 1 == 1], both[links.ends >= 2]
    groups = int(both.sum())
    b_before = np.r_[0, np.cumsum(np.bincount(b_group, minlength=groups))]
    a_before = np.r_[0, np.cumsum(np.bincount(a_group, minlength=groups))]
    code = np.empty(len(links.a) + len(links.b), np.int64)
    a_ids, b_ids = len(loaded.a_bytes), len(loaded.b_bytes)
    code[np.arange(len(links.a)) + b_before[a_group]] = links.a + a_ids * a_last
    code[np.arange(len(links.b)) + a_before[b_group + 1]] = 2 * a_ids + links.b + b_ids * b_last
    rows = links.a_rows + links.b_rows
    return [b"".join(map(tokens.__getitem__, code[i:j].tolist()))[:-1] for i, j in zip(rows[:-1], rows[1:], strict=True)]


def _token_texts(loaded: _Loaded) -> list[bytes]:
    """Every id in decimal with each sign that may follow it."""
    a, b = len(loaded.a_bytes), len(loaded.b_bytes)
    return [b"%d%s" % (n, sign) for count, signs in ((a, b",|"), (b, b",;")) for sign in (signs[:1], signs[1:]) for n in range(count)]


def _look_up(index, pair, last: bool):
    """Add a part's counts to each text; the last part also brings the other numbers."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, a_ids = _reader(pair)
        loaded = _load(pair.value)
        tokens = _token_texts(loaded) if last else []
        for part, links, keys in read(batches):
            count, best = np.zeros((2, len(keys) + 1), np.int64)
            if index:
                rows, at = index.value.find(keys, a_ids)
                count[rows + 1], best[rows + 1] = index.value.counts[at], index.value.best[at]
            sums = [np.diff(np.cumsum(x)[links.rows]) for x in (best, count)]
            stored = {} if last else {"a": part.column("a"), "b": part.column("b")}
            columns = {
                "doc_id": part.column("doc_id"),
                **stored,
                "n_best": pa.array(part.column("n_best").to_numpy() + sums[0]),
                "count_sum": pa.array(part.column("count_sum").to_numpy() + sums[1]),
            }
            if last:
                texts = _group_texts(links, loaded, tokens)
                groups = np.r_[0, np.cumsum(links.ends == 3)]
                columns |= {
                    "n_a": pa.array(np.diff(links.a_rows)),
                    "n_b": pa.array(np.diff(links.b_rows)),
                    "n_groups": pa.array(np.diff(groups[links.rows])),
                    "n_links": pa.array(np.diff(links.rows)),
                    "groups_sha256": pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in texts]),
                }
            yield pa.RecordBatch.from_pydict(columns)

    return look_up


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Per text: tokens, groups, links, links whose pair is the most frequent of its second id, and counts over links.

    Columns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``,
    the SHA-256 of all ids by group (``a1,a2|b1;a3|b2,b3``).
    """
    spark = documents.sparkSession
    pair = spark.sparkContext.broadcast(tokenizers)
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    stored = f"{doc_id}, a binary, b binary, n_best long, count_sum long"
    run = new_run_dir(spark, "token-alignment")
    texts = documents.select("doc_id", "text")
    texts.mapInArrow(_tokenize(pair), stored).write.option("compression", "zstd").parquet(f"{run}/tokens")
    tokens = spark.read.parquet(f"{run}/tokens")

    partial = saved(tokens.mapInArrow(_count(pair), "segment int, pair long, n long"))
    distinct = partial.select("segment", "pair").distinct()
    hashes = saved(distinct.groupBy("segment").applyInArrow(_hash_segment, _HASH_SCHEMA))
    a_ids = len(_load(tokenizers).a_bytes)
    index = None
    for number, part in enumerate(_parts(hashes)):
        if number:
            earlier = f"{run}/counts-{number}"
            tokens.mapInArrow(_look_up(index, pair, False), stored).write.option("compression", "zstd").parquet(earlier)
            tokens = spark.read.parquet(earlier)
        index = spark.sparkContext.broadcast(_with_counts(partial, part, a_ids))
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    schema = f"{doc_id}, n_best long, count_sum long, {numbers}, groups_sha256 string"
    found = tokens.mapInArrow(_look_up(index, pair, True), schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
