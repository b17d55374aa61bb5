"""Aligned tokens against a plain version that compares every two tokens of a text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from payrisk.llm import token_alignment
from payrisk.llm.perfect_hash import PerfectHash, build_segment
from payrisk.llm.token_alignment import TokenizerPair, align_tokens
from payrisk.sources.tables import session_conf

#: Made up for the test: tokenizer marks, control signs, odd spaces and letters of several scripts.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox  jumps\n\n over the lazy dog.",
    " leading and trailing ",
    "<|endoftext|> and </s> and <0x41> are plain text",
    "naïve café, Straße, 東京 🙂 \x00\x85　\t\x1f",
    "a mark ▁ that one tokenizer turns into a space",
    "word" * 3000,
    " " * 500,
    "",
    None,
    "x",
]


def _tokens(folder):
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()

    def both(text):
        if not text:
            return [], []
        a = [(n, bytes(letters[c] for c in one.id_to_token(n))) for n in one.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for n in two.encode(text):
            piece = two.id_to_piece(n)
            b.append((n, bytes([int(piece[3:5], 16)]) if two.is_byte(n) else piece.replace("▁", " ").encode()))
        same = all(b"".join(t for _, t in x) == (" " + text).encode() for x in (a, b))
        return (a, b) if same else ([], [])

    return both


def _plain(texts, both):
    """Links of each text by comparing all ranges, then groups and counts."""
    rows, counts = [], Counter()
    for text in texts:
        ranges = []
        for tokens in both(text):
            at, own = 0, []
            for n, raw in tokens:
                own.append((n, at, at + len(raw)))
                at += len(raw)
            ranges.append(own)
        a, b = ranges
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 200 else None
        if links is None:  # neighbours only, for a long text
            links, first = [], 0
            for x in a:
                while b[first][2] <= x[1]:
                    first += 1
                k = first
                while k < len(b) and b[k][1] < x[2]:
                    links.append((x[0], b[k][0]))
                    k += 1
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, at = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(n) for n, s, e in side if at <= s and e <= cut) for side in (a, b)))
            at = cut
        rows.append((len(a), len(b), links, groups))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "",
        )
        for n_a, n_b, links, groups in rows
    ]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers(folder):
    return TokenizerPair.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


@pytest.mark.parametrize("part_pairs", [None, 40])
def test_equals_comparing_all_tokens(spark, tokenizers, folder, monkeypatch, part_pairs):
    if part_pairs:
        monkeypatch.setattr(token_alignment, "PART_PAIRS", part_pairs)
    texts = [t for t in TEXTS if part_pairs is None or t is None or len(t) < 60]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, a string, count_sum int").repartition(3)
    got = sorted(tuple(r) for r in align_tokens(documents, tokenizers).collect())
    want = _plain([t for _, t, *_ in rows], _tokens(folder))
    assert got == sorted((r[0], *w) for r, w in zip(rows, want, strict=True))


def test_all_links_are_counted_over_many_parts(spark, tokenizers, folder):
    texts = [" ".join(str(100 + n) for n in range(k * k % 97)) for k in range(92)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(23)
    with session_conf(spark, {"spark.sql.files.openCostInBytes": str(1 << 27)}):
        got = sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in align_tokens(documents, tokenizers).collect())
    assert got == [(k, *w[3:6]) for k, w in enumerate(_plain(texts, _tokens(folder)))]


def test_empty_table(spark, tokenizers):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizers).collect() == []


def test_perfect_hash_gives_each_key_its_own_position():
    draw = np.random.default_rng(1)
    keys = [np.unique(draw.integers(0, 1 << 62, size)) for size in (5000, 0, 1, 40)]
    positions = PerfectHash([build_segment(k) for k in keys])
    segment = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    assert sorted(positions.find(np.concatenate(keys), segment)) == list(range(len(segment)))
