"""Phrases against a plain count of all runs of words."""

import os
import re
from collections import Counter, defaultdict

import pytest

from payrisk.llm import collocations
from payrisk.llm.collocations import PhraseSettings, mine_phrases


def plain(rows, words=4, least=30, percent=80, top=2000):
    """Count every run of words in dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in ((t, "und" if name is None else name) for t, name in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(run)
            for size in range(1, words + 1):
                counts[lang].update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        part = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= percent * f[p[i:j]]}
        rows = []
        for p, a in kept.items():
            if p not in part:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


#: Made up for the test: breaks, tabs, capitals, accents and an empty language.
ODD = [
    ("New York city is in New York state, new york! New\tYork  city", "en"),
    ("New York city\nis. in New York city", "en"),
    ("ÉTÉ été à Paris; été à Paris", "fr"),
    ("new york city", None), ("new york city", "und"), ("a b a b a b a b a b", ""),
    (None, "en"), ("", None), (" .,; ", "en"), ("long long " * 20_000, "en"),
]


def test_equals_plain_count_on_odd_rows(spark):
    rows = ODD + ODD[:2]
    documents = spark.createDataFrame([(*r, "clash", 7) for r in rows], "text string, lang string, key string, n int")
    got = mine_phrases(documents.repartition(3), PhraseSettings(least=2, top=5)).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, least=2, top=5)
    assert mine_phrases(documents.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_plain_count_on_tables(spark, data_dir, folder):
    documents = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    got = sorted(tuple(r) for r in mine_phrases(documents).collect())
    want = plain(documents.select("text", "lang").collect())
    assert len(want) > 100 and got == want


def test_dense_tiles_count_like_keys():
    import numpy as np

    draw = np.random.default_rng(3)
    units = draw.integers(1, 1 << 63, 500, dtype=np.uint64)
    left, right = (units[np.minimum(draw.geometric(0.02, 40_000), 499)] for _ in range(2))
    tiles = collocations.PairTiles(units[:300])
    rest = tiles.add(left, right)
    found = Counter(zip(left[rest].tolist(), right[rest].tolist(), strict=True))
    for one, two, counts in tiles.counts():
        found.update(dict(zip(zip(one.tolist(), two.tolist(), strict=True), counts.tolist(), strict=True)))
    assert not rest.all() and found == Counter(zip(left.tolist(), right.tolist(), strict=True))
