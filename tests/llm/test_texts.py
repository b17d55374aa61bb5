"""Corpus operators against brute force, on small made-up texts that include odd rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payrisk.llm import ngram_join
from payrisk.llm.class_ngrams import ClassSettings, score_texts
from payrisk.llm.decontamination import find_items
from payrisk.llm.html_wrappers import extract_text
from payrisk.llm.ngram_join import JoinSettings, ngram_components
from payrisk.llm.passage_dedup import remove_repeated_passages
from payrisk.llm.quality_classifier import score_quality
from payrisk.llm.quality_rules import judge_quality
from payrisk.llm.source_mixing import mix_sources, source_targets
from payrisk.llm.substring_columns import remove_repeated_strings
from payrisk.llm.url_filters import UrlRule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, one string"


def made_up_texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7)))
    base = [[word() for _ in range(draw.randint(8, 90))] for _ in range(12)]
    texts = []
    for _ in range(60):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words) + ".")
    return [None, "", " \t\n", "a", "a b", "A b", "x " * 300, texts[0], *texts]


@pytest.fixture(scope="module")
def rows():
    return [(k, text, (None, "s1", "s2")[k % 3], "extra") for k, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [10_000, 5])
def test_components_match_all_pairs(documents, rows, block):
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = ngram_components(documents, JoinSettings(block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}


def test_large_family_meets_by_band(spark, monkeypatch):
    """Every text shares half its shingles with the next, so all are one family; copies of the last one are linked."""
    words = [f"w{k}" for k in range(700)]
    texts = [" ".join(words[k * 10 : k * 10 + 40]) for k in range(60)]
    texts += [f"{texts[-1]} end", f"{texts[-1]} stop"]
    sent, groups = [], ngram_join._groups

    def counted(families, block):
        sent.append(groups(families, block).count())
        return groups(families, block)

    monkeypatch.setattr(ngram_join, "_groups", counted)
    settings = JoinSettings(bands=10, rows=1, block=5)
    got = ngram_components(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), settings).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: min(k, 59) for k in range(62)}
    assert sent[0] <= 10 * len(texts)  # blocks of the whole family would take 13 copies of each text


def test_texts_are_cut_and_signed_in_one_worker(spark, monkeypatch):
    """A second Python worker for each task would take as much memory again."""
    plans, saved = [], ngram_join.saved

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return saved(rows)

    monkeypatch.setattr(ngram_join, "saved", seen)
    passage = " ".join(f"word{i}" for i in range(40)) + "."
    texts = [(k, f"Own {k}.\n{passage}") for k in range(3)]
    got = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 1, 2: 1}
    assert plans[0].count("MapInArrow") == 1


def test_repeated_strings_match_a_scan(documents, rows):
    seen, expected = set(), {}
    for k, text, *_ in rows:
        raw = (text or "").encode()
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {j for i, piece in enumerate(own) if piece in seen for j in range(i, i + 50)}
        seen.update(own)
        expected[k] = bytes(c for i, c in enumerate(raw) if i not in gone)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(documents).collect()} == expected


def test_repeated_passage_goes_from_later_documents(spark):
    passage = " ".join(f"word{i}" + "." * (i % 9 == 8) for i in range(58)) + "."
    texts = [(1, f"First one here. {passage}"), (2, f"Something else.\n{passage}"), (3, None), (None, passage), (4, "Short. Text.")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: texts[0][1], 2: "Something else.\n", 3: "", None: passage, 4: "Short. Text."}


def kept_texts(spark, texts):
    return {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}


def test_repeated_run_is_found_whoever_has_its_sentences(spark):
    sentence = lambda name: " ".join(f"{name}{i}" for i in range(18)) + "."
    own = lambda k: " ".join(sentence(f"own{k}x{i}x") for i in range(3))
    run = " ".join(map(sentence, "abc"))
    changed = run.replace("b9 ", "other ")
    texts = [(5, f"{own(1)} {sentence('b')} {own(2)}"), (10, f"{own(3)} {run} {own(4)}"), (20, f"{own(5)} {run} {own(6)}"), (30, f"{own(7)} {changed} {own(8)}")]
    assert kept_texts(spark, texts) == {5: texts[0][1], 10: texts[1][1], 20: f"{own(5)}  {own(6)}", 30: f"{own(7)}  {own(8)}"}


def test_repeated_passage_goes_whatever_the_ids(spark):
    passage = " ".join(f"word{i}" for i in range(40)) + "."
    ids = [-(1 << 63), 3, 1 << 43, (1 << 44) + 3, (1 << 63) - 1]
    assert kept_texts(spark, [(k, f"Own {k}.\n{passage}") for k in ids]) == {k: f"Own {k}.\n" + passage * (k == ids[0]) for k in ids}


def test_quality_measures_and_base_rule(documents, rows):
    got = {r.doc_id: r for r in judge_quality(documents).collect()}
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert (got[k].n_words, got[k].n_repeat_words) == (len(words), len(repeated))
        assert got[k].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_class_model_beats_single_words_and_counts_all(documents, rows):
    got = score_texts(documents, F.lit(False), ClassSettings()).collect()
    tokens = sum(len(WORD.findall(text or "")) + 1 for _, text, *_ in rows)
    assert {r.train_tokens for r in got} == {tokens} and sum(r.n_known for r in got) == tokens
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_all_tokens_are_learnt_over_many_parts(spark):
    texts = [" ".join(f"w{i}" for i in range(k * k % 97)) for k in range(92)]
    parts = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(23)
    tokens = sum(len(text.split()) + 1 for text in texts)
    assert {r.train_tokens for r in score_texts(parts, F.lit(False)).collect()} == {tokens}


def test_mix_meets_targets(documents, rows):
    got = mix_sources(documents).collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in got) and len(got) == len(rows)
    targets = {(r.source_size, r.target) for r in got}
    assert abs(sum(r.taken for r in got) - sum(t for _, t in targets)) < 3
    assert source_targets([10, 100], [1, 1]) == [30, 80]


def test_mix_takes_small_shared_texts_once(spark):
    words = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    rows = [("a", words(f"a{k}", 10)) for k in range(1000)]
    for b in range(6):
        rows += [(f"b{b}", words(f"b{b}x{k}", 10)) for k in range(30)] + [(f"b{b}", words(f"both{b}", 5)), ("a", words(f"both{b}", 5))]
    documents = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, source string, text string")
    taken = {r.doc_id: r.taken for r in mix_sources(documents, weights=(1,)).collect()}
    assert [taken[k] for k, (source, text) in enumerate(rows) if source == "a" and text.startswith("both")] == [0] * 6


def test_benchmark_item_is_found_also_reworded(spark):
    draw = random.Random(9)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 5000}" for _ in range(200)) for _ in range(80)]
    item = " ".join(f"q{i}" for i in range(40))
    changed = " ".join("other" if i % 8 == 3 else f"q{i}" for i in range(40))
    texts[5] += " " + item
    texts[9] = changed + " " + texts[9]
    documents = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(documents, items).collect()} == {(5, 7), (9, 7)}


def test_quality_scores_of_rows_that_were_not_learnt(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice(["sun", "rain", "wind", "snow", "fog"]) + str(draw.randint(1, 99)) for _ in range(40))
    texts = [(k, good() if k % 2 else good().upper().replace(" ", "!! ")) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, label int")
    got = score_quality(spark.createDataFrame([*texts, (200, None)], "doc_id long, text string"), labels).collect()
    assert len(got) == 201 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in got if 100 <= r.doc_id < 200)


def test_main_text(spark):
    page = "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; b</h1><p>One\n two<br>three<p>Four</article><footer>End"
    pages = spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "A & b\nOne two three\nFour", 2: ""}


def extracted(spark, pages):
    rows = [(k, f"http://a.example/{k}", page) for k, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).sort("page_id").collect()]


def test_articles_stay_whole_on_hosts_of_any_size(spark):
    page = "<p>Visit {0}</p><article id='post-{0}'><h2>Summary</h2><p>Text {0}</p>{1}</article>"
    pages = [page.format(k, "<blockquote>Only here</blockquote>" if k == 7 else "") for k in range(30)]
    whole = [f"Summary\nText {k}" + "\nOnly here" * (k == 7) for k in range(30)]
    assert extracted(spark, pages) == whole
    assert extracted(spark, pages[:8]) == whole[:8]


def test_fixed_notice_goes_on_hosts_of_any_size(spark):
    page = "<div id='text-{0}'><h2>Summary</h2><p>Page {0} has words of its own, more than the notice has.</p>{1}<div>Fixed notice</div></div>"
    pages = [page.format(k, "<blockquote>Only here</blockquote>" if k == 1 else "") for k in range(30)]
    whole = [f"Summary\nPage {k} has words of its own, more than the notice has." + "\nOnly here" * (k == 1) for k in range(30)]
    assert extracted(spark, pages) == whole
    assert extracted(spark, pages[:2]) == whole[:2]


def test_copied_article_is_no_template(spark):
    page = "<div><span>{}</span><p>A long article that every page of the host repeats word for word.</p></div>"
    assert all("A long article" in text for text in extracted(spark, [page.format(k) for k in range(25)]))


def test_longest_url_rule_decides(spark):
    rules = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/en/1")]
    urls = ["http://a.EXAMPLE.org/en/12?q", "https://example.org/en/2", "http://notexample.org/en/1", "http://org", None, "x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("example.org/en/1", "block"), 1: ("org/", "allow"), 2: ("org/", "allow"),
        3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
    }


@pytest.mark.parametrize(
    "job",
    [
        ngram_components, remove_repeated_strings, remove_repeated_passages, judge_quality, mix_sources,
        lambda d: score_texts(d, F.lit(False)),
        lambda d: score_quality(d, d.select("doc_id", F.lit(1).alias("label"))),
        lambda d: find_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    ],
)
def test_empty_table(documents, job):
    assert job(documents.limit(0)).collect() == []


def test_single_word_scores_and_known_words_match_a_count(documents, rows):
    got = {r.doc_id: r for r in score_texts(documents, F.col("doc_id") % 3 == 1, ClassSettings(words=62)).collect()}
    tokens = {k: [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")), ""] for k, text, *_ in rows}
    count = Counter(w for k, words in tokens.items() if k % 3 != 1 for w in words)
    total, distinct = sum(count.values()), len(count)
    for k, words in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        found = got[k]
        assert (found.held_out, found.n_tokens, found.n_known, found.train_tokens) == (k % 3 == 1, len(words), sum(w in count for w in words), total)
        assert found.base_score == pytest.approx(base, abs=1e-6)


def test_words_beyond_the_frequent_ones_have_classes(spark):
    # Made-up sentences: rare names and rare verbs take turns, which single words can't tell.
    draw = random.Random(8)
    turn = lambda: f"the n{draw.randrange(400)} will v{draw.randrange(400)} "
    texts = [(n, "".join(turn() for _ in range(30))) for n in range(200)]
    odd = [(1000, "the n1 will v1 the n2 will v2"), (1001, "the v1 will n1 the v2 will n2")]
    scored = score_texts(spark.createDataFrame(texts + odd, "doc_id long, text string"), F.col("doc_id") >= 1000, ClassSettings(words=62, classes=8))
    got = {r.doc_id: r for r in scored.filter("doc_id >= 1000").collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score) and got[1000].score > got[1001].score + 2
