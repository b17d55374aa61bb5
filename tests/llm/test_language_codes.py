"""Languages by held-out accuracy, codewords by their distances."""

import os

import numpy as np
import pytest

from payrisk.llm.jobs import language_identification
from payrisk.llm.language_codes import codewords, identify_languages, learn_languages

#: Made up for the test: a few sentences of four languages.
SENTENCES = {
    "en": ["the cat sat on the mat and looked at the rain", "where is the nearest train station please", "we went there with our friends"],
    "de": ["die katze sitzt auf der matte und schaut in den regen", "wo ist bitte der nächste bahnhof", "wir gingen mit unseren freunden dorthin"],
    "fr": ["le chat est assis sur le tapis et regarde la pluie", "où est la gare la plus proche s'il vous plaît", "nous y sommes allés avec nos amis"],
    "es": ["el gato está sentado en la alfombra y mira la lluvia", "dónde está la estación más cercana por favor", "fuimos allí con nuestros amigos"],
}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text, lang, "clash") for lang, texts in SENTENCES.items() for n, text in enumerate(texts)]
    odd = [(90, None, "en", ""), (91, "", "de", ""), (92, "no language", None, ""), (92, "no language", None, "")]
    return learn_languages(spark.createDataFrame(rows + odd, SCHEMA).repartition(4))


def test_new_texts_and_odd_rows(spark, model):
    assert model.names == ["de", "en", "es", "fr"]
    texts = ["the rain and the train", "der regen und der bahnhof", "la pluie et la gare", "la lluvia y la estación", None, "", "12 34 -- !", "the rain " * 200_000]
    rows = [(n, text, None, "clash") for n, text in enumerate([*texts, texts[0]])]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "fr", "es", "und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found) and [r.score for r in found][4:7] == [0, 0, 0]
    assert [r.ambiguous for r in found][4:7] == [True] * 3 and found[0].score == found[8].score


def test_nothing_or_one_language_learnt(spark):
    texts = spark.createDataFrame([(1, "some text", "en", ""), (2, "7", "en", "")], SCHEMA)
    nothing = learn_languages(texts.limit(0))
    assert [tuple(r) for r in identify_languages(texts, nothing).collect()] == [(1, "und", 0.0, True), (2, "und", 0.0, True)]
    assert identify_languages(texts.limit(0), nothing).collect() == []
    one = identify_languages(texts, learn_languages(texts)).collect()
    assert [tuple(r) for r in one] == [(1, "en", 1.0, False), (2, "und", 0.0, True)]


@pytest.mark.parametrize("languages", [2, 4, 5, 6, 40, 300])
def test_codewords_lie_apart(languages):
    code = codewords(languages)
    least = min((code[i] != code[j]).sum() for i in range(languages) for j in range(i))
    assert least >= (1 if languages == 2 else code.shape[1] / 4)
    assert (np.abs(code.sum(0)) < languages).all()


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").filter("lang IS NOT NULL AND text RLIKE '[a-z]'").select("doc_id", "lang")
    found = language_identification(spark, folder).filter("held_out").join(truth, "doc_id")
    right, total = found.selectExpr("count_if(lang_pred = lang)", "count(*)").first()
    assert total > 100 and right / total > 0.97
