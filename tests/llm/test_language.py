"""Language identification: held-out accuracy and odd texts."""

import os

import pytest
from pyspark.sql import functions as F

from seawake.llm.language import identify_languages, run_languages, train

# Made-up sentences.
TEXTS = {
    "en": ["The ship left the harbour in the morning.", "They were waiting for the other boats there.", "What is this thing with the rope?"],
    "de": ["Das Schiff verließ am Morgen den Hafen.", "Sie warteten dort auf die anderen Boote.", "Was ist das für ein Ding mit dem Seil?"],
    "fr": ["Le navire a quitté le port le matin.", "Ils attendaient les autres bateaux là-bas.", "Quelle est cette chose avec la corde ?"],
}


@pytest.fixture(scope="module")
def model():
    return train([t for texts in TEXTS.values() for t in texts], [lang for lang, texts in TEXTS.items() for _ in texts])


def test_odd_texts(spark, model):
    texts = [None, "", "123 +-", "²½", "The other ship was there", "Das andere Schiff wartete dort", "漢字仮名交じり文", "the " * 50_000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, language int")
    found = {r.document.doc_id: r.language for r in identify_languages(table, model).collect()}
    assert [found[i].lang for i in (0, 1, 2, 3, 4, 5, 7)] == ["und"] * 4 + ["en", "de", "en"]
    assert [found[i].near for i in range(7)] == [False] * 4 + [True, True, False]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(table.limit(0), model).count() == 0
    assert train([], []).identify("text") == ("und", 0.0, False)


def test_long_texts_of_an_unlearned_language_are_far(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang IS NOT NULL AND text IS NOT NULL")
    rows = [(r.text, r.lang) for r in table.orderBy("doc_id", "text").collect()]
    known = [r for r in rows if r[1] != "es"] + [("Re.", "fr"), ("Von.", "de")]
    model = train(*zip(*known))
    assert all(model.identify(text)[2] for text, _ in known if any(map(str.isalpha, text)))
    foreign = [model.identify(text)[2] for text, lang in rows if lang == "es" and len(text) > 500]
    assert len(foreign) > 50 and sum(foreign) < 0.05 * len(foreign)


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = run_languages(spark, sf001).join(truth, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_no_language_passes_for_another(spark, data_root, left_out):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("length(text) < 20000 AND lang IS NOT NULL")
    rows = [(r.text, r.lang) for r in table.where("doc_id % 4 = 0").orderBy("doc_id").collect() if any(map(str.isalpha, r.text))]
    known = [r for r in rows[::2] if r[1] != left_out]
    model = train(*zip(*known))
    foreign = [model.identify(text)[2] for text, lang in rows if lang == left_out and len(text) > 500]
    assert len(foreign) > 50 and sum(foreign) < 0.05 * len(foreign)
    # Texts of learned languages stay, one-word texts included.
    stay = [model.identify(text)[2] for text, lang in rows[1::2] if lang != left_out]
    short = [model.identify(text)[2] for text, lang in rows[1::2] if lang != left_out and len(text.split()) == 1]
    assert sum(stay) > 0.99 * len(stay) and (not short or sum(short) >= 0.9 * len(short))
