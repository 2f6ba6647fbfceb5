"""The corpus pipeline on made-up rows: each stage's decision takes effect and clean documents stay."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

CLEAN = "The {} ship left the harbour in the morning and the crew sang about {} on the way to the islands."


def test_stages(spark, scratch):
    words = "amber birch cedar dune ember fjord grove heath isle jade kelp lake moss north oak pine".split()
    rows = [(i, CLEAN.format(w, words[-i]) + "\nShared closing line", "en") for i, w in enumerate(words)]
    rows += [(90, rows[3][1].upper(), "en"), (91, "12345 67890", None), (92, None, "en"), (93, "Write to a.person@mail.example "
             "about the old lighthouse keeper and the storm", "en"), (5, rows[5][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.length("text"))
    columns, tables = docs.columns, {}
    for name, stage in STAGES:
        path = os.path.join(scratch, name)
        stage(spark, docs, scratch).write.parquet(path)
        docs = tables[name] = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
    ids = lambda name: sorted(r.doc_id for r in tables[name].select("doc_id").collect())
    assert ids("language_id") == sorted([*range(16), 5, 90, 93])
    lines = [r.text for r in tables["line_dedup"].collect()]
    assert len(lines) == 19 and not any("closing" in t.lower() for t in lines)
    assert ids("near_dedup") == [*range(16), 93]
    texts = {r.doc_id: r for r in tables["personal_data"].collect()}
    assert texts[93].text.startswith("Write to <EMAIL> about") and texts[93].n_chars == len(texts[93].text)
    assert texts[0].text == CLEAN.format(words[0], words[0])
    assert ids("packing") == [*range(16), 93]


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
