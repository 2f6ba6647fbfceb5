"""BPE encoding against the tokenizers library, and decoding as a round trip."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seawake.llm.bpe import Encoder, Vocabulary, decoded_text, encode_documents, share_vocabulary


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def made_up_texts(n):
    rng = random.Random(5)
    letters = "aaeeinrstth  \n.,'1é漢🙂-="
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(n)]


ODD = ["", " ", "<|endoftext|>", "a<|endoftext|> b", "it's we'll 'S", "a" * 3000, " " * 500, "x  y\x1c\x1f", "=-" * 400,
       "á̈ ٠²"]


def test_ids_equal_the_library(vocabulary, library):
    texts = ODD + made_up_texts(5000)
    assert list(Encoder(vocabulary).encode(texts)) == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pair_check_equals_merging_both_tokens(vocabulary):
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 50256, (2, 3000))
    joined = [vocabulary.token_bytes[a] + vocabulary.token_bytes[b] for a, b in zip(left, right)]
    expected = [found == [a, b] for found, a, b in zip(vocabulary.merge_words(joined), left, right)]
    assert vocabulary.compatible(left, right).tolist() == expected


def test_long_words_merge_alike(vocabulary):
    words = [b"a" * 59, b"thethetion" * 5, b"=-=" * 19, b"x", b"aa", *(t.encode()[:60] for t in made_up_texts(500) if t)]
    assert vocabulary.merge_words(words) == [vocabulary.merge_long(word) for word in words]


def test_documents_round_trip(spark, vocabulary_file, library):
    texts = [None, *ODD, "repeated", "repeated"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), vocabulary_file)
    result = {r.document.doc_id: r for r in found.collect()}
    assert [result[i].decoded_text for i in range(len(texts))] == [t or "" for t in texts]
    assert result[4].ids == library.encode(texts[4], add_special_tokens=False).ids
    again = found.select("decoded_text", decoded_text(F.col("ids"), share_vocabulary(spark, vocabulary_file)).alias("again"))
    assert again.where("again <> decoded_text").isEmpty()
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file).count() == 0
