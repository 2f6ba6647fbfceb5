"""Settings of the corpus operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file():
    """The byte-level BPE vocabulary that the TOKENIZER_DIR folder holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
