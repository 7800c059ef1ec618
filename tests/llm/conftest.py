import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder with the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and long texts, a repeated row, copies and a clashing extra column."""
    long = " ".join(f"word{i % 977}" for i in range(6000))
    rows = [(1, "One small text, with a few words in it.", "en", "a"), (2, "One small text, with a few words in it.", "en", None),
            (3, None, "en", "a"), (4, "", None, "b"), (5, long, "en", "b"), (5, long, "en", "b"), (6, "été\n\t日本語 x!!", "fr", "c"),
            (7, " \n ", "fr", "c"), (8, "12 34", None, "c"), (9, "y" * 300, "en", "b")]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, copies int")
