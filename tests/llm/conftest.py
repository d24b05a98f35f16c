import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Documents made up for the tests: nulls, empty, very short and very long texts, copies and repeated rows, and columns with clashing names."""
    prose = "The quick brown fox jumps over the lazy dog near the old river bank while seven small birds sing above the quiet green hills. "
    texts = [None, "", " \n\t ", "one", "two words", prose * 3, prose * 3, prose.upper(), prose + "An ending of its own.", "x" * 5000,
             "déjà vu — naïve\r\n\r\nÜber  <|endoftext|> 12345 \U0001f642", prose * 300, "a\x1cb \x85 c"]
    rows = [(k, text, "en", "a/b", 7, "kept") for k, text in enumerate(texts)] + [(3, "one", "en", "a/b", 7, "kept"), (None, prose * 3, None, None, None, "kept")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int, rank string").repartition(3)
