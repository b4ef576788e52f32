import os

import pytest


@pytest.fixture(scope="session")
def odd_rows():
    """Documents made up for the tests: nulls, empty and long texts, ties,
    repeated rows, and column names that operators might use themselves."""
    return [
        (1, None, "a"), (2, "", "a"), (3, "one two three four five\nshared line here\nshared line here", "a"),
        (4, "ONE two three four five\n  Shared line here \nown", None), (5, "x" * 200_000, "b"), (6, "word " * 20_000, "b"),
        (7, "é ñ  double  space\t tab\n\n", "b"), (8, "one two three four five\nshared line here\nshared line here", "c"),
        (8, "one two three four five\nshared line here\nshared line here", "c"), (None, "no id\nshared line here", "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", "1 as _line_keep", "2 as positions", "3 as _private_hash", "4 as score", "5 as keep")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
