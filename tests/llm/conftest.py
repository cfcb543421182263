import pytest

#: Made-up rows for tests: null, empty and blank texts, a repeated row, and columns whose names the jobs use themselves.
ODD = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one two", "b"), (5, "one two", "b"), (6, "ÉTÉ x y\x00 <|endoftext|> 😀", "b"),
       (7, "long" * 9000, "a"), (8, "w " * 9000, "c"), (9, "\n".join(f"line {i} of a text" for i in range(40)), "c"),
       (10, "\n".join(f"line {i} of a text" for i in range(40)), "a")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en", source, 0, 1, 2) for i, text, source in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, component int")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
