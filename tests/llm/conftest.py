import pytest

ODD_TEXTS = [None, "", " \n\t ", "é", "word", "a\x00b \U0001f600 ‍", "x" * 50_000, "long text " * 20_000, "same words here " * 9, "same words here " * 9]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeats, very long texts and columns named like the operators' own."""
    rows = [(k, t, "en" if k % 2 else None, "s", 0, 1.5, "kept") for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, tokens string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
