import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with columns whose names operators use themselves."""

    def make(rows, source="s"):
        table = spark.createDataFrame([(i, text, None, source, None) for i, text in rows], DOCUMENTS)
        clashing = ("key", "id", "text_sha256", "version", "row", "size", "recipe", "run", "component", "kept", "pass")
        return table.selectExpr("*", *(f"'x' AS `{name}`" for name in clashing))

    return make


#: Made-up texts with nulls, blanks, repeats and odd signs.
ODD = [None, "", " ", "\n\n", "\t x \r\n", "one", "one", "É́\U0001f600 |\x00 <b>&amp;", "a" * 50_000, "word " * 20_000]


@pytest.fixture(scope="session")
def odd(documents):
    return documents([*enumerate(ODD), (3, "\n\n"), (None, None), (None, "no id")])


@pytest.fixture(scope="session")
def empty(documents):
    return documents([(1, "x")]).limit(0)
