import pytest

#: Made-up texts with the odd cases every operator has to take: null, empty, no words, repeats, a very long one.
ODD_TEXTS = [
    None, "", " \n\t ", "Plain words make a short text.", "Plain  words\tmake a short text.", "Plain words make a short text.",
    "12 34 !? 56", "ünïcödé wörds   and emoji 🎉 <|endoftext|>", "a  b   c \n \n d", "long " * 60_000,
]


@pytest.fixture
def odd_documents(spark):
    """Odd texts with a repeated row, a row without an id and extra columns that operators use themselves."""
    rows = [(k, text, "xx" if k % 2 else None, f"s{k % 3}" if k % 4 else None, 1, "x") for k, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "A text without an id.", None, None, 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int, component string")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
