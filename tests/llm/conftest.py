import pytest

TEXTS = [
    None, "", " \t\n", "One two three. All rights reserved.", "one TWO three. all rights reserved.",
    "This line stands in many documents.\nOnly here.", "  THIS line stands in many documents.\t\nOther end.",
    "This line stands in many documents.\nThis line stands in many documents.",
    "Été à la mer, Σίσυφος 漢字 😀 cc-by 4.0", "word " * 5000, "a b c d e f g h i j k l m n o p " * 20,
]


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up rows: odd texts, a repeated row, a null id and source, and an extra column named like a result."""
    rows = [(i, t, f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "No id here", None, 0), (99, "No source here", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture(scope="session")
def tokenizer():
    from simkit.llm.tokens import read_tokenizer

    return read_tokenizer()
