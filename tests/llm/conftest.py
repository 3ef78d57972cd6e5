import pytest

# Columns of callers whose names the operators use themselves.
CLASHING = "lang string, source string, n_chars long, score string, kept string, n_words string, text_key string, set_key string"


@pytest.fixture
def documents(spark):
    """Makes a documents table, with columns of clashing names, from ids and texts or ids, texts and languages."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", 0, "x", "x", "x", "x", "x") for r in rows]
        return spark.createDataFrame(full, f"doc_id long, text string, {CLASHING}")

    return make


# Made-up rows that every operator must answer: null, empty and blank texts, one word, a repeated row,
# a row without an id, a very long word, a very long text, and texts in other scripts.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b "),
    (4, "one"),
    (5, "a plain sentence of some ten words stands here twice over"),
    (5, "a plain sentence of some ten words stands here twice over"),
    (None, "a text without any id at all, which still is a text"),
    (6, "x" * 50_000),
    (7, " ".join(f"w{i % 9973}" for i in range(60_000))),
    (8, "ΑΒΓ δέλτα 你好,世界 🙂🙂 ½ Ⅷ  𝟙 é"),
]
