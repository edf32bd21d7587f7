import random

import pytest
from texts import sentence

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "n_tokens string, score string, kept string, component string, shard string")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with other columns whose names clash with results."""
    def build(rows, lang="en", source="s"):
        full = [(i, text, lang, source, None if text is None else len(text), "x", "x", "x", "x", "x")
                for i, text in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """No text, empty and blank texts, one word, a long text, repeated rows and a missing id."""
    draw = random.Random(5)
    long = sentence(draw, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, long), (6, "a b"), (6, "a b"), (None, "no id here"),
            (7, "日本語 テキスト 🙂 é\x00"), (8, "x" * 5000), (9, " lead and trail "), (10, "<s> don't  stop\r\n▁ </s>")]
