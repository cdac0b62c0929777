"""Small invented documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi nu re sa to vu".split(),
    "bb": "brosch tzen gluch werf schta mpfe krug lerz".split(),
    "cc": "quei éau ouille êtré çai eux ville mièr".split(),
}


def prose(seed: int, count: int, language: str = "aa") -> str:
    """Made-up sentences of so many words, the same for each seed."""
    chance = random.Random(seed)
    words = ["".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4))) for _ in range(count)]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


# Texts that operators must take as they are: nothing, blanks, one word, other scripts, odd spaces, control characters.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two three", "ＡＢＣ 漢字 😀 é", "a b c\x0bd\x0ce", "\x00\x01", "▁ mark",
             "x" * 50_000, "1 " * 20_000]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents (doc_id, text) with more columns, named as operators might name their own."""
    return spark.createDataFrame(
        [(doc_id, text, "own", 7, -1.0) for doc_id, text in rows],
        "doc_id long, text string, key string, component long, score double").repartition(3)
