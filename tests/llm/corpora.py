"""Small document tables for the tests; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, n_chars long, key string, words int, score double"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with extra columns whose names clash with those that jobs use inside."""
    return spark.createDataFrame([(i, text, "en", len(text or ""), "k", 1, 0.5) for i, text in texts], SCHEMA)


def odd_texts(seed: int = 5, words: int = 40) -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, short and long texts, exact and near copies, repeated rows and ids, and a shared passage."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=draw.randint(2, 7))) for _ in range(200)]

    def prose(count: int) -> list[str]:
        return draw.choices(vocabulary, k=count)

    passage, base = " ".join(prose(90)), prose(150)
    texts = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "Two words"), (6, " ".join(prose(4000)))]
    texts += [(10 + i, "\n".join(" ".join(prose(8)) for _ in range(words // 8))) for i in range(12)]
    texts += [(30 + i, " ".join(base)) for i in range(4)] + [(30, " ".join(base)), (31, "Another text for a repeated id")]
    for i in range(6):
        near = list(base)
        near[draw.randrange(150)] = "changed"
        texts.append((40 + i, " ".join(near)))
        texts.append((60 + i, " ".join(prose(30)) + f" {passage} " + " ".join(prose(30))))
    return texts + [(80, passage + " " + passage), (None, passage)]
