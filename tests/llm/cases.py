"""Made-up documents for the tests of the corpus operators, with the odd rows that real tables hold."""

import random

from pyspark.sql import types as T

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int, line: int = 12) -> str:
    """Invented words in lines; different seeds share no line."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n_words, line))


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENTS)


def odd_documents():
    """NULL and empty texts, blank lines, a NULL id, a row that comes twice, and a very long text."""
    return [(1, prose(1, 80)), (2, None), (3, ""), (4, " \n\t\n "), (None, prose(2, 60)), (5, prose(3, 70)), (5, prose(3, 70)),
            (6, prose(4, 30_000)), (7, "one two"), (8, prose(1, 80), None, None)]


# Floating-point numbers cannot tell this id from the one before it.
LARGE_ID = (1 << 60) + 1


def clashing(df, *names):
    """The table with extra text columns of these names."""
    for name in names:
        df = df.withColumn(name, df["doc_id"].cast(T.StringType()))
    return df
