import random

import pytest

from lakeq.llm import periods
from tests.llm.cases import LARGE_ID, clashing, documents, odd_documents, prose


def runs(words, repeats=4, least=6):
    """All runs, by trying every period."""
    found = set()
    for p in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i + p == len(words) or words[i] != words[i + p]:
                stretch = words[start:i + p]
                smaller = any(p % q == 0 and stretch[q:] == stretch[:-q] for q in range(1, p))
                if len(stretch) >= max(least, repeats * p) and not smaller:
                    found.add((start, p, len(stretch)))
                start = i + 1
    return sorted(found)


def collapsed(words, found):
    dropped = {i for start, p, length in found for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeated_texts(count, longest, seed=5):
    """Made-up texts of few different words, with stretches that repeat."""
    draw = random.Random(seed)
    for _ in range(count):
        words = draw.choices("abcdefg"[:draw.choice([1, 2, 3, 7])], k=draw.randint(1, longest))
        for _ in range(draw.randint(0, 3)):
            start, period = draw.randrange(len(words)), draw.randint(1, 1 + longest // 5)
            for i in range(start + period, min(len(words), start + draw.randint(2, 8) * period)):
                words[i] = words[i - period]
        yield " ".join(words)


@pytest.mark.parametrize("short", [2, 8, 256])
def test_runs_equal_those_of_trying_every_period(spark, short):
    texts = [*repeated_texts(250, 60), *repeated_texts(12, 700)]
    rows = periods.collapse_runs(documents(spark, list(enumerate(texts))), rules=periods.RunRules(short=short)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = row.text.split()
        expected = runs(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(words, expected)


def test_a_long_text_with_a_long_period(spark):
    passage = prose(1, 3000)
    text = f"{prose(2, 500)} {' '.join([passage] * 5)} {prose(3, 70)}"
    row = periods.collapse_runs(documents(spark, [(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(500, 3000, 15000)]
    assert row.collapsed.split() == f"{prose(2, 500)} {passage} {prose(3, 70)}".split()


def test_odd_documents_and_clashing_columns(spark):
    docs = clashing(documents(spark, odd_documents() + [(LARGE_ID, "so " * 9), (LARGE_ID, "so " * 9)]), "runs", "text_key", "words", "meta.tag")
    rows = periods.collapse_runs(docs).collect()
    assert len(rows) == len(odd_documents()) + 2
    for row in rows:
        assert row.text_key == row["meta.tag"] == (None if row.doc_id is None else str(row.doc_id))
        assert row.collapsed == ("so" if row.doc_id == LARGE_ID else " ".join((row.text or "").split()))
    assert periods.collapse_runs(docs.limit(0)).count() == 0
