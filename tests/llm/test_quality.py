import re
from collections import Counter

import pytest

from lakeq.llm import quality
from tests.llm.cases import clashing, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark):
    texts = [t for _, t, *_ in odd_documents()] + [
        "a b c a b c", "a a a a", "x\x0by\x0cz w # $5 <b>|</b>", "same line here\nother\nsame line here\n\n\nother",
        "été 中文 \U0001F600 word", "a b c d a b c d a b c", prose(9, 50) + "\n" + prose(9, 50)]
    measured = quality.measure(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in measured} == {i: counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def judged(spark):
    clean = [(i, prose(i, 100 + i % 40), "en" if i % 2 else "de", f"s{i % 3}") for i in range(300)]
    # Made-up junk: each word followed by signs.
    junk = [(1000 + i, " ".join(w + "#$%" for w in prose(900 + i, 90).split()), "en", "s1") for i in range(8)]
    short = [(2000, "too short", "en", "s1"), (2001, None, None, None), (2002, "again and again " * 40, "en", "s0")]
    return {r.doc_id: r for r in quality.apply_rules(documents(spark, clean + junk + short)).collect()}


def test_clean_documents_stay_and_outliers_go(judged):
    assert all(judged[i].kept for i in range(300))
    assert not any(judged[1000 + i].kept or judged[1000 + i].base_failed for i in range(8))
    assert all(judged[i].base_failed and not judged[i].kept for i in (2000, 2001, 2002))


def test_each_source_is_judged_by_its_own_habits(spark):
    # Made-up sources: one of plain prose, one of long words, one that marks every fifth word.
    long = lambda seed: " ".join(w + "heit" for w in prose(seed, 120).split())
    marked = lambda seed: " ".join(w if i % 5 else f"#{w}" for i, w in enumerate(prose(seed, 90 + seed % 60).split()))
    habits = {"plain": lambda seed: prose(seed, 120), "long": long, "marked": marked}
    rows = [(i, write(i), "en", source) for source, write in habits.items() for i in range(210)]
    rows += [(1000 + k, text, "en", source) for source in habits for k, text in enumerate((long(5000), marked(5001)))]
    kept = {(r.source, r.doc_id): r.kept for r in quality.apply_rules(documents(spark, rows)).collect()}
    assert all(kept[source, i] for source in habits for i in range(210))
    assert [kept[source, 1000] for source in habits] == [False, True, False]
    assert [kept[source, 1001] for source in habits] == [False, False, True]


def test_odd_rows_empty_table_and_clashing_columns(spark):
    rows = odd_documents()
    df = clashing(documents(spark, rows), "kept", "n_words", "row", "word_length_now", "of_lang")
    out = quality.apply_rules(df)
    assert out.count() == len(rows) and out.columns.count("kept") == 1 and dict(out.dtypes)["kept"] == "boolean"
    assert {"row", "word_length_now", "of_lang"} <= set(out.columns)
    assert quality.apply_rules(documents(spark, [])).collect() == []
