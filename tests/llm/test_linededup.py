from lakeq.llm.linededup import aligned_lines, delete_repeated_lines
from tests.llm.cases import LARGE_ID, clashing, documents, odd_documents, prose


def texts(spark, rows):
    return {r.doc_id: r.text for r in delete_repeated_lines(documents(spark, rows)).collect()}


def test_a_repeated_passage_goes_from_later_documents_only(spark):
    passage = prose(50, 60)
    rows = [(i, f"{prose(i, 40)}\n{passage}\n{prose(100 + i, 40)}") for i in range(1, 30)]
    out = texts(spark, rows)
    assert out[1] == rows[0][1]
    assert all(out[i] == f"{prose(i, 40)}\n{prose(100 + i, 40)}" for i in range(2, 30))


def test_short_notices_and_clean_documents_stay(spark):
    rows = [(i, f"{prose(i, 40)}\nAll rights reserved.") for i in range(5)]
    assert texts(spark, rows) == dict(rows)


def test_notices_of_different_documents_are_no_passage(spark):
    a, b = prose(1, 12), prose(2, 12)
    rows = [(1, f"{prose(3, 40)}\n{a}"), (2, f"{b}\n{prose(4, 40)}"), (3, f"{prose(5, 40)}\n{a}\n{b}\n{prose(6, 40)}")]
    assert texts(spark, rows) == dict(rows)


def test_a_passage_goes_whole_though_its_lines_were_first_held_apart(spark):
    a, b, c, d = (prose(i, 11) for i in range(1, 5))
    apart = [(i, f"{prose(10 + i, 40)}\n{line}") for i, line in enumerate((a, b, c, d))]
    passage = "\n".join((a, b, c, d))
    out = texts(spark, [*apart, (8, passage), (9, f"{prose(20, 40)}\n{passage}\n{prose(21, 40)}")])
    assert out == {**dict(apart), 8: passage, 9: f"{prose(20, 40)}\n{prose(21, 40)}"}


def test_full_copies_end_empty_even_if_short_or_with_repeated_lines(spark):
    song = f"{prose(1, 24)}\nla la la\n{prose(2, 24)}\nla la la"
    out = texts(spark, [(1, song), (2, song), (3, "two words"), (4, "two words")])
    assert out == {1: song, 2: "", 3: "two words", 4: ""}


def test_blank_lines_do_not_end_a_passage(spark):
    a, b = prose(1, 12), prose(2, 12)
    out = texts(spark, [(1, f"{a}\n{b}"), (2, f"start of mine\n{a}\n\n{b}")])
    assert out[2].split() == ["start", "of", "mine"]


def test_large_ids_beside_a_missing_one(spark):
    passage = prose(50, 60)
    out = texts(spark, [(None, f"{passage}\nfirst"), (LARGE_ID, f"{passage}\nsecond"), (LARGE_ID + 1, f"{passage}\nthird")])
    assert out == {None: f"{passage}\nfirst", LARGE_ID: "second", LARGE_ID + 1: "third"}


def test_alignment_keeps_moved_lines():
    # Lines 10, 11 and 12 stand in order in the earlier document; 13 stands before them there.
    assert aligned_lines([0, 1, 2, 3], [10, 11, 12, 13], [1] * 4, [5, 6, 7, 2]) == {0, 1, 2}


def test_odd_rows_empty_table_and_clashing_columns(spark):
    rows = odd_documents()
    out = delete_repeated_lines(clashing(documents(spark, rows), "doc", "removed", "n_removed", "row"))
    got = {(r.doc_id, r.text) for r in out.collect()}
    assert out.count() == len(rows) and {"doc", "removed", "row"} <= set(out.columns)
    assert {(2, None), (3, ""), (7, "one two"), (8, ""), (5, prose(3, 70))} <= got
    assert delete_repeated_lines(documents(spark, [])).collect() == []
