import random

from lakeq.llm import quotes, tokens
from lakeq.operators.components import connected_components
from tests.llm.cases import LARGE_ID, clashing, documents, odd_documents, prose


def test_edited_trees_count_like_a_full_encoding():
    path, draw = tokens.default_vocabulary(), random.Random(4)
    alphabet = ["word", " and", "  ", "\n", "\n\n", "'s", "12", " été", " ", "!?", "\x1c ", "中文", " \U0001F600"]
    for seed in range(60):
        text = "".join(draw.choices(alphabet, k=draw.choice([0, 5, 900, 3000])))
        tree = tokens.TokenTree.of_text(text, path)
        for _ in range(6):
            start, removed = draw.randint(0, len(text) + 3), draw.choice([0, 1, 40, 1500])
            inserted = "".join(draw.choices(alphabet, k=draw.choice([0, 1, 30, 3000])))
            expected = text[:start] + inserted + text[start + removed:]
            text, _ = tree.edit(text, start, removed, inserted, path)
            assert text == expected
            assert tree.tokens[1] == tokens.count_tokens(text, path) and tree.chars[1] == len(text), seed


def test_recount_of_tables(spark):
    df = clashing(documents(spark, odd_documents()), "chars", "edits", "of")
    edits = spark.createDataFrame([(1, [(3, 4, "new words"), (50, 0, None)]), (2, [(9, 9, "first")]), (6, [(90_000, 5, "x")]),
                                   (99, [(0, 0, "nobody")])], f"doc_id long, edits {tokens.EDITS}")
    out = {r.doc_id: r for r in tokens.recount(df, tokens.token_trees(df), edits).collect()}
    count = lambda t: tokens.count_tokens(t, tokens.default_vocabulary())
    long = prose(4, 30_000)
    assert set(out) == {1, 2, 6}
    assert (out[2].tokens_before, out[2].n_tokens) == (0, count("first"))
    assert (out[6].tokens_before, out[6].n_tokens) == (count(long), count(long[:90_000] + "x" + long[90_005:]))
    assert out[6].chars_encoded < 3 * tokens.SEGMENT
    assert tokens.recount(documents(spark, []), tokens.token_trees(documents(spark, [])), edits).collect() == []


def test_large_ids_beside_a_missing_one(spark):
    df = documents(spark, [(None, "a"), (LARGE_ID, "b"), (LARGE_ID + 1, "c d")]).coalesce(1)
    assert {r.doc_id for r in tokens.token_trees(df).collect()} == {None, LARGE_ID, LARGE_ID + 1}


# Made-up mails.
MAILS = [
    (1, 10, 1, "Shall we meet on Friday?\nThe room is free."),
    (1, 11, 2, "Ann wrote:\n> Shall we meet on  Friday?\n> The room is free.\n\nFriday is fine."),
    (1, 12, 3, "> > Shall we meet on Friday?\n> Friday is fine.\n\nSee you there."),
    (1, 13, 4, ">> The room is free.\n> a lost message said this\nIt isn't free."),
    (1, 14, 5, "Unrelated news."),
    (2, 15, 6, "> Shall we meet on Friday?\nWhich Friday?"),
    (3, 20, 1, "The lift is broken."),
    (3, 21, 2, "Use the stairs, please."),
    (3, 22, 3, "The lift is broken.\nUse the stairs, please."),
    (3, 23, 4, "> The lift is broken.\n> Use the stairs, please.\nThanks."),
    (3, 24, 5, "The lift is broken."),
    (3, 25, 6, "> The lift is broken.\nAgain?"),
    (3, 26, 7, "> Use the stairs, please.\n> Not known\nNo."),
    (None, 16, 7, None),
    (None, 17, 8, "Hello."),
    (None, 18, 9, ">Hello.\nHello to you."),
]


def test_replies_find_their_originals(spark):
    df = spark.createDataFrame(MAILS, "channel long, message_id long, sent_at long, text string").withColumn("parent", quotes.F.lit("x"))
    out = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotes.build_conversations(df).collect()}
    assert out == {
        10: (10, None, 0, "Shall we meet on Friday?\nThe room is free."), 11: (10, 10, 1, "Friday is fine."),
        12: (10, 11, 2, "See you there."), 13: (10, 10, 1, "It isn't free."), 14: (14, None, 0, "Unrelated news."),
        15: (15, None, 0, "Which Friday?"),
        20: (20, None, 0, "The lift is broken."), 21: (21, None, 0, "Use the stairs, please."),
        22: (22, None, 0, "The lift is broken.\nUse the stairs, please."), 23: (22, 22, 1, "Thanks."),
        24: (24, None, 0, "The lift is broken."), 25: (24, 24, 1, "Again?"), 26: (21, 21, 1, "No."), 16: (16, None, 0, ""), 17: (17, None, 0, "Hello."), 18: (17, 17, 1, "Hello to you.")}
    assert quotes.build_conversations(df.limit(0)).collect() == []


def test_a_passage_that_many_messages_wrote_leads_to_the_latest(spark):
    # Made-up mails: every third one says the same, and the next quotes it.
    mails = [(1, i, i, ["Yes.", f"> Yes.\nReply {i}", f"News {i}"][i % 3]) for i in range(600)]
    df = spark.createDataFrame(mails, "channel long, message_id long, sent_at long, text string")
    parents = {r.message_id: r.parent_id for r in quotes.build_conversations(df).collect()}
    assert parents == {i: i - 1 if i % 3 == 1 else None for i in range(600)}


def test_long_runs_of_one_kind_are_counted():
    path = tokens.default_vocabulary()
    for blank in (" ", "\n", "\u3000"):
        for n in (9_999, 10_000, 10_001, 40_000):
            for text in (f"a{blank * n}b", f"a{blank * n}", f"{blank * n}!"):
                assert tokens.count_tokens(text, path) == len(tokens._encodings(path)[0].encode_ordinary(text))
    for sign in (" ", "a", "!", "7"):
        tree = tokens.TokenTree.of_text(sign * 1_000_000, path)
        text, _ = tree.edit(sign * 1_000_000, 500_000, 3, "new words", path)
        assert tree.tokens[1] == tokens.count_tokens(text, path) and tree.chars[1] == len(text)


def test_components_of_paths_stars_and_loops(spark):
    draw = random.Random(2)
    path = list(range(100, 160))
    draw.shuffle(path)
    edges = [*zip(path, path[1:], strict=False), *((7, i) for i in range(8, 40)), (1, 1), (3, 2), (2, 3)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(101, 160), 100), **dict.fromkeys(range(8, 40), 7), 3: 2}
