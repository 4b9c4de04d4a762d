import random
import re
from itertools import combinations

import numpy as np

from lakeq.llm import common, neardup
from tests.llm.cases import clashing, documents, odd_documents, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Links and least connected id of each document, by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    links, least = dict.fromkeys(sets, 0), {i: i for i in sets}
    pairs = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in sets:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (least[i], links[i]) for i in sets}


def variants(seed, n, changes):
    """Copies of one text with some words exchanged."""
    draw, words = random.Random(seed), prose(seed, 120).split()
    for _ in range(n):
        own = list(words)
        for _ in range(draw.randint(0, changes)):
            own[draw.randrange(len(own))] = f"w{draw.randrange(10_000)}"
        yield " ".join(own)


def found(spark, rows, **rules):
    df = documents(spark, rows)
    classes = {bytes(r.text_key): (r.class_id, r.n_links) for r in neardup.near_duplicates(df, neardup.JoinRules(**rules)).collect()}
    keyed = df.select("doc_id", neardup._text_key().alias("k")).collect()
    return {r.doc_id: classes.get(bytes(r.k), (r.doc_id, 0)) for r in keyed}


def test_links_equal_brute_force_also_near_the_threshold(spark):
    rows = list(enumerate([*variants(1, 40, 5), *variants(2, 25, 3), *(prose(i, 50) for i in range(100, 130)),
                           "", None, "a b", "a b", "a  b", "a c", prose(7, 90), prose(7, 90)]))
    assert found(spark, rows) == brute_force(rows)


def test_groups_split_over_tasks_lose_no_link(spark):
    rows = list(enumerate(variants(3, 60, 4)))
    assert found(spark, rows, block=7) == brute_force(rows)


def test_groups_of_long_texts_are_split_by_their_differences(spark):
    rows = list(enumerate(variants(5, 40, 4)))
    members = spark.createDataFrame([(1, i, 9.0 if i < 20 else 1.0) for i in range(100)], "g int, i int, w double")
    blocks = common.pair_blocks(members, "g", "i", 10, members["w"])
    assert blocks.agg({"left": "max"}).first()[0] == 25  # 260 in blocks of 10
    pairs = blocks.alias("a").join(blocks.alias("b"), ["g", "left", "right"]).where(
        "a.i < b.i AND (left = right OR a.block != b.block)").groupBy("a.i", "b.i").count()
    assert [tuple(r) for r in pairs.groupBy("count").count().toDF("times", "pairs").collect()] == [(1, 4950)]
    assert found(spark, rows, differing=1, block=16) == brute_force(rows)


def test_a_large_group_hides_no_link_near_the_threshold(spark):
    def exchanged(seed, n_words, *places):
        words = prose(seed, n_words).split()
        return " ".join(f"x{i}" if i in places else w for i, w in enumerate(words))

    group = [exchanged(4, 500, 4 * i) for i in range(120)]
    pairs = [exchanged(seed, 184, *places) for seed in range(200, 240) for places in ((), (20, 60, 100, 140))]
    classes = found(spark, list(enumerate(group + pairs)))
    assert [classes[i][1] for i in range(120)] == [119] * 120
    assert [classes[i] for i in range(120, 200)] == [(i - i % 2, 1) for i in range(120, 200)]  # 160 of 200 shingles shared


def test_shingle_hashes_do_not_depend_on_neighbours():
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 1 << 60, n, dtype=np.uint64) for n in (3, 9, 5, 1, 20)]
    together, counts = neardup.shingles(np.concatenate(texts), np.array([len(t) for t in texts]), 5)
    alone = [neardup.shingles(t, np.array([len(t)]), 5)[0] for t in texts]
    assert counts.tolist() == [1, 5, 1, 1, 16]
    assert together.tolist() == np.concatenate(alone).tolist()


def test_one_document_of_each_group_stays(spark):
    rows = odd_documents() + [(20, next(variants(9, 1, 0))), *((21 + i, t) for i, t in enumerate(variants(9, 5, 2)))]
    out = neardup.keep_one_of_each(clashing(documents(spark, rows), "row", "text_key", "id", "node"))
    kept = sorted((r.doc_id or 0) for r in out.collect())
    assert kept == [0, 1, 2, 3, 4, 5, 6, 7, 20]
    assert {"row", "text_key", "id", "node"} <= set(out.columns)
    assert neardup.keep_one_of_each(documents(spark, [])).collect() == []
