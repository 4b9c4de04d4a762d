from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeq.llm import mixing, packing, sharding
from tests.llm.cases import LARGE_ID, clashing, documents, odd_documents, prose


def filled(sizes, rules=mixing.MixRules()):
    """Targets by raising a common level until the mix is full, in small steps of resharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: rules.weights[i % len(rules.weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), sum(sizes.values()) * rules.share, set(order)
    while left > 1e-6 and open_:
        unit = left / sum(weight[s] for s in open_)
        for s in list(open_):
            more = min(unit * weight[s], rules.max_repeats * sizes[s] - target[s])
            target[s] += more
            left -= more
            if target[s] >= rules.max_repeats * sizes[s] - 1e-9:
                open_.discard(s)
    return target


def test_targets_and_copies(spark):
    sources = ["a", "B", "é", None, "zz", "a"]
    rows = [(i, prose(i, 20 + i % 30), "en", sources[i * i % 6]) for i in range(1500)]
    plan = mixing.plan_mix(documents(spark, rows))
    out = plan.collect()
    sizes, taken = Counter(), Counter()
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    expected = filled(sizes)
    assert all(r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source]) for r in out)
    assert all(taken[s] == pytest.approx(expected[s], rel=0.1) for s in sizes)
    assert all(abs(taken[s] - expected[s]) <= 2 * max(r.size for r in out if r.source == s) for s in sizes)
    assert max(r.copies for r in out) <= 2
    assert sorted(map(str, plan.collect())) == sorted(map(str, out))


def test_mix_repeats_rows_and_takes_odd_ones(spark):
    df = clashing(documents(spark, odd_documents()), "size", "copies", "row", "of", "target")
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    planned = mixing.plan_mix(df)
    assert mixed.count() == planned.agg(F.sum("copies")).first()[0]
    assert mixing.mix(documents(spark, [])).collect() == []


def test_best_fit_respects_lengths_and_shrinks():
    rules = packing.PackRules(lengths=(10, 20, 40))
    sizes = [40, 25, 15, 9, 9, 3, 1, 1, 7]
    used, final = Counter(), {}
    for size, (sequence, length, _) in zip(sizes, packing.best_fit(sizes, rules), strict=True):
        used[sequence] += size
        final[sequence] = length
    assert all(final[s] == min(n for n in rules.lengths if n >= used[s]) for s in used)
    assert sum(final.values()) <= sum(sizes) + 20


def test_pieces_give_back_the_texts(spark):
    rows = odd_documents()
    df = clashing(documents(spark, rows), "piece", "source_row")
    out = packing.pack(df, rules=packing.PackRules(batch_chars=2000)).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(out, key=lambda r: r.piece):
        texts[r.doc_id].append(r.text)
        sequences[r.sequence_id, r.sequence_length].append((r.position, r.n_words))
        assert len(r.text.split()) == r.n_words
    assert "".join(texts[6]) == prose(4, 30_000) and texts[1] == [prose(1, 80)] and len(texts[5]) == 2
    assert not {2, 3, 4} & set(texts)
    for (_, length), members in sequences.items():
        assert sum(n for _, n in members) <= length
        assert sorted(p for p, _ in members) == list(range(len(members)))
    assert packing.pack(documents(spark, [])).collect() == []


def test_packing_carries_other_columns_unchanged(spark):
    df = documents(spark, [(None, "a b"), (LARGE_ID, "c d"), (LARGE_ID + 1, "e")]).coalesce(1).select(
        "*", F.lit("2024-05-06 07:08:09.123456").cast("timestamp").alias("seen"), F.create_map(F.lit("k"), "doc_id").alias("tags"),
        F.lit("12.30").cast("decimal(9,2)").alias("price"))
    assert {str(r) for r in packing.pack(df).select(df.columns).collect()} == {str(r) for r in df.collect()}


def test_slots_have_no_gaps_and_growth_moves_rows_to_the_new_shard_only(spark):
    rows = [(i, "x") for i in range(2000)] + [(7, "x")] * 300 + [(None, None)] * 3
    df = clashing(documents(spark, rows), "row", "run", "slot")
    shards = defaultdict(list)
    for r in sharding.assign_shards(df, "doc_id", [1.0, 1.0, 2.0]).collect():
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sum(map(len, shards.values())) == len(rows)
    assert len(shards[2]) > 1.5 * min(len(shards[0]), len(shards[1]))
    moved = df.select(sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 4).alias("a"),
                      sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 5).alias("b")).where("a != b")
    assert {r.b for r in moved.collect()} == {4}
    assert sharding.assign_shards(documents(spark, []), "doc_id", [1.0, 1.0]).collect() == []
