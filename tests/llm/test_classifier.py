import pytest

from lakeq.llm import classifier
from tests.llm.cases import clashing, documents, odd_documents, prose


def marked(seed, n_words):
    """Made-up junk: words with signs behind them."""
    return " ".join(w + "%%%" for w in prose(seed, n_words).split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (marked if i % 4 == 0 else prose)(i, 20 + i % 200)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(240)] + [(3, None), (None, 1)], "doc_id long, quality int")
    return classifier.fit(documents(spark, rows), labels)


def test_unseen_documents_are_told_apart(spark, model):
    rows = [(i, (marked if i % 2 else prose)(i, 30 + i % 90)) for i in range(1000, 1060)]
    scores = {r.doc_id: r.score for r in classifier.score(documents(spark, rows), model).collect()}
    assert max(scores[i] for i in scores if i % 2) < 0.5 < min(scores[i] for i in scores if not i % 2)


def test_scores_equal_the_sum_over_all_pairs(spark, model):
    rows = model.transform(classifier._inputs(documents(spark, [(1, prose(1, 12)), (2, marked(2, 9))]), classifier.ClassifierRules()))
    machine = model.stages[-1]
    factors, linear = machine.factors.toArray(), machine.linear.toArray()
    for row in rows.collect():
        x = list(zip(row.features.indices, row.features.values, strict=True))
        pairs = sum(a * b * (factors[i] @ factors[j]) for n, (i, a) in enumerate(x) for j, b in x[n + 1:])
        assert row.rawPrediction[1] == pytest.approx(machine.intercept + sum(linear[i] * a for i, a in x) + pairs)


def test_odd_rows_and_clashing_columns(spark, model):
    docs = clashing(documents(spark, odd_documents()), "score", "words", "features", "probability", "meta.tag")
    rows = classifier.score(docs, model).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in odd_documents())
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.words == (None if r.doc_id is None else str(r.doc_id)) == r["meta.tag"] for r in rows)
    assert len({r.score for r in rows if r.doc_id == 5}) == 1


def test_without_labels_or_documents(spark, model):
    docs, labels = documents(spark, [(1, "a b")]), spark.createDataFrame([], "doc_id long, quality int")
    assert classifier.fit(docs, labels) is None
    assert [r.score for r in classifier.score(docs, None).collect()] == [0.5]
    assert classifier.score(docs.limit(0), model).count() == 0


def test_held_out_labels_are_never_learnt(spark, tmp_path):
    # Made-up labels: the held-out ones are all turned round, which must not change a score.
    rows = [(i, (marked if i % 3 == 0 else prose)(i, 40)) for i in range(90)]
    docs = documents(spark, rows)
    scores = []
    for turned in (0, 1):
        folder = f"{tmp_path}/{turned}"
        docs.write.parquet(f"{folder}/documents.parquet")
        labels = docs.selectExpr("doc_id", "CAST(doc_id % 3 > 0 AS INT) AS quality").withColumn("held", classifier.held_out())
        labels.selectExpr("doc_id", f"IF(held AND {turned} = 1, 1 - quality, quality) AS quality").write.parquet(f"{folder}/labels.parquet")
        result = classifier.scored_documents(spark, folder).collect()
        scores.append({r.doc_id: round(r.score, 6) for r in result})
        assert all(r.predicted == int(r.score >= 0.7) for r in result) and {r.held_out for r in result} == {True, False}
    assert scores[0] == scores[1] and len(scores[0]) == 90
