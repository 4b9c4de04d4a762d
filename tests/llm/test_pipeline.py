import corpus_pipeline
from tests.llm.cases import clashing, documents, odd_documents, prose


def test_stages_keep_columns_and_clean_documents(spark, workdir):
    passage = prose(500, 60)
    rows = odd_documents() + [(i, f"{prose(i, 90)}\n{passage}") for i in range(10, 40)] + [(50, prose(10, 90))]
    documents(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == columns
        seen.append({r.doc_id: r for r in docs.collect()})
    quality, lines, unique = seen
    assert set(range(10, 40)) <= set(quality) and not {2, 3, 4, 7} & set(quality)
    assert lines[10].text.endswith(passage) and lines[11].text == prose(11, 90) and lines[11].n_chars == len(lines[11].text)
    assert 50 not in lines and set(range(10, 40)) <= set(unique)
    packed = corpus_pipeline.run(spark, workdir)
    assert set(range(10, 40)) >= {r.doc_id for r in packed.where("doc_id between 10 and 60").collect()}
    assert packed.count() > 0


def test_other_columns_pass_all_stages(spark, workdir):
    rows = [(i, f"{prose(i, 90)}\n{prose(500, 60)}") for i in range(12)]
    names = ["kept", "n_words", "n_removed", "meta.tag", "row", "word_length_now"]
    docs = clashing(documents(spark, rows), *names)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == columns
        assert all(r[name] == str(r.doc_id) for r in docs.collect() for name in names)
    assert docs.count() > 0
    documents(spark, []).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
