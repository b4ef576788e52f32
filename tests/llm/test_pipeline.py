"""Every stage of the corpus pipeline keeps clean rows, takes effect on the
others, and takes odd rows and empty tables."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean ones, insults, copies, shared lines, an address."""
    rows = []
    for i in range(400):
        own = " ".join(f"w{(i * 7919 + k * 104729) % 99991}" for k in range(40))
        text = f"{own} such a pathetic idiot" if i % 10 == 0 else own
        if i % 10 == 1:
            text += "\nthis line stands in many documents"
        if i % 50 == 2:
            text += f" write to somebody{i}@example.org"
        rows.append((i, text, "en", "ab"[i % 2], len(text)))
    rows += [(1000 + i, rows[3][1], "en", "a", rows[3][4]) for i in range(5)]
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(folder / "documents.parquet"))
    docs.where("doc_id < 1000").selectExpr("doc_id", "1 as quality", "int(doc_id % 10 = 0) as toxic").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_stages_take_effect_and_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything = ids(docs)
    assert ids(kept["toxicity"](spark, docs, tables)) == {i for i in everything if i >= 1000 or i % 10}
    lines = kept["line dedup"](spark, docs, tables)
    assert ids(lines) == everything
    assert [r.doc_id for r in lines.where("text like '%this line stands%'").collect()] == [1]
    assert lines.where("n_chars <> length(text)").count() == 0
    assert ids(kept["near dedup"](spark, docs, tables)) == {i for i in everything if i < 1000}
    private = kept["personal data"](spark, docs, tables)
    assert ids(private) == everything and private.where("text like '%@example.org%'").count() == 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, tables, odd_docs, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, odd_docs, tables)
    assert found.count() > 0 and stage(spark, no_docs, tables).count() == 0
    if name != "packing":
        assert found.columns == odd_docs.columns


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    # The copies lose their only line to the first of them. Then they are all
    # empty, and thus near duplicates of each other: one empty document stays.
    assert packed == {i for i in range(400) if i % 10} | {1000}
