import pytest

import corpus_pipeline
from tests.llm.support import documents, fold, generate_text, write_table
from tests.support.tables import assert_same_rows, make_df

# A made-up insult.
TOXIC_SUFFIX = " snorkwit snorkwit snorkwit"


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    clean = [
        (n, generate_text(n, 150), "en", "small" if n % 4 == 0 else "large")
        for n in range(200)
    ]
    toxic = [(200 + n, generate_text(200 + n, 150) + TOXIC_SUFFIX) for n in range(20)]
    low_quality = [
        (300, "too short"),
        (301, generate_text(301, 150).replace(" ", "### ")),
    ]
    duplicates = [(400, generate_text(1, 150)), (401, generate_text(2, 145))]
    data_dir = tmp_path_factory.mktemp("planted")
    labels = make_df(
        spark, [(n, int(n >= 200)) for n in range(100, 212)], "doc_id bigint, toxic int"
    )
    write_table(labels, data_dir, "labels")
    return write_table(
        documents(spark, clean + toxic + low_quality + duplicates),
        data_dir,
        "documents",
    )


def test_each_stage_removes_expected_documents(spark, planted_dir, tmp_path):
    docs = input_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        ids_before = {row.doc_id for row in docs.collect()}
        assert docs.schema == input_df.schema
        docs = spark.read.parquet(
            f"{write_table(stage(spark, docs, planted_dir), tmp_path, name)}/{name}.parquet"
        )
        removed_ids[name] = ids_before - {row.doc_id for row in docs.collect()}

    assert removed_ids["toxicity"] == set(range(200, 220))
    assert (
        removed_ids["quality"],
        removed_ids["near_duplicates"],
        removed_ids["encoding"],
    ) == ({300, 301}, {400, 401}, set())
    small_source_removals = sum(doc_id % 4 == 0 for doc_id in removed_ids["mixing"])
    assert (
        60 < len(removed_ids["mixing"]) < 100
        and small_source_removals < len(removed_ids["mixing"]) / 4
    )
    assert all(row.n_tokens == len(row.token_ids) >= 150 for row in docs.collect())
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), docs)


def test_toxicity_stage_trains_on_all_folds(spark, tmp_path):
    docs = documents(
        spark,
        [generate_text(n, 100) + TOXIC_SUFFIX * (fold(n, 5) == 0) for n in range(60)],
    )
    write_table(
        docs.selectExpr("doc_id", "int(text LIKE '%snorkwit%') AS toxic"),
        tmp_path,
        "labels",
    )
    filtered_df = corpus_pipeline.remove_toxic(
        spark, docs, write_table(docs, tmp_path, "documents")
    )
    assert_same_rows(filtered_df, docs.filter("text NOT LIKE '%snorkwit%'"))


def test_job_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("keep")
        return (
            docs.filter("raise_error('stopped') IS NULL")
            if calls.count("keep") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("keep", fail_once)]
    )
    write_table(make_df(spark, [], "doc_id bigint, toxic int"), tmp_path, "labels")
    argv = [
        write_table(documents(spark, ["a", "b", "c"]), tmp_path, "documents"),
        str(tmp_path / "output"),
    ]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["drop", "keep", "keep"]

    documents(spark, [(3, "d")]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(argv)
    reported_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_counts == [
        ["drop", "2"],
        ["keep", "2"],
        ["drop", "3"],
        ["keep", "3"],
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, planted_dir)
    if name == "encoding":
        assert (
            result.filter("n_tokens = size(token_ids) AND decoded = 'own'").count()
            == odd_docs.count()
        )
        assert set(result.columns) ^ set(odd_docs.columns) == {"text", "decoded_sha256"}
    else:
        assert result.columns == odd_docs.columns and set() < set(
            result.collect()
        ) <= set(odd_docs.collect())
    assert stage(spark, no_docs, planted_dir).collect() == []
