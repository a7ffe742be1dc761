"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.queries import BYTE_RANKS_FILE, tokenizer_path
from tests.builders import collect_tuples
from tests.llm.corpus import SYLLABLES, document, documents, sort_rows, generate_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_applies_every_stage_and_clean_documents_pass_filters(spark, tmp_path):
    languages = list(SYLLABLES) * 40
    clean_docs = [
        document(n, generate_text(n, 150, lang), lang, "hot" if n % 4 else "small")
        for n, lang in enumerate(languages)
    ]
    bad_docs = [
        document(200, "1234 5678"),
        document(201, clean_docs[0]["text"].replace(" ", "\n")),
        document(202, clean_docs[3]["text"] + " one more"),
    ]
    documents(spark, clean_docs + bad_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = (spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGE_NAMES)
    ids_by_stage = [
        sorted(doc_id for (doc_id,) in collect_tuples(df, "doc_id")) for df in stage_dfs
    ]
    assert ids_by_stage[:3] == [
        [*range(120), 201, 202],
        [*range(120), 202],
        [*range(120)],
    ]
    assert 40 < len(ids_by_stage[3]) < 80 and ids_by_stage[4] == ids_by_stage[3]
    decoded_df = BytePairEncoding.from_file(tokenizer_path(BYTE_RANKS_FILE)).decode(
        encoded_df
    )
    assert dict(collect_tuples(decoded_df)) == {
        n: clean_docs[n]["text"].encode() for n in ids_by_stage[3]
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[:-1], ids=STAGE_NAMES[:-1]
)
def test_filter_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_docs, name, stage
):
    filtered_df = stage(spark, odd_docs, "unused")
    assert filtered_df.dtypes == odd_docs.dtypes
    assert (
        set()
        < set(collect_tuples(filtered_df.drop("lang")))
        < set(collect_tuples(odd_docs.drop("lang")))
    )


def test_encode_tokens_encodes_all_edge_case_rows(spark, odd_docs):
    encoded_df = corpus_pipeline.encode_tokens(spark, odd_docs, "unused")
    key_columns = ("doc_id", "lang", "source")
    valid_df = encoded_df.where("n_tokens = size(ids)")
    assert sort_rows(collect_tuples(valid_df, *key_columns)) == sort_rows(
        collect_tuples(odd_docs, *key_columns)
    )


def test_pipeline_handles_empty_input(spark, empty_dir):
    encoded_df = corpus_pipeline.run(spark, empty_dir)
    assert (
        encoded_df.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
        and encoded_df.isEmpty()
    )


def test_resume_reruns_only_the_failed_stage(spark, tmp_path, monkeypatch):
    started_stages = []
    conditions = {
        "first": "doc_id > 0",
        "second": "raise_error('stopped on purpose') IS NULL",
    }

    def make_stage(name):
        def filter_docs(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.where(conditions[name])

        return name, filter_docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    documents(spark, [document(doc_id, "text") for doc_id in range(3)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    partial_file = tmp_path / "out" / "second" / "part-00000.parquet"
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_text("half a file")

    conditions["second"] = "doc_id < 2"
    for _ in range(2):
        assert collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True),
            "doc_id",
        ) == [(1,)]
    assert started_stages == ["first", "second", "second"] and partial_file.exists()
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
