"""End-to-end tests that chain corpus CLI commands through their saved outputs. All PII and credentials are fake."""

import json

import pytest

from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.cli import main
from assaylens.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE, tokenizer_path
from assaylens.llm.token_store import TokenStore
from tests.builders import collect_tuples
from tests.llm.corpus import document, documents, numbered, generate_text


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


def read(spark, path, *columns):
    return sorted(collect_tuples(spark.read.parquet(str(path)), *columns))


def test_saved_tagger_labels_documents_without_lang_column(
    spark, tmp_path, run, stored
):
    train_df = documents(
        spark,
        [
            document(n, generate_text(n, 100, lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 10)
        ],
    )
    unlabeled_df = numbered(
        spark, [generate_text(50, 40, "bb"), "12 34", generate_text(51, 40)]
    ).select("doc_id", "text")
    assert run("train-languages", stored("known", train_df), tmp_path / "model") == 0
    assert (
        run(
            "filter-languages",
            stored("fresh", unlabeled_df),
            tmp_path / "model",
            tmp_path / "out",
        )
        == 0
    )
    assert read(spark, tmp_path / "out", "doc_id", "lang") == [(0, "bb"), (2, "aa")]
    assert (
        run(
            "filter-quality", tmp_path / "fresh", tmp_path / "model", tmp_path / "other"
        )
        == 1
    )


def test_saved_classifier_drops_low_quality_documents(spark, tmp_path, run, stored):
    # Every other text is corrupted on purpose.
    docs_path = stored(
        "docs",
        numbered(
            spark,
            [
                generate_text(n, 40).replace(" ", " | " if n % 2 else " ")
                for n in range(30)
            ],
        ),
    )
    labels_path = stored(
        "labels", spark.range(20).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    )
    assert run("train-quality", docs_path, labels_path, tmp_path / "model") == 0
    assert run("filter-quality", docs_path, tmp_path / "model", tmp_path / "out") == 0
    assert read(spark, tmp_path / "out") == read(spark, docs_path)[::2]


def test_saved_detector_redacts_pii_and_preserves_other_data(
    spark, tmp_path, run, stored
):
    train_path = stored(
        "known", numbered(spark, [generate_text(seed, 20) for seed in range(50)])
    )
    docs_path = stored(
        "docs", numbered(spark, ["write to ann@example.org now", None, "nothing here"])
    )
    assert run("train-redaction", train_path, tmp_path / "model") == 0
    assert run("redact", docs_path, tmp_path / "model", tmp_path / "out") == 0
    expected = [
        (0, "write to [EMAIL] now", "web"),
        (1, None, "web"),
        (2, "nothing here", "web"),
    ]
    assert read(spark, tmp_path / "out", "doc_id", "text", "source") == expected


def test_batch_is_deduplicated_against_all_previous_batches(
    spark, tmp_path, run, stored
):
    batches = {
        "first": {1: "a"},
        "second": {2: "b"},
        "third": {3: "a", 4: "b", 5: "c", 6: "c"},
    }
    first, second, third = (
        stored(name, documents(spark, map(document, texts, texts.values())))
        for name, texts in batches.items()
    )
    assert run("index-digests", first, tmp_path / "one") == 0
    assert (
        run("index-digests", second, tmp_path / "two", "--extend", tmp_path / "one")
        == 0
    )
    assert run("drop-copies", third, tmp_path / "out", "--index", tmp_path / "two") == 1
    assert (
        run(
            "drop-copies",
            third,
            tmp_path / "out",
            "--index",
            tmp_path / "two",
            "--history",
            first,
            second,
        )
        == 0
    )
    assert read(spark, tmp_path / "out", "doc_id") == [(5,)]


def test_near_dedup_mix_and_encode_pipeline(spark, tmp_path, run, stored):
    text = generate_text(1, 100)
    ranks_path = tokenizer_path(BYTE_RANKS_FILE)
    rows = [
        document(1, text),
        document(2, f"{text} more"),
        document(3, generate_text(3, 100, "bb"), "bb"),
    ]
    (tmp_path / "targets.json").write_text(json.dumps({"lang": {"bb": 0, "*": 1}}))
    deduped_path = tmp_path / "unique"
    mixed_path = tmp_path / "mixed"
    assert (
        run("drop-near-copies", stored("docs", documents(spark, rows)), deduped_path)
        == 0
    )
    assert (
        run(
            "mix",
            deduped_path,
            mixed_path,
            "--targets",
            tmp_path / "targets.json",
            "--budget",
            1,
        )
        == 0
    )
    assert run("encode", mixed_path, ranks_path, tmp_path / "ids") == 0
    decoded_df = BytePairEncoding.from_file(ranks_path).decode(
        spark.read.parquet(f"{tmp_path}/ids")
    )
    assert collect_tuples(decoded_df) == [(1, text.encode())]
    assert (
        run(
            "write-tokens",
            mixed_path,
            tokenizer_path(WORD_TOKENIZER_FILE),
            tmp_path / "tokens",
            "--end-id",
            1,
        )
        == 0
    )
    assert collect_tuples(
        TokenStore(spark, f"{tmp_path}/tokens").read(), "doc_id", "start"
    ) == [(1, 0)]


def test_scan_secrets_reports_only_locations_with_secrets(spark, tmp_path, run, stored):
    docs_path = stored("docs", numbered(spark, ["plain", "password = invented123"]))
    assert (
        run(
            "scan-secrets",
            docs_path,
            tmp_path / "ledger",
            tmp_path / "out",
            "--location",
            "source",
            "doc_id",
        )
        == 0
    )
    assert read(spark, tmp_path / "out", "source", "doc_id") == [("web", 1)]


def test_search_vectors_queries_saved_index(spark, tmp_path, run, stored):
    vectors_path = stored(
        "vectors",
        spark.range(1, 4).selectExpr(
            "id AS vec_id", "array(double(id), 1D) AS embedding"
        ),
    )
    assert run("index-vectors", vectors_path, tmp_path / "index") == 0
    assert (
        run(
            "search-vectors",
            vectors_path,
            tmp_path / "index",
            tmp_path / "out",
            "--neighbours",
            1,
        )
        == 0
    )
    assert read(spark, tmp_path / "out", "query_id", "vec_id", "score") == [
        (1, 3, 4),
        (2, 3, 7),
        (3, 2, 7),
    ]


def test_existing_output_directory_is_not_overwritten(spark, run, stored, capsys):
    docs_path = stored("docs", numbered(spark, ["kept"]))
    assert run("encode", docs_path, tokenizer_path(BYTE_RANKS_FILE), docs_path) == 1
    assert "already exists" in capsys.readouterr().err
    assert read(spark, docs_path, "text") == [("kept",)]
