"""Small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row score kept digest keep_id class_id spans topic n_tokens ids draw cell label group payload lang_pred "
    "probability selected copy blob_id _whole_text _salt odd.name"
).split()
SYLLABLES = {
    "aa": "th er on an re he in ed nd ing".split(),
    "bb": "sch ung keit ge ver ü ß ein lich tz".split(),
    "cc": "ción ado ñ os ll que í ez ar mente".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def edge_case_rows() -> list[dict]:
    """Build rows with nulls in each column, empty, unusual and very long texts, a duplicate row and a duplicate id."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\n"),
        document(4, "12 + 34 = ?"),
        document(5, "😀 \x00 İß é   中文 <|endoftext|>", lang=None, source=None),
        document(6, generate_text(6, 400_000)),
        document(7, generate_text(7, 60)),
        document(7, generate_text(7, 60)),
        document(8, generate_text(8, 60, "bb"), "bb"),
        document(8, generate_text(9, 60, "bb"), "bb"),
        document(None, generate_text(10, 60)),
        document(None, None, None, None),
        document(-(2**63), generate_text(11, 60)),
        document(2**63 - 1, generate_text(11, 60)),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
