"""From raw documents to token ids: language filter, exact and near de-duplication, mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.exact_dedup import ExactDuplicates
from assaylens.llm.language import LanguageTagger, drop_unidentified
from assaylens.llm.mixing import mix
from assaylens.llm.near_dedup import NearDuplicates
from assaylens.llm.queries import BYTE_RANKS_FILE, tokenizer_path
from assaylens.scale.workspace import resolve_output_folder
from assaylens.session import build_session
from assaylens.sources.folders import (
    list_child_names,
    is_complete,
    writer_with_success_marker,
)
from assaylens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or are not at least half in one language. Fill in a null ``lang``."""
    return drop_unidentified(docs, LanguageTagger.fit(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping one row with the smallest ``doc_id``."""
    return ExactDuplicates.within(docs).survivors()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Rows with a null id are retained."""
    return NearDuplicates().survivors(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. Null is a distinct source or language."""
    return mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, returning ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``. Null text has no tokens."""
    return BytePairEncoding.from_file(tokenizer_path(BYTE_RANKS_FILE)).encode(
        docs, ["doc_id", "lang", "source"]
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's stored output.

    Each stage writes a new Parquet table to ``<output_dir>/<name>``, which the next stage reads. To ``resume`` an
    interrupted run, pass the same documents and output folder: completed stages are skipped. Partial output is
    left in place, and the stage reruns into ``<name>.2`` or the next available suffix.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            _resolve_stage_path(spark, folder, name) if resume else f"{folder}/{name}"
        )
        if not (resume and is_complete(spark, path)):
            writer_with_success_marker(stage(spark, docs, sf_dir)).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_path(spark: SparkSession, folder: str, name: str) -> str:
    existing_names = list_child_names(spark, folder)
    candidates = (f"{name}.{attempt}" if attempt > 1 else name for attempt in count(1))
    dir_name = next(
        entry
        for entry in candidates
        if entry not in existing_names or is_complete(spark, f"{folder}/{entry}")
    )
    return f"{folder}/{dir_name}"


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run has finished",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    args = parser.parse_args()
    encoded_df = run(build_session(args.master), args.data, args.output, args.resume)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
