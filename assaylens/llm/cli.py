"""CLI for corpus preparation. Every command reads Parquet tables, and output directories must not already exist."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.exact_dedup import (
    DigestIndex,
    ExactDuplicates,
    UnverifiedDuplicateError,
)
from assaylens.llm.language import LanguageTagger, drop_unidentified
from assaylens.llm.mixing import mix
from assaylens.llm.near_dedup import NearDuplicates
from assaylens.llm.pii import PiiDetector
from assaylens.llm.pii_examples import generate_synthetic_examples
from assaylens.llm.prefix_forest import PrefixForestIndex
from assaylens.llm.quality import QualityClassifier
from assaylens.llm.queries import HIGH_QUALITY_SCORE, NEIGHBOURS
from assaylens.llm.secret_ledger import SecretLedger
from assaylens.llm.texts import row_struct
from assaylens.llm.token_store import TextEncoder, TokenStore, WordEncoder
from assaylens.scale.workspace import MissingSharedFolderError
from assaylens.session import build_session

# In a targets file, this wildcard key matches null and all unlisted values.
OTHER_VALUES = "*"

_PATHS = {
    "docs": "Parquet table with doc_id and text",
    "labels": "Parquet table with doc_id and quality, 0 or 1",
    "embeddings": "Parquet table with vec_id and embedding",
    "model": "folder of the model",
    "index": "folder of the index",
    "ledger": "folder of the ledger; give the same one to every scan",
    "ranks": "local .tiktoken file",
    "tokenizer": "local JSON file of the tokenizers library",
    "output": "new folder for the result",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, write its result DataFrame (if any) as Parquet and return the exit code."""
    options = _parser().parse_args(argv)
    try:
        result_df = options.command(spark or build_session(options.master), options)
        if result_df is not None:
            result_df.write.parquet(options.output)
    except (
        AnalysisException,
        FileNotFoundError,
        MissingSharedFolderError,
        UnverifiedDuplicateError,
        ValueError,
    ) as error:
        print(
            error.getMessage() if isinstance(error, AnalysisException) else error,
            file=sys.stderr,
        )
        return 1
    return 0


def _train_languages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a language tagger on the documents that have a lang, and save it."""
    LanguageTagger.fit(
        spark.read.parquet(options.docs), **_sample_limit_kwargs(options)
    ).save(spark, options.model)


def _filter_languages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that are mostly in one known language, and fill in a null lang."""
    tagger = LanguageTagger.load(spark, options.model)
    return drop_unidentified(
        spark.read.parquet(options.docs), tagger, options.min_score
    )


def _train_quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a quality classifier on the labelled documents, and save it."""
    docs = spark.read.parquet(options.docs)
    labels = spark.read.parquet(options.labels)
    QualityClassifier.fit(docs, labels, **_sample_limit_kwargs(options)).save(
        spark, options.model
    )


def _filter_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score documents with a saved quality classifier and keep those that meet the minimum score."""
    scored_df = QualityClassifier.load(spark, options.model).score(
        spark.read.parquet(options.docs), [row_struct()]
    )
    return scored_df.where(F.col("score") >= options.min_score).select("row.*")


def _train_redaction(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a PII detector and save it."""
    docs = spark.read.parquet(options.docs)
    examples = docs if options.labelled else generate_synthetic_examples(docs)
    PiiDetector.fit(examples, **_sample_limit_kwargs(options)).save(
        spark, options.model
    )


def _redact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the documents with their PII masked."""
    return PiiDetector.load(spark, options.model).redact(
        spark.read.parquet(options.docs)
    )


def _scan_secrets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the locations of secrets, scanning only texts that are not already in the ledger."""
    findings = SecretLedger(spark, options.ledger).scan(
        spark.read.parquet(options.docs), options.location
    )
    return findings.where(F.size("spans") > 0)


def _index_digests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or extend a digest index for deduplicating later batches."""
    docs = spark.read.parquet(options.docs)
    if options.extend:
        DigestIndex.open(spark, options.extend).extended(docs, options.index)
    else:
        DigestIndex.build(docs, options.index)


def _drop_copies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep one document per distinct text, dropping texts found in an optional index of earlier batches."""
    if bool(options.index) != bool(options.history):
        raise ValueError("--index and --history go together")
    docs = spark.read.parquet(options.docs)
    if not options.index:
        return ExactDuplicates.within(docs).survivors()
    index = DigestIndex.open(spark, options.index)
    return ExactDuplicates.against(
        docs, index, spark.read.parquet(*options.history)
    ).survivors()


def _drop_near_copies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return NearDuplicates(options.threshold, options.shingle_words).survivors(
        spark.read.parquet(options.docs)
    )


def _mix(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sample documents to match target token proportions by source, language and topic."""
    raw_targets = (
        json.loads(Path(options.targets).read_text(encoding="utf-8"))
        if options.targets
        else {}
    )
    targets = {
        dimension: {
            None if value == OTHER_VALUES else value: weight
            for value, weight in weights.items()
        }
        for dimension, weights in raw_targets.items()
    }
    return mix(spark.read.parquet(options.docs), targets, options.budget, options.seed)


def _encode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Encode each document as BPE token ids."""
    return BytePairEncoding.from_file(options.ranks).encode(
        spark.read.parquet(options.docs)
    )


def _write_tokens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the token ids of all documents as compressed binary files, ordered by doc_id."""
    encoder = (WordEncoder if options.by_word else TextEncoder)(options.tokenizer)
    TokenStore(spark, options.output).write(
        spark.read.parquet(options.docs), encoder, options.end_id
    )


def _index_vectors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index embeddings for inner product search."""
    PrefixForestIndex.build(spark.read.parquet(options.embeddings), options.index)


def _search_vectors(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the nearest indexed vectors for each of the given embeddings."""
    index = PrefixForestIndex.open(spark, options.index)
    return index.search(
        spark.read.parquet(options.embeddings), options.neighbours, options.recall
    )


def _sample_limit_kwargs(options: argparse.Namespace) -> dict[str, int]:
    return (
        {"max_training_rows": options.max_training_rows}
        if options.max_training_rows
        else {}
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaylens.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., DataFrame | None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        return subparser

    train_languages = add_command("train-languages", _train_languages, "docs", "model")
    train_quality = add_command(
        "train-quality", _train_quality, "docs", "labels", "model"
    )
    train_redaction = add_command("train-redaction", _train_redaction, "docs", "model")
    train_redaction.add_argument(
        "--labelled",
        action="store_true",
        help="learn from the table's own spans instead of planting made-up values",
    )
    for train_parser in (train_languages, train_quality, train_redaction):
        train_parser.add_argument(
            "--max-training-rows", type=int, help="the most rows to learn from"
        )

    filter_languages = add_command(
        "filter-languages", _filter_languages, "docs", "model", "output"
    )
    filter_languages.add_argument(
        "--min-score",
        type=float,
        default=0.5,
        help="least share of words in one language",
    )

    filter_quality = add_command(
        "filter-quality", _filter_quality, "docs", "model", "output"
    )
    filter_quality.add_argument("--min-score", type=float, default=HIGH_QUALITY_SCORE)

    add_command("redact", _redact, "docs", "model", "output")

    scan_secrets = add_command(
        "scan-secrets", _scan_secrets, "docs", "ledger", "output"
    )
    scan_secrets.add_argument(
        "--location",
        nargs="+",
        default=["doc_id"],
        help="columns that say where a text is",
    )

    index_digests = add_command("index-digests", _index_digests, "docs", "index")
    index_digests.add_argument(
        "--extend", help="an earlier index, whose digests the new one takes over"
    )

    exact_dedup = add_command("drop-copies", _drop_copies, "docs", "output")
    exact_dedup.add_argument("--index", help="digest index of earlier deliveries")
    exact_dedup.add_argument(
        "--history", nargs="+", help="the tables that the index was made from"
    )

    near_dedup = add_command("drop-near-copies", _drop_near_copies, "docs", "output")
    near_dedup.add_argument("--threshold", type=float, default=NearDuplicates.threshold)
    near_dedup.add_argument(
        "--shingle-words", type=int, default=NearDuplicates.shingle_words
    )

    mixing = add_command("mix", _mix, "docs", "output")
    mixing.add_argument(
        "--targets",
        help='JSON file such as {"lang": {"en": 3, "*": 1}}; tempered shares without it',
    )
    mixing.add_argument(
        "--budget", type=float, default=0.5, help="share of the tokens to keep"
    )
    mixing.add_argument("--seed", type=int, default=0)

    add_command("encode", _encode, "docs", "ranks", "output")

    tokenize = add_command("write-tokens", _write_tokens, "docs", "tokenizer", "output")
    tokenize.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    tokenize.add_argument(
        "--by-word",
        action="store_true",
        help="encode each distinct word once; for word tokenizers",
    )

    add_command("index-vectors", _index_vectors, "embeddings", "index")

    search = add_command(
        "search-vectors", _search_vectors, "embeddings", "index", "output"
    )
    search.add_argument("--neighbours", type=int, default=NEIGHBOURS)
    search.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="least chance of finding each true neighbour",
    )
    return parser
