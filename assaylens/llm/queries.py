"""Named queries that run each corpus operator on the full tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.exact_dedup import ExactDuplicates
from assaylens.llm.language import LanguageTagger
from assaylens.llm.mixing import Mixture, profile_documents, tempered_targets
from assaylens.llm.near_dedup import NearDuplicates
from assaylens.llm.pii import PiiDetector
from assaylens.llm.pii_examples import generate_synthetic_examples
from assaylens.llm.pii_patterns import BASE_PATTERNS
from assaylens.llm.prefix_forest import PrefixForestIndex
from assaylens.llm.quality import QualityClassifier
from assaylens.llm.secret_ledger import BASE_RULES, SecretLedger
from assaylens.llm.spans import format_spans
from assaylens.llm.token_store import TokenStore, WordEncoder
from assaylens.scale.workspace import materialize, resolve_output_folder
from assaylens.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
HIGH_QUALITY_SCORE = 0.7
NEIGHBOURS, QUERY_EVERY = 20, 20

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling probabilities that rebalance sources, languages and topics at a 50% token budget."""
    profiles = materialize(profile_documents(_documents(spark, data_dir)))
    return (
        Mixture.fit(profiles, tempered_targets(profiles)).apply(profiles).drop("draw")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Later runs with the same ``output_dir`` are incremental."""
    ledger = SecretLedger(
        spark, f"{resolve_output_folder(spark, output_dir, 'secrets')}/secret_ledger"
    )
    kinds = [rule.kind for rule in BASE_RULES]
    findings = ledger.scan(_documents(spark, data_dir))
    return _span_report(
        findings.withColumn(
            "base_spans", F.filter("spans", lambda span: span.kind.isin(kinds))
        ),
        kinds,
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PrefixForestIndex.build(
        embeddings,
        f"{resolve_output_folder(spark, output_dir, 'neighbours')}/prefix_forest",
    )
    return index.search(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalized text."""
    dedup_results = ExactDuplicates.within(_documents(spark, data_dir)).marks()
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset, token count and checksum."""
    store = TokenStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'tokens')}/token_store"
    )
    encoder = WordEncoder(tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    store.write(_documents(spark, data_dir), encoder, END_OF_DOCUMENT_ID)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a quarter of the labels held out, then score every document."""
    docs = _documents(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = classifier.score(docs, ["doc_id", is_held_out.alias("held_out")])
    return scored.withColumn(
        "predicted", (F.col("score") >= HIGH_QUALITY_SCORE).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger with a third of the documents held out, then predict every document's language."""
    docs = _documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    tagger = LanguageTagger.fit(docs.where(~is_held_out))
    return tagger.identify(docs, ["doc_id", is_held_out.alias("held_out")]).drop(
        "segments"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, using a detector trained on synthetic examples injected into the corpus text."""
    docs = _documents(spark, data_dir)
    findings = PiiDetector.fit(generate_synthetic_examples(docs)).detect(docs)
    return _span_report(findings, [pattern.kind for pattern in BASE_PATTERNS])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates as connected components, using a similarity threshold of 0.8 on five-word shingles."""
    return NearDuplicates().classes(_documents(spark, data_dir))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    encoding = BytePairEncoding.from_file(
        tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return encoding.round_trip(_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _fold_id(fold_count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % fold_count


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span counts by kind, a hash of its base spans, and all its spans as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans("spans").alias("spans"),
    )
