"""Exact deduplication against a minimal perfect hash index of previously seen texts.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space. The distinct SHA-256
digests of the history are split into shards, each with a minimal perfect hash function. A slot stores the full
digest and its canonical id, the smallest ``doc_id`` with that text. A perfect hash can also map unknown keys to
slots, so a lookup is a hit only if the full digest matches. Rows that miss the index are deduplicated among
themselves. Finally, each duplicate is verified byte for byte against the text of its canonical document.

Only distinct digests are shuffled to the shards, so each text is looked up once however many duplicates it has.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.llm.batches import (
    Batches,
    as_objects,
    add_package_to_worker_path,
    map_batches,
    shuffle_partitions,
)
from assaylens.llm.perfect_hash import NO_SLOT, PerfectHash
from assaylens.llm.texts import row_struct, sanitised_text
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize, resolve_output_folder

DIGESTS_PER_SHARD = 500_000

_SHARD = "shard bigint, bits binary, level_sizes array<bigint>, digests binary, winners array<bigint>"
_WORDS_PER_DIGEST = 4
# Matches every run of whitespace except a single space, which is already normalised.
_UNTIDY_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


class UnverifiedDuplicateError(RuntimeError):
    """Raised when a text's digest matches a canonical document whose text is missing or different."""


@dataclass(frozen=True)
class DigestIndex:
    """A persisted digest index with one row per non-empty shard."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls, history: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Index the texts in ``history`` and write the index to a new Parquet table at ``path``."""
        return cls._of_groups(
            materialize(_group_by_digest(_fingerprints(history))),
            path,
            digests_per_shard,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an existing index from ``path``."""
        shards = spark.read.schema(f"{_SHARD}, shard_count bigint").parquet(path)
        return cls(
            shards.drop("shard_count"), shards.agg(F.max("shard_count")).first()[0] or 1
        )

    def extended(
        self, new_docs: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Write a new index at ``path`` that also covers ``new_docs``, without rereading historical texts.

        Existing canonical ids take precedence, even over smaller ids. Digests are resharded to bound the shard size.
        """
        lookup_results = self._look_up(
            materialize(_group_by_digest(_fingerprints(new_docs)))
        )
        indexed = map_batches(
            self.shards.select("digests", "winners"),
            _unpack_shards,
            "digest binary, first_id bigint",
        )
        groups = indexed.union(
            lookup_results.where("NOT member").select("digest", "first_id")
        )
        return self._of_groups(materialize(groups), path, digests_per_shard)

    @classmethod
    def _of_groups(
        cls, groups: DataFrame, path: str, digests_per_shard: int
    ) -> "DigestIndex":
        spark = groups.sparkSession
        shard_count = max(
            shuffle_partitions(spark), math.ceil(groups.count() / digests_per_shard)
        )
        add_package_to_worker_path(spark)
        shards = (
            groups.withColumn("shard", _shard_id(shard_count))
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD)
        )
        shards.withColumn("shard_count", F.lit(shard_count).cast("long")).write.parquet(
            path
        )
        return cls(spark.read.schema(_SHARD).parquet(path), shard_count)

    def _look_up(self, groups: DataFrame) -> DataFrame:
        """Add ``keep_id``: the stored canonical id if the digest is a ``member`` of the index, else ``first_id``."""
        # Salt batches that are much larger than the history, and replicate each shard per salt value (``lane``).
        num_salts = max(
            math.ceil(groups.count() / self.shard_count / DIGESTS_PER_SHARD), 1
        )
        salt = F.pmod(F.hash("digest"), F.lit(num_salts))
        probes = groups.withColumns(
            {"shard": _shard_id(self.shard_count), "lane": salt}
        ).groupBy("shard", "lane")
        replicated_shards = self.shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        add_package_to_worker_path(groups.sparkSession)
        return probes.cogroup(replicated_shards.groupBy("shard", "lane")).applyInArrow(
            _probe_shard,
            "digest binary, first_id bigint, group_size bigint, keep_id bigint, member boolean",
        )


@dataclass(frozen=True)
class ExactDuplicates:
    """The result of exact duplicate detection on ``docs``.

    Null and empty texts are equal. A null ``doc_id`` is canonical only if no other id has the text. Rows with the
    same id and text count as one document: they are marked identically, and :meth:`survivors` keeps one of them.
    """

    docs: DataFrame
    _fingerprints: DataFrame
    # Digests that have multiple rows or an earlier canonical document, with ``keep_id`` and ``group_size``.
    _repeated: Lookup

    @classmethod
    def against(
        cls, docs: DataFrame, index: DigestIndex, history: DataFrame
    ) -> "ExactDuplicates":
        """Find duplicates within ``docs`` and against the indexed ``history``, whose canonical ids take precedence.

        :raises UnverifiedDuplicateError: if ``history`` does not match the index, to avoid dropping an unverified text.
        """
        fingerprints = materialize(_fingerprints(docs))
        duplicates = cls._find(
            docs, fingerprints, materialize(_group_by_digest(fingerprints)), index
        )
        duplicates._compare_texts(_select_texts(docs).union(_select_texts(history)))
        return duplicates

    @classmethod
    def within(cls, docs: DataFrame) -> "ExactDuplicates":
        """Deduplicate a table that has no index yet, keeping the smallest ``doc_id`` for each text.

        The lower half of the id range is indexed as the history, and all rows are looked up in it.
        """
        fingerprints = materialize(_fingerprints(docs))
        groups = materialize(_group_by_digest(fingerprints))
        min_id, max_id = groups.agg(F.min("first_id"), F.max("first_id")).first()
        history = groups.where(
            F.col("first_id") <= ((min_id or 0) + (max_id or 0)) // 2
        )
        index = DigestIndex._of_groups(
            history,
            resolve_output_folder(docs.sparkSession, None, "digests"),
            DIGESTS_PER_SHARD,
        )
        duplicates = cls._find(docs, fingerprints, groups, index)
        duplicates._compare_texts(_select_texts(docs))
        return duplicates

    def marks(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size`` within ``docs``, ``kept`` and binary ``digest``."""
        marked = self._repeated.attach(self._fingerprints, "left", salt_by=["doc_id"])
        keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
            F.col("keep_id")
        )
        return marked.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "digest",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows, one per new text, with all their columns."""
        rows = self.docs.select(row_struct(), "doc_id", _digest().alias("digest"))
        marked = self._repeated.attach(
            rows, "left", salt_by=["doc_id"], keys_as_in=self._fingerprints
        )
        canonical = marked.where(
            F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))
        )
        # Only canonical rows that share both id and text with another row need a shuffle to deduplicate.
        dup_digests = (
            self.marks()
            .where("kept AND group_size > 1")
            .groupBy("digest")
            .count()
            .where("count > 1")
        )
        dup_digests = Lookup.of(dup_digests.select("digest"), ["digest"])
        if dup_digests.row_count:
            unique, duplicated = (
                dup_digests.attach(canonical, how, salt_by=["doc_id"])
                for how in ("anti", "semi")
            )
            deduplicated = duplicated.groupBy("digest").agg(
                F.min_by("row", F.col("row").cast("string")).alias("row")
            )
            canonical = unique.select("row").union(deduplicated.select("row"))
        return canonical.select("row.*")

    @classmethod
    def _find(
        cls,
        docs: DataFrame,
        fingerprints: DataFrame,
        groups: DataFrame,
        index: DigestIndex,
    ) -> "ExactDuplicates":
        duplicates = index._look_up(groups).where(
            "group_size > 1 OR NOT keep_id <=> first_id"
        )
        return cls(
            docs,
            fingerprints,
            Lookup.of(duplicates.select("digest", "keep_id", "group_size"), ["digest"]),
        )

    def _compare_texts(self, texts: DataFrame) -> None:
        """Fetch duplicates and their canonical documents by id, and verify that their normalised texts match."""
        ids_to_verify = (
            self.marks()
            .where("NOT kept")
            .select(F.explode(F.array("doc_id", "keep_id")).alias("doc_id"))
        )
        id_lookup = Lookup.of(ids_to_verify.distinct(), ["doc_id"])
        fetched = id_lookup.attach(texts, "semi", salt_by=["text"], match_nulls=True)
        fetched = fetched.select(
            "doc_id", _normalised_text().alias("text"), _digest().alias("digest")
        )
        # Aggregate to distinct texts first, so a heavily duplicated text is passed downstream only once.
        variants = (
            self._repeated.attach(
                fetched, salt_by=["doc_id"], keys_as_in=self._fingerprints
            )
            .select(
                "digest",
                "text",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("is_winner"),
            )
            .groupBy("digest", "text")
            .agg(F.max("is_winner").alias("confirmed"))
        )
        if count := variants.where("NOT confirmed").count():
            raise UnverifiedDuplicateError(
                f"{count} repeated texts differ from their winners, or these cannot be found"
            )


def _normalised_text() -> Column:
    return F.regexp_replace(sanitised_text(), _UNTIDY_SPACE, " ")


def _digest() -> Column:
    return F.unhex(F.sha2(_normalised_text(), 256))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _fingerprints(docs: DataFrame) -> DataFrame:
    return _select_texts(docs).select("doc_id", _digest().alias("digest"))


def _group_by_digest(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _WORDS_PER_DIGEST)


def _build_shard(groups: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(as_objects(groups["digest"])))
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "bits": [perfect_hash.bits],
            "level_sizes": [perfect_hash.level_sizes],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(keys)], groups["first_id"].take(slot_order).combine_chunks()
            ),
        }
    )


def _unpack_shards(shards: Batches) -> Batches:
    for batch in shards:
        for digests, canonical_ids in zip(*batch.columns):
            slot_digests = [key.tobytes() for key in _digests_to_keys(digests.as_py())]
            yield pa.record_batch(
                {"digest": slot_digests, "first_id": canonical_ids.values}
            )


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    is_member = np.zeros(groups.num_rows, bool)
    keep_ids = groups["first_id"]
    if shard.num_rows and groups.num_rows:
        keys = _digests_to_keys(b"".join(as_objects(groups["digest"])))
        slots = PerfectHash(
            shard["bits"][0].as_py(), shard["level_sizes"][0].as_py()
        ).slots(keys)
        is_member = (slots != NO_SLOT) & (
            _digests_to_keys(shard["digests"][0].as_py())[slots] == keys
        ).all(axis=1)
        keep_ids = pc.if_else(
            is_member, shard["winners"][0].values.take(np.maximum(slots, 0)), keep_ids
        )
    result = groups.select(["digest", "first_id", "group_size"])
    return result.append_column("keep_id", keep_ids).append_column(
        "member", pa.array(is_member)
    )
