"""Near-duplicate clustering with BagMinHash: signatures, LSH banding, candidate filtering and exact verification.

Two texts match if the weighted Jaccard similarity of their bags (multisets) of word shingles reaches a threshold.
A cluster is a connected component of the match graph.

1. Compute a signature for each text, and keep one representative of each set of texts with identical bags.
2. Bucket signatures that agree on a whole band. Within a bucket, connect them unless they agree on far too few
   components to match. This splits the corpus into small candidate groups without shuffling any text.
3. Shuffle only the bags of texts in a candidate group, and compute their exact multiset overlap.
4. Boilerplate can produce oversized buckets or candidate groups of non-matching texts. Instead of comparing those
   pairwise, repeat steps 2 and 3 with buckets keyed by their rarest shingles, one of which matching texts must share.

There are no false positives. A match exactly at the threshold is missed about once in 50,000 times, and more similar
pairs far less often.
"""

import math
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.llm.arrays import mix, hash_rows
from assaylens.llm.bag_minhash import Bags
from assaylens.llm.batches import map_texts
from assaylens.llm.group_links import JaccardLinks
from assaylens.llm.texts import row_struct
from assaylens.scale.components import connected_components
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize, materialize_as_table

# False negative rate for a pair exactly at the threshold, applied separately to banding and to candidate filtering.
_MISS_RATE = 1e-5
_SKETCH_VALUE = np.dtype("<u2")
# Limits for (bucket, candidate group). A group is oversized if more blocks of members than this don't match its anchor.
_LOOSE_BLOCKS = (1, 16)


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate search settings. ``block_bytes`` caps a task's memory per group and does not affect results.

    Words are whitespace-delimited and lowercased. A text shorter than one shingle is treated as a single shingle, and
    all texts with no words, including nulls, form one cluster. Rows with the same ``doc_id`` are one document, which
    has the matches of all its texts. Rows with a null id are not assigned a cluster and are always kept.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    components: int = 160
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self._least_agreement:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a low one needs more components"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its cluster's minimum id as ``class_id``, and ``kept`` (true if they match)."""
        joined_df = self._followers(docs).attach(
            docs.select("doc_id"), "left", salt_by=["doc_id"]
        )
        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        return joined_df.select(
            "doc_id", class_id, F.col("class_id").isNull().alias("kept")
        )

    def survivors(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the rows with the minimum ``doc_id`` in each cluster and all their columns."""
        rows = docs.select(row_struct(), "doc_id")
        return (
            self._followers(docs)
            .attach(rows, "anti", salt_by=["doc_id"])
            .select("row.*")
        )

    @property
    def band_size(self) -> int:
        """The largest band size, in components, at which a pair at the threshold almost certainly shares a bucket."""
        sizes = range(1, self.components + 1)
        return max(
            size
            for size in sizes
            if (1 - self.threshold**size) ** (self.components // size) <= _MISS_RATE
        )

    @property
    def _least_agreement(self) -> int:
        """The minimum number of signature components on which a pair at the threshold almost certainly agrees."""
        n, p = self.components, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _MISS_RATE for cdf in accumulate(binomial_pmf))

    def _followers(self, docs: DataFrame) -> Lookup:
        """Map each duplicate ``doc_id`` (any but the minimum in its cluster) to its ``class_id``."""
        texts = docs.select(F.col("doc_id").cast("long"), "text").where(
            F.col("doc_id").isNotNull()
        )
        signatures = materialize_as_table(
            map_texts(
                texts, self._sign, "bag binary, buckets array<bigint>, sketch binary"
            )
        )
        bag_counts = signatures.groupBy("bag").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
        duplicate_bags = Lookup.of(bag_counts.where("rows > 1").drop("rows"), ["bag"])
        joined_df = duplicate_bags.attach(signatures, "left", salt_by=["doc_id"])
        is_first = F.coalesce("first", "doc_id") == F.col("doc_id")
        dup_edges = joined_df.where(~is_first).select(
            F.col("doc_id").alias("node"), F.col("first").alias("neighbour")
        )

        distinct_df = joined_df.where(is_first)
        edges, oversized_dfs = self._links(
            texts, distinct_df, _band_buckets(distinct_df), *_LOOSE_BLOCKS
        )
        if oversized_dfs:
            fallback_ids = Lookup.of(
                reduce(DataFrame.union, oversized_dfs).distinct(), ["doc_id"]
            )
            buckets = self._prefix_buckets(
                fallback_ids.attach(texts, "semi", salt_by=["doc_id"])
            )
            edges = edges.union(
                self._links(texts, distinct_df, buckets, math.inf, math.inf)[0]
            )

        members = materialize(connected_components(edges.union(dup_edges)))
        canonical_ids = Lookup.of(
            members.groupBy("component").agg(F.min("node").alias("class_id")),
            ["component"],
        )
        duplicates_df = canonical_ids.attach(members, salt_by=["node"]).where(
            "node <> class_id"
        )
        return Lookup.of(
            duplicates_df.select(F.col("node").alias("doc_id"), "class_id"), ["doc_id"]
        )

    def _sign(self, texts: pa.Array) -> list[pa.Array]:
        """Compute each text's bag digest, one LSH bucket per band, and a sketch of 16 bits per signature component."""
        bags = Bags.of_shingles(texts, self.shingle_words)
        # float32 is enough to distinguish the values, and hides last-bit differences in logarithms across processors.
        values = mix(
            bags.signatures(self.components)
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        size = self.band_size
        non_empty = np.diff(bags.offsets) > 0
        n_bands = self.components // size
        buckets = hash_rows(
            values[:, : n_bands * size].reshape(-1, n_bands, size), np.arange(n_bands)
        ).view(np.int64)
        return [
            pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in bags.as_sets()
                ],
                pa.binary(),
            ),
            pa.array(list(buckets), pa.list_(pa.int64()), mask=~non_empty),
            pa.array(
                [sketch.tobytes() for sketch in values.astype(_SKETCH_VALUE)],
                pa.binary(),
            ),
        ]

    def _as_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles.view(np.int64)
            for shingles in Bags.of_shingles(texts, self.shingle_words).as_sets()
        ]

    def _prefix_buckets(self, texts: DataFrame) -> Lookup:
        """Build buckets like :func:`_band_buckets`, using exact prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

        A match must cover at least the threshold fraction of a text's shingles, say k of them. After dropping the
        k - 1 most frequent, matching texts therefore still share one. Texts left with no shared shingles are excluded.
        """
        sets_df = map_texts(
            texts,
            lambda batch: [pa.array(self._as_sets(batch))],
            "members array<bigint>",
        )
        sets_df = materialize(
            sets_df.withColumns(
                {"bag": F.xxhash64("members"), "size": F.size("members")}
            )
        )
        shingles_df = sets_df.select(
            "doc_id", "bag", "size", F.explode("members").alias("group")
        )
        rarest_first = F.sort_array(F.collect_set(F.struct("count", "group"))).alias(
            "shared"
        )
        shared_df = (
            _filter_shared_groups(shingles_df)
            .groupBy("doc_id", "bag", "size")
            .agg(rarest_first)
        )
        prefix_length = F.greatest(
            F.size("shared") + 1 - F.floor(self.threshold * F.col("size")), F.lit(0)
        )
        return _group_by_document(
            shared_df.select(
                "doc_id", F.inline(F.slice("shared", 1, prefix_length.cast("int")))
            )
        )

    def _links(
        self,
        texts: DataFrame,
        signatures: DataFrame,
        buckets: Lookup,
        max_sketch_blocks: float,
        max_bag_blocks: float,
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Filter candidates by sketch, verify them exactly, and return the edges and the ids in oversized groups."""
        sketches = buckets.attach(
            signatures.select("doc_id", "sketch"), salt_by=["doc_id"]
        ).select(
            F.explode("groups").alias("group"),
            "doc_id",
            "centrality",
            F.col("sketch").alias("payload"),
        )
        offsets = np.arange(self.components) << 8 * _SKETCH_VALUE.itemsize
        min_jaccard = self._least_agreement / (
            2 * self.components - self._least_agreement
        )
        prefilter = JaccardLinks(
            lambda data: offsets + np.frombuffer(data, _SKETCH_VALUE),
            min_jaccard,
            self.block_bytes,
        )
        candidates = prefilter.within_groups(sketches, max_sketch_blocks)

        groups = connected_components(candidates.edges).toDF("doc_id", "group")
        candidate_groups = Lookup.of(
            buckets.attach(groups, salt_by=["doc_id"]).drop("groups"), ["doc_id"]
        )
        bags = map_texts(
            candidate_groups.attach(texts, salt_by=["doc_id"]),
            lambda batch: [
                pa.array(
                    [shingles.tobytes() for shingles in self._as_sets(batch)],
                    pa.binary(),
                )
            ],
            "payload binary",
            ["group", "doc_id", "centrality"],
        )
        verifier = JaccardLinks(
            lambda data: np.frombuffer(data, np.int64), self.threshold, self.block_bytes
        )
        verified = verifier.within_groups(
            bags.where(F.length("payload") > 0), max_bag_blocks
        )
        return verified.edges, [
            result.crowded for result in (candidates, verified) if result.crowded
        ]


def _band_buckets(signatures: DataFrame) -> Lookup:
    """Map each ``doc_id`` with an LSH collision to its shared buckets (``groups``) and its ``centrality``."""
    return _group_by_document(
        _filter_shared_groups(
            signatures.select("doc_id", F.explode("buckets").alias("group"))
        )
    )


def _filter_shared_groups(memberships: DataFrame) -> DataFrame:
    """Keep the rows whose ``group`` has more than one row (a small fraction of all) and add the group's ``count``."""
    shared_groups = Lookup.of(
        memberships.groupBy("group").count().where("count > 1"), ["group"]
    )
    return shared_groups.attach(memberships, salt_by=["doc_id"])


def _group_by_document(memberships: DataFrame) -> Lookup:
    # Centrality sums bucket sizes, because the original of many near-duplicates falls in the largest buckets.
    aggregations = F.collect_set("group").alias("groups"), F.sum("count").alias(
        "centrality"
    )
    return Lookup.of(memberships.groupBy("doc_id").agg(*aggregations), ["doc_id"])
