"""Approximate nearest-neighbour search by inner product with an LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted array of long random-hyperplane hashes, so vectors that share a prefix form a contiguous range.
A query first finds its longest matching prefixes in every tree. It then shortens the prefix in all trees in lockstep
and scores the new candidates. The search stops once a vector as close as the current k-th best would have been found
with the target probability (Aumüller et al., ESA 2019). The recall guarantee therefore holds for any data, and
only the cost depends on how well separated the neighbours are from the other vectors.

Vectors are hash-partitioned by id into bounded-size shards, each with its own forest, so clusters cause no skew.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylens.llm.arrays import ranges
from assaylens.llm.batches import add_package_to_worker_path

HASH_BITS = 48
_STORED = "vec_ids binary, vectors binary, strings binary, rows binary"
_SHARD = f"shard int, dimension int, {_STORED}"
_HASHED_AT_ONCE = 1024
# The search starts at the depth where the trees yield this many entries per requested neighbour.
_FIRST_ENTRIES = 8


@dataclass(frozen=True)
class Forest:
    """An in-memory LSH Forest over ``vectors``, which are sorted by ascending ``vec_ids``.

    ``strings`` stores the hashes of all trees in one sorted array, each prefixed with its tree index. ``rows`` maps
    each hash to the row index of its vector.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    strings: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vec_ids: np.ndarray, vectors: np.ndarray, trees: int) -> "Forest":
        """Build a forest by hashing and sorting the vectors."""
        order = np.argsort(vec_ids)
        vec_ids, vectors = vec_ids[order], vectors[order]
        # Append a component that gives all vectors the same norm, so a larger inner product means a smaller angle
        # (Neyshabur and Srebro, ICML 2015).
        scaled = vectors / _l2_norms(vectors).max()
        extra_component = np.sqrt(np.maximum(1 - _l2_norms(scaled) ** 2, 0))
        strings = _hash_strings(np.column_stack([scaled, extra_component]), trees).T
        rows = strings.argsort(axis=1)
        return cls(
            vec_ids,
            vectors,
            np.take_along_axis(strings, rows, 1).ravel(),
            rows.astype(np.int32).ravel(),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of each query's approximate ``k`` nearest neighbours, excluding its own id."""
        directions = (queries / _l2_norms(queries)[:, None]).astype(np.float32)
        strings = _hash_strings(np.pad(directions, ((0, 0), (0, 1))), self._trees)
        return [
            self._search_one(*query, k, recall)
            for query in zip(query_ids, queries, directions, strings)
        ]

    @property
    def _trees(self) -> int:
        return len(self.strings) // len(self.vec_ids)

    @cached_property
    def _rough(self) -> np.ndarray:
        """The vectors scaled to a maximum norm of 1, as float32."""
        return (self.vectors / _l2_norms(self.vectors).max()).astype(np.float32)

    def _search_one(
        self,
        query_id: int,
        query: np.ndarray,
        direction: np.ndarray,
        strings: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Cosines are compared in float32, so keep every candidate within rounding error of the top k.
        tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
        seen = self.vec_ids == query_id
        top_rows = np.empty(0, int)
        cosines = np.empty(0, np.float32)
        low, depth = self._descend(strings, _FIRST_ENTRIES * k)
        high = low
        while True:
            prev_low = low
            prev_high = high
            prev_seen = seen.copy()
            low, high = self._range(strings, depth)
            entries = ranges(
                np.concatenate([low, prev_high]),
                np.concatenate([prev_low - low, high - prev_high]),
            )
            seen[self.rows.take(entries)] = True
            new_rows = np.flatnonzero(seen ^ prev_seen)
            top_rows = np.append(top_rows, new_rows)
            cosines = np.append(cosines, self._rough.take(new_rows, 0) @ direction)
            kth_cosine = np.partition(cosines, -k)[-k] if len(top_rows) >= k else -1
            retained = np.flatnonzero(cosines >= kth_cosine - tolerance)
            top_rows = top_rows[retained]
            cosines = cosines[retained]
            stop_depth = self._depth_for(kth_cosine, recall)
            if depth <= stop_depth:
                break
            depth = (depth + stop_depth) // 2

        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self.vectors.take(top_rows, 0), query)
        order = np.lexsort((top_rows, -scores))[:k]
        return self.vec_ids[top_rows[order]], scores[order]

    def _descend(self, strings: np.ndarray, min_entries: int) -> tuple[np.ndarray, int]:
        """Return the query's position in each tree and the longest prefix length with ``min_entries`` total matches."""
        positions = np.searchsorted(self.strings, strings)
        radius = min_entries // self._trees + 1
        adjacent_hashes = self.strings.take(
            positions + np.arange(-radius, radius)[:, None], mode="clip"
        )
        xor_distance = np.partition(adjacent_hashes ^ strings, min_entries, axis=None)[
            min_entries
        ]
        return positions, max(HASH_BITS - int(xor_distance).bit_length(), 0)

    def _range(self, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's start and end offsets of the hashes that share a ``depth``-bit prefix with the query."""
        mask = np.uint64((1 << HASH_BITS - depth) - 1)
        return np.searchsorted(self.strings, strings & ~mask), np.searchsorted(
            self.strings, strings | mask, "right"
        )

    def _depth_for(self, cosine: float, recall: float) -> int:
        """Return the maximum depth at which a vector at this cosine collides in some tree with probability ``recall``."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        collision_probs = (
            1 - (1 - bit_collision_prob ** np.arange(1, HASH_BITS + 1)) ** self._trees
        )
        return int(np.count_nonzero(collision_probs >= recall))


@dataclass(frozen=True)
class PrefixForestIndex:
    """A persisted index table with one forest per shard.

    Input rows have a ``vec_id`` and an ``embedding``. Both queries and candidates are dropped if the id is null or
    the vector is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Vectors of different dimensions are never compared.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str,
        trees: int = 64,
        vectors_per_shard: int = 16_384,
    ) -> "PrefixForestIndex":
        """Build the index and write it to a new Parquet table at ``path``.

        Each task holds one shard in memory, so lower ``vectors_per_shard`` for high-dimensional vectors.
        """

        def build_shard(rows: pa.Table) -> pa.Table:
            forest = Forest.of(
                rows["vec_id"].to_numpy(), _embedding_matrix(rows), trees
            )
            arrays = {
                name: [getattr(forest, name).tobytes()]
                for name in ("vec_ids", "vectors", "strings", "rows")
            }
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    "dimension": rows["dimension"][:1],
                    **arrays,
                }
            )

        spark = embeddings.sparkSession
        shard_count = _partition_count(embeddings, vectors_per_shard)
        add_package_to_worker_path(spark)
        sharded = (
            _clean_embeddings(embeddings)
            .withColumn("shard", _partition_id(shard_count))
            .repartitionById(shard_count, "shard")
        )
        forests = sharded.groupBy("shard", "dimension").applyInArrow(
            build_shard, _SHARD
        )
        forests.write.options(
            compression="none", **{"parquet.enable.dictionary": False}
        ).parquet(path)
        return cls(spark.read.schema(_SHARD).parquet(path), shard_count)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PrefixForestIndex":
        """Open an existing index at ``path``."""
        shards = spark.read.schema(_SHARD).parquet(path)
        return cls(shards, (shards.agg(F.max("shard")).first()[0] or 0) + 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        queries_per_block: int = 16_384,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product, with ties broken by the smaller id. A query never matches
        its own id. Each true neighbour is found with a probability of at least ``recall``.
        """

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            query_ids, results = (
                block["vec_id"].to_numpy()[: block.num_rows * shard.num_rows],
                [],
            )
            if len(query_ids):
                results = _load_forest(shard).search(
                    query_ids, _embedding_matrix(block), k, recall
                )
            return pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": pa.array(
                        [vec_ids for vec_ids, _ in results], pa.list_(pa.int64())
                    ),
                    "score": pa.array(
                        [scores for _, scores in results], pa.list_(pa.float64())
                    ),
                }
            )

        block_count = _partition_count(queries, queries_per_block)
        blocks = (
            _clean_embeddings(queries)
            .withColumn("block", _partition_id(block_count))
            .withColumn("shard", _explode_range(self.shard_count))
        )
        shards = self.shards.withColumn("block", _explode_range(block_count))
        blocks, shards = (
            df.withColumn("tile", F.col("shard") * block_count + F.col("block"))
            .repartitionById(self.shard_count * block_count, "tile")
            .groupBy("tile", "dimension")
            for df in (blocks, shards)
        )
        add_package_to_worker_path(queries.sparkSession)
        tiles = blocks.cogroup(shards).applyInArrow(
            search_tile, "query_id bigint, vec_id array<bigint>, score array<double>"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        candidates = tiles.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    df = embeddings.select(F.col("vec_id").cast("long"), vector.cast("array<double>"))
    df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return (
        df.groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimension", F.size(vector))
    )


def _partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(rows.count() / rows_per_partition), 1)


def _partition_id(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _load_forest(shard: pa.Table) -> Forest:
    dtypes = {
        "vec_ids": np.int64,
        "vectors": np.float64,
        "strings": np.uint64,
        "rows": np.int32,
    }
    vec_ids, vectors, strings, rows = (
        np.frombuffer(shard[name][0].as_py(), dtype) for name, dtype in dtypes.items()
    )
    return Forest(vec_ids, vectors.reshape(len(vec_ids), -1), strings, rows)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, rescaling first to avoid overflow and underflow."""
    scales = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).smallest_subnormal)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def _hash_strings(directions: np.ndarray, trees: int) -> np.ndarray:
    """Hash each unit vector once per tree, as the tree index followed by one sign bit per hyperplane."""
    # Persisted indexes rely on regenerating the same hyperplanes, which NumPy guarantees for RandomState.
    planes = (
        np.random.RandomState(0)
        .standard_normal((directions.shape[1], trees * HASH_BITS))
        .astype(np.float32)
    )
    packed = np.zeros((len(directions), trees, 8), np.uint8)
    for start in range(0, len(directions), _HASHED_AT_ONCE):
        batch = slice(start, start + _HASHED_AT_ONCE)
        sign_bits = (directions[batch].astype(np.float32) @ planes > 0).reshape(
            -1, trees, HASH_BITS
        )
        packed[batch, :, 8 - HASH_BITS // 8 :] = np.packbits(sign_bits, axis=2)
    return packed.view(">u8")[..., 0] | (
        np.arange(trees, dtype=np.uint64) << np.uint64(HASH_BITS)
    )
