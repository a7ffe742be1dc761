"""A hash-bucketed Parquet layout that supports key lookups without a full table scan.

Keys are hashed into bucket directories, and rows are range-sorted within each one. A lookup prunes to the matching
buckets, then uses Parquet statistics to skip other keys. Partitioning directly by key would create a small file for
every misspelt code, and partition type inference would conflate ``0417`` with ``417``. Directory names such as
``3-of-200`` encode the bucket count, so readers need no configuration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.scale.series import RangeShuffle, by_range
from assaylens.sources.folders import list_child_names
from assaylens.sources.tables import table_writer

BUCKETS_SETTING = "spark.assaylens.tableBuckets"
_BUCKET, _OF = "layout_bucket", "-of-"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at ``path``, bucketed by the string columns in ``key``."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        already_ranged: bool = False,
        shuffle: RangeShuffle = by_range,
    ) -> None:
        """Overwrite the table. ``order_by`` sorts rows within each key and spreads skewed keys across files.

        The bucket count is ``spark.assaylens.tableBuckets``, defaulting to the number of shuffle partitions. Set
        ``already_ranged`` to skip the shuffle if ``df`` is already range-partitioned by key and ``order_by``.
        """
        num_buckets = self._wanted_count()
        bucketed_df = df.withColumn(_BUCKET, _compute_bucket(self.key, num_buckets))
        sort_cols = [_BUCKET, *self.key, *order_by]
        sorted_df = (
            bucketed_df if already_ranged else shuffle(bucketed_df, sort_cols)
        ).sortWithinPartitions(*sort_cols)
        writer = table_writer(sorted_df).option("partitionOverwriteMode", "static")
        writer.partitionBy(_BUCKET).parquet(self.path)
        if not self._stored_count():
            # An empty partitioned write produces no data files, but readers need one to infer the schema.
            df.limit(0).write.parquet(f"{self.path}/{_BUCKET}=0{_OF}{num_buckets}")

    def ranged(
        self, df: DataFrame, order_by: Sequence[str], shuffle: RangeShuffle = by_range
    ) -> DataFrame:
        """Range-partition ``df`` as :meth:`replace` would, so it can be written with ``already_ranged=True``."""
        bucketed_df = df.withColumn(
            _BUCKET, _compute_bucket(self.key, self._wanted_count())
        )
        return shuffle(bucketed_df, [_BUCKET, *self.key, *order_by]).drop(_BUCKET)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._files().drop(_BUCKET)

    def fetch(self, *key_values: str) -> DataFrame:
        """Return the rows matching a single key."""
        bucket = _compute_bucket(
            [F.lit(value) for value in key_values], self._stored_count()
        )
        df = self._files().where(F.col(_BUCKET) == bucket)
        for name, value in zip(self.key, key_values, strict=True):
            df = df.where(F.col(name) == value)
        return df.drop(_BUCKET)

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        buckets_df = keys_df.select(
            _compute_bucket(self.key, self._stored_count())
        ).distinct()
        return (
            self._files()
            .where(F.col(_BUCKET).isin([name for (name,) in buckets_df.collect()]))
            .drop(_BUCKET)
        )

    def _files(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _wanted_count(self) -> int:
        return int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _stored_count(self) -> int:
        bucket_dirs = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(_BUCKET)
        )
        return int(next(bucket_dirs, "0").rpartition(_OF)[2])


def _compute_bucket(key_cols: Sequence[Column | str], num_buckets: int) -> Column:
    return F.concat(
        F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("string"),
        F.lit(f"{_OF}{num_buckets}"),
    )
