"""Keyed streaming state tables whose update cost scales with micro-batch size rather than table size.

A table is stored as a changelog of inserts and retractions, each with a signed ``weight``; its current rows are those
with a positive total weight. Each load is sorted by the key's hash bucket and written in small Parquet row groups and
pages. A micro-batch pushes a predicate on its keys' buckets down to the scan, which skips all other data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.sources.loads import LoadLog, get_compaction_range

WEIGHT = "weight"
_BUCKET, _BUCKETS = "bucket", 1 << 20
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.row.count.limit": 500}
# Skip bucket predicate pushdown above this limit. The semi join on the keys returns the same rows either way.
_MAX_LISTED_BUCKETS = 10_000


@dataclass(frozen=True)
class AffectedKeys:
    """The keys affected by a micro-batch, and a predicate on their hash buckets."""

    keys: Lookup
    in_buckets: Column


@dataclass(frozen=True)
class ChangeLog:
    """A changelog-backed table under ``folder``, read and replaced by ``key``. Keys need not be unique.

    Load ids are consecutive from 0. Compaction happens on write: every eighth load merges the previous seven,
    every 64th the previous 63, and so on for the powers of ``merge_every``. A read therefore opens a logarithmic
    number of loads, and a change is rewritten a logarithmic number of times. Load 0 is never rewritten.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    merge_every: int = 8

    def touched_by(self, df: DataFrame) -> AffectedKeys:
        """Return the distinct keys in ``df``, for use with any table that has the same key columns."""
        keys = Lookup.of(df.select(*self.key).distinct(), self.key)
        if keys.row_count > _MAX_LISTED_BUCKETS:
            return AffectedKeys(keys, F.lit(True))
        buckets = (
            {bucket for (bucket,) in keys.table.select(self._bucket).collect()}
            if keys.row_count
            else {-1}
        )
        return AffectedKeys(
            keys, F.expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
        )

    def read(self, affected_keys: AffectedKeys, as_of: int) -> DataFrame:
        """Return the weighted rows for ``affected_keys`` as of load ``as_of``, inclusive."""
        changes = (
            self._log.read(self._loads_up_to(as_of))
            .where(affected_keys.in_buckets)
            .drop(_BUCKET)
        )
        changes = affected_keys.keys.attach(changes, "semi", salt_by=changes.columns)
        return _consolidate_changes(changes) if as_of else changes

    def rows(self) -> DataFrame:
        """Return the latest snapshot of the full table, without weights."""
        last_load_id = max(self._log.loads(), default=0)
        changes = self._log.read(self._loads_up_to(last_load_id))
        return (_consolidate_changes(changes) if last_load_id else changes).drop(
            _BUCKET, WEIGHT
        )

    def add(self, changes: DataFrame, load_id: int) -> None:
        """Append ``changes`` as load ``load_id``. Rows without weights are treated as inserts."""
        changes = with_default_weight(changes)
        compaction_range = get_compaction_range(load_id, self.merge_every)
        if loads_to_compact := [
            prior_id
            for prior_id in self._loads_up_to(load_id - 1)
            if prior_id in compaction_range
        ]:
            changes = changes.unionByName(
                self._log.read(loads_to_compact).drop(_BUCKET)
            )
        bucketed_df = _consolidate_changes(changes).withColumn(_BUCKET, self._bucket)
        self._log.write(
            bucketed_df.orderBy(_BUCKET, *changes.columns), load_id, _PARQUET_OPTIONS
        )

    def replace(self, affected_keys: AffectedKeys, df: DataFrame, load_id: int) -> None:
        """Replace the rows for ``affected_keys`` with ``df``. Only net changes are logged."""
        changes = with_default_weight(df)
        self.add(
            (
                changes.unionByName(
                    negate_weights(self.read(affected_keys, load_id - 1))
                )
                if load_id
                else changes
            ),
            load_id,
        )

    @property
    def _log(self) -> LoadLog:
        return LoadLog(self.spark, self.folder)

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(_BUCKETS)).cast("int")

    def _loads_up_to(self, load_id: int) -> list[int]:
        """Return the ids of the loads that together cover all changes up to and including ``load_id``."""
        return (
            [
                *self._loads_up_to(
                    get_compaction_range(load_id, self.merge_every).start - 1
                ),
                load_id,
            ]
            if load_id >= 0
            else []
        )


def with_default_weight(df: DataFrame) -> DataFrame:
    """Mark rows as inserts (weight 1) unless ``df`` already has a weight column."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, F.lit(1))


def negate_weights(changes: DataFrame) -> DataFrame:
    """Negate the weights to retract the given changes."""
    return changes.withColumn(WEIGHT, -F.col(WEIGHT))


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    columns = [name for name in changes.columns if name != WEIGHT]
    return (
        changes.groupBy(*columns)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .where(F.col(WEIGHT) != 0)
    )
