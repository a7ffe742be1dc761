"""Skew-aware joins between a large DataFrame and a lookup table.

The lookup table is materialized once and its size is measured. A small table is broadcast to avoid a
shuffle. Otherwise both sides are shuffled, and hot keys are salted across several tasks.
When few rows match, a Bloom filter on the lookup keys excludes nearly all unmatched rows from the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from assaylens.scale.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.assaylens.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.assaylens.rowsPerTask"
_DEFAULTS = {
    BROADCAST_BYTES_SETTING: 64 * 1024 * 1024,
    ROWS_PER_TASK_SETTING: 2_000_000,
}

# Salt at most this many of the most frequent keys. Any other key has too small a share of the rows to need it.
_MAX_SALTED_KEYS = 10_000
# Key frequencies are estimated from about this many sampled rows per task's worth of rows.
_SAMPLES_PER_TASK = 200
_SLOT_BYTES = 8
_SIZE_METRIC_NAME = "lookup_size"
# Each key sets a few bits in one 64-bit word of the Bloom filter, for a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 1024


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size that can be reused across joins on ``keys``."""

    table: DataFrame
    keys: tuple[str, ...]
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``table``, collecting its row count and estimated size during the write."""
        row_bytes = sum(_estimate_field_bytes(field) for field in table.schema)
        observed = table.observe(
            _SIZE_METRIC_NAME, F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
        )
        materialized = materialize(observed)
        # Read metrics from the plan: an Observation would wait for a listener event, which a busy session may drop.
        metrics = (
            observed._jdf.queryExecution().observedMetrics().apply(_SIZE_METRIC_NAME)
        )
        return cls(materialized, tuple(keys), metrics.getLong(0), metrics.getLong(1))

    def with_table(self, table: DataFrame) -> "Lookup":
        """Return a lookup over ``table`` without measuring its size.

        ``table`` must have a subset of this lookup's keys and a similar row width, because ``row_count`` and
        ``size_bytes`` are reused as upper bounds.
        """
        return replace(self, table=table)

    def is_broadcast_to(self, df: DataFrame) -> bool:
        """Return whether :meth:`attach` uses a broadcast join, preserving the partitioning and order of ``df``."""
        return self.size_bytes <= _get_setting(df, BROADCAST_BYTES_SETTING)

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        *,
        salt_by: Sequence[str] = ("sample_id",),
        match_nulls: bool = False,
        keys_as_in: DataFrame | None = None,
        few_match: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. Its columns come first, followed by the table's non-key columns.

        :param how: ``inner``, ``left``, ``semi`` or ``anti``.
        :param salt_by: columns that identify a row, by default the measurement key. The salt is their hash, so
            partitioning is deterministic across task retries. Salting is skipped if they are all join keys.
        :param match_nulls: whether to compare join keys with null-safe equality.
        :param keys_as_in: a DataFrame with the same keys as ``df`` that is cheaper to sample for hot keys.
        :param few_match: whether most rows are expected to be unmatched. Those rows then skip the shuffle, at
            the cost of reading ``df`` twice for a ``left`` or ``anti`` join. Does not affect the result.
        """
        join_keys = [(key, match_nulls) for key in self.keys]
        if self.is_broadcast_to(df):
            return _join(df, F.broadcast(self.table), join_keys, how)
        key_source = df if keys_as_in is None else keys_as_in
        # The Bloom filter needs matching key types, because equal values of different types hash differently.
        if (
            few_match
            and df.select(*self.keys).dtypes == self.table.select(*self.keys).dtypes
        ):
            candidates, unmatched = self._screened(df)
            joined = self.attach(
                candidates,
                how,
                salt_by=salt_by,
                match_nulls=match_nulls,
                keys_as_in=key_source,
            )
            return (
                joined
                if how in ("inner", "semi")
                else joined.unionByName(unmatched, allowMissingColumns=True)
            )
        if set(salt_by) <= set(self.keys):
            return _join(df, self.table, join_keys, how)

        hot_keys = F.broadcast(materialize(_find_hot_keys(key_source, self.keys)))
        null_safe_keys = [(key, True) for key in self.keys]
        fan_out = F.coalesce("_fan_out", F.lit(1))
        salted_df = _join(df, hot_keys, null_safe_keys, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(*salt_by), fan_out)
        )
        salted_table = _join(self.table, hot_keys, null_safe_keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), fan_out - 1))
        )
        joined = _join(
            salted_df.drop("_fan_out"),
            salted_table.drop("_fan_out"),
            [*join_keys, ("_salt", False)],
            how,
        )
        return joined.drop("_salt")

    def _screened(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using the Bloom filter."""
        word_index, bitmask = self._filter_place()
        probed = df.join(
            F.broadcast(self._key_filter), word_index == F.col("_word"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
        return probed.where(might_match).drop("_word", "_bits"), probed.where(
            ~might_match
        ).drop("_word", "_bits")

    @cached_property
    def _key_filter(self) -> DataFrame:
        word_index, bitmask = self._filter_place()
        return materialize(
            self.table.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    @cached_property
    def _word_count(self) -> int:
        """Bloom filter size in words. Once capped by the broadcast threshold, the false positive rate rises."""
        max_words = _get_setting(self.table, BROADCAST_BYTES_SETTING) // (
            2 * _SLOT_BYTES
        )
        return max(min(self.row_count // _KEYS_PER_WORD, max_words), _MIN_WORDS)

    def _filter_place(self) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        offsets = (
            F.shiftright(F.hash(*self.keys), 6 * i).bitwiseAND(63)
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._word_count)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )


def compute_task_count(df: DataFrame, row_count: int) -> int:
    """Return the task count for ``row_count`` rows under the rows-per-task limit, at least the default parallelism."""
    min_tasks = -(-row_count // _get_setting(df, ROWS_PER_TASK_SETTING))
    return max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)


def _get_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _estimate_field_bytes(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        column = F.to_json(column)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(_SLOT_BYTES)
    return _SLOT_BYTES + F.zeroifnull(F.octet_length(column)).cast("long")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find keys that exceed the rows-per-task limit and the number of tasks each needs."""
    rows_per_task = _get_setting(df, ROWS_PER_TASK_SETTING)
    samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
    return (
        df.select(*keys)
        .sample(fraction=samples_per_task / rows_per_task, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_task).alias("_fan_out"))
        .where(F.col("_fan_out") > 1)
        .orderBy(F.desc("_fan_out"))
        .limit(_MAX_SALTED_KEYS)
    )


def _join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[tuple[str, bool]], how: str
) -> DataFrame:
    """Equi-join on ``(column, null_safe)`` pairs, preserving the left side's column order."""
    right_names = {key: f"_right_{key}" for key, _ in join_keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(right_names[key]))
            if null_safe
            else F.col(key) == F.col(right_names[key])
        )
        for key, null_safe in join_keys
    ]
    return left.join(right.withColumnsRenamed(right_names), condition, how).drop(
        *right_names.values()
    )
