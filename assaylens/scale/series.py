"""Row numbers, lags and running totals within groups of any size.

``Window.partitionBy("product")`` sorts a whole product in one task. This module range-partitions rows
by both the group keys and the sort order, so a large group spans many evenly sized partitions (blocks).
Each block is processed independently, and only a few rows per block are combined to propagate values
across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize

_GLOBAL_GROUP = "_only_group"
_BLOCK = "_block"
# Row ID that increases with the sort order and is consecutive within a block.
_SLOT = "_slot"

# A function that range-partitions rows by a sort order, preserving all columns.
RangeShuffle = Callable[[DataFrame, Sequence[Column | str]], DataFrame]


def by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, shuffling entire rows. This is the default :data:`RangeShuffle`."""
    return rows.repartitionByRange(*order)


@dataclass(frozen=True)
class Series:
    """Rows in a fixed order within each group of ``keys``. Without keys, all rows form one group."""

    blocks: DataFrame
    keys: tuple[str, ...]
    block_count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        shuffle: RangeShuffle = by_range,
    ) -> "Series":
        """Sort ``rows`` into a series. ``order`` must uniquely identify each row within its group."""
        if not keys:
            # A constant key avoids Spark's unpartitioned window warning. Only block summaries move to a single task.
            rows = rows.withColumn(_GLOBAL_GROUP, F.lit(0))
            keys = [_GLOBAL_GROUP]
        # Range boundaries are sampled, so materialize to ensure that all later passes see the same blocks.
        blocks = materialize(
            shuffle(rows, [*keys, *order])
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {_BLOCK: F.spark_partition_id(), _SLOT: F.monotonically_increasing_id()}
            )
        )
        return cls(blocks, tuple(keys), max(blocks.rdd.getNumPartitions(), 1))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal columns."""
        return self.blocks.drop(_GLOBAL_GROUP, _BLOCK, _SLOT)

    def narrowed(self, *columns: str) -> "Series":
        """Select only the keys and the given columns."""
        return replace(
            self, blocks=self.blocks.select(*self.keys, *columns, _BLOCK, _SLOT)
        )

    def reversed(self) -> "Series":
        """Reverse the row order without re-sorting."""
        reversed_ids = {
            _BLOCK: self.block_count - 1 - F.col(_BLOCK),
            _SLOT: -F.col(_SLOT),
        }
        return replace(self, blocks=self.blocks.withColumns(reversed_ids))

    def joined(self, lookup: Lookup) -> "Series":
        """Inner join to a lookup with one row per group. Unmatched groups are dropped."""
        return replace(self, blocks=lookup.attach(self.blocks, salt_by=[_SLOT]))

    def numbered(self, name: str, start: int = 0) -> "Series":
        """Add consecutive row numbers within each group, beginning at ``start``."""
        block_keys = [_BLOCK, *self.keys]
        sizes = self.blocks.groupBy(*block_keys).agg(
            F.count("*").alias("_size"), F.min(_SLOT).alias("_first")
        )
        rows_before = F.zeroifnull(F.sum("_size").over(self._earlier_blocks()))
        offsets = Lookup.of(
            sizes.select(*block_keys, (rows_before - F.col("_first")).alias("_shift")),
            block_keys,
        )
        with_offsets = offsets.attach(self.blocks, salt_by=[_SLOT], match_nulls=True)
        row_number = F.col(_SLOT) + F.col("_shift") + start
        return replace(
            self, blocks=with_offsets.withColumn(name, row_number).drop("_shift")
        )

    def lagged(self, lags: Mapping[str, tuple[str, int]]) -> "Series":
        """For each ``name: (column, offset)`` entry, add ``column`` lagged by ``offset`` rows as ``name``."""
        max_offset = max(offset for _, offset in lags.values())
        # One row per partition, so the broadcast size is bounded regardless of the data.
        bounds = self.blocks.groupBy(_BLOCK).agg(
            F.min(_SLOT).alias("_first"), F.max(_SLOT).alias("_last")
        )
        with_bounds = self.blocks.join(F.broadcast(bounds), _BLOCK)
        at_start = F.col(_SLOT) < F.col("_first") + max_offset
        at_end = F.col(_SLOT) > F.col("_last") - max_offset

        # Lags for the first rows of a block depend on earlier blocks. Compute them in one extra window
        # partition (pane) that holds a copy of the first and last rows of every block.
        boundary_pane = self.block_count
        window = Window.partitionBy("_pane", *self.keys).orderBy(_SLOT)
        blocks = (
            with_bounds.withColumn("_pane", F.col(_BLOCK))
            .unionByName(
                with_bounds.where(at_start | at_end).withColumn(
                    "_pane", F.lit(boundary_pane)
                )
            )
            .repartitionById(self.block_count + 1, "_pane")
            .withColumns({name: F.lag(*lag).over(window) for name, lag in lags.items()})
            .where(at_start == (F.col("_pane") == boundary_pane))
            .drop("_pane", "_first", "_last")
        )
        return replace(self, blocks=blocks)

    def running_totals(
        self, values: Mapping[str, Column], include_current: bool = True
    ) -> "Series":
        """Add the cumulative sum of each value within its group, or 0 where there are no values to sum."""
        return self._accumulated(
            values,
            F.sum,
            lambda prefix_sum, local_sum: F.zeroifnull(prefix_sum)
            + F.zeroifnull(local_sum),
            include_current,
        )

    def running_minima(self, values: Mapping[str, Column]) -> "Series":
        """Add the cumulative minimum of each value within its group, including the current row."""
        return self._accumulated(values, F.min, F.least, include_current=True)

    def _accumulated(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        include_current: bool,
    ) -> "Series":
        block_keys = [_BLOCK, *self.keys]
        prefix_window = self._earlier_blocks()
        summaries = self.blocks.groupBy(*block_keys).agg(
            *[aggregate(values[name]).alias(name) for name in values]
        )
        # Only the first group in a block can continue from an earlier block, so at most one row
        # per partition is broadcast.
        prefix_aggs = summaries.select(
            F.when(F.count("*").over(prefix_window) > 0, F.struct(*block_keys)).alias(
                "_continued"
            ),
            F.struct(
                *[aggregate(name).over(prefix_window).alias(name) for name in values]
            ).alias("_carried"),
        ).dropna(subset="_continued")

        frame_end = Window.currentRow if include_current else -1
        local_window = (
            Window.partitionBy(*block_keys)
            .orderBy(_SLOT)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        blocks = (
            self.blocks.repartitionById(self.block_count, _BLOCK)
            .withColumns(
                {
                    name: aggregate(value).over(local_window)
                    for name, value in values.items()
                }
            )
            .join(
                F.broadcast(prefix_aggs),
                F.struct(*block_keys) == F.col("_continued"),
                "left",
            )
            .withColumns(
                {name: combine(F.col("_carried")[name], F.col(name)) for name in values}
            )
        )
        return replace(self, blocks=blocks.drop(*prefix_aggs.columns))

    def _earlier_blocks(self) -> WindowSpec:
        """Return a window over a group's preceding block summaries (at most one per partition)."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
