"""Incrementally loaded tables with idempotent, crash-safe writes.

Each load is written to its own Parquet directory and is committed only when the write completes. Retrying a load
overwrites that directory, so no rows are lost or duplicated. Earlier loads are immutable and also serve as an
audit trail.

Appended loads are also compacted into merged copies, so the number of directories read grows logarithmically with
the number of loads. Readers fall back to the individual loads if a compacted copy is missing or incomplete.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.sources.folders import (
    list_child_names,
    is_complete,
    writer_with_success_marker,
)

_PREFIX = "load="
# Spark ignores directories with a leading underscore, so reading the table root returns no duplicate rows.
_MERGED = "_merged"


@dataclass(frozen=True)
class LoadLog:
    """A log of loads under ``folder``, written in increasing ID order as either appends or full snapshots.

    Appended loads are compacted in groups of ``merge_every`` and each of its powers. Load 0 is never compacted.
    """

    spark: SparkSession
    folder: str
    merge_every: int = 16

    def loads(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed loads, optionally only those less than ``before``."""
        load_dirs = [
            name
            for name in list_child_names(self.spark, self.folder)
            if name.startswith(_PREFIX)
        ]
        load_ids = sorted(int(name.removeprefix(_PREFIX)) for name in load_dirs)
        # Loads are written sequentially, so only the last one can be incomplete.
        if load_ids and not is_complete(self.spark, self._path(load_ids[-1])):
            load_ids.pop()
        return [load_id for load_id in load_ids if before is None or load_id < before]

    def write(
        self,
        df: DataFrame,
        load_id: int | None = None,
        options: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the given load (by default the next one) and return it read back from storage."""
        if load_id is None:
            load_id = self._next_load()
        elif is_complete(self.spark, self._path(load_id + 1)):
            raise ValueError(
                f"{self.folder} is already past load {load_id}; has the stream's progress folder been lost?"
            )
        writer_with_success_marker(df).mode("overwrite").options(
            **options or {}
        ).parquet(self._path(load_id))
        return self.spark.read.schema(df.schema).parquet(self._path(load_id))

    def append(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Add a load to an append-only table using :meth:`write`, compacting earlier loads when due."""
        if load_id is None:
            load_id = self._next_load()
        written_df = self.write(df, load_id)
        # The latest load may still be retried, so only compact the loads before it.
        compaction_range = get_compaction_range(load_id - 1, self.merge_every)
        if len(compaction_range) > 1 and set(compaction_range) <= set(self.loads()):
            writer_with_success_marker(self.read(compaction_range)).mode(
                "ignore"
            ).parquet(self._merged_path(compaction_range))
        return written_df

    def append_unseen(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Append rows with new keys as the next load and return the full table. ``df`` must be unique on ``key_cols``."""
        self.append(filter_new_rows(df, self.read(), key_cols) if self.loads() else df)
        return self.read()

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        load_ids = self.loads() if load_ids is None else load_ids
        if not load_ids:
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder} yet")
        return self.spark.read.parquet(*self._fewest_paths(load_ids))

    def latest(self, default_df: DataFrame) -> DataFrame:
        """Return the latest version of a snapshot table, or ``default_df`` if there is none."""
        load_ids = self.loads()
        return self.read(load_ids[-1:]) if load_ids else default_df

    def read_or_create(self, create_snapshot: Callable[[], DataFrame]) -> DataFrame:
        """Return the latest snapshot, writing the result of ``create_snapshot`` first if there is none."""
        load_ids = self.loads()
        return self.read(load_ids[-1:]) if load_ids else self.write(create_snapshot())

    def _next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def _fewest_paths(self, load_ids: Sequence[int]) -> list[str]:
        """Return the paths covering exactly ``load_ids``, preferring compacted directories."""
        remaining_ids, paths = sorted(load_ids), []
        while remaining_ids:
            compaction_range = get_compaction_range(remaining_ids[-1], self.merge_every)
            is_range_requested = len(compaction_range) > 1 and remaining_ids[
                -len(compaction_range) :
            ] == list(compaction_range)
            if is_range_requested and is_complete(
                self.spark, self._merged_path(compaction_range)
            ):
                paths.append(self._merged_path(compaction_range))
                del remaining_ids[-len(compaction_range) :]
            else:
                paths.append(self._path(remaining_ids.pop()))
        return paths[::-1]

    def _path(self, load_id: int) -> str:
        return f"{self.folder}/{_PREFIX}{load_id}"

    def _merged_path(self, compaction_range: range) -> str:
        return f"{self.folder}/{_MERGED}/{compaction_range[0]}-{compaction_range[-1]}"


def get_compaction_range(load_id: int, base: int) -> range:
    """Return the ID range to compact, ending at ``load_id`` and sized by the highest power of ``base`` dividing it."""
    if base < 2:
        raise ValueError("Loads must be merged at least two at a time")
    length = 1
    while load_id and load_id % (length * base) == 0:
        length *= base
    return range(load_id - length + 1, load_id + 1)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``existing_df``, using a null-safe anti join on ``key_cols``."""
    return df.join(
        existing_df.select(F.struct(*key_cols).alias("_known")),
        F.struct(*key_cols) == F.col("_known"),
        "anti",
    )
