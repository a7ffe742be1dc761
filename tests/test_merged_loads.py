"""Compaction lets appended loads be read from few directories, without dropping or duplicating rows."""

from pathlib import PurePosixPath

import pytest

from assaylens.sources.loads import LoadLog, get_compaction_range
from tests.builders import collect_tuples


def make_load_log(spark, path, num_loads: int) -> LoadLog:
    log = LoadLog(spark, str(path), merge_every=2)
    for load_id in range(num_loads):
        log.append(spark.range(load_id, load_id + 1, numPartitions=1))
    return log


def values_and_folders(df) -> tuple[list[int], set[str]]:
    input_dirs = {PurePosixPath(file).parent.name for file in df.inputFiles()}
    return sorted(value for (value,) in collect_tuples(df, "id")), input_dirs


def test_compaction_range_length_is_highest_power_dividing_load_id():
    ranges = [get_compaction_range(load_id, 4) for load_id in (0, 3, 4, 12, 16, 32)]
    assert ranges == [
        range(0, 1),
        range(3, 4),
        range(1, 5),
        range(9, 13),
        range(1, 17),
        range(17, 33),
    ]
    with pytest.raises(ValueError, match="at least two"):
        get_compaction_range(4, 1)


def test_read_uses_compacted_ranges_containing_only_requested_loads(spark, tmp_path):
    log = make_load_log(spark, tmp_path, 8)
    assert log.loads() == [*range(8)]
    assert values_and_folders(log.read()) == (
        [*range(8)],
        {"load=0", "1-4", "5-6", "load=7"},
    )
    assert values_and_folders(log.read([1, 2, 4, 6])) == (
        [1, 2, 4, 6],
        {"1-2", "load=4", "load=6"},
    )
    assert values_and_folders(spark.read.parquet(str(tmp_path)))[0] == [*range(8)]


def test_replayed_load_overwrites_its_rows_before_compaction(spark, tmp_path):
    log = make_load_log(spark, tmp_path, 3)
    for value, load_id in [(20, 2), (3, 3), (30, 3)]:
        log.append(spark.range(value, value + 1), load_id)
    assert values_and_folders(log.read()) == (
        [0, 1, 20, 30],
        {"load=0", "1-2", "load=3"},
    )


def test_incomplete_compaction_is_ignored_until_superseded_by_larger_range(
    spark, tmp_path
):
    log = make_load_log(spark, tmp_path, 4)
    (tmp_path / "_merged" / "1-2" / "_SUCCESS").unlink()
    assert values_and_folders(log.read()) == (
        [*range(4)],
        {f"load={load_id}" for load_id in range(4)},
    )
    log.append(spark.range(0))
    log.append(spark.range(5, 6))
    assert values_and_folders(log.read()) == (
        [0, 1, 2, 3, 5],
        {"load=0", "1-4", "load=5"},
    )
