"""The scaling utilities match plain joins and windows without concentrating a skewed key in a single task."""

from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assaylens.scale.components import connected_components
from assaylens.scale.lookup import BROADCAST_BYTES_SETTING, Lookup
from assaylens.scale.ranges import sum_within_radius
from assaylens.scale.ranking import exact_quantiles, top_n_per_group, value_counts
from assaylens.scale.series import Series
from assaylens.scale.workspace import (
    LOCAL_FOLDER_VARIABLE,
    LoopState,
    run_concurrently,
    get_shared_folder,
)
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.sessions import physical_plan


def make_skewed_df(session, num_rows=600):
    """Build a DataFrame in which 50% of rows have the key "hot" and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN concat('k', id % 37) END AS key"
    return session.range(num_rows).selectExpr(
        "id", key_expr, "nullif(id * 7919 % 101 - 50, 0) AS value"
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_plain_join(spread_out, how, match_nulls):
    df = make_skewed_df(spread_out)
    lookup_df = spread_out.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k3', 3), (NULL, 4), ('unused', 5) AS facts(key, fact)"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    joined_df = Lookup.of(lookup_df, ["key"]).attach(
        df, how, salt_by=["id"], match_nulls=match_nulls
    )
    assert_same_rows(
        joined_df.toArrow(),
        df.join(lookup_df, join_condition, how).drop(lookup_df.key).toArrow(),
    )


def test_salting_distributes_hot_key_across_partitions(spread_out):
    df = make_skewed_df(spread_out, 3000)
    joined_df = Lookup.of(df.groupBy("key").count(), ["key"]).attach(
        df, "left", salt_by=["id"]
    )
    assert largest_partition_share(joined_df) < 0.35


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for width, join_strategy in {
        10: "BroadcastHashJoin",
        1000: "SortMergeJoin",
    }.items():
        lookup = Lookup.of(
            session.sql(f"SELECT 'hot' AS key, repeat('x', {width}) AS fact"), ["key"]
        )
        plan_prefix = physical_plan(
            lookup.attach(make_skewed_df(session), salt_by=["id"])
        ).split("Join")[0]
        assert f"{plan_prefix}Join".endswith(join_strategy)


@pytest.mark.parametrize(("size", "keys"), [(0, ["key"]), (9, []), (600, ["key"])])
def test_series_matches_window_functions(spread_out, size, keys):
    df = make_skewed_df(spread_out, size)
    value_col = F.col("value")
    series = (
        Series.of(df, keys, [F.desc("id")])
        .numbered("position", start=1)
        .lagged({"previous": ("value", 1), "far_back": ("id", 4)})
        .running_totals({"before": value_col}, include_current=False)
        .running_minima({"lowest": value_col})
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(value_col).over(window),
            "far_back": F.lag("id", 4).over(window),
            "before": F.coalesce(
                F.sum(value_col).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
            "lowest": F.min(value_col).over(window),
        }
    )
    assert_same_rows(series.rows.toArrow(), expected_df.toArrow())


def test_series_splits_hot_key_into_balanced_partitions(spread_out):
    assert (
        largest_partition_share(
            Series.of(make_skewed_df(spread_out, 3000), ["key"], ["id"]).rows
        )
        < 0.3
    )


def test_top_n_applies_partial_limit_before_shuffle(spread_out):
    plan = physical_plan(
        top_n_per_group(make_skewed_df(spread_out), ["key"], ["id"], 3, "rank")
    )
    assert "3, Partial" in plan.split("Exchange")[1]


def test_exact_quantiles_match_numpy(spread_out):
    df = make_skewed_df(spread_out).dropna().withColumn("value", F.col("value") / 4)
    quantiles = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    actual = collect_tuples(
        exact_quantiles(value_counts(df, ["key"], "value"), ["key"], quantiles)
    )
    groups = df.toPandas().groupby("key")["value"]
    assert {key: stats for key, *stats in actual} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))]
        )
        for key, values in groups
    }


def test_sum_within_radius_matches_range_join(spread_out):
    df = (
        make_skewed_df(spread_out)
        .dropna()
        .withColumn("place", F.col("id") * 37 % 200 - 100)
    )
    with_centres_df = df.withColumn("centre", F.when(F.col("value") > 0, F.col("id")))
    totals = sum_within_radius(
        with_centres_df, ["key"], "place", 2, {"total": F.col("value")}, "centre"
    )
    neighbours_df = df.selectExpr(
        "key", "id AS other", "value AS term", "place AS near"
    )
    pairs_df = (
        with_centres_df.dropna()
        .join(neighbours_df, "key")
        .where("abs(near - place) <= 2")
    )
    expected_df = pairs_df.groupBy("centre").agg(
        F.expr("sum(if(other = centre, 0, term)) AS total")
    )
    assert_same_rows(totals.table.toArrow(), expected_df.toArrow())


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    node_ids = [f"n{i}" for i in range(400)]
    Random(1).shuffle(node_ids)
    chain = node_ids[:200]
    star = node_ids[200:390]
    ring = node_ids[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [("alone", "alone"), ("dangling", None)]
    table = pa.table(list(map(list, zip(*edges))), names=["node", "neighbour"])
    components_df = (
        connected_components(spark.createDataFrame(table))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert sorted(
        sorted(nodes) for _, nodes in collect_tuples(components_df)
    ) == sorted(map(sorted, (chain, star, ring)))


def session_stub(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
    )


def test_shared_folder_requires_explicit_configuration(monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/scratch/local")
    assert (
        get_shared_folder(session_stub("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    )
    assert get_shared_folder(session_stub("local[2]", None)) == "/scratch/local"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn", None))
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE)
    with pytest.raises(RuntimeError, match=LOCAL_FOLDER_VARIABLE):
        get_shared_folder(session_stub("local[2]", None))


def test_loop_state_deletes_previous_checkpoint(spark):
    state = LoopState()
    first_df = state.advance(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert files and all(map(Path.exists, files))
    assert sorted(
        collect_tuples(state.advance(first_df.selectExpr("id + 1 AS id")))
    ) == [(1,), (2,), (3,)]
    assert not any(map(Path.exists, files))


@pytest.mark.parametrize(
    ("condition", "count"), [("true", 600), ("id < 0", 0), ("false", 0)]
)
def test_lookup_records_row_count_and_size_on_write(spark, condition, count):
    lookup = Lookup.of(
        make_skewed_df(spark)
        .where(condition)
        .select("id", F.lit("abc").alias("fact"))
        .orderBy("id"),
        ["id"],
    )
    assert (lookup.row_count, lookup.size_bytes) == (count, count * (8 + 8 + 3))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
