"""The flag rate cube scales by adding tasks as the row count grows, rather than using more memory per task."""

from assaylens.plans.trends import FLAG_RATE_CUBE_SQL, flag_rate_cube
from assaylens.scale.lookup import ROWS_PER_TASK_SETTING
from tests.builders import result, write_tables
from tests.comparison import assert_matches_sql
from tests.sessions import stage_figures


def test_distinct_batch_count_parallelism_accounts_for_all_eight_grouping_sets(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    batch_ids = [None, *(f"B{i}" for i in range(299))]
    rows = [
        result(batch_id=batch, instrument_id=instrument)
        for batch in batch_ids
        for instrument in ("I-1", None)
    ]
    data_dir = write_tables(tmp_path, assay_results=rows)
    with stage_figures(session, lambda stage: stage.numCompleteTasks()) as task_counts:
        assert_matches_sql(
            flag_rate_cube(session, data_dir), FLAG_RATE_CUBE_SQL, data_dir
        )
    assert max(task_counts) >= 8 * len(rows) / 100
