"""Jobs that validate and load spreadsheet uploads. Each upload is accepted or rejected as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.operators.uploads import (
    ID_CONFLICT,
    LOADED,
    get_ordered_accepted_rows,
    find_cell_violations,
    determine_load_outcomes,
    with_verdicts,
)
from assaylens.operators.validation import ACCEPTED, coerce_types
from assaylens.plans.shared_sql import CHART_ORDER, UPLOAD_VALIDATION_CTES, MEASUREMENTS
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import resolve_output_folder, run_concurrently
from assaylens.schema import MEASUREMENT_COLUMNS
from assaylens.sources.loads import LoadLog
from assaylens.sources.tables import read_results, read_table, replace_table


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed, ordered rows of valid uploads, and quarantine invalid uploads in full with their verdict."""
    folder = resolve_output_folder(spark, output_dir, "validated-uploads")
    checked_df = with_verdicts(read_table(spark, data_dir, "upload_rows"))
    accepted_df, _ = run_concurrently(
        spark,
        lambda: replace_table(
            get_ordered_accepted_rows(checked_df), f"{folder}/accepted_rows"
        ),
        lambda: replace_table(
            checked_df.where(F.col("verdict") != ACCEPTED), f"{folder}/rejected_uploads"
        ),
    )
    return accepted_df


VALIDATE_UPLOADS_SQL = f"""
WITH {UPLOAD_VALIDATION_CTES}
SELECT row_id, upload_id, {MEASUREMENTS},
    row_number() OVER (PARTITION BY upload_id ORDER BY product NULLS LAST, {CHART_ORDER}) - 1 AS position
FROM typed JOIN checked USING (upload_id) WHERE verdict = 'accepted'"""


def upload_row_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid cells that labs need to correct, sorted to support reading one upload at a time."""
    violations_df = find_cell_violations(
        read_table(spark, data_dir, "upload_rows")
    ).orderBy("upload_id", "row_id")
    return replace_table(
        violations_df,
        f"{resolve_output_folder(spark, output_dir, 'upload-defects')}/upload_defects",
    )


UPLOAD_ROW_DEFECTS_SQL = f"""
WITH {UPLOAD_VALIDATION_CTES},
tested AS (
    SELECT row_id, raw.upload_id, unnest([
        ('missing_id', 'sample_id', raw.sample_id, raw.sample_id IS NULL),
        ('repeated_id', 'sample_id', raw.sample_id, repeated),
        ('invalid_value', 'test_date', raw.test_date, typed.test_date IS NULL),
        ('invalid_value', 'replicate', raw.replicate, typed.replicate IS NULL),
        ('invalid_value', 'assay_result_pct', raw.assay_result_pct, typed.assay_result_pct IS NULL),
        ('invalid_value', 'spec_lower_pct', raw.spec_lower_pct, typed.spec_lower_pct IS NULL),
        ('invalid_value', 'spec_upper_pct', raw.spec_upper_pct, typed.spec_upper_pct IS NULL),
        ('bad_spec', 'spec_lower_pct', raw.spec_lower_pct, typed.spec_lower_pct >= typed.spec_upper_pct),
        ('bad_replicate', 'replicate', raw.replicate, typed.replicate NOT BETWEEN 1 AND 20)]) AS test
    FROM upload_rows AS raw JOIN typed USING (row_id))
SELECT row_id, upload_id, test[1] AS rule, test[2] AS column_name, test[3] AS cell FROM tested WHERE test[4]"""


def append_uploads(
    results_df: DataFrame, uploads_df: DataFrame, folder: str
) -> DataFrame:
    """Append valid uploads that contain only new sample ids to ``stored_results``.

    Each run first appends any rows of ``results_df`` missing from the table, then the uploaded rows. Rows from
    rejected uploads are appended to ``refused_uploads``. Returns each upload's outcome and its row count in the
    table after the load.
    """
    spark = uploads_df.sparkSession
    results_log = LoadLog(spark, f"{folder}/stored_results")
    rejected_log = LoadLog(spark, f"{folder}/refused_uploads")
    # Widen to double because uploads may contain fractional replicate numbers such as 2.5.
    widened_df = results_df.withColumn("replicate", F.col("replicate").cast("double"))
    stored_df = results_log.append_unseen(
        widened_df.withColumn("upload_id", F.lit(None).cast("long")), "sample_id"
    )
    prior_conflicts_df = (
        rejected_log.read().where(F.col("outcome") == ID_CONFLICT)
        if rejected_log.loads()
        else uploads_df.limit(0)
    )

    outcome_lookup = Lookup.of(
        determine_load_outcomes(uploads_df, stored_df, prior_conflicts_df),
        ["upload_id"],
    )
    checked_df = outcome_lookup.attach(uploads_df, salt_by=["row_id"])
    is_loaded = F.col("outcome") == LOADED
    is_from_upload = F.col("upload_id").isNotNull()
    typed_df = coerce_types(
        checked_df.where(is_loaded).select("upload_id", *MEASUREMENT_COLUMNS)
    )
    new_rows_df = typed_df.join(stored_df.where(is_from_upload), "sample_id", "anti")
    run_concurrently(
        spark,
        lambda: results_log.append(
            stored_df.limit(0).unionByName(new_rows_df, allowMissingColumns=True)
        ),
        lambda: rejected_log.append_unseen(checked_df.where(~is_loaded), "row_id"),
    )

    row_counts_df = (
        results_log.read()
        .where(is_from_upload)
        .groupBy("upload_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    return outcome_lookup.table.join(row_counts_df, "upload_id", "left").fillna(
        0, subset="stored_rows"
    )


def append_new_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid uploads to a stored copy of the results, keeping ``sample_id`` unique."""
    uploads_df = read_table(spark, data_dir, "upload_rows")
    return append_uploads(
        read_results(spark, data_dir),
        uploads_df,
        resolve_output_folder(spark, output_dir, "appended"),
    )


APPEND_NEW_UPLOADS_SQL = f"""
WITH {UPLOAD_VALIDATION_CTES},
claims AS (
    SELECT upload_id, sample_id IN (SELECT sample_id FROM assay_results)
        OR upload_id > min(upload_id) OVER (PARTITION BY sample_id) AS clashes
    FROM upload_rows JOIN checked USING (upload_id) WHERE verdict = 'accepted'),
clashing AS (SELECT upload_id, count(*) FILTER (clashes) AS clashing_rows FROM claims GROUP BY upload_id)
SELECT upload_id,
    CASE WHEN verdict <> 'accepted' THEN 'invalid' WHEN clashing_rows > 0 THEN 'id_clash' ELSE 'loaded' END
        AS outcome,
    row_count, clashing_rows, if(outcome = 'loaded', row_count, 0) AS stored_rows
FROM checked LEFT JOIN clashing USING (upload_id)"""
