"""Chronological case files of results, corrections and investigations for flagged or investigated batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions.status import is_flagged
from assaylens.operators.analysis import Analysis, filter_batch_results
from assaylens.plans.shared_sql import ANALYSIS_CTES, IN_BATCH_TEST, labelled
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import BATCH_KEY, RESULT
from assaylens.sources.buckets import BucketedTable
from assaylens.sources.tables import read_results, read_table, replace_table

# Entry types, in tie-break order for entries with the same timestamp.
ENTRY_TYPES = ("result", "correction", "investigation")
_ENTRY_COLUMNS = (
    "entry_type",
    "sample_id",
    "record_id",
    "entry_time",
    "value_pct",
    "detail",
)


def case_files(spark: SparkSession, folder: str) -> BucketedTable:
    """Return the case file table under ``folder``. Use ``fetch(product, batch_id)`` to read one case file."""
    return BucketedTable(spark, f"{folder}/case_files", BATCH_KEY)


def store_case_files(
    labelled_results: DataFrame,
    corrections: DataFrame,
    investigations: DataFrame,
    folder: str,
) -> BucketedTable:
    """Overwrite ``case_files`` with one case file per batch that has a flagged or investigated result.

    Each case file lists the batch's results and all their corrections and investigations, valid or not, numbered by
    ``position`` from 1. Corrections do not affect labels. Flagged results with a null product or batch are written to
    ``results_without_case``. Investigations of unknown samples, or of samples with a null product or batch, are
    written to ``investigations_without_case``.
    """
    spark = labelled_results.sparkSession
    results = labelled_results.select(
        "sample_id", *BATCH_KEY, "test_date", RESULT, "qc_status"
    )
    investigated_ids = investigations.select(
        "sample_id", F.lit(True).alias("investigated")
    ).distinct()
    joined = Lookup.of(investigated_ids, ["sample_id"]).attach(results, "left")
    suspect_results = materialize(
        joined.where(is_flagged() | F.col("investigated")).drop("investigated")
    )
    case_keys = Lookup.of(
        filter_batch_results(suspect_results).select(*BATCH_KEY).distinct(), BATCH_KEY
    )
    case_results = Lookup.of(case_keys.attach(results, "semi"), ["sample_id"])
    batch_lookup = case_results.with_table(
        case_results.table.select("sample_id", *BATCH_KEY)
    )

    def to_entries(df: DataFrame, entry_type: str, *cols: Column | str) -> DataFrame:
        return df.select(*BATCH_KEY, F.lit(entry_type), "sample_id", *cols).toDF(
            *BATCH_KEY, *_ENTRY_COLUMNS
        )

    def join_batch_key(df: DataFrame, id_col: str, *cols: str) -> DataFrame:
        return batch_lookup.attach(
            df.select("sample_id", id_col, *cols), salt_by=[id_col]
        )

    correction_cols = (
        "correction_id",
        "corrected_at",
        "corrected_result_pct",
        "reason",
    )
    null = F.lit(None)
    case_investigations = join_batch_key(
        investigations, "investigation_id", "closed_at", "root_cause"
    )
    entries = (
        to_entries(case_results.table, "result", null, "test_date", RESULT, "qc_status")
        .union(
            to_entries(
                join_batch_key(corrections, *correction_cols),
                "correction",
                *correction_cols,
            )
        )
        .union(
            to_entries(
                case_investigations,
                "investigation",
                "investigation_id",
                "closed_at",
                null,
                "root_cause",
            )
        )
    )
    type_order = F.array_position(F.lit(list(ENTRY_TYPES)), F.col("entry_type"))
    ordered = Series.of(
        entries,
        BATCH_KEY,
        [F.asc_nulls_last("entry_time"), type_order, "sample_id", "record_id"],
    )
    numbered = ordered.numbered("position", start=1).rows.select(
        *BATCH_KEY, "position", *_ENTRY_COLUMNS
    )

    table = case_files(spark, folder)
    unmatched_results = suspect_results.where(
        is_flagged() & (F.col("product").isNull() | F.col("batch_id").isNull())
    )
    unmatched_investigations = batch_lookup.attach(
        investigations, "anti", salt_by=["investigation_id"]
    )
    run_concurrently(
        spark,
        lambda: table.replace(numbered, ["position"]),
        lambda: replace_table(unmatched_results, f"{folder}/results_without_case"),
        lambda: replace_table(
            unmatched_investigations, f"{folder}/investigations_without_case"
        ),
    )
    return table


def investigation_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results, corrections and investigations of each suspect batch in chronological order."""
    results = Analysis.fit(read_results(spark, data_dir)).all_labelled
    follow_ups = (
        read_table(spark, data_dir, table)
        for table in ("result_corrections", "investigations")
    )
    return store_case_files(
        results, *follow_ups, resolve_output_folder(spark, output_dir, "cases")
    ).read()


INVESTIGATION_CASE_FILES_SQL = f"""
WITH {ANALYSIS_CTES},
judged AS ({labelled("assay_results LEFT JOIN limits USING (product)")}),
members AS (
    FROM judged WHERE {IN_BATCH_TEST}
    QUALIFY bool_or(qc_status <> 'PASS' OR sample_id IN (SELECT sample_id FROM investigations))
        OVER (PARTITION BY product, batch_id)),
entries(kind, entry_type, sample_id, record_id, entry_time, value_pct, detail) AS (
    SELECT 1, 'result', sample_id, NULL::BIGINT, test_date, assay_result_pct, qc_status FROM members
    UNION ALL
    SELECT 2, 'correction', sample_id, correction_id, corrected_at, corrected_result_pct, reason
    FROM result_corrections
    UNION ALL
    SELECT 3, 'investigation', sample_id, investigation_id, closed_at, NULL, root_cause FROM investigations)
SELECT product, batch_id,
    row_number() OVER (PARTITION BY product, batch_id ORDER BY entry_time NULLS LAST, kind, sample_id, record_id)
        AS position,
    entries.* EXCLUDE kind
FROM entries JOIN members USING (sample_id)"""
