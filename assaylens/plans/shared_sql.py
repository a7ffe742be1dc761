"""Common table expressions (CTEs) shared by several queries, in the DuckDB SQL dialect."""

from assaylens.functions.csv_text import MISSING_WORDS
from assaylens.schema import MEASUREMENT_COLUMNS, NUMERIC_COLUMNS

IN_SPEC = "(assay_result_pct BETWEEN spec_lower_pct AND spec_upper_pct)"
IN_BATCH_TEST = "product IS NOT NULL AND batch_id IS NOT NULL"
MEASUREMENTS = ", ".join(MEASUREMENT_COLUMNS)
CHART_ORDER = "test_date, batch_id NULLS LAST, replicate, sample_id"
FLAG_COUNTS = """count(*) AS result_count, count(*) FILTER (is_oos) AS oos_count,
    count(*) FILTER (is_oot) AS oot_count"""
THREE_SIGMA = """reference_mean - 3 * reference_sd AS control_lower_3sd,
    reference_mean + 3 * reference_sd AS control_upper_3sd"""


def snap_to_zero_sql(expression: str) -> str:
    """Return SQL that snaps near-zero values of ``expression`` to zero to remove floating-point noise."""
    return f"CASE WHEN abs({expression}) <= 1e-9 THEN 0 ELSE {expression} END"


def round_sql(expression: str, places: int = 3) -> str:
    """Return SQL that rounds ``expression`` the same way as the reports."""
    return f"round(({expression})::DECIMAL(28, 9), {places})::DOUBLE"


def build_analysis_ctes(
    source: str = "assay_results", prefix: str = "", keys: str = "product"
) -> str:
    """Build the ``limits``, ``analysed`` and ``summary`` CTEs for ``source``, adding ``prefix`` to their names."""
    return f"""
{prefix}limits AS (
    SELECT {keys},
        if(min(assay_result_pct) = max(assay_result_pct), min(assay_result_pct), avg(assay_result_pct))
            AS reference_mean,
        if(min(assay_result_pct) = max(assay_result_pct), 0, stddev_samp(assay_result_pct)) AS reference_sd,
        count(*) AS reference_n, {THREE_SIGMA}
    FROM {source} WHERE product IS NOT NULL AND {IN_SPEC}
    GROUP BY {keys} HAVING count(*) >= 2),
{prefix}analysed AS ({labelled(f"{source} JOIN {prefix}limits USING ({keys})")}),
{prefix}summary AS ({build_summary_sql(f"{prefix}analysed")})"""


def labelled(source: str) -> str:
    """Build a query that adds QC flags and status to rows with control limit columns, which may be null."""
    return f"""
    SELECT *, NOT {IN_SPEC} AS is_oos,
        NOT is_oos AND coalesce(assay_result_pct NOT BETWEEN control_lower_3sd AND control_upper_3sd, false)
            AS is_oot,
        if(is_oos, 'OOS', if(is_oot, 'OOT', 'PASS')) AS qc_status
    FROM {source}"""


def build_summary_sql(source: str) -> str:
    """Build a query that aggregates labelled rows by batch test."""
    return f"""
    SELECT product, batch_id, test_date, avg(assay_result_pct) AS mean_assay_pct,
        min(assay_result_pct) AS min_assay_pct, max(assay_result_pct) AS max_assay_pct, {FLAG_COUNTS},
        if(oos_count > 0, 'OOS', if(oot_count > 0, 'OOT', 'PASS')) AS batch_status
    FROM {source} WHERE {IN_BATCH_TEST} GROUP BY product, batch_id, test_date"""


ANALYSIS_CTES = build_analysis_ctes()

SELECTION_CTES = f"""{ANALYSIS_CTES},
of_selected_products AS (
    SELECT selection_id, analysed.*, statuses IS NULL OR list_contains(statuses, qc_status) AS kept
    FROM review_selections JOIN analysed ON products IS NULL OR list_contains(products, product)),
selected AS (SELECT * EXCLUDE kept FROM of_selected_products WHERE kept)"""

CHART_LINES_CTE = f"""
lines AS (
    SELECT product, reference_mean, control_lower_3sd, control_upper_3sd,
        spec_lower_pct AS chart_spec_lower, spec_upper_pct AS chart_spec_upper
    FROM analysed QUALIFY row_number() OVER (PARTITION BY product ORDER BY {CHART_ORDER}) = 1)"""


def _parse_column_sql(column: str, pattern: str, sql_type: str) -> str:
    extract_sql = rf"regexp_extract({column}, '^[\s\v]*({pattern})[\s\v]*$', 1)"
    return f"try_cast({extract_sql} AS {sql_type}) AS {column}"


def _build_validation_ctes(source: str, key: str) -> str:
    """Build the ``typed`` and ``checked`` CTEs to validate each text input in ``source``, identified by ``key``."""
    date_sql = _parse_column_sql(
        "test_date",
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
        "TIMESTAMP",
    )
    number_re = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))"
    return f"""
typed AS (
    SELECT * REPLACE ({date_sql}, {", ".join(_parse_column_sql(col, number_re, "DOUBLE") for col in NUMERIC_COLUMNS)}),
        sample_id IS NOT NULL AND count(*) OVER (PARTITION BY {key}, sample_id) > 1 AS repeated
    FROM {source}),
checked AS (
    SELECT {key}, count(*) AS row_count,
        count(*) FILTER (sample_id IS NULL) AS missing_id_rows,
        count(*) FILTER (repeated) AS repeated_id_rows,
        count(*) FILTER (test_date IS NULL OR {" OR ".join(f"{col} IS NULL" for col in NUMERIC_COLUMNS)})
            AS invalid_value_rows,
        count(*) FILTER (spec_lower_pct >= spec_upper_pct) AS bad_spec_rows,
        count(*) FILTER (replicate NOT BETWEEN 1 AND 20) AS bad_replicate_rows,
        CASE WHEN missing_id_rows + repeated_id_rows > 0 THEN 'bad_sample_id'
            WHEN invalid_value_rows > 0 THEN 'invalid_value'
            WHEN bad_spec_rows > 0 THEN 'bad_spec'
            WHEN bad_replicate_rows > 0 THEN 'bad_replicate' ELSE 'accepted' END AS verdict
    FROM typed GROUP BY {key})"""


UPLOAD_VALIDATION_CTES = _build_validation_ctes("upload_rows", "upload_id")

_CELLS_BY_NAME = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}"
    for name in (*MEASUREMENT_COLUMNS, "remarks")
)
CSV_RECORD_CTES = rf"""
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT file_id,
        regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+') AS lines
        FROM csv_files)),
csv_fields AS (
    SELECT file_id, record_no,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1)] AS fields
    FROM csv_lines),
headers AS (
    SELECT file_id, coalesce(fields, []) AS names,
        list_sort([name FOR name IN {list(MEASUREMENT_COLUMNS)} IF NOT list_contains(coalesce(fields, []), name)])
            AS absent
    FROM csv_files LEFT JOIN (FROM csv_fields WHERE record_no = 0) USING (file_id)),
records AS (
    SELECT file_id, record_no, {_CELLS_BY_NAME}
    FROM (SELECT *, [if(list_contains({list(MISSING_WORDS)}, field), NULL, field) FOR field IN fields] AS cells
        FROM csv_fields WHERE record_no > 0)
    JOIN headers USING (file_id))"""

FILE_VALIDATION_CTES = f"""{CSV_RECORD_CTES}, {_build_validation_ctes("records", "file_id")},
verdicts AS (
    SELECT file_id, if(len(absent) > 0, 'missing_columns', coalesce(verdict, 'empty')) AS verdict
    FROM headers LEFT JOIN checked USING (file_id)),
accepted AS (SELECT typed.* FROM typed JOIN verdicts USING (file_id) WHERE verdict = 'accepted')"""

MESSAGE_CTES = """
messages AS (
    SELECT DISTINCT *,
        CASE WHEN sample_id IS NULL THEN 'missing_id'
            WHEN test_date IS NULL OR replicate IS NULL
                OR coalesce(isnan(assay_result_pct) OR isnan(spec_lower_pct) OR isnan(spec_upper_pct), true)
                THEN 'invalid_value'
            WHEN spec_lower_pct >= spec_upper_pct THEN 'bad_spec'
            WHEN replicate NOT BETWEEN 1 AND 20 THEN 'bad_replicate' ELSE 'accepted' END AS verdict
    FROM result_feed),
readings AS (FROM messages WHERE verdict = 'accepted'),
winners AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC, message_id DESC) = 1)"""

MERGED_CTES = f"""{MESSAGE_CTES},
merged AS (
    SELECT {MEASUREMENTS}, NULL::BIGINT AS message_id, 'kept' AS action
    FROM assay_results ANTI JOIN winners USING (sample_id)
    UNION ALL
    SELECT {MEASUREMENTS}, message_id,
        if(sample_id IN (SELECT sample_id FROM assay_results), 'updated', 'inserted')
    FROM winners)"""

CORRECTED_CTE = """
corrected AS (
    SELECT assay_results.* REPLACE (coalesce(corrected_result_pct, assay_result_pct) AS assay_result_pct),
        assay_results.assay_result_pct AS original_result_pct, correction_id
    FROM assay_results LEFT JOIN (
        FROM result_corrections WHERE NOT isnan(corrected_result_pct)
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY corrected_at DESC, correction_id DESC) = 1
    ) USING (sample_id))"""
