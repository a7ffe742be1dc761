"""Column names, keys and status labels shared across the library."""

RESULT = "assay_result_pct"
SPEC_LOWER = "spec_lower_pct"
SPEC_UPPER = "spec_upper_pct"
CONTROL_LOWER = "control_lower_3sd"
CONTROL_UPPER = "control_upper_3sd"

# Required columns for every measurement input, in schema order.
MEASUREMENT_COLUMNS = (
    "sample_id",
    "batch_id",
    "product",
    "test_date",
    "replicate",
    RESULT,
    SPEC_LOWER,
    SPEC_UPPER,
    "analyst_id",
    "instrument_id",
)
NUMERIC_COLUMNS = ("replicate", RESULT, SPEC_LOWER, SPEC_UPPER)
TYPED_COLUMNS = ("test_date", *NUMERIC_COLUMNS)
LIMIT_COLUMNS = (
    "reference_mean",
    "reference_sd",
    "reference_n",
    CONTROL_LOWER,
    CONTROL_UPPER,
)

# Batch IDs are not unique across products. A batch test is identified by product, batch and test time.
BATCH_KEY = ("product", "batch_id")
BATCH_TEST_KEY = (*BATCH_KEY, "test_date")

# Result and batch test statuses, in increasing severity: passing, out of trend, out of specification.
PASS = "PASS"
OOT = "OOT"
OOS = "OOS"
STATUSES = (PASS, OOT, OOS)

# Default train/test split: models train on data before this date and predict on data from this date onward.
DEFAULT_CUTOFF = "2024-07-01"


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier. Extra input column names may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
