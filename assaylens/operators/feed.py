"""Validate and merge the laboratory feed. Each message holds one result and may be a duplicate, late or a revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.operators.analysis import Analysis
from assaylens.operators.relabelling import INSERTED, UPDATED, find_status_changes
from assaylens.operators.validation import (
    ACCEPTED,
    coerce_types,
    first_violated_rule,
    build_violation_conditions,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import get_latest_rows
from assaylens.schema import MEASUREMENT_COLUMNS, RESULT

# When a sample has several valid messages, the latest by these columns takes precedence.
MESSAGE_ORDER = ("received_at", "message_id")
MISSING_ID = "missing_id"
KEPT = "kept"


def with_message_verdicts(feed: DataFrame) -> DataFrame:
    """Return the raw messages with a ``verdict`` column holding the first violated rule, or ``ACCEPTED``."""
    verdict = first_violated_rule(
        {MISSING_ID: F.col("sample_id").isNull(), **build_violation_conditions()}
    )
    return coerce_types(feed.withColumn("as_sent", F.struct("*"))).select(
        "as_sent.*", verdict.alias("verdict")
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that pass validation."""
    return (
        with_message_verdicts(feed).where(F.col("verdict") == ACCEPTED).drop("verdict")
    )


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with their ``verdict``."""
    return with_message_verdicts(feed).where(F.col("verdict") != ACCEPTED)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each sample."""
    return get_latest_rows(filter_valid_messages(feed), ["sample_id"], MESSAGE_ORDER)


def filter_unrevised_results(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored results that have no valid message in the feed."""
    revised_ids = filter_valid_messages(feed).select("sample_id").distinct()
    return Lookup.of(revised_ids, ["sample_id"]).attach(results, "anti", few_match=True)


def get_current_measurements(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the measurement columns of all samples after upserting the feed into the stored results."""
    return _union_latest_messages(filter_unrevised_results(results, feed), feed)


def _union_latest_messages(unrevised: DataFrame, feed: DataFrame) -> DataFrame:
    return unrevised.select(*MEASUREMENT_COLUMNS).unionByName(
        get_latest_messages(feed).select(*MEASUREMENT_COLUMNS)
    )


def find_results_relabelled_by_feed(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the unrevised stored results whose status changes because the feed shifts their control limits."""
    unrevised = filter_unrevised_results(results, feed)
    before = Analysis.fit(results)
    after = Analysis.fit(_union_latest_messages(unrevised, feed))
    changes = find_status_changes(unrevised, before.limits, after.limits)
    return changes.select(
        "sample_id", "product", "batch_id", RESULT, "status_before", "status_after"
    )


def init_merge_columns(results: DataFrame) -> DataFrame:
    """Add the lineage columns that :func:`merge_feed` uses to record each row's source."""
    return results.withColumns(
        {"message_id": F.lit(None).cast("long"), "action": F.lit(KEPT)}
    )


def merge_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into ``target``, keeping one row per sample.

    A message overwrites the measurement columns and ``received_at``; other data columns are preserved. It always
    replaces a row that did not come from the feed, but replaces another message only if it is newer. The merge
    is therefore idempotent, and incremental loads can be applied in any order.
    """
    update_columns = (*MEASUREMENT_COLUMNS, *MESSAGE_ORDER)
    source = get_latest_messages(feed).select(
        "sample_id", F.struct(*update_columns).alias("offer")
    )
    source_ids = Lookup.of(source.select("sample_id"), ["sample_id"])
    # Regardless of feed size, only the target rows that may match a message are shuffled.
    joined = source.join(
        source_ids.attach(target, "semi", few_match=True), "sample_id", "left"
    )

    incoming = F.col("offer")
    is_newer = F.struct(
        *[incoming[name].alias(name) for name in MESSAGE_ORDER]
    ) > F.struct(*MESSAGE_ORDER)
    should_update = F.col("message_id").isNull() | is_newer
    updates = {
        name: F.when(should_update, incoming[name]).otherwise(F.col(name))
        for name in update_columns
    }
    action = F.when(F.col("action") == KEPT, UPDATED).otherwise(
        F.coalesce("action", F.lit(INSERTED))
    )
    upserted = joined.withColumns({**updates, "action": action}).drop("offer")
    return source_ids.attach(target, "anti", few_match=True).unionByName(upserted)
