"""Helpers for reading input tables as streams and processing them in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators.feed import filter_valid_messages
from assaylens.scale.workspace import materialize
from assaylens.sources.tables import table_path

STREAM_SCHEMAS = {
    "result_feed": """message_id bigint, sample_id string, batch_id string, product string,
        test_date timestamp_ntz, replicate int, assay_result_pct double, spec_lower_pct double,
        spec_upper_pct double, analyst_id string, instrument_id string, received_at timestamp_ntz""",
    "result_corrections": """correction_id bigint, sample_id string, corrected_result_pct double,
        corrected_at timestamp_ntz, reason string""",
    "csv_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
}

# State never expires, so use RocksDB to keep it on executor disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available files and terminates.
    With one, it polls for new files until it is stopped.
    """

    files_per_batch: int = 200
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    # The file source expects a directory. A glob matching only the table name also accepts a single file.
    pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[table]).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(pattern)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, however late a redelivery arrives. The state holds one id per message."""
    return messages.dropDuplicates(["message_id"])


def read_valid_feed(
    spark: SparkSession, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the stream of valid feed messages, including duplicate deliveries."""
    return filter_valid_messages(
        read_stream(spark, data_dir, "result_feed", trigger_config)
    )


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its id to ``batch_handler``, checkpointing under ``folder``.

    On restart Spark replays the last micro-batch with the same id, so a handler that writes loads by id
    has exactly-once semantics. Each micro-batch is materialized, so the handler can safely reuse it.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .foreachBatch(
            lambda df, micro_batch_id: batch_handler(materialize(df), micro_batch_id)
        )
    )
    with _use_state_store_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
