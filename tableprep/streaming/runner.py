"""Write a stream to a ``TableStore``, applying each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableprep.session import session_settings
from tableprep.sources.store import Draft, Release, TableStore

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Pace(NamedTuple):
    """Trigger and rate limit settings for a file stream.

    By default the query processes all available files and stops, to be restarted by a scheduler. If ``every`` is
    set, e.g. to "1 minute", it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 1_000
    every: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. With the default ``maxFileAge``, Spark skips files a week older than the newest."""
        return {"maxFilesPerTrigger": str(self.files_per_batch), "maxFileAge": "36500d"}


def run_stream(
    store: TableStore,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame], object],
    trigger: Pace,
    output_mode: Literal["append", "update"] = "append",
) -> Release:
    """Run ``process_batch`` and commit a release per micro-batch. Return the latest release when the query stops.

    Spark replays a batch if the query stopped before checkpointing it as complete. Each release records its
    batch id, so a replayed batch that was already committed isn't applied twice.
    """
    spark, batch_id_key = store.spark, f"{name}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id < draft.notes.get(batch_id_key, batch_id):
            raise RuntimeError(
                f"the checkpoint of {name} is older than the tables in {store.root}"
            )
        if batch_id == draft.notes.get(batch_id_key):
            # Spark commits a batch's state only after all of its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with _rebind_to_session(spark, batch) as df:
            process_batch(draft, df)
        draft.commit(**{batch_id_key: batch_id})

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        query = writer.start(checkpointLocation=store.path(f"_checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_id_key not in store.current().notes:
        # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
        commit_batch(spark.createDataFrame([], stream.schema), -1)
    return store.current()


@contextmanager
def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch as a DataFrame bound to ``spark``. A stateful stream runs in its own session with adaptive
    query execution disabled, so joins there would neither handle skew nor adapt to the batch size.
    """
    view_name = f"micro_batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
