"""Run streaming queries with the ``availableNow`` trigger.

Each run processes the files that arrived since the previous run and then stops, so it can be
scheduled at any refresh interval. The checkpoint is stored in the run's output directory. Spark
replays an interrupted micro-batch on restart, so every sink in this package is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.run import Run


def catch_up(
    run: Run, name: str, stream_df: DataFrame, sink: Callable[[DataFrame], None]
) -> None:
    """Call ``sink`` on each micro-batch of ``stream_df`` until all available data is processed."""
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _batch_id: sink(batch_df))
        .option("checkpointLocation", (run.folder / "streams" / name).path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
