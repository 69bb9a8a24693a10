"""Replay a stored table through a stream to backfill a new stream with historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.runtime import new_scratch_path, write_partitioned
from fairrent.sources import files
from fairrent.streaming.base import FileStream

NUM_MICRO_BATCHES = 3

# Per-table numeric SQL expression that increases with a row's arrival time.
_ARRIVAL_ORDER_EXPRS = {
    "listings": "ingest_seq",
    "listing_pages": "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)",
    "job_events": "event_id",
}


def replay(stream: FileStream, num_batches: int = NUM_MICRO_BATCHES) -> DataFrame:
    """Replay the stream's full input table in arrival order and return the stream's output.

    The table is split into micro-batches of roughly equal size to bound the work per batch. The
    stream stops after each batch and resumes from its checkpoint for the next.
    """
    spark = stream.spark
    history_df = stream.workspace.tables.raw(stream.table)
    arrival_order = F.expr(_ARRIVAL_ORDER_EXPRS[stream.table])
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = (
        history_df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0]
        or []
    )
    batch_id_col = sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )

    staging_path = new_scratch_path(spark, "replay")
    write_partitioned(
        history_df.withColumn("part", batch_id_col), staging_path, ["part"]
    )
    files.make_folder(spark, stream.landing)
    for batch_id in range(num_batches):
        if files.exists(spark, f"{staging_path}/part={batch_id}"):
            files.move(
                spark,
                f"{staging_path}/part={batch_id}",
                f"{stream.landing}/replay-{batch_id}",
            )
            stream.catch_up()
    return stream.read()
