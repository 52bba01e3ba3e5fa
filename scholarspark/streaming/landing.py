"""Read landing folders as streams, start jobs on them, and replay tables through them.

Every streaming job in this package returns a ``DataStreamWriter``; ``start`` sets its checkpoint
and trigger. A job restarted from the same checkpoint neither loses nor duplicates records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scholarspark.runtime.files import Files, join
from scholarspark.runtime.scratch import new_scratch_folder
from scholarspark.runtime.session import ROCKSDB_STATE_SETTINGS, clone_session

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 1024 * 1024


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    # By default Spark ignores a file that is a week older than the newest, however recently it was moved in.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a job with a trigger interval such as ``"1 minute"``, or by default process available files and stop."""
    job = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return job.option("checkpointLocation", checkpoint_dir).start()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    portions: int = 3,
) -> None:
    """Replay a stored table through a streaming job, to backfill or to test restart recovery.

    Rows are hash-partitioned into ``portions`` batches on the first (id) column, so they arrive out of order.
    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    fs = Files(spark)
    root = new_scratch_folder(spark, "replay")
    staging_dir, landing_dir, checkpoint_dir = (
        join(root, name) for name in ("waiting", "landing", "checkpoint")
    )
    batched_df = df.withColumn("portion", pmod(xxhash64(df.columns[0]), lit(portions)))
    batched_df.write.partitionBy("portion").parquet(staging_dir)
    fs.make_folder(landing_dir)

    # Adaptive query execution cannot coalesce state partitions, so use fewer up front for a small table.
    partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        1 + fs.size(staging_dir) // _BYTES_PER_PARTITION,
    )
    session = clone_session(
        spark, {**ROCKSDB_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(partitions)}
    )
    writer = build_writer(read_landing(session, landing_dir, df.schema))
    batch_dirs = fs.names(staging_dir)
    for name in batch_dirs:
        fs.move(join(staging_dir, name), join(landing_dir, name.replace("=", "-")))
        start(writer, checkpoint_dir).awaitTermination()
    if not batch_dirs:
        # Run once even without input, so that the job creates its empty output.
        start(writer, checkpoint_dir).awaitTermination()
