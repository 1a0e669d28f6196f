"""Base classes for streaming jobs: the file source, checkpointing and snapshot replay."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from repolink.scaling import scratch_path, scratch_scope, side_by_side
from repolink.sinks.tables import AppendTable, KeyedTable, MergeFunctions
from repolink.sources.schemas import SCHEMAS
from repolink.sources.snapshot import STRICT_READ_OPTIONS, Snapshot
from repolink.streaming.state import choose_partition_count, state_settings


class StreamJob(ABC):
    """A job that consumes one snapshot table as a stream of Parquet files.

    Spark checkpoints offsets and state in the job's directory and retries an unfinished
    micro-batch on restart. Every write uses its batch label as an idempotency key, which gives
    exactly-once output.

    Attributes:
        table: The name of the streamed table.
        snapshot: The other tables, which are static while the job runs.
        folder: The directory for the job's checkpoint and result tables.
        state_partitions: The number of state store partitions, fixed on first start. Defaults to
            the session setting, or is derived from the table size if the job starts with a replay.
    """

    table: str
    state_partitions: int | None = None

    def __init__(self, snapshot: Snapshot, folder: str):
        self.snapshot = snapshot
        self.spark = snapshot.spark
        self.folder = folder
        self._is_prepared = False

    def prepare(self) -> None:
        """Precompute the static data that every batch needs. Called once per job."""

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Read the files in the landing directory as a streaming DataFrame."""
        return reader.schema(SCHEMAS[self.table]).parquet(landing_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the updated groups."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one transformed micro-batch, using ``label`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Fully materialize a batch and read it back in the job's own session.

        Call this before joining a batch. The streaming session cannot use adaptive execution to
        handle skew. Also, a join whose other side is empty skips evaluating the batch, in which
        case Spark would not commit its state.
        """
        path = scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query on a landing directory and its subdirectories.

        Args:
            landing_dir: The input directory. Files must appear atomically, e.g. by a rename.
            interval: The trigger interval, such as "1 minute". If omitted, the query processes
                all available data and stops.
            files_per_batch: The maximum number of files per micro-batch.
        """
        self._prepare_once()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **STRICT_READ_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self.arrivals(reader, landing_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with state_settings(self.spark, self.state_partitions):
            return writer.start()

    def catch_up(self, landing_dir: str) -> None:
        """Process all files added since the last checkpoint, then stop."""
        self.start(landing_dir).awaitTermination()

    def replay(self, n_batches: int = 3) -> DataFrame:
        """Replay the snapshot's table through the job in batches, as in an initial backfill."""
        source_df = self.snapshot[self.table]
        landing_table = AppendTable(
            self.spark, f"{self.folder}/landing", SCHEMAS[self.table]
        )
        batch_id_col = self.replay_batch(source_df, n_batches)
        for batch_id in range(n_batches):
            label = f"replay-{batch_id}-of-{n_batches}"
            batch_df = source_df.filter(batch_id_col == batch_id)
            side_by_side(
                self.spark,
                [self._prepare_once, partial(landing_table.append, label, batch_df)],
            )
            self.catch_up(landing_table.path)
        return self.result()

    def replay_batch(self, df: DataFrame, n_batches: int) -> Column:
        """Return each row's replay batch ID. The default hashes rows, ignoring their order."""
        hash_columns = [name for name, dtype in df.dtypes if dtype != "binary"]
        return pmod(xxhash64(*hash_columns), lit(n_batches))

    def _prepare_once(self) -> None:
        if not self._is_prepared:
            self.prepare()
            self._is_prepared = True

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, f"batch-{batch_id}")


class UpsertJob(StreamJob):
    """A job that upserts each batch into a result table with one row per key.

    Attributes:
        schema: The schema of the result table.
        key: The primary key columns.
        merge: The aggregate function for each column whose updates are combined with the stored
            value instead of overwriting it.
    """

    schema: str
    key: tuple[str, ...]
    merge: MergeFunctions | None = None

    def __init__(self, snapshot: Snapshot, folder: str):
        super().__init__(snapshot, folder)
        self.output = KeyedTable(
            self.spark, f"{folder}/result", self.schema, self.key, self.merge
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a transformed batch. ``deleted=true`` deletes a key."""
        return batch_df

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if not self.output.upsert(label, self.changes(batch_df)):
            # Spark commits a batch's state while computing its rows, so a retried batch must be
            # evaluated even if its output was already written before the restart.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.output.read()

    def replay(self, n_batches: int = 3) -> DataFrame:
        if self.state_partitions is None:
            self.state_partitions = choose_partition_count(
                self.spark, self.snapshot[self.table].count()
            )
        return super().replay(n_batches)
