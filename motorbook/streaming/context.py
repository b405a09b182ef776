"""Shared sources, sinks, checkpointing and end-of-input handling for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motorbook.functions.common import all_not_null
from motorbook.session import scratch_scope
from motorbook.sources.erased import drop_erased_records
from motorbook.sources.feeds import Feed
from motorbook.sources.files import Folder
from motorbook.sources.landing import (
    CORRUPT_RECORD,
    WHOLE_RECORD,
    read_landing,
    stream_landing,
)
from motorbook.sources.warehouse import BatchJob, Warehouse

# Files may be processed out of landing order by up to this many hours. Watermarks allow for this delay.
LANDING_DISORDER_HOURS = 1
_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)


@dataclass(frozen=True)
class StreamContext:
    """Source and sink configuration for a job. Checkpoints are stored in the warehouse, next to their tables.

    With a trigger `interval`, such as "1 minute", queries keep running; otherwise they process available data and stop.
    """

    landing_dir: str
    warehouse: Warehouse
    interval: str | None = None
    max_files_per_batch: int | None = None
    file_format: str = "json"

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def records(self, feed: Feed) -> DataFrame:
        """Stream the feed's raw records, excluding ids that were erased before the job started."""
        return self._follow(feed).drop(WHOLE_RECORD, CORRUPT_RECORD)

    def landed(self, feed: Feed) -> DataFrame:
        """Read the feed's raw records landed so far as a batch DataFrame."""
        if self.file_format == "json":
            return read_landing(self.spark, self.landing_dir, feed)
        return self.spark.read.load(
            f"{self.landing_dir}/{feed.name}", self.file_format, feed.schema
        )

    def keep_unparsed(self, feed: Feed) -> list[StreamingQuery]:
        """Start appending raw JSON lines that are malformed or have undeclared fields to `unparsed_<feed>`."""
        if self.file_format != "json":
            return []
        lines = self._follow(feed).filter(
            all_not_null(F.coalesce(WHOLE_RECORD, CORRUPT_RECORD))
        )
        id_cols = [field for field in feed.fields if field.endswith("_id")]
        df = lines.select(*id_cols, "landed_at", WHOLE_RECORD, CORRUPT_RECORD)
        return [
            self.append(
                df,
                f"unparsed_{feed.name}",
                "Streamed lines that the declared fields don't capture",
            )
        ]

    def append(self, df: DataFrame, table_name: str, comment: str) -> StreamingQuery:
        """Start appending a stream to a table."""
        return self._start(
            self.warehouse.table(table_name, comment).append_stream(df), table_name
        )

    def each_batch(
        self, df: DataFrame, name: str, batch_job: BatchJob
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `batch_job`, which must skip already processed batch ids."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_job(self.warehouse, batch_df, batch_id)

        return self._start(df.writeStream.foreachBatch(merge_batch), name)

    def end_marker(self, time_column: str) -> DataFrame:
        """Return a stream that is empty until `end_input` is called, then has one sentinel row at `_MAX_TIMESTAMP`.

        When unioned with a job's input, it advances the watermark to flush all pending state. The sentinel itself is
        never emitted, because the watermark never passes it.
        """
        self._end_folder.create()
        markers = self.spark.readStream.text(self._end_folder.path)
        return markers.select(F.lit(_MAX_TIMESTAMP).alias(time_column))

    def end_input(self) -> None:
        """Signal the end of input, e.g. after a backfill. Files that land afterwards are treated as late data."""
        if not self._end_folder.has("end"):
            self._end_folder.write_text("end", "No more files will land.")

    @property
    def _end_folder(self) -> Folder:
        return Folder(self.spark, f"{self.warehouse.root}/_streams/end_of_input")

    def _follow(self, feed: Feed) -> DataFrame:
        records = stream_landing(
            self.spark,
            self.landing_dir,
            feed,
            self.file_format,
            self.max_files_per_batch,
        )
        return drop_erased_records(records, feed, self.warehouse)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option(
                "checkpointLocation", f"{self.warehouse.root}/_streams/{name}"
            )
            .trigger(**trigger)
            .start()
        )


StreamJob = Callable[[StreamContext], Sequence[StreamingQuery]]


def run(job: StreamJob, context: StreamContext) -> Sequence[StreamingQuery]:
    """Start a job and return its queries once they terminate. If one fails, stop the others and raise its error."""
    queries = job(context)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    return queries
