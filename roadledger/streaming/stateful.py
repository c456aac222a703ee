"""Streaming jobs that maintain custom per-key state in Spark's state store."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.keys import define
from roadledger.session import COMPRESSED_PARQUET_OPTIONS, materialize, scratch_space
from roadledger.sources.output import Output
from roadledger.streaming.runner import StreamJob, first_arrivals, start_query


@dataclass(frozen=True)
class QueryChain:
    """Streaming queries managed as one, where each reads the output of the previous query."""

    queries: tuple[StreamingQuery, ...]

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True, kw_only=True)
class StatefulJob(StreamJob):
    """A job split into two queries, as Spark disallows a stateful function after an aggregation.

    The first query deduplicates records and writes each micro-batch to a staging directory. The
    second applies the stateful transformation and commits the changes returned by ``process``.

    Attributes:
        prepare: Transforms a deduplicated micro-batch into the rows to stage.
        relayed: DDL schema of the staged rows. The job adds the batch ID as the ``batch`` column.
        advance: Stateful transformation of the staged stream. May receive several batches at once.
    """

    prepare: Callable[[DataFrame], DataFrame]
    relayed: str
    advance: Callable[[DataFrame], DataFrame]

    def start(
        self, spark: SparkSession, landing_dir: str, out_dir: str, **trigger
    ) -> QueryChain:
        """See `StreamJob.start`. In a backfill, this blocks until the first query terminates."""
        output = Output(spark, out_dir)
        staging_dir = (output.folder / "relay").create_folder()

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (staging_dir / str(batch_id + 1)).exists():
                raise RuntimeError(
                    f"the saved progress in {out_dir} is behind its tables"
                )
            with scratch_space(spark):
                records = materialize(
                    first_arrivals(batch_df, self.key, spark), dense=True
                )
                if not (batch_dir := staging_dir / str(batch_id)).exists():
                    temp_dir = output.folder / f"_drafts/{uuid.uuid4().hex}"
                    prepared = define(self.prepare(records), batch=f"{batch_id}L")
                    prepared.write.options(**COMPRESSED_PARQUET_OPTIONS).parquet(
                        temp_dir.uri
                    )
                    temp_dir.move_to(batch_dir)

        checkpoint = output.folder / "_relay_progress"
        staging_query = start_query(
            self.arrivals(spark, landing_dir),
            "update",
            checkpoint,
            stage_batch,
            trigger,
        )
        if "processingTime" not in trigger:
            staging_query.awaitTermination()
        reader = spark.readStream.schema(f"{self.relayed}, batch bigint")
        stateful_df = self.advance(
            reader.parquet(staging_dir.uri, recursiveFileLookup=True)
        )
        sink = self.committer(output, lambda df: df)
        checkpoint = output.folder / "_progress"
        return QueryChain(
            (
                staging_query,
                start_query(stateful_df, "append", checkpoint, sink, trigger),
            )
        )
