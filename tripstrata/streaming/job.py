"""Base class for streaming jobs, each with a landing directory and its own state directory.

No job sets a watermark, because trips can arrive months late and must still be counted. Each job
either limits its state size by other means or stores its state in its output table.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripstrata.layout import RECORD_SCHEMA


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType
) -> DataFrame:
    """Read the `.parquet` files under a directory, recursively, as a streaming DataFrame.

    Names starting with an underscore are skipped, so write files under such a name, then rename.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    # Copied files may keep old timestamps; by default those over a week old would be ignored.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output under `job_dir`."""

    schema = RECORD_SCHEMA

    def __init__(self, spark: SparkSession, landing_dir: str, job_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.job_dir = job_dir
        self.output_dir = f"{job_dir}/output"

    def arrivals(self) -> DataFrame:
        """Read the landing directory as a stream, using the job's declared schema."""
        return read_parquet_stream(self.spark, self.landing_dir, self.schema)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="5 minutes"`."""
        writer = self.writer().option(
            "checkpointLocation", f"{self.job_dir}/checkpoint"
        )
        return writer.trigger(**trigger_options).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
