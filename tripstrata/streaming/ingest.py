"""Streaming ingestion of monthly files from the staging folder into the raw layer."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.functions.months import FILE_PATTERN, MONTH_PATTERN, label_of_file
from tripstrata.layout import CONTEXTS, TRIP_SCHEMA, ContextMap
from tripstrata.plans.file_ingest import reload_months
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.sources.staging import StagingFolder
from tripstrata.streaming.job import StreamJob


class RawIngestStream(StreamJob):
    """Keeps the raw layer in sync with a staging folder of published files.

    The month is derived from the file name and `trip_id` from the row position. When any file of a
    month arrives, the whole month is validated and overwritten in the raw layer, so replayed
    batches and months that arrive in parts cannot duplicate or lose rows. The context map is
    validated before the stream starts. The stream fails on a corrupt file, a schema mismatch or a
    Parquet file whose name has no month matching `label_pattern`.
    """

    schema = TRIP_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        job_dir: str,
        run_date: str | None = None,
        contexts: ContextMap = CONTEXTS,
        label_pattern: str = MONTH_PATTERN,
    ):
        super().__init__(spark, landing_dir, job_dir)
        self.layer = RawLayer(spark, self.output_dir, contexts)
        self.run_date = run_date
        self.label_pattern = label_pattern

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Reload every month that has a file in this micro-batch."""
        staged_name = regexp_extract("file_path", f"/({FILE_PATTERN})(?:/|$)", 1)
        months = []
        for name, sample_path in (
            batch_df.groupBy(staged_name).agg(F.min("file_path")).collect()
        ):
            months.append(label_of_file(unquote(name)))
            if months[-1] is None or not re.fullmatch(self.label_pattern, months[-1]):
                raise ValueError(f"{sample_path} does not belong to a month's file")
        staging = StagingFolder(self.spark, self.landing_dir)
        reload_months(staging, months, self.layer, self.run_date)

    def writer(self) -> DataStreamWriter:
        # A batch only needs file paths, so keep just the first row of each file.
        first_rows_df = self.arrivals().filter("_metadata.row_index = 0")
        return first_rows_df.select("_metadata.file_path").writeStream.foreachBatch(
            self.apply
        )

    def read(self) -> DataFrame:
        return self.layer.rejoined()
