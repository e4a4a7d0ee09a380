"""Storage for job run reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import create_small_df
from tallyhouse.storage.files import Files


@dataclass(frozen=True)
class RunLog:
    """Reports written at the end of each run, partitioned by ``key``. A rerun overwrites only its own report."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ("run_date",)

    def record(self, *report: Sequence) -> None:
        """Write the report rows for one run."""
        writer = create_small_df(self.spark, report, self.schema).coalesce(1).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.key))

    def read(self) -> DataFrame:
        """Read all recorded reports."""
        if not Files(self.spark, self.path).exists(self.path):
            return create_small_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*StructType.fromDDL(self.schema).names)
        )
