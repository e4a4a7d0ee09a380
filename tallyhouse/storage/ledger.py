"""Narrow append-only tables that jobs use to look up previously processed records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import create_small_df
from tallyhouse.storage.journal import CommitLog

PARTS_PER_MERGE = 16


class AppendOnlyTable:
    """A table that writes one part per append, with tiered compaction to limit the number of parts read.

    Rows are sorted by ``sort_by``, so filters on that column can skip most of the data using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.schema = schema
        self.sort_by = sort_by
        self._journal = CommitLog(spark, folder, name)

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before_batch_id``."""
        return self._scan(self._parts(before_batch_id))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. If ``batch_id`` is given, they replace any earlier attempt at that batch."""
        parts = self._parts(batch_id)
        while (
            len(tail := parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE
            and tail[0]["level"] == tail[-1]["level"]
        ):
            compacted_df = self._scan(tail).distinct()
            compacted_df = (
                compacted_df.repartitionByRange(self.sort_by)
                if self.sort_by
                else compacted_df
            )
            parts[-PARTS_PER_MERGE:] = [
                self._write(compacted_df, tail[-1]["batch_id"], tail[-1]["level"] + 1)
            ]
        self._journal.add({"parts": [*parts, self._write(rows, batch_id, 0)]})

    def _parts(self, before_batch_id: int | None) -> list[dict]:
        return [
            part
            for part in self._journal.last().get("parts", [])
            if before_batch_id is None or part["batch_id"] < before_batch_id
        ]

    def _scan(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part['name']}" for part in parts)
        )

    def _write(self, rows: DataFrame, batch_id: int | None, level: int) -> dict:
        name = f"level-{level}-{uuid.uuid4().hex}"
        (
            rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        ).write.parquet(f"{self.path}/{name}")
        return {"name": name, "batch_id": batch_id, "level": level}
