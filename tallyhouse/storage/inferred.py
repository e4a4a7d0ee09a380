"""Raw tables with a schema inferred from JSON and support for schema evolution.

A stored column never changes its type, so old files are never rewritten and ``mergeSchema`` always succeeds. When a
key arrives with a new type, its values go to an additional column such as ``priority__string``. On read, each key's
columns are cast to a common type and coalesced.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.raw import INFERRED_LOAD, append_new, raw_path, read_loads

# Arrays and objects are stored as variants, so changes to nested fields do not affect the table schema.
_STORED_TYPES = {"array": "variant", "struct": "variant"}
_FIXED_COLUMNS = {
    "_record_id": "bigint",
    "_landed_at": "timestamp",
    "_line": "string",
    "_partition_date": "date",
}
_RESERVED_COLUMNS = (*_FIXED_COLUMNS, "_loaded_at", "_load_id")


class InferredTable:
    """The raw table of a source without a declared schema."""

    def __init__(self, spark: SparkSession, folder: str, source_name: str):
        self.spark = spark
        self.path = raw_path(folder, source_name)
        self._journal = CommitLog(spark, folder, posixpath.basename(self.path))

    def append(
        self,
        records: DataFrame,
        inferred_types: Mapping[str, Mapping[date, str | None]],
        run_dates: Collection[date],
        loaded_at: datetime | None = None,
    ) -> str:
        """Append the parsed ``records`` for ``run_dates`` that are not already stored, and return the load ID.

        ``inferred_types`` gives each key's type per run date, or ``None`` if always null. Every key gets a column.
        """
        column_mapping, dates_by_column = self._keys(), {}
        for key, type_by_date in inferred_types.items():
            if key not in column_mapping:
                column_mapping[key] = {
                    "name": _make_unique_column_name(key, column_mapping),
                    "columns": {},
                }
            for run_date, inferred_type in sorted(type_by_date.items()):
                if inferred_type:
                    dtype = _STORED_TYPES.get(inferred_type, inferred_type)
                    dates_by_column.setdefault(
                        (_get_or_add_column(key, dtype, column_mapping), key, dtype), []
                    ).append(run_date)
        # Commit the column mapping first, so a crash cannot leave files with columns unknown to readers.
        self._journal.add({"keys": column_mapping})

        origin_col = "landed_file" if "landed_file" in records.columns else "record_id"
        rows = records.select(
            *(
                _extract_typed_value(key, dtype, dates).alias(name)
                for (name, key, dtype), dates in dates_by_column.items()
            ),
            F.col("record_id").alias("_record_id"),
            F.col("landed_at").alias("_landed_at"),
            F.md5(F.concat_ws("\n", origin_col, "payload")).alias("_line"),
            F.col("run_date").alias("_partition_date"),
        )
        return append_new(
            rows, self.path, run_dates, ["_line"], INFERRED_LOAD, loaded_at
        )

    def exists(self) -> bool:
        return bool(self._journal.last())

    def read(self) -> DataFrame:
        """Read all loads with one column per key. Mixed bigint and double widen to double, other mixes to string."""
        column_mapping = self._keys()
        return self._stored(column_mapping).selectExpr(
            *map(_build_widened_column_sql, column_mapping.values()), *_RESERVED_COLUMNS
        )

    def texts(self, json_keys: Sequence[str]) -> DataFrame:
        """Read all loads, selecting each of ``json_keys`` as a string column named after the original key."""
        column_mapping = self._keys()
        select_exprs = (
            _build_coalesce_sql(
                column_mapping.get(key, {}).get("columns", {}), "string", key
            )
            for key in json_keys
        )
        return self._stored(column_mapping).selectExpr(
            *select_exprs, *_RESERVED_COLUMNS
        )

    def _stored(self, column_mapping: Mapping[str, dict]) -> DataFrame:
        column_types = {
            name: dtype
            for key in column_mapping.values()
            for dtype, name in key["columns"].items()
        } | _FIXED_COLUMNS
        schema = StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        )
        return read_loads(self.spark, self.path, schema).filter(
            F.col("_load_id").startswith(INFERRED_LOAD)
        )

    def _keys(self) -> dict[str, dict]:
        """Return the mapping from each JSON key to its logical ``name`` and its physical ``columns`` by type."""
        return self._journal.last().get("keys", {})


def _make_unique_column_name(
    preferred_name: str, column_mapping: Mapping[str, dict]
) -> str:
    """Return a sanitized, unused column name. JSON keys are case-sensitive, but column names are not."""
    used_names = {
        name.lower()
        for key in column_mapping.values()
        for name in (key["name"], *key["columns"].values())
    }
    base_name = re.sub(r"\W", "_", preferred_name) or "_"
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(
        name
        for name in candidates
        if name.lower() not in used_names.union(_RESERVED_COLUMNS)
    )


def _get_or_add_column(key: str, dtype: str, column_mapping: dict[str, dict]) -> str:
    """Return the physical column name for a key and type, adding it to ``column_mapping`` if it is new."""
    name = column_mapping[key]["name"]
    columns = column_mapping[key]["columns"]
    if dtype not in columns:
        columns[dtype] = (
            _make_unique_column_name(f"{name}__{dtype}", column_mapping)
            if columns
            else name
        )
    return columns[dtype]


def _extract_typed_value(key: str, dtype: str, dates: list[date]) -> Column:
    value = F.col("fields")[key]
    return F.when(
        F.col("run_date").isin(dates) & ~F.is_variant_null(value), value.cast(dtype)
    )


def _build_widened_column_sql(key: dict) -> str:
    dtypes = set(key["columns"])
    common_type = (
        dtypes.pop()
        if len(dtypes) == 1
        else "double" if dtypes == {"bigint", "double"} else "string"
    )
    return _build_coalesce_sql(key["columns"], common_type, key["name"])


def _build_coalesce_sql(columns: Mapping[str, str], dtype: str, alias: str) -> str:
    cast_exprs = [f"CAST(`{name}` AS {dtype})" for name in columns.values()] or [
        "CAST(NULL AS string)"
    ]
    return f"coalesce({', '.join(cast_exprs)}) AS `{alias}`"
