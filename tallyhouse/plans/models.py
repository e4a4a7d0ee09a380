"""Build models in dependency order, testing each one before it is published (write-audit-publish)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import max_value_subquery
from tallyhouse.session import run_concurrently
from tallyhouse.storage.table import StagedChange, Table, commit, discard, staging

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

Frames = Mapping[str, DataFrame]
# A test takes the built models and the model under test, keyed by name, and returns a failing row count per check.
Test = Callable[[Frames], Mapping[str, int]]

_temp_view_lock = Lock()


@dataclass(frozen=True)
class Model:
    """A query over the upstream models in ``depends_on``, with its materialization settings.

    Attributes:
        materialized: ``view``, ``table`` (overwritten on each run) or ``incremental`` (upserted on ``unique_key``).
        high_water_mark: Column used to filter an incremental model to rows above the column's stored maximum.
    """

    name: str
    select: Callable[[Frames], DataFrame]
    materialized: str = "view"
    depends_on: Sequence[str] = ()
    tests: Sequence[Test] = ()
    unique_key: Sequence[str] = ()
    high_water_mark: str | None = None
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def __post_init__(self):
        if self.materialized not in ("view", "table", "incremental"):
            raise ValueError(
                f"model {self.name} has the unknown materialization {self.materialized!r}"
            )
        if self.materialized == "incremental" and not self.unique_key:
            raise ValueError(f"model {self.name} is incremental and needs a unique_key")

    def table(self, spark: SparkSession, folder: str) -> Table | None:
        """Return the model's target table, or ``None`` for a view."""
        if self.materialized == "view":
            return None
        return Table(
            spark,
            folder,
            self.name,
            self.partition_by,
            self.cluster_by,
            summary={"rows": "count(*)"},
        )


class ModelResult(NamedTuple):
    """A model's build result: failing row counts per test, blocking upstream models (``held_by``) and any error."""

    status: str
    failed_tests: Mapping[str, int] = {}
    held_by: Sequence[str] = ()
    error: str | None = None
    rows: DataFrame | None = None

    @property
    def failures(self) -> int | None:
        return None if self.status == SKIPPED else sum(self.failed_tests.values())


def run_sql(spark: SparkSession, query: str, frames: Frames) -> DataFrame:
    """Run a SQL query with ``frames`` registered as temp views, dropping the views once the query is resolved."""
    with _temp_view_lock:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        try:
            return spark.sql(query)
        finally:
            for name in frames:
                spark.catalog.dropTempView(name)


def make_sql_test(spark: SparkSession, name: str, query: str) -> Test:
    """Create a test from a SQL query that returns the failing rows."""
    return lambda frames: {name: run_sql(spark, query, frames).count()}


def failed_tests(
    spark: SparkSession, tests: Sequence[Test], frames: Frames
) -> dict[str, int]:
    """Run tests concurrently and return the failing row count for each failed check."""
    results = run_concurrently(spark, *(partial(test, frames) for test in tests))
    return {
        name: failure_count
        for result in results
        for name, failure_count in result.items()
        if failure_count
    }


def group_by_dependency_level(models: Sequence[Model]) -> list[list[Model]]:
    """Sort models topologically into levels, each depending only on earlier levels."""
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) < len(models):
        raise ValueError("two models have the same name")
    if undeclared := {name for model in models for name in model.depends_on} - set(
        models_by_name
    ):
        raise ValueError(
            f"models depend on undeclared models: {', '.join(sorted(undeclared))}"
        )
    graph = TopologicalSorter({model.name: model.depends_on for model in models})
    levels = []
    graph.prepare()
    while ready := graph.get_ready():
        levels.append([models_by_name[name] for name in ready])
        graph.done(*ready)
    return levels


def build_models(
    spark: SparkSession, models: Sequence[Model], folder: str
) -> dict[str, ModelResult]:
    """Build models into ``folder``, running independent models concurrently.

    If a model's query raises or a test fails, its table is left unchanged and its downstream models are skipped.
    """
    results: dict[str, ModelResult] = {}

    def try_build(model: Model, built_models: Frames) -> ModelResult:
        if blocked_by := [
            name for name in model.depends_on if name not in built_models
        ]:
            return ModelResult(SKIPPED, held_by=blocked_by)
        try:
            return _build_model(spark, model, model.table(spark, folder), built_models)
        except Exception as error:
            log.exception("model %s could not be built", model.name)
            return ModelResult(
                FAILED,
                error=f"{type(error).__name__}: {str(error).strip().partition('\n')[0]}",
            )

    for level in group_by_dependency_level(models):
        built_models = {
            name: result.rows
            for name, result in results.items()
            if result.status == BUILT
        }
        level_results = run_concurrently(
            spark, *(partial(try_build, model, built_models) for model in level)
        )
        results.update(zip((model.name for model in level), level_results, strict=True))
    return results


def _build_model(
    spark: SparkSession, model: Model, table: Table | None, built_models: Frames
) -> ModelResult:
    rows = model.select(built_models)
    with staging(
        spark, *([partial(_stage_model, model, table, rows)] if table else [])
    ) as changes:
        if table:
            rows = changes[0].read() if changes else table.read()
        failures = failed_tests(spark, model.tests, {**built_models, model.name: rows})
    if failures:
        discard(*changes)
        return ModelResult(FAILED, failures)
    commit(*changes)
    return ModelResult(BUILT, rows=table.read() if table else rows)


def _stage_model(model: Model, table: Table, rows: DataFrame) -> StagedChange | None:
    if model.materialized == "table":
        return table.stage(rows)
    table.finish_change()
    if model.high_water_mark and table.figures("rows"):
        rows = rows.filter(
            F.col(model.high_water_mark)
            > max_value_subquery(table.read(), model.high_water_mark)
        )
    return table.stage_merge(rows, *model.unique_key, sync_schema=True)
