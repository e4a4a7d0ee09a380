"""Run user-defined SQL models and tests on the staged tables.

A project is a folder containing ``project.toml``, ``models/<name>.sql`` and ``tests/<name>.sql``; use the
``starter_project`` next to this module as a template. Each ``[models.<name>]`` section configures a :class:`Model`.
Models are plain Spark SQL over ``stg_payments``, ``stg_contacts`` and other models. A test is a query that returns the
failing rows.
"""

from __future__ import annotations

import tomllib
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import (
    BUILT,
    Model,
    Test,
    build_models,
    run_sql,
    make_sql_test,
)
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.staging.contacts import stage_contacts
from tallyhouse.staging.payments import stage_payments
from tallyhouse.storage.scratch import resolve_output_folder

_REPORT_SCHEMA = """
    model string, materialized string, status string, model_rows bigint, failed_tests array<string>,
    failed_rows bigint, error string"""


def read_models(spark: SparkSession, project: Traversable) -> list[Model]:
    """Load a project's models and their tests. Each model's SQL file is read lazily, at build time."""

    def run_model_query(name: str, frames: dict[str, DataFrame]) -> DataFrame:
        return run_sql(
            spark, (project / "models" / f"{name}.sql").read_text("utf-8"), frames
        )

    models = []
    for name, config in tomllib.loads((project / "project.toml").read_text("utf-8"))[
        "models"
    ].items():
        tests = [
            _read_test(spark, project / "tests" / f"{test_name}.sql")
            for test_name in config.pop("tests", [])
        ]
        models.append(
            Model(name, partial(run_model_query, name), tests=tests, **config)
        )
    return models


def read_tests(spark: SparkSession, folder: str | None) -> list[Test]:
    """Load one test per ``.sql`` file in ``folder``, or return an empty list if no folder is given."""
    if not folder:
        return []
    return [
        _read_test(spark, file)
        for file in sorted(Path(folder).iterdir())
        if file.suffix == ".sql"
    ]


def _read_test(spark: SparkSession, file: Traversable) -> Test:
    return make_sql_test(spark, file.name.removesuffix(".sql"), file.read_text("utf-8"))


def run_project(spark: SparkSession, project: Traversable, folder: str) -> DataFrame:
    """Build a project's models into ``folder``, register the successful ones as temp views and report each result."""
    models = read_models(spark, project)
    results = build_models(spark, models, folder)

    def register_and_report(model: Model) -> tuple:
        result, row_count = results[model.name], None
        if result.status == BUILT:
            result.rows.createOrReplaceTempView(model.name)
            row_count = result.rows.count()
        failure_details = list(result.failed_tests), result.failures, result.error
        return (
            model.name,
            model.materialized,
            result.status,
            row_count,
            *failure_details,
        )

    return create_small_df(
        spark,
        run_concurrently(
            spark, *(partial(register_and_report, model) for model in models)
        ),
        _REPORT_SCHEMA,
    )


def user_sql_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    project_dir: str | None = None,
) -> DataFrame:
    """Run a project of SQL models and tests on the staged tables. Defaults to the starter project."""
    stage_payments(spark, data_dir)
    stage_contacts(spark, data_dir)
    project = (
        Path(project_dir)
        if project_dir
        else resources.files(__package__) / "starter_project"
    )
    return run_project(spark, project, resolve_output_folder(spark, output_dir))
