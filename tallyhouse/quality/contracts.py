"""Data contracts for staged tables, declared in TOML files and enforced before any mart is built."""

from __future__ import annotations

import operator
import tomllib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.session import run_concurrently
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.staging.payments import read_payments
from tallyhouse.storage.scratch import cached, resolve_output_folder
from tallyhouse.storage.table import Table


class SchemaMismatch(ValueError):
    """Raised when a column declared in the contract is missing or has the wrong type."""


@dataclass(frozen=True)
class ColumnSpec:
    """The type and constraints that a contract declares for one column."""

    name: str
    type: str
    landed_as: str | None = None
    json: str | None = None
    not_null: bool = False
    unique: bool = False
    accepted_values: list[str] | None = None

    @property
    def landed_name(self) -> str:
        return self.landed_as or self.name


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition that must not be false for any row. ``breach`` is the violation label on quarantined rows."""

    name: str
    column: str
    holds: str
    breach: str | None = None


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule. A row fails when ``broken`` is true and passes when it is false or null."""

    check_name: str
    column_name: str
    breach: str
    broken: Column


@dataclass(frozen=True)
class DataContract:
    """The column specs and check constraints that a table must satisfy."""

    columns: tuple[ColumnSpec, ...]
    conditions: tuple[CheckConstraint, ...] = ()

    @classmethod
    def from_toml(cls, text: str) -> DataContract:
        """Parse a contract's ``[columns]`` and ``[conditions]`` tables. Unknown settings raise an error."""
        config = tomllib.loads(text)
        return cls(
            tuple(
                ColumnSpec(name, **settings)
                for name, settings in config["columns"].items()
            ),
            tuple(
                CheckConstraint(name, **settings)
                for name, settings in config.get("conditions", {}).items()
            ),
        )

    @classmethod
    def of_source(cls, source_name: str) -> DataContract:
        """Load the bundled contract for ``payments`` or ``contacts``."""
        return cls.from_toml(
            (
                resources.files(__package__) / "data_contracts" / f"{source_name}.toml"
            ).read_text()
        )

    def require_schema(self, df: DataFrame) -> None:
        """Raise unless every declared column exists with its declared type. Extra columns are allowed."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, not {column.type}"
            for column in self.columns
            if actual_types.get(column.name) != column.type
        ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))

    def row_rules(self) -> Iterator[RowRule]:
        """Yield not-null rules, then accepted-values rules, then check constraints, each in declaration order."""
        for column in self.columns:
            if column.not_null:
                yield RowRule(
                    "not_null",
                    column.name,
                    f"null_{column.landed_name}",
                    F.isnull(column.name),
                )
        for column in self.columns:
            if column.accepted_values is not None:
                is_unknown = ~F.col(column.name).isin(column.accepted_values)
                yield RowRule(
                    "accepted_values",
                    column.name,
                    f"unknown_{column.landed_name}",
                    is_unknown,
                )
        for constraint in self.conditions:
            violation_name = constraint.breach or constraint.name
            yield RowRule(
                constraint.name,
                constraint.column,
                violation_name,
                ~F.expr(constraint.holds),
            )


def check_contract(df: DataFrame, contract: DataContract) -> DataFrame:
    """Return each rule's ``failed_rows`` count, plus ``bad_rows``, the number of rows failing any row-level rule.

    Rules are evaluated in a single pass. Counts are pre-aggregated by the first unique column, which also detects
    its duplicates and needs no shuffle when staging has just partitioned the table by that column.
    """
    contract.require_schema(df)
    rules = list(contract.row_rules())
    unique_columns = [column.name for column in contract.columns if column.unique]
    has_violation = reduce(operator.or_, (rule.broken for rule in rules), F.lit(False))
    counts = df.groupBy(*unique_columns[:1]).agg(
        F.count("*").alias("total_rows"),
        F.count_if(has_violation).alias("bad_rows"),
        *(
            F.count_if(rule.broken).alias(f"rule_{index}")
            for index, rule in enumerate(rules)
        ),
    )
    results = [
        _build_check_result(rule.check_name, rule.column_name, F.sum(f"rule_{index}"))
        for index, rule in enumerate(rules)
    ]
    for name in unique_columns:
        duplicate_count = F.sum(
            F.when(F.isnotnull(name) & (F.col("total_rows") > 1), F.col("total_rows"))
        )
        if name != unique_columns[0]:
            duplicate_count = (
                df.groupBy(name)
                .agg(F.count("*").alias("total_rows"))
                .agg(duplicate_count)
                .scalar()
            )
        results.append(_build_check_result("unique", name, duplicate_count))
    totals = (
        zero_if_null(F.sum(name)).alias(name) for name in ("total_rows", "bad_rows")
    )
    return (
        counts.agg(F.array(*results).alias("results"), *totals)
        .select(F.inline("results"), "total_rows", "bad_rows")
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def _build_check_result(
    check_name: str, column_name: str, failed_rows: Column
) -> Column:
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(column_name).alias("column_name"),
        zero_if_null(failed_rows).alias("failed_rows"),
    )


def with_broken_rules(df: DataFrame, contract: DataContract) -> DataFrame:
    """Add a ``broken_rules`` array naming the row-level rules each row violates. It is empty for valid rows."""
    contract.require_schema(df)
    violations = (F.when(rule.broken, rule.breach) for rule in contract.row_rules())
    return df.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def payments_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged payments against their data contract and return one result per rule."""
    return check_contract(
        read_payments(spark, data_dir), DataContract.of_source("payments")
    ).drop("bad_rows")


def contacts_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged contacts against their data contract and return one result per rule."""
    return check_contract(
        read_contacts(spark, data_dir), DataContract.of_source("contacts")
    ).drop("bad_rows")


def payments_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split the staged payments into ``payments_clean`` and ``payments_quarantine``, and list the latter.

    This lets reporting go on with the good payments while the bad ones are chased up.
    """
    folder = resolve_output_folder(spark, output_dir)
    is_clean = F.size("broken_rules") == 0
    with cached(
        with_broken_rules(
            read_payments(spark, data_dir), DataContract.of_source("payments")
        )
    ) as checked:
        _, quarantined = run_concurrently(
            spark,
            lambda: Table(spark, folder, "payments_clean").replace(
                checked.filter(is_clean).drop("broken_rules")
            ),
            lambda: Table(spark, folder, "payments_quarantine").replace(
                checked.filter(~is_clean)
            ),
        )
    return quarantined.select(
        "payment_id", "customer_id", "amount", "_partition_date", "broken_rules"
    )
