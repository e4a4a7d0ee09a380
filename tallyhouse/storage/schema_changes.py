"""Detect schema changes and conform stored rows to a model's schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def diff_schemas(current_schema: StructType, target_schema: StructType) -> list[str]:
    """Describe each added, dropped or retyped column, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in current_schema}
    new_types = {field.name: field.dataType.simpleString() for field in target_schema}
    return [
        *(
            f"added {name} {dtype}"
            for name, dtype in new_types.items()
            if name not in old_types
        ),
        *(f"dropped {name}" for name in old_types if name not in new_types),
        *(
            f"retyped {name} from {old_types[name]} to {dtype}"
            for name, dtype in new_types.items()
            if old_types.get(name, dtype) != dtype
        ),
    ]


def conform_to_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match ``target_schema``, filling missing columns with null."""
    columns = {
        name: F.col(name) if name in rows.columns else F.lit(None)
        for name in target_schema.names
    }
    return rows.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )
