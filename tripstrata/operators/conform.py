"""Schema drift detection and lossless casting to a target schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripstrata.functions.values import quoted

# Maps each type to the types it can be widened to without loss.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class SchemaMismatchError(ValueError):
    """Raised when a table cannot be conformed to the target schema without data loss."""


class SchemaChange(NamedTuple):
    """A difference from the target schema: absent, widened, incompatible or unassigned."""

    column_name: str
    change: str
    found_type: str | None
    wanted_type: str | None


def compare_schemas(
    source_schema: StructType, target_schema: StructType
) -> list[SchemaChange]:
    """Return the schema differences, matching columns by name and ignoring case and order."""
    unmatched = {field.name.lower(): field for field in source_schema}
    changes = []
    for field in target_schema:
        target_type = field.dataType.simpleString()
        source_field = unmatched.pop(field.name.lower(), None)
        if source_field is None:
            changes.append(SchemaChange(field.name, "absent", None, target_type))
        elif source_field.dataType != field.dataType:
            source_type = source_field.dataType.simpleString()
            can_widen = source_type == "void" or target_type in WIDER_TYPES.get(
                source_type, ()
            )
            change = "widened" if can_widen else "incompatible"
            changes.append(SchemaChange(field.name, change, source_type, target_type))
    return changes + [
        SchemaChange(field.name, "unassigned", field.dataType.simpleString(), None)
        for field in unmatched.values()
    ]


def validate_schema(
    source_schema: StructType, target_schema: StructType, allow_drift: bool = False
) -> None:
    """Raise SchemaMismatchError unless the columns match the target, with equal or narrower types.

    With `allow_drift`, missing and extra columns are also accepted.
    """
    allowed = ("widened", "absent", "unassigned") if allow_drift else ("widened",)
    violations = [
        change
        for change in compare_schemas(source_schema, target_schema)
        if change.change not in allowed
    ]
    if violations:
        raise SchemaMismatchError(
            "; ".join(f"{v.column_name} is {v.change}" for v in violations)
        )


def conform_to_schema(
    df: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then the target columns, widening types and filling missing columns with null."""
    changes = compare_schemas(df.schema, target_schema)
    incompatible = [change for change in changes if change.change == "incompatible"]
    if incompatible:
        raise SchemaMismatchError(
            "; ".join(
                f"{c.column_name} is {c.found_type}, not {c.wanted_type}"
                for c in incompatible
            )
        )
    missing_cols = {
        change.column_name for change in changes if change.change == "absent"
    }
    casts = [
        f"CAST({'NULL' if field.name in missing_cols else quoted(field.name)}"
        f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in target_schema
    ]
    return df.selectExpr(*map(quoted, keep), *casts)
