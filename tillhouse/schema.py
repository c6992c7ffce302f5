"""Table definitions that drive each table's casts, defaults, validation and writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructField, StructType

RUN_TIME = object()
"""Sentinel default for audit columns, resolved to the timestamp of the run that writes the row."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    For a foreign key, `parent` is the referenced table, whose key column has the same name.
    For a generated column, `formula` is the SQL expression that the database evaluates.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: object = None
    parent: str | None = None
    formula: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's name, primary key and columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
