"""Resolve sources by name, enforce their declared schemas and publish DataFrames as temporary views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from claimladder.sources import files
from claimladder.sources.schemas import DATE, DOUBLE, INT, LONG, SCHEMAS, TEXT, TIME
from claimladder.sources.sizing import tune_partitions_for_source
from claimladder.sources.statistics import enable_row_count_planning

CATALOG_PREFIX = "catalog:"

# The source types that may be cast to each declared type.
_TEMPORAL_SOURCE_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)
_CASTABLE_TYPES = {
    TEXT: (StringType,),
    DATE: _TEMPORAL_SOURCE_TYPES,
    TIME: _TEMPORAL_SOURCE_TYPES,
    INT: (StringType, IntegralType, BooleanType),
    LONG: (StringType, IntegralType),
    DOUBLE: (StringType, NumericType),
}


class SchemaMismatch(ValueError):
    """A source is missing a declared column, or a column's type is incompatible with the declared type."""


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate a source's schema and select only the declared columns, in order and cast to their declared types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString() if field.name in actual_types else 'missing'}"
        f" but declared as {field.dataType.simpleString()}"
        for field in schema
        if not isinstance(actual_types.get(field.name), _CASTABLE_TYPES[field.dataType])
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))


def find_source_path(spark: SparkSession, folder: str, name: str) -> str:
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{folder} holds no source named {name}")


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a source from a folder of Parquet tables, or from `catalog:<namespace>` with its stored row count."""
    if location.startswith(CATALOG_PREFIX):
        enable_row_count_planning(
            spark, table := build_source_relation_sql(spark, location, name)
        )
        df = spark.table(table)
    else:
        df = spark.read.parquet(files.literal(find_source_path(spark, location, name)))
    tune_partitions_for_source(df)
    return conform_to_schema(df, SCHEMAS[name], name)


def build_source_relation_sql(spark: SparkSession, location: str, name: str) -> str:
    """Build the SQL reference to the source that `read_source` would read."""
    if location.startswith(CATALOG_PREFIX):
        return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
    return files.build_parquet_relation_sql(
        files.qualify_path(spark, find_source_path(spark, location, name))
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df
