"""Column helpers for adding results to a DataFrame of documents, regardless of its other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.sources import files
from claimladder.sources.readers import find_source_path


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        files.literal(find_source_path(spark, str(source_dir), table_name))
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key from the ID and text hash, so results can be joined back even if IDs are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    tmp_col = unused_column_name(docs, "result")
    df = docs.withColumn(tmp_col, struct_expr)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, after the text has been modified."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
