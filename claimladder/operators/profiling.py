"""Column statistics and checksums for validating loads and exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType


def column_profile(
    df: DataFrame, *extra_aggs: Column, counts_doubles: bool = True
) -> DataFrame:
    """Return one row per column with `n_rows`, `n_null`, exact `n_distinct` and, for strings, `n_chars`.

    `extra_aggs` are computed over the whole table in the same pass and repeated on every row. If
    `counts_doubles` is false, double columns get a null `n_distinct`, which avoids shuffling their values.
    """
    stat_exprs = []
    for field in df.schema:
        column = f"`{field.name}`"
        n_chars = (
            f"nvl(sum(length({column})), 0)"
            if isinstance(field.dataType, StringType)
            else "bigint(NULL)"
        )
        include_distinct = counts_doubles or not isinstance(field.dataType, DoubleType)
        n_distinct = f"count(DISTINCT {column})" if include_distinct else "bigint(NULL)"
        stat_exprs.append(
            f"named_struct('column_name', '{field.name}', 'n_rows', count(*), 'n_null', count(*) - count({column}),"
            f" 'n_distinct', {n_distinct}, 'n_chars', {n_chars})"
        )
    summary = df.agg(F.expr(f"array({', '.join(stat_exprs)}) AS figures"), *extra_aggs)
    return summary.selectExpr("inline(figures)", "*").drop("figures")


def fingerprint(df: DataFrame) -> Column:
    """Return an aggregate checksum that ignores row order but is sensitive to duplicate rows.

    Spark's hash functions skip nulls, so each value is hashed together with a null indicator.
    """
    row_hash = F.xxhash64(
        *(expr for name in df.columns for expr in (F.isnull(name), F.col(name)))
    )
    return F.struct(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).alias(
        "fingerprint"
    )
