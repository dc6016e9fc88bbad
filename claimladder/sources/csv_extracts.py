"""Parse CSV extracts with strict validation, retaining rejected records.

Spark's CSV reader is permissive: it repairs stray quotes, accepts `NaN` and `1e3`, and drops blank lines.
Financial extracts must not be repaired silently, so files are read as text, which is equally splittable,
and validated against RFC 4180 and the exact format of each declared type.
For dialects that allow line breaks inside quotes, multiline records are reassembled first.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from claimladder.functions import integer_divide
from claimladder.sources import files
from claimladder.sources.csv_exchange import EXPORT_MARKER
from claimladder.sources.csv_records import join_quoted_lines
from claimladder.sources.readers import SchemaMismatch
from claimladder.sources.schemas import DATE, DOUBLE, INT, LONG, RAW_SCHEMAS, TEXT, TIME

LINES_PER_PART = 1_000_000

# The only accepted format for each type. Possessive quantifiers keep matching linear on long comment fields.
_ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    INT: "-?[0-9]++",
    LONG: "-?[0-9]++",
    DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?",
}
_EXPORT_TYPE_PATTERNS = {
    TIME: _TYPE_PATTERNS[TIME] + r"(?:\.[0-9]{1,6})?",
    DOUBLE: _TYPE_PATTERNS[DOUBLE] + "(?:E-?[0-9]++)?",
}


class Dialect(NamedTuple):
    """CSV parsing rules: a regex per type, whether records may span lines, and whether `""` is an empty string."""

    forms: Mapping[DataType, str]
    spans_lines: bool = False
    keeps_empty_text: bool = False


DIALECTS = {
    "lines": Dialect(_TYPE_PATTERNS),
    "multiline": Dialect(_TYPE_PATTERNS, spans_lines=True),
    "export": Dialect(
        _TYPE_PATTERNS | _EXPORT_TYPE_PATTERNS, spans_lines=True, keeps_empty_text=True
    ),
}


def build_header(schema: StructType) -> str:
    return ",".join(schema.names)


def restore_csv_files(lines_df: DataFrame, folder: str) -> None:
    """Restore CSV files from a table of archived lines, with one folder per source.

    The first line of each file is always treated as the header and replaced with the declared one. Large files are
    written in parts so that no single task has to process an entire file.
    """
    headers_by_source = F.create_map(
        *(
            F.lit(text)
            for name, schema in RAW_SCHEMAS.items()
            for text in (name, build_header(schema))
        )
    )
    header = F.try_element_at(headers_by_source, F.col("source_name"))
    (
        lines_df.select(
            "source_name",
            F.url_encode("file_name").alias("file_name"),
            "line_no",
            F.when(F.col("line_no") == 1, header)
            .otherwise(F.col("line_text"))
            .alias("line_text"),
        )
        .repartition("file_name", integer_divide("line_no", LINES_PER_PART))
        .sortWithinPartitions("source_name", "file_name", "line_no")
        .drop("line_no")
        .write.partitionBy("source_name", "file_name")
        .text(folder, lineSep="\r\n")
    )


def find_source_paths(spark: SparkSession, folder: str, source: str) -> list[str]:
    """Return the paths that exist for a source, out of `<source>.csv`, `<source>` and `source_name=<source>`."""
    candidates = (
        f"{folder}/{source}.csv",
        f"{folder}/{source}",
        f"{folder}/source_name={source}",
    )
    return [path for path in candidates if files.exists(spark, path)]


def read_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a source's LF-delimited lines as `line_text`, with `file_path`, `split_start` and `split_length`."""
    paths = find_source_paths(spark, folder, source)
    if not paths:
        return spark.sql(
            "SELECT '' AS file_path, 0L AS split_start, 0L AS split_length, '' AS line_text WHERE false"
        )
    return spark.read.text(
        [*map(files.literal, paths)], lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "value AS line_text",
    )


def _strip_trailing_cr(records_df: DataFrame) -> DataFrame:
    """Strip a trailing carriage return to support both CRLF and LF line endings."""
    strip_cr_sql = "IF(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    return records_df.withColumn("line_text", F.expr(strip_cr_sql))


def validate_headers(lines_df: DataFrame, schema: StructType) -> list[str]:
    """Check that each file's header lists the declared columns in order, and return the distinct headers.

    Column names may be quoted. Any other header raises `SchemaMismatch`, since the file's rows might load with
    their columns swapped.
    """
    is_valid_header = _matches_field_patterns(
        F.col("line_text"), [f'{name}|"{name}"' for name in schema.names]
    )
    first_splits_df = lines_df.filter("split_start = 0")
    # Aggregating strings forces a sort, so each task keeps one position per header variant and one for all other lines.
    headers_df = (
        first_splits_df.withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            "file_path", F.when(is_valid_header, F.col("line_text")).alias("spelling")
        )
        .agg(F.min("place").alias("place"))
        .groupBy("file_path")
        .agg(F.min_by("spelling", "place").alias("spelling"))
        .groupBy("spelling")
        .agg(F.min("file_path").alias("example"))
    )
    example_path_by_header = dict(headers_df.collect())
    if path := example_path_by_header.get(None):
        (header,) = (
            first_splits_df.filter(F.col("file_path") == path)
            .select(F.left("line_text", F.lit(500)))
            .first()
        )
        raise SchemaMismatch(
            f"{path} is headed {header!r} instead of {build_header(schema)!r}"
        )
    return list(example_path_by_header)


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    headers: Sequence[str] = (),
    dialect: Dialect = DIALECTS["lines"],
) -> DataFrame:
    """Parse each line into typed columns, adding a rejection `reason` for invalid lines.

    Empty lines, the declared header and any other `headers` are skipped. Empty fields become null, even when quoted,
    unless the dialect preserves empty strings. Whitespace is not trimmed.
    """
    line = F.col("line_text")
    format_error = (
        F.when(
            _matches_field_patterns(
                line,
                [_build_field_pattern(field.dataType, dialect) for field in schema],
            ),
            None,
        )
        .when(
            _matches_field_patterns(line, [_ANY_FIELD_PATTERN] * len(schema)),
            "field of the wrong form",
        )
        .when(
            line.rlike(rf"\A(?:(?:{_ANY_FIELD_PATTERN}),)*+(?:{_ANY_FIELD_PATTERN})\z"),
            "wrong field count",
        )
        .otherwise("malformed quoting")
    )
    # Use a generator so that the line is split once, rather than for every column and filter that uses its fields.
    parsed_line = F.inline(
        F.array(F.struct(_fields(line).alias("_fields"), format_error.alias("_fault")))
    )
    cast_exprs, invalid_value_conditions = [], []
    for index, field in enumerate(schema):
        raw_value = f"get(_fields, {index})"
        value = f"nullif({raw_value}, '')"
        if dialect.keeps_empty_text and field.dataType == TEXT:
            value = f"""IF(contains(line_text, '"'), {raw_value}, {value})"""
        cast_exprs.append(
            f"try_cast(IF(_fault IS NULL, {value}, NULL) AS {field.dataType.simpleString()})"
        )
        if field.dataType != TEXT:
            cast_failed = (
                "IN (double('inf'), double('-inf'))"
                if field.dataType == DOUBLE
                else "IS NULL"
            )
            invalid_value_conditions.append(
                f"`{field.name}` {cast_failed} AND {raw_value} != ''"
            )
    return (
        lines_df.filter(~line.isin("", build_header(schema), *headers))
        .select("*", parsed_line)
        .selectExpr(
            "*",
            *(f"{value} AS `{name}`" for name, value in zip(schema.names, cast_exprs)),
        )
        .selectExpr(
            "*",
            f"coalesce(_fault, IF({' OR '.join(invalid_value_conditions) or 'false'}, 'no such value', NULL)) AS reason",
        )
        .drop("_fields", "_fault")
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    source: str,
    is_laid_out: bool = False,
    dialect: str | None = None,
) -> DataFrame:
    """Parse a raw table's files with its declared schema. Rejected records keep `file_name` and `line_text`.

    Headers are validated first, unless `is_laid_out` indicates that the files came from `restore_csv_files`.
    `dialect` is a key of `DIALECTS`, defaulting to `export` for folders written by `write_csv` and `lines` otherwise.
    """
    dialect = dialect or (
        "export"
        if files.exists(spark, f"{folder}/{source}/{EXPORT_MARKER}")
        else "lines"
    )
    if dialect not in DIALECTS:
        raise ValueError(f"The dialects are {', '.join(DIALECTS)}, not {dialect}.")
    schema = RAW_SCHEMAS[source]
    is_rejected = F.col("reason").isNotNull()
    lines_df = read_lines(spark, folder, source)
    headers = (
        () if is_laid_out else validate_headers(_strip_trailing_cr(lines_df), schema)
    )
    records_df = _strip_trailing_cr(
        join_quoted_lines(lines_df) if DIALECTS[dialect].spans_lines else lines_df
    )
    return parse_lines(records_df, schema, headers, DIALECTS[dialect]).select(
        *schema.names,
        F.when(is_rejected, _extract_file_name("file_path")).alias("file_name"),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        "reason",
    )


def _build_field_pattern(data_type: DataType, dialect: Dialect) -> str:
    return (
        _ANY_FIELD_PATTERN
        if data_type == TEXT
        else f'{dialect.forms[data_type]}|"(?:{dialect.forms[data_type]})?"|'
    )


def _matches_field_patterns(line: Column, patterns: list[str]) -> Column:
    return line.rlike(
        r"\A" + ",".join(f"(?:{pattern})" for pattern in patterns) + r"\z"
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and are simply split on commas.

    In a line with quotes, an unquoted empty field becomes null to distinguish it from `""`.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_ANY_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _extract_file_name(path_col: str) -> Column:
    """Extract the file name from a path column.

    Restored file names are URL-encoded three times: by `restore_csv_files`, as a partition value and as a URI.
    """
    encoded_name = F.regexp_extract(path_col, "/file_name=([^/]+)/[^/]+$", 1)
    decoded_name = F.try_url_decode(F.try_url_decode(F.try_url_decode(encoded_name)))
    return F.coalesce(
        F.nullif(decoded_name, F.lit("")), F.substring_index(path_col, "/", -1)
    )
