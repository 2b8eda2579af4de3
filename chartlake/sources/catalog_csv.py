"""Parse catalog CSV files into typed records, tagging invalid lines with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.ranking import with_global_row_number
from chartlake.operators.staging import prevent_recomputation

HEADER = ",".join(schemas.CATALOG_RECORD)

# Match a field and its trailing comma, anchored to the end of the previous match. A quote is special
# only at the start of a field, and a field with text after its closing quote is kept verbatim.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'\G((?:{_QUOTED_PATTERN}|(?!"))[^,]*+),'

_UNQUOTE_FIELDS_SQL = rf"""transform(written, field -> nullif(if(
    startswith(field, '"') AND field RLIKE r'\A{_QUOTED_PATTERN}\z',
    replace(substr(field, 2, length(field) - 2), '""', '"'),
    field
), ''))"""

# Required format for each type. A cast alone would also accept padding, NaN, "1d" and "yes".
_TYPE_PATTERNS = {
    schemas.BIGINT: "[+-]?[0-9]++",
    schemas.DOUBLE: "[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?",
    schemas.BOOLEAN: "(?i:true|false)",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines from ``path``, numbered globally by file path and position in the file."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("index"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )
    sort_keys = ["file_path", "file_block_start", "index"]
    return with_global_row_number(lines_df, sort_keys, "line_id").select(
        *schemas.CATALOG_LINE
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed catalog columns, skipping blank lines and headers.

    ``problem`` holds the reject reason, or null for a valid line. Strings are kept verbatim and
    empty fields become null. Only rejected lines retain their raw text, to keep the result small.

    Spark's CSV parser is avoided because it repairs unclosed quotes, and characters such as U+FFFF
    cause it to truncate the line and corrupt subsequent ones.
    """
    columns = schemas.CATALOG_RECORD
    is_well_formed = (
        f"size(written) = {len(columns)} AND array_join(written, ',') = line"
    )
    cast_failure_cases = " ".join(
        f"WHEN fields[{index}] IS NOT NULL AND {name} IS NULL THEN 'bad {name}'"
        for index, name in enumerate(columns)
    )
    reject_reason_sql = f"""CASE
        WHEN fields IS NULL THEN 'malformed line'
        WHEN track_id IS NULL THEN 'no track_id'
        {cast_failure_cases}
    END"""
    return (
        lines_df.filter(~F.col("line").isin("", HEADER))
        .withColumn(
            "written",
            F.regexp_extract_all(F.expr("line || ','"), F.lit(_FIELD_PATTERN)),
        )
        .withColumn(
            "fields",
            prevent_recomputation(
                F.expr(f"if({is_well_formed}, {_UNQUOTE_FIELDS_SQL}, NULL)")
            ),
        )
        .selectExpr(
            "*", *(_cast_field_sql(index, name) for index, name in enumerate(columns))
        )
        .withColumn("problem", F.expr(reject_reason_sql))
        .withColumn("line", F.expr("if(problem IS NULL, NULL, line)"))
        .drop("written", "fields")
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed_df.filter("problem IS NULL").drop("file_name", "line", "problem")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their reject reasons."""
    return parsed_df.filter("problem IS NOT NULL").drop(*schemas.CATALOG_RECORD)


def _cast_field_sql(index: int, name: str) -> str:
    """Build SQL that casts a field to its declared type, or returns null for an invalid value."""
    data_type = schemas.CATALOG_RECORD[name]
    field_sql = f"fields[{index}]"
    if data_type not in _TYPE_PATTERNS:
        return f"{field_sql} AS {name}"
    cast_sql = f"try_cast({field_sql} AS {data_type.simpleString()})"
    is_valid = rf"{field_sql} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type == schemas.DOUBLE:
        is_valid += f" AND abs({cast_sql}) < double('inf')"
    return f"CASE WHEN {is_valid} THEN {cast_sql} END AS {name}"
