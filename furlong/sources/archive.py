"""File discovery and strict CSV parsing for archived runner files, read as raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numbers import is_finite_sql
from furlong.operators.ranking import with_row_numbers
from furlong.schemas import RACE_KEY, RUNNER_COLUMNS, SPECIALITIES
from furlong.sources.quarantine import to_quarantine_rows

HISTORY_FILE_KIND = "participants"
CARD_FILE_KIND = "topredict"

# Matches one field and its trailing semicolon, anchored to the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^;"]*+(?:"[^;"]*+"[^;"]*+)*+);'

# Validation patterns for raw field values, by column type.
_INTEGER_PATTERN = "-?[0-9]+([.]0)?"
_FIELD_PATTERNS = {
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": "[+-]?([0-9]++[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": "True|False",
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under a directory as ``file_path`` and ``line_text``, numbered by ``line_id``."""
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seat"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_numbers(lines_df, [], ["file_path", "block", "seat"])
    return numbered_df.select(
        F.col("row_no").alias("line_id"), "file_path", "line_text"
    )


def list_files(
    lines_df: DataFrame, specialities: Sequence[str] = SPECIALITIES
) -> DataFrame:
    """Return each file's folder and line count, plus the kind and speciality parsed from its name, if any."""
    line_counts_df = lines_df.groupBy("file_path").agg(F.count("*").alias("n_lines"))
    folder_col = F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("folder")
    files_df = line_counts_df.withColumns(_parse_file_name(specialities))
    return files_df.select("file_path", folder_col, "kind", "specialite", "n_lines")


def parse_lines(
    lines_df: DataFrame,
    kind: str = HISTORY_FILE_KIND,
    specialities: Sequence[str] = SPECIALITIES,
) -> DataFrame:
    """Parse the lines of all files of one kind into typed columns and add a validation ``outcome``.

    The outcome is ``skipped`` for headers and blank lines, ``accepted``, or the rejection reason.
    Spark's CSV reader would repair or pad malformed lines, so fields are split and validated here.
    """
    filtered_df = lines_df.withColumns(_parse_file_name(specialities)).filter(
        F.col("kind") == kind
    )
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(";")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    fields_df = filtered_df.withColumn("raw", raw_fields).withColumn(
        "fields", F.transform("raw", _unquote)
    )
    cast_exprs = [
        f"{_cast_field_sql(f'get(fields, {index})', column_type)} as {name}"
        for index, (name, column_type) in enumerate(RUNNER_COLUMNS.items())
    ]
    type_checks_sql = " ".join(
        f"when {name} is null and fields[{index}] is not null then 'bad_{name}'"
        for index, name in enumerate(RUNNER_COLUMNS)
    )
    outcome_sql = f"""case when trim(line_text) = '' or startswith(line_text, 'date;') then 'skipped'
                       when array_join(raw, ';') != line_text then 'unclosed_quote'
                       when size(fields) != {len(RUNNER_COLUMNS)} then 'wrong_field_count'
                       {type_checks_sql}
                       when {' or '.join(f'{name} is null' for name in RACE_KEY)} then 'no_race_key'
                       else 'accepted' end as outcome"""
    output_cols = ["line_id", "file_path", "line_text", "specialite", *RUNNER_COLUMNS]
    return fields_df.selectExpr("*", *cast_exprs).selectExpr(*output_cols, outcome_sql)


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as runner rows."""
    return parsed_df.filter("outcome = 'accepted'").select(
        "line_id", "specialite", *RUNNER_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    return to_quarantine_rows(
        parsed_df.filter("outcome not in ('accepted', 'skipped')"),
        "history_lines",
        record_id=F.col("line_id"),
        race_date=F.lit(None),
        origin=F.col("file_path"),
        reason=F.col("outcome"),
        content=F.col("line_text"),
    )


def _parse_file_name(specialities: Sequence[str]) -> dict[str, Column]:
    file_name = F.substring_index("file_path", "/", -1)
    pattern = rf"({HISTORY_FILE_KIND}|{CARD_FILE_KIND})_({'|'.join(specialities)})\.csv"
    return {
        "kind": F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit("")),
        "specialite": F.nullif(F.regexp_extract(file_name, pattern, 2), F.lit("")),
    }


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field_sql(field_sql: str, column_type: str) -> str:
    """Return SQL that casts a raw field to ``column_type``, yielding null for invalid values."""
    if column_type == "string":
        return field_sql
    normalized_sql = (
        f"substring_index({field_sql}, '.', 1)"
        if column_type in ("int", "bigint")
        else field_sql
    )
    cast_sql = f"try_cast({normalized_sql} as {column_type})"
    is_valid_sql = rf"{field_sql} rlike r'\A(?:{_FIELD_PATTERNS[column_type]})\z'"
    if column_type == "double":
        is_valid_sql += f" and {is_finite_sql(cast_sql)}"
    return f"if({is_valid_sql}, {cast_sql}, null)"
