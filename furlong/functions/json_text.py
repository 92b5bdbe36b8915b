"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(json_col: Column, schema: str) -> Column:
    """Parse a JSON object; missing or wrongly typed fields become null without affecting the others."""
    return F.from_json(json_col, schema, _JSON_OPTIONS)


def parse_fields_once(json_col: Column, schema: str) -> Column:
    """Like `parse_fields`, but wrapped in a generator so that predicate pushdown cannot duplicate the parsing."""
    return F.explode(F.array(parse_fields(json_col, schema)))


def with_json_value(df: DataFrame, json_col: str, value_type: str) -> DataFrame:
    """Add ``well_formed`` (the column holds exactly one JSON value) and the parsed ``value`` if its type matches.

    Spark's parser ignores trailing content after a complete value. To detect it, the text is wrapped in an
    object with a final sentinel field, which is reached only if everything before it parses. A second pass
    wraps the text in an array to verify that it is a single value and injects no extra fields.
    """
    wrapped_json = F.concat(F.lit('{"value":'), json_col, F.lit(',"ended":true}'))
    parsed = parse_fields_once(wrapped_json, f"value {value_type}, ended boolean")
    well_formed = F.expr(
        f"(_parsed.ended and json_array_length('[' || {json_col} || ']') = 1) is true"
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumns(
            {
                "well_formed": well_formed,
                "value": F.when(well_formed, F.col("_parsed.value")),
            }
        )
        .drop("_parsed")
    )
