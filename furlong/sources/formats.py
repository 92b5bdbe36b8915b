"""File formats that define how table columns are serialized."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from furlong.functions.numbers import is_finite_sql


class ParquetFormat:
    """Parquet files, which store typed values without conversion."""

    source = "parquet"
    options: Mapping[str, str] = {}

    def stored_as(self, name: str, dtype: str) -> tuple[str, str]:
        """Return a column's name and data type in the file schema."""
        return name, dtype

    def encode(self, expr: str, dtype: str) -> str:
        """Return the SQL expression that serializes a value for storage."""
        return expr

    def decode(self, expr: str, dtype: str) -> str:
        """Return the SQL expression that deserializes a stored value."""
        return expr


@dataclass(frozen=True)
class SemicolonCsvFormat:
    """Semicolon-delimited UTF-8 CSV with a header per file, quotes escaped by doubling, and nulls as empty fields.

    Booleans are written as ``True`` and ``False``, and arrays as JSON. Empty strings and non-finite numbers
    are written as null; all other values round-trip unchanged.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    decimal_comma: bool = False

    source = "csv"
    options = {
        "sep": ";",
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }

    def stored_as(self, name: str, dtype: str) -> tuple[str, str]:
        """Return a column's CSV header and its data type in the reader schema."""
        read_as_string = dtype.startswith("array") or (
            dtype == "double" and self.decimal_comma
        )
        return self.headers.get(name, name), "string" if read_as_string else dtype

    def encode(self, expr: str, dtype: str) -> str:
        """Return the SQL expression that serializes a value to a CSV field."""
        if dtype == "string":
            return f"nullif({expr}, '')"
        if dtype == "boolean":
            return f"case when {expr} then 'True' when not {expr} then 'False' end"
        if dtype == "double":
            number_sql = f"""case when abs({expr}) < 1e15 and {expr} = rint({expr}) then bigint({expr}) || '.0'
                              when {is_finite_sql(expr)} then string({expr}) end"""
            return (
                f"replace({number_sql}, '.', ',')" if self.decimal_comma else number_sql
            )
        return f"to_json({expr})" if dtype.startswith("array") else expr

    def decode(self, expr: str, dtype: str) -> str:
        """Return the SQL expression that deserializes a CSV field."""
        if dtype == "double" and self.decimal_comma:
            return f"double(replace({expr}, ',', '.'))"
        return f"from_json({expr}, '{dtype}')" if dtype.startswith("array") else expr


PARQUET = ParquetFormat()
