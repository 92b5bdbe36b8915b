"""Numeric encodings for sex, shoeing and finishing position, and string formats for keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The racing service's values for sex and shoeing; each value is encoded as its index.
SEXES = ("MALES", "FEMELLES", "HONGRES")
SHOEINGS = (
    "",
    "DEFERRE_ANTERIEURS_POSTERIEURS",
    "DEFERRE_POSTERIEURS",
    "DEFERRE_ANTERIEURS",
    "REFERRE_ANTERIEURS_POSTERIEURS",
    "PROTEGE_ANTERIEURS_DEFERRRE_POSTERIEURS",
    "PROTEGE_ANTERIEURS",
    "PROTEGE_ANTERIEURS_POSTERIEURS",
    "DEFERRE_ANTERIEURS_PROTEGE_POSTERIEURS",
    "PROTEGE_POSTERIEURS",
)

# Finishing positions that define the positive class for each of the two labels.
PLACED_POSITIONS = (1, 2)
FOURTH_POSITIONS = (4,)


def sex_code(sex: Column) -> Column:
    """Encode sex as 0 to 2, or -1 for unknown values."""
    return _index_of(SEXES, sex, unknown=-1)


def shoeing_code(shoeing: Column) -> Column:
    """Encode shoeing as 1 to 9; any other value maps to 0, the code for a normally shod horse."""
    return _index_of(SHOEINGS, shoeing, unknown=0)


def finish_label(
    position: Column,
    positions: Sequence[int] = PLACED_POSITIONS,
    hit: int = 1,
    miss: int = 0,
) -> Column:
    """Return ``hit`` if ``position`` is in ``positions``, otherwise ``miss`` (including when it is null)."""
    return F.when(position.isin(*positions), hit).otherwise(miss)


def race_ref() -> Column:
    """Format the race reference as the racing service does, e.g. ``R3/C5``."""
    return F.concat(F.lit("R"), "reunion", F.lit("/C"), "course")


def runner_ref() -> Column:
    """Format the runner key as in score files, which repeat the meeting number: ``2023-03-05-2-2-7-11``."""
    return F.concat_ws("-", "race_date", "reunion", "reunion", "course", "numero")


def _index_of(categories: Sequence[str], value: Column, unknown: int) -> Column:
    return F.greatest(
        F.array_position(F.lit(list(categories)), value) - 1, F.lit(unknown)
    ).cast("int")
