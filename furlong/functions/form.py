"""Parse and score form strings such as ``4aDa(22)0m``, which list a runner's recent finishes, newest first.

A token is a finish code (a position, or a letter for an incident) followed by a discipline letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token regexes: one for model scoring, and a narrower one that excludes finish code R and disciplines p and o.
SCORED_TOKEN = "(?i)([0-9,DTAR])[amhscpo,]"
NARROW_TOKEN = "(?i)[0-9,DTA][amhsc,]"

# Penalty points for unplaced (0), disqualified (D), fell (T), pulled up (A) and demoted (R).
# Positions 1 to 9 score their numeric value.
PENALTY_POINTS = {"0": 11, "D": 6, "T": 11, "A": 11, "R": 11}
NO_FORM_SCORE = 11.0


def form_tokens(form: Column, pattern: str = NARROW_TOKEN) -> Column:
    """Extract a form string's tokens from left to right; null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(form, F.lit("")), F.lit(pattern), 0)


def form_length(form: Column) -> Column:
    """Return the number of scored tokens in a form string."""
    return F.length(_extract_finish_codes(form))


def form_points(form: Column) -> Column:
    """Sum a form string's penalty points, stopping at the first finish code that is a comma or lowercase."""
    encoded = F.regexp_extract(
        _extract_finish_codes(form), f"^[1-9{''.join(PENALTY_POINTS)}]*", 0
    )
    # Unary-encode the points and take the length: this supports codegen, whereas an array aggregate is interpreted.
    for finish_code, points in (
        {str(position): position for position in range(2, 10)} | PENALTY_POINTS
    ).items():
        encoded = F.replace(encoded, F.lit(finish_code), F.lit("1" * points))
    return F.length(encoded)


def form_score(form: Column) -> Column:
    """Return the mean penalty points per token, counting tokens after `form_points` stops too; lower is better."""
    return F.coalesce(
        F.try_divide(form_points(form), form_length(form)), F.lit(NO_FORM_SCORE)
    )


def _extract_finish_codes(form: Column) -> Column:
    """Concatenate the finish code (first character) of every scored token into one string."""
    return F.concat_ws("", F.regexp_extract_all(form, F.lit(SCORED_TOKEN), 1))
