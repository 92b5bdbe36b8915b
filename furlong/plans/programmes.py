"""Extract races from daily programme documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.json_text import parse_fields, parse_fields_once
from furlong.functions.numbers import finite_or_null
from furlong.schemas import CATALOGUE_COLUMNS, SPECIALITIES
from furlong.sources.documents import (
    PROGRAMMES,
    RACE_SCHEMA,
    REQUEST_KEY,
    get_valid_documents,
    to_document_rejects,
    parse_item,
)

# Status values that the racing API uses for cancelled meetings and races.
CANCELLED_MEETING = "ANNULEE"
CANCELLED_RACE = "COURSE_ANNULEE"


def explode_races(programmes: DataFrame) -> DataFrame:
    """Explode validated programmes into one row per race, with ``meeting`` and ``race`` struct columns."""
    meetings = F.transform("items", lambda item_json: parse_item(item_json, PROGRAMMES))
    return (
        get_valid_documents(programmes)
        .select(
            "doc_id",
            *REQUEST_KEY,
            F.posexplode(meetings).alias("meeting_index", "meeting"),
        )
        .select(
            "doc_id",
            *REQUEST_KEY,
            "meeting_index",
            F.col("meeting").dropFields("courses").alias("meeting"),
            F.posexplode("meeting.courses").alias("race_index", "race_text"),
        )
        .withColumn("race", parse_fields_once(F.col("race_text"), RACE_SCHEMA))
    )


def active_races(programmes: DataFrame) -> DataFrame:
    """Return non-cancelled races in the four supported specialities, each with its meeting's track."""
    is_cancelled = F.col("meeting.statut").eqNullSafe(CANCELLED_MEETING)
    is_cancelled |= F.col("race.statut").eqNullSafe(CANCELLED_RACE)
    return _filter_known_races(
        explode_races(programmes).filter(~is_cancelled),
        F.col("race.numReunion"),
        F.col("race.distance"),
        F.col("meeting.hippodrome.code").alias("hippo_code"),
        F.col("meeting.hippodrome.libelleCourt").alias("hippo_nom"),
    )


def payout_races(programmes: DataFrame) -> DataFrame:
    """Return the races for dividend lookups, including cancelled ones, keyed by the meeting's ``numExterne``."""
    return _filter_known_races(explode_races(programmes), F.col("meeting.numExterne"))


def race_catalogue(programmes: DataFrame) -> DataFrame:
    """Return every listed race with its titles, prize money, race-level track and finishing order."""

    def null_if_empty(field: str) -> Column:
        return F.nullif(F.col(f"race.{field}"), F.lit(""))

    column_exprs = {
        "reunion": F.col("race.numReunion"),
        "course": F.col("race.numOrdre"),
        "libelle": null_if_empty("libelle"),
        "libelle_court": null_if_empty("libelleCourt"),
        "montant_prix": finite_or_null("race.montantPrix"),
        "distance": F.col("race.distance"),
        "distance_unit": null_if_empty("distanceUnit"),
        "discipline": null_if_empty("discipline"),
        "specialite": null_if_empty("specialite"),
        "nombre_declares_partants": F.col("race.nombreDeclaresPartants"),
        "ordre_arrivee": parse_fields(
            F.col("race.ordreArrivee"), CATALOGUE_COLUMNS["ordre_arrivee"]
        ),
        "hippo_code": null_if_empty("hippodrome.codeHippodrome"),
        "hippo_court": null_if_empty("hippodrome.libelleCourt"),
        "hippo_long": null_if_empty("hippodrome.libelleLong"),
    }
    return (
        explode_races(programmes)
        .withColumns(column_exprs)
        .select(*CATALOGUE_COLUMNS)
        .distinct()
    )


def rejected_races(programmes: DataFrame) -> DataFrame:
    """Return races with an unknown speciality or a missing meeting or race number, in the quarantine schema."""
    is_unnumbered = (
        F.col("race.numReunion").isNull() | F.col("race.numExterne").isNull()
    )
    reason = F.when(
        _is_known_speciality(), F.when(is_unnumbered, "unnumbered_race")
    ).otherwise("unknown_speciality")
    return to_document_rejects(
        explode_races(programmes)
        .withColumn("reason", reason)
        .filter("reason is not null"),
        PROGRAMMES,
        part=F.format_string("reunions[%d].courses[%d]", "meeting_index", "race_index"),
        content=F.col("race_text"),
    )


def _is_known_speciality() -> Column:
    return F.col("race.specialite").isin([name.upper() for name in SPECIALITIES])


def _filter_known_races(
    exploded_df: DataFrame, meeting_number: Column, *extra_cols: Column
) -> DataFrame:
    races = exploded_df.filter(_is_known_speciality()).select(
        "race_date",
        meeting_number.alias("reunion"),
        F.col("race.numExterne").alias("course"),
        F.lower("race.specialite").alias("specialite"),
        *extra_cols,
    )
    return races.dropna(subset=["reunion", "course"]).distinct()
