"""Validate runner documents and flatten them into the runner file schema.

Each document contains one race, so rules that compare runners within a race are array expressions on
a single row and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import race_ref
from furlong.schemas import PRIZE_MONEY, RUNNER_COLUMNS
from furlong.sources.documents import (
    REQUEST_KEY,
    RUNNERS,
    to_document_rejects,
    parse_item,
)

# Maps runner column names to their source field paths in a participant entry.
ENTRY_FIELDS = {
    "nom": "nom",
    "numero": "numero",
    "rapport": "dernierRapportDirect.rapport",
    "age": "age",
    "sexe": "sexe",
    "race": "race",
    "statut": "statut",
    "oeilleres": "oeilleres",
    "deferre": "deferre",
    "indicateur_inedit": "indicateurInedit",
    "musique": "musique",
    "nombre_courses": "nombreCourses",
    "nombre_victoires": "nombreVictoires",
    "nombre_places": "nombrePlaces",
    "nombre_places_second": "nombrePlacesSecond",
    "nombre_places_troisieme": "nombrePlacesTroisieme",
    "ordre_arrivee": "ordreArrivee",
    "handicap_distance": "handicapDistance",
    "gain_carriere": "gainsParticipant.gainsCarriere",
    "gain_victoires": "gainsParticipant.gainsVictoires",
    "gain_places": "gainsParticipant.gainsPlace",
    "gain_annee_en_cours": "gainsParticipant.gainsAnneeEnCours",
    "gain_annee_precedente": "gainsParticipant.gainsAnneePrecedente",
    "place_corde": "placeCorde",
    "handicap_valeur": "handicapValeur",
    "handicap_poids": "handicapPoids",
}


def validate_runners(validated_docs: DataFrame) -> DataFrame:
    """Parse the ``items`` of validated runner documents into typed ``entries``, each with a ``verdict``.

    A runner is ``unpriced`` if it has no odds while another runner in the race does, as with non-starters.
    It is ``malformed`` if its odds value is null, or its prize money is incomplete in a race that reports
    prize money. Otherwise it is ``ok``.
    """
    fields_sql = ", ".join(
        f"runner.{field} as {name}" for name, field in ENTRY_FIELDS.items()
    )
    flatten_sql = f"""transform(runners, runner -> struct(
        runner.dernierRapportDirect is not null as priced,
        runner.gainsParticipant is not null as with_prizes,
        struct({fields_sql}) as fields))"""
    prizes_incomplete_sql = " or ".join(
        f"runner.fields.{name} is null" for name in PRIZE_MONEY
    )
    entries_sql = f"""transform(runners, runner -> struct(
        runner.fields as fields,
        case when race_priced and not runner.priced then 'unpriced'
             when runner.priced and runner.fields.rapport is null then 'malformed'
             when race_with_prizes and ({prizes_incomplete_sql}) then 'malformed'
             else 'ok' end as verdict))"""
    race_flags_sql = """inline(array(struct(
        exists(runners, runner -> runner.priced) as race_priced,
        if(exists(runners, runner -> runner.priced),
           exists(runners, runner -> runner.with_prizes and runner.priced),
           exists(runners, runner -> runner.with_prizes)) as race_with_prizes)))"""
    return (
        validated_docs.withColumn(
            "runners",
            F.transform("items", lambda item_json: parse_item(item_json, RUNNERS)),
        )
        .withColumn("runners", F.expr(flatten_sql))
        .selectExpr("*", race_flags_sql)
        .withColumn("entries", F.expr(entries_sql))
        .drop("items", "runners", "race_priced", "race_with_prizes")
    )


def entry_verdicts(validated_runners: DataFrame) -> DataFrame:
    """Return one row per participant entry, numbered from 1, with its main fields and validation verdict."""
    return _explode_entries(validated_runners).select(
        "race_date",
        F.col("asked_for").alias("race_ref"),
        (F.col("index") + 1).alias("entry_no"),
        "doc_id",
        *[
            f"entry.fields.{name}"
            for name in ("numero", "nom", "rapport", "gain_carriere")
        ],
        "entry.verdict",
    )


def malformed_runners(validated_runners: DataFrame) -> DataFrame:
    """Return the malformed runners in the quarantine schema."""
    return to_document_rejects(
        _explode_entries(validated_runners).filter("entry.verdict = 'malformed'"),
        RUNNERS,
        part=F.format_string("participants[%d]", "index"),
        reason=F.lit("malformed_runner"),
        content=F.to_json("entry.fields"),
    )


def build_runner_rows(races: DataFrame, validated_runners: DataFrame) -> DataFrame:
    """Return the speciality and the 32 runner columns for every valid runner in the given races.

    A field that is null for all valid runners in a race defaults to 0, ``'0'`` or false. If it is null
    for only some of them, those nulls are preserved.
    """
    reported_sql = ", ".join(
        f"exists(kept, runner -> runner.{name} is not null) as {name}"
        for name in ENTRY_FIELDS
    )
    select_exprs = [
        (
            f"if(reported.{name}, runner.{name}, cast(0 as {data_type})) as {name}"
            if name in ENTRY_FIELDS
            else name
        )
        for name, data_type in RUNNER_COLUMNS.items()
    ]
    return (
        _join_valid_runners(races, validated_runners)
        .withColumn("reported", F.expr(f"struct({reported_sql})"))
        .withColumn("runner", F.explode("kept"))
        .selectExpr("specialite", *select_exprs)
    )


def count_missing_fields(races: DataFrame, validated_runners: DataFrame) -> DataFrame:
    """Count, per speciality and column, the races and runners whose values are defaulted or left null."""
    null_counts_sql = ", ".join(
        f"'{name}', size(filter(kept, runner -> runner.{name} is null))"
        for name in ENTRY_FIELDS
    )
    race_null_counts = _join_valid_runners(races, validated_runners).selectExpr(
        "specialite",
        "size(kept) as runners",
        f"stack({len(ENTRY_FIELDS)}, {null_counts_sql}) as (column_name, lacking)",
    )
    is_defaulted = F.col("lacking") == F.col("runners")

    def count_missing_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lacking")).otherwise(0))

    return (
        race_null_counts.filter("runners > 0")
        .groupBy("specialite", "column_name")
        .agg(
            F.count("*").alias("races"),
            F.count_if(is_defaulted).alias("races_defaulted"),
            count_missing_if(is_defaulted).alias("rows_defaulted"),
            count_missing_if(~is_defaulted).alias("rows_null"),
        )
    )


def _explode_entries(validated_runners: DataFrame) -> DataFrame:
    return validated_runners.select(
        "doc_id", *REQUEST_KEY, F.posexplode("entries").alias("index", "entry")
    )


def _join_valid_runners(races: DataFrame, validated_runners: DataFrame) -> DataFrame:
    valid_entries = F.expr(
        "filter(entries, entry -> entry.verdict = 'ok').fields"
    ).alias("kept")
    valid_docs = validated_runners.filter("reason is null").select(
        *REQUEST_KEY, valid_entries
    )
    return races.withColumn("asked_for", race_ref()).join(valid_docs, list(REQUEST_KEY))
