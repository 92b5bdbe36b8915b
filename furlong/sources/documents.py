"""Validate, deduplicate and parse raw API responses from the racing service."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.json_text import parse_fields, with_json_value
from furlong.operators.skew import latest_per_key
from furlong.sources.quarantine import to_quarantine_rows

REQUEST_KEY = ("race_date", "asked_for")
FETCH_ORDER = ("fetched_at", "doc_id")
REJECT_REASONS = ("no_answer", "http_error", "empty_body", "bad_json", "no_list")

CHECKED_COLUMNS = {
    "doc_id": "bigint",
    "race_date": "date",
    "asked_for": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "reason": "string",
    "items": "array<string>",
}


@dataclass(frozen=True)
class DocumentKind:
    """A document type: its source table, request column, JSON path to the item array, and item schema."""

    table: str
    asked_for: str
    list_path: tuple[str, ...]
    item_schema: str


PROGRAMMES = DocumentKind(
    table="programme_docs",
    asked_for="feed",
    list_path=("programme", "reunions"),
    item_schema="""
        numExterne bigint, statut string, hippodrome struct<code string, libelleCourt string>,
        courses array<string>""",
)

# Nested arrays are read as JSON strings and parsed per element, so a malformed element does not affect the rest.
RACE_SCHEMA = """
    numReunion bigint, numExterne int, numOrdre int, statut string, libelle string, libelleCourt string,
    montantPrix double, distance int, distanceUnit string, discipline string, specialite string,
    nombreDeclaresPartants int, ordreArrivee string,
    hippodrome struct<codeHippodrome string, libelleCourt string, libelleLong string>"""
DIVIDEND_SCHEMA = "dividendePourUnEuro double, combinaison array<string>"

RUNNERS = DocumentKind(
    table="runner_docs",
    asked_for="race_ref",
    list_path=("participants",),
    item_schema="""
        nom string, numero int, age int, sexe string, race string, statut string, oeilleres string,
        deferre string, indicateurInedit boolean, musique string, nombreCourses int, nombreVictoires int,
        nombrePlaces int, nombrePlacesSecond int, nombrePlacesTroisieme int, ordreArrivee int,
        handicapDistance int, placeCorde int, handicapValeur double, handicapPoids int,
        dernierRapportDirect struct<rapport double>,
        gainsParticipant struct<gainsCarriere double, gainsVictoires double, gainsPlace double,
                                gainsAnneeEnCours double, gainsAnneePrecedente double>""",
)

DIVIDENDS = DocumentKind(
    table="payout_docs",
    asked_for="race_ref",
    list_path=(),
    item_schema="typePari string, rapports array<string>",
)


def validate_documents(docs_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Add ``reason`` (null for a valid document) and ``items`` (its array elements as JSON strings).

    The request column is renamed to ``asked_for`` so that all document types share one schema downstream.
    """
    body_schema = reduce(
        lambda acc, name: f"struct<{name} {acc}>", kind.list_path[::-1], "array<string>"
    )
    parsed_df = with_json_value(docs_df, "body", body_schema)
    items = F.col(".".join(["value", *kind.list_path]))
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("well_formed"), F.when(items.isNull(), "no_list"))
        .when(F.col("body").rlike(r"[^ \t\r\n]"), "bad_json")
        .otherwise("empty_body")
    )
    new_columns = {"asked_for": F.col(kind.asked_for), "reason": reason, "items": items}
    return parsed_df.withColumns(new_columns).select(*CHECKED_COLUMNS)


def validate_and_deduplicate(
    docs_df: DataFrame, kind: DocumentKind, with_items: bool = True
) -> DataFrame:
    """Return the latest valid document per request and one copy of each rejected document.

    Only rejected documents retain ``body``. Valid documents retain ``items`` if ``with_items`` is set.
    """
    is_valid = F.col("reason").isNull()
    payload_columns = {
        "body": F.when(~is_valid, F.col("body")),
        "items": F.when(is_valid, F.col("items")),
    }
    validated_df = validate_documents(docs_df, kind).withColumns(payload_columns)
    return deduplicate_documents(
        validated_df if with_items else validated_df.drop("items")
    )


def deduplicate_documents(validated_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries and valid documents superseded by a later valid one."""
    keyed_df = validated_df.withColumn(
        "_rejected", F.when(F.col("reason").isNotNull(), F.col("doc_id"))
    )
    return latest_per_key(keyed_df, [*REQUEST_KEY, "_rejected"], FETCH_ORDER).drop(
        "_rejected"
    )


def get_valid_documents(validated_df: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).select(
        "doc_id", *REQUEST_KEY, "items"
    )


def get_rejected_documents(validated_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the documents that failed validation, in the quarantine schema."""
    return to_document_rejects(
        validated_df.filter(F.col("reason").isNotNull()), kind, content=F.col("body")
    )


def to_document_rejects(
    df: DataFrame, kind: DocumentKind, **overrides: Column
) -> DataFrame:
    """Convert rows derived from documents to the quarantine schema."""
    return to_quarantine_rows(
        df,
        kind.table,
        record_id=F.col("doc_id"),
        origin=F.col("asked_for"),
        **overrides,
    )


def parse_item(item_json: Column, kind: DocumentKind) -> Column:
    """Parse one array element with its declared schema. A type mismatch does not affect other items."""
    return parse_fields(item_json, kind.item_schema)
