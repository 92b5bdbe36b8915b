"""Schemas, keys and shared constants for the racing data."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

SPECIALITIES = ("trot_attele", "trot_monte", "plat", "obstacle")

RACE_KEY = ("race_date", "reunion", "course")
RUNNER_KEY = (*RACE_KEY, "numero")

WIN_BET = "E_SIMPLE_GAGNANT"
PLACE_BET = "E_SIMPLE_PLACE"

CAREER_COUNTS = (
    "nombre_courses",
    "nombre_victoires",
    "nombre_places",
    "nombre_places_second",
    "nombre_places_troisieme",
)
PRIZE_MONEY = (
    "gain_carriere",
    "gain_victoires",
    "gain_places",
    "gain_annee_en_cours",
    "gain_annee_precedente",
)

# Numeric runner columns that are known before the race.
MEASURES = (
    "numero",
    "rapport",
    "age",
    *CAREER_COUNTS,
    "distance",
    "handicap_distance",
    *PRIZE_MONEY,
)

# Model features: the measures, encoded sex, form score and two categorical columns.
NUMERIC_FEATURES = (*MEASURES[:3], "sexe", "musique", *MEASURES[3:])
FEATURES = (*NUMERIC_FEATURES, "hippo_code", "deferre")

RACE_KEY_COLUMNS = {"race_date": "date", "reunion": "bigint", "course": "int"}

RUNNER_COLUMNS = {
    **RACE_KEY_COLUMNS,
    "hippo_code": "string",
    "hippo_nom": "string",
    "nom": "string",
    "numero": "int",
    "rapport": "double",
    "age": "int",
    "sexe": "string",
    "race": "string",
    "statut": "string",
    "oeilleres": "string",
    "deferre": "string",
    "indicateur_inedit": "boolean",
    "musique": "string",
    **dict.fromkeys(CAREER_COUNTS, "int"),
    "ordre_arrivee": "int",
    "distance": "int",
    "handicap_distance": "int",
    **dict.fromkeys(PRIZE_MONEY, "double"),
    "place_corde": "int",
    "handicap_valeur": "double",
    "handicap_poids": "int",
}

PICK_COLUMNS = {
    "index_classifier": "string",
    **RACE_KEY_COLUMNS,
    "numero": "int",
    "place": "int",
    "nom": "string",
    "specialite": "string",
    "hippo_code": "string",
}

PAYOUT_COLUMNS = {
    "specialite": "string",
    **RACE_KEY_COLUMNS,
    "pari": "string",
    "numero": "int",
    "rapport": "double",
}

CATALOGUE_COLUMNS = {
    **RACE_KEY_COLUMNS,
    "libelle": "string",
    "libelle_court": "string",
    "montant_prix": "double",
    "distance": "int",
    "distance_unit": "string",
    "discipline": "string",
    "specialite": "string",
    "nombre_declares_partants": "int",
    "ordre_arrivee": "array<array<int>>",
    "hippo_code": "string",
    "hippo_court": "string",
    "hippo_long": "string",
}

RUNNER_LINE_COLUMNS = {"line_id": "bigint", "specialite": "string", **RUNNER_COLUMNS}


def _fetch_table_columns(request_key_col: str) -> Columns:
    return {
        "doc_id": "bigint",
        "race_date": "date",
        request_key_col: "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    }


INPUT_TABLES: Mapping[str, Columns] = {
    "programme_docs": _fetch_table_columns("feed"),
    "runner_docs": _fetch_table_columns("race_ref"),
    "payout_docs": _fetch_table_columns("race_ref"),
    "runner_history": RUNNER_LINE_COLUMNS,
    "race_cards": RUNNER_LINE_COLUMNS,
    "picks": {"folder": "string", **PICK_COLUMNS},
    "payouts": {"folder": "string", **PAYOUT_COLUMNS},
    "race_list": {"line_id": "bigint", "folder": "string", **CATALOGUE_COLUMNS},
    "history_lines": {
        "line_id": "bigint",
        "file_path": "string",
        "line_text": "string",
    },
    "param_files": {"file_name": "string", "body": "string"},
    "run_requests": {
        "request_id": "bigint",
        "job": "string",
        "run_date": "date",
        "start_text": "string",
        "end_text": "string",
        "day_count": "int",
        "step_days": "int",
    },
    "point_sets": {
        "point_id": "bigint",
        "set_id": "bigint",
        "x": "double",
        "y": "double",
    },
    "point_set_kinds": {"set_id": "bigint", "kind": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def chosen_specialities(names: str | None) -> tuple[str, ...]:
    """Parse a case-insensitive, comma-separated list of specialities. ``None`` selects all four."""
    if names is None:
        return SPECIALITIES
    requested = {name.strip().lower() for name in names.split(",")}
    if unknown := requested - set(SPECIALITIES):
        raise ValueError(
            f"unknown specialities {sorted(unknown)}; choose among {', '.join(SPECIALITIES)}"
        )
    return tuple(name for name in SPECIALITIES if name in requested)
