"""Builders for small test input tables. All horses, races and documents are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from furlong.functions.codes import SEXES, SHOEINGS
from furlong.schemas import CAREER_COUNTS, INPUT_TABLES, PRIZE_MONEY

BASE_DATE = date(2024, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<array<int>>": pa.list_(pa.list_(pa.int32())),
}
_PRIZE_FIELDS = (
    "gainsCarriere",
    "gainsVictoires",
    "gainsPlace",
    "gainsAnneeEnCours",
    "gainsAnneePrecedente",
)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in INPUT_TABLES[table_name].items()
            }
        ),
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_fetch(
    doc_id: int,
    request_key: str,
    body,
    on: int = 0,
    hour: float = 8,
    status: int | None = 200,
) -> dict:
    """Build a fetch record of any document type for day offset ``on``. Non-string, non-null bodies become JSON."""
    return {
        "doc_id": doc_id,
        "race_date": day(on),
        "feed": request_key,
        "race_ref": request_key,
        "fetched_at": datetime.combine(day(on), datetime.min.time(), UTC)
        + timedelta(hours=hour),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def programme(*races: dict, reunion: int = 1, **meeting_fields) -> dict:
    courses = [{"numReunion": reunion, **race_fields} for race_fields in races]
    track = {"code": "VIN", "libelleCourt": "VALLON"}
    return {
        "programme": {
            "reunions": [
                {
                    "numExterne": reunion,
                    "hippodrome": track,
                    "courses": courses,
                    **meeting_fields,
                }
            ]
        }
    }


def race(number: int | None, specialite: str | None = "PLAT", **fields) -> dict:
    return {
        "numExterne": number,
        "numOrdre": number,
        "specialite": specialite,
        "distance": 2000,
        **fields,
    }


def make_participant(number: int, odds: float | None = 4.5, **fields) -> dict:
    odds_fields = {} if odds is None else {"dernierRapportDirect": {"rapport": odds}}
    prizes = dict.fromkeys(_PRIZE_FIELDS, 100 * number)
    return {
        "nom": f"HORSE {number}",
        "numero": number,
        "gainsParticipant": prizes,
        **odds_fields,
        **fields,
    }


def make_participants_body(*participants) -> dict:
    return {"participants": list(participants)}


def bet(bet_type: str | None, *entries: tuple) -> dict:
    """Build one bet of a payout document from ``(cents, runner codes)`` pairs."""
    dividends = [
        {"dividendePourUnEuro": cents, "combinaison": codes} for cents, codes in entries
    ]
    return {"typePari": bet_type, "rapports": dividends}


def make_pick(numero: int | None, course: int = 1, **columns) -> dict:
    return {
        **{
            "folder": "03 2024",
            "index_classifier": "ridgeclassifier",
            "race_date": BASE_DATE,
            "reunion": 1,
        },
        **{
            "course": course,
            "numero": numero,
            "place": 1,
            "nom": f"HORSE {numero}",
            "specialite": "plat",
            **columns,
        },
    }


def make_payout(
    numero: int | None, rapport: float | None, course: int = 1, **columns
) -> dict:
    return make_pick(
        numero, course, **{"pari": "E_SIMPLE_PLACE", "rapport": rapport, **columns}
    )


def runners(
    count: int,
    specialite: str = "plat",
    first_id: int = 0,
    seed: int = 0,
    tracks: str = "AAABBC",
) -> list[dict]:
    """Generate runner rows, eight per race, where runners with lower odds tend to win."""
    rng, rows = np.random.default_rng(seed), []
    for race_index in range(-(-count // 8)):
        strength = rng.normal(size=8)
        positions = np.argsort(np.argsort(-strength + rng.normal(0, 0.6, 8))) + 1
        race_fields = {
            "specialite": specialite,
            "race_date": day(race_index // 3),
            "reunion": seed + 1,
            "course": race_index % 3 + 1,
            "hippo_code": tracks[race_index % len(tracks)],
            "distance": int(rng.integers(16, 30)) * 100,
        }
        for index in range(8):
            rows.append(
                {
                    **race_fields,
                    "line_id": first_id + 3 * len(rows),
                    "nom": f"HORSE {len(rows)}",
                    "numero": index + 1,
                    "rapport": float(np.round(1 + np.exp(2 - strength[index]), 1)),
                    "age": int(rng.integers(2, 10)),
                    "sexe": SEXES[rng.integers(3)],
                    "deferre": SHOEINGS[rng.integers(3)] or None,
                    "musique": "".join(
                        f"{finish}a" for finish in rng.choice(list("1234590D"), 4)
                    ),
                    "ordre_arrivee": int(positions[index]),
                    "handicap_distance": race_fields["distance"]
                    + 25 * int(rng.integers(2)),
                    **{name: int(rng.integers(20)) for name in CAREER_COUNTS},
                    **{name: float(rng.integers(500) * 10_000) for name in PRIZE_MONEY},
                }
            )
    return rows[:count]


def make_point_rows(*point_sets: np.ndarray, seed: int = 0) -> list[dict]:
    """Convert point sets to rows, with set IDs starting at 1 and shuffled point IDs."""
    point_ids = iter(
        np.random.default_rng(seed).permutation(sum(map(len, point_sets))).tolist()
    )
    return [
        {"point_id": next(point_ids), "set_id": set_id, "x": x, "y": y}
        for set_id, points in enumerate(point_sets, 1)
        for x, y in np.asarray(points, float).tolist()
    ]


def blobs(count: int, seed: int = 0, spread: float = 0.4) -> np.ndarray:
    """Return three well-separated Gaussian blobs; point ``i`` belongs to blob ``i % 3``."""
    centres = np.array([[0, 0], [10, 1], [4, 9]])[np.arange(count) % 3]
    return centres + np.random.default_rng(seed).normal(0, spread, (count, 2))


def rings(count: int, seed: int = 0) -> np.ndarray:
    """Return two concentric rings; point ``i`` belongs to ring ``i % 2``."""
    angles = np.linspace(0, 2 * np.pi, count, endpoint=False)
    radii = np.where(np.arange(count) % 2, 1.0, 0.35) + np.random.default_rng(
        seed
    ).normal(0, 0.01, count)
    return np.column_stack([radii * np.cos(angles), radii * np.sin(angles)])
