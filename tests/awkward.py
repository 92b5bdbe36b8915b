"""A small edge-case dataset covering every input table. All malformed text is synthetic."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import numpy as np

from tests.building import (
    BASE_DATE,
    bet,
    blobs,
    make_participant,
    make_fetch,
    make_participants_body,
    make_payout,
    make_pick,
    make_point_rows,
    programme,
    race,
    runners,
)

EDGE_CASE_NAMES = [
    'O"NEIL; JR',
    "BACK\\SLASH\\",
    ' \\" ',
    "TWO\nLINES",
    "CR\rAND\r\nLF",
    "ÉTÉ 🐎 ",
    "0",
    "",
    '"',
    "#1",
]
EDGE_CASE_FOLDERS = ["", "essai été/2", " 3  2024", "12345 7", "~", "a*%41"]


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "programme_docs": _build_programme_docs(),
        "runner_docs": _build_runner_docs(),
        "payout_docs": _build_payout_docs(),
        "runner_history": _build_runner_history(),
        "race_cards": _build_race_cards(),
        "picks": _picks(),
        "payouts": _build_payouts(),
        "race_list": _race_list(),
        "history_lines": _build_archive_lines(),
        "param_files": _build_parameter_files(),
        "run_requests": _build_run_requests(),
        "point_sets": _build_points(),
    }


def _build_programme_docs() -> list[dict]:
    full_programme = programme(
        race(
            1,
            ordreArrivee=[[2], [1, 3]],
            libelle='PRIX "A";\nB ',
            libelleCourt="",
            montantPrix=1e7,
        ),
        race(2, "TROT_ATTELE", distance="NC", ordreArrivee=[]),
        race(3, statut="COURSE_ANNULEE"),
        race(4, "Plat"),
        race(5, None),
        race(None),
        race(6, "OBSTACLE"),
        race(7, "TROT_MONTE"),
        race(8),
    )
    return [
        make_fetch(1, "main", programme(race(1), race(3))),
        make_fetch(2, "main", full_programme, hour=24),
        make_fetch(2, "main", full_programme, hour=24),
        make_fetch(3, "main", "<html>busy</html>", hour=30),
        make_fetch(4, "relay", programme(race(1))),
        make_fetch(5, "night", programme(race(1), reunion=2, statut="ANNULEE")),
        make_fetch(6, "main", None, on=1, status=None),
        make_fetch(7, "main", {"programme": {"reunions": {}}}, on=1),
        make_fetch(8, "main", {"programme": {"reunions": []}}, on=3),
        make_fetch(9, "main", programme(race(1), hippodrome=None), on=4, hour=23.99),
    ]


def _build_runner_docs() -> list[dict]:
    named_participants = [
        make_participant(number, nom=name)
        for number, name in enumerate(EDGE_CASE_NAMES, 1)
    ]
    mixed_validity_body = make_participants_body(
        make_participant(1, age=4, indicateurInedit=True, deferre=""),
        make_participant(1, age="NC"),
        make_participant(2, None, placeCorde=3),
        make_participant(3, dernierRapportDirect={"typeRapport": "DIRECT"}),
        make_participant(4, gainsParticipant={"gainsCarriere": 5}),
        make_participant(5, gainsParticipant=None),
        None,
        7,
    )
    return [
        make_fetch(1, "R1/C1", make_participants_body(make_participant(9))),
        make_fetch(2, "R1/C1", make_participants_body(*named_participants)),
        make_fetch(3, "R1/C1", '{"participants": [{"nom": "CUT', hour=9),
        make_fetch(4, "R1/C2", mixed_validity_body),
        make_fetch(4, "R1/C2", mixed_validity_body),
        make_fetch(5, "R1/C3", make_participants_body(make_participant(1))),
        make_fetch(
            6,
            "R1/C6",
            make_participants_body(
                make_participant(1, None, gainsParticipant=None),
                make_participant(2, None, gainsParticipant=None),
            ),
        ),
        make_fetch(7, "R1/C7", " \n\t", hour=5),
        make_fetch(
            8, "R1/C7", make_participants_body(make_participant(1)), hour=6, status=503
        ),
        make_fetch(9, "R1/C7", {"Participants": []}, hour=6),
        make_fetch(10, "R1/C7", '{"participants": []} and more', hour=6),
        make_fetch(11, "R1/C7", None, hour=6, status=None),
        make_fetch(12, "R1/C8", make_participants_body()),
        make_fetch(13, "R01/C1", make_participants_body(make_participant(1))),
        make_fetch(
            14,
            "R1/C1",
            make_participants_body(make_participant(1, ordreArrivee=1)),
            on=4,
            hour=700,
        ),
        make_fetch(
            15,
            "R1/C1",
            make_participants_body(make_participant(1), make_participant(2)),
            on=4,
            hour=13,
        ),
    ]


def _build_payout_docs() -> list[dict]:
    bets = [
        bet("E_SIMPLE_GAGNANT", (450, ["2"])),
        bet(
            "SIMPLE_PLACE_INTERNATIONAL",
            (150, ["02", " 1 ", "NP", "1.5", "1"]),
            (None, ["3"]),
            ("NC", ["4"]),
        ),
        bet("e_simple_place", (110, ["5"])),
        bet(None, (110, ["6"])),
    ]
    return [
        make_fetch(1, "R1/C1", bets),
        make_fetch(2, "R1/C2", [bet("E_SIMPLE_PLACE", (200, ["1"]))]),
        make_fetch(3, "R1/C2", [], hour=9),
        make_fetch(4, "R1/C3", [bet("E_SIMPLE_PLACE", (300, ["1"]))]),
        make_fetch(5, "R1/C6", {"code": 204}),
        make_fetch(6, "R1/C7", "["),
    ]


def _build_runner_history() -> list[dict]:
    rows = [
        *runners(120, "plat"),
        *runners(64, "trot_attele", 1, seed=1),
        *runners(3, "trot_monte", 1_000, seed=2),
        *runners(1, "obstacle", 2_000, seed=3),
        *runners(2, "Plat é/x", 3_000, seed=4),
        *runners(1, "", 4_000, seed=5),
    ]
    forms = [
        None,
        "",
        "xyz",
        "12a",
        "2A3H",
        "2a,a3a",
        "da2a",
        "5ada1a",
        "6hts3h",
        "RpTo,,",
        "1a" * 5_000,
    ]
    for row, form in zip(rows, forms, strict=False):
        row["musique"] = form
    for row, name in zip(rows[20:], EDGE_CASE_NAMES, strict=False):
        row["nom"] = name
    overrides = [
        {"rapport": nan},
        {"rapport": inf, "gain_carriere": -inf},
        {"numero": None},
        {"numero": None, "age": None},
        {"hippo_code": None, "deferre": None, "sexe": None},
        {"hippo_code": "", "deferre": "0", "sexe": "Males"},
        {"hippo_code": "é", "ordre_arrivee": None, "indicateur_inedit": False},
        {"ordre_arrivee": 0, "handicap_valeur": 1e-7},
    ]
    for row, override in zip(rows[40:], overrides, strict=False):
        row.update(override)
    for row in rows[120:184]:
        row.update(gain_places=0.1)
    for row in rows[184:187]:
        row.update(age=None, ordre_arrivee=9)
    duplicates = [
        {**row, "line_id": 2 + 3 * index, "age": None}
        for index, row in enumerate(rows[:4])
    ]
    return rows + duplicates


def _build_race_cards() -> list[dict]:
    rows = [
        *runners(24, "plat", seed=6, tracks="AZB"),
        *runners(8, "trot_attele", 100, seed=7),
        *runners(2, "trot_monte", 200, seed=8),
        *runners(2, "obstacle", 300, seed=9),
        *runners(2, "poney", 400, seed=10),
    ]
    rows[1].update(numero=None, rapport=nan)
    rows[2].update(hippo_code=None, musique=None, nombre_courses=0)
    return [
        {**row, "ordre_arrivee": None} for row in [*rows, {**rows[0], "line_id": 500}]
    ]


def _picks() -> list[dict]:
    return [
        *[
            make_pick(1),
            make_pick(1),
            make_pick(2),
            make_pick(None, 2),
            make_pick(3, 2, place=0),
            make_pick(4, 2, nom=None),
        ],
        *[
            make_pick(number, index_classifier="", specialite="trot attele")
            for number in range(1, 5)
        ],
        *[
            make_pick(1, folder=folder)
            for folder in (*EDGE_CASE_FOLDERS, "nothing paid")
        ],
    ]


def _build_payouts() -> list[dict]:
    return [
        *[
            make_payout(1, 1.5),
            make_payout(1, 1.5),
            make_payout(1, 1.7),
            make_payout(1, 6.0, pari="E_SIMPLE_GAGNANT"),
        ],
        *[
            make_payout(2, nan),
            make_payout(3, 2.0, 2, pari=None),
            make_payout(None, 9.0, 2),
            make_payout(4, None, 2),
        ],
        *[
            make_payout(2, 3.0, specialite="poney"),
            make_payout(2, 8.0, specialite="obstacle", pari="E_SIMPLE_GAGNANT"),
        ],
        *[make_payout(1, 1.1, folder=folder) for folder in EDGE_CASE_FOLDERS],
    ]


def _race_list() -> list[dict]:
    base_row = {
        "folder": "03 2024",
        "race_date": BASE_DATE,
        "reunion": 1,
        "course": 1,
        "hippo_code": "OLD",
    }
    return [
        {
            **base_row,
            "line_id": 1,
            "ordre_arrivee": [[1], [2, 3]],
            "discipline": "PLAT",
        },
        {**base_row, "line_id": 5, "hippo_code": "NEW"},
        {**base_row, "line_id": 3, "folder": ""},
        {**base_row, "line_id": 4, "course": None},
        {**base_row, "line_id": 6, "folder": "only rejects", "reunion": None},
    ]


def make_archive_line(**overrides: str) -> str:
    """Return a well-formed archive line, with field overrides passed as ``f<position>`` keyword arguments."""
    valid_line = "2020-01-31;1;2;VIN;VALLON;HORSE;3;4.5;6;MALES;T;PARTANT;;;False;1a;9;1;2;0;1;3.0;2000;0;1e3;0;0;0;0;0;.5;0"
    return ";".join(
        overrides.get(f"f{position}", text)
        for position, text in enumerate(valid_line.split(";"))
    )


def _build_archive_lines() -> list[dict]:
    texts = [
        *["date;reunion", "", "   ", make_archive_line(), make_archive_line()],
        *[
            make_archive_line(f5=name)
            for name in ('"A;""B"" "', "BACK\\", '""', '"OPEN', " SPACED ")
        ],
        make_archive_line(f5='"' + "x" * 9_000 + '"'),
        *[make_archive_line(f0=text) for text in ("2020-02-30", "2020-1-31", "")],
        *[
            make_archive_line(f6=text)
            for text in ("-3.0", "3.5", "3.00", " 3", "2147483648", "")
        ],
        *[
            make_archive_line(f7=text)
            for text in ("4,5", "nan", "inf", "1e999", "4.5d")
        ],
        *[
            make_archive_line(f14="true"),
            make_archive_line()[:40],
            make_archive_line() + make_archive_line(),
        ],
    ]
    paths = ["a/b/participants_plat.csv"] * len(texts)
    edge_case_paths = [
        "old_participants_obstacle.csv.bak",
        "a/participants_plat_poney.csv",
        "a/topredict_plat.csv",
    ]
    edge_case_paths += [
        "participants_plat.csv/notes",
        "a/Participants_plat.csv",
        "a/participants_platXcsv",
    ]
    lines = zip(
        paths + edge_case_paths,
        texts + [make_archive_line()] * len(edge_case_paths),
        strict=True,
    )
    return [
        {"line_id": 2 * index, "file_path": path, "line_text": text}
        for index, (path, text) in enumerate(lines)
    ]


def _build_parameter_files() -> list[dict]:
    files = {
        "ridgeclassifier_plat.json": '{"ridgeclassifier__solver": "svd", "alpha": 2, "alpha": 1.0, "x": [1]}',
        "ridgeclassifier_trot_monte.json": "{}",
        "ridgeclassifier_poney.json": '{"ridgeclassifier__fit_intercept": false, "sgdclassifier__eta0": 1e-1}',
        "sgdclassifier_plat.json": '{"sgdclassifier__loss": "no such loss", "sgdclassifier__penalty": null}',
        "sgdclassifier_obstacle.json": '{"sgdclassifier__loss": ',
        "mlpclassifier_plat.json": "",
        "mlpclassifier_obstacle.json": '[{"units": 3}]',
        "adaboostclassifier_plat.json": "{} {}",
        "kneighborsclassifier_trot_attele.json": '{"n_neighbors": 99, "metric": "cosine"}',
        "decisiontreeclassifier_plat.json": '{"max_depth": null, "max_features": "sqrt", "note": "7"}',
        "RidgeClassifier_PLAT.JSON": "{}",
    }
    return [{"file_name": name, "body": body} for name, body in files.items()]


def _build_run_requests() -> list[dict]:
    start_texts = [
        None,
        "",
        "01032024",
        "010324",
        "1/03/2024",
        "01/03/24",
        " 01032024",
        "01032024\n",
        "30022024",
    ]
    start_texts += ["01010000", "01010001", "2024-03-01", "٠١٠٣٢٠٢٤", "290200"]
    overrides = [
        {"start_text": start_text, "day_count": 3} for start_text in start_texts
    ] + [
        {"job": "results", "day_count": 1},
        {"job": "results"},
        {"start_text": "01032024"},
        {
            "start_text": "01032015",
            "end_text": "05032024",
            "day_count": 1,
            "step_days": 3,
        },
        {"start_text": "01032024", "end_text": "05/03/2024"},
        {"start_text": "01032024", "end_text": "01022024"},
        {"start_text": "01032024", "day_count": -2},
        {"start_text": "01032024", "day_count": 5, "step_days": 0},
        {"start_text": "01032024", "day_count": 5, "step_days": 2**31 - 1},
        {"start_text": "311299", "day_count": 2, "run_date": date(1999, 6, 1)},
    ]
    return [
        {
            "request_id": index,
            "job": "history",
            "run_date": date(2024, 3, 6),
            **override,
        }
        for index, override in enumerate(overrides)
    ]


def _build_points() -> list[dict]:
    grid_points = [(x, y) for x in range(12) for y in range(12)]
    skewed_points = np.vstack([blobs(90), np.tile([[0.1, 0.1]], (45, 1)), [[40, 40]]])
    point_sets = [
        skewed_points,
        grid_points,
        [(1, 1)],
        [(1, 1), (2, 2)],
        [(0.1, 0.1)] * 14,
        [(0.1, y) for y in range(30)],
    ]
    non_finite_points = [(nan, 1), (1, inf)]
    rows = make_point_rows(
        *point_sets, non_finite_points, [(0, 0)] * 7 + [(1, 1)] * 7 + non_finite_points
    )
    return [*rows, {"point_id": 9_999, "set_id": 1, "x": None, "y": 1.0}]
