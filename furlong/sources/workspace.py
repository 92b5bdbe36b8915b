"""Directory layout for the outputs that jobs write and share."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.schemas import (
    CATALOGUE_COLUMNS,
    PAYOUT_COLUMNS,
    PICK_COLUMNS,
    RACE_KEY,
    RACE_KEY_COLUMNS,
    RUNNER_COLUMNS,
    RUNNER_KEY,
    Columns,
)
from furlong.session import new_scratch_path
from furlong.sources.file_table import FileTable
from furlong.sources.formats import SemicolonCsvFormat
from furlong.sources.history_store import HistoryStore
from furlong.sources.quarantine import Quarantine
from furlong.sources.warehouse import Warehouse

# CSV headers that differ from their column names.
_DATE_HEADER = {"race_date": "date"}
_RUNNER_HEADERS = {
    **_DATE_HEADER,
    "indicateur_inedit": "indicateurInedit",
    "nombre_courses": "nombreCourses",
    "nombre_victoires": "nombreVictoires",
    "nombre_places": "nombrePlaces",
    "nombre_places_second": "nombrePlacesSecond",
    "nombre_places_troisieme": "nombrePlacesTroisieme",
    "ordre_arrivee": "ordreArrivee",
    "handicap_distance": "handicapDistance",
    "place_corde": "placeCorde",
    "handicap_valeur": "handicapValeur",
    "handicap_poids": "handicapPoids",
}
_CATALOGUE_HEADERS = {
    **_DATE_HEADER,
    "reunion": "numReunion",
    "course": "numOrdre",
    "libelle_court": "libelleCourt",
    "montant_prix": "montantPrix",
    "distance_unit": "distanceUnit",
    "nombre_declares_partants": "nombreDeclaresPartants",
    "ordre_arrivee": "ordreArrivee",
    "hippo_code": "hippoCode",
    "hippo_court": "hippoCourt",
    "hippo_long": "hippoLong",
}

_RUNNER_FILE_COLUMNS = {"specialite": "string", **RUNNER_COLUMNS}

SCORE_DETAIL_COLUMNS = {
    "folder": "string",
    "result_specialite": "string",
    "index_classifier": "string",
    **RACE_KEY_COLUMNS,
    "numero": "int",
    "place": "int",
    "nom": "string",
    "hippo_code": "string",
    "pari": "string",
    "rapport": "double",
}
SCORE_COLUMNS = {
    "folder": "string",
    "year": "int",
    "month": "int",
    "result_specialite": "string",
    "index_classifier": "string",
    "gain": "double",
    "played": "bigint",
    "paid": "bigint",
    "pct": "double",
}
SCORE_LINES_PER_TASK = 250_000
_SCORE_FORMAT = SemicolonCsvFormat(_DATE_HEADER, decimal_comma=True)


def filter_by_folders(rows: DataFrame, folders: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given run folders, or return all rows if ``folders`` is None."""
    return rows if folders is None else rows.filter(F.col("folder").isin(list(folders)))


@dataclass(frozen=True)
class Workspace:
    """All job outputs under ``root``; ``name`` is the prefix for warehouse table names.

    Most tables are partitioned first by run folder, a free-form label such as ``03 2023`` that isolates
    each run's files. ``workspace.picks.at("03 2023")`` returns that run's partition.
    """

    root: str
    name: str = "furlong"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Return a new, empty workspace in the cluster's shared scratch directory."""
        root = new_scratch_path(spark, "workspace")
        return cls(root, f"furlong_{hashlib.sha256(root.encode()).hexdigest()[:16]}")

    @property
    def history(self) -> FileTable:
        """Ingested runners with their finishing positions."""
        return self._daily(
            "history/participants", _RUNNER_FILE_COLUMNS, _RUNNER_HEADERS, "specialite"
        )

    @property
    def cards(self) -> FileTable:
        """Ingested runners to predict."""
        return self._daily(
            "input/topredict", _RUNNER_FILE_COLUMNS, _RUNNER_HEADERS, "specialite"
        )

    @property
    def payouts(self) -> FileTable:
        """Ingested win and place payouts."""
        return self._daily(
            "output/resultats", PAYOUT_COLUMNS, _DATE_HEADER, "specialite"
        )

    @property
    def catalogue(self) -> FileTable:
        """Ingested races of all specialities."""
        return self._daily("output/courses", CATALOGUE_COLUMNS, _CATALOGUE_HEADERS)

    @property
    def picks(self) -> FileTable:
        """Picked runners with their odds at prediction time."""
        return self._daily(
            "output/predicted", {**PICK_COLUMNS, "rapport": "double"}, _DATE_HEADER
        )

    @property
    def score_detail(self) -> FileTable:
        """Every pick with its payout."""
        path = f"{self.root}/output/score"
        return FileTable(
            path,
            SCORE_DETAIL_COLUMNS,
            ("folder",),
            (),
            _SCORE_FORMAT,
            SCORE_LINES_PER_TASK,
        )

    @property
    def scores(self) -> FileTable:
        """Gain and hit rate per classifier for all run folders scored so far."""
        sort_columns = ("result_specialite", "index_classifier")
        return FileTable(
            f"{self.root}/output/scores",
            SCORE_COLUMNS,
            ("folder",),
            sort_columns,
            _SCORE_FORMAT,
        )

    @property
    def history_export(self) -> FileTable:
        """History export for external tools: semicolon-delimited CSV partitioned by speciality."""
        path = f"{self.root}/export/participants"
        return FileTable(
            path,
            _RUNNER_FILE_COLUMNS,
            ("specialite",),
            (),
            SemicolonCsvFormat(_RUNNER_HEADERS),
        )

    @property
    def cluster_labels(self) -> FileTable:
        """Cluster assignments per point and clustering method."""
        columns = {
            "method": "string",
            "set_id": "bigint",
            "point_id": "bigint",
            "cluster": "bigint",
        }
        return FileTable(f"{self.root}/output/clusters", columns, ("method",))

    @property
    def history_store(self) -> HistoryStore:
        """Long-term history maintained by merges and compactions."""
        return HistoryStore(f"{self.root}/history/store")

    @property
    def quarantine(self) -> Quarantine:
        """Rejected input records."""
        return Quarantine(f"{self.root}/quarantine")

    @property
    def warehouse(self) -> Warehouse:
        """Warehouse tables loaded per run folder."""
        return Warehouse(f"{self.root}/warehouse/folders", self.name)

    @property
    def daily_warehouse(self) -> Warehouse:
        """Warehouse tables loaded per day by the daily run."""
        return Warehouse(
            f"{self.root}/warehouse/days", f"{self.name}_daily", by_day=True
        )

    @property
    def parameters(self) -> str:
        """Directory containing the parameter files."""
        return f"{self.root}/models/parameters"

    def models(self, purpose: str) -> str:
        """Return the directory for a collection of fitted models."""
        return f"{self.root}/models/{purpose}"

    def live(self, name: str) -> str:
        """Return the directory for a table written only by a streaming job."""
        return f"{self.root}/live/{name}"

    def state(self, job: str) -> str:
        """Return the directory where a resumable job checkpoints its progress."""
        return f"{self.root}/state/{job}"

    def _daily(
        self,
        relative_path: str,
        columns: Columns,
        headers: dict[str, str],
        *extra_partitions: str,
    ) -> FileTable:
        return FileTable(
            path=f"{self.root}/{relative_path}",
            columns={"folder": "string", **columns},
            partitions=("folder", *extra_partitions, "day"),
            order=RUNNER_KEY if "numero" in columns else RACE_KEY,
            format=SemicolonCsvFormat(headers),
        )
