"""Extract win and place payouts from dividend documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import race_ref
from furlong.functions.json_text import parse_fields_once
from furlong.functions.numbers import finite_or_null
from furlong.schemas import PAYOUT_COLUMNS, PLACE_BET, WIN_BET
from furlong.sources.documents import (
    DIVIDEND_SCHEMA,
    DIVIDENDS,
    REQUEST_KEY,
    get_valid_documents,
    to_document_rejects,
    parse_item,
)

# Maps the source API's single-runner bet types to normalized bet types.
SINGLE_BETS = {
    "E_SIMPLE_GAGNANT": WIN_BET,
    "SIMPLE_GAGNANT_INTERNATIONAL": WIN_BET,
    "E_SIMPLE_PLACE": PLACE_BET,
    "SIMPLE_PLACE_INTERNATIONAL": PLACE_BET,
}
CENTS_PER_EURO = 100


def extract_payouts(races: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return the payout per euro staked for each paying runner in ``races``, with the source document ID.

    Codes that are not runner numbers, such as ``NP`` for a non-starter, are skipped.
    """
    payouts = (
        _explode_single_bets(dividends)
        .withColumn("code", F.explode("entry.combinaison"))
        .withColumn("numero", F.col("code").try_cast("int"))
        .dropna(subset=["numero", "rapport"])
    )
    keyed_races = races.withColumn("asked_for", race_ref())
    return keyed_races.join(payouts, list(REQUEST_KEY)).select(
        *PAYOUT_COLUMNS, "doc_id"
    )


def entries_without_dividend(dividends: DataFrame) -> DataFrame:
    """Return the win and place entries that have no dividend, in the quarantine schema."""
    return to_document_rejects(
        _explode_single_bets(dividends).filter("rapport is null"),
        DIVIDENDS,
        part=F.format_string("[%d].rapports[%d]", "bet_index", "entry_index"),
        reason=F.lit("no_dividend"),
        content=F.col("entry_text"),
    )


def _explode_single_bets(dividends: DataFrame) -> DataFrame:
    bet_type_map = F.create_map(
        *[F.lit(name) for pair in SINGLE_BETS.items() for name in pair]
    )
    bets = F.transform("items", lambda item_json: parse_item(item_json, DIVIDENDS))
    return (
        get_valid_documents(dividends)
        .select("doc_id", *REQUEST_KEY, F.posexplode(bets).alias("bet_index", "bet"))
        .withColumn("pari", bet_type_map[F.col("bet.typePari")])
        .filter("pari is not null")
        .select("*", F.posexplode("bet.rapports").alias("entry_index", "entry_text"))
        .withColumn("entry", parse_fields_once(F.col("entry_text"), DIVIDEND_SCHEMA))
        .withColumn(
            "rapport", finite_or_null("entry.dividendePourUnEuro") / CENTS_PER_EURO
        )
    )
