"""Track ingest requests to the racing API, failed fetches and missing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import race_ref
from furlong.functions.dates import day_code, parse_day_code, parse_typed_day
from furlong.operators.skew import broadcast_or_salted_join, salted_join
from furlong.schemas import RACE_KEY
from furlong.sources.documents import (
    FETCH_ORDER,
    PROGRAMMES,
    REQUEST_KEY,
    DocumentKind,
    validate_documents,
)

# Date ranges are exploded in chunks of this size to avoid building a very large array in one row.
_DAYS_PER_CHUNK = 1_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``start_code`` and ``valid`` to ingest requests.

    The start date defaults to the day before ``run_date`` for results jobs, and to ``run_date`` otherwise.
    """
    default_start = F.date_sub("run_date", (F.col("job") == "results").cast("int"))
    parsed_start = parse_typed_day(F.col("start_text"), F.col("run_date"))
    parsed_df = requests.withColumns(
        {
            "start_date": F.when(F.col("start_text").isNull(), default_start).otherwise(
                parsed_start
            ),
            "end_date": parse_day_code(F.col("end_text")),
        }
    )
    is_valid = F.expr(
        "start_date is not null and (end_text is null or end_date is not null)"
    )
    return parsed_df.withColumns(
        {"start_code": day_code(F.col("start_date")), "valid": is_valid}
    )


def requested_days(requests: DataFrame, programme_docs: DataFrame) -> DataFrame:
    """Expand valid requests to one row per day, with ``landed`` true if that day has a valid programme."""
    span_sql = "bigint(coalesce(datediff(end_date, start_date), day_count, datediff(run_date, start_date) - 1))"
    max_span_sql = "datediff(date'9999-12-31', start_date) + 1"
    date_ranges = (
        parse_requests(requests)
        .filter("valid")
        .selectExpr(
            "request_id",
            "start_date",
            f"least({span_sql}, {max_span_sql}) span",
            "nvl(step_days, 1) step",
        )
        .filter("span > 0 and step > 0")
        .withColumn("last", F.expr("(span - 1) div step"))
    )
    days = (
        date_ranges.selectExpr(
            "*", f"explode(sequence(0, last, {_DAYS_PER_CHUNK})) as first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_DAYS_PER_CHUNK - 1}, last))) as index",
        )
        .selectExpr(
            "request_id",
            "date_add(start_date, int(index * step)) race_date",
            "int(index + 1) day_no",
        )
    )
    return broadcast_or_salted_join(
        days, programme_days(programme_docs), ["race_date"], "left"
    ).select(
        "request_id",
        "race_date",
        "day_no",
        day_code(F.col("race_date")).alias("day_code"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


def programme_days(programme_docs: DataFrame) -> DataFrame:
    """Return one row per requested programme date, with ``landed`` true if any of its documents is valid."""
    validated_docs = validate_documents(programme_docs, PROGRAMMES)
    return validated_docs.groupBy("race_date").agg(
        F.bool_or(F.col("reason").isNull()).alias("landed")
    )


def failed_fetches(validated_docs: DataFrame) -> DataFrame:
    """Return invalid documents by ``source``, flagged ``recovered`` if another fetch of the request succeeded."""
    join_keys = ["source", *REQUEST_KEY]
    succeeded_df = validated_docs.filter("reason is null").select(
        *join_keys, F.lit(True).alias("recovered")
    )
    failed_df = validated_docs.filter("reason is not null").select(
        *join_keys, "doc_id", "http_status", "reason"
    )
    return (
        salted_join(failed_df, succeeded_df, join_keys, "left")
        .fillna({"recovered": False})
        .select("source", "doc_id", *REQUEST_KEY, "http_status", "reason", "recovered")
    )


def missing_documents(
    races: DataFrame, docs: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Return races with no valid document of this kind, with the attempt count and last fetch time and status."""
    attempts = (
        validate_documents(docs, kind)
        .select(
            *REQUEST_KEY,
            *FETCH_ORDER,
            "http_status",
            F.col("reason").isNull().alias("usable"),
        )
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("usable").alias("answered"),
            F.max(F.struct(*FETCH_ORDER, "http_status")).alias("last"),
        )
    )
    expected_races = (
        races.select(*RACE_KEY).distinct().withColumn("asked_for", race_ref())
    )
    return (
        expected_races.join(attempts, list(REQUEST_KEY), "left")
        .filter("answered is not true")
        .select(
            *RACE_KEY,
            F.lit(kind.table).alias("source"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.fetched_at").alias("last_attempt"),
            F.col("last.http_status").alias("last_status"),
        )
    )
