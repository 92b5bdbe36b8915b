"""Tests for the built-in corpus queries on the sample tables."""

import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from furlong.llm import queries, queries_sql
from tests.comparing import assert_same_rows


def join_ground_truth(result_df, data_dir: str) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.doc_id) == sorted(docs.doc_id)
    return result_pdf.merge(docs, on="doc_id").merge(labels, on="doc_id", how="left")


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.best_matches, queries_sql.BEST_MATCHES_SQL, "embeddings"),
        (queries.near_copy_groups, queries_sql.NEAR_COPY_GROUPS_SQL, "documents"),
    ],
    ids=["best_matches", "near_copy_groups"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, medium_dir), pa.table(connection.sql(sql)))


def test_language_accuracy_on_held_out_set(spark, medium_dir):
    pdf = join_ground_truth(queries.document_languages(spark, medium_dir), medium_dir)
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, medium_dir):
    pdf = join_ground_truth(queries.toxicity_scores(spark, medium_dir), medium_dir)
    positive_rate = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.05


def test_quality_predictions_agree_with_labels(spark, medium_dir):
    pdf = join_ground_truth(queries.quality_verdicts(spark, medium_dir), medium_dir)
    retention_rate = pdf[~pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.97 and retention_rate[0] <= 0.2


def test_detects_all_licence_notices(spark, medium_dir):
    pdf = join_ground_truth(queries.document_licences(spark, medium_dir), medium_dir)
    has_notice = pdf.text.str.contains(
        "licensed under|released under|rights reserved", case=False
    )
    assert has_notice.any() and list(pdf.licence_class != "none") == list(has_notice)
