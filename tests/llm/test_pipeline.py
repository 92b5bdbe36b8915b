"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from furlong.session import checkpoint_to_parquet
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

FOOTER_TEMPLATE = "kalo mita suren page {} vopa nika"


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean_rows = [
        (i, generate_text(rng, 200, lang).replace("\n", " "), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    footer_rows = [
        (100 + i, generate_text(rng, 90) + "\n" + FOOTER_TEMPLATE.format(i), "aa", "s0")
        for i in range(6)
    ]
    duplicate_rows = [
        (200, *clean_rows[0][1:]),
        (201, clean_rows[1][1] + " ber", "bb", "s2"),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            *footer_rows,
            *duplicate_rows,
            (300, "ξένη γλώσσα " * 20, None, "s0"),
            *make_edge_case_rows(),
        ],
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, ""))
        results.append(docs.collect())
        if name != "packing":
            assert docs.columns == columns
            assert_extra_columns_preserved(results[-1])
    identified, cleaned, deduped, mixed, packed = results

    def doc_ids(rows):
        return {row.doc_id for row in rows}

    assert doc_ids(identified).isdisjoint({300, 9001, 9002, 9003, 9005}) and doc_ids(
        identified
    ) >= {200, 201, 9007}
    assert [row.doc_id for row in cleaned if " page " in row.text] == [100]
    assert doc_ids(cleaned) - doc_ids(deduped) == {200, 201}
    assert {row[:2] for row in deduped} >= {row[:2] for row in clean_rows}
    assert {row[:2] for row in mixed} <= {row[:2] for row in deduped}
    assert max(Counter(row[:2] for row in mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
