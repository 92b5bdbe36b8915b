"""Tests for boilerplate template detection against a pure-Python version of the token-voting algorithm."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from furlong.llm import templates
from furlong.llm.templates import drop_boilerplate_lines, find_boilerplate_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

NAMES = ["ada", "bo", "cy", "di", "ed", "flo"]


def reference_drop_templates(rows: list[tuple], min_documents: int) -> Counter:
    def tokenize(line):
        return [
            "<*>" if re.search("[0-9]", word) else word for word in split_words(line)
        ]

    def get_token_keys(tokens):
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line):
        tokens = tokenize(line)
        supports = [token_counts[key] for key in get_token_keys(tokens)]
        min_support = (
            sorted(supports)[-math.ceil(len(tokens) * 7 / 10)] if tokens else 0
        )
        return tuple(
            token if support >= min_support else "<*>"
            for token, support in zip(tokens, supports, strict=True)
        )

    lines = [(row[:2], line) for row in rows for line in (row[1] or "").split("\n")]
    token_counts = Counter(
        key for _, line in lines for key in get_token_keys(tokenize(line))
    )
    template_docs = defaultdict(set)
    for doc_key, line in lines:
        template_docs[extract_template(line)].add(doc_key)
    boilerplate = {
        tokens
        for tokens, docs in template_docs.items()
        if len(docs) >= min_documents and set(tokens) - {"<*>"}
    }
    boilerplate |= {
        tokens
        for tokens, docs in template_docs.items()
        if len(docs) >= 2 and len(tokens) - tokens.count("<*>") >= 20
    }
    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if extract_template(line) not in boilerplate
            ),
        )
        for doc_id, text, _, _ in rows
    )


def make_forum_posts() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            i,
            f"Posted by {name} on day {i}  in the forum\r\n{generate_text(rng, 40)}\n\n1 2\nHome",
            "aa",
            "web",
        )
        for i, name in enumerate(NAMES + ["ada"] * 5)
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    actual = find_boilerplate_lines(documents(spark, make_forum_posts())).collect()
    assert {(row.template, row.n_documents) for row in actual} == {
        ("Posted by <*> on day <*> in the forum", 11),
        ("Home", 11),
    }
    assert len(actual) == 22 and {row.doc for row in actual if row.is_first} == {0}


@pytest.mark.parametrize("leaf_lines", [templates.LEAF_LINES, 12])
def test_small_and_oversized_leaves_match_reference(spark, monkeypatch, leaf_lines):
    monkeypatch.setattr(templates, "LEAF_LINES", leaf_lines)
    rng = random.Random(2)

    def random_line():
        return rng.choice([" ", "\t"]).join(
            rng.choices(["a", "a", "a", "b", "c", "x1", "<*>"], k=rng.randint(0, 7))
        )

    rows = [
        (100 + i, "\n".join(random_line() for _ in range(6)), "aa", "web")
        for i in range(80)
    ]
    rows += make_forum_posts() + make_edge_case_rows()
    cleaned = drop_boilerplate_lines(
        documents(spark, rows), min_documents=3, keep_first=False
    ).collect()
    assert Counter(
        (row.doc_id, row.text) for row in cleaned
    ) == reference_drop_templates(rows, 3)
    assert 100 < sum(row.n_dropped for row in cleaned) < 400
    assert_extra_columns_preserved(cleaned)


def test_first_document_keeps_its_lines_and_duplicate_rows_count_once(spark):
    rows = [
        (doc_id, "same line\nsame line", None, None) for doc_id in (None, 7, 5, 5)
    ] + [(9, "alone", None, None)] * 4
    cleaned_df = drop_boilerplate_lines(documents(spark, rows), min_documents=3).select(
        "doc_id", "text", "n_dropped"
    )
    expected = {
        (None, "", 2): 1,
        (7, "", 2): 1,
        (5, "same line\nsame line", 0): 2,
        (9, "alone", 0): 4,
    }
    assert Counter(cleaned_df.collect()) == expected


def test_spare_copies_preserves_lines_shared_by_near_duplicates(spark):
    body = generate_text(random.Random(5), 400)
    near_duplicates = [
        (100 + i, f"{body} {name}", "aa", "web") for i, name in enumerate(NAMES)
    ]
    rows = (
        make_forum_posts()
        + [(doc_id, f"{text}\nHome", *rest) for doc_id, text, *rest in near_duplicates]
        + make_edge_case_rows()
    )
    cleaned_df = drop_boilerplate_lines(
        documents(spark, rows), spare_copies=True
    ).filter("doc_id between 100 and 199")
    assert (
        sorted(cleaned_df.select("doc_id", "text", "lang", "source").collect())
        == near_duplicates
    )


def generate_line(rng: random.Random, num_words: int) -> str:
    """Return a single line of synthetic words."""
    return generate_text(rng, num_words).replace("\n", " ")


@pytest.mark.parametrize(("unrelated", "keeping"), [(4, 1), (3, 43)])
def test_duplicate_cluster_counts_once_in_footer_document_frequency(
    spark, unrelated, keeping
):
    rng = random.Random(6)
    footer = generate_line(rng, 6)
    bodies = [generate_text(rng, 200) for _ in range(unrelated)] + [
        generate_text(rng, 200)
    ] * 40
    rows = [
        (doc_id, f"{body}\n{footer}", "aa", "web") for doc_id, body in enumerate(bodies)
    ]
    cleaned = sorted(
        drop_boilerplate_lines(documents(spark, rows), spare_copies=True).collect()
    )
    assert [row.text for row in cleaned] == [row[1] for row in rows[:keeping]] + bodies[
        keeping:
    ]


def test_duplicates_of_first_document_also_keep_footer(spark, as_if_huge):
    rng = random.Random(7)
    footer = generate_line(rng, 8)
    bodies = [generate_line(rng, 12)] * 3 + [generate_text(rng, 200) for _ in range(5)]
    rows = [
        (doc_id, f"{body}\n{footer}", "aa", "web") for doc_id, body in enumerate(bodies)
    ]
    cleaned = sorted(
        drop_boilerplate_lines(documents(spark, rows), spare_copies=True).collect()
    )
    assert [row.text for row in cleaned] == [row[1] for row in rows[:3]] + bodies[3:]


def test_shared_passage_does_not_mark_unrelated_documents_as_duplicates(spark):
    rng, rows, expected = random.Random(8), [], []
    for num_words in range(60, 201, 4):
        shared_line = generate_line(rng, num_words)
        for doc_index in range(5):
            body = generate_line(rng, 80)
            rows.append((len(rows), f"{body}\n{shared_line}", "aa", "web"))
            expected.append(body if doc_index else rows[-1][1])
    cleaned = sorted(
        drop_boilerplate_lines(documents(spark, rows), spare_copies=True).collect()
    )
    assert [row.text for row in cleaned] == expected


@pytest.mark.parametrize(
    ("spare_copies", "leaf_lines"), [(False, 2_500), (False, 1), (True, 2_500)]
)
def test_long_lines_in_two_or_more_documents_are_boilerplate(
    spark, monkeypatch, spare_copies, leaf_lines
):
    monkeypatch.setattr(templates, "LEAF_LINES", leaf_lines)
    rng, rows, expected = random.Random(9), [], []
    for num_docs in 2, 3, 4:
        long_lines = [generate_line(rng, num_words) for num_words in (20, 30, 60)]
        for shared_line in (
            *long_lines,
            generate_line(rng, 19),
            generate_line(rng, 3) + " 7" * 40,
        ):
            for doc_index in range(num_docs):
                body = generate_line(rng, 100)
                rows.append((len(rows), f"{body}\n{shared_line}", "aa", "web"))
                expected.append(
                    body if doc_index and shared_line in long_lines else rows[-1][1]
                )
    cleaned = sorted(
        drop_boilerplate_lines(
            documents(spark, rows), spare_copies=spare_copies
        ).collect()
    )
    assert [row.text for row in cleaned] == expected


def test_empty_input(spark):
    assert drop_boilerplate_lines(documents(spark, [])).collect() == []
