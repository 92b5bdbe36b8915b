"""Tests for column expressions and date handling, using literal inputs."""

import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furlong.days import day_range, parse_day
from furlong.functions.codes import (
    FOURTH_POSITIONS,
    finish_label,
    sex_code,
    shoeing_code,
)
from furlong.functions.form import form_score, form_tokens
from furlong.functions.json_text import with_json_value
from furlong.functions.numbers import ceil_fraction
from furlong.operators.bounded import create_local_df
from furlong.plans.splits import parse_row_limit
from furlong.schemas import SPECIALITIES, chosen_specialities


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_form_score_matches_known_values(spark):
    expected = {
        "4aDa(22)0m": 7,
        "13p": 3,
        "2A3H": 2.5,
        "9aRpToAs": 10.5,
        "6hts3h": 2,
        "2a,a3a": 2 / 3,
        "da2a": 0,
        "xyz": 11,
        "": 11,
        None: 11,
    }
    assert evaluate(spark, form_score, expected) == pytest.approx(
        list(expected.values())
    )


@given(
    st.lists(
        st.text("0123456789DTARdtar,amhscpoAM()é ", max_size=30),
        min_size=20,
        max_size=40,
    )
)
def test_form_score_is_between_0_and_11(spark, forms):
    assert all(0 <= score <= 11 for score in evaluate(spark, form_score, forms))


def test_token_pattern_is_configurable(spark):
    assert evaluate(spark, form_tokens, ["4aRa(22)dM3p", None]) == [["4a", "dM"], []]
    assert evaluate(
        spark, lambda form: form_tokens(form, "[0-9]p"), ["4aRa(22)dM3p"]
    ) == [["3p"]]


def test_unknown_categories_map_to_default_codes(spark):
    assert evaluate(spark, sex_code, ["MALES", "HONGRES", "HONGRES ", None]) == [
        0,
        2,
        -1,
        -1,
    ]
    assert evaluate(spark, shoeing_code, ["PROTEGE_POSTERIEURS", "", "0", None]) == [
        9,
        0,
        0,
        0,
    ]


def test_finish_label_with_default_and_custom_encoding(spark):
    positions = [1.0, 2.0, 1.5, 3.0, 4.0, 0.0, None]
    assert evaluate(spark, finish_label, positions, "double") == [1, 1, 0, 0, 0, 0, 0]
    fourth_place_labels = evaluate(
        spark,
        lambda value: finish_label(value, FOURTH_POSITIONS, 5, -999),
        positions,
        "double",
    )
    assert fourth_place_labels == [-999, -999, -999, -999, 5, -999, -999]


def test_ceil_fraction_is_exact(spark):
    counts = [0, 1, 15, 16, 10**15 + 1]
    assert evaluate(spark, lambda n: ceil_fraction(n, 0.2), counts, "long") == [
        -(-n // 5) for n in counts
    ]


def test_json_validation_matches_stdlib_parser_on_corrupted_input(spark):
    # At every position of a synthetic document, truncate it, delete a character and insert a character.
    document = '{"participants": [{"nom": "A\\"\\u00e9", "age": -1.5e3, "x": [true, null]}, 2], "n": {"k": false}}'
    texts = []
    for position in range(len(document) + 1):
        head, tail = document[:position], document[position:]
        texts += [head, head + tail[1:], *(head + char + tail for char in "}],'0 \n")]

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed_df = with_json_value(
        df, "text", "struct<participants array<string>>"
    ).select("text", "well_formed")
    assert dict(parsed_df.collect()) == {text: is_valid_json(text) for text in texts}


def test_parse_day_accepts_only_supported_formats():
    today = date(2024, 3, 6)
    assert {
        parse_day(text, today)
        for text in ("05032024", "050324", "05/03/24", "yesterday")
    } == {date(2024, 3, 5)}
    for text in ("5032024", "30022024", "2024-03-05", ""):
        with pytest.raises(ValueError):
            parse_day(text, today)


def test_day_range_excludes_end_date():
    start, today = date(2024, 3, 1), date(2024, 3, 6)
    assert [day.day for day in day_range(start, date(2024, 3, 7), count=1, step=3)] == [
        1,
        4,
    ]
    assert [day.day for day in day_range(start, count=2)] == [1, 2]
    assert [day.day for day in day_range(start, today=today)] == [1, 2, 3, 4]
    assert day_range(today, today=today) == []
    with pytest.raises(ValueError):
        day_range(start, count=3, step=0)


def test_parses_row_limit_and_speciality_options():
    assert [parse_row_limit(text) for text in (None, "max", "250")] == [None, None, 250]
    assert chosen_specialities(None) == SPECIALITIES
    assert chosen_specialities("OBSTACLE,plat") == ("plat", "obstacle")
    for parse, text in (parse_row_limit, "-1"), (chosen_specialities, "poney"):
        with pytest.raises(ValueError):
            parse(text)
