"""Categorical encoding of tracks and shoeing codes, fitted on historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin


def with_one_hot_encoding(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``width``, ``track_slot``, ``shoeing_slot`` and the one-hot ``indicators`` to converted runner rows.

    Each speciality has one slot per track in ``training_df``, with the null track last, followed by
    one per shoeing code. A category not seen in ``training_df`` sets no indicator.
    """
    track = F.expr(
        "struct(0 as kind, hippo_code is null as missing, hippo_code as track, 0 as shoeing)"
    )
    shoeing = F.expr(
        "struct(1 as kind, false as missing, string(null) as track, deferre as shoeing)"
    )
    categories = training_df.select(
        "specialite", F.explode(F.array(track, shoeing)).alias("category")
    ).distinct()
    slots = pin(with_row_numbers(categories, ["specialite"], ["category"]))
    widths = slots.filter("row_no = 1").selectExpr(
        "specialite", "int(group_size) as width"
    )
    encoded_df = broadcast_or_salted_join(df, widths, ["specialite"])
    for slot_col, category in {"track_slot": track, "shoeing_slot": shoeing}.items():
        lookup_df = slots.selectExpr(
            "specialite", "category", f"int(row_no - 1) as {slot_col}"
        )
        encoded_df = broadcast_or_salted_join(
            encoded_df.withColumn("category", category),
            lookup_df,
            ["specialite", "category"],
            "left",
        )
    indicators = "transform(sequence(0, width - 1), slot -> int(slot <=> track_slot or slot <=> shoeing_slot))"
    return encoded_df.drop("category").withColumn("indicators", F.expr(indicators))


def with_label_codes(
    df: DataFrame,
    training_df: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Label-encode each string as its index among the sorted distinct values in ``training_df``, or null if unseen."""
    categories = (
        training_df.select(F.posexplode(F.array(*input_cols)).alias("position", "text"))
        .dropna()
        .distinct()
    )
    codes = pin(with_row_numbers(categories, ["position"], ["text"]))
    for position, (input_col, output_col) in enumerate(
        zip(input_cols, output_cols, strict=True)
    ):
        column_codes = codes.filter(F.col("position") == position)
        lookup_df = column_codes.selectExpr(
            f"text as {input_col}", f"int(row_no - 1) as {output_col}"
        )
        df = broadcast_or_salted_join(df, lookup_df, [input_col], "left")
    return df
