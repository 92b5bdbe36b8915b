"""Similarity search between race card runners and historical runners."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.arrow import ArrowRows, values
from furlong.operators.cells import Vectoriser
from furlong.operators.neighbours import EXACT, nearest_neighbours
from furlong.plans.features import labelled_features, split_features
from furlong.plans.scaling import apply_scaling, standard_scaling
from furlong.plans.splits import BY_SPECIALITY
from furlong.schemas import NUMERIC_FEATURES, SPECIALITIES
from furlong.session import pin

# On the 17 scaled features, approximate search at this reach has about 97% recall.
APPROXIMATE_REACH = 0.45


def find_similar_runners(
    cards_df: DataFrame, history_df: DataFrame, k: int, reach: float = EXACT
) -> DataFrame:
    """Find each card runner's ``k`` nearest training runners in the same speciality, using standardised features."""
    train_df = split_features(history_df).filter("not held_out")
    scaling_df = pin(standard_scaling(train_df, BY_SPECIALITY, NUMERIC_FEATURES))

    def prepare_for_search(rows: DataFrame) -> DataFrame:
        rows = apply_scaling(rows, scaling_df, BY_SPECIALITY, NUMERIC_FEATURES)
        space = F.array_position(F.lit(list(SPECIALITIES)), F.col("specialite"))
        return rows.withColumns({"space": space, "id": F.col("line_id")})

    vectoriser = Vectoriser(NUMERIC_FEATURES, len(NUMERIC_FEATURES), _numeric_vectors)
    neighbours_df = nearest_neighbours(
        prepare_for_search(labelled_features(cards_df)),
        prepare_for_search(train_df),
        vectoriser,
        k,
        reach,
    )
    return neighbours_df.selectExpr(
        "id as line_id",
        "neighbour_no",
        "neighbour_id",
        "distance",
        "neighbour_label label",
    )


def _numeric_vectors(_: int, rows: ArrowRows) -> np.ndarray:
    return np.column_stack([values(rows, name) for name in NUMERIC_FEATURES])
