"""NumPy representation of a batch of converted runners, used for computation inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from furlong.operators.arrow import ArrowRows, values
from furlong.schemas import NUMERIC_FEATURES

_DOWNCAST_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class Examples:
    """Feature batch. ``numeric`` has one row per feature and one column per runner, with NaN for missing values.

    ``track_numbers`` are indices into ``tracks``, the distinct track codes in this batch.
    """

    numeric: np.ndarray
    tracks: list[str | None]
    track_numbers: np.ndarray
    shoeings: np.ndarray

    @classmethod
    def from_arrow(cls, batch: ArrowRows) -> Examples:
        """Extract the feature columns from an Arrow table or record batch."""
        track_codes = pa.chunked_array(batch["hippo_code"]).combine_chunks()
        tracks = track_codes.dictionary_encode(null_encoding="encode")
        return cls(
            numeric=np.stack([values(batch, name) for name in NUMERIC_FEATURES]),
            tracks=tracks.dictionary.to_pylist(),
            track_numbers=tracks.indices.to_numpy(),
            shoeings=values(batch, "deferre").astype(np.int8),
        )

    def __len__(self) -> int:
        return len(self.shoeings)

    def __reduce__(self) -> tuple:
        """Pickle each column in its smallest lossless dtype, since every training pass transfers all columns."""
        track_numbers = self.track_numbers.astype(np.min_scalar_type(len(self.tracks)))
        return _restore_examples, (
            list(map(_downcast_feature, self.numeric)),
            self.tracks,
            track_numbers,
            self.shoeings,
        )


def _downcast_feature(feature: np.ndarray) -> np.ndarray:
    for dtype in np.float16, np.float32:
        # Lossy casts are slow, and the first few values nearly always reveal one, so check a sample first.
        if _try_lossless_cast(dtype, feature[:_DOWNCAST_SAMPLE_SIZE]) is None:
            continue
        if (downcast := _try_lossless_cast(dtype, feature)) is not None:
            return downcast
    return feature


def _try_lossless_cast(dtype: type, feature: np.ndarray) -> np.ndarray | None:
    with np.errstate(over="ignore"):
        downcast = feature.astype(dtype)
    return downcast if ((downcast == feature) | np.isnan(feature)).all() else None


def _restore_examples(
    features: list[np.ndarray],
    tracks: list,
    track_numbers: np.ndarray,
    shoeings: np.ndarray,
) -> Examples:
    return Examples(
        np.stack(features, dtype=np.float64),
        tracks,
        track_numbers.astype(np.int32),
        shoeings,
    )
