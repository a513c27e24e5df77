"""Synthetic columns covering edge cases: missing values, ties, constants, outliers and precision loss."""

from __future__ import annotations

import numpy as np

from shapescan.sources.layout import FEATURES
from tests.support import INF, NAN

READING_SCHEMA = "reading_id long, lab_id long, feature string, reading double, measured_at timestamp_ntz, received_at timestamp_ntz"
REVISION_SCHEMA = (
    "revision_id long, id long, revision_kind string, revised_at timestamp_ntz, received_at timestamp_ntz, "
    "diagnosis string, x double"
)

_rng = np.random.default_rng(7)

EDGE_CASE_COLUMNS: dict[str, list[float | None]] = {
    "normal": _rng.normal(10, 2, 240).tolist(),
    "skewed with.gaps": [
        *_rng.lognormal(0, 1, 150).round(2).tolist(),
        None,
        NAN,
        INF,
        -INF,
    ],
    "left_tail": (100 - _rng.gamma(2, 3, 90)).round(1).tolist(),
    "near_a_million": (1e6 + _rng.normal(0, 3, 120)).round(2).tolist(),
    "mostly_zero": [0.0] * 120 + [-0.0] * 60 + [1.0, 2.0, 50.0],
    "on_bin_edges": (_rng.integers(0, 11, 100) / 100).tolist(),
    "tied_modes": [3.0, 3.0, 1.0, 1.0, 2.0, 2.0],
    "three": [1.0, 2.0, 4.0],
    "two": [5.0, -5.0],
    "one": [7.5],
    "constant": [0.1] * 20,
    "empty": [None, NAN, INF],
}


def make_record_line(
    record_id: object = 1, diagnosis: str = "B", **overrides: object
) -> str:
    """Build a synthetic CSV record. Features without an override default to their 1-based position."""
    values = (
        str(overrides.get(name, position)) for position, name in enumerate(FEATURES, 1)
    )
    return ",".join([str(record_id), diagnosis, *values])
