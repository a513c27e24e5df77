"""Biopsy record schema: an id, a diagnosis and three statistics for each of ten measures."""

from __future__ import annotations

# Cell nucleus measures and the summary statistics recorded for each, in field order.
MEASURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
STATISTICS = ("mean", "se", "worst")

FEATURES = tuple(
    f"{measure}_{statistic}" for statistic in STATISTICS for measure in MEASURES
)
STATISTIC_FIRST_FEATURES = tuple(
    f"{statistic}_{measure}" for statistic in STATISTICS for measure in MEASURES
)
FIELDS = ("id", "diagnosis", *FEATURES)
STATISTIC_FIRST_FIELDS = ("id", "diagnosis", *STATISTIC_FIRST_FEATURES)

BENIGN = "B"
MALIGNANT = "M"
SIGNIFICANT_DIGITS = 4
