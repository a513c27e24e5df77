"""Brute-force reference implementations of the statistics, written from their definitions with NumPy and pandas."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.support import optional

_UNDEFINED = "mode minimum maximum mean variance std skewness kurtosis p05 q1 median q3 p95 q25 q50 q75 iqr iqr_ratio"


def finite(values: Iterable[float | None]) -> np.ndarray:
    numbers = np.array(
        [math.nan if value is None else value for value in values], dtype=float
    )
    return numbers[np.isfinite(numbers)]


@np.errstate(over="ignore")
def describe(values: Iterable[float | None]) -> dict[str, object]:
    x = finite(values)
    result = optional(
        dict.fromkeys(_UNDEFINED.split())
        | {"n": len(x), "n_distinct": 0, "mode_count": 0, "n_modes": 0}
    )
    if not len(x):
        return result
    modes = pd.Series(x + 0.0).mode()
    p05, q1, median, q3, p95 = np.percentile(x, [5, 25, 50, 75, 95])
    result |= {
        "n_distinct": len(set(x)),
        "mode": modes[0],
        "mode_count": (x == modes[0]).sum(),
        "n_modes": len(modes),
    }
    result |= {
        "minimum": x.min(),
        "maximum": x.max(),
        "mean": x.mean(),
        "std": x.std(),
        "iqr": q3 - q1,
    }
    result |= {
        "p05": p05,
        "q1": q1,
        "median": median,
        "q3": q3,
        "p95": p95,
        "q25": q1,
        "q50": median,
        "q75": q3,
    }
    if len(x) > 1:
        result["variance"] = x.var(ddof=1)
    if p95 > p05:
        result["iqr_ratio"] = (q3 - q1) / (p95 - p05)
    if x.min() < x.max() and math.isfinite(x.std()):
        shifted = x - median
        z = (shifted - shifted.mean()) / shifted.std()
        result |= {"skewness": (z**3).mean(), "kurtosis": (z**4).mean() - 3}
    return result


def shapiro_wilk(values: Iterable[float | None]) -> dict[str, object]:
    """Compute the W statistic and its p-value from the full weight vector, following Royston (1992)."""
    x = np.sort(finite(values))
    n = len(x)
    if n < 3 or x[0] == x[-1]:
        return {"statistic": None, "p_value": None, "is_normal": None}
    m = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
    ]
    weights = m / np.linalg.norm(m)
    if n > 3:
        k = 2 if n > 5 else 1
        outer = weights[::-1][:k] + corrections[:k]
        inner = m[k:-k] / np.linalg.norm(m[k:-k]) * math.sqrt(1 - 2 * outer @ outer)
        weights = np.concatenate([-outer, inner, outer[::-1]])
    centred = (x - x[0]) - (x - x[0]).mean()
    w = 1 - np.sum((centred - weights * (weights @ centred)) ** 2) / (centred @ centred)
    p = None if n > 5000 else _shapiro_p_value(w, n)
    return {
        "statistic": w,
        "p_value": p,
        "is_normal": None if p is None else bool(p > 0.05),
    }


def _shapiro_p_value(w: float, n: int) -> float:
    if w >= 1:
        return 1.0
    if n == 3:
        return max(
            0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        )
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_std = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        y = math.log(1 - w)
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_std = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return math.erfc((y - mean) / math.exp(log_std) / math.sqrt(2)) / 2


def sample_by_hash(value_by_id: Mapping[int, float | None], cap: int) -> np.ndarray:
    sorted_ids = sorted(
        value_by_id, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    return finite(value_by_id[key] for key in sorted_ids)[:cap]


def ks_distance(first: np.ndarray, second: np.ndarray) -> float:
    points = np.union1d(first, second)
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (first, second)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def full_data_normality(values: Iterable[float | None]) -> dict[str, object]:
    x = np.sort(finite(values))
    stats, n = describe(x), len(x)
    if stats["skewness"] is None:
        return {
            "n": n,
            "jarque_bera": None,
            "p_value": None,
            "is_normal": None,
            "ks_distance": None,
        }
    statistic = n / 6 * (stats["skewness"] ** 2 + stats["kurtosis"] ** 2 / 4)
    fitted_cdf = np.array(
        [NormalDist(stats["mean"], stats["std"]).cdf(value) for value in x]
    )
    distance = max(
        (fitted_cdf - np.arange(n) / n).max(),
        (np.arange(1, n + 1) / n - fitted_cdf).max(),
    )
    p = math.exp(-statistic / 2)
    return {
        "n": n,
        "jarque_bera": statistic,
        "p_value": p,
        "is_normal": p > 0.05,
        "ks_distance": distance,
    }


def sigma_clip(values: Iterable[float | None]) -> dict[str, object]:
    inliers = x = finite(values)
    n_passes = 0
    while (
        len(inliers)
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return describe(inliers) | {
        "n": len(x),
        "n_kept": len(inliers),
        "n_rounds": n_passes,
    }


def is_within_rank_error(
    estimate: float, values: np.ndarray, p: float, error: float
) -> bool:
    n = len(values)
    return (values < estimate).sum() <= (p + error) * n + 1 and (
        values <= estimate
    ).sum() >= (p - error) * n - 1


def replay_revisions(
    records: Iterable[tuple], revisions: Iterable[tuple]
) -> list[tuple]:
    """Apply the revisions in order and return the remaining records, each with its latest revision id."""
    records_by_id = {record[0]: (*record, None) for record in records}
    for revision_id, record_id, kind, _, _, *payload in sorted(
        revisions, key=lambda row: (row[3], row[0])
    ):
        records_by_id[record_id] = (
            None if kind == "withdraw" else (record_id, *payload, revision_id)
        )
    return [record for record in records_by_id.values() if record]


def parse_csv_rows(content: str) -> tuple[list[list[str]], bool]:
    """Return the fields of each non-blank row, and whether the file ends inside a quoted field."""
    content = content.removeprefix("\ufeff") + "\n"
    rows = []
    fields = [""]
    state = "start"
    row_start = 0
    for pos, char in enumerate(content):
        if state == "inside":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else ("inside", fields[-1] + char)
            )
        elif char == '"' and state != "plain":
            state, fields[-1] = "inside", fields[-1] + '"' * (state == "closed")
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char in "\r\n":
            rows += [fields] if content[row_start:pos].strip(" \t") else []
            state, fields, row_start = "start", [""], pos + 1
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return rows, state == "inside"
