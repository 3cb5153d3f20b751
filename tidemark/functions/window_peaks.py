"""Extremes of the cumulative distribution gap between a baseline and each date window, within one value range."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNT_COLUMNS = ["first_day", "n1", "n2", "high1", "high2", "low1", "low2"]
PEAKS_SCHEMA = ", ".join(
    ["_range INT", "feature STRING", *(f"{name} BIGINT" for name in _COUNT_COLUMNS)]
)


def window_peaks(
    value_counts: pa.Table, windows: Sequence[tuple[int, int, float]]
) -> pa.Table:
    """Return, for each window, the total row counts and the cumulative counts at the maximum and minimum gap.

    ``value_counts`` covers one value range and has a numeric ``day``, which is null for baseline rows. Each window is
    ``(first_day, last_day, window_size / baseline_size)``. Column suffixes are 1 for the baseline and 2 for the window.
    """
    values, value_indices = np.unique(
        value_counts["value"].fill_null(0).to_numpy(), return_inverse=True
    )
    days = value_counts["day"].cast("float64").to_numpy()
    counts = value_counts["n"].to_numpy()

    def get_cumulative_counts(mask: np.ndarray) -> np.ndarray:
        return np.bincount(value_indices[mask], counts[mask], len(values)).cumsum()

    baseline = get_cumulative_counts(np.isnan(days))
    peaks = np.zeros((len(_COUNT_COLUMNS), len(windows)), np.int64)
    for i, (first_day, last_day, size_ratio) in enumerate(windows):
        current = get_cumulative_counts((first_day <= days) & (days <= last_day))
        gap = baseline * size_ratio - current
        high, low = gap.argmax(), gap.argmin()
        peaks[:, i] = (
            first_day,
            baseline[-1],
            current[-1],
            baseline[high],
            current[high],
            baseline[low],
            current[low],
        )
    key_columns = {
        name: pa.repeat(value_counts[name][0], len(windows))
        for name in ("_range", "feature")
    }
    return pa.table(key_columns | dict(zip(_COUNT_COLUMNS, peaks)))
