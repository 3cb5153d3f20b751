"""The exact two-sample Kolmogorov-Smirnov p-value, which has no closed form (Hodges, 1958)."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def share_reaching_gap(ks_stat: float, n1: int, n2: int) -> float:
    """Return the fraction of interleavings of two tie-free samples whose KS statistic is at least ``ks_stat``.

    Each interleaving is a random walk that draws values without replacement. The probability of first reaching the
    threshold is summed over all steps. Probabilities are never subtracted, so tiny p-values keep their precision.
    """
    threshold = round(ks_stat * n1 * n2)
    n_total = n1 + n2
    n_small = min(n1, n2)
    remaining_counts = np.arange(n_small, -2, -1, dtype=float)
    # probs[i] is the probability of drawing offset + i values from the smaller sample without reaching the threshold.
    probs, offset, p_value = np.ones(1), 0, 0.0
    for n_drawn in range(1, n_total + 1):
        n_remaining = n_total - n_drawn + 1
        remaining_small = remaining_counts[offset : offset + len(probs)]
        probs /= n_remaining
        next_probs = np.zeros(len(probs) + 1)
        next_probs[:-1] = probs * (n_remaining - remaining_small)
        next_probs[1:] += probs * remaining_small
        low = max((n_drawn * n_small - threshold) // n_total + 1, offset) - offset
        high = min((n_drawn * n_small + threshold - 1) // n_total, n_small) - offset + 1
        if low >= high:
            return 1.0
        p_value += sum(next_probs[:low]) + sum(next_probs[high:])
        probs, offset = next_probs[low:high], offset + low
    return min(float(p_value), 1.0)


def _exact_p_value_batch(ks_stat: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    return pd.Series(list(map(share_reaching_gap, ks_stat, n1, n2)), dtype=float)


def exact_p_value(ks_stat: str, n1: str, n2: str) -> Column:
    """Apply ``share_reaching_gap`` to three non-null columns as a pandas UDF. Takes ``O(n1 + n2)`` steps per row."""
    return pandas_udf(_exact_p_value_batch, "double")(ks_stat, n1, n2)
