"""SQL expressions for ratios and test statistics."""

# Below this scaled KS statistic, the tail probability is within 1e-12 of 1 and its series converges slowly.
MIN_SCALED_KS_STAT = 0.2
MIN_P_VALUE = 1e-300


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(count: str, total: str, decimals: int) -> str:
    """Return ``count / total`` rounded half up, using integer arithmetic to avoid floating-point error on ties."""
    scale = 10**decimals
    return f"(((CAST({count} AS DECIMAL(24, 0)) * {2 * scale} + {total}) DIV nullif(2 * {total}, 0)) / {scale})"


def percent(count: str, total: str) -> str:
    """Return a percentage rounded to three decimals, the precision used by the data quality rules."""
    return rounded_ratio(f"100 * {count}", total, 3)


def flush_to_zero(p_value: str) -> str:
    """Replace a p-value with zero if it is too small to be computed reliably."""
    return f"if({p_value} < {MIN_P_VALUE}, 0D, {p_value})"


def kolmogorov_tail(scaled_ks_stat: str) -> str:
    """Evaluate the survival function of the limiting Kolmogorov distribution at ``scaled_ks_stat``.

    The alternating series is truncated after ``5 / scaled_ks_stat`` terms, by which point they are below exp(-50).
    """
    indices = f"sequence(1, int(5 / {scaled_ks_stat}) + 1)"
    term = (
        f"if(k % 2 = 1, 2, -2) * exp(-2 * k * k * {scaled_ks_stat} * {scaled_ks_stat})"
    )
    return f"""
        CASE WHEN {scaled_ks_stat} < {MIN_SCALED_KS_STAT} THEN 1D
             WHEN {scaled_ks_stat} IS NOT NULL THEN aggregate({indices}, 0D, (total, k) -> total + {term}) END"""
