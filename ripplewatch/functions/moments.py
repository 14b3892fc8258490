"""Mergeable count, mean and variance aggregates for incremental updates across batches."""

from ripplewatch.functions.numeric import population_std, stable_mean


def moments(value: str) -> str:
    """Aggregate into a struct of ``n``, ``mean`` and ``squares`` (sum of squared deviations)."""
    return (
        f"struct(count({value}) AS n, {stable_mean(value)} AS mean,"
        f" count({value}) * pow({population_std(value)}, 2) AS squares)"
    )


def merge_moments(partials: str) -> str:
    """Merge one or two partial moments structs per group (Chan, Golub and LeVeque, 1979).

    The update uses the difference between the means, so constant input has a variance of exactly 0.
    """
    n = f"sum({partials}.n)"
    delta = f"(max({partials}.mean) - min({partials}.mean))"
    n_high = f"max_by({partials}.n, {partials}.mean)"
    return (
        f"struct({n} AS n, min({partials}.mean) + {delta} * try_divide({n_high}, {n}) AS mean,"
        f" sum({partials}.squares) + {delta} * {delta} * ({n} - {n_high}) * try_divide({n_high}, {n})"
        " AS squares)"
    )


def std_from_moments(stats: str, sample: bool = False) -> str:
    """Compute the population or sample standard deviation from moments; null if too few values."""
    return f"sqrt(try_divide({stats}.squares, {stats}.n - {int(sample)}))"
