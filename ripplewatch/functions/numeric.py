"""Arithmetic that treats NaN and infinity as missing, and aggregates exact for constant input."""


def double(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    return f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if the denominator is zero or the result is not finite."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def positive_or_default(value: str, default: float) -> str:
    """Return ``value`` if it is finite and positive, otherwise ``default``."""
    return f"IF({value} > 0 AND {is_finite(value)}, {value}, {double(default)})"


def round_half_even(value: str, decimals: int) -> str:
    """Round in binary floating point: scale, round half to even, then scale back.

    ``bround`` uses the decimal representation instead, so it rounds 1.015 up even though the double
    is just below the midpoint.
    """
    scale = double(10**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def unit_hash(*values: str) -> str:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / pow(2, 53))"


def stable_mean(value: str) -> str:
    """Aggregate to the mean, with no rounding error when all values are equal."""
    return f"IF(min({value}) = max({value}), min({value}), avg({value}))"


def population_std(value: str) -> str:
    """Aggregate to the population standard deviation, exactly 0 when all values are equal."""
    return f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))"


def sample_std(value: str) -> str:
    """Aggregate to the sample standard deviation: null if n < 2, exactly 0 for equal values."""
    return f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def standardization_scale(value: str) -> str:
    """Aggregate to the z-score divisor: the standard deviation, or 1 for a constant column."""
    return f"coalesce(nullif({population_std(value)}, 0D), 1D)"
