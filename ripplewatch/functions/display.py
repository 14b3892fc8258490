"""String formatting expressions for the operator display and alerts."""

from ripplewatch.functions.numeric import is_finite, round_half_even


def _fixed(value: str, decimals: int) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return f"format_string('%.{decimals}f', {round_half_even(value, decimals)} + 0D)"


def _format_trimmed(value: str, decimals: int) -> str:
    """Format like :func:`_fixed`, but strip trailing zeros, keeping at least one decimal."""
    return f"regexp_replace({_fixed(value, decimals)}, '0{{1,{decimals - 1}}}$', '')"


def format_reading(value: str, decimals: int, unit: str = "") -> str:
    """Format a reading with its unit, such as ``11.93V``, or ``N/A`` if null or non-finite."""
    return f"IF({is_finite(value)}, concat({_fixed(value, decimals)}, '{unit}'), 'N/A')"


def format_confidence(confidence: str) -> str:
    """Format a confidence score, such as ``0.97`` or ``1.0``. Null becomes an empty string."""
    return f"IF({confidence} IS NULL, '', {_format_trimmed(confidence, 2)})"


def format_status(status: str, fault_type: str) -> str:
    """Format the status, appending the fault type if one was diagnosed."""
    return f"concat_ws(': ', {status}, nullif({fault_type}, 'None'))"


def alert_message(fault_type: str, anomaly_score: str) -> str:
    """Format the alert for a red status. The score keeps its minus sign even if it rounds to 0."""
    magnitude = _format_trimmed(f"abs({anomaly_score})", 3)
    return (
        f"concat('ALERT: ', {fault_type}, ' detected! Anomaly Score: -', {magnitude})"
    )
