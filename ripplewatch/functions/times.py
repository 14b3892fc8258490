"""Conversions between ``timestamp_ntz`` values and integer epoch microseconds.

Spark's built-in conversions use the session time zone, where daylight saving time skips some hours.
"""

MICROS_PER_SECOND = 1_000_000
_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def to_micros(timestamp: str) -> str:
    return (
        f"bigint(CAST({timestamp} - {_EPOCH} AS decimal(20, 6)) * {MICROS_PER_SECOND})"
    )


def from_micros(micros: str) -> str:
    return f"({_EPOCH} + ({micros}) * INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    return f"(({to_micros(end)} - {to_micros(start)}) / {MICROS_PER_SECOND})"
