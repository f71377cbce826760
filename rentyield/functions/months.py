"""Conversions between ``yyyy-MM`` labels and consecutive integer month indexes used for arithmetic."""

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def month_number(label: str) -> int:
    """Convert a ``yyyy-MM`` Python string to a month index."""
    return int(label[:4]) * 12 + int(label[5:]) - 1


def is_month_label(label: str) -> str:
    """Build a predicate that checks for an exact ``yyyy-MM`` match and never evaluates to null."""
    return rf"coalesce({label} RLIKE r'^{MONTH_PATTERN}\z', false)"


def label_to_month(label: str) -> str:
    """Convert a valid ``yyyy-MM`` label to a month index in SQL."""
    return f"(try_cast(left({label}, 4) AS INT) * 12 + try_cast(right({label}, 2) AS INT) - 1)"


def timestamp_to_month(timestamp: str) -> str:
    """Convert a timestamp to a month index in SQL."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_to_label(month: str) -> str:
    """Format a month index as ``yyyy-MM`` in SQL."""
    return f"format_string('%04d-%02d', ({month}) DIV 12, ({month}) % 12 + 1)"
