"""Number formatting for the dashboard."""


def format_count(number: str) -> str:
    """Format a count with thousands separators, e.g. `12,345`."""
    return f"format_number({number}, 0)"


def format_money(amount: str) -> str:
    """Format an amount as `$4,310.25` or `-$6.00`, rounding HALF_UP (`format_number` alone uses HALF_EVEN)."""
    return f"concat(if({amount} < 0, '-$', '$'), format_number(round(abs({amount}), 2), 2))"
