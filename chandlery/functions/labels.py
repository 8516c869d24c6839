"""Column expressions that map broker codes to readable labels and clean catalogue values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_PREFIX = "SECURITY_TRADING_STATUS_"
NORMAL_TRADING_CODE = STATUS_PREFIX + "NORMAL_TRADING"
NORMAL_TRADING = "normal_trading"

# Broker trading status code (without its prefix) -> stored label.
_STATUS_LABELS = {
    "UNSPECIFIED": "unspecified",
    "NOT_AVAILABLE_FOR_TRADING": "not_available",
    "OPENING_PERIOD": "opening_period",
    "CLOSING_PERIOD": "closing_period",
    "BREAK_IN_TRADING": "break_in_trading",
    "NORMAL_TRADING": "normal_trading",
    "CLOSING_AUCTION": "closing_auction",
    "DARK_POOL_AUCTION": "dark_pool_auction",
    "DISCRETE_AUCTION": "discrete_auction",
    "OPENING_AUCTION_PERIOD": "opening_auction_period",
    "TRADING_AT_CLOSING_AUCTION_PRICE": "trading_at_close_price",
    "SESSION_ASSIGNED": "session_assigned",
    "SESSION_CLOSE": "session_close",
    "SESSION_OPEN": "session_open",
    "DEALER_NORMAL_TRADING": "dealer_normal_trading",
    "DEALER_BREAK_IN_TRADING": "dealer_break",
    "DEALER_NOT_AVAILABLE_FOR_TRADING": "dealer_not_available",
}

# Broker share type code -> stored label. Other share types have no label.
_SHARE_TYPE_LABELS = {
    "SHARE_TYPE_COMMON": "common",
    "SHARE_TYPE_PREFERRED": "preferred",
}


def status_label(code: Column) -> Column:
    """Map a trading status code to its label, or ``'unknown'`` for null and unrecognised (e.g. new) codes."""
    return _lookup_label(
        code,
        {STATUS_PREFIX + name: label for name, label in _STATUS_LABELS.items()},
        "unknown",
    )


def share_type_label(code: Column) -> Column:
    """Map a share type code to ``'common'`` or ``'preferred'``, defaulting to an empty string."""
    return _lookup_label(code, _SHARE_TYPE_LABELS, "")


def single_line(text: Column) -> Column:
    """Replace tabs and line breaks with spaces so that exports keep one row per line."""
    return F.translate(text, "\t\r\n", "   ")


def positive_or_null(number: Column) -> Column:
    """Replace zero and negative values, the broker's sentinels for an unknown size, with null."""
    return F.when(number > 0, number)


def _lookup_label(code: Column, labels: Mapping[str, str], default: str) -> Column:
    label_map = F.create_map(*[F.lit(text) for pair in labels.items() for text in pair])
    return F.coalesce(F.try_element_at(label_map, code), F.lit(default))
