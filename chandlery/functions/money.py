"""Exact conversions between the broker's number formats and decimals, without floating-point arithmetic.

A quotation is a struct of ``units`` (integer part) and ``nano`` (billionths). Producers omit zero-valued fields,
so a null struct or field is treated as 0.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chandlery.schemas import LONG, PRICE, TEXT

_NANO_DIGITS = 9
_QUOTATION_DECIMAL_TYPE = DecimalType(29, _NANO_DIGITS)
# Exclusive upper bound, in units, on the magnitude of a 32-bit nano field.
_NANO_MARGIN_UNITS = 3

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_PLAIN_PRICE_PATTERN = r"\A-?\d{1,11}(\.\d{1,9})?\z"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z"
# Matches the integer part of a price, plus its first nine decimal places if they are all digits.
_PARSABLE_PRICE_PATTERN = r"\A[+-]?\d+(\.\d{9}|\.\d{1,8}\z|(?=\.)|\z)"


def quotation_value(quotation: Column) -> Column:
    """Return units + nano / 10^9 as decimal(29,9), which is wide enough for any quotation."""
    units, nano = _quotation_fields(quotation)
    return (
        units.cast("decimal(19,0)")
        + nano.cast("decimal(10,0)") * Decimal("0.000000001")
    ).cast(_QUOTATION_DECIMAL_TYPE)


def cast_quotation(quotation: Column, target_type: DecimalType) -> Column:
    """Cast a quotation to ``target_type``, rounding half away from zero. Return null on overflow."""
    return quotation_value(quotation).try_cast(target_type)


def quotation_overflows(quotation: Column, target_type: DecimalType) -> Column:
    """Check whether a quotation overflows ``target_type``. Only values near the limit need decimal arithmetic."""
    units, _ = _quotation_fields(quotation)
    max_safe_units = (
        10 ** (target_type.precision - target_type.scale) - _NANO_MARGIN_UNITS
    )
    return (
        ~units.between(-max_safe_units, max_safe_units)
        & cast_quotation(quotation, target_type).isNull()
    )


def format_quotation(quotation: Column) -> Column:
    """Format a quotation as the shortest plain decimal string, e.g. ``41.05``, ``300`` or ``-0.5``."""
    units, nano = (field.cast(LONG) for field in _quotation_fields(quotation))
    value = quotation_value(quotation)
    return (
        F.when(
            (units >= 0) & nano.between(0, 10**_NANO_DIGITS - 1),
            _format_unsigned(units, nano),
        )
        .when(value >= 0, _format_unsigned(F.floor(value), nano))
        .otherwise(F.concat(F.lit("-"), _format_unsigned(F.floor(-value), -nano)))
    )


def is_multiple(price: Column, step: Column) -> Column:
    """Check whether ``price`` is an exact multiple of a positive ``step``, to nine decimal places.

    Decimal modulo is very slow, so it is used only when a value scaled to nanos overflows 64 bits.
    """
    price_nanos, step_nanos = (
        (value * 10**_NANO_DIGITS).try_cast(LONG) for value in (price, step)
    )
    return F.coalesce(price_nanos % step_nanos == 0, price % step == 0)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Return null for other input, including whitespace-padded digits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def parse_price(text: Column) -> Column:
    """Parse a price from an archive line as decimal(20,9), returning null only on overflow.

    Surrounding whitespace is ignored. The result is 0 unless the text before any decimal point is a 64-bit integer.
    The fraction is truncated to nine places, never rounded, and is dropped if those contain non-digits.
    """
    numeric_prefix = F.regexp_extract(
        F.regexp_replace(text, _TRIM_PATTERN, ""), _PARSABLE_PRICE_PATTERN, 0
    )
    return (
        F.when(text.rlike(_PLAIN_PRICE_PATTERN), text)
        .when(
            F.substring_index(numeric_prefix, ".", 1).try_cast(LONG).isNotNull(),
            numeric_prefix,
        )
        .otherwise("0")
        .try_cast(PRICE)
    )


def _quotation_fields(quotation: Column) -> tuple[Column, Column]:
    return F.coalesce(quotation["units"], F.lit(0)), F.coalesce(
        quotation["nano"], F.lit(0)
    )


def _format_unsigned(integer_part: Column, nano: Column) -> Column:
    fraction_digits = F.lpad(
        F.pmod(nano, F.lit(10**_NANO_DIGITS)).cast(TEXT), _NANO_DIGITS, "0"
    )
    return F.concat(
        integer_part.cast(TEXT),
        F.rtrim(F.concat(F.lit("."), fraction_digits), F.lit("0.")),
    )
