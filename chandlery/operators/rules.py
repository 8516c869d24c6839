"""Column validation rules for the store. Loaders use them to reject rows, and audits to report feed violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chandlery.functions.money import quotation_overflows
from chandlery.operators.joins import skew_safe_join
from chandlery.runtime import checkpointed, small_splits
from chandlery.schemas import AMOUNT, PERCENT, PRICE, PRICE_COLUMNS, MAX_TEXT_LENGTHS


@dataclass(frozen=True)
class ValidationRule:
    """A named check on ``column``. A row fails when ``broken`` is true and passes when it is false or null."""

    column: str
    name: str
    broken: Column


@dataclass(frozen=True)
class ValidationResult:
    """Rows split by the rules. ``rejected`` has a ``reason`` such as ``'ticker: length'``.

    ``offered`` holds at least the accepted rows, in whichever form is cheapest to read again.
    """

    offered: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def not_null_rules(*columns: str) -> list[ValidationRule]:
    """Build a not-null rule for each column."""
    return [
        ValidationRule(column, "null", F.col(column).isNull()) for column in columns
    ]


def max_length_rules(*columns: str) -> list[ValidationRule]:
    """Build rules that enforce the store's character limit for each string column."""
    return [
        ValidationRule(column, "length", F.length(column) > MAX_TEXT_LENGTHS[column])
        for column in columns
    ]


def numeric_range_rules(
    decimal_type: DecimalType, *columns: str
) -> list[ValidationRule]:
    """Build rules that check each quotation column fits ``decimal_type`` without overflow."""
    return [
        ValidationRule(
            column, "range", quotation_overflows(F.col(column), decimal_type)
        )
        for column in columns
    ]


def catalogue_rules() -> list[ValidationRule]:
    """Return the rules that validate share, bond and ETF rows for the instrument table."""
    return [
        *max_length_rules("figi", "ticker", "currency", "isin", "real_exchange"),
        *numeric_range_rules(PRICE, "min_price_increment"),
    ]


def candle_rules() -> list[ValidationRule]:
    """Return the rules that validate feed prices for the candle table."""
    return numeric_range_rules(PRICE, *PRICE_COLUMNS)


def dividend_rules() -> list[ValidationRule]:
    """Return the rules that validate feed payments for the dividend table."""
    return [
        *numeric_range_rules(AMOUNT, "dividend_net"),
        *numeric_range_rules(PERCENT, "yield_value"),
        ValidationRule(
            "dividend_net",
            "length",
            F.length("dividend_net.currency") > MAX_TEXT_LENGTHS["currency"],
        ),
    ]


def first_violation(rules: Sequence[ValidationRule]) -> Column:
    """Return ``'column: rule'`` for the first rule a row violates, or null if the row is valid."""
    return F.coalesce(
        *[F.when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules]
    )


def validate_rows(
    rows: DataFrame,
    rules: Sequence[ValidationRule],
    instruments: DataFrame | None = None,
    read_once: bool = False,
) -> ValidationResult:
    """Validate ``rows`` against ``rules`` and split them into accepted and rejected rows.

    If ``instruments`` is given, each row's figi must also have an exact match in it. ``read_once``
    eagerly checkpoints the rows, for jobs that use the result several times.
    """
    input_df = rows
    if instruments is not None:
        input_df = skew_safe_join(
            rows,
            instruments.select("figi", F.lit(True).alias("known")),
            ["figi"],
            "left",
        )
        rules = [ValidationRule("figi", "unknown", F.col("known").isNull()), *rules]
    labelled = input_df.select(*rows.columns, first_violation(rules).alias("reason"))
    if read_once:
        with small_splits(rows.sparkSession):
            labelled = checkpointed(labelled)
        rows = labelled.where("reason IS NULL").drop("reason")
    return ValidationResult(
        rows,
        labelled.where("reason IS NULL").drop("reason"),
        labelled.where("reason IS NOT NULL"),
    )


def violations(
    rows: DataFrame, key_columns: Sequence[str], rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per distinct key and violated rule, labelled with ``column_name`` and ``rule``."""
    violation_structs = [
        F.when(rule.broken, F.struct(*_rule_label_columns(rule))) for rule in rules
    ]
    invalid_rows = rows.where(first_violation(rules).isNotNull())
    return invalid_rows.select(
        *key_columns, F.inline(F.array_compact(F.array(*violation_structs)))
    ).distinct()


def count_violations(rows: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule with its ``column_name``, ``rule`` and ``violations`` count."""
    counts = [
        F.struct(
            *_rule_label_columns(rule), F.count_if(rule.broken).alias("violations")
        )
        for rule in rules
    ]
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _rule_label_columns(rule: ValidationRule) -> tuple[Column, Column]:
    return F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")
