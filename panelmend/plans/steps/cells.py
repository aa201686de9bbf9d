"""Apply individual cell-level rules to all raw records. Results keep `src`, `row_no` and the raw column names."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmend.functions import calendar, numbers, rules, text
from panelmend.plans.cleaning import cells, repair
from panelmend.plans.cleaning.cells import parse_raw_number, parse_cell
from panelmend.plans.inputs import read_records
from panelmend.plans.schema import ROW_ID, VALID_RANGES


def scrubbed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove disallowed characters from name, credit mix and payment behaviour."""
    return _map_raw_columns(spark, data_dir, cells.ALLOWED_CHARACTERS, cells.scrub_cell)


def occupations_with_symbols_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each symbol in the occupation with a space."""
    return _select_with_row_id(
        spark, data_dir, occupation=text.symbols_to_spaces(col("occupation"))
    )


def digit_only_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-digit characters from the social security number and count columns."""
    return _map_raw_columns(
        spark,
        data_dir,
        ("ssn", *cells.DIGIT_COLUMNS),
        lambda name: text.keep_digits(col(name)),
    )


def decimal_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only digits and decimal points in the amount columns that contain invalid characters."""
    return _map_raw_columns(
        spark,
        data_dir,
        cells.DECIMAL_COLUMNS,
        lambda name: text.keep_decimal_chars(col(name)),
    )


def title_cased_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scrubbed names to title case, treating each sequence of letters as a word."""
    return _select_with_row_id(
        spark, data_dir, full_name=text.title_case(cells.scrub_cell("full_name"))
    )


def trimmed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace of any kind from occupation and credit mix."""
    return _map_raw_columns(
        spark,
        data_dir,
        ("occupation", "credit_mix"),
        lambda name: text.strip_whitespace(col(name)),
    )


def unscrubbed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts strictly, without scrubbing or rounding; malformed values become null."""
    return _map_raw_columns(
        spark,
        data_dir,
        cells.TWO_DECIMAL_COLUMNS,
        lambda name: numbers.coerce_numeric(col(name)),
    )


def rounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round amounts to two decimal places using half-even rounding."""
    return _map_raw_columns(
        spark,
        data_dir,
        cells.TWO_DECIMAL_COLUMNS,
        lambda name: numbers.round_decimals(parse_raw_number(name), 2),
    )


def rounded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round fractional counts to integers using half-even rounding."""
    return _map_raw_columns(
        spark,
        data_dir,
        cells.INTEGER_COLUMNS,
        lambda name: numbers.round_to_long(parse_raw_number(name)),
    )


def history_years_and_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract years and months from the credit history age; a missing component is null."""
    years, months = (
        numbers.extract_unit_count(col("credit_history_age"), unit)
        for unit in ("Year", "Month")
    )
    return _select_with_row_id(spark, data_dir, years=years, months=months)


def history_in_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credit history age into a number of months."""
    return _select_with_row_id(
        spark,
        data_dir,
        credit_history_age=numbers.duration_to_months(col("credit_history_age")),
    )


def without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values in raw occupation and payment behaviour with null."""
    columns = ("occupation", "payment_behaviour")
    return _map_raw_columns(
        spark,
        data_dir,
        columns,
        lambda name: rules.sentinel_to_null(col(name), cells.PLACEHOLDERS),
    )


def within_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-range ages, card counts and late payment counts with null."""
    return _map_raw_columns(
        spark,
        data_dir,
        VALID_RANGES,
        lambda name: rules.range_to_null(parse_raw_number(name), *VALID_RANGES[name]),
    )


def counts_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing loan and late payment counts with 0."""
    columns = ("num_of_loan", "num_of_delayed_payment")
    return _map_raw_columns(
        spark,
        data_dir,
        columns,
        lambda name: rules.fill_constant(numbers.digits_as_long(col(name)), 0),
    )


def labelled_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the loan type to `No Loan` where the record's own loan count is zero or null."""
    return _select_with_row_id(
        spark,
        data_dir,
        type_of_loan=rules.label_when(
            col("type_of_loan"), _loan_count_or_zero() == 0, repair.NO_LOAN
        ),
    )


def zeroed_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the instalment to 0 where the record's own loan count is zero or null."""
    instalment = rules.zero_when(
        parse_cell("total_emi_per_month"), _loan_count_or_zero() == 0
    )
    return _select_with_row_id(spark, data_dir, total_emi_per_month=instalment)


def missing_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a positive loan count but a null or zero instalment."""
    records_df = _select_with_row_id(
        spark,
        data_dir,
        num_of_loan=_loan_count_or_zero(),
        total_emi_per_month=parse_cell("total_emi_per_month"),
    )
    return records_df.where(
        (col("num_of_loan") > 0)
        & (rules.fill_constant(col("total_emi_per_month"), 0) == 0)
    )


def non_negative_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative payment delays (early payments) to 0 days."""
    return _select_with_row_id(
        spark,
        data_dir,
        delay_from_due_date=rules.clip_lower(parse_cell("delay_from_due_date"), 0),
    )


def labelled_credit_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrub the credit mix and label blank results as `Not Specific`."""
    return _select_with_row_id(
        spark,
        data_dir,
        credit_mix=rules.label_blank(parse_cell("credit_mix"), repair.UNSPECIFIED_MIX),
    )


def minimum_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the minimum payment flag: 0 for no, 1 for yes, 2 for not stated."""
    code = rules.encode_values(
        col("payment_of_min_amount"), cells.MINIMUM_PAYMENT_CODES
    )
    return _select_with_row_id(spark, data_dir, payment_of_min_amount=code)


def calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name, if valid, and its calendar number."""
    month_name = col("month_name")
    return _select_with_row_id(
        spark,
        data_dir,
        month_name=calendar.known_month(month_name),
        month_no=calendar.month_number(month_name),
    )


def _loan_count_or_zero() -> Column:
    return rules.fill_constant(parse_cell("num_of_loan"), 0)


def _map_raw_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str],
    rule: Callable[[str], Column],
) -> DataFrame:
    return _select_with_row_id(
        spark, data_dir, **{column: rule(column) for column in columns}
    )


def _select_with_row_id(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    return read_records(spark, data_dir).select(
        *ROW_ID, *[expr.alias(name) for name, expr in exprs.items()]
    )
