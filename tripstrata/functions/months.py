"""Helpers for month labels (`yyyy-MM`), run dates (`yyyyMMdd`) and monthly file names."""

import re
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, shiftleft, when

# The publisher's naming convention for monthly files.
FILE_NAME_TEMPLATE = "fhvhv_tripdata_{month}.parquet"
FILE_PATTERN = re.escape(FILE_NAME_TEMPLATE).replace(re.escape("{month}"), "([^/]*)")
MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def file_name(month: str) -> str:
    """Return a month's source and staging file name, percent-encoding special characters."""
    return FILE_NAME_TEMPLATE.format(month=quote(month, safe=""))


def label_of_file(name: str) -> str | None:
    """Extract the month label from a name built by `file_name`, or return None on no match."""
    match = re.fullmatch(FILE_PATTERN, name)
    return match and unquote(match[1])


def month_range(start: str, end: str) -> list[str]:
    """Return the month labels from `start` to `end`, inclusive.

    Raises ValueError if either month is invalid or `start` is after `end`.
    """
    start_index = _months_since_year_zero(start)
    end_index = _months_since_year_zero(end)
    if start_index > end_index:
        raise ValueError(f"the range {start} to {end} runs backwards")
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}"
        for index in range(start_index, end_index + 1)
    ]


def month_label(month: str) -> str:
    """Normalize a month to zero-padded `yyyy-MM`. Raises ValueError if it is invalid."""
    return month_range(month, month)[0]


def _months_since_year_zero(label: str) -> int:
    match = re.fullmatch(r"(?!0000)([0-9]{4})-(0?[1-9]|1[0-2])", label)
    if not match:
        raise ValueError(f"{label!r} is not a month in the form yyyy-MM")
    return int(match[1]) * 12 + int(match[2]) - 1


def parse_month_start(month_col: str) -> Column:
    """Parse a month column to the first day of the month; null unless it is exactly `yyyy-MM`."""
    is_valid = col(month_col).rlike(rf"\A{MONTH_PATTERN}\z")
    return when(is_valid, col(month_col).try_cast("date"))


def record_id(position_col: str) -> Column:
    """Build an ID unique across months from `source_month` (`yyyy-MM`) and the row's position in it."""
    return shiftleft(expr("bigint(replace(source_month, '-', ''))"), 42) + col(
        position_col
    )


def resolve_run_date(run_date: str | None = None) -> str:
    """Validate and return a `yyyyMMdd` run date, defaulting to today.

    Call this once per job so that all its tables get the same date even if it runs past midnight.
    """
    if run_date is None:
        return f"{date.today():%Y%m%d}"
    if not re.fullmatch(r"[0-9]{8}", run_date):
        raise ValueError(f"{run_date!r} is not a date in the form yyyyMMdd")
    date(int(run_date[:4]), int(run_date[4:6]), int(run_date[6:]))
    return run_date
