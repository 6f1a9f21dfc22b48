"""Multi-format date parsing and time-zone-independent date arithmetic."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column, reusable

# Accepted order date formats, in order of precedence.
DATE_FORMATS = ("d-M-yyyy", "d/M/yyyy", "yyyy-M-d", "yyyy/M/d", "M/d/yyyy")

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
}


@reusable
def date_in_form(text: ColumnOrName, form: str) -> Column:
    """Parse trimmed `text` with the date format `form`, returning null if it is invalid.

    A format is `d`, `M` and `yyyy` in any order, separated by one punctuation character. The fields
    are reordered and cast to avoid `try_to_date`, which incurs an exception for every non-matching
    value and depends on the session time zone and parser policy.
    """
    separator = next((char for char in form if not char.isalnum()), "-")
    field_names = form.split(separator)
    if sorted(field_names) != sorted(_FIELD_PATTERNS):
        raise ValueError(
            f"{form!r} is not d, M and yyyy joined by one punctuation mark"
        )

    text = as_column(text)
    pattern = re.escape(separator).join(_FIELD_PATTERNS[name] for name in field_names)
    matches = text.contains(separator) & text.rlike(rf"\A{pattern}\z")
    if form == "yyyy-M-d":
        return F.when(matches, text.try_cast("date"))

    first = F.substring_index(text, separator, 1)
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    last = F.substring_index(text, separator, -1)
    fields = dict(zip(field_names, (first, middle, last)))
    return F.when(
        matches,
        F.concat_ws("-", fields["yyyy"], fields["M"], fields["d"]).try_cast("date"),
    )


def parse_date(text: ColumnOrName, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse trimmed `text` with the first matching format in `forms`, or return null."""
    return F.coalesce(*(date_in_form(text, fmt) for fmt in forms))


def detect_date_format(
    text: ColumnOrName, forms: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the first format in `forms` that parses trimmed `text`, or null if none does."""
    return F.coalesce(
        *(F.when(date_in_form(text, fmt).isNotNull(), fmt) for fmt in forms)
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(day).cast("date"), "month")


@reusable
def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal comparable with arrival times. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Return whether `day` is in `dates`. Unlike plain `isin`, this supports years before 1000."""
    return as_column(day).isin(
        [F.lit(value.isoformat()).cast("date") for value in dates]
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from the `start` timestamp to the `end` timestamp."""
    return (as_column(end) - as_column(start)).cast("long")
