"""Column expressions that decide whether a raw viewing record is usable.

All tests are null-safe Spark built-ins, so they stay inside whole-stage
codegen and are evaluated in the same pass as the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewsight.spec import DEFAULT_USAGE, UsageSpec

# A daily file is named after its day: eight ASCII digits and ".json".
DAILY_FILE_PATTERN = r"^[0-9]{8}\.json\z"
# An integer duration: optional sign and ASCII decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Rejection reasons, in the order they are tested.
NO_SOURCE = "no_source"
BAD_FILE_NAME = "bad_file_name"
BAD_CONTRACT = "bad_contract"
BAD_APP = "bad_app"
BAD_DURATION = "bad_duration"
REJECTION_REASONS = (NO_SOURCE, BAD_FILE_NAME, BAD_CONTRACT, BAD_APP, BAD_DURATION)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed as white space around text fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing_text(c: Column | str, spec: UsageSpec = DEFAULT_USAGE) -> Column:
    """True when a text field is NULL, empty, carries a missing marker or reads as NaN.

    The marker test is a case-sensitive substring test ('xNoney' is missing,
    'none' is not); the NaN test ignores case and surrounding white space.
    """
    c = _col(c)
    markers = [c.contains(m) for m in spec.missing_markers]
    tests = [c.isNull(), c == "", F.lower(strip_spaces(c)) == "nan", *markers]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def parse_integer(c: Column | str) -> Column:
    """Parse '  +60 ' style text to a 64-bit integer; NULL when it is not one."""
    t = strip_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def date_from_file_name(c: Column | str) -> Column:
    """The calendar day a daily file covers, or NULL for names that are not a valid yyyyMMdd.json."""
    c = _col(c)
    return F.when(c.rlike(DAILY_FILE_PATTERN), F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd"))


def rejection_reason(
    source_present: Column,
    file_date: Column,
    contract: Column,
    app: Column,
    duration_text: Column,
    duration_value: Column,
    spec: UsageSpec = DEFAULT_USAGE,
) -> Column:
    """First failing test of a record, or NULL for a usable record."""
    return (
        F.when(~source_present, F.lit(NO_SOURCE))
        .when(file_date.isNull(), F.lit(BAD_FILE_NAME))
        .when(is_missing_text(contract, spec), F.lit(BAD_CONTRACT))
        .when(is_missing_text(app, spec), F.lit(BAD_APP))
        .when(is_missing_text(duration_text, spec) | duration_value.isNull(), F.lit(BAD_DURATION))
    )


def exact_sum(column: Column | str) -> Column:
    """Sum of 64-bit integers that cannot overflow on the way; NULL when the total itself does not fit."""
    return F.sum(_col(column).cast("decimal(20,0)")).try_cast("bigint")
