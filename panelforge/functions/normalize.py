"""Column expressions that turn raw delivered text into typed values.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so the whole transform stays inside whole-stage
code generation.  Invalid input never raises: it becomes null.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of raw text: space, tab, carriage return, newline.
WHITESPACE = " \t\r\n"

# A complete decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Text accepted as true / false by yes-no indicator columns.
INDICATOR_TRUE = ("Y", "y", "1", "T", "TRUE", "true", "True")
INDICATOR_FALSE = ("N", "n", "0", "2", "F", "FALSE", "false", "False")

# Text accepted as true / false by the electronic-filing marker ('2' is not a marker).
EFILE_TRUE = ("Y", "y", "1", "T", "TRUE", "true", "True", "E", "e")
EFILE_FALSE = ("N", "n", "0", "F", "FALSE", "false", "False", "P", "p")

# Earliest tax year accepted in a tax period.
MIN_TAX_YEAR = 1985


def default_max_tax_year() -> int:
    """Upper bound for tax years: the year after the current run year."""
    return _dt.date.today().year + 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip spaces, tabs, carriage returns and newlines from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Null for null or ''; the value otherwise (whitespace is kept)."""
    c = _col(c)
    return F.when(c != "", c)


def first_non_blank(cols: Iterable[Column | str]) -> Column:
    """The first value that is neither null nor '' (synonym coalescing)."""
    cols = [blank_to_null(c) for c in cols]
    if not cols:
        return F.lit(None).cast("string")
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


# Characters a decimal number may be written with.
DECIMAL_CHARS = "0123456789.+-eE"


def only_chars(c: Column, allowed: str) -> Column:
    """True when every character of ``c`` is in ``allowed``; one search for any other, which copies no text."""
    return ~c.rlike(f"[^{re.escape(allowed)}]")


def parse_decimal(c: Column | str) -> Column:
    """Text that reads fully as a decimal number, as a double; else null.

    Same set as ``DECIMAL_PATTERN``: once the text holds only digits, point,
    signs and exponent letters, the cast rejects every malformed arrangement
    itself.  The character check
    keeps out what the cast alone would take (spaces, 'NaN', 'Infinity',
    hexadecimal, type suffixes).
    """
    c = _col(c)
    return F.when(only_chars(c, DECIMAL_CHARS) & (c != ""), c.try_cast("double"))


def norm_ein(c: Column | str) -> Column:
    """Employer id as ``XX-XXXXXXX``: digits only, 1-9 digits left-padded; else null."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    padded = F.lpad(digits, 9, "0")
    return F.when(
        F.length(digits).between(1, 9),
        F.concat(F.substring(padded, 1, 2), F.lit("-"), F.substring(padded, 3, 7)),
    )


def norm_tax_period(c: Column | str) -> Column:
    """Tax period text trimmed of surrounding whitespace; kept even when invalid."""
    return trim_ws(c)


def _period_valid(period: Column, max_year: int) -> Column:
    year = F.substring(period, 1, 4).try_cast("int")
    month = F.substring(period, 5, 2).try_cast("int")
    return (
        (F.length(period) == 6) & only_chars(period, "0123456789")
        & year.between(MIN_TAX_YEAR, max_year)
        & month.between(1, 12)
    )


def tax_year_of(period: Column | str, max_year: int | None = None) -> Column:
    """Year of a trimmed ``YYYYMM`` period when valid, else null."""
    period = _col(period)
    max_year = default_max_tax_year() if max_year is None else max_year
    return F.when(_period_valid(period, max_year), F.substring(period, 1, 4).try_cast("int"))


def tax_month_of(period: Column | str, max_year: int | None = None) -> Column:
    """Month of a trimmed ``YYYYMM`` period when valid, else null."""
    period = _col(period)
    max_year = default_max_tax_year() if max_year is None else max_year
    return F.when(_period_valid(period, max_year), F.substring(period, 5, 2).try_cast("int"))


def norm_subsection(c: Column | str, whitelist: Iterable[int]) -> Column:
    """Whole-number subsection code in the whitelist, as an integer; else null."""
    num = parse_decimal(trim_ws(c))
    codes = sorted({int(x) for x in whitelist})
    return F.when(
        (num == F.floor(num)) & num.isin(*[float(x) for x in codes]), num.try_cast("int")
    )


def is_501c3(subsection_cd: Column | str) -> Column:
    """True when the code is 3; false otherwise, including null."""
    return F.coalesce(_col(subsection_cd) == 3, F.lit(False))


def amount_text(c: Column | str) -> Column:
    """Money text without surrounding whitespace, '$' and ','."""
    return F.replace(F.replace(trim_ws(c), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))


def parse_amount(t: Column) -> Column:
    """The double that an ``amount_text`` stands for: '(x)' negative, junk null."""
    wrapped = t.startswith("(") & t.endswith(")") & (F.length(t) >= 2)
    return F.when(wrapped, -parse_decimal(F.substring(t, F.lit(2), F.length(t) - 2))).otherwise(parse_decimal(t))


def norm_amount(c: Column | str) -> Column:
    """Money text to a double: '$' and ',' removed, '(x)' negative, junk null."""
    return parse_amount(amount_text(c))


def _flag(t: Column, true_set, false_set) -> Column:
    return F.when(t.isin(*true_set), F.lit(True)).when(t.isin(*false_set), F.lit(False))


def parse_indicator(t: Column) -> Column:
    """Trimmed yes/no text to boolean."""
    return _flag(t, INDICATOR_TRUE, INDICATOR_FALSE)


def norm_indicator(c: Column | str) -> Column:
    """Yes/no indicator text to boolean; anything unrecognized is null."""
    return parse_indicator(trim_ws(c))


def parse_efile(t: Column) -> Column:
    """Trimmed electronic-filing marker to boolean."""
    return _flag(t, EFILE_TRUE, EFILE_FALSE)


def norm_efile(c: Column | str) -> Column:
    """Electronic-filing marker to boolean, E meaning true and P false."""
    return parse_efile(trim_ws(c))
