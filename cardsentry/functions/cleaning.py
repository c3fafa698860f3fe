"""Column expressions that clean raw file text the way the load does.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around identifiers and workbook cells: ASCII white space,
# every Unicode separator (no-break and other wide spaces), NEL and the four
# information-separator controls, i.e. what a Unicode-aware ``str.strip`` removes.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# Transaction file times: exactly ``yyyy-MM-dd HH:mm:ss``.
FILE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Batch tokens name a day as DDMMYYYY.
TOKEN_FORMAT = "ddMMyyyy"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner spaces and case.

    ``btrim`` with an explicit character set: a linear scan from both ends, no
    regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def strip_to_null(c: Column | str) -> Column:
    """Strip white space; a value that is then empty becomes NULL."""
    return F.nullif(strip_text(c), F.lit(""))


def parse_file_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ.

    Any other form, an empty value or an impossible time such as 31 February gives
    NULL instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(FILE_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_amount(c: Column | str) -> Column:
    """Amount text with a decimal comma → decimal(18,2).

    Commas become points; NULL stays NULL. The cast is ANSI, so text that still does
    not parse fails the job rather than turning into a silent NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ",", ".").cast("decimal(18,2)")


def amount_is_bad(c: Column | str) -> Column:
    """True for a non-NULL amount that would fail :func:`parse_amount`."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & F.translate(col, ",", ".").try_cast("decimal(18,2)").isNull()


def token_date(c: Column | str) -> Column:
    """The calendar date a DDMMYYYY batch token names."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col, TOKEN_FORMAT)


def first_by(order: list[Column | str]) -> Column:
    """A sortable struct that puts NULLs last in each field, for ``min`` picks."""
    fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)
