"""Column expressions for numbers that arrive as text, and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: ASCII digits with at most one '.' between or after them.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]*)?$"


# White-space characters removed from both ends of text fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def parse_plain_decimal(col: Column | str) -> Column:
    """Text to double when it is a plain decimal after trimming, else null.

    '2', '2.0', ' 2 ' and '199000.00' parse; '', 'N/A', '1,5', 'NaN', '-1' and
    null give null. Stays a JVM expression, so it runs inside whole-stage codegen.
    """
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null (never NaN or inf)."""
    return F.try_divide(num, F.when(den != 0, den))


def coerce_numeric(df, cols: list[str]):
    """Cast text columns to double, unparseable values becoming null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})
