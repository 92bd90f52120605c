"""String column functions shared by the lexicon and matching operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters of the main matcher: ASCII letters, digits and underscore.
ASCII_WORD = "a-z0-9_"

# Unicode white space (Java's (?U)\s is the White_Space property).
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove outer Unicode white space (tab, CR, no-break space included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")


def lower_text(col: Column | str) -> Column:
    """Unicode lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def null_if_blank(col: Column | str) -> Column:
    """Strip outer white space; an empty result becomes NULL."""
    s = strip_ws(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


# The Unicode White_Space characters as an RE2 class, for SQL statements that
# state the same stripping as strip_ws.
SQL_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    """SQL text removing outer Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')"
