"""Column expressions for feed cells. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skuforge.schema import MONEY

# An integer-looking cell: optional surrounding white space, optional sign, ASCII digits.
# Group 1 is the minus of a number below zero, group 2 its digits without leading zeros.
INTEGER_TEXT = r"^\s*(?:(-)(?=0*[1-9])|[+-])?(?>0*(?=[0-9]))([0-9]++)\s*$"
# A well-formed price cell: optional white space and sign, digits with an optional fraction
# (or a bare fraction), optional white space.
PRICE_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$"
WHITESPACE_ONLY = r"^\s*$"


def _quote(name: str) -> str:
    return f"`{name}`"


#: Over 14 digits before the point don't fit decimal(18,4); null would mean that the column is absent.
TOO_LARGE = "^[^.]*[1-9][0-9]{14}"


def _regex(pattern: str) -> str:
    """A regular expression as a SQL string literal body (backslashes doubled)."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def clean_text_sql(name: str) -> str:
    """SQL text of clean_text_col for a column name."""
    return f"regexp_replace({_quote(name)}, '{_regex(INTEGER_TEXT)}', '$1$2')"


def clean_text_col(c: Column | str) -> Column:
    """Canonical integer text for integer-looking cells ('007' -> '7', ' +5 ' -> '5', '-0' -> '0');
    any other text is returned exactly as written, untrimmed; null stays null."""
    if isinstance(c, str):
        return F.expr(clean_text_sql(c))
    return F.regexp_replace(c, INTEGER_TEXT, "$1$2")


def is_blank(c: Column) -> Column:
    """Null or only white space."""
    return c.isNull() | c.rlike(WHITESPACE_ONLY)


def price_malformed_sql(name: str) -> str:
    """SQL text: a price cell that is present, not '', and not a plain decimal number that fits a price."""
    c = _quote(name)
    return f"coalesce({c} IS NOT NULL AND {c} <> '' AND (NOT ({c} RLIKE '{_regex(PRICE_TEXT)}') OR {c} RLIKE '{TOO_LARGE}'), false)"


def price_malformed_col(c: Column | str) -> Column:
    """True when a price cell is present, not '', and not a plain decimal number."""
    if isinstance(c, str):
        return F.expr(price_malformed_sql(c))
    return c.isNotNull() & (c != "") & (~c.rlike(PRICE_TEXT) | c.rlike(TOO_LARGE))


def parse_price_sql(name: str) -> str:
    """SQL text of parse_price_col for a column name."""
    c = _quote(name)
    number = f"regexp_replace(regexp_replace({c}, '{_regex(r'^\s+|\s+$')}', ''), '{_regex(r'^\+')}', '')"
    return (f"CASE WHEN {c} IS NULL THEN CAST(NULL AS DECIMAL(18,4)) "
            f"WHEN {c} = '' THEN CAST(0 AS DECIMAL(18,4)) "
            f"WHEN {c} RLIKE '{_regex(PRICE_TEXT)}' THEN try_cast(round(try_cast({number} AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) "
            f"ELSE CAST(NULL AS DECIMAL(18,4)) END")


def parse_price_col(c: Column | str) -> Column:
    """Price cell to decimal(18,4): null stays null (column absent), '' is 0, a plain number is
    rounded half away from zero to 4 places, anything else is null (and malformed)."""
    if isinstance(c, str):
        return F.expr(parse_price_sql(c))
    number = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"^\+", "")
    parsed = F.round(number.try_cast("decimal(38,18)"), 4)
    return (
        F.when(c.isNull(), F.lit(None).cast(MONEY))
        .when(c == "", F.lit(0).cast(MONEY))
        .when(c.rlike(PRICE_TEXT), parsed.try_cast(MONEY))
        .otherwise(F.lit(None).cast(MONEY))
    )


def sku_col(code: Column, unit: Column, unitqty: Column) -> Column:
    """SKU: catalog number, unit and pack quantity joined with no separator, nulls skipped."""
    return F.concat_ws("", code, unit, unitqty)


def option_id_col(product_id: Column, attribute: Column, value: Column) -> Column:
    """Stable option id: hex MD5 of 'product_id|attribute|value'."""
    return F.md5(F.concat_ws("|", product_id.cast("string"), attribute, value))


def like_literal(text: Column) -> Column:
    """Search text as a LIKE pattern body: '%' and '_' stay wildcards, '\\' is an ordinary
    character (escaped, since it is LIKE's escape character)."""
    return F.regexp_replace(text, r"\\", r"\\\\")


def contains_like(field: Column, pattern_body: Column) -> Column:
    """Case-insensitive containment of a LIKE pattern body in a text field."""
    return F.like(F.lower(field), F.concat(F.lit("%"), F.lower(pattern_body), F.lit("%")))
