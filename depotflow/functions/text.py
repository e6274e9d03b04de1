"""Text cleaning expressions: white space, initials, prices, codes and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: Unicode white space (tab, line breaks,
# no-break space and the other space separators) plus the four ASCII separator controls
# that Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_LEADING_OR_TRAILING_WS = rf"(?U)^{_WS}+|{_WS}+$"
_WS_RUN = rf"(?U){_WS}+"

# A VIN: 17 characters from digits and capital letters other than I, O and Q.
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends; unlike ``trim`` this also removes tabs and no-break spaces."""
    return F.regexp_replace(_c(col), _LEADING_OR_TRAILING_WS, "")


def slice_chars(col: Column | str, start: int, end: int) -> Column:
    """Zero-based, half-open character slice ``[start, end)``; the empty string past the end."""
    return F.coalesce(F.substring(_c(col), start + 1, end - start), F.lit(""))


def drop_initials(col: Column | str) -> Column:
    """Split on runs of white space, drop words containing '.', join with single spaces.

    Null stays null and a value whose words are all dropped becomes ''.
    """
    words = F.split(strip_ws(col), _WS_RUN)
    kept = F.filter(words, lambda w: (F.length(w) > 0) & ~w.contains("."))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(kept, " "))


def first_digit_run_number(col: Column | str) -> Column:
    """The first run of ASCII digits as a bigint; null when there is none or it overflows."""
    run = F.regexp_extract(_c(col), r"([0-9]+)", 1)
    return F.when(run != "", run).try_cast("bigint")


def digits_only_number(col: Column | str) -> Column:
    """Delete every character that is not an ASCII digit and read the rest as a bigint.

    An empty result or a value above 2^63-1 gives null: '2 400 р.' -> 2400, '99,90' -> 9990.
    """
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(digits != "", digits).try_cast("bigint")


def zero_pad(col: Column | str, width: int = 3) -> Column:
    """Left-pad a decimal code with zeros to ``width`` after any minus sign, never truncating.

    17 -> '017', -5 -> '-05', 1234 -> '1234'; null stays null.
    """
    text = _c(col).cast("string")
    negative = text.startswith("-")
    body = F.when(negative, F.substring(text, 2, 1 << 30)).otherwise(text)
    padded_body = F.when(F.length(text) >= width, body).otherwise(
        F.lpad(body, F.lit(width) - F.when(negative, 1).otherwise(0), "0"))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        F.length(text) >= width, text).otherwise(
        F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), padded_body))


def format_amount(col: Column | str, unit: str) -> Column:
    """Two decimals with comma thousands groups and a unit: '1,200.50 ₽'; null stays null."""
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_number(_c(col), 2), F.lit(" " + unit)))


def split_name(col: Column | str) -> Column:
    """Split a full name on single spaces; a double space gives an empty part."""
    return F.split(_c(col), " ")


def car_key(col: Column | str) -> Column:
    """A VIN trimmed of white space and upper-cased; null when nothing is left."""
    key = F.upper(strip_ws(col))
    return F.when(key != "", key)


def is_vin(col: Column | str) -> Column:
    """True when the text is a well-formed VIN."""
    return F.coalesce(_c(col).rlike(VIN_PATTERN), F.lit(False))
