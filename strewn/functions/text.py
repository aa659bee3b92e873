"""Text expressions: fixed-decimal formatting, characters, years, maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x) -> Column:
    """True for numbers that are neither NaN nor infinite; null stays null."""
    x = _col(x)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def fixed_decimal(x, scale: int) -> Column:
    """A double as text with exactly ``scale`` decimals, rounded half away from zero.

    Non-finite values and nulls give null.
    """
    x = _col(x)
    # Doubles too large for a decimal column are whole numbers; the formatter writes all their digits.
    text = F.coalesce(x.try_cast(DecimalType(38, scale)).cast("string"), F.format_string(f"%.{scale}f", x))
    return F.when(is_finite(x), text)


def fixed_decimal_or_nan(x, scale: int) -> Column:
    """As ``fixed_decimal``, but non-finite values are written ``NaN``."""
    x = _col(x)
    return F.when(~is_finite(x), F.lit("NaN")).otherwise(fixed_decimal(x, scale))


def class_text(c="recclass") -> Column:
    """The class text of a record: the stored text, or '' when null."""
    return F.coalesce(_col(c), F.lit(""))


def characters(text) -> Column:
    """The Unicode code points of a text as an array of one-character strings.

    The empty text gives one element, the empty string, so that a record
    with no class is still counted once.
    """
    t = _col(text)
    return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, "", -1))


def in_year_range(year="year", lo: int = 1700, hi: int = 2050) -> Column:
    """Inclusive year range test; a null year never passes (false, not null)."""
    y = _col(year)
    return y.isNotNull() & y.between(lo, hi)


def import_date_text(year="year") -> Column:
    """The import file's date layout for a year: ``01/01/YYYY 12:00:00 AM``."""
    y = _col(year)
    return F.when(y.isNotNull(), F.concat(F.lit("01/01/"), F.repeat(F.lit("0"), 4 - F.length(y.cast("string"))), y.cast("string"), F.lit(" 12:00:00 AM")))


def field_or_default(fields, key: str, default: str = "") -> Column:
    """A field of a name-to-text map, or ``default`` when the field is absent."""
    return F.coalesce(F.try_element_at(_col(fields), F.lit(key)), F.lit(default))


def quoted(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def token_explode(text, sep: str) -> Column:
    """One row per token of ``text`` split on the literal separator ``sep``.

    Tokens follow the usual split rules of the JVM: trailing empty tokens are
    dropped, so ``'a;;'`` gives ``a`` and ``';;'`` gives nothing, while the
    empty text gives one empty token.  A null text gives no rows.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, "(" + quoted(sep) + ")+$", "")
    tokens = (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted(sep), -1))
    )
    return F.explode(tokens)
