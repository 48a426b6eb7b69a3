"""Company-key expressions.

A key is normalised to its decimal digits (any script, kept as they are and in
order), left-padded with ASCII zeros to fourteen characters.  Longer keys are
never truncated and no check digit is tested, so the rule is idempotent.
"""

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.text import strip_unicode

KEY_WIDTH = 14


def key_digits(c: Column) -> Column:
    """Every Unicode decimal digit of the text, in order."""
    return F.regexp_replace(c, r"\P{Nd}", "")


def normalize_key(c: Column, width: int = KEY_WIDTH) -> Column:
    """Digits of ``c`` left-padded with '0' to ``width``; longer values stay whole."""
    d = key_digits(c)
    return F.lpad(d, F.greatest(F.length(d), F.lit(width)), "0")


def key_line(c: Column) -> Column:
    """A key-list line with white space stripped; blank lines become ''."""
    return strip_unicode(c)


# A number with a fraction, an exponent or both, as spreadsheets write long keys.
_WRITTEN_AS_NUMBER = r"^[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z"


@lru_cache(maxsize=None)
def _decimal_digits() -> tuple[str, str]:
    """Every decimal digit beyond ASCII, and the ASCII digits of the same value."""
    digits = [c for c in map(chr, range(0x80, 0x110000)) if c.isdecimal()]
    return "".join(digits), "".join(str(int(c)) for c in digits)


def as_ascii_digits(digits: Column) -> Column:
    """Decimal digits of any script written as 0-9."""
    return F.when(digits.rlike("[^0-9]"), F.translate(digits, *_decimal_digits())).otherwise(digits)


def company_key(c: Column, width: int = KEY_WIDTH) -> Column:
    """The company that a text names: its digits as ASCII, left-padded with '0' to ``width``.

    A number with a fraction or an exponent (``1.2345E13``) stands for its integer part.
    Null without digits, for all zeros and for more than ``width`` digits.
    """
    text = strip_unicode(c)
    whole = F.floor(text.try_cast("decimal(38,18)")).cast("string")
    digits = F.when(text.rlike(_WRITTEN_AS_NUMBER), whole).otherwise(key_digits(text))
    ascii_only = as_ascii_digits(digits)
    names_one = ascii_only.rlike("[1-9]") & (F.length(ascii_only) <= width)
    return F.when(names_one, F.lpad(ascii_only, width, "0"))
