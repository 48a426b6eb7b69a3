"""Text clean-up expressions.

Java regular expressions run inside Spark; ``(?U)`` switches ``\\s`` and
``\\d`` to their Unicode meaning, so no-break spaces, em spaces and the like
count as white space, as they do for Python's ``str.strip``.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake._ship import ship_by_value

# Executors receive this module's functions inside the UDFs themselves, so the
# package does not have to be installed on every worker.
ship_by_value(__name__)

# The characters with the Unicode White_Space property: tab, LF, VT, FF, CR,
# space, NEL, no-break space, Ogham space mark, U+2000 to U+200A (en quad to
# hair space), line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII white space and control characters, the set a lenient numeric cast skips.
_EDGE_ASCII_CONTROL = r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+\z"


def strip_unicode(c: Column) -> Column:
    """Remove any Unicode white space (tab, CR, no-break, em space...) from both ends."""
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def strip_ascii_control(c: Column) -> Column:
    """Remove ASCII white space and control characters from both ends."""
    return F.regexp_replace(c, _EDGE_ASCII_CONTROL, "")


def normalize_label(c: Column) -> Column:
    """Label used for comparisons: white space trimmed at both ends, upper-cased."""
    return F.upper(strip_unicode(c))


def ascii_digits(c: Column) -> Column:
    """Keep only the ASCII digits 0-9; null stays null."""
    return F.regexp_replace(c, "[^0-9]+", "")


def code_points(c: Column) -> Column:
    """Number of Unicode code points of a string (null for null)."""
    return F.char_length(c).cast("long")


def utf8_bytes(c: Column) -> Column:
    """Length of a string in UTF-8 bytes (null for null)."""
    return F.octet_length(c).cast("long")


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string (Spark has no built-in normaliser)."""
    return _nfc_udf(c)


def normalize_name(c: Column) -> Column:
    """Company name for comparisons: NFC, trimmed, inner white space collapsed, upper-cased.

    Only names with non-ASCII characters go through the Python normaliser;
    ASCII text is already in NFC.
    """
    composed = F.coalesce(nfc(F.when(~c.rlike(r"^[\x00-\x7f]*$"), c)), c)
    collapsed = F.regexp_replace(composed, r"(?U)\s+", " ")
    return F.upper(strip_unicode(collapsed))
