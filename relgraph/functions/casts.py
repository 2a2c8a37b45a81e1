"""Lenient casts of crawl text to numbers.

Crawled numbers are dirty: ``n/a``, ``1e3``, ``12.7``, `` 17``, ``+8``,
digits from other scripts and values beyond 64 bits all occur.  The rules:

* an integer is ASCII decimal text with optional outer spaces and sign; a
  fraction is truncated toward zero; an exponent is not allowed; the value
  must fit in 64 bits; anything else is null;
* a rating is such text with an optional exponent, and must be finite.

Spark's ``cast`` raises on junk under ANSI mode and ``try_cast`` rejects
``12.7`` for a bigint, so the text is checked with a pattern first and only
the integer part is cast.  Nothing goes through ``double`` for integers, so
values above 2**53 keep every digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
INTEGER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_integer(c) -> Column:
    """Text to bigint, truncating a fraction toward zero; null when unparsable."""
    text = _col(c)
    whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]*)", 1)
    # A bare fraction such as ".5" or "-.5" has an empty integer part: zero.
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(text.rlike(INTEGER_TEXT), value)


def to_float(c) -> Column:
    """Text to double; null when unparsable or not finite."""
    text = _col(c)
    value = F.trim(text).try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(text.rlike(FLOAT_TEXT) & finite, value)
