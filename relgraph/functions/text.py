"""Text handling for crawl lines.

A raw crawl line holds nine tab-separated fields (video id, uploader, age,
category, length, views, rate, ratings, comments) followed by any number of
related video ids.  Lines are stripped of outer white space first, the way
Python's ``str.strip`` does it: every Unicode white-space character plus the
four information separators U+001C..U+001F.  Spark's ``trim`` only removes
spaces, so a regular expression does the stripping.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from relgraph.schema import CRAWL_FIELDS

# Outer white space as Python's str.strip() sees it: Unicode White_Space plus
# the information separators U+001C to U+001F.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing white space, tabs and CR included."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def split_fields(line) -> Column:
    """Strip a raw line and split it on tabs, keeping empty inner fields."""
    return F.split(strip_outer(line), "\t", -1)


def field_at(fields, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; empty or missing gives null."""
    return F.nullif(F.get(_col(fields), F.lit(index)), F.lit(""))


def pack_related_ids(fields) -> Column:
    """Join every field after the ninth with commas; null when there is none."""
    fields = _col(fields)
    return F.nullif(F.array_join(F.slice(fields, 10, F.size(fields)), ","), F.lit(""))


def related_list_length(fields) -> Column:
    """Number of fields after the ninth, empty ones included."""
    return F.greatest(F.size(_col(fields)) - F.lit(9), F.lit(0))


def crawl_fields(fields) -> list[Column]:
    """The ten named text columns of a split crawl line, in crawl order."""
    fields = _col(fields)
    cols = [field_at(fields, i).alias(name) for i, name in enumerate(CRAWL_FIELDS[:9])]
    cols.append(pack_related_ids(fields).alias("related_ids"))
    return cols


def related_tokens(related_ids) -> Column:
    """The packed related list split on commas (tokens are not trimmed)."""
    return F.split(_col(related_ids), ",", -1)


def category_key(category) -> Column:
    """Grouping key of a category: outer space removed, ``&amp;`` read as
    ``&``, lower-cased; empty or null gives null."""
    key = F.lower(F.replace(strip_outer(category), F.lit("&amp;"), F.lit("&")))
    return F.nullif(key, F.lit(""))


def fold_case(value: str) -> Column:
    """``value`` with letters that differ only in case made equal, one for one.

    Lower-casing leaves some pairs apart; the second line has what the letters
    of the first line fold to.
    """
    return F.translate(F.lower(value), "µſςϐϑϕϖϰϱϵẛ",
                                       "μsσβθφπκρεṡ")
