"""Column expressions shared by the operators.

All are built from Spark built-ins, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: digits, or digits with one '.' and at least one digit after it.
_PLAIN_DECIMAL = r"\A([0-9]+|[0-9]*\.[0-9]+)\z"
_DIGITS = r"\A[0-9]+\z"

# The eight bytes every PNG file starts with.
PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])

NEUTRAL_MULTIPLIER = 1.0


def normalized_cell(raw: Column) -> Column:
    """Trim spaces and write a decimal comma as a point."""
    return F.translate(F.trim(raw), ",", ".")


def parsed_multiplier(raw: Column) -> Column:
    """A matrix cell read as a number, or null when it is not plain decimal text."""
    text = normalized_cell(raw)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def multiplier(raw: Column) -> Column:
    """A matrix cell as a multiplier: unreadable, null or empty cells are neutral."""
    return F.coalesce(parsed_multiplier(raw), F.lit(NEUTRAL_MULTIPLIER))


def url_segment(url: Column) -> Column:
    """The second-to-last '/'-separated piece of a url, or null if there is none."""
    return F.try_element_at(F.split(url, "/", -1), F.lit(-2))


def id_from_url(url: Column) -> Column:
    """The species id in a url: its second-to-last segment, when all ASCII digits."""
    segment = url_segment(url)
    return F.when(segment.rlike(_DIGITS), segment.try_cast("bigint"))


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def member_pieces(member: Column) -> Column:
    """Split a roster member text on ', ', drop empty pieces, trim the rest."""
    pieces = F.filter(F.split(member, ", ", -1), lambda p: p != F.lit(""))
    return F.transform(pieces, trimmed)


def display_name(name: Column) -> Column:
    """First character upper case, the rest lower case (unlike initcap, one capital only)."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 1 << 30)))


def category_label(cat1: Column, cat2: Column) -> Column:
    """'cat1/cat2', or cat1 alone when the second category is null or empty."""
    return F.concat_ws("/", cat1, F.nullif(cat2, F.lit("")))


def asset_file_name(image: Column) -> Column:
    """The image file name: every 'images/' removed from the stored path."""
    return F.replace(image, F.lit("images/"), F.lit(""))


def is_png(content: Column) -> Column:
    """True when binary content starts with the PNG signature."""
    return F.substring(content, 1, len(PNG_SIGNATURE)) == F.lit(PNG_SIGNATURE)


def file_name_of(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))
