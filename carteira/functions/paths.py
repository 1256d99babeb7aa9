"""Object-key and path expressions: percent-decoding, day folders, folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hive-style day folder; the first occurrence in a key is the snapshot day.
DAY_FOLDER = r"anomesdia=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_decode(c) -> Column:
    """Expand %XX escapes as UTF-8, leaving '+' a plus.

    A '%' that begins no escape stays as sent; bytes that form no character
    become U+FFFD.
    """
    literal = F.regexp_replace(_col(c), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(literal, F.lit("+"), F.lit("%2B")))


def day_text_in_path(c) -> Column:
    """Text of the first ``anomesdia=YYYY-MM-DD``, '' when there is none."""
    return F.regexp_extract(_col(c), DAY_FOLDER, 1)


def day_in_path(c) -> Column:
    """The first day folder as a date; NULL when absent or not a real date."""
    text = day_text_in_path(c)
    return F.when(text != "", text.try_cast("date"))


def day_error(c) -> Column:
    """NULL for a valid day, else 'no_date' or 'bad_date'."""
    text = day_text_in_path(c)
    return (F.when(text == "", F.lit("no_date"))
            .when(text.try_cast("date").isNull(), F.lit("bad_date")))


def folder_of(c) -> Column:
    """The key without its last '/'-separated part ('' for a bare name)."""
    return F.regexp_extract(_col(c), r"^(.*)/[^/]*$", 1)


def last_folder_name(c) -> Column:
    """Name of the folder directly holding the object."""
    return F.regexp_extract(_col(c), r"([^/]*)/[^/]*$", 1)


def replace_first(c, search: Column, replacement: Column) -> Column:
    """Replace the first occurrence of ``search`` (literal text) in ``c``."""
    text = _col(c)
    pos = F.instr(text, search)
    return F.when(
        pos > 0,
        F.concat(F.substring(text, F.lit(1), pos - 1), replacement,
                 F.substring(text, pos + F.length(search), F.lit(1 << 30))),
    ).otherwise(text)
