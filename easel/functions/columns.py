"""Scalar column functions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts shown when an upstream answer lacks a field; they must match what clients expect.
DEFAULT_BIOGRAPHY = "No biography available"
DEFAULT_BIRTHDAY = "No birthday available"
DEFAULT_NATIONALITY = "No nationality available"
DEFAULT_TITLE = "No title provided"
DEFAULT_ARTIST_NAME = "Artist name not available"

# An instant as upstream writes it: seconds precision and an explicit offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(c: Column | str) -> Column:
    """True when the whole text is one valid JSON value; repeated keys are allowed.

    Spark's parser stops at the end of the first value, so the text is also read inside
    an array, which must then hold one element, and inside an object.
    """
    c = _col(c)
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string, _corrupt_record string", strict)
    return F.coalesce((F.size(listed) == 1) & held.isNotNull() & held["_corrupt_record"].isNull(), F.lit(False))


def json_keys(c: Column | str) -> Column:
    """Distinct top-level keys of a JSON object, sorted; null when not an object."""
    return F.array_sort(F.array_distinct(F.json_object_keys(_col(c))))


def has_key(raw: Column | str, key: str) -> Column:
    """Whether a JSON object carries ``key`` at top level (absent differs from null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(raw)), F.lit(key)), F.lit(False))


def field_or_default(raw: Column | str, path: str, default: str) -> Column:
    """A text field of a JSON object by dotted path; ``default`` only when the last key
    is absent (a present null stays null)."""
    raw = _col(raw)
    *parents, key = path.split(".")
    parent = raw
    for p in parents:
        parent = F.get_json_object(parent, f"$.{p}")
    value = F.get_json_object(parent, f"$.{key}")
    return F.when(has_key(parent, key), value).otherwise(F.lit(default))


def parse_instant(c: Column | str) -> Column:
    """The instant written as ISO text with an offset, or null when not in that form."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def id_from_href(c: Column | str) -> Column:
    """Text after the last '/': empty after a trailing slash, null for a null link."""
    return F.substring_index(_col(c), "/", -1)


def last_path_segment(url: Column | str) -> Column:
    """Last segment of a URL's path, ignoring any query string."""
    return F.substring_index(F.split(_col(url), r"\?").getItem(0), "/", -1)


def query_param(url: Column | str, name: str) -> Column:
    """A URL's query parameter, percent-decoded as UTF-8; null when absent."""
    url = _col(url)
    pattern = rf"[?&]{name}=([^&#]*)"
    raw = F.regexp_extract(url, pattern, 1)
    return F.when(url.rlike(pattern), F.coalesce(F.try_url_decode(raw), raw))


def percent_encoded(c: Column | str) -> Column:
    """Text as a URL's query value: UTF-8, with all but letters, digits and ``-._~`` as %XX."""
    encoded = F.url_encode(_col(c))  # the form encoding, which differs in three characters
    for written, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(written), F.lit(wanted))
    return encoded


def resource_link(base: Column | str, kind: str, ident: Column | str) -> Column:
    """The upstream URL of an artist profile or of an artwork's similar list."""
    base, ident = _col(base), _col(ident)
    if kind == "profile":
        return F.concat(base, F.lit("/artists/"), ident)
    if kind == "similar":
        return F.concat(base, F.lit("/artworks/"), ident, F.lit("/similar"))
    if kind == "artists":
        return F.concat(base, F.lit("/artists?artwork_id="), ident)
    raise ValueError(f"unknown link kind {kind!r}")


def token_set(c: Column | str) -> Column:
    """Distinct lower-cased runs of Unicode letters or digits; marks split tokens."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text, the text otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def period_bounds(c: Column | str) -> Column:
    """``struct(ok, lo, hi)``: a period splits on '-' into exactly two stripped parts."""
    parts = F.split(_col(c), "-", -1)
    ok = F.size(parts) == 2
    return F.struct(
        ok.alias("ok"),
        F.when(ok, _strip(parts.getItem(0))).alias("lo"),
        F.when(ok, _strip(parts.getItem(1))).alias("hi"),
    )


#: The forms of a date: a leading circa, then a year or two, a decade, or a century.
YEARS_PATTERN = (
    r"(?i)^W*(ca?\.)?W*(?:([0-9]{4})(?:W*[-/\x{2013}]W*([0-9]{4}))?|([0-9]{3}0)s|([1-9]|1[0-9]|2[01])(?:st|nd|rd|th) century)W*$"
).replace("W*", r"\p{IsWhite_Space}*")


def year_range(c: Column | str) -> Column:
    """``struct(from_year, to_year, circa)`` of a free-text date; all null where it can't be read.

    Reads ``1907``, ``1907-1910`` (also with a slash or an en dash), ``1960s`` and
    ``19th century``, each after an optional ``ca.`` or ``c.``.
    """
    c = _col(c)
    circa, first, second, decade, century = (F.regexp_extract(c, YEARS_PATTERN, i) for i in range(1, 6))
    number = lambda text: F.when(text != "", text.cast("int"))
    start = F.coalesce(number(first), number(decade), (number(century) - 1) * 100)
    end = F.coalesce(number(second), number(first), number(decade) + 9, number(century) * 100 - 1)
    ok = F.coalesce(start <= end, F.lit(False))
    return F.struct(F.when(ok, start).alias("from_year"), F.when(ok, end).alias("to_year"), F.when(ok, circa != "").alias("circa"))


def page_flags(page: Column | str, count: Column | str, size: int = 10) -> Column:
    """``struct(next, previous)`` of a result page; a null page is the first."""
    page, count = F.coalesce(_col(page), F.lit(1)), _col(count)
    return F.struct((page.cast("long") * size < count).alias("next"), (page > 1).alias("previous"))
