"""Column expressions shared by the operators: JSON, time, text, URL and paging rules."""

from easel.functions.columns import (
    DEFAULT_ARTIST_NAME,
    DEFAULT_BIOGRAPHY,
    DEFAULT_BIRTHDAY,
    DEFAULT_NATIONALITY,
    DEFAULT_TITLE,
    blank_to_null,
    field_or_default,
    has_key,
    id_from_href,
    is_json,
    json_keys,
    last_path_segment,
    page_flags,
    parse_instant,
    percent_encoded,
    period_bounds,
    query_param,
    resource_link,
    token_set,
    year_range,
)

__all__ = [
    "DEFAULT_ARTIST_NAME",
    "DEFAULT_BIOGRAPHY",
    "DEFAULT_BIRTHDAY",
    "DEFAULT_NATIONALITY",
    "DEFAULT_TITLE",
    "blank_to_null",
    "field_or_default",
    "has_key",
    "id_from_href",
    "is_json",
    "json_keys",
    "last_path_segment",
    "page_flags",
    "parse_instant",
    "percent_encoded",
    "period_bounds",
    "query_param",
    "resource_link",
    "token_set",
    "year_range",
]
