"""Parsing and normalisation of browser fields: URLs, marketing tags, device hints and event details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    substring_index,
    timestamp_seconds,
    transform,
    trim,
    try_url_decode,
    unix_seconds,
    when,
)

# Valid time zones range from UTC+14 to UTC-12; the tracker sends the offset as minutes behind UTC.
_TZ_OFFSET_RANGE_MINUTES = (-840, 720)


def _default_if_empty(text: Column, default: str) -> Column:
    return coalesce(nullif(text, lit("")), lit(default))


def clean_tag(tag: Column) -> Column:
    """Trim and lowercase a marketing tag, returning '(none)' if it is null or blank."""
    return _default_if_empty(lower(trim(tag)), "(none)")


def device_kind(mobile_flag: Column) -> Column:
    """Classify the device as 'mobile', 'desktop' or 'unknown'."""
    flag = lower(trim(mobile_flag))
    return (
        when(flag == "true", "mobile")
        .when(flag == "false", "desktop")
        .otherwise("unknown")
    )


def browser_family(browser: Column) -> Column:
    """Return the lowercase browser name without its version, or 'unknown'."""
    return _default_if_empty(lower(substring_index(trim(browser), " ", 1)), "unknown")


def local_time(timestamp: Column, minutes_behind_utc: Column) -> Column:
    """Convert to the visitor's local time. Null unless the offset is a whole number of minutes in the valid range."""
    is_valid = minutes_behind_utc.between(*_TZ_OFFSET_RANGE_MINUTES) & (
        minutes_behind_utc == rint(minutes_behind_utc)
    )
    return timestamp_seconds(
        unix_seconds(timestamp) - when(is_valid, minutes_behind_utc).cast("long") * 60
    )


def referrer_host(url: Column) -> Column:
    """Return an HTTP(S) referrer's host without 'www.', '(direct)' if there is no referrer, or '(other)' otherwise."""
    host = regexp_replace(
        lower(regexp_extract(url, r"\A(?i:https?)://([^/?#:]*)", 1)), r"\Awww\.", ""
    )
    return when(url.isNull() | (url == ""), "(direct)").otherwise(
        _default_if_empty(host, "(other)")
    )


def site_section(url: Column) -> Column:
    """Return the first path segment of an HTTP(S) URL with a leading '/', or '(unknown)' for other values."""
    segment = regexp_extract(url, r"\Ahttps?://[^/?#]*/([^/?#]*)", 1)
    is_http = url.startswith("https://") | url.startswith("http://")
    return when(is_http, concat(lit("/"), segment)).otherwise("(unknown)")


def search_term(url: Column) -> Column:
    """Extract the decoded, lowercase `q` parameter from a search URL. Null if it is missing, empty or malformed."""
    query_string = regexp_extract(url, r"\A[^?#]*+(?<=/search)\?([^#]*)", 1)
    encoded = regexp_extract(query_string, r"(?:\A|&)q(?:=([^&]*))?(?:&|\z)", 1)
    decoded = when(~encoded.rlike(r"%(?!\p{XDigit}{2})"), try_url_decode(encoded))
    return nullif(trim(regexp_replace(lower(decoded), " {2,}", " ")), lit(""))


def detail_number(details: Column, name: str) -> Column:
    """Extract the top-level field `name` from well-formed JSON event details. Null unless it is 1 to 15 digits."""
    # The parser would read -0 as 0 and ignore content after the first value. To reject both, rewrite -0 as a negative
    # number and require the details to be followed by a sentinel that they cannot contain: their own hash.
    sanitised = regexp_replace(details, "-0(?![0-9])", "-1")
    sentinel = md5(details)
    wrapped_json = concat(
        lit("["), sanitised, lit(f',{{"{name}":"'), sentinel, lit('"}]')
    )
    field_values = from_json(
        wrapped_json, f"array<struct<{name}: string>>", {"allowSingleQuotes": "false"}
    )[name]

    def extract_digits_if_valid(pair: Column) -> Column:
        return when(
            get(pair, 1) == sentinel,
            regexp_extract(get(pair, 0), r"\A[0-9]{1,15}\z", 0),
        )

    return transform(array(field_values), extract_digits_if_valid)[0].try_cast("long")
