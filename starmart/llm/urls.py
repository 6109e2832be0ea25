"""Column expressions for parsing URLs and extracting canonical and meta refresh links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMS_PATTERN = r"(?<=[?&])(?:utm_[^=&]*|gclid|fbclid)=[^&]*&?"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment, trailing slash and tracking parameters; null without a host."""
    path = regexp_replace(extract_path(url), r"/\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return concat(nullif(extract_host(url), lit("")), path, query)


def extract_canonical_link(html: Column) -> Column:
    """Return the unresolved target of the first ``<link rel="canonical">``, or null."""
    return _extract_attribute(_find_first_tag(html, "link", "rel", "canonical"), "href")


def extract_refresh_link(html: Column) -> Column:
    """Return the unresolved target of the first ``<meta http-equiv="refresh">``, or null."""
    content = _extract_attribute(
        _find_first_tag(html, "meta", "http-equiv", "refresh"), "content"
    )
    return _trim_to_null(
        regexp_extract(content, r"""(?i)\burl\s*=\s*["']?([^"']*)""", 1)
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    origin = regexp_extract(base_url, r"(?s)\A.*?://[^/?#]*", 0)
    path, suffix = (
        regexp_extract(link, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_extract(extract_path(base_url), r"(?s)\A(.*)/", 1)
    absolute_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when(link.startswith("#"), base_url)
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _find_first_tag(html: Column, tag: str, attribute: str, value: str) -> Column:
    """Return the first matching tag outside comments and scripts.

    Comments and scripts are only stripped when the raw HTML contains a match.
    """
    pattern = rf"""(?i)<{tag}(?=[^<>]*\s{attribute}\s*=\s*["']?{value}\b)\s[^<>]*"""
    stripped_html = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    return when(html.rlike(pattern), regexp_extract(stripped_html, pattern, 0))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    unquoted = regexp_replace(raw_value, r"""\A["']""", "")
    return _trim_to_null(replace(unquoted, lit("&amp;"), lit("&")))


def _trim_to_null(text: Column) -> Column:
    return nullif(trim(text), lit(""))
