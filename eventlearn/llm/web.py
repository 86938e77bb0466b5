"""Column expressions for parsing URLs and HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NON_TEXT_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no host component."""
    return _extract_url_part(url, 2)


def visible_text(html: Column | str) -> Column:
    """Replace HTML scripts, styles, comments, tags and character references with spaces."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the language code from the ``html`` element's ``lang`` attribute, without the region. Null if missing."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
