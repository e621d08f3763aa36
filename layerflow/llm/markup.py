"""Column functions for extracting text and metadata from HTML and URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions.columns import fast_lower

# An unclosed element matches to the end of the input, which also keeps matching linear-time.
_NON_TEXT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|/?[a-z!?][^<>]*+>)|&#?\w{1,10};"
_LANGUAGE_ATTRIBUTE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_LANGUAGE_META_PATTERN = (
    r"(?i)<meta\b(?=[^<>]*content-language)"
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Replace HTML comments, scripts, styles, tags and entities with spaces."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag from ``html``, falling back to ``meta``, or null."""
    tag = F.coalesce(
        _extract_or_null(html, _LANGUAGE_ATTRIBUTE_PATTERN),
        _extract_or_null(html, _LANGUAGE_META_PATTERN),
    )
    return F.translate(tag, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    return fast_lower(_extract_or_null(url, _HOST_PATTERN))
