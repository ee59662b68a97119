"""Column expressions that extract text and language hints from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from costweave.llm.language import LanguageHints

# Match scripts, styles and comments (to the end of input if unclosed), then tags and entities.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
)
_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[/?#:\s]|$)"
)
# Match the last two host labels, or three for country-code second-level domains such as `co.uk`.
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _extract_lowercase(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))


def visible_text(html: Column | str) -> Column:
    """Replace each HTML tag, entity, comment, script and style block with a space."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the primary language code from `<html>`, else a Content-Language tag, else null."""
    return F.coalesce(
        *(
            _extract_lowercase(html, pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def page_language_hints(
    url: Column | str = "url", declared: Column | None = None
) -> LanguageHints:
    """Build language hints from a URL's domain, host and TLD, which are null if it has no host."""
    host = _extract_lowercase(url, _HOST_PATTERN)
    return LanguageHints(
        [_extract_lowercase(host, _DOMAIN_PATTERN), host],
        declared,
        _extract_lowercase(host, r"\.([a-z][^.]*)$"),
    )
