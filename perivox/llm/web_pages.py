"""Extract the host and visible text of a web page using built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
)

HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# HTML elements that start a new line.
BLOCK_TAGS = (
    "article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|"
    "table|title|tr|ul"
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if the URL has none."""
    host = regexp_extract(
        url, r"^\s*[\w+.-]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip markup and empty lines, putting each block element on its own line."""
    text = regexp_replace(html, HIDDEN_MARKUP_PATTERN, "")
    text = regexp_replace(text, rf"</?(?i:{BLOCK_TAGS})\b[^<>]*>", "\n")
    text = regexp_replace(text, r"<[!/a-zA-Z][^<>]*>", "")
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return array_join(array_remove(split(text, "\n"), ""), "\n")
