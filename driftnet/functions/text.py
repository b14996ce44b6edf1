"""Column expressions for markup, whitespace and JSON checks, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is '<', then the shortest run of characters other than a newline, then '>'.
TAG = "<[^\n>]*>"
TAG_RUN = f"(?:{TAG})+"

# Whitespace as Python's str.strip() understands it.
_SPACE_CLASS = "[\\s\\x1c-\\x1f\\x85\\p{Z}]"

# The character references decoded in scraped text and attributes; '&amp;' goes last.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_tags(col: Column | str, replacement: str = "") -> Column:
    """Replace every maximal run of adjacent tags by ``replacement``.

    Tags that span a newline, character references and script bodies are left as they are.
    """
    return F.regexp_replace(_c(col), TAG_RUN, replacement)


def remove_tags(col: Column | str) -> Column:
    """Remove every single tag (one that does not span a newline)."""
    return F.regexp_replace(_c(col), TAG, "")


def inner_markup(col: Column | str, tag: str, attribute: str, value: str) -> Column:
    """What stands inside the first ``tag`` element with this attribute; null if there is none or it is not closed.

    Elements of the same tag inside it are part of it: the text is cut before each of their tags, and the parts
    are taken until as many have been closed as opened.
    """
    opening = rf"""(?is)^.*?<{tag}\b[^>]*\b{attribute}\s*=\s*["']?{value}["']?(?=[\s/>])[^>]*>"""
    rest = F.regexp_replace(_c(col), opening, "")
    parts = F.split(rest, rf"(?i)(?=</?{tag}\b)")
    start = F.struct(F.lit(1).alias("open"), F.lit(0).alias("length"))

    def taken(state: Column, part: Column) -> Column:
        change = F.when(part.rlike(f"(?i)^</{tag}"), -1).when(part.rlike(f"(?i)^<{tag}"), 1).otherwise(0)
        still = F.when(state["open"] > 0, state["open"] + change).otherwise(0)
        return F.struct(still.alias("open"), (state["length"] + F.when(still > 0, F.length(part)).otherwise(0)).alias("length"))

    return F.when(
        _c(col).rlike(opening),
        F.aggregate(parts, start, taken, lambda s: F.when(s["open"] == 0, F.left(rest, s["length"]))),
    )


def unescape(col: Column | str) -> Column:
    """Decode the common named and numeric character references."""
    out = _c(col)
    for ref, ch in ENTITIES:
        out = F.replace(out, F.lit(ref), F.lit(ch))
    return out


def py_strip(col: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(_c(col), f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def is_json_object(col: Column | str) -> Column:
    """True when the string is one complete JSON object."""
    return F.json_object_keys(_c(col)).isNotNull()


def is_json(col: Column | str) -> Column:
    """True when the string is a complete JSON object or array."""
    c = _c(col)
    return F.json_object_keys(c).isNotNull() | F.json_array_length(c).isNotNull()


def meta_get(meta: Column | str, key: str) -> Column:
    """A request-metadata value, null when the key is absent."""
    return F.try_element_at(_c(meta), F.lit(key))


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")
