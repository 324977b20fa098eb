"""Parse skill lists stored as strings such as ``['python', 'sql']``. The text is matched by regex, never evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.numbers import DECIMAL
from postlens.functions.text import trim

_IN_SINGLE_QUOTES = r"[^'\\]*(?:\\.[^'\\]*)*+"
_IN_DOUBLE_QUOTES = r'[^"\\]*(?:\\.[^"\\]*)*+'
_ITEM = f"""(?>'{_IN_SINGLE_QUOTES}'|"{_IN_DOUBLE_QUOTES}"|{DECIMAL}|None)"""
_BLANKS = r"[ \t\n\r]*+"
_LIST = rf"(?s)\A{_BLANKS}\[{_BLANKS}(?:{_ITEM}{_BLANKS}(?:,{_BLANKS}|(?=\])))*+\]{_BLANKS}\z"
_QUOTED_ITEM = f"""(?s)['"]((?<='){_IN_SINGLE_QUOTES}|{_IN_DOUBLE_QUOTES})['"]"""

# Fast path: nearly all lists hold unpadded ASCII names without quotes or backslashes and need no per-item processing.
_PLAIN_ITEM = r"'(?! )[ -&(-\[\]-~]*(?<! )'"
_PLAIN_LIST = rf"\A\[(?:{_PLAIN_ITEM}(?:, {_PLAIN_ITEM})*+)?\]\z"


def is_skill_list(text: Column) -> Column:
    """Check whether ``text`` is a list literal of strings, numbers and ``None``. Returns false for null."""
    return F.coalesce(text.rlike(_PLAIN_LIST) | text.rlike(_LIST), F.lit(False))


def _parse_skills(text: Column, fallback_items: Column) -> Column:
    quoted = F.regexp_extract_all(text, F.lit(_QUOTED_ITEM), 1)
    unescaped = F.transform(
        quoted, lambda item: F.regexp_replace(item, r"(?s)\\(.)", "$1")
    )
    items = F.when(text.rlike(_LIST), unescaped).otherwise(fallback_items)
    plain_items = F.regexp_extract_all(F.lower(text), F.lit("'([^']*)'"), 1)
    return F.when(text.rlike(_PLAIN_LIST), plain_items).otherwise(
        F.transform(items, lambda item: F.lower(trim(item)))
    )


def listed_skills(text: Column) -> Column:
    """Return a list literal's strings, trimmed and lower-cased, keeping duplicates. Other text gives an empty array."""
    return _parse_skills(text, F.array())


def typed_skills(text: Column) -> Column:
    """Parse user-entered skills as a list literal, falling back to comma-separated names."""
    return _parse_skills(text, F.coalesce(F.split(text, ","), F.array()))


def format_skill_list(skills: Column) -> Column:
    """Serialize an array of skills in the format that :func:`listed_skills` parses."""
    quoted = F.transform(
        skills,
        lambda skill: F.format_string(
            "'%s'", F.regexp_replace(skill, r"['\\]", r"\\$0")
        ),
    )
    return F.format_string("[%s]", F.array_join(quoted, ", "))
