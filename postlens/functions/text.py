"""Text helpers that handle all Unicode whitespace, since scraped pages often contain non-breaking spaces."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a string and as a regex.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
SPACE = r"\p{IsWhite_Space}"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often or in which branch it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split ``text`` on whitespace, preserving punctuation."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), 0)


def literal_pattern(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def contains_term(text: Column, term: str) -> Column:
    """Check whether ``term`` occurs as a whole word, with no adjacent letter or digit."""
    pattern = (
        rf"(?:\A|{NOT_ALPHANUMERIC}){literal_pattern(term)}(?:\z|{NOT_ALPHANUMERIC})"
    )
    return text.contains(term) & text.rlike(pattern)


def first_matching_term(
    text: Column, terms: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the first entry in ``terms`` that ``text`` contains, or null if there is none."""
    return F.coalesce(
        *(
            F.when(
                contains_term(text, term) if whole_words else text.contains(term), term
            )
            for term in terms
        )
    )


def to_safe_file_name(name: Column) -> Column:
    """Return ``name`` if it is a portable file name, otherwise a unique replacement based on its MD5 hash."""
    is_safe = name.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z")
    return F.when(is_safe, name).otherwise(F.concat(F.lit("md5-"), F.md5(name)))
