"""Parse ages, amounts, locations and seniority from a posting's free text. Unparseable text returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.numbers import UNSIGNED_DECIMAL
from postlens.functions.text import SPACE, trim
from postlens.schemas import SENIORITY_LEVELS

# Numbers that job boards spell out; each word's index is its value.
NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
)
# Days per unit of a relative date. If several units appear, the first one listed here takes precedence.
UNIT_DAYS = {"hour": 0, "day": 1, "month": 30, "year": 365}
# Maps revenue suffixes to base-10 exponents.
REVENUE_SUFFIXES = {"B": 9, "M": 6}
EURO = "€"
MULTI_LOCATION = "multi-location"
UNKNOWN_SENIORITY = -1


def normalize_relative_date(post_date: Column) -> Column:
    """Turn 'a day ago' into '1 day ago' and 'two months ago' into '2 months ago'."""
    text = F.replace(post_date, F.lit("a "), F.lit("1 "))
    for value, word in enumerate(NUMBER_WORDS):
        text = F.replace(text, F.lit(word), F.lit(str(value)))
    is_normalized = post_date.rlike(rf"\A[0-9]+ (?:{'|'.join(UNIT_DAYS)})s ago\z")
    return F.when(is_normalized, post_date).otherwise(text)


def age_in_days(relative_date: Column) -> Column:
    """Convert a relative date such as '2 months ago' to days. Any number of hours counts as 0 days."""
    count = F.regexp_extract(
        relative_date, rf"\A{SPACE}*+([0-9]{{1,6}})(?:{SPACE}|\z)", 1
    ).try_cast("int")
    lowered = F.lower(relative_date)
    age = F.lit(None)
    for unit, days in reversed(UNIT_DAYS.items()):
        age = F.when(lowered.contains(unit), count * days if days else 0).otherwise(age)
    return age


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def _to_double_if_matches(text: Column, pattern: str, numeric_text: Column) -> Column:
    """Cast ``numeric_text`` to double if ``text`` fully matches. Checking first avoids costly cast exceptions."""
    return F.when(text.rlike(rf"\A{pattern}\z"), numeric_text.try_cast("double"))


def extract_salary_amounts(salary: Column) -> Column:
    """Extract the amounts, without commas, from the first '€a - €b' range or a string that is a single amount."""
    matched = F.regexp_extract(
        salary, rf"{EURO}[0-9,.]++ - {EURO}[0-9,.]++|\A{EURO}[0-9,.]++\z", 0
    )
    return F.split(F.replace(_remove_commas(matched), F.lit(EURO)), " - ")


def parse_amount(numeric_text: Column) -> Column:
    """Parse an unsigned decimal string as a double."""
    return _to_double_if_matches(numeric_text, UNSIGNED_DECIMAL, numeric_text)


def revenue_in_euros(text: Column) -> Column:
    """Parse a revenue such as '€4.20B', '€12M' or '€1,250,000'."""
    cleaned = trim(F.replace(_remove_commas(text), F.lit(EURO)))
    scientific = cleaned
    for suffix, exponent in REVENUE_SUFFIXES.items():
        scientific = F.replace(scientific, F.lit(suffix), F.lit(f"e{exponent}"))
    return _to_double_if_matches(
        cleaned, f"{UNSIGNED_DECIMAL}[{''.join(REVENUE_SUFFIXES)}]?", scientific
    )


def head_count(text: Column) -> Column:
    """Parse a company size such as '1,234'. Ranges such as '51-200' or '10,000+' return null."""
    cleaned = trim(_remove_commas(text))
    return _to_double_if_matches(cleaned, "[0-9]++", cleaned)


def _parse_location(text: Column, comma_side: int) -> Column:
    """Extract a place name. Dots delimit locations and the work mode, so two or more indicate multiple locations."""
    place = trim(F.substring_index(F.substring_index(text, ".", 1), ",", comma_side))
    return F.when(F.substring_index(text, ".", 2) != text, MULTI_LOCATION).otherwise(
        place
    )


def extract_job_location(location: Column, headquarter: Column) -> Column:
    """Extract the broadest location: 'XB' in 'Town, XB . Hybrid'. A bare 'On-site' or 'Hybrid' uses ``headquarter``."""
    place = _parse_location(location, comma_side=-1)
    return F.when(place.isin("On-site", "Hybrid"), headquarter).otherwise(place)


def headquarter_place(headquarter: Column) -> Column:
    """Extract the city of a company's headquarters: 'Town' in 'Town, XB, US'."""
    return _parse_location(headquarter, comma_side=1)


def extract_first_city(text: Column) -> Column:
    """Return the text before the first dot or comma, ignoring any further locations."""
    return trim(F.substring_index(F.substring_index(text, ".", 1), ",", 1))


def seniority_rank(level: Column) -> Column:
    """Encode seniority as an ordinal from 1 (junior) to 4 (lead), or -1 if unknown."""
    ranks = (
        F.when(level == name, rank)
        for rank, name in enumerate(SENIORITY_LEVELS, start=1)
    )
    return F.coalesce(*ranks, F.lit(UNKNOWN_SENIORITY))
