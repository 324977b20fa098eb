"""Extract the required experience from job descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.postings import NUMBER_WORDS

_NUMBER = f"(?:[0-9]{{1,2}}|{'|'.join(NUMBER_WORDS)})"
_YEARS = r"(?:years?|yrs?)\b"
_WORK_CONTEXT = r"(?:[^.;:]{0,40}?\bexperience|\s+(?:in|as|with|working)\b)"
_REQUIRED_YEARS = (
    rf"\b(?<![0-9][.,])({_NUMBER})(?:\.[0-9])?"
    rf"(?:(?:\s*\+| or more)\s*{_YEARS}|(?:\s*(?:-|–|to)\s*{_NUMBER})?\s*{_YEARS}{_WORK_CONTEXT})"
)


def required_years(job_description: Column) -> Column:
    """Extract the required years of experience, or null if no requirement is stated.

    Matches '3+ years', 'two years of experience' and '3-5 years in a similar role', but not 'founded 20 years ago'.
    Ranges use their lower bound. With several requirements, returns the maximum, since a candidate must meet all.
    """
    matches = F.regexp_extract_all(F.lower(job_description), F.lit(_REQUIRED_YEARS), 1)
    number_words = F.lit(list(NUMBER_WORDS))
    years = F.transform(
        matches,
        lambda n: F.coalesce(n.try_cast("int"), F.array_position(number_words, n) - 1),
    )
    return F.array_max(years).cast("int")
