"""Resolve relative URLs according to RFC 3986, section 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import evaluate_once

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_AND_PATH = rf"((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)"


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/([^/]*)"), 1
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url``. Absolute URLs are returned unchanged."""
    origin = F.regexp_extract(base_url, _ORIGIN_AND_PATH, 1)
    directory = F.regexp_replace(
        F.regexp_extract(base_url, _ORIGIN_AND_PATH, 2), r"/[^/]*\z", ""
    )
    path = evaluate_once(
        F.regexp_extract(href, r"\A[^?#]*", 0),
        lambda href_path: F.when(href_path.startswith("/"), href_path).otherwise(
            F.concat_ws("/", directory, href_path)
        ),
    )
    return (
        F.when(href.rlike(_SCHEME), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base_url, _SCHEME, 0), href),
        )
        .when(href.startswith("#"), F.concat(F.substring_index(base_url, "#", 1), href))
        .when(
            href.startswith("?"),
            F.concat(F.regexp_extract(base_url, _ORIGIN_AND_PATH, 0), href),
        )
        .otherwise(
            F.concat(
                origin,
                _remove_dot_segments(path),
                F.regexp_extract(href, r"(?s)[?#].*", 0),
            )
        )
    )
