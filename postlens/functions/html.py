"""Finding elements and their text in stored pages, with built-in expressions only.

Pages are expected as a browser writes them out: lower-case tags, double-quoted attributes and closed elements. Any
other input gives nulls or partial text, never an error.

A page is scanned once, into an array of *tokens*: each is one tag, less its ``<``, followed by the text up to the next
tag. An *element* is the slice of tokens from its opening tag up to its closing tag. Like a page, it can be searched
for the elements inside it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import SPACE, evaluate_once, literal_pattern

# The entities that a browser writes. The ampersand comes last so that nothing is decoded twice.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": "\xa0", "&amp;": "&"}
# Tags that separate words, and tags that never have content.
BREAKING_TAGS = "br|p|li|ul|div"
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

# Repeated groups are possessive, which keeps the matcher's stack flat on pages of any length.
_NAME = r"[a-z][\w:-]*"
_NAME_END = r"(?=[\s/>])"
_TAG = r'(?>[^>"]*)(?:"[^"]*"[^>"]*)*+>'
_HIDDEN = rf"!--.*?(?:--(?=>)|\z)|(script|style){_NAME_END}{_TAG}.*?(?:</\1(?=>)|\z)"


def _attribute_prefix_pattern(attribute: str) -> str:
    return rf'(?:\s++(?!{attribute}=)[^\s=>]+(?:="[^"]*")?)*+\s+{attribute}="'


@dataclass(frozen=True)
class Selector:
    """Picks elements by their opening token. Testing for the plain text ``hint`` first spares most pattern matches."""

    hint: str
    pattern: str

    def matches(self, token: Column) -> Column:
        """Whether ``token`` opens a selected element."""
        return token.contains(self.hint) & token.rlike(self.pattern)


def by_tag(tag: str) -> Selector:
    """Elements with this tag."""
    return Selector(tag, rf"\A{tag}{_NAME_END}")


def _by_class(tag: str | None, hint: str, value: str) -> Selector:
    return Selector(
        hint, rf"\A{tag or _NAME}{_NAME_END}{_attribute_prefix_pattern('class')}{value}"
    )


def class_contains(markers: Sequence[str], tag: str | None = None) -> Selector:
    """Elements, with any tag unless one is given, whose class attribute contains one of ``markers``."""
    return _by_class(
        tag,
        commonprefix(markers),
        f'[^"]*?(?:{"|".join(map(literal_pattern, markers))})',
    )


def class_starts_with(marker: str, unless_ending: str | None = None) -> Selector:
    """Elements whose class attribute starts with ``marker`` and, if one is given, lacks a certain ending."""
    ending = f'[^"]*+(?<!{literal_pattern(unless_ending)})' if unless_ending else ""
    return _by_class(None, marker, literal_pattern(marker) + ending)


def has_class(name: str) -> Selector:
    """Elements that have ``name`` as one of their classes."""
    return _by_class(None, name, rf'(?:[^"]*\s)?{literal_pattern(name)}[\s"]')


def tokenize(html: Column) -> Column:
    """The tokens of a page. Its start, and each comment, script and style, becomes a nameless tag without content."""
    return F.regexp_extract_all(
        F.concat(F.lit("<>"), html), F.lit(rf"(?s)<(?:{_HIDDEN})?+({_TAG}[^<]*|\z)"), 2
    )


def _find_start_positions(tokens: Column, wanted: Selector) -> Column:
    """The positions, from 0, of the tokens that open a selected element. The enclosing element's own is not one."""
    return F.filter(
        F.sequence(F.lit(1), F.size(tokens)),
        lambda at: wanted.matches(F.get(tokens, at)),
    )


def _find_end_position(tokens: Column, start: Column, limit: Column) -> Column:
    """The position of the tag that closes the element at ``start``, or ``limit`` if none does before that.

    A void element ends where it starts, since the text in its token comes after it.
    """

    def closing(name: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            """While the element is open, ``state`` is minus the depth of its namesakes; then it is the answer."""
            tag = F.substring_index(F.substring_index(tokens[at], ">", 1), " ", 1)
            closed = F.when(state == -1, at).otherwise(state + 1)
            nested = (
                F.when(tag == name, state - 1)
                .when(tag == F.concat(F.lit("/"), name), closed)
                .otherwise(state)
            )
            return F.when(state < 0, nested).otherwise(state)

        def may_be_namesake(at: Column) -> Column:
            return F.get(tokens, at).contains(name)

        later = F.filter(F.sequence(start + 1, limit), may_be_namesake)
        found = F.aggregate(
            later,
            F.lit(-1),
            step,
            lambda state: F.when(state < 0, limit).otherwise(state),
        )
        return F.when(name.rlike(rf"\A(?:{VOID_TAGS})\z"), start).otherwise(found)

    return evaluate_once(F.regexp_extract(tokens[start], rf"\A{_NAME}", 0), closing)


def has_element(tokens: Column, wanted: Selector) -> Column:
    """Whether there is a selected element inside ``tokens``; null if they are null."""
    return F.exists(F.slice(tokens, 2, F.size(tokens)), wanted.matches)


def first_elements(tokens: Column, wanted: Selector, count: int) -> Column:
    """The first ``count`` selected elements inside ``tokens``, nested ones included."""
    starts = F.slice(_find_start_positions(tokens, wanted), 1, count)
    return F.transform(
        starts,
        lambda start: F.slice(
            tokens, start + 1, _find_end_position(tokens, start, F.size(tokens)) - start
        ),
    )


def first_element(tokens: Column, wanted: Selector) -> Column:
    """The first selected element inside ``tokens``; null if there is none."""
    return F.get(first_elements(tokens, wanted, 1), 0)


def first_links(tokens: Column, wanted: Selector) -> Column:
    """For each selected element, the target of the first anchor inside it, if that has one."""

    def target(start: Column, anchors: Column) -> Column:
        def href_if_inside(anchor: Column) -> Column:
            href = F.regexp_extract(
                tokens[anchor], rf'\Aa{_attribute_prefix_pattern("href")}([^"]*)', 1
            )
            return F.when(
                _find_end_position(tokens, start, anchor + 1) > anchor,
                decode_entities(href),
            ).otherwise("")

        return evaluate_once(
            F.get(F.filter(anchors, lambda anchor: anchor > start), 0), href_if_inside
        )

    def targets(anchors: Column) -> Column:
        return F.transform(
            _find_start_positions(tokens, wanted), lambda start: target(start, anchors)
        )

    return F.array_remove(
        evaluate_once(_find_start_positions(tokens, by_tag("a")), targets), ""
    )


def decode_entities(text: Column) -> Column:
    """Replace entities by the characters they stand for."""
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def text_of(element: Column) -> Column:
    """What a reader sees of an element: no tags, entities decoded, each run of white space as one blank."""

    def own_text(token: Column) -> Column:
        gap = F.when(
            token.rlike(rf"\A/?(?:{BREAKING_TAGS}){_NAME_END}"), " "
        ).otherwise("")
        return F.concat(gap, F.regexp_replace(token, rf"\A{_TAG}", ""))

    text = decode_entities(F.array_join(F.transform(element, own_text), ""))
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))
