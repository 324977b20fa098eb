"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split, left to right, into the longest phrases found in a language's sample text. Encoding a
phrase takes log2(sample length) bits, so the total bits divided by the text length estimate the cross-entropy. The
language with the lowest estimate is predicted. Texts are compared as the UTF-8 bytes of their lowercased letters, with
one space after each word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import lower_bytes, slice_by_bytes, sanitized_text
from postlens.sources.small import collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 200
PASSAGE_CHARS = 256
# Prose costs 2-3 bits per byte in a trained language and typically 5-8 in any other; random letters cost about 10.
FOREIGN_BITS_PER_BYTE = 5.0
# Per-text tolerance of about four phrases, so that a short text is not rejected for a single unseen word.
_SPARE_BITS = 64
_LANE_LENGTH = 256
_END_OF_TEXT = 0
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def encode_letters(texts: pa.Array) -> np.ndarray:
    """Encode ``texts`` as one normalised byte stream for parsing, with a zero byte terminating each text."""
    data, offsets = lower_bytes(texts)
    is_letter = _IS_LETTER[data]
    keep_mask = is_letter | np.roll(is_letter, 1)
    end_offsets = np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    return np.insert(
        np.where(is_letter, data, ord(" "))[keep_mask], end_offsets, _END_OF_TEXT
    )


def _run_automaton(transitions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Run the automaton from state 0 and return the state after each symbol.

    The symbols are split into lanes that are processed in lockstep, each starting from state 0. Each lane is then rerun
    from the previous lane's final state until it converges with its earlier run, usually within a few phrases.
    """
    lanes = np.ascontiguousarray(
        np.pad(symbols, (0, -len(symbols) % _LANE_LENGTH)).reshape(-1, _LANE_LENGTH).T
    )
    states = np.empty(lanes.shape, np.int32)
    current = np.zeros(lanes.shape[1], np.int32)
    for step in range(_LANE_LENGTH):
        states[step] = current = transitions.take(current + lanes[step])
    stale_lanes = np.arange(1, lanes.shape[1])
    while len(stale_lanes):
        current = states[-1, stale_lanes - 1]
        for step in range(_LANE_LENGTH):
            current = transitions.take(current + lanes[step].take(stale_lanes))
            changed = current != states[step].take(stale_lanes)
            stale_lanes = stale_lanes[changed]
            current = current[changed]
            if not len(stale_lanes):
                break
            states[step, stale_lanes] = current
        stale_lanes = stale_lanes[stale_lanes + 1 < lanes.shape[1]] + 1
    return states.T.ravel()[: len(symbols)]


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a sample of ``length`` bytes. ``edges`` are (state, byte, next); 0 is the root."""

    length: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985). It has at most two states and three edges per byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = transitions[state][byte]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(byte) == next_state:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, byte, target)
            for state, out in enumerate(transitions)
            for byte, target in out.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3))

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-symbol map, a flat transition table that restarts on a mismatch, and the table width.

        Row s, for s < width, is the state where a new phrase has just started with symbol s. Symbol 0 represents bytes
        missing from the sample. The remaining rows are the automaton's states. Entries are row offsets, so adding a
        symbol gives the index of the next transition.
        """
        state, byte, target = self.edges.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, width)
        transitions = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + target.max(initial=0) + 1, 1),
        )
        transitions[width + state, byte_to_symbol[byte]] = (width + target) * width
        transitions[1:width] = transitions[transitions[width, 1:] // width]
        return byte_to_symbol, transitions.ravel(), width

    def count_phrases(self, streams: Sequence[np.ndarray]) -> np.ndarray:
        """Count the longest-match phrases in each text of ``streams``, as produced by :func:`encode_letters`."""
        byte_to_symbol, transitions, width = self._parser()
        counts = []
        for stream in streams:
            phrase_starts = np.flatnonzero(
                _run_automaton(transitions, byte_to_symbol[stream]) < width * width
            )
            counts.append(
                np.diff(
                    np.flatnonzero(stream[phrase_starts] == _END_OF_TEXT), prepend=-1
                )
                - 1
            )
        return np.concatenate(counts)


LanguageModel = dict[str, SuffixAutomaton]


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample = encode_letters(passages.sort_by("draw")["passage"].combine_chunks())
    automaton = SuffixAutomaton.of(sample[sample != _END_OF_TEXT].tobytes())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "length": [automaton.length],
            "edges": [automaton.edges.tobytes()],
        }
    )


def fit_languages(
    labelled_docs: DataFrame, sample_passages: int = 512
) -> LanguageModel:
    """Fit one suffix automaton per ``lang`` value on a bounded sample of its ``text``.

    About ``sample_passages`` rows per language are sampled by hash and split into 256-character passages, of which up
    to ``sample_passages`` distinct ones are used. Rows with a null language or no letters are ignored; if no rows
    remain, the model is empty.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select("doc_id", "lang", sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    valid_docs = valid_docs.filter(F.col("text").rlike(r"\p{L}"))
    lang_counts = collect_bounded(
        valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    with_counts = valid_docs.join(
        F.broadcast(create_local_df(spark, lang_counts, "lang string, n_rows long")),
        "lang",
    )
    sampled = with_counts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), "n_rows") < sample_passages
    )
    split_text = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = sampled.select("lang", F.explode(split_text).alias("passage")).filter(
        F.col("passage").rlike(r"\p{L}")
    )
    ranked = passages.distinct().withColumn(
        "draw",
        F.row_number().over(
            Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
        ),
    )
    samples_by_lang = ranked.filter(F.col("draw") <= sample_passages).groupBy("lang")
    automata = samples_by_lang.applyInArrow(
        _build_automaton, "lang string, length long, edges binary"
    )
    return {
        lang: SuffixAutomaton(length, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, length, edges in sorted(
            collect_bounded(automata, MAX_LANGUAGES, "languages")
        )
        if length
    }


def predict_language(model: LanguageModel) -> Column:
    """Return a struct (lang_pred, score, bits_per_byte) for the ``text`` column; see :func:`identify_languages`."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(None).cast("double").alias("bits_per_byte"),
    )
    if not model:
        return undetermined

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        streams = [encode_letters(texts[part]) for part in slice_by_bytes(texts)]
        lengths = np.concatenate(
            [
                np.diff(np.flatnonzero(s == _END_OF_TEXT), prepend=-1) - 1
                for s in streams
            ]
        )
        phrase_bits = np.log2([automaton.length for automaton in model.values()])
        bits = (
            np.stack(
                [automaton.count_phrases(streams) for automaton in model.values()],
                axis=1,
            )
            * phrase_bits
        )
        min_bits = bits.min(axis=1)
        odds = np.exp2((min_bits[:, None] - bits) / phrase_bits.mean())
        predicted_langs = pa.array(list(model)).take(bits.argmin(axis=1))
        columns = [
            predicted_langs,
            1 / odds.sum(axis=1),
            min_bits / np.maximum(lengths, 1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    return F.when(
        F.col("text").rlike(r"\p{L}"), cross_parse(sanitized_text())
    ).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, bits_per_byte) for each row of ``docs``, based only on its full ``text``.

    ``score`` is the predicted language's share of the total odds, where each extra phrase halves a language's odds.
    Ties are broken alphabetically. If the text is null or has no letters, or the model is empty, the result is ``und``
    with score 0 and null ``bits_per_byte``. Duplicate rows and null ids are scored as usual; other columns are ignored.
    """
    return docs.select("doc_id", predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` classified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. The score only compares the trained languages with each other. To drop text in other
    languages, set ``max_bits_per_byte``, e.g. to ``FOREIGN_BITS_PER_BYTE``. Texts of one or two words are too short to
    classify reliably and pass this check.
    """
    prediction = predict_language(model)
    allowed_langs = list(model if languages is None else languages)
    predicate = prediction["lang_pred"].isin(allowed_langs) & (
        prediction["score"] >= min_score
    )
    if max_bits_per_byte is not None:
        excess_per_byte = prediction["bits_per_byte"] - max_bits_per_byte
        n_bytes = F.octet_length(
            F.regexp_replace(
                F.concat(sanitized_text(), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
            )
        )
        predicate &= (excess_per_byte <= 0) | (excess_per_byte * n_bytes <= _SPARE_BITS)
    return docs.filter(predicate)
