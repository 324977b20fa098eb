import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.words import Words, slice_by_bytes
from tests.support.tables import read_rows

TEXTS = st.text("aB9é日 \n\t.,'s- —", max_size=60)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=2, max_size=6))
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [
        (index, word)
        for index, text in enumerate(texts[1:])
        for word in re.findall(r"\w+", text.lower())
    ]
    actual = [
        words.data[start : start + size].tobytes().decode()
        for start, size in zip(words.starts, words.lengths)
    ]
    assert list(zip(words.owners(), actual)) == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    word = "a" * 30
    variants = [word[:index] + "b" + word[index + 1 :] for index in range(30)]
    assert len(set(Words.of(pa.array([word, *variants])).hashes())) == 31


def test_slice_by_bytes_does_not_split_texts():
    assert list(slice_by_bytes(pa.array(["aa", "bb", "c" * 50, ""]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(text=TEXTS | st.text(st.characters(max_codepoint=0x5FF)))
def test_token_ids_match_tokenizers_library(encode, plain_ids, text):
    assert encode(text).tolist() == plain_ids(text)


def test_token_ids_match_for_sample_documents_special_tokens_and_long_words(
    encode, plain_ids, sample_dir
):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    for text in (
        *texts,
        "a <|endoftext|> b",
        "ab" * 100_000,
        " " * 200_000 + "x",
        "🙂\r\n\r\n  I'LL we'll",
    ):
        assert encode(text).tolist() == plain_ids(text)
