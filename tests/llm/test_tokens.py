"""Test the vectorized tokenizer against a character-by-character reference implementation."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.batches import BLOCK_BYTES, iter_block_slices
from starcast.llm.tokens import DIGIT, LETTER, PUNCTUATION, Tokens, character_class

TEXTS = st.lists(
    st.none() | st.text("abAÉé1 ,.$%!\ń語🙂\x00", max_size=12), max_size=6
)


def reference_tokenize(text: str) -> list[str]:
    classes = [min(character_class(character), LETTER) for character in text]
    for i in range(1, len(text) - 1):
        if text[i] in ",." and text[i - 1].isdigit() and text[i + 1].isdigit():
            classes[i] = DIGIT
    runs = groupby(zip(classes, text), key=lambda pair: pair[0])
    return [
        "".join(character for _, character in run).casefold()
        for char_class, run in runs
        if char_class
    ]


def test_tokens_match_reference_and_hash_consistently():
    @settings(deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts):
        tokens = Tokens(pa.array(texts, pa.string()), PUNCTUATION)
        strings = tokens.strings(np.arange(len(tokens.owners)))
        expected = [
            (n, word)
            for n, text in enumerate(texts)
            for word in reference_tokenize(text or "")
        ]
        assert list(zip(tokens.owners, strings)) == expected
        for length in (None, 2):
            prefixes = [string[:length] for string in strings]
            hashes = tokens.hashes(length)
            assert (
                len(set(zip(prefixes, hashes)))
                == len(set(prefixes))
                == len(set(hashes))
            )

    check()


def test_splits_unspaced_scripts_into_letters_with_combining_marks():
    tokens = Tokens(
        pa.array(["A是Tom的3本", None, "น้ำดี word"]), PUNCTUATION, split_unspaced=True
    )
    assert (
        tokens.strings(np.arange(len(tokens.owners)))
        == "a 是 tom 的 3 本 น้ ำ ดี word".split()
    )
    assert np.flatnonzero(tokens.is_capitalized).tolist() == [2]


def test_block_slices_cover_batch_with_bounded_size():
    texts = pa.array(["x" * 1000] * 2000 + [None, "y" * 3 * BLOCK_BYTES, ""])
    blocks = [
        texts[block_slice].to_pylist() for block_slice in iter_block_slices(texts)
    ]
    assert sum(blocks, []) == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in block[1:]) <= BLOCK_BYTES for block in blocks
    )
