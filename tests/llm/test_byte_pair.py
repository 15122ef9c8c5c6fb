from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import byte_pair
from fraudlens.llm.byte_pair import decode, decode_texts, encode, encode_texts

RANKS = byte_pair.read_ranks()


def plain(text: str) -> list[int]:
    return byte_pair._encoding(RANKS).encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab'slre  \n\t  \x1c\x85.,7é東") | st.characters(exclude_categories=["Cs"]), max_size=60), st.integers(1, 9))
def test_halves_give_the_tokens_of_the_whole(text, leaf):
    ids = encode(text, RANKS, leaf).ids
    assert ids.tolist() == plain(text)
    assert decode(ids, RANKS, leaf) == text.encode()


@pytest.mark.parametrize("text", ["word " * 9000, "x" * 3000, " " * 3000, "'ll've" * 900, "it's  we'll\n\n" * 999])
def test_long_texts(text):
    assert encode(text, RANKS, 100).ids.tolist() == plain(text)


def test_ids_outside_the_vocabulary():
    with pytest.raises(IndexError):
        decode(np.array([60_000], "<u4"), RANKS)


def test_odd_rows(odd_docs, no_docs):
    tokens = encode_texts(odd_docs, RANKS)
    for row in decode_texts(tokens, RANKS).collect():
        text = row["text"] or ""
        assert bytes(row["decoded"]) == text.encode()
        assert row["n_tokens"] == len(plain(text))
        assert hashlib.sha256(row["token_ids"]).digest() == hashlib.sha256(np.array(plain(text), "<u4").tobytes()).digest()
    assert encode_texts(no_docs, RANKS).count() == 0
