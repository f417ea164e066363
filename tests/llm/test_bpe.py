"""Byte-pair encoding against the tokenizer library, on pieces made up for the test."""

import random

import pytest
import tiktoken

from loanflow.llm import bpe


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.default_ranks(), "rb") as file:
        return bpe.known_pieces(file.read())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def of_letters(letters, size, seed=1):
    draw = random.Random(seed)
    return "".join(draw.choice(letters) for _ in range(size))


@pytest.mark.parametrize("letters", ["a", "=", "ACGT", "abcdefghijklmnopqrstuvwxyz", "日本語中国人"])
def test_very_long_pieces(encoder, library, letters):
    text = of_letters(letters, 100_000 if len(letters) != 6 else 10_000)
    [(ids, decimals)] = encoder.encode([text])
    assert ids.tolist() == library.encode_ordinary(text)
    assert decimals == ",".join(map(str, ids)) and encoder.decode([ids]) == [text.encode()]


def test_merging_many_places_at_once_keeps_the_order_of_merges(encoder, library):
    for seed, letters in enumerate(["ab", "aeinst", "lo", "=-", "ан", "é", "etaoinshr"] * 5):
        piece = of_letters(letters, 2 + seed, seed)
        assert encoder.encode_long(piece.encode()) == library.encode_ordinary(piece)


def test_decoding_depends_on_the_ids_alone(encoder):
    texts = ["It's 12 o'clock!!  ÀÉ 日本語 😀 \x00", "", "plain words"]
    ids = [x for x, _ in encoder.encode(texts)]
    assert encoder.decode(ids) == [t.encode() for t in texts] and encoder.decode([]) == []
    ids[2] = ids[2].copy()
    ids[2][0] += 1
    assert encoder.decode(ids)[2] != b"plain words"
