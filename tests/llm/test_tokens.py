"""Token ids through the memory of known words against direct encoding."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from strata.llm.tokens import Encoder, tokenizer_file

PIECES = [*"ab cdA1 9.,\n\t'_-!)(\0\x01\x02éß\xa0 Σσ中ا́\U0001F600", "'s", "  ", "\r\n", "don't", "<|endoftext|>", "</w>", "foo", " bar"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_direct_encoding_of_odd_texts(name):
    rng = random.Random(1)
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for _ in range(10_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(25)))
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
