"""Token ids of whole texts, from a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Encoding a text in small units gives the ids of the whole text as long as no cut falls inside what the tokenizers'
# own split patterns keep together: those patterns never join a letter or digit to a following full stop, comma or
# white space. So a text is cut before each of these, unless one of them follows anything else.
CUT_BEFORE = " \n.,"
UNSAFE_CUT = re.compile(r"\s[ \n]|[\W_][.,]|\0")
# The same for ASCII texts, by kinds of characters: white space, full stop or comma, letter or digit, and others.
KINDS = bytes(ord(" " if chr(c).isspace() else "." if chr(c) in ".," else "a" if chr(c).isalnum() else "-") if c else 0
              for c in range(128)) + bytes(128)
UNSAFE_KINDS = (b"  ", b" .", b"-.", b"..", b"\0")
WORD = re.compile(r"\s*[^\W\d_]+(?=[.,])|\s*\S+|\s+")
# Python counts these control characters as white space, the tokenizers do not: such texts are encoded whole.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARK = "\x01"  # stands between words that are encoded in one call; no vocabulary joins it to other characters
UNSAFE_WORD = re.compile(r"\A'|\s\Z")  # words that are split otherwise next to a mark
WORDS_KEPT = 1_000_000
PART_CHARS = 1_000_000
_encoders: dict[int, "Encoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition (a file of a few megabytes) to the executors once."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encoder(shared: Broadcast) -> "Encoder":
    """This worker process's encoder for a shared tokenizer; it is kept between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


class Encoder:
    """Encodes texts through a bounded memory of words already encoded.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # A tokenizer that drops white space marks the ends of words, so its words need white space around the mark.
        self.mark = MARK if self._encode([" "])[0] else f" {MARK} "
        self.mark_ids = self._encode([self.mark])[0]

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text as unsigned 32-bit numbers; a null text has none."""
        if not text:
            return np.zeros(0, np.uint32)
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self._part, _parts(text))), np.uint32)

    def _part(self, text: str) -> bytes:
        if _cuts_are_safe(text):
            marked = text
            for mark in CUT_BEFORE:
                marked = marked.replace(mark, "\0" + mark)
            words = marked.split("\0")
        else:
            words = WORD.findall(text)
        known = self.known
        new = set(words).difference(known)
        if new:
            if len(known) > WORDS_KEPT:
                known.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(known.__getitem__, words))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text with marks between them, which costs less than one by one."""
        joined = self.mark.join(words)
        if joined.count(MARK) == len(words) - 1 and len(self.mark_ids) == 1 and not any(map(UNSAFE_WORD.search, words)):
            ids = np.array(self._encode([joined])[0], np.uint32)
            ends = np.flatnonzero(ids == self.mark_ids[0]).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(words, [*ends, len(ids)], strict=True):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1
        else:
            for word, ids in zip(words, self._encode(words)):
                self.known[word] = array("I", ids).tobytes()


def _cuts_are_safe(text: str) -> bool:
    if text.isascii():
        kinds = text.encode().translate(KINDS)
        if not any(pair in kinds for pair in UNSAFE_KINDS):
            return True
    return not UNSAFE_CUT.search(text)


def _parts(text: str) -> Iterator[str]:
    """Cut very long texts between a letter and a space, so that memory stays bounded."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = re.compile(r"[^\W\d_](?=[ \n])").search(text, start + PART_CHARS)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]
