"""Token ids of whole texts by looking up their words.

Byte-level BPE splits a text into words before it merges, so the ids of a text are the ids
of its words in a row. Words repeat, so a bounded table of words already encoded does most
of the work.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space inside a longer run of white space: such a run is one word, so the text cannot be
# cut at every space.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")

# Where such a text can be cut: at single spaces between other characters.
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text, read where the job starts and sent along with it.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def fast_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder giving the ids of a byte-level vocabulary file whose ids follow merge order."""
    data = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    to_byte = byte_characters()
    ranks = {
        bytes(to_byte[c] for c in token): i
        for token, i in data["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "vocabulary", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=special
    )


# White space so long that the split pattern would run out of memory going back through it.
LONG_SPACE = regex.compile(r"[^\S\x1C-\x1F]{10000,}+")


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text, whatever its length.

    White space is one word up to its last character, which belongs to what follows. Long stretches are
    cut out by this rule before the split pattern sees them.
    """
    parts, at = [], 0
    for stretch in LONG_SPACE.finditer(text):
        end = stretch.end() - (stretch.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : stretch.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[stretch.start() : end]), np.uint32))
        at = end
    rest = encoding.encode_to_numpy(text[at:], allowed_special="all")
    return np.concatenate([*parts, rest]) if parts else rest


class WordTable:
    """Encodes texts through a bounded table from words to what ``encode`` gives for them.

    ``encode`` takes a list of distinct strings and returns one value each. A string is a
    stretch of text between two spaces, with its leading space; the stretches of a text in
    order make up the text. ``limit`` bounds the number of remembered strings.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.spaced: dict[str, object] = {}
        self.plain: dict[str, object] = {}

    def _look_up(self, table: dict, keys: list[str], lead: str) -> list:
        found = list(map(table.get, keys))
        if None in found:
            if len(table) > self.limit:
                table.clear()
            new = [key for key in dict.fromkeys(keys) if key not in table]
            table.update(zip(new, self.encode([lead + key for key in new])))
            found = list(map(table.__getitem__, keys))
        return found

    def values(self, text: str) -> list:
        """The values of the text's stretches, in order."""
        if not text:
            return []
        if INNER_SPACE.search(text):
            return self._look_up(self.plain, LONE_SPACE.split(text), "")
        first, *rest = text.split(" ")
        return (self._look_up(self.plain, [first], "") if first else []) + self._look_up(self.spaced, rest, " ")
