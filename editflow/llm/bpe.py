"""Byte-level BPE encoding and decoding with a deterministic automaton over tokens.

The automaton starts with one state and one arc per byte: it reads any text as any row of
bytes. Each merge ``(u, v) -> w``, in rank order, is one gadget that changes it so that it
reads merged text only:

* the state after ``u`` loses its arc ``v``;
* wherever ``u`` then ``v`` could be read, a new arc ``w`` leads to a copy of the state
  reached so far.

After the last gadget every text has exactly one path, and its arcs are the text's tokens.
A state is stored as the token that leads to it, with a link to the state it was copied
from; its row of arcs is worked out once, when first asked for, and kept in a table.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from editflow.llm.tokens import WORD, WordTable, byte_characters, read_tokenizer, whole_texts
from editflow.sources.tables import read_table

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class MergeAutomaton:
    """Encodes single words and decodes token ids; built from a vocabulary file's text."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        to_byte = byte_characters()
        ids = data["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        special_ids = set(self.special.values())
        self.labels = {
            i: bytes(to_byte[c] for c in token) for token, i in ids.items() if i not in special_ids
        } | {i: token.encode() for token, i in self.special.items()}
        self.arcs = {label: i for i, label in self.labels.items() if len(label) == 1}
        self.reach: dict[bytes, int] = {}  # longest arc label by its first four bytes
        # Per token: the tokens it was merged from and the rank of that merge.
        self.made_of: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}  # arcs taken away, with the gadget's rank
        self.open: dict[int, bool] = {}  # arcs worked out so far
        self.words: dict[str, list[int]] = {}  # words encoded lately
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(rank, ids[left], ids[right], ids[left + right])

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        if self.labels[u] in self.arcs and self.labels[v] in self.arcs and self._has_arc(u, v):
            self.arcs[self.labels[w]] = w
            if len(label := self.labels[w]) > 3:
                self.reach[label[:4]] = max(len(label), self.reach.get(label[:4], 0))
        self.made_of[w] = (u, v, rank)
        self.cut[u, v] = rank

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read after ``state``, by the gadgets added so far.

        The arc is gone if a gadget cut it between the ends of the two tokens as they were
        when that gadget was added.
        """
        before = len(self.cut) + 1
        while True:
            arc, until = token, before
            while True:
                rank = self.cut.get((state, arc))
                if rank is not None and rank < before and rank <= until:
                    return False
                if arc not in self.made_of:
                    break
                arc, _, until = self.made_of[arc]
            if state not in self.made_of:
                return True
            _, state, before = self.made_of[state]

    def _follows(self, state: int, token: int) -> bool:
        """``_has_arc`` from the table of rows worked out so far."""
        known = self.open.get(state << 32 | token)
        if known is None:
            if len(self.open) > 1_000_000:
                self.open.clear()
            known = self.open[state << 32 | token] = self._has_arc(state, token)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens on the word's only path, trying long arcs first.

        Every prefix of a word has one path too, so a position that led nowhere once is
        never tried again.
        """
        if (whole := self.arcs.get(word)) is not None:
            return [whole]
        path: list[int] = []
        dead: set[int] = set()
        at, size = 0, min(len(word), self.reach.get(word[:4], 3))
        while at < len(word):
            while size:
                token = self.arcs.get(word[at : at + size])
                if token is not None and at + size not in dead and (not at or self._follows(path[-1], token)):
                    path.append(token)
                    at += size
                    size = min(len(word) - at, self.reach.get(word[at : at + 4], 3))
                    break
                size -= 1
            else:
                dead.add(at)
                back = len(self.labels[path.pop()])
                at, size = at - back, back - 1
        return path

    def encode(self, text: str) -> list[int]:
        """Token ids of a text without special tokens in it."""
        words = [text] if text.lstrip(" ").isalpha() and text[1:2] != " " else WORD.findall(text)
        ids: list[int] = []
        for word in words:
            known = self.words.get(word)
            if known is None:
                if len(self.words) > 300_000:
                    self.words.clear()
                known = self.words[word] = self.encode_word(word.encode())
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The labels of the arcs in a row."""
        return b"".join([self.labels[i] for i in ids])


@functools.lru_cache(maxsize=1)
def word_table(vocabulary: str) -> tuple[MergeAutomaton, WordTable]:
    """The automaton and the words it has encoded, kept for the next task of the same worker."""
    automaton = MergeAutomaton(vocabulary)

    def encode(words: list[str]) -> list[tuple[int, str, bytes]]:
        coded = map(automaton.encode, words)
        return [(len(ids), ",".join(map(str, ids)), automaton.decode(ids)) for ids in coded]

    return automaton, WordTable(encode)


def split_at_special(text: str, special: dict[str, int]) -> list[tuple[str, int | None]]:
    """Parts of the text, each with the id of the special token that ends it, if any."""
    parts: list[tuple[str, int | None]] = [(text, None)]
    for token, i in special.items():
        if token in text:
            cut = []
            for part, end in parts:
                *heads, tail = part.split(token)
                cut += [(head, i) for head in heads] + [(tail, end)]
            parts = cut
    return parts


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: number of tokens and digests of ids and decoded text.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored). A null text
    counts as empty: no tokens, and the digests of an empty string. Special tokens written in
    a text become their own ids. Texts are processed whole and need no shuffle.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, table = word_table(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                values = []
                for part, end in split_at_special(text, automaton.special):
                    values += table.values(part)
                    if end is not None:
                        values.append((1, str(end), automaton.decode([end])))
                decoded = b"".join([value[2] for value in values]).decode("utf-8", "replace")
                rows.append((
                    doc_id,
                    sum([value[0] for value in values]),
                    hashlib.sha256(",".join([value[1] for value in values]).encode()).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest(),
                ))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return whole_texts(docs).mapInPandas(digests, ENCODED)


def encode_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` encoded with the 50k byte-level vocabulary and decoded again."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
