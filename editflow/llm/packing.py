"""Pack tokenised examples into training sequences of a fixed length.

Vector bin packing: every sequence has three limits at once, on tokens, on segments (pieces
of examples) and on tokens that bear loss. The sequence being filled takes, from the
waiting examples that fit, the one whose demands have the largest dot product with the room
left: what is plentiful is used first, so no limit runs out early. If none fits, an example
is cut to fill the sequence and its rest waits for the next one.

Each task packs its own rows, so nothing is shuffled. What is left at a task's end goes into
shorter sequences whose sizes are powers of two, so it needs no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.tokens import encode_text, fast_encoding, read_tokenizer
from editflow.sources.tables import read_table

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)

# Ends every document.
END_ID = 1


@dataclass
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class SequencePacker:
    """Places examples into sequences; holds at most ``waiting`` examples at a time.

    An example is ``(key, ids, prompt)``: little-endian 32-bit ids as bytes, of which the first
    ``prompt`` tokens bear no loss. A piece is ``(key, start, length, crc32, example's tokens,
    sequence number, offset)``.
    """

    def __init__(self, limits: Limits, waiting: int = 256):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.demand = np.zeros((waiting, 3))
        self.slots: list[tuple | None] = [None] * waiting
        self.free = list(range(waiting))
        self.sequence, self.used = 0, np.zeros(3)
        self.closing = False

    def _demand(self, ids: bytes, start: int, prompt: int) -> tuple[int, int, int]:
        total = len(ids) // 4
        return total - start, 1, total - max(start, prompt)

    def _put(self, slot: int, example: tuple, start: int) -> None:
        self.slots[slot] = (*example, start)
        self.demand[slot] = self._demand(example[1], start, example[2])

    def add(self, key, ids: bytes, prompt: int = 0) -> Iterator[tuple]:
        """Take in an example of at least one token; yields the pieces that found their place."""
        while not self.free:
            yield self._place()
        self._put(self.free.pop(), (key, ids, prompt), 0)

    def finish(self) -> Iterator[tuple]:
        """Place all examples that still wait; the last sequences hold a power of two of tokens."""
        self.closing = True
        while len(self.free) < len(self.slots):
            yield self._place()

    def _place(self) -> tuple:
        if self.closing and not self.used[0]:
            left = int(self.demand[:, 0].sum())
            self.limits[0] = min(self.limits[0], 1 << (left.bit_length() - 1))
        room = self.limits - self.used
        waits = self.demand[:, 1] > 0
        fits = waits & (self.demand <= room).all(axis=1)
        weight = self.demand @ (room / self.limits**2)
        slot = int(np.argmax(np.where(fits if fits.any() else waits, weight, -1.0)))
        key, ids, prompt, start = self.slots[slot]
        tokens, _, _ = self._demand(ids, start, prompt)
        without_loss = max(0, min(prompt, start + tokens) - start)
        length = int(min(tokens, room[0], without_loss + room[2]))
        if length <= 0 or room[1] < 1:
            self.sequence, self.used = self.sequence + 1, np.zeros(3)
            return self._place()
        part = ids[4 * start : 4 * (start + length)]
        piece = (key, start, length, zlib.crc32(part), len(ids) // 4, self.sequence, int(self.used[0]))
        self.used += (length, 1, max(0, length - without_loss))
        if length == tokens:
            self.slots[slot], self.demand[slot] = None, 0
            self.free.append(slot)
        else:
            self._put(slot, (key, ids, prompt), start + length)
        if self.used[0] >= self.limits[0]:
            self.sequence, self.used = self.sequence + 1, np.zeros(3)
        return piece


def pack_documents(
    docs: DataFrame, vocabulary: str, limits: Limits = Limits(), prompt_tokens: str | None = None
) -> DataFrame:
    """Tokenise every text, end it with id 1 and pack the ids; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    the single id 1. Long texts are cut over several sequences; repeated rows are packed
    again. ``sequence_id`` is unique over all tasks; pieces of a sequence lie without gaps
    from ``offset`` 0. An empty table gives no rows.

    ``prompt_tokens`` names a column with the number of tokens at the start of a text that bear no loss
    (null: none); without it, all tokens do.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = fast_encoding(vocabulary)
        packer = SequencePacker(limits)
        first = TaskContext.get().partitionId() << 40

        def frame(pieces: list[tuple]) -> pd.DataFrame:
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            out = pd.DataFrame(pieces, columns=columns)
            out["sequence_id"] += first
            return out

        for batch in batches:
            pieces: list[tuple] = []
            for doc_id, text, prompt in zip(batch["doc_id"], batch["text"], batch["prompt"]):
                ids = np.append(encode_text(encoding, text), END_ID)
                pieces += packer.add(doc_id, ids.astype("<u4").tobytes(), min(max(prompt, 0), len(ids)))
            if pieces:
                yield frame(pieces)
        if pieces := list(packer.finish()):
            yield frame(pieces)

    prompt = F.lit(0) if prompt_tokens is None else F.coalesce(F.col(prompt_tokens), F.lit(0))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), prompt.cast("long").alias("prompt"))
    return texts.mapInPandas(pack, PIECES)


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
