"""Work on many stretches of one byte string at once, with NumPy.

A stretch is given by where it starts and ends in the string. Runs of words are stretches of a
text whose words are joined by single spaces, so they need no strings of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are worked on together until they have so many bytes; a longer text is worked on alone.
BATCH_BYTES = 2**20

# The five multipliers of XXH64.
PRIMES = np.array([
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
], np.uint64)


def _checksum_tables() -> list[np.ndarray]:
    """By how much each pair of bytes in a group of eight changes a CRC-32, for all values of the pair."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    followed = [one]  # by 0, 1, 2, ... bytes of zeros
    for _ in range(7):
        followed.append(one[followed[-1] & 255] ^ (followed[-1] >> np.uint32(8)))
    return [(followed[i - 1][:, None] ^ followed[i]).ravel() for i in (7, 5, 3, 1)]


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate 64-bit values to the left."""
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


CHECKSUM_TABLES = _checksum_tables()


class Buffer:
    """A byte string whose 8, 4 or 1 bytes can be read at many places at once."""

    def __init__(self, data: bytes):
        self.data, padded = data, data + bytes(8)
        size = len(data) + 1
        self.eight = np.ndarray(size, "<u8", padded, strides=(1,))
        self.four = np.ndarray(size, "<u4", padded, strides=(1,))
        self.one = np.frombuffer(padded, np.uint8)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """XXH64 of every stretch."""
        p1, p2, p3, p4, p5 = PRIMES
        at, left = starts.copy(), ends - starts
        sizes, seed = left.astype(np.uint64), np.uint64(seed)
        with np.errstate(over="ignore"):
            found = np.full(len(at), seed + p5)
            long = np.flatnonzero(left >= 32)
            if len(long):
                found[long], at[long] = self._stripes(at[long], left[long] // 32, seed), at[long] + left[long] // 32 * 32
                left = left % 32
            found += sizes
            for _ in range(3):
                more = np.flatnonzero(left >= 8)
                if not len(more):
                    break
                value = found[more] ^ (_turn(self.eight[at[more]] * p2, 31) * p1)
                found[more] = _turn(value, 27) * p1 + p4
                at[more] += 8
                left[more] -= 8
            more = np.flatnonzero(left >= 4)
            value = found[more] ^ (self.four[at[more]].astype(np.uint64) * p1)
            found[more] = _turn(value, 23) * p2 + p3
            at[more] += 4
            left[more] -= 4
            for i in range(3):
                more = np.flatnonzero(left > i)
                value = found[more] ^ (self.one[at[more] + i].astype(np.uint64) * p5)
                found[more] = _turn(value, 11) * p1
            found = (found ^ (found >> np.uint64(33))) * p2
            found = (found ^ (found >> np.uint64(29))) * p3
            return found ^ (found >> np.uint64(32))

    def _stripes(self, at: np.ndarray, stripes: np.ndarray, seed: np.uint64) -> np.ndarray:
        """The state of XXH64 after the full 32-byte stripes of stretches that have one."""
        p1, p2, _, p4, _ = PRIMES
        lanes = [np.full(len(at), start) for start in (seed + p1 + p2, seed + p2, seed, seed - p1)]
        for done in range(int(stripes.max())):
            more = np.flatnonzero(stripes > done)
            for i, lane in enumerate(lanes):
                value = self.eight[at[more] + 32 * done + 8 * i]
                lane[more] = _turn(lane[more] + value * p2, 31) * p1
        found = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            found = (found ^ (_turn(lane * p2, 31) * p1)) * p1 + p4
        return found

    def checksums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC-32 of every stretch."""
        found = np.full(len(starts), 0xFFFFFFFF, np.uint64)
        waiting, at, left = np.arange(len(starts)), starts, ends - starts
        while len(waiting := waiting[more := left > 0]):
            at, left = at[more], left[more]
            before = found[waiting]
            # Fewer than eight bytes are moved to the end of the group; zeros before them change nothing.
            short = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
            group = (self.eight[at] ^ before) << short
            after = np.where(short > 0, before >> (np.uint64(64) - short), np.uint64(0))
            for i, table in enumerate(CHECKSUM_TABLES):
                after ^= table[(group >> np.uint64(16 * i)) & np.uint64(0xFFFF)]
            found[waiting] = after
            at, left = at + 8, left - 8
        return found ^ np.uint64(0xFFFFFFFF)

    def equal(self, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the bytes from ``starts`` on equal those from ``others`` on, ``sizes`` bytes each."""
        same = np.ones(len(starts), bool)
        waiting, done = np.arange(len(starts)), 0
        while len(waiting):
            left = sizes[waiting] - done
            differing = self.eight[starts[waiting] + done] ^ self.eight[others[waiting] + done]
            unused = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
            equal = (differing << unused) == 0
            same[waiting[~equal]] = False
            waiting, done = waiting[equal & (left > 8)], done + 8
        return same


class Words:
    """The words of several texts in one buffer, joined by single spaces.

    ``separate`` maps every byte to what stands for it in a word, and bytes between words to
    a space. ``counts`` has the number of words of each text, ``starts`` and ``ends`` are the words' places.
    """

    def __init__(self, texts: list[bytes], separate: bytes):
        joined = np.frombuffer(b" ".join(texts).translate(separate), np.uint8)
        space = joined == 32
        after_space = np.r_[True, space[:-1]] if len(space) else space
        sizes = np.array([len(text) + 1 for text in texts])
        bounds = np.searchsorted(np.flatnonzero(after_space & ~space), np.r_[0, np.cumsum(sizes)])
        self.counts = np.diff(bounds)
        self.buffer = Buffer(joined[~(space & after_space)].tobytes())
        gaps = np.flatnonzero(self.buffer.one[: len(self.buffer.data)] == 32)
        self.starts = np.r_[0, gaps + 1][: bounds[-1]]
        self.ends = np.r_[gaps, len(self.buffer.data)][: bounds[-1]]


def in_batches(texts: Iterable[str | None], separate: bytes) -> Iterator[Words]:
    """The words of ``texts``, a bounded number of bytes (or one text) at a time; null is empty."""
    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode())
        size += len(waiting[-1])
        if size >= BATCH_BYTES:
            yield Words(waiting, separate)
            waiting, size = [], 0
    if waiting:
        yield Words(waiting, separate)
