"""Lossless coding of token ids by mixed context predictions and arithmetic coding.

Blocks of ids are coded independently, each from a fresh model, and all blocks of a batch advance one id at a
time together, so every step is a few numpy operations over all of them.  What blocks may share are the counts of
single ids, which are stored once beside them.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: All probabilities are parts of 2**26; the coder's range stays above 2**31.
BITS = 26
TOTAL = 1 << BITS
#: Share left to the order-0 prediction at least: 1 in 32, so that every id can be coded.
SPIKES = TOTAL - (TOTAL >> 5)
#: Ids below 65,536 share 2**20 parts by their counts.
PARTS = 20
LONGEST = 1024
#: Contexts that a block tells apart in each order.
_SLOTS = 512
#: Without counts, all ids are equally likely.
EVEN = np.arange(0, (1 << PARTS) + 1, 1 << PARTS - 16)


def short_counts(ids: np.ndarray) -> bytes:
    """How often each id occurs, to three binary digits, one byte for each id."""
    counts = np.bincount(ids.reshape(-1), minlength=1 << 16)
    zeros = np.maximum(np.frexp(counts)[1] - 3, 0)
    return (zeros * 8 + (counts >> zeros)).astype(np.uint8).tobytes()


def shares(counts: bytes) -> np.ndarray:
    """Where each id's share of the parts starts, and the end of the last; ids that don't occur have none."""
    short = np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
    weights = (short & 7) << (short >> 3)
    own = weights * ((1 << PARTS) - np.count_nonzero(weights)) // weights.sum() + (weights > 0)
    own[own.argmax()] += (1 << PARTS) - own.sum()
    return np.concatenate([[0], np.cumsum(own)])


class Mixture:
    """The next id's distribution in each block: P = a * [order-2 guess] + b * [order-1 guess] + rest * order-0.

    Orders 1 and 2 guess the id that last followed the same one or two ids.  How far a guess is trusted adapts to how often
    such guesses have been right, apart for guesses that agree and for those of contexts that are new.  Order 0 goes by the
    shares of single ids.
    """

    def __init__(self, blocks: int, starts: np.ndarray = EVEN):
        self.starts, self.rows = starts, np.arange(blocks) * _SLOTS
        self.states = np.arange(blocks) * 4
        self.guesses = [np.zeros(blocks * _SLOTS, dtype=np.uint16) for _ in range(2)]
        self.trust = [np.full(blocks * 4, 8_192, dtype=np.int64) for _ in range(2)]
        self.last = [np.zeros(blocks, dtype=np.int64), np.zeros(blocks, dtype=np.int64)]

    @cached_property
    def owners(self) -> np.ndarray:
        """The id that each part belongs to."""
        return np.repeat(np.arange(1 << 16, dtype=np.uint16), np.diff(self.starts))

    def predict(self) -> None:
        one, two = self.last
        one = one * 40_503
        self.slots = [self.rows + (one >> 4 & _SLOTS - 1), self.rows + (one + two * 30_011 >> 3 & _SLOTS - 1)]
        first, second = [g.take(s) for g, s in zip(self.guesses, self.slots)]
        self.known = self.states + (first == second) + 2 * (second != 0)
        self.guess = [first.astype(np.int64), second.astype(np.int64)]
        self.trusted = [t.take(self.known) for t in self.trust]
        mass = SPIKES * self.trusted[1] >> 16
        self.mass = [(SPIKES - mass) * self.trusted[0] >> 16, mass]
        self.rest = TOTAL - self.mass[0] - mass

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the range."""
        start = self.starts.take(ids) * self.rest >> PARTS
        width = (self.starts.take(ids + 1) * self.rest >> PARTS) - start
        for guess, mass in zip(self.guess, self.mass):
            start += mass * (guess < ids)
            width += mass * (guess == ids)
        return start, width

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose part of the range holds each point: a guess's extra part lies before its order-0 part."""
        (one, two), (first, second) = self.guess, self.mass
        ordered = one <= two
        into_one = point - (self.starts.take(one) * self.rest >> PARTS) - second * ~ordered
        into_two = point - (self.starts.take(two) * self.rest >> PARTS) - first * ordered
        behind_one, behind_two = into_one >= first, into_two >= second
        plain = point - first * behind_one - second * behind_two
        # floating-point quotients are exact here: dividends stay below 2**47 and divisors below 2**27
        part = (((plain + 1 << PARTS) - 1) / self.rest).astype(np.int64)
        found = self.owners.take(part, mode="clip").astype(np.int64)
        np.copyto(found, one, where=(into_one >= 0) & ~behind_one)
        np.copyto(found, two, where=(into_two >= 0) & ~behind_two)
        return found

    def learn(self, ids: np.ndarray) -> None:
        for guesses, slots, guess, trust, trusted in zip(self.guesses, self.slots, self.guess, self.trust, self.trusted):
            trust[self.known] = trusted + ((guess == ids) * 65_000 - trusted >> 4)
            guesses[slots] = ids
        self.last = [ids, self.last[0]]


def _narrowed(low: np.ndarray, span: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take a part of the range; also says which blocks have their upper 32 bits settled.

    Where a small range lies across a boundary of the upper bits, it is cut off there, so no carry can ever reach them.
    """
    unit = span >> np.uint64(BITS)
    low, span = low + unit * start.view(np.uint64), unit * width.view(np.uint64)
    settled = (low ^ (low + span)) < np.uint64(1 << 32)
    across = (span < np.uint64(1 << 31)) > settled
    if across.any():
        span = np.where(across, (~low + np.uint64(1)) & np.uint64((1 << 31) - 1), span)
        settled |= across
    return low, span, np.flatnonzero(settled)


def encode(ids: np.ndarray, starts: np.ndarray = EVEN) -> list[bytes]:
    """Code each row of ``ids`` (blocks x length, values below 65,536 that have a share in ``starts``) on its own."""
    blocks, length = ids.shape
    model, words = Mixture(blocks, starts), np.zeros((blocks, length + 3), dtype="<u4")
    flat, first = words.reshape(-1), np.arange(blocks) * (length + 3)
    low, span, at = np.zeros(blocks, dtype=np.uint64), np.full(blocks, (1 << 64) - 1, dtype=np.uint64), first.copy()
    for column in np.ascontiguousarray(ids.T):
        column = column.astype(np.int64)
        model.predict()
        low, span, out = _narrowed(low, span, *model.interval(column))
        own, place = low[out], at[out]
        flat[place] = own >> np.uint64(32)
        at[out] = place + 1
        low[out] = own << np.uint64(32)
        span[out] <<= np.uint64(32)
        model.learn(column)
    flat[at], flat[at + 1] = low >> np.uint64(32), low & np.uint64(0xFFFFFFFF)
    return [row[:n + 2].tobytes() for row, n in zip(words, at - first)]


def decode(payloads: list[bytes], length: int, starts: np.ndarray = EVEN) -> np.ndarray:
    """The ids of each payload (blocks x length), coded with the same ``starts``."""
    blocks = len(payloads)
    words = np.zeros((blocks, max(map(len, payloads)) // 4 + length // 512 + 2), dtype="<u4")
    for row, payload in zip(words, payloads):
        row[:len(payload) // 4] = np.frombuffer(payload, dtype="<u4")
    model, ids = Mixture(blocks, starts), np.empty((length, blocks), dtype=np.int32)
    flat, at = words.reshape(-1), np.arange(blocks) * words.shape[1] + 2
    low, span = np.zeros(blocks, dtype=np.uint64), np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
    code = words[:, 0].astype(np.uint64) << np.uint64(32) | words[:, 1]
    for step in range(length):
        model.predict()
        point = np.minimum((code - low) // (span >> np.uint64(BITS)), np.uint64(TOTAL - 1)).view(np.int64)
        ids[step] = found = model.find(point)
        low, span, out = _narrowed(low, span, *model.interval(found))
        place = at[out]
        code[out] = code[out] << np.uint64(32) | flat[place]
        at[out] = place + 1
        low[out] <<= np.uint64(32)
        span[out] <<= np.uint64(32)
        model.learn(found)
    return ids.T
