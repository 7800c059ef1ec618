"""Adaptive range coding of token ids, many interleaved lanes of a block at a time.

A block is cut into lanes, contiguous runs of its ids. All lanes take one step together and share one
adaptive model, so that every step is a handful of array operations. For each id the coder first
says whether the model's order-2 guess (what last followed the two ids before) or its order-1 guess
(what last followed the id before) is right, with odds that adapt to how reliable such guesses were;
else it codes the id by its frequency in the block so far (order 0). Nothing outlives a block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, vocabulary size, crc32 of the ids, crc32 of the code
MAX_LANES = 4096
MIN_STEPS = 64
EVENT_BITS = 12
ID_BITS = 20
PAIR_BITS = 18
DIGIT = 16
TOP = 48  # low end and width of a lane's interval stay within this many bits
BOTTOM = np.uint64(1 << (TOP - DIGIT))
SHIFT = np.uint64(TOP - DIGIT)
REST = np.uint64((1 << (TOP - DIGIT)) - 1)
U16 = np.uint64(DIGIT)
# What trust from 0 to 3 changes by after a wrong guess, then after a right one. Untrusted wrong guesses are replaced.
REPLACED = 9
CHANGE = np.array([REPLACED, -1, -1, -1, 1, 1, 1, 0], dtype=np.int32)
FOUR = np.int32(4)


class Model:
    """What the ids of a block so far say about the next ones."""

    def __init__(self, vocabulary: int, lanes: int):
        if vocabulary > 1 << (ID_BITS - 1):
            raise ValueError(f"ids must be below {1 << (ID_BITS - 1)}")
        self.vocabulary = vocabulary
        # A guess and, in the two lowest bits, how far it is to be trusted.
        self.after_one = np.zeros(vocabulary, dtype=np.int32)
        self.after_two = np.zeros(1 << PAIR_BITS, dtype=np.int32)
        self.events = np.tile(np.array([8, 8, 32], dtype=np.int64), (32, 1))
        self.counts = np.zeros(vocabulary, dtype=np.int64)
        self.seen: list[np.ndarray] = []
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        self.step = 0
        self._reweigh()

    def _reweigh(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen.clear()
        free = (1 << ID_BITS) - self.vocabulary
        widths = 1 + self.counts * free // max(int(self.counts.sum()), 1)
        self.widths, self.starts = widths.astype(np.uint64), (np.cumsum(widths) - widths).astype(np.uint64)
        self._slots = None

    def id_at(self, slots: np.ndarray) -> np.ndarray:
        if self._slots is None:
            # As small as the ids allow, so that it stays in the processor's cache.
            ids = np.arange(self.vocabulary, dtype=np.uint16 if self.vocabulary <= 1 << 16 else np.int32)
            self._slots = np.repeat(ids, self.widths.astype(np.int64))
        return self._slots.take(slots).astype(np.int64)

    def guess(self, lanes: int) -> None:
        """Look up the guesses for the first ``lanes`` lanes and the odds of each event."""
        last = self.last[:lanes]
        self.pair = (last * 40503 + self.before[:lanes] * 2654435761 >> 7) & ((1 << PAIR_BITS) - 1)
        self.known_one, self.known_two = self.after_one.take(last), self.after_two.take(self.pair)
        self.one, self.two = self.known_one >> 2, self.known_two >> 2
        self.trust_one, self.trust_two = self.known_one & 3, self.known_two & 3
        # Where a state's three events begin in the tables below.
        self.state = ((self.one == self.two) * np.int64(16) + (self.trust_two * 4 + self.trust_one)) * 3
        widths = 1 + self.events * ((1 << EVENT_BITS) - 3) // self.events.sum(axis=1, keepdims=True)
        self.event_widths = widths.astype(np.uint64).ravel()
        self.event_starts = (np.cumsum(widths, axis=1) - widths).astype(np.uint64).ravel()

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        """Take in the ids that followed; ``event`` is the place of each lane's event in the tables."""
        last = self.last[:len(ids)]
        self.events += np.bincount(event, minlength=96).reshape(32, 3)
        self.events[self.events.sum(axis=1) > 1 << 16] //= 2
        np.maximum(self.events, 1, out=self.events)
        new = ids.astype(np.int32)
        for table, place, known, guess, trust in (
                (self.after_one, last, self.known_one, self.one, self.trust_one),
                (self.after_two, self.pair, self.known_two, self.two, self.trust_two)):
            change = CHANGE.take(trust + (guess == new) * FOUR)
            table[place] = np.where(change == REPLACED, new << 2, known + change)
        self.seen.append(ids)
        self.before[:len(ids)] = last
        self.last[:len(ids)] = ids
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 64 == 0:
            self._reweigh()


def _lanes(count: int) -> tuple[int, int]:
    """Number of lanes for so many ids, and steps of the longest; later lanes may be one step shorter."""
    lanes = min(MAX_LANES, max(1, count // MIN_STEPS))
    return lanes, -(-count // lanes)


def _spans(count: int, lanes: int) -> np.ndarray:
    """Start of each lane and the end of the last; the longer lanes come first."""
    short, longer = divmod(count, lanes)
    return np.arange(lanes + 1) * short + np.minimum(np.arange(lanes + 1), longer)


def _below_bottom(width: np.ndarray, where: np.ndarray | slice) -> np.ndarray:
    """The lanes among some, or among the first ones, whose interval has become too narrow."""
    small = np.flatnonzero(width[where] < BOTTOM)
    return small if isinstance(where, slice) else where.take(small)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One self-contained, checksummed block that holds ``ids``."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    count = len(ids)
    lanes, steps = _lanes(count)
    spans = _spans(count, lanes)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 1 << TOP, dtype=np.uint64)
    model = Model(vocabulary, lanes)
    digits: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def narrow(where: np.ndarray | slice, start: np.ndarray, share: np.ndarray, bits: int, shifts: int) -> None:
        unit = width[where] >> np.uint64(bits)
        low[where] += unit * start
        width[where] = unit * share
        for _ in range(shifts):
            small = _below_bottom(width, where)
            if len(small):
                digits.append((low[small] >> SHIFT).astype(np.int64))
                owners.append(small)
                low[small] = (low[small] & REST) << U16
                width[small] <<= U16

    everyone = np.arange(lanes)
    for step in range(steps):
        active = min(lanes, count - step * lanes)
        now = ids.take(spans[:active] + step).astype(np.int64)
        model.guess(active)
        wrong = now != model.two
        missed = np.flatnonzero(wrong & (now != model.one))
        event = model.state + wrong
        event[missed] += 1
        narrow(slice(active), model.event_starts.take(event), model.event_widths.take(event), EVENT_BITS, 1)
        coded = now.take(missed)
        narrow(missed, model.starts.take(coded), model.widths.take(coded), ID_BITS, 2)
        model.learn(now, event)
    for _ in range(TOP // DIGIT):
        digits.append((low >> SHIFT).astype(np.int64))
        owners.append(everyone)
        low = (low & REST) << U16

    owner = np.concatenate(owners)
    code = np.concatenate(digits)[np.argsort(owner.astype(np.uint16), kind="stable")]
    while (over := np.flatnonzero(code >> DIGIT)).size:  # carries go to the digit before
        carry = code[over] >> DIGIT
        code[over] &= (1 << DIGIT) - 1
        code[over - 1] += carry
    payload = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + code.astype("<u2").tobytes()
    return HEADER.pack(MAGIC, count, lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(payload)) + payload


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers; an error if the block is damaged."""
    magic, count, lanes, vocabulary, ids_crc, code_crc = HEADER.unpack_from(block)
    payload = memoryview(block)[HEADER.size:]
    if magic != MAGIC or zlib.crc32(payload) != code_crc:
        raise ValueError("damaged block of token ids")
    lengths = np.frombuffer(payload, dtype="<u4", count=lanes).astype(np.int64)
    code = np.append(np.frombuffer(payload, dtype="<u2", offset=4 * lanes), np.uint16(0))
    spans = _spans(count, lanes)
    at = np.cumsum(lengths) - lengths
    value = np.zeros(lanes, dtype=np.uint64)
    for _ in range(TOP // DIGIT):
        value = value << U16 | code[at]
        at += 1
    width = np.full(lanes, 1 << TOP, dtype=np.uint64)
    model = Model(vocabulary, lanes)
    ids = np.empty(count, dtype="<u4")

    def narrow(where: np.ndarray | slice, unit: np.ndarray, start: np.ndarray, share: np.ndarray, shifts: int) -> None:
        value[where] -= unit * start
        width[where] = unit * share
        for _ in range(shifts):
            small = _below_bottom(width, where)
            if len(small):
                place = at.take(small)
                value[small] = value.take(small) << U16 | code.take(place)
                width[small] <<= U16
                at[small] = place + 1

    for step in range(-(-count // lanes)):
        active = min(lanes, count - step * lanes)
        model.guess(active)
        unit = width[:active] >> np.uint64(EVENT_BITS)
        # The event whose part of the interval holds the value; products are cheaper than a division.
        wrong = value[:active] >= unit * model.event_starts.take(model.state + 1)
        both = value[:active] >= unit * model.event_starts.take(model.state + 2)
        event = model.state + wrong + both
        narrow(slice(active), unit, model.event_starts.take(event), model.event_widths.take(event), 1)
        now = np.where(wrong, model.one, model.two)
        missed = np.flatnonzero(both)
        unit = width.take(missed) >> np.uint64(ID_BITS)
        coded = model.id_at((value.take(missed) // unit).astype(np.int64))
        now[missed] = coded
        narrow(missed, unit, model.starts.take(coded), model.widths.take(coded), 2)
        ids[spans[:active] + step] = now
        model.learn(now, event)
    if zlib.crc32(ids.tobytes()) != ids_crc:
        raise ValueError("token ids do not match their checksum")
    return ids
