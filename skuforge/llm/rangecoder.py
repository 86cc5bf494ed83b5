"""Adaptive context-mixing range coder for blocks of token ids.

A block's ids lie in up to LANES columns, which are coded side by side with numpy, one id of each
column a step. All columns share one model, which starts afresh with each block and learns after
every step from the ids just coded. It mixes three predictions: how often each id came so far
(order 0), the id that last followed the previous id (order 1), and the one that last followed the
previous two (order 2). The latter two weigh as much as they have been right lately at their level
of confidence. Every column has a range coder of its own with a 64-bit interval, which puts out 32
bits whenever the interval falls below 2**32.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
STEPS = 256
WEIGHT = 64
GAIN = 24
LEVELS = 4
PAIR_BITS = 18
MOST = 1 << 25  # the sum of all counts, times WEIGHT, stays well below the smallest interval
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"TID1"
_LOW32, _32 = np.uint64(0xFFFFFFFF), np.uint64(32)


class _Model:
    def __init__(self, size: int, lanes: int):
        self.size = size
        self.counts = np.ones(size, np.int64)
        self.new: list[np.ndarray] = []
        self.last = np.zeros(lanes, np.int64)
        self.last2 = np.zeros(lanes, np.int64)
        self.followers = [np.zeros(size, np.int64), np.zeros(1 << PAIR_BITS, np.int64)]
        self.levels = [np.zeros(size, np.int8), np.zeros(1 << PAIR_BITS, np.int8)]
        self.right = np.full((2, LEVELS), 1.0)
        self.tried = np.full((2, LEVELS), 8.0)
        self._sum()

    def _sum(self) -> None:
        self.below = np.zeros(self.size + 1, np.uint64)
        np.cumsum(self.counts, out=self.below[1:].view(np.int64))
        self.all = self.below[-1]

    def predict(self, lanes: int) -> np.uint64:
        """Set the next step's predictions and weights; returns the total of all frequencies."""
        pair = (self.last2[:lanes] * 40503 + self.last[:lanes]) & ((1 << PAIR_BITS) - 1)
        self.at = [self.last[:lanes], pair]
        self.guess = [f[a] for f, a in zip(self.followers, self.at)]
        self.level = [f[a] for f, a in zip(self.levels, self.at)]
        share = (self.right / self.tried * (0.45 * WEIGHT)).astype(np.uint64)
        self.weight = [share[k][self.level[k]] for k in (0, 1)]
        self.rest = np.uint64(WEIGHT) - self.weight[0] - self.weight[1]
        self.parts = [w * self.all for w in self.weight]
        return self.all * np.uint64(WEIGHT)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's share of the total begins, and its size."""
        low, high = self.below[ids], self.below[ids + 1]
        begin, size = self.rest * low, self.rest * (high - low)
        for guess, part in zip(self.guess, self.parts):
            begin += part * (guess < ids)
            size += part * (guess == ids)
        return begin, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose share holds each value."""
        found, left = np.full(len(value), -1), value.copy()
        for guess, part in zip(self.guess, self.parts):
            begin, size = self.interval(guess)
            found = np.where((value >= begin) & (value - begin < size), guess, found)
            left -= part * (value >= begin)
        open_ = np.flatnonzero(found < 0)
        found[open_] = np.searchsorted(self.below, left[open_] // self.rest[open_], side="right") - 1
        return found

    def learn(self, ids: np.ndarray, step: int) -> None:
        for k in (0, 1):
            hit = self.guess[k] == ids
            self.tried[k] += np.bincount(self.level[k], minlength=LEVELS)
            self.right[k] += np.bincount(self.level[k][hit], minlength=LEVELS)
            self.levels[k][self.at[k]] = np.where(hit, np.minimum(self.level[k] + 1, LEVELS - 1), 0)
            self.followers[k][self.at[k]] = ids
        self.last2[: len(ids)] = self.last[: len(ids)]
        self.last[: len(ids)] = ids
        self.new.append(ids)
        if step < 4 or step % 8 == 0:
            self.counts += GAIN * np.bincount(np.concatenate(self.new), minlength=self.size)
            self.new = []
            if self.counts.sum() > MOST:
                self.counts = (self.counts + 1) >> 1
            self._sum()


def _settle(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut intervals under 2**32 that cross a multiple of 2**32 to their larger side."""
    room = (_LOW32 - (low & _LOW32)) + np.uint64(1)
    above = size > room
    upper = above & (size - np.minimum(size, room) > room)
    return np.where(upper, low + room, low), np.where(upper, size - room, np.minimum(size, room))


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, -(-n // STEPS)))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block: a header with the ids' number, range and crc32, then the coded ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n, vocabulary = len(ids), int(ids.max()) + 1 if len(ids) else 1
    lanes, steps = _shape(n)
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    lane_of, words = [], []
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    for step in range(steps):
        k = -(-(n - step) // steps)  # columns that have an id here
        total = model.predict(k)
        begin, share = model.interval(table[step, :k])
        unit = size[:k] // total
        low[:k] += unit * begin
        size[:k] = unit * share
        full = np.flatnonzero(size[:k] <= _LOW32)
        if len(full):
            start, room = _settle(low[full], size[full])
            lane_of.append(full)
            words.append((start >> _32).astype("<u4"))
            low[full], size[full] = start << _32, room << _32
        model.learn(table[step, :k], step)
    if n:
        lane_of.append(np.arange(lanes))
        words.append(((low >> _32) + ((low & _LOW32) > 0)).astype("<u4"))
    lane = np.concatenate(lane_of) if n else np.zeros(0, np.int64)
    order = np.argsort(lane, kind="stable")
    lengths = np.bincount(lane, minlength=lanes).astype("<u2")
    body = lengths.tobytes() + (np.concatenate(words)[order].tobytes() if n else b"")
    return _HEADER.pack(_MAGIC, n, vocabulary, zlib.crc32(ids.tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block as unsigned 32-bit integers. Raises ValueError if the block is damaged."""
    magic, n, vocabulary, checksum, body_sum = _HEADER.unpack_from(block)
    if magic != _MAGIC or zlib.crc32(block[_HEADER.size :]) != body_sum:
        raise ValueError("damaged block of token ids")
    lanes, steps = _shape(n)
    lengths = np.frombuffer(block, "<u2", lanes, _HEADER.size).astype(np.int64)
    words = np.r_[np.frombuffer(block, "<u4", -1, _HEADER.size + 2 * lanes), np.zeros(1, "<u4")].astype(np.uint64)
    ends = np.cumsum(lengths)
    at = ends - lengths

    def read(which: np.ndarray) -> np.ndarray:
        found = words[np.where(at[which] < ends[which], at[which], len(words) - 1)]
        at[which] += 1
        return found

    every = np.arange(lanes)
    code = (read(every) << _32) | read(every)
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    table = np.zeros((steps, lanes), "<u4")
    for step in range(steps if n else 0):
        k = -(-(n - step) // steps)
        total = model.predict(k)
        unit = size[:k] // total
        ids = model.find(np.minimum((code[:k] - low[:k]) // unit, total - np.uint64(1)))
        begin, share = model.interval(ids)
        low[:k] += unit * begin
        size[:k] = unit * share
        full = np.flatnonzero(size[:k] <= _LOW32)
        if len(full):
            start, room = _settle(low[full], size[full])
            low[full], size[full] = start << _32, room << _32
            code[full] = (code[full] << _32) | read(full)
        table[step, :k] = ids
        model.learn(ids, step)
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("damaged block of token ids")
    return ids
