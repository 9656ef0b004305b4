"""A lossless coder for blocks of token ids: mixed order-0 to order-2 predictions drive a range coder.

A block is cut into up to ``LANES`` equal runs that are coded side by side, so
that every step works on whole NumPy arrays.  The runs share one adaptive
model, which starts empty in every block and learns after each step:

* order 2 predicts the id that last followed the two previous ids,
* order 1 the id that last followed the previous id,
* order 0 gives every id a share by its count so far.

The mix of the three is learned as well.  For each pair of confidences of the
two upper orders the model counts how often order 2 was right, how often only
order 1 was, and how often neither; these counts are the weights of the mix.
The range coder first codes which prediction holds, then, if none does, the id
by its order-0 share.

A coded block ends with a CRC-32 of all its bytes; ``decode_block`` refuses a
block that fails it.  Blocks do not depend on each other.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 16384
LANE_IDS = 128
MAX_ID = (1 << 19) - 1

_MAGIC = b"TIB1"
_HEADER = struct.Struct("<4sIII")
_MIX_BITS, _ID_BITS, _PAIR_BITS = 12, 20, 16
_DIGIT = np.uint64(32)
_LOW_DIGIT = np.uint64(0xFFFFFFFF)
_REFRESH = 32


class _Model:
    """The adaptive predictions; coder and decoder make the same calls in the same order.

    The tables of orders 1 and 2 hold ``4 * id + confidence``.
    """

    def __init__(self, size: int, lanes: int, decoding: bool):
        self.size, self.decoding = size, decoding
        self.counts = np.zeros(size, np.int64)
        self.recent: list[np.ndarray] = []
        self.after_one = np.zeros(size, np.uint32)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.uint32)
        self.mix = np.ones((16, 3), np.int64)
        self.last = np.zeros(lanes, np.uint32)
        self.pair = np.zeros(lanes, np.uint32)
        self.step = 0
        self._share_ids()

    def _share_ids(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        spare = (1 << _ID_BITS) - self.size
        share = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        share[0] += (1 << _ID_BITS) - int(share.sum())
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        if self.decoding:
            self.id_at = np.repeat(np.arange(self.size, dtype=np.uint32), share)

    def predict(self) -> None:
        """Look up both upper orders for every lane and the mix that their confidences call for."""
        two, one = self.after_two[self.pair], self.after_one[self.last]
        self.two, self.one = two >> np.uint32(2), one >> np.uint32(2)
        self.sure_two, self.sure_one = two & np.uint32(3), one & np.uint32(3)
        self.case = (self.sure_two << np.uint32(2)) | self.sure_one
        total = self.mix.sum(axis=1)
        spare = (1 << _MIX_BITS) - 3
        first = 1 + self.mix[:, 0] * spare // total
        second = first + 1 + self.mix[:, 1] * spare // total
        self.bounds = np.stack([np.zeros(16, np.int64), first, second, np.full(16, 1 << _MIX_BITS)], axis=1).astype(np.uint64)

    def learn(self, ids: np.ndarray, which: np.ndarray) -> None:
        self.mix += np.bincount(self.case * np.uint32(3) + which, minlength=48).reshape(16, 3)
        self.recent.append(ids)
        stored = ids << np.uint32(2)
        for table, at, guess, sure in ((self.after_two, self.pair, self.two, self.sure_two),
                                       (self.after_one, self.last, self.one, self.sure_one)):
            table[at] = stored | np.minimum(sure + np.uint32(1), np.uint32(3)) * (guess == ids)
        self.pair = ((self.last * np.uint32(0x9E3779B1)) ^ (ids * np.uint32(0x85EBCA6B))) >> np.uint32(32 - _PAIR_BITS)
        self.last = ids
        self.step += 1
        if self.step % _REFRESH == 0 or self.step & (self.step - 1) == 0:
            self._share_ids()


def _shape(n: int) -> tuple[int, int]:
    lanes = min(LANES, max(1, n // LANE_IDS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Code an array of ids from 0 to ``MAX_ID``; an empty array is a valid block."""
    n = len(ids)
    if n == 0:
        body = _HEADER.pack(_MAGIC, 0, 0, 0)
        return body + struct.pack("<I", zlib.crc32(body))
    size = int(ids.max()) + 1
    if size - 1 > MAX_ID:
        raise ValueError(f"token id {size - 1} is above {MAX_ID}")
    lanes, steps = _shape(n)
    rows = np.zeros(lanes * steps, np.uint32)
    rows[:n] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model = _Model(size, lanes, decoding=False)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, at = np.zeros((steps + 4, lanes), np.uint64), np.zeros(lanes, np.intp)

    def put(who, start, share, bits):
        unit = span[who] >> np.uint64(bits)
        before = low[who]
        after = before + unit * start
        width = unit * share
        carried = np.flatnonzero(after < before)
        if len(carried):
            lane = everyone[who][carried]
            out[at[lane] - 1, lane] += np.uint64(1)
        short = np.flatnonzero(width <= _LOW_DIGIT)
        if len(short):
            lane = everyone[who][short]
            out[at[lane], lane] = after[short] >> _DIGIT
            at[lane] += 1
            after[short] <<= _DIGIT
            width[short] <<= _DIGIT
        low[who], span[who] = after, width

    everyone = np.arange(lanes)
    for row in rows:
        model.predict()
        missed_two = model.two != row
        which = missed_two.astype(np.uint32) + (missed_two & (model.one != row))
        place = (model.case << np.uint32(2)) + which
        start = model.bounds.ravel()[place]
        put(slice(None), start, model.bounds.ravel()[place + np.uint32(1)] - start, _MIX_BITS)
        missed = np.flatnonzero(which == 2)
        if len(missed):
            put(missed, model.start[row[missed]], model.share[row[missed]], _ID_BITS)
        model.learn(row, which)
    out[at, everyone] = low >> _DIGIT
    out[at + 1, everyone] = low & _LOW_DIGIT
    at += 2
    carry = out >> _DIGIT
    while carry.any():
        out &= _LOW_DIGIT
        out[:-1] += carry[1:]
        carry = out >> _DIGIT
    digits = out.T[np.arange(len(out)) < at[:, None]].astype("<u4")
    body = _HEADER.pack(_MAGIC, n, size, lanes) + at.astype("<u4").tobytes() + digits.tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a coded block; raises ``ValueError`` if its bytes have changed."""
    body, (check,) = block[:-4], struct.unpack("<I", block[-4:])
    if len(block) < _HEADER.size + 4 or zlib.crc32(body) != check or body[:4] != _MAGIC:
        raise ValueError("damaged token block")
    _, n, size, lanes = _HEADER.unpack_from(body)
    if n == 0:
        return np.empty(0, np.uint32)
    steps = -(-n // lanes)
    lengths = np.frombuffer(body, "<u4", lanes, _HEADER.size).astype(np.intp)
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + 4 * lanes).astype(np.uint64)
    digits = np.append(digits, np.uint64(0))
    at = np.cumsum(lengths) - lengths
    code, span = (digits[at] << _DIGIT) | digits[at + 1], np.full(lanes, 2**64 - 1, np.uint64)
    at += 2
    model = _Model(size, lanes, decoding=True)
    rows = np.empty((steps, lanes), np.uint32)

    def take(who, unit, start, share):
        rest = code[who] - unit * start
        width = unit * share
        short = np.flatnonzero(width <= _LOW_DIGIT)
        if len(short):
            lane = everyone[who][short]
            rest[short] = (rest[short] << _DIGIT) | digits[at[lane]]
            at[lane] += 1
            width[short] <<= _DIGIT
        code[who], span[who] = rest, width

    everyone = np.arange(lanes)
    for step in range(steps):
        model.predict()
        unit = span >> np.uint64(_MIX_BITS)
        value = code // unit
        which = (value >= model.bounds[:, 1][model.case]).astype(np.uint32) + (value >= model.bounds[:, 2][model.case])
        place = (model.case << np.uint32(2)) + which
        start = model.bounds.ravel()[place]
        take(slice(None), unit, start, model.bounds.ravel()[place + np.uint32(1)] - start)
        row = np.where(which == 0, model.two, model.one)
        missed = np.flatnonzero(which == 2)
        if len(missed):
            unit = span[missed] >> np.uint64(_ID_BITS)
            ids = model.id_at[code[missed] // unit]
            take(missed, unit, model.start[ids], model.share[ids])
            row[missed] = ids
        rows[step] = row
        model.learn(row, which)
    return rows.T.reshape(-1)[:n]
