"""Simple-8b coding: ids packed into 64-bit words, as many to a word as their widths allow.

The top 4 bits of a word are a selector: how many ids follow, and how wide each
is.  Selector 0 is an escape, whose word holds the place of an id too wide for 60
bits in a list beside the words.  Ids are cut into blocks of ``BLOCK``, and every
block begins with a word of its own whose place is kept, so blocks can be read
alone, and are written and read side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
#: Ids to a word and bits to an id, by selector.  Selector 1 is a run of zeros.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD = np.uint64(2**60 - 1)


@dataclass(frozen=True)
class Packed:
    """``n`` ids as ``words``; ``blocks`` says where each block's words begin, ``escaped`` holds the widest ids."""

    n: int
    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs, or one more near powers of two above 2**53."""
    return np.frexp(ids.astype(np.float64))[1].astype(np.uint8)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For every place in every block (a row each), the selector that takes the most ids from there."""
    best = np.where(widths > 60, 0, 15).astype(np.uint8)
    reach, size = widths, 1
    for selector in range(14, 0, -1):
        count = int(COUNTS[selector])
        # Greatest width among the next ``count`` ids, from two shorter runs that overlap.
        while size < count:
            step = min(size, count - size)
            longer = np.full_like(reach, 255)
            np.maximum(reach[:, :-step], reach[:, step:], out=longer[:, :-step])
            reach, size = longer, size + step
        np.copyto(best, np.uint8(selector), where=reach <= WIDTHS[selector])
    return best


def encode(ids: np.ndarray) -> Packed:
    """Pack non-negative ids of up to 64 bits."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n, rows = len(ids), -(-len(ids) // BLOCK)
    # What stands behind a block's last id is too wide for any selector, so no word reaches over the end.
    widths = np.full((rows, BLOCK + 1), 255, np.uint8)
    for lo in range(0, rows, 256):
        part = ids[lo * BLOCK : (lo + 256) * BLOCK]
        full = len(part) // BLOCK
        widths[lo : lo + full, :BLOCK] = _widths(part[: full * BLOCK]).reshape(-1, BLOCK)
        if full * BLOCK < len(part):
            widths[lo + full, : len(part) - full * BLOCK] = _widths(part[full * BLOCK :])
    selectors = _selectors(widths)
    # All blocks take one word at a time, side by side.
    begins = np.zeros((rows, BLOCK + 1), bool)
    row, at = np.arange(rows), np.zeros(rows, np.int64)
    ends = np.minimum(BLOCK, n - np.arange(rows) * BLOCK)
    while len(row):
        begins[row, at] = True
        at = at + COUNTS[selectors[row, at]]
        going = at < ends[row]
        row, at = row[going], at[going]
    blocks = np.concatenate([[0], np.cumsum(begins.sum(1))])[:-1]
    selector = selectors[begins]
    row, column = np.nonzero(begins)
    first = row * BLOCK + column
    words = selector.astype(np.uint64) << np.uint64(60)
    wide = np.flatnonzero(selector == 0)
    words[wide] |= np.arange(len(wide), dtype=np.uint64)
    for s in range(2, 16):
        at = np.flatnonzero(selector == s)
        if len(at):
            payload = np.zeros(len(at), np.uint64)
            for k in range(COUNTS[s]):
                payload |= ids[first[at] + k] << np.uint64(k * WIDTHS[s])
            words[at] |= payload
    return Packed(n, words, blocks.astype(np.uint32), ids[first[wide]])


def decode(packed: Packed) -> np.ndarray:
    """All ids."""
    selector = (packed.words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    out = np.zeros(packed.n, np.uint64)
    payload = packed.words & _PAYLOAD
    wide = selector == 0
    out[first[wide]] = packed.escaped[payload[wide].astype(np.int64)]
    for s in range(2, 16):
        at = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(at) else 0):
            out[first[at] + k] = payload[at] >> np.uint64(k * WIDTHS[s]) & mask
    return out


def decode_range(packed: Packed, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to before ``end``, unpacking only the blocks that hold them."""
    start, end = max(start, 0), min(end, packed.n)
    if start >= end:
        return np.zeros(0, np.uint64)
    lo, hi = start // BLOCK, -(-end // BLOCK)
    words = packed.words[packed.blocks[lo] : packed.blocks[hi] if hi < len(packed.blocks) else None]
    part = Packed(min(hi * BLOCK, packed.n) - lo * BLOCK, words, packed.blocks[lo:hi], packed.escaped)
    return decode(part)[start - lo * BLOCK : end - lo * BLOCK]
