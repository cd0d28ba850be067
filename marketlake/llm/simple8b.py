"""Simple-8b coding: small integers packed into 64-bit words.

The top four bits of a word select how many integers it holds and how wide they are; the other 60
bits hold them, the first in the lowest bits. Integers of 2**60 and more are escaped: their word
holds an index into a list of raw values. ``FRAME`` integers start at a recorded word, so a reader
can decode any part of a block with array operations and without reading what comes before.
"""

from __future__ import annotations

import numpy as np

# Integers per word by selector; selector 0 marks an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = 60 // COUNTS
FRAME = 4096


def pack(values: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """(packed words, word offset of each frame, raw values of the escapes)."""
    n = len(values)
    frames = -(-n // FRAME)
    # Frames side by side with zeros behind them: a word at a frame's end may hold fewer integers.
    kind = np.min_scalar_type(values.max()) if n else np.uint8
    held = np.zeros((frames, FRAME + COUNTS.max()), kind)
    held[:, :FRAME].flat[:n] = values
    # The bits in use among the next integers, as more and more of them are taken together.
    bits, taken = held[:, :FRAME].copy(), 1
    best = np.full((frames, FRAME), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, 0, -1):
        while taken < COUNTS[selector]:
            bits |= held[:, taken:taken + FRAME]
            taken += 1
        if WIDTHS[selector] >= 8 * bits.itemsize:
            best.fill(selector)
            continue
        fits = bits < 1 << int(WIDTHS[selector])
        if not fits.any():
            break
        np.copyto(best, selector, where=fits)
    starts, offsets = [], []
    for frame in range(frames):
        offsets.append(len(starts))
        steps = COUNTS.astype(np.uint8)[best[frame]].tobytes()
        i, end, base = 0, min(FRAME, n - frame * FRAME), frame * held.shape[1]
        while i < end:
            starts.append(base + i)
            i += steps[i]
    start = np.array(starts, np.int64)
    chosen = best[start // held.shape[1], start % held.shape[1]].astype(np.int64)
    flat, words = held.ravel(), chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[rows] |= flat[start[rows] + k].astype(np.uint64) << np.uint64(k * WIDTHS[selector])
    large = np.flatnonzero(flat[start] >> 60) if flat.dtype == np.uint64 else []
    words[large] = np.arange(len(large), dtype=np.uint64)
    return words.astype("<u8").tobytes(), offsets, flat[start[large]].tolist() if len(large) else []


def unpack(packed: bytes, offsets: list[int], raw: list[int], n: int, start: int = 0) -> np.ndarray:
    """``n`` values from position ``start`` on."""
    if n <= 0:
        return np.zeros(0, np.uint64)
    first, last = start // FRAME, (start + n - 1) // FRAME
    words = np.frombuffer(packed, "<u8")
    begins = np.array([*offsets, len(words)])[first:last + 2]
    words = words[begins[0]:begins[-1]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # Frames are laid out side by side, as in packing, so that what a last word holds too much does no harm.
    ends = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    frame = np.repeat(np.arange(last - first + 1), np.diff(begins))
    out = np.zeros((last - first + 1, FRAME + COUNTS.max()), np.uint64)
    place = ends[:-1] - ends[begins[:-1] - begins[0]][frame] + frame * out.shape[1]
    flat, body = out.reshape(-1), words & np.uint64((1 << 60) - 1)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == 0:
            flat[place[rows]] = np.array(raw, np.uint64)[body[rows].astype(np.int64)]
            continue
        mask, width = np.uint64((1 << int(WIDTHS[selector])) - 1), int(WIDTHS[selector])
        for k in range(COUNTS[selector]):
            flat[place[rows] + k] = body[rows] >> np.uint64(k * width) & mask
    return out[:, :FRAME].reshape(-1)[start - first * FRAME:][:n]
