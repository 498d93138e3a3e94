"""Static range asymmetric numeral system over token ids, vectorised over blocks and lanes.

All blocks of a segment share one frequency table but carry their own state, so each can be
decoded alone. Within a block, ``LANES`` interleaved states take turns: lane ``i`` codes ids
``i``, ``i + LANES``, and so on. Every ``CHECKPOINT_STEPS`` steps the lane states and the read
position are kept, so that decoding can also start there.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 256
BLOCK_IDS = 1 << 18
CHECKPOINT_STEPS = 256
#: Frequencies of a table sum to 2 ** TABLE_BITS.
TABLE_BITS = 20
LOWEST = np.uint64(1 << 31)


@dataclass
class Block:
    n_ids: int
    payload: bytes  # little-endian unsigned 32-bit words in decoding order
    checkpoints: bytes  # per checkpoint: read position, then LANES states, unsigned 64-bit
    checksum: int  # CRC-32 of checkpoints and payload


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, ascending, and their scaled frequencies, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols].astype(np.int64)
    total = 1 << TABLE_BITS
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct ids in a segment")
    scaled = 1 + counts * (total - len(symbols)) // counts.sum()
    scaled[counts.argmax()] += total - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> list[Block]:
    """Encode ids (not empty) into blocks of equal length that share the table."""
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    place = np.zeros(int(symbols[-1]) + 1, np.uint32)
    place[symbols] = np.arange(len(symbols), dtype=np.uint32)
    padded = np.full(blocks * steps * LANES, frequencies.argmax(), np.uint32)
    padded[:len(ids)] = place[ids]
    coded = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2))

    f64 = frequencies.astype(np.uint64)
    starts = np.concatenate(([0], np.cumsum(f64)[:-1])).astype(np.uint64)
    limits = f64 << np.uint64(63 - TABLE_BITS)
    state = np.full((blocks, LANES), LOWEST, np.uint64)
    words = np.empty((steps, blocks, LANES), np.uint32)
    emitted = np.empty((steps, blocks, LANES), bool)
    kept = {}
    for step in range(steps - 1, -1, -1):
        symbol = coded[step]
        f = f64[symbol]
        out = state >= limits[symbol]
        words[step], emitted[step] = state, out  # the cast keeps the low 32 bits
        state = np.where(out, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(TABLE_BITS)) + (state - quotient * f) + starts[symbol]
        if step % CHECKPOINT_STEPS == 0:
            kept[step] = state
    result = []
    for b in range(blocks):
        read = np.concatenate(([0], np.cumsum(emitted[:, b].sum(axis=1))))
        points = b"".join(np.concatenate(([np.uint64(read[s])], kept[s][b])).astype("<u8").tobytes() for s in sorted(kept))
        payload = words[:, b][emitted[:, b]].astype("<u4").tobytes()
        n_ids = min(steps * LANES, max(0, len(ids) - b * steps * LANES))
        result.append(Block(n_ids, payload, points, zlib.crc32(payload, zlib.crc32(points))))
    return result


def decode(blocks: list[Block], symbols: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Decode blocks, all of their checkpoints side by side; raises on a wrong checksum."""
    points, owners, base, payloads = [], [], 0, []
    for b, block in enumerate(blocks):
        if zlib.crc32(block.payload, zlib.crc32(block.checkpoints)) != block.checksum:
            raise ValueError(f"block {b} is damaged: wrong checksum")
        own = np.frombuffer(block.checkpoints, "<u8").reshape(-1, LANES + 1).copy()
        own[:, 0] += np.uint64(base)
        points.append(own)
        owners += [b] * len(own)
        payloads.append(np.frombuffer(block.payload, "<u4"))
        base += len(payloads[-1])
    words = np.concatenate([*payloads, np.zeros(LANES, "<u4")]).astype(np.uint64)
    points, owners = np.concatenate(points), np.array(owners)
    state, read = points[:, 1:].copy(), points[:, 0].astype(np.int64)

    f64 = frequencies.astype(np.uint64)
    starts = np.concatenate(([0], np.cumsum(f64)[:-1])).astype(np.uint64)
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    last = np.uint64((1 << TABLE_BITS) - 1)
    out = np.empty((len(points), CHECKPOINT_STEPS, LANES), np.uint32)
    for step in range(CHECKPOINT_STEPS):
        slot = state & last
        symbol = slots[slot]
        out[:, step] = symbol
        state = f64[symbol] * (state >> np.uint64(TABLE_BITS)) + slot - starts[symbol]
        low = state < LOWEST
        order = np.cumsum(low, axis=1)
        row, lane = np.nonzero(low)
        at = np.minimum(read[row] + order[row, lane] - 1, len(words) - 1)  # a short last part runs past its end
        state[row, lane] = state[row, lane] << np.uint64(32) | words[at]
        read += order[:, -1]
    ids = []
    for b, block in enumerate(blocks):
        ids.append(symbols[out[owners == b].reshape(-1)[:block.n_ids]])
    return np.concatenate(ids) if ids else np.empty(0, np.uint32)
