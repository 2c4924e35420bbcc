"""Framing of binary records, as training-data readers expect it.

A record is its length (eight bytes, little-endian), a masked checksum of the length,
the payload, and a masked checksum of the payload.  Checksums are CRC-32C; masking keeps
a file of checksummed records from looking like checksummed data itself.

CRC-32C is linear, so many records are checked at once: they are cut into lanes of equal
length that advance together, and the lanes' states are then moved to their record's end
and XORed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78  # CRC-32C, lowest bit first
MASK_DELTA = 0xA282EAD8
LANE_BITS = 11  # lanes of 2**11 bits
LANE = (1 << LANE_BITS) // 8
HEADER, FOOTER = 12, 4


@lru_cache(64)
def _advance(power: int) -> tuple[np.ndarray, np.ndarray]:
    """What 2**power zero bits make of a state, by the state's lower and upper half."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    images = move(bits, power - 1, 2) if power else np.concatenate(([POLYNOMIAL], bits[:-1])).astype(np.uint32)
    halves = []
    for half in (images[:16], images[16:]):
        table = np.zeros(1, np.uint32)
        for image in half:
            table = np.concatenate((table, table ^ image))
        halves.append(table)
    return halves[0], halves[1]


def move(states: np.ndarray, power: int, times: int = 1) -> np.ndarray:
    """The states after ``times`` times 2**power zero bits."""
    low, high = _advance(power)
    for _ in range(times):
        states = low[states & np.uint32(0xFFFF)] ^ high[states >> np.uint32(16)]
    return states


def crc32c(parts: list[bytes | memoryview]) -> np.ndarray:
    """The CRC-32C of every part (none may be empty)."""
    if not parts:
        return np.zeros(0, np.uint32)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    if not size.min():
        raise ValueError("a part is empty")
    lanes = -(-size // LANE)
    ends = np.cumsum(lanes)
    padded = np.zeros(int(ends[-1]) * LANE, np.uint8)
    for part, end, n in zip(parts, (ends * LANE).tolist(), size.tolist()):  # zeros in front change nothing
        padded[end - n : end] = np.frombuffer(part, np.uint8)
    first = ends * LANE - size
    for k in range(4):  # the first state has all bits set
        padded[first[size > k] + k] ^= 0xFF
    words = np.ascontiguousarray(padded.view("<u4").reshape(-1, LANE // 4).T)
    states = np.zeros(words.shape[1], np.uint32)
    for row in words:
        states = move(states ^ row, 5)
    behind = np.repeat(ends, lanes) - 1 - np.arange(len(states))  # lanes of the same part that follow
    for bit in range(int(lanes.max() - 1).bit_length()):
        far = np.flatnonzero(behind >> bit & 1)
        states[far] = move(states[far], LANE_BITS + bit)
    beyond = np.uint64(0xFFFFFFFF) >> (8 * np.minimum(size, 4)).astype(np.uint64)  # what a part under four bytes leaves of it
    return ~(np.bitwise_xor.reduceat(states, ends - lanes) ^ beyond.astype(np.uint32))


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums as they stand in a file: rotated and shifted by a constant."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(MASK_DELTA)


def framed(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The payloads as records, one after another, and where each record starts."""
    size = np.fromiter(map(len, payloads), "<u8", len(payloads))
    heads = [n.tobytes() for n in size]
    head_sums, sums = masked(crc32c(heads)).astype("<u4"), masked(crc32c(payloads)).astype("<u4")
    pieces = [piece for head, a, body, b in zip(heads, head_sums, payloads, sums) for piece in (head, a.tobytes(), body, b.tobytes())]
    whole = size.astype(np.int64) + HEADER + FOOTER
    return b"".join(pieces), np.cumsum(whole) - whole


def payloads(records: list[memoryview]) -> list[memoryview]:
    """The payloads of whole records; raises ``ValueError`` if a length or checksum does not fit."""
    heads, bodies = [r[:8] for r in records], [r[HEADER:-FOOTER] for r in records]
    if any(len(r) <= HEADER + FOOTER or int.from_bytes(h, "little") != len(b) for r, h, b in zip(records, heads, bodies)):
        raise ValueError("a record's length does not fit the index")
    found = b"".join(piece for r in records for piece in (r[8:HEADER], r[-FOOTER:]))
    sums = np.column_stack((masked(crc32c(heads)), masked(crc32c(bodies)))).ravel()
    if not np.array_equal(np.frombuffer(found, "<u4"), sums):
        raise ValueError("a record is damaged: its checksum does not fit")
    return bodies
