"""Vectorized CRC-32C over arrays of byte strings. Python's standard library only provides the IEEE CRC-32."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.batches import byte_view

# The bit-reversed Castagnoli polynomial, and the constant added when masking a checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

# Values are split into lanes of 2 ** 6 bytes, which are all processed in lockstep.
_LANE_POWER = 6
_LANE_BYTES = 1 << _LANE_POWER


def masked_crc32c(values: pa.Array) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, which remain reliable for data that itself contains checksums."""
    checksums = crc32c(values)
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)


def crc32c(values: pa.Array) -> np.ndarray:
    """Compute the CRC-32C of each binary value. Values must not be null.

    CRCs are linear in the data, so each lane's CRC is computed independently, advanced past the remaining lanes of
    its value, and XORed with the others.
    """
    values = values.cast(pa.large_binary())
    prefixes = _padding_prefixes().take(
        -(pc.binary_length(values).to_numpy() + 4) % _LANE_BYTES
    )
    data, offsets = byte_view(
        pc.binary_join_element_wise(prefixes, values, pa.scalar(b"", pa.large_binary()))
    )
    lanes = data.view("<u4").reshape(-1, _LANE_BYTES // 4)
    registers = np.zeros(len(lanes), np.uint32)
    for column in lanes.T:
        registers = _advance(registers ^ column, 2)
    offsets = offsets >> _LANE_POWER
    remaining_lanes = (
        np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(len(lanes))
    )
    for bit in range(int(remaining_lanes.max(initial=0)).bit_length()):
        lane_idx = np.flatnonzero(remaining_lanes >> bit & 1)
        registers[lane_idx] = _advance(registers[lane_idx], _LANE_POWER + bit)
    return ~np.bitwise_xor.reduceat(registers, offsets[:-1])


def _advance(registers: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC registers by 2 ** power zero bytes."""
    low, high = _advance_tables(power)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


@cache
def _advance_tables(power: int) -> np.ndarray:
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if power:
        return _advance(_advance(registers, power - 1), power - 1)
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(POLYNOMIAL)
    return registers


@cache
def _padding_prefixes() -> pa.Array:
    """Build one prefix per padding length: zeros, then four bytes that set a zero register to the CRC initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return pa.array(
        [bytes(zeros) + register.to_bytes(4, "little") for zeros in range(_LANE_BYTES)],
        pa.large_binary(),
    )
