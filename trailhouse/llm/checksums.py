"""Vectorized CRC-32C checksums, including the masked form stored in TFRecord files."""

from collections.abc import Sequence

import numpy as np

from trailhouse.llm.arrays import counts_to_offsets, ragged_indices

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_BLOCK_BYTES = 64


class Crc32c:
    """Batched CRC-32C. A CRC is linear, so all blocks are checksummed at once, then shifted and combined per message."""

    def __init__(self):
        halfwords = np.arange(2**16, dtype=np.uint32)
        table = np.stack([halfwords, halfwords << 16])
        for _ in range(8):
            table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
        # Lookup table n advances the low and high halves of the register by 2**n zero bytes.
        self._tables = [table]

    def __call__(self, messages: Sequence[bytes]) -> np.ndarray:
        lengths = np.array([len(message) for message in messages], np.int64)
        block_counts = lengths // _BLOCK_BYTES + 1
        # Left-padding is safe because leading zero bytes leave a zero register unchanged.
        padded = b"".join(
            message.rjust(size, b"\0")
            for message, size in zip(messages, block_counts * _BLOCK_BYTES)
        )
        registers = np.zeros(block_counts.sum(), np.uint32)
        for words in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
            registers = self._after_power(registers ^ words, 2)
        message_indices, block_indices = ragged_indices(block_counts)
        shifted = self._after_zeros(
            registers,
            (block_counts[message_indices] - 1 - block_indices) * _BLOCK_BYTES,
        )
        initial = self._after_zeros(
            np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths
        )
        return ~(
            np.bitwise_xor.reduceat(shifted, counts_to_offsets(block_counts)[:-1])
            ^ initial
        )

    def masked(self, messages: Sequence[bytes]) -> list[bytes]:
        """Return 4-byte little-endian masked CRCs. Masking avoids degenerate checksums of data that embeds CRCs."""
        checksums = self(messages)
        return (
            (((checksums >> 15) | (checksums << 17)) + _MASK_DELTA)
            .astype("<u4")
            .view("V4")
            .tolist()
        )

    def _after_zeros(
        self, registers: np.ndarray, byte_counts: np.ndarray
    ) -> np.ndarray:
        for exponent in range(int(byte_counts.max(initial=0)).bit_length()):
            indices = np.flatnonzero(byte_counts & (1 << exponent) != 0)
            registers[indices] = self._after_power(registers[indices], exponent)
        return registers

    def _after_power(self, registers: np.ndarray, exponent: int) -> np.ndarray:
        while len(self._tables) <= exponent:
            self._tables.append(
                self._after_power(self._tables[-1], len(self._tables) - 1)
            )
        low_table, high_table = self._tables[exponent]
        return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)
