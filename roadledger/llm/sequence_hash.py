"""Polynomial rolling hashes (fingerprints) that can be combined without the original sequences.

The fingerprint of items ``x`` is the sum of ``x[i] * base ** i`` modulo a prime. Paired with the
sequence length, it forms a monoid: the fingerprint of a concatenation is the first part's plus the
second's shifted by the first part's length. A fingerprint is represented as one SQL expression per
lane, where each lane is an independent hash function.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

Lanes = Sequence[str]

_DIGIT_BITS = 4


@dataclass(frozen=True)
class SequenceHash:
    """Polynomial hash with ``n_lanes`` lanes modulo ``prime``, whose square must fit in a long."""

    n_lanes: int = 4
    prime: int = 2**31 - 1

    def columns(self, name: str) -> list[str]:
        """Return the per-lane column names for the fingerprint ``name``."""
        return [f"{name}_{lane}" for lane in range(self.n_lanes)]

    def stored_as(self, name: str, fingerprint: Lanes) -> dict[str, str]:
        """Map lane columns to SQL expressions. A null fingerprint means the empty sequence."""
        reduced = (
            f"int(pmod(coalesce({lane}, 0), {self.prime}))" for lane in fingerprint
        )
        return dict(zip(self.columns(name), reduced))

    def of_item(self, item: str) -> Lanes:
        """Return the fingerprint of a sequence containing only ``item``."""
        return [
            f"pmod(xxhash64({lane}, {item}), {self.prime})"
            for lane in range(self.n_lanes)
        ]

    def shifted(self, fingerprint: Lanes, offset: str) -> Lanes:
        """Return the fingerprint shifted ``offset`` positions forward, or backward if negative.

        Powers repeat every ``prime - 1`` steps and are computed from a lookup table for each digit
        of the exponent.
        """
        exponent = f"int(pmod({offset}, {self.prime - 1}))"
        radix = 1 << _DIGIT_BITS

        def shift_lane(product: str, base: int) -> str:
            for bit in range(0, self.prime.bit_length(), _DIGIT_BITS):
                powers = tuple(
                    pow(base, digit << bit, self.prime) for digit in range(radix)
                )
                power = f"array{powers}[shiftright({exponent}, {bit}) % {radix}]"
                product = f"(bigint({product}) * {power} % {self.prime})"
            return product

        return [
            shift_lane(value, self._base(lane))
            for lane, value in enumerate(fingerprint)
        ]

    def unit_shift(self, offset: str) -> Lanes:
        """Return the factors that shift a fingerprint by ``offset``, for use in `with_new_head`."""
        return self.shifted(["1"] * self.n_lanes, offset)

    def with_new_head(
        self, fingerprint: Lanes, old_head: Lanes, new_head: Lanes, shift_factors: Lanes
    ) -> Lanes:
        """Return ``fingerprint`` with the prefix ``old_head`` replaced by ``new_head``.

        ``shift_factors`` is the `unit_shift` for the new prefix length minus the old one.
        """
        return [
            f"({new} + (bigint({value}) - {old}) * {factor})"
            for value, old, new, factor in zip(
                fingerprint, old_head, new_head, shift_factors
            )
        ]

    def _base(self, lane: int) -> int:
        seed = int.from_bytes(hashlib.sha256(f"lane {lane}".encode()).digest())
        return 2 + seed % (self.prime - 3)
