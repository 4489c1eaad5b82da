"""Keyed permutations over arbitrary integer ranges (based on Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A format-preserving permutation that maps each value to its successor in a secret ordering.

    A Feistel network defines the ordering. Unlike direct encryption, stepping through it never maps
    a value to itself. A ``step`` of -1 inverts a step of 1.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, tweak: str, value: int, size: int) -> int:
        """Permute ``value`` within ``range(size)``, using the ordering derived from ``tweak``."""
        key = hmac.digest(self.key, f"{tweak}/{size:x}".encode(), "sha256")
        rank = _cycle_walk(key, value, size, forward=True)
        return _cycle_walk(key, (rank + self.step) % size, size, forward=False)

    def fields[T](
        self, tweak: str, values: Sequence[T], domains: Sequence[Sequence[T]]
    ) -> list[T]:
        """Permute ``values`` as one mixed-radix number, keeping each value in its own domain."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = self.number(tweak, number, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _cycle_walk(key: bytes, value: int, size: int, forward: bool) -> int:
    """Permute within the smallest square domain covering ``size`` until the result is in range."""
    modulus = math.isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 1

    def round_function(round_number: int, half: int) -> int:
        # The extra digest bytes make modulo bias negligible.
        message = key + bytes([round_number]) + half.to_bytes(n_bytes)
        return int.from_bytes(hashlib.shake_256(message).digest(n_bytes + 16))

    while True:
        left, right = divmod(value, modulus)
        for round_number in range(ROUNDS):
            if forward:
                left, right = (
                    right,
                    (left + round_function(round_number, right)) % modulus,
                )
            else:
                left, right = (
                    right - round_function(ROUNDS - 1 - round_number, left)
                ) % modulus, left
        value = left * modulus + right
        if value < size:
            return value
