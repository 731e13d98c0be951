"""Pseudonyms and date shifts that can only be reproduced with a secret key."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, left, lit, sha2, unhex

MAX_SHIFT_DAYS = 365
_PSEUDONYM_DIGITS = 32
_BLOCK_BYTES = 64
# The inner and outer padding bytes of HMAC (RFC 2104).
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class Pseudonymizer:
    """Computes HMAC-SHA-256 keyed hashes. The key appears in the query plan, so Spark logs are as sensitive as the data."""

    secret: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.secret:
            raise ValueError("the secret must not be empty")

    def of(self, table: str, id_col: str) -> Column:
        """Return a 128-bit hexadecimal pseudonym for a row of ``table``."""
        return left(self._digest(table, id_col), lit(_PSEUDONYM_DIGITS))

    def shift_days(self, patient_id_col: str) -> Column:
        """Return the number of days, from 1 to 365, by which a patient's dates are shifted back."""
        hash_value = conv(
            left(self._digest("shift", patient_id_col), lit(15)), 16, 10
        ).cast("long")
        return (hash_value % MAX_SHIFT_DAYS + 1).cast("int")

    def _digest(self, namespace: str, id_col: str) -> Column:
        key = self.secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
            _BLOCK_BYTES, b"\0"
        )
        inner_key, outer_key = (
            lit(bytes(byte ^ pad for byte in key)) for pad in _HMAC_PADS
        )
        message = concat(lit(f"{namespace}:"), col(id_col).cast("string")).cast(
            "binary"
        )
        return sha2(
            concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256
        )
