"""Short repeatable codes from an alphabet without look-alike signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32 signs: A to Z without I and O, then 2 to 9.
ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"


def code_of(parts: list[Column], length: int = 6, seed: str = "0") -> Column:
    """Sign i is ALPHABET[first byte of md5(seed|part…|i) mod 32]; independent of order and partitioning."""
    signs = []
    for i in range(length):
        text = F.concat_ws("|", F.lit(seed), *parts, F.lit(str(i)))
        byte = F.conv(F.substring(F.md5(text), 1, 2), 16, 10).cast("int")
        signs.append(F.substr(F.lit(ALPHABET), byte % 32 + 1, F.lit(1)))
    return F.concat(*signs)
