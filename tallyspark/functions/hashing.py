"""Salted SHA-256 pseudonyms for personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NULL_MASK = "MASKED_NULL"


def salted_hash(c, salt: str, length: int = 16) -> Column:
    """First ``length`` hex digits of SHA-256 over ``value + '_' + salt``; null gives MASKED_NULL.

    The value is hashed exactly as stored: no trimming or case folding. This is pseudonymisation,
    not anonymisation: equal values give equal masks.
    """
    if not salt:
        raise ValueError("a non-empty salt is required for masking")
    col = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(col.cast("string"), F.lit("_"), F.lit(salt)), 256)
    return F.coalesce(F.substring(digest, 1, length), F.lit(NULL_MASK))
