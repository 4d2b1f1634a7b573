"""Repeatable id-hash buckets for splits and folds.

A row's side of a split depends on its id alone, so every model sees the same split
whatever else is in the table or how it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_bucket(id_col: Column | str, salt: str, modulus: int) -> Column:
    """First 8 hex digits of ``md5(salt || id)`` as an unsigned integer, modulo ``modulus``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(salt), c.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(modulus)).cast("int")


def split_bucket(id_col: Column | str, seed: int = 42) -> Column:
    """Train/test bucket in [0, 10000): salt ``'<seed>:'``."""
    return id_bucket(id_col, f"{seed}:", 10_000)


def fold_of(id_col: Column | str, folds: int = 10, seed: int = 42) -> Column:
    """Cross-validation fold in [0, folds): salt ``'<seed>:fold:'``."""
    return id_bucket(id_col, f"{seed}:fold:", folds)
