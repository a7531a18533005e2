"""Keys that name a row also where its id is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """The row's id, or where that is null a 62-bit digest of its text.

    Digests start at 2^62, above any usual id, so of a group of copies a row with an id comes first.
    """
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1))
    return F.coalesce(F.col(id_col).cast("long"), digest.bitwiseOR(F.lit(1 << 62)))
