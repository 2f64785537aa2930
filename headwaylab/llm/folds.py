"""Split documents into learning and held-out parts by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The id's part, 0 to ``folds - 1``: CRC-32 of its text, modulo ``folds``.

    A missing id counts as the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
