"""Bounded samples of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``max_rows`` labelled rows, chosen by
    the hash of their id.  Rows without a label are left out.  The chosen labels are
    broadcast, which ``max_rows`` bounds."""
    chosen = (labels.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
