"""Training samples for text classifiers, and which documents are held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_column: str | Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id gives -1, so it is in no fold."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % divisor, F.lit(-1)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, folds: int = 5) -> DataFrame:
    """(text, label) of about ``most_rows`` labelled documents outside the held-out fold.

    Ids are drawn by the hash of the id, so every source and length has its
    share. Null labels are skipped; an id labelled twice takes the larger label.
    """
    usable = labels.filter((id_remainder("doc_id", folds) > 0) & F.col(label).isNotNull())
    usable = usable.groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most_rows / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)
    docs = docs.select("doc_id", "text")
    # At most ``most_rows`` ids, give or take the draw: small by construction.
    return docs.join(F.broadcast(usable.filter(drawn)), docs["doc_id"] == F.col("_id")).select(
        docs["text"].alias("text"), "label"
    )
