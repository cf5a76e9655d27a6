"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

A window is a run of consecutive item words. It can only occur where its rarest
word occurs, so that word alone is its prefix token: documents are searched for
these words, and the few places found are joined with the windows and compared
word by word. Rarity is counted over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstats.llm.storage import documents, stored
from clickstats.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Word lists up to this length go into the scan's filter; beyond it every word is a candidate.
MOST_FILTER_WORDS = 50_000
# Window tables up to this many bytes are broadcast; beyond it Spark shuffles both sides.
MOST_BROADCAST_BYTES = 32 << 20


def text_words(column: str) -> Column:
    """Runs of letters and digits with A-Z in lower case; none for null."""
    text = F.coalesce(F.col(column), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _among(words: list[str] | None):
    return (lambda word: F.lit(True)) if words is None else (lambda word: word.isin(words))


def _short_list(words: DataFrame) -> list[str] | None:
    """The distinct words, or None if there are too many for a filter."""
    found = [row[0] for row in words.distinct().limit(MOST_FILTER_WORDS + 1).collect()]
    return found if len(found) <= MOST_FILTER_WORDS else None


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, window) for every run of ``size`` words; an item of fewer words is one window."""
    items = benchmark.select("item_id", text_words("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.transform(starts, lambda at: F.slice("words", at, size))
    return items.select("item_id", F.explode(windows).alias("window"))


def prefix_windows(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds each window's rarest word among the documents and where it stands in the window."""
    words = windows.select(F.explode("window").alias("word")).distinct()
    listed = _among(_short_list(words))
    counted = docs.select(F.explode(F.filter("words", listed)).alias("word")).groupBy("word").count()
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    rarity = F.struct(F.coalesce("count", F.lit(0)), "word", "place")
    rarest = placed.join(counted, "word", "left").groupBy("item_id", "window").agg(F.min(rarity).alias("rarest"))
    return rarest.select("item_id", "window", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: id, check, n_words, n_hit, n_items, items_sha256, contaminated.

    A word is hit if it lies in an occurrence of a window of any item. A
    document is contaminated if at least ``share`` of its words are hit. Null
    and empty texts have no words and no hits, and null or empty items match
    nothing. Repeated rows get the same result each. ``check`` is a hash of the
    text that, with the id, tells rows apart.
    """
    words = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("check"), text_words("text").alias("words")
    )
    windows = stored(prefix_windows(item_windows(benchmark, size), words), "benchmark-windows")
    listed = _among(_short_list(windows.select("word")))

    def candidate(word: Column, at: Column) -> Column:
        low = F.greatest(at - (size - 1), F.lit(0))
        around = F.slice("words", low + 1, 2 * size - 1)
        return F.when(listed(word), F.struct(at.alias("at"), word.alias("word"), low.alias("low"), around.alias("around")))

    places = F.filter(F.transform("words", candidate), lambda place: place.isNotNull())
    searched = stored(words.select("id", "check", F.size("words").alias("n_words"), places.alias("places")), "word-places")

    bytes_of_windows = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + 64)).first()[0] or 0
    if bytes_of_windows <= MOST_BROADCAST_BYTES:
        windows = F.broadcast(windows)
    found = searched.select("id", "check", "n_words", F.explode("places").alias("p")).select(
        "id", "check", "n_words", "p.*"
    )
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    # The window's words must stand around the candidate, at the same distance.
    same = F.slice("around", F.greatest(start - F.col("low"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    hits = found.join(windows, "word").filter(fits & same)
    hits = hits.select("id", "check", "item_id", start.alias("start"), (start + F.size("window")).alias("end"))

    order = Window.partitionBy("id", "check").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    items = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    totals = hits.withColumn("new", new).groupBy("id", "check").agg(
        F.sum("new").alias("n_hit"), F.count_distinct("item_id").alias("n_items"), items.alias("items")
    )
    totals = totals.withColumnsRenamed({"id": "hit_id", "check": "hit_check"})
    joined = searched.drop("places").join(
        totals, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("check") == F.col("hit_check")), "left"
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "id",
        "check",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * share)).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark).filter("contaminated").select("id", "check").distinct()
    same = docs["doc_id"].eqNullSafe(bad["id"]) & (F.xxhash64(docs["text"]) == bad["check"])
    return docs.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.drop("check").withColumnRenamed("id", "doc_id")
