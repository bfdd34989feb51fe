"""Finding benchmark passages in training documents.

The benchmark's word windows are hashed once. Their hashes, folded to ``HASH_SLOTS`` values so
that the set stays small however large the benchmark is, are broadcast and drop nearly all
windows of the documents where these lie. The few that are left are joined with the
benchmark's windows and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored

#: At most this many numbers are broadcast, a few hundred MB in the worst case.
HASH_SLOTS = 1 << 23
#: Texts are scanned in blocks of this many words, so memory does not grow with all windows of a text.
BLOCK_WORDS = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and anything beyond ASCII, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _windows(words: Column, length: Column | int) -> Column:
    """Every run of ``length`` consecutive words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.transform(starts, lambda at: F.slice(words, at, length))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def benchmark_windows(items: DataFrame, n: int) -> DataFrame:
    """(hash, gram, items): each distinct window of ``n`` words with the items that hold it.

    A shorter item is one window of its own length; an item without words has none.
    """
    words = normalised_words(F.col("text"))
    cut = items.select("item_id", F.explode(_once(words, lambda w: _windows(w, F.greatest(F.lit(1), F.least(
        F.size(w), F.lit(n)))))).alias("gram"))
    return cut.groupBy("gram").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("gram").alias("hash"), "gram", "items")


def _key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("mark", F.xxhash64("text"))


def _scanned(docs: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, mark, n_words, first, likely, at, hash, gram): all that is needed of the documents' texts, in one pass.

    There is a row with ``first`` for every document, and one with ``likely`` for every window
    whose folded hash is one of the benchmark's; ``at`` is the number of the window's first word.
    """
    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words)), F.lit(BLOCK_WORDS))
        return F.transform(starts, lambda at: F.struct(
            at.alias("start"), F.size(words).alias("n_words"), F.slice(words, at, BLOCK_WORDS + lengths[-1] - 1).alias("words")))

    slot = lambda value: F.pmod(value, F.lit(HASH_SLOTS)).alias("slot")
    blocks = (docs.select("doc_id", "mark", F.explode(_once(normalised_words(F.col("text")), cut)).alias("block"))
              .select("doc_id", "mark", "block.*", F.explode(F.lit(lengths)).alias("length")))
    # A row for each word lets Spark compile the hashing of windows, which it does not do inside transform().
    # Windows cut short by the end of the words do no harm: they are found only where the benchmark has the same few words.
    gram = F.slice("words", F.col("place") + 1, F.col("length"))
    windows = (blocks.select("*", F.posexplode_outer("words").alias("place", "word"))
               .withColumn("hash", F.xxhash64(gram)).withColumn("slot", slot(F.col("hash"))))
    sieve = grams.select(slot(F.col("hash"))).distinct().withColumn("found", F.lit(True))
    first = (F.col("start") == 1) & (F.coalesce("place", F.lit(0)) == 0) & (F.col("length") == lengths[0])
    likely = F.col("found").isNotNull()
    return (windows.join(F.broadcast(sieve), "slot", "left").where(first | likely)
            .select("doc_id", "mark", "n_words", first.alias("first"), likely.alias("likely"),
                    (F.col("start") + F.col("place")).alias("at"), "hash", F.when(likely, gram).alias("gram")))


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Return (doc_id, mark, n_words, n_hit, n_items, items, contaminated) for every row of ``docs``.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). A word is hit when it lies in an
    occurrence of a benchmark window; ``items`` are the ids of the items whose windows
    occur, sorted as strings. ``mark`` is a hash of the text, which together with doc_id
    names a row, so NULL and repeated ids are handled. NULL texts have no words; an item
    without an id still hits but is not listed. Other columns are ignored.
    """
    docs, grams = _key(docs.select("doc_id", "text")), stored(benchmark_windows(items, n), "windows")
    lengths = sorted(row[0] for row in grams.select(F.size("gram")).distinct().collect()) or [n]
    scanned = stored(_scanned(docs, grams, lengths), "scanned")
    hits = (scanned.where("likely").join(grams, ["hash", "gram"])
            .select("doc_id", "mark", "at", (F.col("at") + F.size("gram")).alias("end"), "items")
            .dropDuplicates(["doc_id", "mark", "at", "end"]))
    # Windows overlap: each adds the words beyond the furthest end before it.
    earlier = Window.partitionBy("doc_id", "mark").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("at", F.max("end").over(earlier)))
    by_doc = (hits.withColumn("added", added).groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"))
              .agg(F.sum("added").alias("n_hit"), F.collect_set("items").alias("lists"))
              .select("hit_id", "hit_mark", "n_hit",
                      F.array_sort(F.array_distinct(F.flatten("lists")).cast("array<string>")).alias("items")))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (scanned.where("first").select("doc_id", "mark", F.col("n_words").cast("long").alias("n_words"))
            .join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("mark") == F.col("hit_mark")), "left")
            .select("doc_id", "mark", "n_words", hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (hit > 0).alias("contaminated")))


def remove_contaminated(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns are kept."""
    bad = (find_contamination(docs, items, n).where("contaminated")
           .select(F.col("doc_id").alias("bad_id"), F.col("mark").alias("bad_mark")))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("bad_mark")),
                     "left_anti")


def find_contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits in every document, with a digest of the items found."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
