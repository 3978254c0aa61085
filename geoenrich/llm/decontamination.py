"""Finds passages of evaluation benchmarks in documents, by fingerprints of item-sized windows.

Windows of a document as long as a benchmark item get a 128-bit SimHash of their words, as items do.
An index over blocks of the fingerprints' bits finds every item within a Hamming radius of a window.
The share of common word shingles, weighted by their rarity, then decides.

A fingerprint only estimates similarity. The radius lies nearly five standard deviations beyond the
distance expected where four fifths of the words agree, so that about one such match in a million should
be lost. Where even this is too much, ``exact`` takes candidates from an index of the items' rarest
shingles instead: a window that shares none of them can't reach the threshold with the others.

Only windows that line up with an item at one common shingle at least are compared. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: Words of a shingle.
WIDTH = 5
#: Blocks of 8 bits that a fingerprint is cut into.
BLOCKS = 16
#: Bits in which a block may differ and still be found through the index.
FLIPS = 2
#: Largest number of differing bits of two fingerprints. If every block differed in more than FLIPS
#: bits, the fingerprints would differ in more than this, so the index finds all pairs within it.
RADIUS = BLOCKS * (FLIPS + 1) - 1
#: Benchmark rows up to which they are sent to every task; more are joined by shuffling.
MAX_BROADCAST_ROWS = 1_000_000

WHITE = " \t\n\x0b\f\r"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(F.col(text).cast("string")), F.lit(WHITE)), r"[ \t\n\x0B\f\r]+")


def _shingles(words: str) -> Column:
    return F.expr(f"transform(sequence(1, greatest(size({words}) - {WIDTH - 1}, 1)), i -> xxhash64(slice({words}, i, {WIDTH})))")


def _fingerprint(words: str) -> Column:
    """Two 64-bit numbers; each bit says whether most of the words' hashes have it."""
    bit = f"if(2 * aggregate(hashes, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({words}), shiftleft(1L, b), 0L)"
    return F.expr(f"transform(array(transform({words}, w -> xxhash64(w, 0)), transform({words}, w -> xxhash64(w, 1))), "
                  f"hashes -> aggregate(sequence(0, 63), 0L, (all, b) -> all | {bit}))")


def _blocks(flips: int) -> Column:
    """One row per block of `fingerprint` and value that differs from the block's in up to `flips` bits."""
    value = "cast(shiftright(fingerprint[k div 8], 8 * (k % 8)) & 255 AS int)"
    return F.explode(F.expr(f"""flatten(transform(sequence(0, {BLOCKS - 1}), k -> transform(
        filter(sequence(0, 255), m -> bit_count(m) <= {flips}), m -> struct(k AS block, {value} ^ m AS bits))))""")).alias("key")


def _weight(part: Column) -> Column:
    return F.aggregate(part, F.lit(0.0), lambda x, s: x + s["weight"])


def _rarest(threshold: float) -> Column:
    """An item's shingles without the lightest, which together weigh less than `threshold` of them all."""
    lightest_first = F.array_sort(F.transform("weights", lambda s: F.struct(s["weight"], s["shingle"])))
    # The small allowance is for sums that are rounded differently.
    least = _weight(F.col("weights")) * (threshold - 1e-6)
    start = F.struct(F.lit(0.0).alias("weight"), F.array().cast("array<bigint>").alias("kept"))
    return F.aggregate(lightest_first, start, lambda x, s: F.struct(
        (x["weight"] + s["weight"]).alias("weight"),
        F.when(x["weight"] + s["weight"] >= least, F.array_append(x["kept"], s["shingle"])).otherwise(x["kept"]).alias("kept")), lambda x: x["kept"])


def _items(benchmark: DataFrame) -> DataFrame:
    """Items with their words' number, and shingles with weights."""
    items = (benchmark.select("item_id", _words("text").alias("words")).where("words[0] <> ''").distinct()
             .withColumn("shingles", F.array_distinct(_shingles("words"))))
    rare = items.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("held"))
    total = items.agg(F.count("*").alias("total"))
    weighed = (items.select("item_id", "words", F.explode("shingles").alias("shingle")).join(rare, "shingle").join(F.broadcast(total))
               .groupBy("item_id", "words", "total").agg(F.collect_list(F.struct("shingle", F.expr("ln(1 + total / held)").alias("weight"))).alias("weights")))
    return weighed.select("item_id", "words", F.size("words").alias("n_words"), _fingerprint("words").alias("fingerprint"), "weights", F.expr("ln(1 + total)").alias("rarest"))


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _near_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows with the items of their length whose fingerprints differ in at most RADIUS bits."""
    index = items.select("item_id", "n_words", F.col("fingerprint").alias("other"), _blocks(FLIPS)).select("item_id", "n_words", "other", "key.*")
    probes = windows.select("doc_id", "first_word", "n_words", "fingerprint", _blocks(0)).select("doc_id", "first_word", "n_words", "fingerprint", "key.*")
    return (probes.join(_small(index), ["n_words", "block", "bits"])
            .where(f"bit_count(fingerprint[0] ^ other[0]) + bit_count(fingerprint[1] ^ other[1]) <= {RADIUS}"))


def _common_rare_shingle(windows: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Windows with the items of their length that share one of the item's rarest shingles."""
    index = items.select("item_id", "n_words", F.explode(_rarest(threshold)).alias("shingle")).distinct()
    return windows.select("doc_id", "first_word", "n_words", F.explode("shingles").alias("shingle")).join(_small(index), ["n_words", "shingle"])


def contaminated(documents: DataFrame, benchmark: DataFrame, *, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) where a document holds a benchmark item.

    documents: doc_id, text; benchmark: item_id, text. Texts are lower-cased and cut at white space.
    similarity is the weight of the shingles that window and item share, divided by the weight of
    all the item's or all the window's shingles, whichever is larger; a shingle weighs more the
    fewer items have it. first_word counts from 0. Of several windows the most similar is given,
    then the first. An item with fewer than 5 words counts as one shingle. The fingerprints' radius
    is made for thresholds of 0.8 and more; lower ones need `exact`.

    Null and blank texts hold nothing and are found nowhere; documents without an id take no part;
    repeated rows give one result; other columns are ignored; empty tables give an empty result.
    """
    items = stored(_items(benchmark), "benchmark-items")
    places = _small(items.select("n_words", F.posexplode(_shingles("words")).alias("offset", "shingle")).distinct())
    docs = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    windows = stored(docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.posexplode(_shingles("words")).alias("at", "shingle"))
                     .join(places, "shingle").select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("first_word"), "n_words")
                     .distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("windows")), "windows")

    cut = (docs.join(windows, "doc_id").select("doc_id", _words("text").alias("whole"), "windows")
           .select("doc_id", F.explode(F.expr("transform(windows, w -> struct(w.first_word AS first_word, w.n_words AS n_words, slice(whole, w.first_word + 1, w.n_words) AS words))")).alias("w"))
           .select("doc_id", "w.*").distinct())
    cut = stored(cut.select("doc_id", "first_word", "n_words", _fingerprint("words").alias("fingerprint"),
                            F.array_distinct(_shingles("words")).alias("shingles")), "fingerprints")

    near = _common_rare_shingle(cut, items, threshold) if exact else _near_fingerprints(cut, items)
    pairs = near.select("doc_id", "first_word", "n_words", "item_id").distinct()

    shared = F.expr("filter(weights, s -> array_contains(shingles, s.shingle))")
    scored = (pairs.join(cut.drop("fingerprint"), ["doc_id", "first_word", "n_words"]).join(items.select("item_id", "n_words", "weights", "rarest"), ["item_id", "n_words"])
              .withColumn("shared", shared)
              .withColumn("similarity", _weight(F.col("shared")) / F.greatest(
                  _weight(F.col("weights")), _weight(F.col("shared")) + (F.size("shingles") - F.size("shared")) * F.col("rarest"))))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return (scored.where(F.col("similarity") >= threshold - 1e-9).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity"))
