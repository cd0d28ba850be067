"""Document fingerprints by one-permutation MinHash, in Spark's own expressions.

Every word shingle is hashed once. The hash's top bits choose one of ``BINS`` bins, which keeps its
smallest hash. Bins that got none take the value of a filled bin chosen by probing with a hash of
their own number (optimal densification), so equal sets fill them equally and the bins stay
independent. The fingerprint keeps the ``BIN_BITS`` lowest bits per bin; the share of bins that agree
by chance is taken out of the estimated Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BIN_BITS = 4
PER_LONG = 64 // BIN_BITS
PROBES = 6
VALUE_BITS = 63 - (BINS - 1).bit_length()
EMPTY = (1 << VALUE_BITS) - 1
NIBBLE_ONES = 0x1111111111111111


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """63-bit hashes of the word shingles, in lower case; a shorter text is one shingle, an empty one none."""
    trimmed = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))

    def of_words(h: Column) -> Column:
        following = lambda i: [F.get(h, i + k) for k in range(1, words)]
        many = F.transform(F.slice(h, F.lit(1), F.size(h) - (words - 1)), lambda x, i: F.xxhash64(x, *following(i)))
        return F.when(F.size(h) >= words, many).otherwise(F.array(F.xxhash64(h)))

    hashes = bound(F.transform(F.split(trimmed, " "), lambda w: F.xxhash64(w)), of_words)
    positive = F.transform(hashes, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1)))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(positive)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint of a text: an array of longs. Null gives the fingerprint of the empty text."""
    number = lambda h: F.shiftright(h, VALUE_BITS).cast("int")
    filled = lambda h: h.bitwiseAND(F.lit(EMPTY)) != EMPTY
    # A largest value per bin joins the hashes, so that sorting leaves each bin's smallest in its place.
    limits = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), VALUE_BITS).bitwiseOR(F.lit(EMPTY)))
    smallest = bound(F.sort_array(F.concat(shingle_hashes(F.coalesce(text, F.lit("")), words), limits)), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (number(h) != number(F.get(s, i - 1)))))

    def densified(bins: Column) -> Column:
        def value(own: Column, b: Column) -> Column:
            probes = [F.get(bins, F.pmod(F.hash(b, F.lit(attempt)), F.lit(BINS))) for attempt in range(PROBES)]
            # After a few probes: the filled bin with the smallest hash, as endless probing would choose at random.
            rest = F.array_min(F.transform(F.filter(bins, filled), lambda h: F.struct(
                F.hash(b, number(h)).alias("order"), h.alias("value"))))["value"]
            chosen = F.coalesce(*(F.when(filled(h), h) for h in [own, *probes]), rest, F.lit(0).cast("long"))
            # Hashed with the bin: two values that agree in their lowest bits do so in one bin, not in all.
            return F.xxhash64(chosen, b)

        return F.transform(bins, value)

    def packed(bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda w: F.aggregate(
            F.slice(bins, w * PER_LONG + 1, F.lit(PER_LONG)), F.lit(0).cast("long"),
            lambda acc, h: F.shiftleft(acc, BIN_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << BIN_BITS) - 1)))))

    return bound(bound(smallest, densified), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1."""
    def differing(x: Column, y: Column) -> Column:
        return bound(x.bitwiseXOR(y), lambda d: F.bit_count(
            d.bitwiseOR(F.shiftright(d, 1)).bitwiseOR(F.shiftright(d, 2)).bitwiseOR(F.shiftright(d, 3)).bitwiseAND(
                F.lit(NIBBLE_ONES))))

    unlike = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda acc, n: acc + n)
    chance = 2.0 ** -BIN_BITS
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))


def as_hex(packed: Column) -> Column:
    """The fingerprint as lower-case hexadecimal text."""
    return F.lower(F.array_join(F.transform(packed, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def next_ids(ids: DataFrame, work_dir: str) -> DataFrame:
    """(id, next_id) of the distinct ids in ``ids``, descending; the smallest is followed by the largest.

    Ranges of ids are ordered in parallel; only one row per range is ordered in one place. The ranges
    are written to ``work_dir``, so that both steps see the same ones even if an executor is lost.
    """
    ids.distinct().repartitionByRange(F.col("id").desc()).withColumn("part", F.spark_partition_id()).write.parquet(
        f"{work_dir}/ranges")
    ranges = ids.sparkSession.read.schema("id long, part int").parquet(f"{work_dir}/ranges")
    inside = Window.partitionBy("part").orderBy(F.col("id").desc())
    linked = ranges.withColumn("follower", F.lead("id").over(inside))
    tops = ranges.groupBy("part").agg(F.max("id").alias("top"))
    order = Window.orderBy(F.col("part"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    followers = tops.select(F.col("part").alias("p"), F.coalesce(F.lead("top").over(order), F.first("top").over(everything)).alias("top"))
    return linked.join(F.broadcast(followers), F.col("part") == F.col("p")).select(
        "id", F.coalesce("follower", "top").alias("next_id"))


def compare_edits(docs: DataFrame, work_dir: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy whose last third is the beginning of the next document.

    Returns (id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next). Documents
    follow each other by descending id, the first after the last; floor(n_chars / 3) characters are
    replaced by as many of the next, or by all it has. Null texts are empty and rows without an id are
    left out; every other row gives one row. Rows with the same id are all followed by the next smaller
    id; if that is repeated too, by the row of it whose beginning sorts first.
    ``work_dir`` is a new folder that all executors share; it receives the order of the ids.
    """
    spark = docs.sparkSession
    texts = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    # Made before the shuffle that both joins below share, so each text is fingerprinted once.
    rows = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    next_ids(texts.select("id"), work_dir).write.parquet(f"{work_dir}/order")
    order = spark.read.schema("id long, next_id long").parquet(f"{work_dir}/order")
    third = lambda text: F.floor(F.length(text) / 3).cast("int")

    wanted = texts.groupBy("id").agg(F.max(third(F.col("text"))).alias("n")).join(order, "id").select(
        F.col("next_id").alias("to"), F.col("id").alias("of"), "n")
    beginnings = rows.join(wanted, F.col("id") == F.col("to")).select(
        "of", F.struct(F.expr("left(text, n)").alias("beginning"), F.col("fingerprint").alias("next_fingerprint")).alias("next")
    ).groupBy("of").agg(F.min("next").alias("next")).select("of", "next.*")
    kept = F.col("n_chars") - third(F.col("text"))
    both = rows.join(beginnings, F.col("id") == F.col("of")).withColumn("n_chars", F.length("text").cast("long"))
    edited = both.withColumn("edited_text", F.concat(F.substring(F.col("text"), F.lit(1), kept.cast("int")), F.left("beginning", third(F.col("text")))))
    found = edited.select("id", "n_chars", "edited_text", "next_fingerprint", "fingerprint",
                          fingerprint(F.col("edited_text")).alias("edited_fingerprint"))
    return found.select(F.col("id").alias(id_column), "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
