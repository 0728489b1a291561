"""I-Match fingerprints that survive edits, in DataFrame expressions only.

Terms that occur in neither too few nor too many documents identify a text.
That lexicon is split at random into subsets, and two texts agree on a subset if
they hold the same terms of it. An edit changes the subsets that hold a changed
term and leaves the others, so the share of equal subsets tells how alike two
texts are.

The number of subsets doubles with the number of a document's terms, so that a
subset holds one or two of them in a short text and in a long one. A fingerprint
keeps the hashed terms of the first subsets. As each doubling divides every
subset in two, they also tell the subsets of all finer levels, and a text can be
compared with one that has many more terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SLOT_BITS = 20
SUBSETS = 16


def terms(text: Column) -> Column:
    """Hashes of the distinct words (runs of letters and digits, lower case) of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, rarest: float = 5e-4, commonest: float = 0.1) -> DataFrame:
    """One row with the terms whose share of all documents lies in the band, as bits of hashed slots.

    Documents are counted in full. A document has finitely many distinct terms,
    m on average, so at most m / ``rarest`` terms can be in the band, whatever
    the size of the corpus; the bits take 128 KB. A few per cent of other terms
    share a slot with one of the band and count as members everywhere alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n = docs.count()
    frequency = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    slot = F.col("term").bitwiseAND((1 << SLOT_BITS) - 1)
    bits = (frequency.filter(F.col("count").between(max(2, rarest * n), max(2, commonest * n)))
            .groupBy(F.shiftright(slot, 6).alias("id"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")))
    whole = docs.sparkSession.range(1 << (SLOT_BITS - 6)).join(bits, "id", "left")
    packed = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return whole.agg(packed["bits"].alias("lexicon")).checkpoint()


def _subset(term: Column, parts: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(term, SLOT_BITS + 1), parts)


def add_fingerprint(rows: DataFrame, text: str, lexicon: DataFrame, name: str) -> DataFrame:
    """Add a struct (parts, terms): number of subsets of the lexicon, and the text's hashed terms in the first of them.

    A text without terms in the lexicon is identified by all its terms.
    """
    def member(t: Column) -> Column:
        word = F.get("_lexicon", F.shiftright(t.bitwiseAND((1 << SLOT_BITS) - 1), 6).cast("int"))
        return F.getbit(word, t.bitwiseAND(63).cast("int")) == 1

    rows = (rows.withColumn("_all", terms(F.coalesce(text, F.lit("")))).withColumn("_lexicon", lexicon.scalar())
            .withColumn("_in", F.filter("_all", member)).drop("_lexicon")
            .withColumn("_terms", F.sort_array(F.when(F.size("_in") > 0, F.col("_in")).otherwise(F.col("_all"))))
            .withColumn("_parts", F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1))))).cast("long")))
    held = F.filter("_terms", lambda t: _subset(t, F.col("_parts")) < SUBSETS)
    return (rows.withColumn(name, F.struct(F.col("_parts").alias("parts"), held.alias("terms")))
            .drop("_all", "_in", "_terms", "_parts"))


def likeness(a: str, b: str) -> Column:
    """Share of equal subsets (0 to 1) among those that hold a term of either text, at the level of the text with more terms.

    Two texts without terms get 1.
    """
    x, y = F.col(a), F.col(b)
    parts = F.greatest(x["parts"], y["parts"])
    held = lambda f: F.filter(f["terms"], lambda t: _subset(t, parts) < SUBSETS)
    subsets = lambda found: F.size(F.array_distinct(F.transform(found, lambda t: _subset(t, parts))))
    every = subsets(F.array_union(held(x), held(y)))
    changed = subsets(F.array_union(F.array_except(held(x), held(y)), F.array_except(held(y), held(x))))
    return F.coalesce((every - changed) / F.nullif(every, F.lit(0)), F.lit(1.0))


def written(fingerprint: str) -> Column:
    """A fingerprint as text, to store or compare for equality."""
    f = F.col(fingerprint)
    return F.concat_ws(":", f["parts"], F.array_join(F.transform(f["terms"], lambda t: F.lower(F.hex(t))), "."))


def with_next(docs: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add a struct of the next row's columns in ascending doc_id (then text) order; after the last comes the first.

    Rows are dealt to ranges of doc_id, and the first document of each range is
    also shown to the range before it, so no task sorts the whole table. Rows
    without doc_id come first.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = min(4096, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / ranges for i in range(ranges)]
    starts = sorted(set(docs.agg(F.percentile_approx(key, shares, 100 * ranges)).first()[0] or []))
    if not starts:
        return docs.withColumn(name, F.struct(*columns))
    starts[0] = -(1 << 63)
    first = docs.agg(F.min(key)).first()[0]
    table = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    own = F.size(F.filter(table, lambda s: s <= F.col("_key"))) - 1
    last = len(starts) - 1
    shown = (F.when(F.col("_key") == first, F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("again")),
                                                     F.struct(F.lit(last).alias("range"), F.lit(True).alias("again"))))
             .when(F.array_contains(table, F.col("_key")), F.array(
                 F.struct(F.col("_own").alias("range"), F.lit(False).alias("again")),
                 F.struct((F.col("_own") - 1).alias("range"), F.lit(True).alias("again"))))
             .otherwise(F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("again")))))
    placed = docs.withColumn("_key", key).withColumn("_own", own).withColumn("_at", F.explode(shown))
    order = Window.partitionBy("_at.range").orderBy("_at.again", "_key", "text")
    return (placed.withColumn(name, F.lead(F.struct(*columns)).over(order)).filter(~F.col("_at.again"))
            .drop("_key", "_own", "_at"))
