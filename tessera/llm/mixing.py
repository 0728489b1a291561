"""Mix sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has sent so
far, in a shuffled order, divided by the words the source should send. Sorting
all documents by that time interleaves the sources in proportion to their
targets, and the mix ends where the total budget is used up. A source whose
target exceeds its size is sent again, up to ``max_epochs`` times.

Only (source, key, size) rows are shuffled. The outcome is one small row per
source, which says how far into its shuffled order each pass over the source
went, so documents are kept or repeated without moving their texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import prefix_sums
from tessera.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SourceShare:
    """One source's part of the mix; ``cuts[e]`` is the last shuffle key taken in pass e (None: nothing)."""

    source: str | None
    source_size: int
    target: float
    cuts: list[int | None]


def shuffle_key(seed: int) -> Column:
    """Place of a document in its source's shuffled order, from its id and text alone."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def document_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """doc_id, source, key and size in words (null text: 0) of every document."""
    return docs.select("doc_id", "source", shuffle_key(seed).alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], max_epochs: int) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order (null last) take the weights in turn and share
    the total. A source stops at ``max_epochs`` times its size; what it cannot
    give is shared again by weight among the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    goal = dict.fromkeys(order, 0.0)
    open_, left = set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= max_epochs * sizes[s]}
        for s in full or open_:
            goal[s] = float(max_epochs * sizes[s]) if full else unit * weight[s]
            left -= goal[s]
        if not full:
            break
        open_ -= full
    return goal


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> list[SourceShare]:
    """Decide how far each pass over each source goes. ``sized`` comes from ``document_sizes``.

    The driver sees one row per source, never one per document. Documents of
    equal key and source (exact repeats of a row) are taken or left together.
    """
    spark = sized.sparkSession
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    if not totals:
        return []
    goal = targets(totals, weights, max_epochs)
    table = spark.createDataFrame([(s, totals[s], goal[s]) for s in goal], "source string, total long, target double")
    queue = prefix_sums(sized.groupBy("source", "key").agg(F.sum("size").alias("size")), "key", ["size"], ["source"],
                        totals=False).alias("q")
    table = table.filter("target > 0").alias("t")
    sent = (queue.join(table, F.col("q.source").eqNullSafe(F.col("t.source")))
            .select("q.source", "q.key", "q.size", "t.total", "t.target", "q.cum_size",
                    F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
            .withColumn("finish", (F.col("cum_size") + F.col("epoch") * F.col("total")) / F.col("target")))
    line = prefix_sums(sent.groupBy("finish").agg(F.sum("size").alias("size")), "finish", ["size"], totals=False)
    end = line.filter(F.col("cum_size") <= sum(totals.values())).agg(F.max("finish")).first()[0]
    cuts: dict[str | None, list[int | None]] = {s: [None] * max_epochs for s in goal}
    if end is not None:
        for r in sent.filter(F.col("finish") <= end).groupBy("source", "epoch").agg(F.max("key").alias("cut")).collect():
            cuts[r["source"]][r["epoch"]] = r["cut"]
    return [SourceShare(s, totals[s], goal[s], cuts[s]) for s in goal]


def with_copies(rows: DataFrame, plan: list[SourceShare], key: Column) -> DataFrame:
    """Add source_size, target and copies (times the mix takes the row) to rows that have a source.

    Columns of these names are replaced.
    """
    rows = rows.drop("source_size", "target", "copies")
    table = rows.sparkSession.createDataFrame(
        [(s.source, s.source_size, s.target, s.cuts) for s in plan],
        "_source string, source_size long, target double, _cuts array<long>")
    if len(plan) <= 100_000:
        table = F.broadcast(table)  # one short row per source, counted above
    taken = F.size(F.filter("_cuts", lambda c: c >= F.col("_key")))
    return (rows.withColumn("_key", key).join(table, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", taken).drop("_source", "_cuts", "_key"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    An empty table gives an empty table. Documents without words cost nothing
    and stay in while their source does.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plan = plan_mix(document_sizes(docs, seed).checkpoint(), weights, max_epochs)
    copies = with_copies(docs.select("*"), plan, shuffle_key(seed))
    return (copies.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
