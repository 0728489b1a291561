"""Running sums over a global order without a single-task window.

``prefix_sums`` is the workhorse for ranks, ROC and precision-recall curves,
Kolmogorov-Smirnov gaps and survival risk sets: the rows (already collapsed to
one per distinct ordering value) are range-partitioned on (group, order), each
task runs a window over its own slice, and a small table of per-slice totals
supplies the offsets. No task ever holds more than one slice. The sliced table is checkpointed
so that both branches see the same slice numbers, even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import null_safe_join
from tessera.session import ensure_checkpoint_dir


def prefix_sums(df: DataFrame, order: str, cols: list[str], by: list[str] | None = None,
                descending: bool = False, inclusive: bool = True, totals: bool = True,
                slices: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (running sum in ``order`` within each group) and ``tot_<c>`` for each column.

    ``df`` must hold at most one row per (by, order) value. With
    ``inclusive=False`` the current row is left out of its own running sum.
    """
    by = list(by or [])
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    okey = F.col(order).desc() if descending else F.col(order).asc()
    ensure_checkpoint_dir(spark)
    # The slice numbers must be the same in both branches below; range bounds come from
    # a sample, so the sliced table is checkpointed once to reliable storage.
    parted = df.repartitionByRange(slices, *[F.col(c) for c in by], okey) \
               .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    frame = Window.partitionBy("_slice", *by).orderBy(okey).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted
    for c in cols:
        run = F.sum(c).over(frame)
        local = local.withColumn(f"_loc_{c}", run if inclusive else run - F.col(c))
    per_slice = parted.groupBy(*by, "_slice").agg(*[F.sum(c).alias(f"_sl_{c}") for c in cols])
    w = Window.partitionBy(*by).orderBy("_slice")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offs = per_slice.select(*by, "_slice",
                            *[F.coalesce(F.sum(f"_sl_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
                            *([F.sum(f"_sl_{c}").over(whole).alias(f"tot_{c}") for c in cols] if totals else []))
    out = null_safe_join(local, offs, by + ["_slice"])
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop("_slice", *[f"_loc_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def midranks(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Average rank (1-based, ties share the mean rank) of each distinct value: (by, value, cnt, midrank, n)."""
    by = list(by or [])
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    run = prefix_sums(counts, value, ["cnt"], by, inclusive=False)
    return run.select(*by, value, "cnt", (F.col("cum_cnt") + (F.col("cnt") + 1) / 2.0).alias("midrank"),
                      F.col("tot_cnt").alias("n"))


def auc_table(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve per group: P(score of a positive > score of a negative), ties one half.

    Counts positives and negatives per distinct score, then a running count of
    negatives below each score: AUC = sum(pos * (neg_below + neg_equal / 2)) / (P * N).
    """
    by = list(by or [])
    cells = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    return auc_of_counts(cells, score, by)


def auc_of_counts(cells: DataFrame, score: str, by: list[str] | None = None) -> DataFrame:
    """``auc_table`` from one row per score with its numbers of positives (``pos``) and negatives (``neg``)."""
    by = list(by or [])
    run = prefix_sums(cells, score, ["neg", "pos"], by, inclusive=False)
    part = run.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return part.select(*by, "n_pos", "n_neg",
                       F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                              F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))
