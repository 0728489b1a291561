"""Imputation of product weight and dimensions: nearest donors and iterative regression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import uniform01
from tessera.operators.linear import gram, ols_from_gram
from tessera.operators.nearest import cells_within, cut_space, own_cell
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import Tables

DIMS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def _present(col: str) -> F.Column:
    return F.col(col).isNotNull()


def knn_impute(df: DataFrame, key: str, cols: list[str], k: int = 5, cell_rows: int = 5000, max_depth: int = 12) -> DataFrame:
    """Fill each null with the mean of that column over the k nearest donors (null-aware Euclidean distance).

    Donors for a column are the rows where it is present; the distance uses the
    coordinates present in both rows, scaled by (number of columns / number
    used), and ties go to the smaller key. NaN counts as null. A row that shares no coordinate with a donor stays null.

    Which coordinates two rows share depends only on which columns each has. So
    for every such pair of patterns the donors are cut into cells of about
    ``cell_rows`` rows along the shared coordinates. A query meets its own cell, and
    other cells only where they reach closer than its k-th donor so far. Equal
    queries are searched once, and of donors in the same place only the k
    smallest keys take part. The driver cuts the cells from at most 64 times 2 ** ``max_depth`` sampled rows per pattern.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    m = len(cols)
    clean = df.withColumns({c: F.when(~F.isnan(c), F.col(c)).cast("double") for c in cols})
    pattern = sum((_present(c).cast("int") * (1 << i) for i, c in enumerate(cols)), F.lit(0))
    values = F.array(*cols)
    known = clean.select(F.col(key).cast("string").alias("key"), values.alias("values"), pattern.alias("has")).checkpoint()
    patterns = {r["has"]: r["count"] for r in known.groupBy("has").count().collect()}
    pairs = [(asks, has, asks & has) for asks in patterns for has in patterns if asks & has and has & ~asks]
    if not pairs:
        return clean

    def placed(rows: DataFrame, shared: dict[int, set[tuple[int, int]]]) -> DataFrame:
        """Rows once per space (donor pattern, shared columns) that their pattern takes part in, with their point there."""
        spaces = F.create_map(*[x for has, found in shared.items()
                                for x in (F.lit(has), F.array(*[F.struct(F.lit(d).alias("donor"), F.lit(s).alias("shared")) for d, s in sorted(found)]))])
        point = F.array_compact(F.array(*[F.when(F.col("space.shared").bitwiseAND(1 << i) != 0, F.col("values")[i]) for i in range(m)]))
        return rows.filter(F.col("has").isin(*shared)).withColumn("space", F.explode(spaces[F.col("has")])).withColumn("point", point)

    asked, given = defaultdict(set), defaultdict(set)
    for asks, has, shared in pairs:
        asked[asks].add((has, shared))
        given[has].add((has, shared))
    same_place = Window.partitionBy("space", "point").orderBy("key")
    donors = placed(known, given).withColumn("rank", F.row_number().over(same_place)).filter(F.col("rank") <= k).select("space", "point", "key", "values").checkpoint()
    queries = placed(known.select("values", "has").distinct(), asked).select("space", "point", F.to_json("values").alias("query"))

    sizes = {tuple(r["space"]): r["count"] for r in donors.groupBy("space").count().collect()}
    depths = {s: min(max_depth, max(0, math.ceil(math.log2(n / cell_rows)))) for s, n in sizes.items()}
    cuts = {s: (np.empty(0, int), np.empty(0)) for s in sizes}
    for s in (s for s, depth in depths.items() if depth):
        share = min(1.0, 64 * 2 ** depths[s] / sizes[s])
        sample = donors.filter((F.col("space.donor") == s[0]) & (F.col("space.shared") == s[1]) & (uniform01(0, "key") < share)).select("point").toPandas()
        cuts[s] = cut_space(with_spare(sample["point"]), depths[s])

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in batches:
            spaces = t["space"].map(lambda s: (s["donor"], s["shared"]))
            cell = pd.Series(0, t.index, "int64")
            for s, part in t.groupby(spaces):
                cell[part.index] = own_cell(with_spare(part["point"]), *cuts[s])
            yield t.assign(cell=cell)

    def search(first: bool):
        def run(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if asking.empty:
                return pd.DataFrame()
            rows = rows.sort_values("key", ignore_index=True)
            found, others = [], []
            points = np.array(rows["point"].tolist(), float)
            for point in asking["point"]:
                squares = ((points - point) ** 2).sum(axis=1) if len(rows) else np.empty(0)
                limit = np.partition(squares, k - 1)[k - 1] if len(squares) >= k else math.inf
                some = np.flatnonzero(squares <= limit)
                best = some[np.argsort(squares[some], kind="stable")][:k]
                found.append([{"far": math.sqrt(m / len(point) * squares[j]), "key": rows["key"][j], "values": rows["values"][j]} for j in best])
                others.append(limit)
            out = pd.DataFrame({"space": asking["space"], "point": asking["point"], "query": asking["query"], "near": found})
            if first:
                s = asking["space"].iloc[0]
                # A little further than the k-th donor, so that ties behind a border are seen.
                row, cell = cells_within(with_spare(asking["point"]), np.sqrt(others) * (1 + 1e-9) + 1e-12, *cuts[s["donor"], s["shared"]])
                more = pd.Series(cell).groupby(row).agg(list).reindex(range(len(out)))
                out["others"] = [c if isinstance(c, list) else [] for c in more]
            return out
        return run

    space = "space struct<donor:int,shared:int>, point array<double>"
    near = "near array<struct<far:double,key:string,values:array<double>>>"
    hosts = donors.mapInPandas(own, f"{space}, key string, values array<double>, cell long").groupBy("space", "cell")
    asking = queries.mapInPandas(own, f"{space}, query string, cell long")
    at_home = asking.groupBy("space", "cell").cogroup(hosts).applyInPandas(search(True), f"{space}, query string, {near}, others array<long>").checkpoint()
    guests = at_home.select("space", "point", "query", F.explode("others").alias("cell"))
    away = guests.groupBy("space", "cell").cogroup(hosts).applyInPandas(search(False), f"{space}, query string, {near}")

    candidates = at_home.select("query", "near").unionByName(away.select("query", "near")).groupBy("query").agg(
        F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))

    def fill(i: int) -> F.Column:
        with_value = F.slice(F.filter("near", lambda d: d["values"][i].isNotNull()), 1, k)
        return F.when(F.size(with_value) > 0, F.aggregate(with_value, F.lit(0.0), lambda total, d: total + d["values"][i]) / F.size(with_value))

    fills = candidates.select("query", *[fill(i).alias(f"_fill{i}") for i in range(m)])
    complete = pattern == (1 << m) - 1
    filled = clean.filter(~complete).withColumn("query", F.to_json(values)).join(fills, "query", "left")
    return clean.filter(complete).unionByName(filled.select(
        *[F.coalesce(c, f"_fill{cols.index(c)}").alias(c) if c in cols else F.col(c) for c in df.columns]))


def with_spare(points: pd.Series) -> np.ndarray:
    """Points as rows of a table, and the spare last column that ``cut_space`` expects."""
    return np.column_stack([np.array(points.tolist(), float), np.full(len(points), 0.5)])


def product_dims_impute_knn(spark: SparkSession, root: str) -> DataFrame:
    """Missing product weight and dimensions from the mean of the five nearest products with that value."""
    p = Tables(spark, root).products.select("product_id", *DIMS)
    return knn_impute(p, "product_id", DIMS)


def iterative_impute(df: DataFrame, cols: list[str], rounds: int = 10, ridge: float = 1e-6) -> DataFrame:
    """Start from column means, then regress each column on the others (observed rows) and refill, in rounds.

    Each regression is one Gram aggregate; the refilled table is checkpointed
    after every round so the lineage stays one round deep.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    cur = df.select("*", *[F.col(c).isNull().alias(f"_miss_{c}") for c in cols])
    cur = cur.select(*[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in cols else F.col(c)
                       for c in cur.columns]).checkpoint(eager=True)
    for _ in range(rounds):
        for c in cols:
            others = [o for o in cols if o != c]
            g = gram(cur.filter(~F.col(f"_miss_{c}")), c, others)[()]
            fit = ols_from_gram(g, ridge=np.diag([0.0] + [ridge] * len(others)))
            pred = F.lit(float(fit.beta[0]))
            for b, o in zip(fit.beta[1:], others):
                pred = pred + F.lit(float(b)) * F.col(o)
            cur = cur.withColumn(c, F.when(F.col(f"_miss_{c}"), pred).otherwise(F.col(c)))
        cur = cur.checkpoint(eager=True)
    return cur.select(*df.columns, F.concat_ws(",", *[F.when(F.col(f"_miss_{c}"), F.lit(c)) for c in cols])
                      .alias("imputed_columns"))


def product_dims_impute_iterative(spark: SparkSession, root: str) -> DataFrame:
    """Missing product weight and dimensions by rounds of regression on the other dimensions."""
    p = Tables(spark, root).products.select("product_id", *DIMS)
    return iterative_impute(p, DIMS)

