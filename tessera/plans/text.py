"""TF-IDF terms and topics of review messages, and category association rules."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import attach
from tessera.sources.sinks import write_outputs
from tessera.sources.tables import Tables

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def term_counts(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """(doc, term, tf) from lower-cased text split into tokens."""
    toks = docs.select(doc, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0))
                       .alias("term"))
    return toks.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(docs: DataFrame, doc: str, text: str, min_df: int = 10, max_df: float = 0.85,
          vocab_size: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Smoothed TF-IDF with unit-length document vectors over a pruned vocabulary.

    idf = ln((1 + n) / (1 + df)) + 1. Terms need df >= min_df and df <= max_df n;
    the vocab_size most frequent of them (ties by term) are kept. Returns
    (weights: doc, term, tf, weight; vocabulary: term, df, idf, total, index).
    """
    tc = term_counts(docs, doc, text)
    n = docs.select(doc).distinct().agg(F.count(F.lit(1)).alias("n_docs"))
    stats = tc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    kept = attach(stats, n).filter(
        (F.col("df") >= min_df) & (F.col("df") <= max_df * F.col("n_docs")))
    vocab = kept.orderBy(F.col("total").desc(), "term").limit(vocab_size)
    vocab = vocab.select("term", "df", "total", "n_docs",
                         (F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1).alias("idf"),
                         (F.row_number().over(Window.orderBy(F.col("total").desc(), "term")) - 1).alias("index"))
    raw = tc.join(F.broadcast(vocab.select("term", "idf")), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(doc).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    weights = raw.join(norms, doc).select(doc, "term", "tf", (F.col("w") / F.col("_norm")).alias("weight"))
    return weights, vocab


def _one_star_messages(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).order_reviews.filter((F.col("review_score") == 1)
                                                 & F.col("review_comment_message").isNotNull()).distinct()
    return r.select(F.md5(F.to_json(F.struct(*r.columns))).alias("doc_id"), "review_comment_message")


def negative_review_terms_topics(spark: SparkSession, root: str, k: int = 15, out_dir: str | None = None
                                 ) -> DataFrame:
    """The 15 terms with the largest summed TF-IDF weight over one-star review messages.

    Also writes three LDA topics with eight terms each, fitted on the weights (``topics``).
    """
    write_outputs(spark, "negative_review_terms_topics", {"topics": negative_review_topics(spark, root)}, out_dir)
    weights, vocab = tfidf(_one_star_messages(spark, root), "doc_id", "review_comment_message")
    tot = weights.groupBy("term").agg(F.sum("weight").alias("total_weight"))
    top = tot.join(vocab.select("term", "df", "idf"), "term").orderBy(F.col("total_weight").desc(), "term").limit(k)
    return top.select("term", "df", "idf", "total_weight",
                      F.row_number().over(Window.orderBy(F.col("total_weight").desc(), "term")).cast("int")
                      .alias("rank"))


def negative_review_topics(spark: SparkSession, root: str, topics: int = 3, words: int = 8, seed: int = 7
                           ) -> DataFrame:
    """Three topics of one-star messages from LDA fitted on the TF-IDF weights, eight terms each."""
    weights, vocab = tfidf(_one_star_messages(spark, root), "doc_id", "review_comment_message")
    size = vocab.count()
    idx = weights.join(F.broadcast(vocab.select("term", "index")), "term")

    to_vec = F.udf(lambda pairs: Vectors.sparse(size, sorted((int(i), float(w)) for i, w in pairs)), VectorUDT())
    docs = idx.groupBy("doc_id").agg(F.collect_list(F.struct("index", "weight")).alias("p")) \
              .select("doc_id", to_vec("p").alias("features"))
    model = LDA(k=topics, maxIter=10, seed=seed, optimizer="online", subsamplingRate=1.0).fit(docs)
    desc = model.describeTopics(words)
    ex = desc.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
    return ex.join(F.broadcast(vocab.select(F.col("index").alias("tix"), "term")), F.col("t.termIndices") == F.col("tix")) \
             .select("topic", (F.col("pos") + 1).alias("rank"), "term", F.col("t.termWeights").alias("weight"))


# ---------------------------------------------------------------- baskets

def category_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One transaction per order: the sorted set of English category names of its lines."""
    t = Tables(spark, root)
    lines = (t.order_items.select("order_id", "product_id")
             .join(t.products.select("product_id", "product_category_name"), "product_id")
             .join(t.category_translation, "product_category_name")
             .filter(F.col("product_category_name_english").isNotNull()))
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name_english")).alias("items"))


def association_rules(baskets: DataFrame, items: str = "items", min_support: float = 0.01,
                      min_lift: float = 1.2) -> DataFrame:
    """All rules A -> C (disjoint, non-empty, A u C frequent) with support, confidence and lift.

    Frequent sets come from MLlib's FP-growth; every split of a frequent set
    into antecedent and consequent is enumerated by bitmask, so consequents may
    hold several items, and both sides' supports are looked up by set.
    """
    n = baskets.count()
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=0.0).fit(baskets)
    freq = model.freqItemsets.select(F.array_sort("items").alias("set"), (F.col("freq") / F.lit(n)).alias("support"))
    big = freq.filter(F.size("set") >= 2)
    splits = big.select("set", "support", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("set")).cast("int") - 2))
                        .alias("mask"))
    pick = F.expr("filter(set, (x, i) -> ((mask >> i) & 1) = 1)")
    drop = F.expr("filter(set, (x, i) -> ((mask >> i) & 1) = 0)")
    rules = splits.select(pick.alias("antecedent"), drop.alias("consequent"), "support")
    sup = freq.select(F.col("set").alias("_s"), F.col("support").alias("_sup"))
    r = (rules.join(F.broadcast(sup.withColumnRenamed("_s", "antecedent").withColumnRenamed("_sup", "sup_a")),
                    "antecedent")
         .join(F.broadcast(sup.withColumnRenamed("_s", "consequent").withColumnRenamed("_sup", "sup_c")), "consequent"))
    out = r.select("antecedent", "consequent", "support", (F.col("support") / F.col("sup_a")).alias("confidence"),
                   (F.col("support") / F.col("sup_a") / F.col("sup_c")).alias("lift"))
    return out.filter(F.col("lift") >= min_lift)


def category_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between product categories bought together (support 1%, lift at least 1.2)."""
    return association_rules(category_baskets(spark, root))
