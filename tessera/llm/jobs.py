"""The operators applied to a folder of Parquet tables, one function of (spark, folder) per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chat, clusters, credentials, fingerprints, language, mixing, neighbours, packing, prefix_trie, quality, rules,
                         similarity, token_counts)
from tessera.llm.steps import stored
from tessera.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by known pattern, a digest of those spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = credentials.find_credentials(docs, credentials.learn_formats(docs))
    known = F.filter("spans", lambda s: s["kind"] != "learned")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(known), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train_quality(docs)).withColumn("keep", F.col("quality") >= 0.5)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the 5-2-1 mix of all sources takes."""
    sized = mixing.document_sizes(_table(spark, folder, "documents")).checkpoint()
    mixed = mixing.with_copies(sized, mixing.plan_mix(sized), F.col("key"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language.predict_language(docs, language.learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted windows of 1,024 tokens."""
    return chat.read_back(chat.format_conversations(turns, tokenizer_file("byte_bpe_50k.tiktoken")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of a copy whose last quarter comes from the next document."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.build_lexicon(docs)
    own = fingerprints.add_fingerprint(docs, "text", lexicon, "own")
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = (fingerprints.with_next(own, ["text", "own"], "next")
              .withColumn("n_chars", F.length("text").cast("long")).withColumn("next_own", F.col("next.own"))
              .withColumn("text", F.concat(F.substring("text", F.lit(1), F.length("text") - quarter),
                                           F.substring("next.text", F.lit(1), quarter))).drop("next"))
    both = fingerprints.add_fingerprint(edited, "text", lexicon, "changed")
    return both.select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"),
                       fingerprints.written("own").alias("fingerprint"), fingerprints.written("changed").alias("edited_fingerprint"),
                       fingerprints.likeness("own", "changed").alias("near_edited"),
                       fingerprints.likeness("own", "next_own").alias("near_next"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similarity.near_duplicates(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after three rounds of k-means with 16 centroids, and how tight the clusters are."""
    vectors, centroids = clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    vectors = stored(vectors)
    digests = spark.createDataFrame([(i, clusters.centroid_digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    tightness = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = tightness.agg(F.sum("cluster_inertia").alias("inertia"))
    about = tightness.crossJoin(whole).join(digests, "cluster")  # one row per cluster
    return vectors.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules, and the figures behind the two most basic ones."""
    docs = _table(spark, folder, "documents")
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = rules.judge_texts(docs, rules.order_rules(docs), report)
    return judged.select("doc_id", *report, rules.base_failed().alias("base_failed"), "kept")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share or have alone, what caching it saves, and a digest of those that end there."""
    nodes, ends = prefix_trie.conversation_trie(turns, conversations)
    return nodes.join(prefix_trie.digest_ends(ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
