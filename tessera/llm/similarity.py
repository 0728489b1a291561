"""Near duplicates: all documents whose sets of word shingles have a Jaccard similarity of at least 3/4.

Universe partition. Documents of similar size split the hash space of shingles
into the same segments. Two linked documents of sizes a and b differ in at most
H = (a + b) / 7 shingles, so all but H of a document's segments hold exactly
the same shingles in the other one. Hence it is enough that every document
shows H + 1 of its segments, if all pick them in the same order. They pick the
rarest first, by a sketch of how often each shingle occurs in the corpus, so
passages that many documents share cost nothing where the rest of a text is its own.

Documents that show an equal segment are compared with the smallest of them,
then joined into groups; only members of different groups are compared
further, and only if their distances to that smallest one allow a link (the
Jaccard distance obeys the triangle inequality). No link is lost, and a group
of thousands of near copies needs no more than a few comparisons per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buffers import slices
from tessera.llm.components import connected_components
from tessera.llm.shingles import mix, shingle_sets
from tessera.llm.steps import stored
from tessera.session import ensure_checkpoint_dir

CELLS, PARTS = 1 << 20, 64
#: Size of the bit tables that say which sets are wanted.
BITS = 1 << 26
#: Sets of one signature that are compared at a time.
BLOCK = 3000
FARTHEST = 0.25


def set_id(found: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal ids."""
    return int((mix(found + np.uint64(0x632BE59BD9B4E019)).sum() + np.uint64(len(found))).astype(np.int64)) if len(found) else 0


def cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def merge_parts(rows: DataFrame, join: np.ufunc, dtype: str) -> np.ndarray:
    """Merge tables of a fixed size that tasks sent as ``PARTS`` rows (part, data) each."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"], batch["data"], strict=True):
                values = np.frombuffer(data, dtype)
                total[part] = join(total[part], values) if part in total else values
        yield pd.DataFrame({"part": list(total), "data": [v.tobytes() for v in total.values()]})

    merged = rows.select("part", "data").repartition(PARTS, "part").mapInPandas(add, "part int, data binary").collect()
    return np.concatenate([np.empty(0, dtype), *(np.frombuffer(r["data"], dtype) for r in sorted(merged))])


def describe(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, set_id), and rows (part, data) that count shingles by cell for each task."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("part", pa.int32()), ("data", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            counts += np.bincount(cell(np.concatenate(sets)), minlength=CELLS).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([set_id(s) for s in sets], pa.int64()), none.cast(pa.int32()),
                                              none.cast(pa.binary())], schema=schema)
        if counts.any():
            none = pa.nulls(PARTS).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(PARTS), pa.int32()),
                                              pa.array([c.tobytes() for c in np.split(counts, PARTS)], pa.binary())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, set_id long, part int, data binary")


def signatures(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All signatures under which a document with these shingles is listed.

    It takes part in the band of its own size, and in the next one if linked
    documents may be there; a band has half as many segments as its largest
    size. A document with too few filled segments lists them all, and its
    rarest single shingles besides: a partner with enough segments shares one
    of them, and a partner with too few shares a single shingle.
    """
    n, mixed, rare = len(found), mix(found), counts[cell(found)]
    largest = 4 * n // 3
    out = []
    for band in range(n.bit_length(), largest.bit_length() + 1):
        most = (n + min(largest, (1 << band) - 1)) // 7  # shingles by which linked documents can differ
        index = found >> np.uint64(65 - band) if band > 1 else np.zeros(n, np.uint64)
        first = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
        shown = mix(np.add.reduceat(mixed, first) + index[first] * np.uint64(0xA0761D6478BD642F) + np.uint64(band))
        if len(first) > most:
            shown = shown[np.lexsort((shown, np.minimum.reduceat(rare, first)))[:most + 1]]
        else:
            single = mix(found + np.uint64(band))
            out.append(single[np.lexsort((single, rare))[:most + 1]])
        out.append(shown)
    return np.concatenate(out)


def list_signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Rows (signature, set_id). A task lists equal sets once, as far as its memory of the last 100,000 goes."""
    schema = pa.schema([("signature", pa.int64()), ("set_id", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # a table of fixed size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            out, ids = [], []
            for found in shingle_sets(batch.column("text")):
                if len(found) and (name := set_id(found)) not in seen:
                    seen.add(name)
                    out.append(signatures(found, shared.value))
                    ids.append(np.full(len(out[-1]), name, np.int64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(ids))],
                                                 schema=schema)
            if len(seen) > 100_000:
                seen.clear()

    return docs.select("text").mapInArrow(scan, "signature long, set_id long")


def meetings(listed: DataFrame) -> DataFrame:
    """(signature, a, b, crowd): every other set b listed under a signature, with the smallest one, a.

    A sorted stream, so that a signature may have any number of sets. Where ``crowd`` is false, b is the only other one.
    """
    schema = pa.schema([("signature", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("crowd", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign, first, last = None, 0, 0  # the signature that the last batch ended in, its smallest and latest set
        for batch in batches:
            if not batch.num_rows:
                continue
            s, b = (np.asarray(batch.column(i)) for i in (0, 1))
            new = np.append(sign is None or s[0] != sign, s[1:] != s[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(s)), -1))
            a = np.where(start >= 0, b[start], first)
            again = np.append(not new[0] and b[0] == last, (b[1:] == b[:-1]) & ~new[1:])
            keep = (a != b) & ~again
            sign, first, last = s[-1], a[-1], b[-1]
            edge = (s == s[0]) | (s == s[-1])  # may go on in the batches before and after
            s, a, b, edge = s[keep], a[keep], b[keep], edge[keep]
            next_to = s[1:] == s[:-1]
            crowd = edge | np.append(next_to, False)[:len(s)] | np.append(False, next_to)[:len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(s), pa.array(a), pa.array(b), pa.array(crowd)], schema=schema)

    return (listed.repartition("signature").sortWithinPartitions("signature", "set_id")
            .mapInArrow(scan, "signature long, a long, b long, crowd boolean"))


def mark_sets(wanted: DataFrame) -> Broadcast:
    """The wanted set ids as a bit table of fixed size; where it fills up, ``is_marked`` lets more sets pass, never fewer."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            slot = batch["set_id"].to_numpy() & (BITS - 1)
            np.bitwise_or.at(table, slot >> 3, (128 >> (slot & 7)).astype(np.uint8))
        yield pd.DataFrame({"part": range(PARTS), "data": [p.tobytes() for p in np.split(table, PARTS)]})

    marked = merge_parts(wanted.coalesce(8).mapInPandas(mark, "part int, data binary"), np.bitwise_or, "u1")
    return wanted.sparkSession.sparkContext.broadcast(marked if len(marked) else np.zeros(BITS // 8, np.uint8))


def is_marked(table: np.ndarray, ids: np.ndarray | int) -> np.ndarray | int:
    slot = ids & (BITS - 1)
    return table[slot >> 3] >> (7 - (slot & 7)) & 1


def both_ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id")))


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, n, profile, shingles) of the wanted sets and, by chance, of a few others.

    A profile says for each of 2,048 parts of the hash space whether it holds an
    odd number of the shingles; two profiles never differ in more bits than the
    sets in shingles. A set that several tasks meet is returned by each of them.
    """
    held = mark_sets(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            ids, data, profiles = [], [], []
            for found in shingle_sets(batch.column("text")):
                name = set_id(found)
                if is_marked(held.value, name) and name not in seen:
                    seen.add(name)
                    ids.append(name)
                    data.append(found.tobytes())
                    parts = np.bincount((found >> np.uint64(53)).astype(np.int64), minlength=2048)
                    profiles.append(np.packbits(parts & 1).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([len(d) // 8 for d in data], pa.int64()),
                                              pa.array(profiles, pa.binary()), pa.array(data, pa.binary())],
                                             names=["set_id", "n", "profile", "shingles"])
            if len(seen) > 100_000:
                seen.clear()

    return docs.select("text").mapInArrow(scan, "set_id long, n long, profile binary, shingles binary")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, distance, linked) of each pair of sets, from their whole shingle sets."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                same[i] = (x[at] == y).sum()
                total[i] = len(x) + len(y) - same[i]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(1 - same / np.maximum(total, 1)),
                                              pa.array(100 * same >= 75 * total)], ["a", "b", "distance", "linked"])

    held = mark_sets(both_ends(pairs))

    @F.pandas_udf("boolean")
    def wanted(ids: pd.Series) -> pd.Series:
        return pd.Series(is_marked(held.value, ids.to_numpy()) == 1)

    # Whole sets are the bulk of the data. Only those of these pairs move, and the shuffle that drops repeated ones serves both joins.
    once = sets.select("set_id", "shingles").filter(wanted("set_id")).dropDuplicates(["set_id"])
    return pairs.join(once.toDF("b", "y"), "b").join(once.toDF("a", "x"), "a").select("a", "b", "x", "y").mapInArrow(
        measure, "a long, b long, distance double, linked boolean")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 3/4 or more; component_id is the smallest doc_id that links
    lead to. Texts that are null or have no word are linked with nothing.
    Repeated rows stay, and rows without doc_id never name a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = stored(describe(docs))
    counts = merge_parts(described.filter("part is not null"), np.add, "u4")
    found = described.filter("part is null").select("doc_id", "n_shingles", "set_id")
    if not len(counts):
        return found.drop("set_id").withColumn("component_id", F.col("doc_id"))
    met = stored(meetings(list_signatures(docs, counts)))
    pairs = stored(met.select("a", "b").distinct())
    sets = stored(shingles_of(docs, both_ends(pairs)))
    facts = stored(sets.select("set_id", "n", "profile").dropDuplicates(["set_id"]))
    likely = (pairs.join(facts.toDF("b", "b_n", "b_profile"), "b").join(facts.toDF("a", "a_n", "a_profile"), "a")
              .mapInPandas(_bounds, "a long, b long, least double, likely boolean"))
    likely = stored(likely)
    # Pairs that were ruled out stay, with bounds of their distance.
    measured = stored(likely.join(distances(likely.filter("likely").select("a", "b"), sets), ["a", "b"], "left")
                      .select("a", "b", F.coalesce("distance", "least").alias("least"), F.coalesce("distance", F.lit(1.0)).alias("most"),
                              F.coalesce("linked", F.lit(False)).alias("linked")))
    links = stored(measured.filter("linked").select("a", "b"))
    names = connected_components(links)
    crowds = stored(_crowds_with_strays(met, measured, names))
    # The closest candidate of each stray joins most of them to their group. Signatures where strays
    # have further candidates are then searched in full.
    tried = stored(_candidates(crowds, names, facts, closest=True))
    links = stored(links.unionByName(_linked(tried, sets)))
    names = connected_components(links)
    left = crowds.join(tried.filter("further").select("signature").distinct(), "signature")
    links = stored(links.unionByName(_linked(_candidates(left, names, facts, closest=False), sets)))
    names = connected_components(links)
    named = (found.join(names, found["set_id"] == names["node"], "left")
             .withColumn("name", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))).drop("node", "component"))
    smallest = named.groupBy("name").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "name", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _with_groups(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add the group of each set b, and whether it is a stray: in another group than a."""
    for c in "ab":
        rows = rows.join(names.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")), c, "left")
    group = F.coalesce("b_group", "b")
    return rows.withColumn("group", group).withColumn("stray", group != F.coalesce("a_group", "a")).drop("a_group", "b_group")


def _crowds_with_strays(met: DataFrame, measured: DataFrame, names: DataFrame) -> DataFrame:
    """The meetings under signatures where links can still be missing, with the bounds of each pair's distance.

    Two linked sets of different groups meet under a signature where at least
    one of them is in another group than the smallest set. Near copies meet under
    many signatures; of those that list the same sets, one is kept.
    """
    strays = _with_groups(measured.select("a", "b", "least", "most"), names)
    crowds = met.filter("crowd").drop("crowd").join(strays.select("a", "b", "least", "most", "stray"), ["a", "b"])
    members = [F.bit_xor(F.xxhash64("b", F.lit(i))).alias(f"members{i}") for i in (0, 1)]
    wanted = (crowds.groupBy("signature").agg(F.min("a").alias("a"), F.count("*").alias("count"), F.max("stray").alias("any"), *members)
              .filter("any and count > 1").groupBy("a", "count", "members0", "members1").agg(F.min("signature").alias("signature")))
    return crowds.drop("stray").join(wanted.select("signature", F.ceil(F.col("count") / BLOCK).alias("blocks")), "signature")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return distances(stored(pairs.select("a", "b").distinct()), sets).filter("linked").select("a", "b")


def _candidates(crowds: DataFrame, names: DataFrame, facts: DataFrame, closest: bool) -> DataFrame:
    """(signature, a, b, further): sets that met under a signature, are in different groups so far and may be linked.

    The sets of a signature are dealt to blocks, and every two blocks are
    compared in one go. With ``closest``, only the likeliest partner of each
    stray in a block is returned; ``further`` says whether there are others.
    """
    pairs = _with_groups(crowds.select("a", "b").distinct(), names)
    rows = crowds.join(pairs, ["a", "b"])
    wanted = rows.groupBy("signature").agg(F.max("stray").alias("any")).filter("any").select("signature")
    rows = (rows.join(wanted, "signature").join(facts.withColumnRenamed("set_id", "b"), "b")
            .withColumn("own", F.pmod(F.xxhash64("b"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "own", "b", "group", "stray", "least", "most", "n", "profile"))
    return (rows.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
            .mapInPandas(partial(_possible_links, closest=closest), "signature long, a long, b long, further boolean"))


def _bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The least distance of each pair by its profiles, and whether sizes and profiles allow a link."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c]), np.uint64).reshape(len(batch), -1) for c in ("a_profile", "b_profile"))
        low, high = np.minimum(batch["a_n"], batch["b_n"]), np.maximum(batch["a_n"], batch["b_n"])
        apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        apart = np.maximum(apart, high - low)
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "least": 2 * apart / (low + high + apart),
                            "likely": 7 * apart <= low + high})


def _possible_links(batches: Iterator[pd.DataFrame], closest: bool) -> Iterator[pd.DataFrame]:
    """Pairs of a stray and a set of another group that sizes, distances and profiles allow to be linked."""
    rest = None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        keys = rows[["signature", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist()
        if batch is None:
            starts.append(len(rows))
        rest = rows.iloc[starts[-1]:]
        name, group, stray, least, most, n, own = (rows[c].to_numpy() for c in ("b", "group", "stray", "least", "most", "n", "own"))
        profile = np.frombuffer(b"".join(rows["profile"]), np.uint64).reshape(len(rows), -1)
        found = [np.empty((0, 4), np.int64)]
        for at, end in pairwise(starts):
            for x in (np.flatnonzero(stray[at:end]) + at).tolist():
                y = slice(at, end)
                maybe = ((group[y] != group[x]) & (4 * np.minimum(n[y], n[x]) >= 3 * np.maximum(n[y], n[x]))
                         & (least[y] - most[x] <= FARTHEST + 1e-9) & (least[x] - most[y] <= FARTHEST + 1e-9)
                         & ((own[y] != own[x]) | (keys[at, 1] == keys[at, 2])))
                y = np.flatnonzero(maybe) + at
                apart = np.bitwise_count(profile[y] ^ profile[x]).sum(axis=1, dtype=np.int64)
                total = n[y] + n[x]
                near = 7 * apart <= total
                y, apart = y[near], (apart / total)[near]
                further = closest and len(y) > 1
                if further:
                    y = y[[apart.argmin()]]
                pairs = np.sort(np.column_stack([np.full(len(y), name[x]), name[y]]), axis=1)
                found.append(np.column_stack([np.full(len(y), keys[at, 0]), pairs, np.full(len(y), further)]))
        made = pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["signature", "a", "b", "further"])
        yield made.astype({"further": bool})
