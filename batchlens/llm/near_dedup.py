"""Near duplicates: an inverted join of MinHash signatures, confirmed on full shingle sets.

Each distinct shingle set is posted under its signature's coordinate-value
pairs.  Pairs that every linked partner could only find last are skipped:
a set looks in its rarest lists, as many as leave fewer than the match
threshold out.  In a list, signatures that collide often enough are joined,
and the clusters so found are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.links import block_pairs, components, spanning_links, whole_groups
from batchlens.llm.words import LOWER_CASE, encoded, mix, slices, window_hashes, word_hashes
from batchlens.session import scratch_path

#: Two documents are linked from this percentage of shared shingles on.
MIN_SIMILARITY = 80
#: Coordinates of a signature, and how many must be equal for two sets to be compared in full.
#: Sets that share 80 % of their shingles have fewer equal ones once in 100,000 pairs.
COORDINATES, MIN_MATCHES = 40, 20
#: Members of a posting list, and shingles of a cluster, that one block holds.
LIST_BLOCK, CLUSTER_BLOCK = 4096, 2_000_000

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None]


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` lower-cased words.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    for a, b in slices(texts):
        words, firsts = word_hashes(texts[a:b], LOWER_CASE)
        shingles = window_hashes(words, width)
        for begin, end in zip(firsts, firsts[1:], strict=False):
            if end - begin >= width:
                yield np.unique(shingles[begin : end - width + 1])
            else:
                yield window_hashes(words[begin:end], int(end - begin)) if end > begin else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per coordinate: the least of the shingles' hashes under its seed."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = (shingles[a : a + 4096] ^ _SEEDS) * (_SEEDS | np.uint64(1))
        np.minimum(least, part.min(1), out=least)
    return mix(least + np.arange(COORDINATES, dtype=np.uint64))


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(encoded(batch["text"]), width))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "values": [signature(s).view(np.int64) if len(s) else [] for s in sets],
                }
            )

    return documents.select("doc_id", "text").mapInPandas(rows, "doc_id bigint, n_shingles bigint, set_id binary, values array<bigint>")


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all sets with at least ``MIN_MATCHES`` equal coordinates."""
    postings = classes.select("set_id", F.explode("values").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    # Of a set's shared lists, the rarest suffice: a partner with enough matches is in one of them.
    rarest = (
        postings.join(lists, "value")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("members", "value"))).alias("lists"))
        .where(F.size("lists") >= MIN_MATCHES)
        .withColumn("lists", F.slice("lists", 1, F.size("lists") - (MIN_MATCHES - 1)))
    )
    blocks = F.ceil(F.col("list.members") / LIST_BLOCK)
    posted = (
        rarest.join(classes.select("set_id", "values"), "set_id")
        # 15 bits of each value suffice for counting equal ones.
        .withColumn("values", F.transform("values", lambda v: v.bitwiseAND(0x7FFF).cast("smallint")))
        .select("set_id", "values", F.explode("lists").alias("list"))
        .select("set_id", "values", F.col("list.value").alias("value"), F.explode(block_pairs(F.col("set_id"), blocks)).alias("block"))
    )

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[bytes, bytes]] = []
        for group in whole_groups(batches, ["value", "block"]):
            if len(group) > 1:
                ids, values = group["set_id"].tolist(), np.stack(group["values"].to_numpy())
                linked = lambda x, others, v=values: (v[others] == v[x]).sum(1) >= MIN_MATCHES
                found += [(ids[x], ids[y]) for x, y in spanning_links(len(ids), linked)]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"])

    return posted.repartition("value", "block").sortWithinPartitions("value", "block").mapInPandas(rows, "a binary, b binary")


class _SharedShingles:
    """Tells which sets of a cluster are linked with one of them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        self._index(np.arange(len(sets)))

    def _index(self, members: np.ndarray) -> None:
        values = np.concatenate([self.sets[i] for i in members])
        order = np.argsort(values, kind="stable")
        self.values, self.owners, self.indexed = values[order], np.repeat(members, self.sizes[members])[order], len(members)

    def __call__(self, x: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < self.indexed:
            self._index(others)
        left, right = (np.searchsorted(self.values, self.sets[x], side) for side in ("left", "right"))
        counts = right - left
        at = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.sets))[others]
        return 100 * shared >= MIN_SIMILARITY * (self.sizes[x] + self.sizes[others] - shared)


def _confirmed(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Links (a, b) between the clusters' sets that join all similar ones.

    ``members`` holds set_id, its document ``doc_id``, n_shingles and the cluster.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks"))
    texts = documents.select("doc_id", "text").join(members.join(blocks, "cluster"), "doc_id")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(encoded(batch["text"]), width)]
            yield batch[["set_id", "cluster", "blocks"]].assign(shingles=shingles)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["cluster", "block"]):
            ids = group["set_id"].tolist()
            linked = _SharedShingles([np.frombuffer(s, np.uint64) for s in group["shingles"]])
            yield pd.DataFrame([(ids[x], ids[y]) for x, y in spanning_links(len(ids), linked)], columns=["a", "b"])

    return (
        texts.mapInPandas(sets, "set_id binary, cluster binary, blocks bigint, shingles binary")
        .withColumn("block", F.explode(block_pairs(F.col("set_id"), F.col("blocks"))))
        .repartition("cluster", "block")
        .sortWithinPartitions("cluster", "block")
        .mapInPandas(rows, "a binary, b binary")
    )


def near_duplicate_groups(documents: DataFrame, width: int = 5) -> DataFrame:
    """The near-duplicate group of every row of ``documents``.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (true for that document).  ``width`` is the number
    of words in a shingle.  Texts with the same shingles are one set, so
    copies cost nothing; texts without words are linked with nothing.  Rows
    without doc_id are compared too, but never stand for a group with others;
    a repeated row comes back with the same result.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "signatures")
    signed = _signatures(documents, width)
    signed.write.parquet(path)
    signed = spark.read.schema(signed.schema).parquet(path)

    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    with_values = classes.join(full.select("set_id", "doc_id", "n_shingles", "values"), ["set_id", "doc_id"]).dropDuplicates(["set_id"])
    clusters = components(_candidates(with_values)).withColumnsRenamed({"node": "set_id", "root": "cluster"})
    members = clusters.join(with_values.drop("values"), "set_id")
    groups = components(_confirmed(documents, members, width)).withColumnRenamed("node", "set_id")
    groups = groups.join(classes, "set_id")
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("linked_id"))
    component = groups.join(smallest, "root").select("set_id", "linked_id")
    # Copies within a set that is linked with no other have the set's smallest id.
    component = classes.join(component, "set_id", "left").select("set_id", F.coalesce("linked_id", "doc_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(component, "set_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))
    )
