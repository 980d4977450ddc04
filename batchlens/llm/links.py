"""Groups of linked rows: connected components, and whole groups from sorted batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import written_table


def components(edges: DataFrame) -> DataFrame:
    """Node and the smallest node of its component (root), from edges with columns a and b.

    Edges are moved to smaller and smaller neighbours until every node hangs
    on its root.  The two steps alternate: nodes above a node join its
    smallest neighbour, then nodes below it do.  The number of edges never
    grows and no component is gathered anywhere.  Each round's edges are a
    written table, so its size is known when the next round's joins are planned.
    """

    def written(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = written_table(e.distinct(), "links")
        return e, tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, state = written(edges.where("a <> b").select(high, low))
    while True:
        neighbours = edges.union(edges.select("b", "a"))
        smallest = neighbours.groupBy(F.col("a").alias("b")).agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.join(smallest, "b").select("a", F.col("m").alias("b"))
        moved = moved.join(moved.groupBy("a").agg(F.min("b").alias("m")), "a")
        pairs = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        before = state
        edges, state = written(moved.select(F.inline(pairs)).where("a <> b"))
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def block_pairs(member: Column, blocks: Column) -> Column:
    """Keys of all pairs of blocks that hold a member's block, to be exploded.

    Members of a group fall into ``blocks`` blocks by hash.  Any two of them
    meet under one key, and no key holds more than two blocks, so a group of
    any size is compared piece by piece.  A group of one block has one key.
    """
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda j: F.least(own, j) * blocks + F.greatest(own, j))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal ``keys``, from batches sorted by them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch[k].to_numpy() for k in keys]
        new = np.zeros(len(batch), bool)
        new[0] = not held or any(held[-1][k].iloc[-1] != v[0] for k, v in zip(keys, values, strict=True))
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        begins = np.flatnonzero(new).tolist()
        first = begins[0] if begins else len(batch)
        if first:
            held.append(batch.iloc[:first])
        for a, b in zip(begins, [*begins, len(batch)][1:], strict=True):
            if held:
                yield pd.concat(held) if len(held) > 1 else held[0]
            held = [batch.iloc[a:b]]
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that hold each component of ``n`` members together, one fewer than its members.

    ``linked(x, others)`` tells which of ``others`` are linked with x.  A
    member that has been reached is not compared again, so a group of copies
    costs about one comparison a member.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            hit = linked(x, rest)
            found = rest[hit].tolist()
            yield from ((x, y) for y in found)
            reached += found
            rest = rest[~hit]
