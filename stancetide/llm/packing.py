"""Packing token pieces into as few fixed-length training sequences as possible.

A grouping genetic algorithm works on whole sequences instead of single pieces:
a child takes well-filled sequences from one parent, keeps those sequences of
the other parent that share no piece with them, and places the pieces left over
by best fit.  Pieces are dealt into batches of bounded size.  Several islands
evolve each batch from different seeds, and each island's best solution moves
on to the next island between epochs.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written

BATCH_PIECES = 6000
ISLANDS = 3
EPOCHS = 2
POPULATION = 3
CHILDREN = 3


Bin = tuple[int, list[int]]
"""A sequence: the tokens it holds, and its pieces by their place in ``lengths``."""


def best_fit(items: Iterable[int], lengths: list[int], bins: list[Bin], capacity: int) -> list[Bin]:
    """Put each item, in the given order, into the fullest bin that has room for it."""
    by_room: dict[int, list[int]] = {}
    open_rooms = 0
    members = [m for _, m in bins]
    rooms = [capacity - fill for fill, _ in bins]
    for k, room in enumerate(rooms):
        by_room.setdefault(room, []).append(k)
        open_rooms |= 1 << room
    for i in items:
        need = lengths[i]
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room]
            k = at.pop()
            if not at:
                open_rooms &= ~(1 << room)
            members[k].append(i)
        else:
            room, k = capacity, len(members)
            members.append([i])
            rooms.append(capacity)
        rooms[k] = left = room - need
        by_room.setdefault(left, []).append(k)
        open_rooms |= 1 << left
    return [(capacity - room, m) for room, m in zip(rooms, members)]


def fitness(bins: list[Bin], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, room gathered in few bins rather than spread."""
    return -len(bins), sum([fill * fill for fill, _ in bins]) / capacity**2


def crossover(keep: list[Bin], give: list[Bin], lengths: list[int], capacity: int, rng: random.Random) -> list[Bin]:
    """Inject half of ``give``'s well-filled bins into ``keep`` and best-fit what they displace.

    Bins of ``keep`` that share a piece with an injected one are broken up, as
    are its poorly filled ones.
    """
    well_filled = sorted([fill for fill, _ in give])[len(give) // 3]
    child = [(fill, list(m)) for fill, m in give if fill >= well_filled and rng.random() < 0.5]
    taken = {i for _, m in child for i in m}
    displaced = []
    for fill, m in keep:
        if fill >= 0.9 * capacity and taken.isdisjoint(m):
            child.append((fill, list(m)))
        else:
            displaced += [i for i in m if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, child, capacity)


def evolve(lengths: list[int], population: list[list[Bin]], capacity: int, seed: int) -> list[list[Bin]]:
    """One epoch of an island: the best ``POPULATION`` solutions after ``CHILDREN`` crossovers."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    while len(population) < POPULATION:
        spread = 0.15 * len(population)
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + spread * rng.random()))
        population.append(best_fit(order, lengths, [], capacity))
        if len(population[-1]) == least:
            break
    ranked = sorted(population, key=lambda b: fitness(b, capacity), reverse=True)
    for _ in range(CHILDREN):
        if len(ranked[0]) == least or len(ranked) < 2:
            break
        one, other = rng.sample(ranked, 2)
        ranked.append(crossover(one, other, lengths, capacity, rng))
        ranked.sort(key=lambda b: fitness(b, capacity), reverse=True)
        del ranked[POPULATION:]
    return ranked


def _bin_of(bins: list[Bin], n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.int32)
    for k, (_, members) in enumerate(bins):
        out[members] = k
    return out


def _bins(bin_of: np.ndarray, lengths: np.ndarray) -> list[Bin]:
    fills = np.bincount(bin_of, weights=lengths).astype(int).tolist()
    members: list[list[int]] = [[] for _ in fills]
    for i, k in enumerate(bin_of.tolist()):
        members[k].append(i)
    return list(zip(fills, members))


STATE = "batch long, island int, lengths array<int>, bin_of array<int>, bins int, packed double"


def _epoch(capacity: int, epoch: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        batch, island = int(rows["batch"].iloc[0]), int(rows["island"].iloc[0])
        lengths = rows["lengths"].iloc[0].tolist()
        population = [_bins(b, rows["lengths"].iloc[0]) for b in rows["bin_of"] if b is not None]
        ranked = evolve(lengths, population, capacity, hash((batch, island, epoch)))
        scores = [fitness(b, capacity) for b in ranked]
        return pd.DataFrame(
            {
                "batch": batch,
                "island": island,
                "lengths": [lengths] * len(ranked),
                "bin_of": [_bin_of(b, len(lengths)) for b in ranked],
                "bins": [-s[0] for s in scores],
                "packed": [s[1] for s in scores],
            }
        )

    return run


def _assign(pieces: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], kind="stable", ignore_index=True)
    pieces["bin"] = best["bin_of"].iloc[0]
    pieces = pieces.sort_values("bin", kind="stable")
    pieces["offset"] = pieces.groupby("bin")["length"].cumsum() - pieces["length"]
    pieces["sequence_id"] = pieces["batch"] * 2**32 + pieces["bin"]
    return pieces.drop(columns=["batch", "bin"])


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset`` in a sequence of ``max_tokens``.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` (1 to ``max_tokens``) and any
    other columns but large ones, which are better joined later.  A full piece is
    a sequence of its own.  The others are dealt into batches of about
    ``BATCH_PIECES`` by hash, so no task sees more than one batch, whatever the
    input's size.  Places in a sequence are gapless from 0.  Repeated pieces each
    get a place; an empty table gives an empty result.  Columns named ``offset`` or
    ``sequence_id`` are replaced, and ``batch`` and ``bin`` are left out.
    """
    pieces = written(pieces.drop("batch", "bin", "offset", "sequence_id"), "pieces")
    partial = pieces.where(F.col("length") < max_tokens)
    full = pieces.where(F.col("length") >= max_tokens)
    batches = max(1, round(partial.count() / BATCH_PIECES))
    # Repeated rows differ in nothing, so a random share keeps their batch bounded; written once, it never changes.
    dealt = written(partial.withColumn("batch", F.floor(F.rand(7) * batches)), "dealt")
    state = (
        dealt.groupBy("batch")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
        .withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
        .withColumn("bin_of", F.lit(None).cast("array<int>"))
    )
    for epoch in range(EPOCHS):
        if epoch:
            rank = F.struct("bins", -F.col("packed"))
            elites = state.groupBy("batch", "island").agg(F.min_by(F.struct("lengths", "bin_of"), rank).alias("best"))
            moved = elites.select("batch", ((F.col("island") + 1) % ISLANDS).cast("int").alias("island"), "best.lengths", "best.bin_of")
            state = state.select("batch", "island", "lengths", "bin_of").unionByName(moved)
        state = state.groupBy("batch", "island").applyInPandas(_epoch(max_tokens, epoch), STATE)
        state = written(state, "islands")
    best = state.groupBy("batch").agg(F.min_by("bin_of", F.struct("bins", -F.col("packed"))).alias("bin_of"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = dealt.groupBy("batch").cogroup(best.groupBy("batch")).applyInPandas(_assign, f"{columns}, offset long, sequence_id long")
    alone = full.withColumn("offset", F.lit(0).cast("long")).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    return packed.unionByName(alone)
