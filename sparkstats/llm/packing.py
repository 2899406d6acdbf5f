"""Documents packed into as few token sequences of one length as possible, by a grouping genetic algorithm.

A document's token ids are cut into pieces only where they are longer than a sequence.  Pieces are dealt into
blocks, and each block starts with a best-fit packing, longest pieces first.  Sequences without room are settled, and
the pieces of the others are dealt anew into fewer blocks, as long as that settles most of them.  So all blocks together
leave hardly more room than a single one would.

A block of the last deal that has more sequences than its tokens need evolves on several islands: a child takes whole
well-filled sequences from one parent, the other's sequences that hold none of their pieces, and best-fits the pieces
that are left.  After each epoch every island's best packing also goes to the next island.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.token_files import encoder
from sparkstats.sources.storage import run_dir

LENGTH = 2048
BLOCK = 8192  # pieces that are packed together
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 60, 6
INJECTED = 0.3  # share of a parent's sequences that a child takes whole
LOOSE = 0.05  # share of the other parent's sequences, the emptiest, that are dissolved anyway
NOISE = 0.3  # displaced pieces are placed by length, less up to this share


def cut_documents(docs: DataFrame, vocabulary_file: str, end_id: int, key: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``key, piece, start, length, tokens``: each document's ids and ``end_id`` in pieces of at most ``length``.

    A document that needs several pieces has a first one with what the others, which are full, leave over.  ``tokens`` are little-endian unsigned
    32-bit integers.  A null text counts as empty; repeated rows and null keys stay.
    """
    schema = f"`{key}` {dict(docs.dtypes)[key]}, piece int, start long, length long, tokens binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_file)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch, rows = whole.slice(first, 256), []
                for number, text in enumerate(batch["text"]):
                    ids = np.append(coder.encode(text.as_py() or ""), end_id).astype("<u4")
                    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                    rows += [(number, piece, max(0, end - length), end, ids) for piece, end in enumerate(ends)]
                document, piece, start, end, _ = (np.array(c) for c in zip(*[(*r[:4], 0) for r in rows]))
                tokens = pa.array([ids[a:b].tobytes() for _, _, a, b, ids in rows], pa.binary())
                yield pa.record_batch([batch["key"].take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), tokens], names=[key, "piece", "start", "length", "tokens"])

    return docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, room: list[int], capacity: int, first: np.ndarray | None = None) -> list[int]:
    """The sequence of each of ``lengths``: that with the least sufficient ``room``, or a new one at its end.

    Those with the largest value in ``first`` are placed first, the longest ones if it isn't given.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, free in enumerate(room):
        with_room[free].append(number)
    rooms = sum(1 << free for free in range(1, capacity + 1) if with_room[free])  # a bit for each room that some sequence has
    placed = [0] * len(lengths)
    sizes = lengths.tolist()
    for i in np.argsort(-(lengths if first is None else first), kind="stable").tolist():
        size = sizes[i]
        if fitting := rooms >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            number = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, number = capacity, len(room)
            room.append(capacity)
        placed[i], room[number] = number, (free := free - size)
        if free:
            with_room[free].append(number)
            rooms |= 1 << free
    return placed


def fills(lengths: np.ndarray, packing: np.ndarray) -> np.ndarray:
    """Tokens in each sequence of a packing, which holds the sequence number of each piece."""
    return np.bincount(packing, lengths, packing.max(initial=-1) + 1).astype(np.int64)


def fitness(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, int]:
    """Few sequences count first; of equally many, unevenly filled ones leave more useful room."""
    full = fills(lengths, packing)
    return -len(full), int((full * full).sum())


def noisy(lengths: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``lengths``, each less a random share, so that best-fit packings differ."""
    return lengths * rng.uniform(1 - NOISE, 1, len(lengths))


def child(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with whole sequences of ``father``, well-filled ones most of all, and those of ``mother`` that hold other pieces."""
    full = fills(lengths, father)
    count = max(1, int(len(full) * INJECTED))
    chosen = np.argsort(-full * rng.random(len(full)))[:count]
    new_number = np.full(len(full), -1)
    new_number[chosen] = np.arange(count)
    packing = new_number[father]
    own = fills(lengths, mother)
    broken = np.zeros(len(own), bool)
    broken[mother[packing >= 0]] = True  # these hold pieces that have come with the father's
    broken[np.argsort(own)[: max(1, int(len(own) * LOOSE))]] = True
    number = np.cumsum(~broken) - 1 + count
    kept = ~broken[mother]
    kept &= packing < 0
    packing[kept] = number[mother[kept]]
    displaced = np.flatnonzero(packing < 0)
    room = (capacity - np.concatenate([full[chosen], own[~broken]])).tolist()
    left = lengths[displaced]
    packing[displaced] = best_fit(left, room, capacity, noisy(left, rng))
    return np.unique(packing, return_inverse=True)[1]


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The best packing after ``GENERATIONS``, or as soon as one can't be beaten; random ones join ``population``."""
    enough = least_sequences(lengths, capacity)
    strangers = [np.array(best_fit(lengths, [], capacity, noisy(lengths, rng))) for _ in range(len(population), POPULATION)]
    population = [*population, *strangers]
    ranked = sorted(((fitness(lengths, p), i, p) for i, p in enumerate(population)), key=lambda r: r[:2], reverse=True)
    born = len(ranked)
    for _ in range(GENERATIONS):
        if -ranked[0][0][0] <= enough:
            break
        for _ in range(POPULATION):
            mother, father = (ranked[i][2] for i in rng.integers(0, len(ranked), 2))
            packing = child(lengths, mother, father, capacity, rng)
            ranked.append((fitness(lengths, packing), born := born + 1, packing))
        ranked = sorted(ranked, key=lambda r: r[:2], reverse=True)[:POPULATION]
    return ranked[0][2]


_STATE = "block long, island int, row long, length long, sequence int, offset long, room long, sequences int, squares double, solved boolean"


def _state(block: int, island: int, rows: np.ndarray, lengths: np.ndarray, packing: np.ndarray, capacity: int) -> pa.Table:
    """A packing as a table: where each piece lies in its sequence, and how good the whole is."""
    order = np.lexsort((rows, packing))
    rows, lengths, packing = rows[order], lengths[order], packing[order]
    full, n = fills(lengths, packing), len(rows)
    before = np.cumsum(full) - full
    few, squares = fitness(lengths, packing)
    same = [np.full(n, v) for v in (-few, float(squares), -few <= least_sequences(lengths, capacity))]
    columns = [np.full(n, block), np.full(n, island, np.int32), rows, lengths, packing.astype(np.int32), np.cumsum(lengths) - lengths - before[packing], capacity - full[packing], same[0].astype(np.int32), *same[1:]]
    return pa.table(columns, names=[c.split()[0] for c in _STATE.split(", ")])


def best_fit_blocks(pieces: DataFrame, capacity: int, path: str) -> DataFrame:
    """A best-fit packing of each ``block`` of ``pieces`` (``block, row, length``), as a table of ``_STATE``."""

    def start(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")  # so that a repeated task returns the same
        lengths = block["length"].to_numpy()
        return _state(block["block"][0].as_py(), 0, block["row"].to_numpy(), lengths, np.array(best_fit(lengths, [], capacity)), capacity)

    pieces.groupBy("block").applyInArrow(start, _STATE).write.parquet(path)
    return pieces.sparkSession.read.parquet(path)


def evolved_blocks(started: DataFrame, capacity: int, path: str) -> DataFrame:
    """``started`` with the best packing that the islands find for each block that isn't solved."""
    spark, unsolved = started.sparkSession, started.filter("NOT solved")
    if unsolved.isEmpty():
        return started
    # A fixed number of partitions: islands are few bytes but much work, and by their size alone would share a task.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    elites = unsolved.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
    for epoch in range(EPOCHS):
        guests = elites.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), "row", F.col("sequence").alias("guest"))

        def live(island: pa.Table) -> pa.Table:
            island = island.sort_by("row")
            block, number = (island[c][0].as_py() for c in ("block", "island"))
            lengths = island["length"].to_numpy()
            rng = np.random.default_rng([block, number, epoch])
            best = evolve(lengths, [island[c].to_numpy() for c in ("sequence", "guest")], capacity, rng)
            return _state(block, number, island["row"].to_numpy(), lengths, best, capacity)

        together = elites.select("block", "island", "row", "length", "sequence").join(guests, ["block", "island", "row"])
        together.repartition(partitions, "block", "island").groupBy("block", "island").applyInArrow(live, _STATE).write.parquet(f"{path}/epoch{epoch}")
        elites = spark.read.parquet(f"{path}/epoch{epoch}")
    best = elites.groupBy("block").agg(F.min_by("island", F.struct("sequences", -F.col("squares"), "island")).alias("island"))
    return started.filter("solved").unionByName(elites.join(best, ["block", "island"]))


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence of each, and the tokens before it there.

    Lengths are whole numbers from 1 to ``capacity``; others are an error.  Every row stays, repeated ones too.  Columns of
    ``pieces`` named like an output are replaced.
    """
    spark, path = pieces.sparkSession, run_dir(pieces.sparkSession, "packing")
    columns = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    length = F.col(f"`{length_col}`").cast("long")
    checked = F.when(length.between(1, capacity), length).otherwise(F.raise_error(F.lit(f"a piece's length is not from 1 to {capacity}")))
    pieces.select(F.struct(*columns).alias("piece"), checked.alias("length"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/pieces")
    stored = spark.read.parquet(f"{path}/pieces")
    waiting, settled, number = stored.filter(F.col("length") < capacity).select("row", "length"), [], 0
    count = waiting.count()
    while count:
        blocks = -(-count // BLOCK)
        dealt = waiting.withColumn("block", F.pmod(F.xxhash64("row", F.lit(number)), F.lit(blocks)))
        packed = best_fit_blocks(dealt, capacity, f"{path}/{number}/start")
        waiting = packed.filter("room > 0").select("row", "length")
        left = waiting.count() if blocks > 1 else count
        if again := 2 * left <= count:  # or else dealing anew gains little
            packed = packed.filter("room = 0")
        else:
            packed = evolved_blocks(packed, capacity, f"{path}/{number}")
        sequence = F.lit(number) * F.lit(1 << 56) + F.col("block") * F.lit(2 * BLOCK) + F.col("sequence")
        settled.append(packed.select("row", sequence.alias("sequence_id"), "offset"))
        count, number = left if again else 0, number + 1
    full = stored.filter(F.col("length") == capacity).select("piece.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for place in settled:
        full = full.union(stored.join(place, "row").select("piece.*", "sequence_id", "offset"))
    return full
