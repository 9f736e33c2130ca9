"""Sharding by a consistent-hash ring with bounded loads.

The ring is cut into equal cells, documents fall into cells by a hash of their
id, and every shard owns many points on the ring. A cell's documents go to the
shard of the next point clockwise; what a full shard can't take continues to
the next point of a shard with room. Capacities add up to the number of
documents, so shard sizes differ by one row at most, while most documents stay
where they are when documents come or go.

Only the number of documents in each cell reaches the driver, at most
``CELLS`` numbers. Documents then find their place by their rank within their
cell. Equal texts are separate documents and need not meet in a shard. Null
texts count as empty. Rows with the same id share a cell and get places of
their own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.llm.store import prepare, stored

CELL_BITS = 14
CELLS = 1 << CELL_BITS
POINTS_PER_SHARD = 128
ROW_BYTES = 16

_PLACES = "cell int, places array<struct<first: long, end: long, shard: int, slot: long>>"


def ring_points(shards: int) -> list[tuple[float, int]]:
    """The points of all shards in ring order, as (position in cells, shard)."""
    points = []
    for shard in range(shards):
        for k in range(POINTS_PER_SHARD):
            digest = hashlib.sha256(f"shard {shard} point {k}".encode()).digest()
            points.append((int.from_bytes(digest[:8], "big") / 2 ** 64 * CELLS, shard))
    return sorted(points)


def place_cells(counts: dict[int, int], shards: int) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """Where each cell's documents go, as ranges of ranks: (first, end, shard, first slot)."""
    points = ring_points(shards)
    positions = [position for position, _ in points]
    total = sum(counts.values())
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    # onward[i] leads from point i to the next point whose shard may have room.
    onward = list(range(len(points)))

    def next_open(i: int) -> int:
        trail = []
        while used[points[i][1]] == capacity[points[i][1]]:
            trail.append(i)
            i = onward[i] if onward[i] != i else (i + 1) % len(points)
        for passed in trail:
            onward[passed] = i
        return i

    placed = []
    for cell in sorted(counts):
        rank, places = 0, []
        at = bisect_left(positions, cell) % len(points)
        while rank < counts[cell]:
            at = next_open(at)
            shard = points[at][1]
            taken = min(counts[cell] - rank, capacity[shard] - used[shard])
            places.append((rank, rank + taken, shard, used[shard]))
            used[shard] += taken
            rank += taken
        placed.append((cell, places))
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give each document a shard and a slot, counted from 0 without gaps in every shard.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``(doc_id, size,
    text_crc32, shard, slot)``, where ``size`` is the text's bytes plus 16.
    """
    spark = docs.sparkSession
    prepare(spark)
    data = F.coalesce("text", F.lit("")).cast("binary")
    place = F.xxhash64("doc_id")
    rows = stored(docs.select("doc_id", (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(data).alias("text_crc32"), place.alias("place"),
                              F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int").alias("cell")), "ring")
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    placed = spark.createDataFrame(place_cells(counts, shards), _PLACES)
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")) - 1
    mine = F.filter("places", lambda p: p["end"] > F.col("rank"))[0]
    return (rows.withColumn("rank", rank).join(F.broadcast(placed), "cell")
            .select("doc_id", "size", "text_crc32", "rank", mine.alias("mine"))
            .select("doc_id", "size", "text_crc32", F.col("mine.shard").alias("shard"),
                    (F.col("mine.slot") + F.col("rank") - F.col("mine.first")).alias("slot")))
