"""Pack documents so that every sequence holds all sources in their proportions.

Each source is a queue of tokens. A sequence is filled by deficit round-robin:
every queue is credited with its share of the sequence, hands over as many
whole tokens as its credit allows, and carries what is left, or owed, into the
next sequence. Documents are cut wherever a queue's turn ends.

How much a queue hands over does not depend on where its documents end. So the
queues are dealt out to spans of about a thousand sequences by exact integer
shares, a span begins with the credit that the ones before it left, and each
Spark task works out alone where its documents go.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tessera.llm.packing import OUTPUT_BYTES, encoding, token_ids
from tessera.sources.scratch import new_location, write_scratch

#: Full sequences in a span.
SPAN = 1024


def power_parts(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class Queues:
    """What every sequence takes from queues of the given numbers of tokens."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity, self.total = sizes, capacity, sum(sizes)
        self.ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
        self.span = lru_cache(maxsize=64)(self._span)

    def taken_before(self, span: int, queue: int) -> int:
        """Tokens that a queue hands over before a span begins."""
        whole = min(span * SPAN * self.capacity, self.total)
        return whole * self.ends[queue] // self.total - whole * (self.ends[queue] - self.sizes[queue]) // self.total

    def _span(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Per queue and sequence of a span: tokens taken before it, and where the queue's tokens begin in it."""
        n = range(len(self.sizes))
        start = [self.taken_before(span, k) for k in n]
        left = np.array([self.taken_before(span + 1, k) - start[k] for k in n])
        full, rest = divmod(int(left.sum()), self.capacity)
        share = np.array([size / self.total for size in self.sizes])
        due = np.array([(span * SPAN * self.capacity * size - s * self.total) / self.total for size, s in zip(self.sizes, start, strict=True)])
        takes = []
        for size in [self.capacity] * full + power_parts(rest):
            due += size * share
            take = np.minimum(np.maximum(np.floor(due), 0).astype(np.int64), left)
            take = np.minimum(take, np.maximum(size - (np.cumsum(take) - take), 0))
            while missing := size - int(take.sum()):
                open_ = np.flatnonzero(left > take)
                take[open_[np.argsort(take[open_] - due[open_], kind="stable")[:missing]]] += 1
            due -= take
            left -= take
            takes.append(take)
        taken = np.array(takes).reshape(-1, len(self.sizes))
        before = np.vstack([np.zeros((1, len(self.sizes)), np.int64), np.cumsum(taken, 0)]).T.copy()
        return before, (np.cumsum(taken, 1) - taken).T.copy()

    def cuts(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces ``(first, last + 1, sequence, offset)`` of the queue's tokens from ``start`` to ``end``."""
        span = start * self.total // (self.sizes[queue] * SPAN * self.capacity)
        while self.taken_before(span, queue) > start:
            span -= 1
        while start < end:
            base, after = self.taken_before(span, queue), self.taken_before(span + 1, queue)
            if start < after:
                before, offsets = (table[queue] for table in self.span(span))
                k = int(np.searchsorted(before, start - base, "right")) - 1
                while start < min(end, after):
                    stop = min(end, base + int(before[k + 1]))
                    if start < stop:
                        # No span has more than SPAN full sequences and one for each bit of the rest.
                        yield start, stop, span * 2 * SPAN + k, int(offsets[k]) + start - base - int(before[k])
                        start = stop
                    k += 1
            span += 1


def _tokenized(docs: DataFrame, rank_file: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Rows ``(id, source, part, before, n, tokens)``; ``before`` counts the part's earlier tokens of the source."""
    schema = StructType([
        StructField("id", docs.schema[id_col].dataType), StructField("source", docs.schema[source_col].dataType),
        StructField("part", IntegerType()), StructField("before", LongType()), StructField("n", LongType()), StructField("tokens", BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = encoding(rank_file), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen: Counter[object] = Counter()
        for batch in batches:
            first, tokens, before, held = 0, [], [], 0
            sources = batch.column(1).to_pylist()
            for i, text in enumerate(batch.column(2)):
                tokens.append(np.array(token_ids(encoder, text.as_py() or ""), "<u4").tobytes() + end)
                before.append(seen[sources[i]])
                seen[sources[i]] += len(tokens[-1]) // 4
                held += len(tokens[-1])
                if held >= OUTPUT_BYTES or i + 1 == len(sources):
                    k = len(tokens)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, k), batch.column(1).slice(first, k), pa.array([part] * k, pa.int32()),
                         pa.array(before, pa.int64()), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                        names=schema.names,
                    )
                    first, tokens, before, held = i + 1, [], [], 0

    return docs.select(id_col, source_col, text_col).mapInArrow(encode, schema)


def pack_mixed(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Tokenize documents and pack every token into sequences that mix the sources evenly.

    A document's tokens are its text's ids and ``end_id``; a null text counts
    as empty, a null source is a source of its own. One row per piece: the id,
    ``start`` (tokens of the document before it), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), their CRC-32 as ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. All sequences but the last
    few hold ``capacity`` tokens; what is left over fills one sequence for each
    power of two in it, so nothing needs padding up to a round length.

    Sources too small for one token in every sequence share a queue; there
    are fewer than ``capacity`` others, so the plan is small however many
    sources there are. Proportions are those of the corpus: to change them,
    repeat or leave out documents first. Repeated and null ids are kept as
    they come. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_location(spark, "tokens")
    _tokenized(docs, rank_file, end_id, id_col, text_col, source_col).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    counts = write_scratch(written.groupBy("source", "part").agg(F.sum("n").alias("n")), "source-parts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sources = counts.groupBy("source").agg(F.sum("n").alias("n"))
    large = sources.where(F.col("n") * capacity >= total).orderBy(F.desc("n"), "source").collect()
    sizes = [r["n"] for r in large]
    if rest := total - sum(sizes):
        sizes.append(rest)

    # At most one row per token of a sequence.
    named = F.broadcast(spark.createDataFrame([(r["source"], k) for k, r in enumerate(large)], StructType([counts.schema["source"], StructField("queue", IntegerType())])))
    queued = counts.join(named.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "part", "n", F.coalesce("queue", F.lit(len(large))).alias("queue")
    )
    before = lambda window: F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = queued.groupBy("queue", "part").agg(F.sum("n").alias("n")).select(
        "queue", "part", before(Window.partitionBy("queue").orderBy("part")).alias("part_start")
    )
    starts = write_scratch(
        queued.withColumn("start", before(Window.partitionBy("queue", "part").orderBy("source"))).join(parts, ["queue", "part"])
        .select(F.struct("source").alias("key"), "part", "queue", (F.col("start") + F.col("part_start")).alias("start")),
        "queue-starts",
    )
    placed = written.withColumn("key", F.struct("source")).join(starts, ["key", "part"]).select(
        F.col("id").alias(id_col), "queue", (F.col("start") + F.col("before")).alias("start"), "tokens"
    )
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), *[StructField(c, LongType()) for c in ("start", "length")], StructField("tokens", BinaryType()),
        *[StructField(c, LongType()) for c in ("ids_crc32", "doc_tokens", "sequence_id", "offset")],
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues = Queues(sizes, capacity)
        for batch in batches:
            rows: list[tuple[int, int, int, bytes, int, int, int, int]] = []
            held = 0
            starts, queue = batch.column(2).to_pylist(), batch.column(1).to_pylist()
            for i, tokens in enumerate(batch.column(3)):
                ids, at = tokens.as_py(), starts[i]
                n = len(ids) // 4
                for a, b, sequence, offset in queues.cuts(queue[i], at, at + n):
                    piece = ids[4 * (a - at) : 4 * (b - at)]
                    rows.append((i, a - at, b - a, piece, zlib.crc32(piece), n, sequence, offset))
                held += len(ids)
                if rows and (held >= OUTPUT_BYTES or i + 1 == len(starts)):
                    row, start, length, pieces, *others = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), *[pa.array(c, pa.int64()) for c in (start, length)], pa.array(pieces, pa.binary()),
                         *[pa.array(c, pa.int64()) for c in others]],
                        names=schema.names,
                    )
                    rows, held = [], 0

    return placed.mapInArrow(cut, schema)
