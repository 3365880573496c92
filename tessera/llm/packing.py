"""Pack tokenized documents into as few sequences of fixed capacity as possible.

How many pieces of each length there are is all that matters, so the plan is
made on the length histogram: at most one number per length, however large
the corpus. Its linear program has one variable for every way to fill a
sequence. Multiplicative weights price the lengths, a knapsack dynamic program
finds the fillings worth most at those prices, and their average over many
rounds solves the program. It is rounded down, and what is left over fills
sequences as tightly as possible. Spark then numbers the pieces of each length
and looks up their places.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tessera.sources.scratch import new_location

#: The lengths of the pieces in a sequence, longest first.
Filling = tuple[int, ...]

#: Rounds of pricing to try, the first step of the prices' exponents, and how
#: far one round may serve a length beyond its number of pieces.
ROUNDS = (8, 32, 128)
STEP = 0.3
MOST_SERVED = 3.0
OUTPUT_BYTES = 8 << 20

#: How byte-level BPE splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"

#: Characters of white space in a row from which a run is encoded apart from the rest.
LONG_BLANK = 100_000
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ``base64(token) rank`` lines, with ``END_OF_TEXT`` as the id after them."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _plain_ids(encoder: tiktoken.Encoding, text: str) -> Iterator[int]:
    """The ids of a text without special tokens.

    The pattern backtracks over white space and gives up on a run of about a
    million characters. It would make such a run one piece, without its last
    character if more text follows, so the run is encoded as that piece.
    """
    done = 0
    if len(text) >= LONG_BLANK:
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield from encoder.encode_ordinary(text[done : run.start()])
            yield from encoder._encode_single_piece(text[run.start() : end])
            done = end
    yield from encoder.encode_ordinary(text[done:])


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; ``END_OF_TEXT`` within it is a single token."""
    if END_OF_TEXT not in text and len(text) < LONG_BLANK:
        return encoder.encode_ordinary(text)
    ids: list[int] = []
    for i, part in enumerate(text.split(END_OF_TEXT)):
        if i:
            ids.append(encoder.eot_token)
        ids.extend(_plain_ids(encoder, part))
    return ids


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize documents with a byte-level BPE and cut those longer than ``capacity``.

    A document's tokens are its text's ids and ``end_id``; a null text counts
    as empty. All pieces of a cut document but the first hold ``capacity``
    tokens. One row per piece: the id, ``piece`` (from 0), ``start`` (tokens
    before it), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    Repeated ids and null ids are kept as they come.
    """
    id_field = docs.schema[id_col]
    schema = StructType([
        StructField(id_col, id_field.dataType), StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("tokens", BinaryType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoding(rank_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, bytes]] = []
            held = 0

            def made() -> pa.RecordBatch:
                row, piece, start, length, tokens = zip(*rows, strict=True)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                    names=schema.names,
                )

            for i, text in enumerate(batch.column(1)):
                ids = token_ids(encoder, text.as_py() or "")
                tokens = np.array(ids, "<u4").tobytes() + end
                n = len(tokens) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((i, k, a, b - a, tokens[4 * a : 4 * b]))
                held += len(tokens)
                if held >= OUTPUT_BYTES:
                    yield made()
                    rows, held = [], 0
            if rows:
                yield made()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _best_values(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the most value that fits into each room, and a length to put in first (0: none)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        worth = best[room - lengths[: fitting[room]]] + price[: fitting[room]]
        k = int(worth.argmax())
        if worth[k] > best[room - 1] + 1e-12:
            best[room], first[room] = worth[k], lengths[k]
        else:
            best[room] = best[room - 1]
    return best, first


def _filling(length: int, first: np.ndarray, capacity: int) -> Filling:
    """The most valuable filling that holds ``length``."""
    out, room = [length], capacity - length
    while room > 0:
        if first[room]:
            out.append(int(first[room]))
            room -= out[-1]
        else:
            room -= 1
    return tuple(sorted(out, reverse=True))


def fractional_fillings(histogram: dict[int, int], capacity: int, rounds: int) -> tuple[dict[Filling, float], float]:
    """How often to use each filling, in fractions, and a number of sequences that no packing can undercut.

    The weight of a length is its price in the dual program. A round deals out
    as many sequences as the bound allows to the fillings worth most; lengths
    that it serves beyond their number get cheaper, the others dearer. The mean
    over all rounds comes close to serving every length in full.
    """
    lengths = np.array(sorted(histogram))
    wanted = np.array([histogram[k] for k in lengths.tolist()], np.float64)
    index = {k: i for i, k in enumerate(lengths.tolist())}
    price, bound = lengths / capacity, 0.0
    used: defaultdict[Filling, float] = defaultdict(float)
    for step in range(rounds):
        best, first = _best_values(price, lengths, capacity)
        bound = max(bound, float(wanted @ price) / best[capacity])
        served, sequences = np.zeros(len(lengths)), bound
        order = np.argsort(-(price + best[capacity - lengths]), kind="stable").tolist()
        fillings = [_filling(int(lengths[i]), first, capacity) for i in order]
        for most in (1.0, MOST_SERVED):
            for filling in fillings:
                each = [(index[k], v) for k, v in Counter(filling).items()]
                n = min(sequences, *((most * wanted[k] - served[k]) / v for k, v in each))
                if n > 0:
                    used[filling] += n / rounds
                    sequences -= n
                    for k, v in each:
                        served[k] += n * v
        price = price * np.exp(-STEP / np.sqrt(1 + step / 4) * (served / wanted - 1)) / best[capacity]
    return used, bound


def _fullest_fillings(left: Counter[int], capacity: int) -> Counter[Filling]:
    """Fill sequences one kind after the other, each around the longest piece left and as full as can be.

    Bit r of ``sums`` says that some of the pieces left add up to r. Long
    pieces enter first, so short ones remain to fill the last gaps.
    """
    out: Counter[Filling] = Counter()
    left, lengths = Counter(left), sorted((k for k, n in left.items() if n), reverse=True)
    while lengths:
        longest = lengths[0]
        room = capacity - longest
        within = (1 << (room + 1)) - 1
        left[longest] -= 1
        sums, steps = 1, [(1, 0)]
        for length in lengths:
            for _ in range(min(left[length], room // length)):
                more = (sums | sums << length) & within
                if more == sums:
                    break
                sums = more
                steps.append((sums, length))
            if sums >> room & 1:
                break
        left[longest] += 1
        filling, at = [longest], sums.bit_length() - 1
        while at:
            while steps[-2][0] >> at & 1:
                steps.pop()
            filling.append(steps.pop()[1])
            at -= filling[-1]
        each = Counter(filling)
        n = min(left[k] // v for k, v in each.items())
        out[tuple(filling)] += n
        for k, v in each.items():
            left[k] -= n * v
        lengths = [k for k in lengths if left[k]]
    return out


def plan_fillings(histogram: dict[int, int], capacity: int) -> Counter[Filling]:
    """How many sequences to fill in which way so that every piece of the histogram has a place.

    The fractional solution is rounded down and the pieces left over fill
    sequences of their own. More rounds follow until the plan needs no more
    sequences than the bound says, or ROUNDS are used up; the best plan counts.
    """
    plan: Counter[Filling] = Counter()
    for rounds in ROUNDS if histogram else ():
        fractions, bound = fractional_fillings(histogram, capacity, rounds)
        left, now = Counter(histogram), Counter()
        for filling, share in sorted(fractions.items(), key=lambda f: (-f[1], f[0])):
            each = Counter(filling)
            n = min(int(share + 1e-6), *(left[k] // v for k, v in each.items()))
            if n:
                now[filling] += n
                left.subtract({k: n * v for k, v in each.items()})
        now.update(_fullest_fillings(left, capacity))
        if not plan or now.total() < plan.total():
            plan = now
        if plan.total() <= np.ceil(bound - 1e-6):
            break
    return plan


def _places(plan: Counter[Filling]) -> dict[int, np.ndarray]:
    """Per length, rows (first number, sequence, pieces per sequence, offset) in order of the first number."""
    out, seen, sequence = defaultdict(list), Counter(), 0
    for filling, n in sorted(plan.items()):
        offset = 0
        for length, each in sorted(Counter(filling).items(), reverse=True):
            out[length].append((seen[length], sequence, each, offset))
            seen[length] += n * each
            offset += length * each
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces of one sequence follow each other without gaps from offset 0. All
    other columns are kept, so pieces may carry their token ids; columns that
    have the new names are replaced. The pieces are written once to the
    session's shared scratch folder. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    path = new_location(spark, "pieces")
    kept = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row"))
    kept.write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    rows = written.select("row", "piece.length", F.shiftright("row", 33).alias("part"))
    parts = rows.groupBy("length", "part").count().checkpoint()
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_fillings(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for value, at in length.groupby(length).indices.items():
            rows, k = places[value], number.to_numpy()[at]
            row = rows[np.searchsorted(rows[:, 0], k, "right") - 1]
            nth = k - row[:, 0]
            sequence[at] = row[:, 1] + nth // row[:, 2]
            offset[at] = row[:, 3] + nth % row[:, 2] * value
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1 + F.col("before")
    placed = (
        rows.join(parts.select("length", "part", before.alias("before")), ["length", "part"])
        .select("row", "length", number.alias("number"))
        .select("row", place("length", "number").alias("place"))
    )
    return written.join(placed, "row").select("piece.*", "place.sequence_id", "place.offset")


def default_tokenizer() -> str:
    """The byte-level BPE of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
