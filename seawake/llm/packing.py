"""Best-fit packing of tokenized documents into training sequences by bin completion.

Bin completion takes the largest document left and asks how best to fill the
rest of its sequence. A filling is dominated if one of its documents could be
exchanged for a larger one that still fits, so only undominated fillings are
tried, the least wasteful first. A branch is cut once the space it has wasted
leaves no room for beating the best packing found so far; the first such
packing comes from best-fit decreasing.

Only lengths matter, so a task packs a histogram of its lengths, and one chosen
filling is repeated as often as the lengths allow. That makes the work depend on
the number of different lengths and not on the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.bpe import WORDS, Vocabulary, vocabulary_path
from seawake.llm.tables import materialize, read_table, store, text_of

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
# Pieces packed together by one task. Each task leaves at most about one sequence part-filled.
PIECES_PER_TASK = 200_000
# Fillings tried for one document, and steps of the search before the best packing so far is taken.
FILLINGS_PER_STEP = 4
SEARCH_STEPS = 4_000
# Runs of white space from this length on are encoded apart.
LONG_SPACE = 10_000
SPACES = regex.compile(rf"\s{{{LONG_SPACE},}}")

# A packing: fillings (lengths that share a sequence) and how many sequences repeat each.
Packing = list[tuple[tuple[int, ...], int]]


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> Packing:
    """Each length, largest first, goes to the fullest open sequence that can take it."""
    space: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if space[r]), capacity)
            if room == capacity:
                filling, open_ = (), math.ceil(left / (capacity // length))
            else:
                filling, open_ = space[room].popitem()
            each = min(room // length, math.ceil(left / open_))
            full, over = divmod(left, each)
            full = min(full, open_)
            for times, size in ((full, each), (1 if full < open_ and over else 0, over)):
                if times:
                    new = filling + (length,) * size
                    target = space[room - length * size]
                    target[new] = target.get(new, 0) + times
                    left -= times * size
                    open_ -= times
            if open_ and filling:
                space[room][filling] = space[room].get(filling, 0) + open_
    return [(filling, times) for held in space for filling, times in held.items()]


def fillings(counts: np.ndarray, room: int, limit: int = FILLINGS_PER_STEP) -> list[tuple[int, ...]]:
    """Undominated ways to fill `room` with the lengths at hand, the least wasteful first.

    One length alone is tried before two and more. The search ends as soon as
    enough fillings waste nothing.
    """
    at_hand = np.flatnonzero(counts[:room + 1])
    if not len(at_hand):
        return [()]
    found: dict[tuple[int, ...], int] = {}

    def fits(space: int, below: int) -> int:
        i = np.searchsorted(at_hand, min(space, below), side="right") - 1
        return int(at_hand[i]) if i >= 0 else 0

    def extend(chosen: tuple[int, ...], space: int, tries: int) -> None:
        below = chosen[-1] if chosen else room
        for _ in range(tries):
            if sum(1 for waste in found.values() if not waste) >= limit:
                return
            length = fits(space, below)
            while length and chosen.count(length) >= counts[length]:
                length = fits(space, length - 1)
            if not length:
                if chosen and not dominated(chosen, space):
                    found[chosen] = space
                return
            extend((*chosen, length), space - length, max(1, tries // 2))
            below = length - 1

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        if not waste:
            return False
        return any((larger := fits(length + waste, room)) > length and chosen.count(larger) < counts[larger]
                   for length in set(chosen))

    extend((), room, 16)
    return sorted(found, key=found.get)[:limit] or [(fits(room, room),)]


def complete_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> Packing:
    """Pack counts[length] pieces of each length into as few sequences as the search finds.

    Stops at once when a packing reaches the lower bound: the total length over
    the capacity, or the number of pieces over half the capacity, no two of which
    share a sequence. If `steps` run out, the best packing found counts.
    """
    total = int(counts @ np.arange(len(counts)))
    least = max(math.ceil(total / capacity), int(counts[capacity // 2 + 1:].sum()))
    best = best_fit_decreasing(counts, capacity)
    best_size = sum(times for _, times in best)
    # Depth first: each entry holds the lengths left, the sequences so far, their waste and their fillings.
    stack = [(counts.astype(np.int64), 0, 0, None)] if best_size > least else []
    while stack and steps and best_size > least:
        steps -= 1
        left, size, waste, path = stack.pop()
        if waste > (best_size - 1) * capacity - total:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            best_size, best = size, []
            while path:
                path, *step = path
                best.append(tuple(step))
            continue
        largest = int(present[-1])
        left[largest] -= 1
        choices = fillings(left, capacity - largest)
        left[largest] += 1
        for filling in reversed(choices):
            lengths, each = np.unique((largest, *filling), return_counts=True)
            times = int((left[lengths] // each).min())
            rest = left.copy()
            rest[lengths] -= each * times
            stack.append((rest, size + times, waste + times * (capacity - largest - sum(filling)),
                          (path, (largest, *filling), times)))
    return best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    packing = complete_bins(np.bincount(lengths, minlength=capacity + 1), capacity)
    sizes = np.array([size for filling, times in packing for size in filling], np.int64)
    offsets = np.array([sum(filling[:i]) for filling, _ in packing for i in range(len(filling))], np.int64)
    repeats = np.array([times for filling, times in packing for _ in filling], np.int64)
    starts = np.cumsum([0, *(times for _, times in packing)])
    first = np.array([starts[i] for i, (filling, _) in enumerate(packing) for _ in filling], np.int64)
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    slots = np.argsort(np.repeat(sizes, repeats), kind="stable")
    sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
    pieces = np.argsort(lengths, kind="stable")
    sequence[pieces] = (np.repeat(first, repeats) + within)[slots]
    offset[pieces] = np.repeat(offsets, repeats)[slots]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The table with a sequence_id and an offset for every row; `length` must be 1 to `capacity`.

    The pieces of a sequence follow each other without gaps from offset 0. All
    rows are kept, equal ones too. Any earlier columns named sequence_id or
    offset are replaced. An empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        sequence, offset = place(table["length"].to_numpy().astype(np.int64), capacity)
        sequence += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(pack, f"{columns}, sequence_id long, offset long")


class Tokenizer:
    """A byte-level BPE vocabulary as ranks, which tiktoken encodes quickest.

    Its word pattern looks ahead at the end of white space and gives up on runs of
    about a million characters. Such a run is one word but for its last character,
    which belongs to what follows, so long runs are merged by themselves.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks, self.special = vocabulary.ids, vocabulary.special
        self.words = tiktoken.Encoding("words", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=self.special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids; special tokens written out in a text get their own ids."""
        if len(text) < LONG_SPACE or not SPACES.search(text):
            return self.words.encode(text, allowed_special="all")
        ids = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            start = 0
            for run in SPACES.finditer(part):
                end = run.end() - (run.end() < len(part))
                ids += self.words.encode_ordinary(part[start:run.start()])
                ids += self.whole.encode_ordinary(part[run.start():end])
                start = end
            ids += self.words.encode_ordinary(part[start:])
        return ids


def share_tokenizer(spark: SparkSession, vocabulary_file: str):
    """Broadcast a tokenizer, read once by the driver."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Tokenizer(Vocabulary(file.read())))


def cut_documents(documents: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_LENGTH,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenized documents as pieces of at most `capacity` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece), length and ids (token ids as little-endian unsigned 32-bit numbers).
    Every document ends in one closing token, so a NULL or empty text is one
    piece of length 1. Only documents over the capacity are cut; all their
    pieces are full but the first, which may be shorter.
    """
    shared = share_tokenizer(documents.sparkSession, vocabulary_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array([*shared.value.encode(text), END_OF_DOCUMENT], "<u4")
                ends = range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity) \
                    if len(tokens) > capacity else [len(tokens)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
                    start = end
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int32())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def pack_documents(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    The columns are those of `cut_documents` with sequence_id and offset. Joining
    the ids of a sequence's pieces in the order of their offsets gives the sequence.
    """
    pieces = store(cut_documents(documents, vocabulary_file or vocabulary_path()).withColumn(
        "row", F.monotonically_increasing_id()))
    # Only lengths are packed together, so a task never holds the ids of all its pieces. Pieces of equal
    # length may trade places when packed again, so the places are stored before they meet the ids.
    places = materialize(pack_pieces(pieces.select("row", "length")).drop("length"))
    return pieces.join(places, "row").drop("row")


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
