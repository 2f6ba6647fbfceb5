"""Byte-level BPE encoding by speculation and verification, and decoding.

A greedy longest match proposes tokens for each distinct word. The proposal is
the true BPE encoding exactly if no merge would ever cross the border between
two neighbouring tokens, so a vectorised check of all adjacent pairs accepts
most words at once. Only words that fail it are merged step by step.

Why pairs suffice: a border is crossed if, while the tokens on both sides are
being built, the last part of the left one and the first part of the right one
merge before either is used up inside its own token. The parts that ever lie at
a token's edge are known in advance (its spine), with the rank of the merge that
uses each of them up.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from seawake.llm.tables import read_table, text_of

# How byte-level BPE cuts text into words before merging; merges never cross words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.iinfo(np.int64).max
NO_MERGE = 1 << 30
# Words of more bytes than this are merged one by one.
LONG_WORD = 60
# Distinct words remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 300_000
# Texts are cut into words in groups of about this many characters; the words take many times their space.
CHARACTERS_AT_ONCE = 1 << 20


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Bytes with a visible Latin-1 character stand for themselves; the others take
    the characters from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class RollingHash:
    """64-bit hashes of any stretches of some bytes, each in a few array operations."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, self.BASE, np.uint64)
        powers[0] = 1
        self.back = np.full(len(data) + 1, pow(self.BASE, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


class Vocabulary:
    """Token bytes, merges and token spines of a byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        """`definition` is the JSON text of a tokenizer file with a byte-level BPE model."""
        content = json.loads(definition)
        to_byte = printable_bytes()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        ids = {as_bytes(token): i for token, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.token_bytes[i] = token
        self.ids = ids
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = (as_bytes(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, merged = (ids[left], ids[right]), ids[left + right]
            self.merges.setdefault(pair, (rank, merged))
            halves.setdefault(merged, (*pair, rank))
        self._prepare_pairs(size, halves)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        self._prepare_matching()
        # Tokens that merging their own bytes would not give are never proposed unchecked.
        self.unstable = np.zeros(size, bool)
        merged = list(halves)
        self.unstable[merged] = [found != [i] for i, found in
                                 zip(merged, self.merge_words([self.token_bytes[i] for i in merged]))]

    def _prepare_matching(self) -> None:
        """Hashes of all tokens, and the longest token that starts with two given bytes."""
        tokens = list(self.ids)
        data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum([len(t) for t in tokens])
        starts = np.r_[0, ends[:-1]]
        hashes = RollingHash(data).of(starts, ends)
        order = np.argsort(hashes)
        self.token_hashes, self.hashed_ids = hashes[order], np.array(list(self.ids.values()))[order]
        if (self.token_hashes[1:] == self.token_hashes[:-1]).any():
            raise ValueError("two tokens share a hash")
        self.longest = np.ones(1 << 16, np.int64)
        long = ends - starts > 1
        np.maximum.at(self.longest, data[starts[long]].astype(np.int64) * 256 + data[starts[long] + 1],
                      (ends - starts)[long])

    def _prepare_pairs(self, size: int, halves: dict[int, tuple[int, int, int]]) -> None:
        order = sorted((a * size + b, rank, merged) for (a, b), (rank, merged) in self.merges.items())
        self.pair_keys, self.pair_ranks, self.pair_merged = np.array(order, np.int64).T.copy()

        def spines(side: int) -> tuple[np.ndarray, np.ndarray]:
            """Per token the parts at one edge, outermost first, and the rank that uses each up."""
            parts, used = [np.arange(size)], [np.full(size, NEVER)]
            inner = np.full(size, -1)
            rank = np.full(size, NEVER)
            for token, half in halves.items():
                inner[token], rank[token] = half[side], half[2]
            while (parts[-1] >= 0).any():
                now = parts[-1]
                used.append(np.where(now >= 0, rank[now], NEVER))
                parts.append(np.where(now >= 0, inner[now], -1))
            return np.array(parts[:-1]), np.array(used[:-1])

        self.first_parts, self.first_used = spines(0)
        self.last_parts, self.last_used = spines(1)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; the rank is NEVER where no merge exists."""
        key = left * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), self.pair_merged[at]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding the bytes of both tokens together gives the two tokens again."""
        sound = np.ones(len(left), bool)
        for last, last_used in zip(self.last_parts, self.last_used):
            for first, first_used in zip(self.first_parts, self.first_used):
                live = np.flatnonzero(sound & (last[left] >= 0) & (first[right] >= 0))
                if not len(live):
                    break
                a, b = left[live], right[live]
                rank, _ = self.merge_of(last[a], first[b])
                # Equal ranks go from left to right: the left token's own merge wins, the right one's loses.
                crossed = (rank < last_used[a]) & (rank <= first_used[b]) & (rank < NEVER)
                sound[live[crossed]] = False
        return sound

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match: all tokens in order, and the number of each one's word.

        The words advance side by side by one token at a time.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        hashes = RollingHash(data)
        at, end = np.r_[0, ends[:-1]], ends
        places, tokens = [], []
        while len(at):
            next_byte = data[np.minimum(at + 1, end - 1)].astype(np.int64)
            size = np.minimum(self.longest[data[at].astype(np.int64) * 256 + next_byte], end - at)
            token = np.full(len(at), -1)
            open_ = np.arange(len(at))
            while len(open_):
                found = hashes.of(at[open_], at[open_] + size[open_])
                i = np.minimum(np.searchsorted(self.token_hashes, found), len(self.token_hashes) - 1)
                hit = self.token_hashes[i] == found
                token[open_[hit]] = self.hashed_ids[i[hit]]
                open_ = open_[~hit]
                size[open_] -= 1
            places.append(at)
            tokens.append(token)
            at = at + size
            at, end = at[at < end], end[at < end]
        places = np.concatenate(places)
        order = np.argsort(places)
        return np.concatenate(tokens)[order], np.searchsorted(ends, places[order], side="right")

    def merge_words(self, words: list[bytes]) -> list[list[int]]:
        """The exact encoding: each word repeats its merge of lowest rank, leftmost first.

        Words merge side by side, one merge each per round. Long ones would need
        many rounds and are merged one by one.
        """
        out: list[list[int]] = [[]] * len(words)
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self.merge_long(word)
        short = np.array([i for i, word in enumerate(words) if len(word) <= LONG_WORD], np.int64)
        tokens = self.byte_ids[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        owner = np.repeat(short, [len(words[i]) for i in short])
        rank = self._ranks(tokens, owner, np.arange(len(tokens)))
        while len(tokens):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            # Rank and place in one number, so the smallest is the leftmost merge of lowest rank.
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), first)
            done = best >= NO_MERGE << 32
            if done.any():
                sizes = np.diff(np.r_[first, len(tokens)])
                finished = np.repeat(done, sizes)
                ids, ends = tokens[finished].tolist(), np.cumsum(sizes[done]).tolist()
                for word, start, end in zip(owner[first[done]].tolist(), [0, *ends], ends):
                    out[word] = ids[start:end]
                moved = np.cumsum(~finished) - 1
                tokens, owner, rank = tokens[~finished], owner[~finished], rank[~finished]
                best = moved[best[~done] & 0xFFFFFFFF]
            else:
                best &= 0xFFFFFFFF
            if not len(best):
                break
            tokens[best] = self.merge_of(tokens[best], tokens[best + 1])[1]
            stays = np.ones(len(tokens), bool)
            stays[best + 1] = False
            best = (np.cumsum(stays) - 1)[best]
            tokens, owner, rank = tokens[stays], owner[stays], rank[stays]
            changed = np.unique(np.r_[best, np.maximum(best - 1, 0)])
            rank[changed] = self._ranks(tokens, owner, changed)
        return out

    def _ranks(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of merging each of these tokens with the next one of its word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        rank, _ = self.merge_of(tokens[at], tokens[after])
        return np.where((owner[at] == owner[after]) & (after > at), np.minimum(rank, NO_MERGE), NO_MERGE)

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one word from a heap, so a word of a million bytes takes seconds and not days."""
        tokens = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        waiting = [(self.merges[p][0], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or tokens[i] != a or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (tokens[k], tokens[after[k]])) in self.merges:
                    heapq.heappush(waiting, (self.merges[p][0], k, *p))
        return [t for t in tokens if t >= 0]


class Encoder:
    """Encodes batches of texts and remembers the words it has seen.

    Shared as a broadcast, so each Python worker keeps its memory from task to task.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, list[int]] = {}
        special = "|".join(map(regex.escape, vocabulary.special))
        self.special = regex.compile(f"({special})") if special else None

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each text; special tokens written out in a text get their own ids."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from self._encode_group(waiting)
                waiting, size = [], 0
        yield from self._encode_group(waiting)

    def _encode_group(self, texts: list[str]) -> Iterator[list[int]]:
        cut = []
        for text in texts:
            words = []
            for part in self.special.split(text) if self.special else [text]:
                words += [part] if part in self.vocabulary.special else WORDS.findall(part)
            cut.append(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        self._learn(list({word for words in cut for word in words if word not in known}))
        return ([i for word in words for i in known[word]] for words in cut)

    def _learn(self, words: list[str]) -> None:
        vocabulary = self.vocabulary
        words, special = [w for w in words if w not in vocabulary.special], vocabulary.special
        self.known |= {word: [i] for word, i in special.items()}
        if not words:
            return
        as_bytes = [word.encode() for word in words]
        tokens, word = vocabulary.propose(as_bytes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(tokens[inside] * len(vocabulary.token_bytes) + tokens[inside + 1],
                                 return_inverse=True)
        sound = vocabulary.compatible(*np.divmod(pairs, len(vocabulary.token_bytes)))
        failed = np.zeros(len(words), bool)
        failed[word[inside[~sound[where]]]] = True
        failed[word[vocabulary.unstable[tokens]]] = True
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids = tokens.tolist()
        self.known |= {text: ids[start:end] for text, start, end in zip(words, [0, *ends], ends)}
        wrong = np.flatnonzero(failed).tolist()
        self.known |= zip([words[i] for i in wrong], vocabulary.merge_words([as_bytes[i] for i in wrong]))


def vocabulary_path() -> str:
    """The vocabulary file that jobs use unless they are given another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_vocabulary(spark: SparkSession, vocabulary_file: str):
    """Broadcast an encoder, read once by the driver; its size doesn't depend on the data."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Encoder(Vocabulary(file.read())))


def _encode(texts: pa.Array, encoder: Encoder) -> pa.Array:
    ids = [np.array(found, np.int32) for found in encoder.encode(t.as_py() for t in texts if t.is_valid)]
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.zeros(len(texts), np.int64)
    sizes[valid] = [len(found) for found in ids]
    ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]), mask=pa.array(~valid))


def _decode(rows: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    piece = vocabulary.token_bytes.__getitem__
    return pa.array((b"".join(map(piece, r.values.to_numpy().tolist())).decode("utf-8", "replace")
                     if r.is_valid else None for r in rows), pa.string())


def decoded_text(ids: Column, shared) -> Column:
    """The text of a column of token ids; bytes that aren't UTF-8 become U+FFFD."""
    return F.arrow_udf(lambda rows: _decode(rows, shared.value.vocabulary), StringType())(ids)


def round_trip(text: Column, shared) -> Column:
    """(ids, decoded_text) of a text column. `shared` comes from share_vocabulary.

    Both come from one function: as two, Spark would run the encoding twice.
    """
    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())]))
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, shared.value)
        return pa.StructArray.from_arrays([ids, _decode(ids, shared.value.vocabulary)], ["ids", "decoded_text"])

    return encode_and_decode(text)


def encode_documents(documents: DataFrame, vocabulary_file: str, text_column: str = "text") -> DataFrame:
    """Every input row as (document, ids, decoded_text).

    `document` is a struct of the original columns, so no names can clash. NULL
    and empty texts have no tokens and decode to empty text. Repeated rows give
    repeated results and an empty table an empty one.
    """
    shared = share_vocabulary(documents.sparkSession, vocabulary_file)
    encoded = documents.select(F.struct("*").alias("document"), round_trip(text_of(text_column), shared).alias("encoded"))
    return encoded.select("document", "encoded.ids", "encoded.decoded_text")


def run_token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and hashes of the ids and of the decoded text for the whole documents table."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary_file or vocabulary_path())
    return encoded.select(
        "document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
