"""Source divergence audit: how differently the sources of a language use its words.

Each term of a language is one row: the sources that use it, in order, with their
counts. A frequent-pattern tree holds these rows, and rows that start alike share
a path. Two sources differ by the sum of |share - share| over all terms. For
terms that neither uses, or only one of them, that sum follows from per-source
totals alone. What both use is a correction, which the tree adds once for each
node and ancestor, multiplied by the number of terms that pass through the node.

Shares are whole numbers (parts per billion, smoothed), so every sum is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seawake.llm.tables import materialize, read_table

# Maps every ASCII byte outside A-Z and a-z to a blank and A-Z to lower case; other bytes belong to words.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
# A task passes its counts on when it holds this many, so its memory doesn't grow with its share of the texts.
COUNTS_HELD = 300_000
# Long texts are cut into words in parts of about this many bytes.
BYTES_AT_ONCE = 1 << 22
# Nodes of one tree; a task that reaches them adds up the tree and starts another.
TREE_NODES = 1_000_000
SMOOTHING = 5


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts of bounded size."""
    plain, start = text.translate(WORD_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + BYTES_AT_ONCE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    used: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def held() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in used.items() for term, n in terms.items()]
        # A group without any word still exists.
        rows += [(*group, None, 0, 0) for group in used]
        used.clear()
        documents.clear()
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
            names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms, seen = used.setdefault((lang, source), Counter()), set()
            for words in words_of(text):
                terms.update(words)
                seen.update(words)
            documents.setdefault((lang, source), Counter()).update(seen)
        if sum(map(len, used.values())) > COUNTS_HELD:
            yield held()
    if used:
        yield held()


def share(count: Column, words: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (words + 5 terms)), exact for any counts."""
    whole = (words + SMOOTHING * terms).cast("decimal(20,0)")
    parts = F.lit(10 ** 9).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", parts, whole))


class PatternTree:
    """Rows of (source, value, base) items in source order; rows with a common start share its nodes."""

    def __init__(self):
        self.children: dict[tuple[int, int, int], int] = {}
        self.parent, self.source, self.value, self.base, self.times = [0], [0], [0], [0], [0]

    def insert(self, items: list[tuple[int, int, int]], times: int) -> None:
        node = 0
        for source, value, base in items:
            # Source and value fix the base, so they name the child.
            child = self.children.get((node, source, value))
            if child is None:
                child = self.children[node, source, value] = len(self.parent)
                for column, entry in zip((self.parent, self.source, self.value, self.base, self.times),
                                         (node, source, value, base, 0)):
                    column.append(entry)
            self.times[child] += times
            node = child

    def corrections(self, sources: int) -> np.ndarray:
        """For each two sources, what their common terms add to the sum that ignores common use.

        With shares p and q and those of unused terms p0 and q0, a common term counts
        |p - q|, while both sources' totals took it for |p - q0| + |q - p0| - |p0 - q0|.
        """
        parent, source, value, base, times = (
            np.array(x, np.int64) for x in (self.parent, self.source, self.value, self.base, self.times))
        total = np.zeros(sources * sources, np.int64)
        node, above = np.arange(len(parent)), parent
        while len(node := node[(live := above > 0)]):
            above = above[live]
            p, q, p0, q0 = value[node], value[above], base[node], base[above]
            change = times[node] * (abs(p - q) - abs(p - q0) - abs(q - p0) + abs(p0 - q0))
            np.add.at(total, source[above] * sources + source[node], change)
            above = parent[above]
        return total


def _correct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of corrections of one task's rows, by language and pair of sources."""
    trees: dict[str, PatternTree] = {}
    names: dict[str, dict[str, int]] = {}

    def summed() -> Iterator[pa.RecordBatch]:
        for lang, tree in trees.items():
            known = list(names[lang])
            total = tree.corrections(len(known))
            pairs = np.flatnonzero(total)
            first, second = np.divmod(pairs, len(known))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(pairs), pa.string()), pa.array([known[i] for i in first], pa.string()),
                 pa.array([known[i] for i in second], pa.string()), pa.array(total[pairs])],
                names=["lang", "source", "item", "value"])
        trees.clear()
        names.clear()

    for batch in batches:
        for lang, items, times in zip(*(batch.column(c).to_pylist() for c in ("lang", "items", "times"))):
            number = names.setdefault(lang, {})
            trees.setdefault(lang, PatternTree()).insert(
                [(number.setdefault(i["source"], len(number)), i["value"], i["base"]) for i in items], times)
        if sum(len(tree.parent) for tree in trees.values()) > TREE_NODES:
            yield from summed()
    yield from summed()


def _against_unused(sources: pa.Table, others: pa.Table) -> pa.Table:
    """Per other source: the sum over the terms that this one uses of |value - its base| - |base - its base|."""
    value, times = sources["value"].to_numpy(), sources["times"].to_numpy()
    order = np.argsort(value)
    value, times = value[order], times[order]
    count, total = np.r_[0, np.cumsum(times)], np.r_[0, np.cumsum(times * value)]
    base, other = others["base"].to_numpy(), others["other_base"].to_numpy()
    below = np.searchsorted(value, other)
    apart = other * count[below] - total[below] + (total[-1] - total[below]) - other * (count[-1] - count[below])
    return pa.table({"lang": others["lang"], "source": others["source"], "item": others["item"],
                     "value": pa.array(apart - count[-1] * abs(base - other))})


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How far each source of a language is from its other sources, and which terms it overuses.

    Returns lang, source, part, item, value and rank. In part 'pair', item is
    another source of the language and value the sum of the differences between
    the shares of all kept terms. In part 'term', item is a term that the source
    uses more than the language does, and value by how much; ranks go up to
    `top_terms`. Ranks start at 1 within a source and part, the largest value
    first, equal ones by item.

    Terms are runs of letters with A-Z in lower case; every character beyond
    ASCII counts as a letter. Those found in at least `min_documents` documents
    of the language are kept. NULL text, lang and source are empty text. A
    source without words has rows too, and without any kept term all pairs have
    value 0. Repeated rows count each, an empty table gives an empty result, and
    other columns are ignored.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_column, "lang"), (source_column, "source"))), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    counts = materialize(texts.mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, documents long",
    ).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))

    of_language = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).drop("documents")
    kept = materialize(counts.join(of_language, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"))
    languages = materialize(kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_words")))
    sources = materialize(
        counts.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0, ["words", "terms", "lang_words"])
        .withColumn("base", F.coalesce(share(F.lit(0), F.col("words"), F.col("terms")), F.lit(0))))

    used = materialize(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "base", share(F.col("n"), F.col("words"), F.col("terms")).alias("value"),
        share(F.col("lang_n"), F.col("lang_words"), F.col("terms")).alias("usual")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = used.where("value > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        (F.col("value") - F.col("usual")).alias("value"))
    terms = overused.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    pairs = _pair_distances(used, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)


def _pair_distances(used: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways round."""
    others = sources.select("lang", F.col("source").alias("item"), F.col("base").alias("other_base"))
    pairs = materialize(sources.select("lang", "source", "base", "terms").join(others, "lang").where("source != item"))
    unused = pairs.select("lang", "source", "item", (F.col("terms") * F.abs(F.col("base") - F.col("other_base"))).alias("value"))

    # A source has far fewer different counts than terms, whatever the size of the corpus.
    values = used.groupBy("lang", "source", "value").agg(F.count(F.lit(1)).alias("times"))
    alone = values.groupBy("lang", "source").cogroup(pairs.groupBy("lang", "source")).applyInArrow(
        _against_unused, "lang string, source string, item string, value long")

    rows = materialize(used.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "value", "base"))).alias("items")).groupBy("lang", "items").agg(
        F.count(F.lit(1)).alias("times")))
    # Neighbours in this order start alike, so their paths meet in one tree.
    common = rows.repartitionByRange("lang", "items").mapInArrow(
        _correct_pairs, "lang string, source string, item string, value long")

    def turned(table: DataFrame) -> DataFrame:
        return table.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = unused
    for part in (alone, turned(alone), common, turned(common)):
        parts = parts.unionByName(part)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the whole documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
