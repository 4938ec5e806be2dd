"""Finding benchmark passages inside training documents with suffix arrays.

Each task turns some megabytes of documents at a time into one sequence of word numbers and
sorts the suffixes of that sequence. Every suffix of the benchmark items is then looked up by binary search.
Neighbouring hits on the same diagonal join into the longest verbatim matches, with their
places in the document and in the item. Documents never move between tasks, and a suffix
that starts with words no benchmark item has is not sorted at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.batches import text_parts
from orbitledger.sources.tables import write_snapshot

WINDOW_WORDS = 10
HITS_AT_ONCE = 1 << 21
# Word bytes: digits, letters (lower-cased) and everything outside ASCII; the rest separates words.
_WORD_BYTES = bytes(
    b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
_MATCH = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])
_FOUND_SQL = (
    "n_words bigint, matches array<struct<item_id: bigint, item_start: int, doc_start: int, words: int>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class BenchmarkIndex:
    """The suffixes of one block of benchmark items, ready to be looked up."""

    numbers: dict[bytes, int]  # word -> number from 1
    item_ids: list[int | None]
    item: np.ndarray  # per suffix: the item it belongs to
    start: np.ndarray  # per suffix: its first word in the item
    length: np.ndarray  # per suffix: the window's words (fewer than asked for in a short item)
    text: np.ndarray  # the words of all items, with a 0 before and after each item
    place: np.ndarray  # per suffix: where it starts in ``text``
    low: np.ndarray  # per suffix: its words padded with the smallest and the largest number
    high: np.ndarray
    window: int

    @staticmethod
    def build(items: list[tuple[int | None, bytes]], window: int) -> BenchmarkIndex:
        texts = [words_of(text) for _, text in items]
        numbers = {w: n for n, w in enumerate(sorted(set(chain.from_iterable(texts))), 1)}
        item, start, length, low, high, text, place = [], [], [], [], [], [0], []
        for i, words in enumerate(texts):
            coded = [numbers[w] for w in words]
            first = len(text)
            text += [*coded, 0]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                item.append(i)
                start.append(at)
                place.append(first + at)
                length.append(size)
                low.append(coded[at : at + size] + [0] * (window - size))
                high.append(coded[at : at + size] + [2**32 - 1] * (window - size))
        item, start, length, place = (np.array(column, dtype=np.int64) for column in (item, start, length, place))
        low, high = (_keys(np.array(rows).reshape(-1, window)) for rows in (low, high))
        return BenchmarkIndex(numbers, [i for i, _ in items], item, start, length, np.array(text, np.uint32), place, low, high, window)

    def search(self, texts: list[bytes | None]) -> list[dict]:
        """Word count and longest matches of each text."""
        words = [words_of(t) for t in texts]
        counts = np.array([len(w) + 1 for w in words], dtype=np.int64)
        starts = np.cumsum(counts) - counts
        numbers = chain.from_iterable(chain(map(self.numbers.get, w, repeat(0)), (0,)) for w in words)
        sequence = np.fromiter(numbers, np.uint32, int(counts.sum()))
        found = [[] for _ in texts]
        for doc, *match in self._matches(sequence, starts) if len(self.item) else ():
            found[doc].append(dict(zip(("item_id", "item_start", "doc_start", "words"), match)))
        return [{"n_words": len(w), "matches": m} for w, m in zip(words, found)]

    def _matches(self, sequence: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        # A suffix can match only if its first words are benchmark words (unknown ones are 0).
        zeros = np.flatnonzero(sequence == 0)
        room = zeros[np.searchsorted(zeros, np.arange(len(sequence)))] - np.arange(len(sequence))
        suffixes = np.flatnonzero(room >= self.length.min())
        padded = np.concatenate([sequence, np.zeros(self.window + 1, np.uint32)])
        keys = _keys(np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes])
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        first = np.searchsorted(keys, self.low, side="left")
        count = np.searchsorted(keys, self.high, side="right") - first
        # Hits of one item that advance together in both texts are one longer match. Repetitive
        # texts have very many hits, so only those that begin or end a match are kept.
        begins, ends = [], []
        total = np.cumsum(count)
        cuts = np.searchsorted(total, np.arange(0, total[-1], HITS_AT_ONCE), side="right")
        for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(count)]):
            some = count[low:high]
            suffix = np.repeat(np.arange(low, high), some)
            at = suffixes[np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some) + np.repeat(first[low:high], some)]
            before, after = self.text[self.place[suffix] - 1], self.text[self.place[suffix] + self.length[suffix]]
            new = (before == 0) | (before != padded[at - 1])
            done = (after == 0) | (after != padded[at + self.length[suffix]])
            begins.append((suffix[new], at[new]))
            ends.append((suffix[done], at[done]))
        if not begins:
            return
        (head, begin), (tail, end) = (self._along_diagonals(*map(np.concatenate, zip(*hits))) for hits in (begins, ends))
        docs = np.searchsorted(starts, begin, side="right") - 1
        size = end + self.length[tail] - begin
        for doc, i, start, place, n in zip(
            docs.tolist(), self.item[head].tolist(), self.start[head].tolist(), (begin - starts[docs]).tolist(), size.tolist()
        ):
            yield doc, self.item_ids[i], start, place, n

    def _along_diagonals(self, suffix: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hits ordered so that the n-th beginning and the n-th end belong to one match."""
        order = np.lexsort((at, at - self.start[suffix], self.item[suffix]))
        return suffix[order], at[order]


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    packed = np.ascontiguousarray(rows.astype(">u4"))
    return packed.view(f"S{4 * packed.shape[1]}").ravel()


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = 16 << 20) -> Iterator[BenchmarkIndex]:
    """Indexes of all items, each over about ``block_bytes`` of text at most.

    A usual benchmark is one block. A larger one takes more passes over the documents instead
    of more memory in every task.
    """
    items = benchmark.where(F.length("text") > 0).select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        yield BenchmarkIndex.build([(r.item_id, bytes(r.text)) for r in part.collect()], window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` as ``document``, with ``n_words`` and ``matches``: its longest verbatim matches with benchmark items.

    A match has at least ``window`` words, or all words of a shorter item. Each names the
    item, its first word in the item and in the text (from 0) and its number of words. A null
    text has no words; items without words match nothing. Without any items, no text has matches.

    One block of the benchmark is in memory at a time. Of all but the last one, the documents
    with matches are stored by row number and joined at the end.
    """
    rows = docs.select(F.struct("*").alias("document"))
    blocks, earlier = benchmark_blocks(benchmark, window), []
    index = next(blocks)
    for following in blocks:
        if not earlier:
            rows = write_snapshot(rows.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
        found = rows.select("row", _search_column(F.col("document.text"), index)["matches"].alias("matches"))
        earlier.append(write_snapshot(found.where(F.size("matches") > 0), "block_matches"))
        index = following
    found = rows.withColumn("found", _search_column(F.col("document.text"), index))
    if not earlier:
        return found.select("document", "found.n_words", "found.matches")
    known = reduce(DataFrame.unionAll, earlier).groupBy("row").agg(F.flatten(F.collect_list("matches")).alias("known"))
    matches = F.concat("found.matches", F.coalesce("known", F.filter("found.matches", lambda m: F.lit(False))))
    return found.join(known, "row", "left").select("document", "found.n_words", matches.alias("matches"))


def _search_column(text: Column, index: BenchmarkIndex) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([found for texts in text_parts(batch) for found in index.search(texts)], _FOUND)

    return F.arrow_udf(run, _FOUND_SQL)(text.cast("binary"))


def matched_words(matches: Column) -> Column:
    """Number of words of a text that lie inside any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_start"].alias("a"), (m["doc_start"] + m["words"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["b"] - F.greatest(span["a"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["b"]).alias("end"), (seen["total"] + fresh).alias("total"))

    return F.aggregate(spans, zero, add, lambda seen: seen["total"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``item_ids`` and ``matches`` of every row.

    Repeated rows are searched each, repeated items count once, and an empty table gives no rows.
    """
    return benchmark_matches(docs, benchmark, window).select(
        "document.doc_id",
        "n_words",
        matched_words(F.col("matches")).alias("n_hit"),
        F.array_compact(F.array_distinct(F.col("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without any benchmark match, all columns as they are.

    Null and empty texts stay, and so do repeated rows; an empty table gives no rows.
    """
    return benchmark_matches(docs, benchmark, window).where(F.size("matches") == 0).select("document.*")
