"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence and range-sorted by length, which
gives each piece a rank among those of its length. Packing then runs in rounds from the
longest pieces to the shortest. In each round the pieces of one length look for the smallest
open gap that holds them (the successor of their length among the gap sizes). If several want
the same gap, ranks decide: the first pieces fill the first gap, and so on. Gaps then shrink and
the next round begins.

All pieces of one length, and all gaps of one size, behave alike, so a round moves whole runs
of them: (length, ranks from .. to) into (sequences from .. to). The rounds therefore need one
count per length, at most as many as a sequence has tokens, and no pass over the pieces. The
pieces are read once more at the end to look their ranks up in the list of runs.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitledger.llm.batches import text_parts
from orbitledger.operators.ordering import with_rank_within
from orbitledger.sources.tables import write_snapshot

SEQUENCE_TOKENS = 4096
END_ID = 1
# Words remembered per worker process: about 120 MB when full, then started afresh.
REMEMBERED_WORDS = 600_000
# The characters that stand for single bytes in a byte-level vocabulary: printable Latin-1
# characters stand for themselves, the other bytes for the characters from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(_OTHERS)}


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words seen before.

    Meant for byte-level tokenizers that lower-case and split at white space and between
    letters and punctuation: the ids of a text are then the ids of its words one after
    another. A text that spells one of the special tokens is given to the tokenizer whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words = [t.lower().split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(set(chain.from_iterable(words)) - self.known.keys())
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<u4") for w in words]
        for n, text in enumerate(texts):
            if any(s in text for s in self.special):
                whole = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
                ids[n] = np.array(whole.ids, dtype="<u4")
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words.

        Most new words are Latin letters with punctuation behind them. Letters go straight
        to the vocabulary's merges, a third of the work of the whole tokenizer.
        """
        others, latin = set(), []
        for word in words:
            letters = word.rstrip(b".,!?;:")
            text = letters.decode("utf-8", "replace")
            # Lower-casing the capital dotted I adds a combining dot, which is no letter.
            if text.lower().isalpha() and max(text) < "\u0180":
                latin.append((word, text, word[len(letters) :]))
                others.add(word[len(letters) :])
            else:
                others.add(word)
        others = sorted(others - self.known.keys())
        for n in range(0, len(others), 10_000):
            part = others[n : n + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))
        for word, text, behind in latin:
            spelled = text.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            self.known[word] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes() + self.known[behind]


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _pieces_column(text: Column, definition: str, capacity: int, end_id: int, keep_ids: bool) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            rows = []
            for texts in text_parts(batch):
                for ids in tokenizer.encode([t or b"" for t in texts]):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    parts = [(at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
                    rows.append([(at, len(p), crc32(p.tobytes()), p.astype(np.int32) if keep_ids else None) for at, p in parts])
            yield pa.array([[dict(zip(names, p)) for p in row] for row in rows], kind)

    names = ("start", "length", "ids_crc32", "ids")
    kind = pa.list_(pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))))))
    sql = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: array<int>>>"
    return F.arrow_udf(run, sql)(text.cast("binary"))


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = True
) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a tokenizer that splits at white space. Each document
    ends with ``end_id``; a null text is an empty one, so it gives one piece of one token.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if asked
    for, ``ids``. Repeated rows are cut each.
    """
    found = docs.select("doc_id", F.posexplode(_pieces_column(F.col("text"), definition, capacity, end_id, keep_ids)))
    columns = ["start", "length", "ids_crc32"] + ["ids"] * keep_ids
    return found.select("doc_id", F.col("pos").alias("piece"), *[F.col(f"col.{c}").alias(c) for c in columns])


class Run(NamedTuple):
    """Pieces of one length with ranks from ``first_rank``, placed ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over runs: the same sequences as placing one piece after another."""
    sizes: list[int] = []  # sizes of the open gaps, ascending
    gaps: dict[int, deque[tuple[int, int]]] = {}  # gap size -> (first sequence, how many)
    runs, opened = [], 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = deque()
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, count = gaps[size].popleft()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            fits = size // length
            full = min(count, left // fits)
            rest = left - full * fits if full < count else 0
            runs.append(Run(length, rank, fits, first, capacity - size))
            leave(size - fits * length, first, full)
            used = full + (rest > 0)
            if rest:
                leave(size - rest * length, first + full, 1)
            leave(size, first + used, count - used)
            placed = full * fits + rest
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both from 0) to pieces (``doc_id``, ``piece``, ``length``).

    Every piece gets a place; the pieces of a sequence follow each other without gaps and
    never exceed ``capacity``. Lengths must lie between 1 and ``capacity``. Equal pieces and
    ties get places of their own. An empty table stays empty.
    """
    stored = write_snapshot(pieces, "token_pieces")
    counts = {r.length: r.n for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = np.array(plan_runs(counts, capacity), dtype=np.int64).reshape(-1, len(Run._fields))
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    places = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths, first_rows = np.unique(runs[:, 0], return_index=True)
        # Ranks of one length follow those of the shorter ones, so one search finds the run.
        widest = int(runs[:, 1].max(initial=0)) + 1
        keys = np.searchsorted(lengths, runs[:, 0]) * widest + runs[:, 1]
        for length, rank in batches:
            length, rank = length.to_numpy(), rank.to_numpy() - 1
            key = np.searchsorted(lengths, length) * widest + np.minimum(rank, widest - 1)
            run = runs[np.searchsorted(keys, key, side="right") - 1]
            into, nth = np.divmod(rank - run[:, 1], run[:, 2])
            yield pa.StructArray.from_arrays([run[:, 3] + into, run[:, 4] + nth * length], fields=list(places))

    ranked = with_rank_within(stored, ["length"], [F.col("doc_id"), F.col("piece")], "_rank", rank_type="bigint")
    placed = ranked.withColumn("_place", F.arrow_udf(place, "sequence_id bigint, offset bigint")("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id``, ``ids`` and the ``doc_ids`` they come from, in order.

    Takes the result of :func:`pack` for pieces with ``ids``. A group holds the tokens of one
    sequence, so it is never larger than the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
