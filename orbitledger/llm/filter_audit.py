"""How document filters interact, for every order in which they could run.

Each document gets a failure mask: one bit per filter that would remove it. Documents of one
part of the corpus (a source, say) are then counted per mask, which leaves at most 32 rows
per part for five filters, however large the part is.

A part's counts form a decision diagram: each level asks one filter, each node weighs the
documents that reach it, and equal sub-diagrams are stored once. The path on which every
filter passes tells what an order does: its nodes weigh the documents kept after each step,
and their other branches the documents removed there. Swapping two neighbouring levels turns
the diagram of one order into that of the next, so all orders are visited by single swaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.batches import text_parts
from orbitledger.sources.tables import write_snapshot

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP_SIGNS = b"#$%&*|"
COPY_BIT = 1 << FILTERS.index("E")


def _text_failures(text: bytes, characters: int) -> int:
    """Mask of the filters that look at one text: few words, repeated words, capitals, markup signs."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    few = len(words) < LEAST_WORDS
    repeated = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    shouted = 100 * capitals > MOST_CAPITALS_PERCENT * characters
    marked = len(text.translate(None, MARKUP_SIGNS)) < len(text)
    return few | repeated << 1 | shouted << 2 | marked << 3


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        characters = pc.fill_null(pc.utf8_length(batch.column("text").cast(pa.string())), 0).to_pylist()
        masks, copies = [], []
        for texts in text_parts(batch.column("text")):
            for text in texts:
                masks.append(_text_failures(text or b"", characters[len(masks)]))
                copies.append(xxhash.xxh3_128_digest(text or b""))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "part": batch.column("part"),
            "failures": pa.array(masks, pa.int32()),
            "content": pa.array(copies, pa.binary()),
        })


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source; null: empty) and ``failures`` of every document row.

    Bit 0 of the mask: under 50 words. Bit 1: under 65 % of the words are distinct. Bit 2:
    over 5 % of the characters are capitals A to Z. Bit 3: the text has one of ``#$%&*|``.
    Bit 4: a document with a smaller id has the same text. A null text counts as an empty
    one; a row without an id is nobody's copy; repeated rows are not copies of each other.
    """
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    texts = docs.select("doc_id", part.alias("part"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, part string, failures int, content binary"
    own = write_snapshot(texts.mapInArrow(_describe, schema), "text_failures")
    # Only texts stored more than once have anything to look up.
    ids = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    copied = own.groupBy("content").agg(*ids).where("first < last").select("content", "first")
    copy = F.when(F.col("doc_id") > F.col("first"), COPY_BIT).otherwise(0)
    found = own.join(copied, "content", "left")
    return found.select("doc_id", "part", F.col("failures").bitwiseOR(copy).alias("failures"))


def failure_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, ``good`` and ``toxic`` documents of every ``part`` and ``failures`` mask.

    A document is good (or toxic) if any of its label rows says quality (or toxic) 1.
    """
    one = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    known = known.agg(*[F.max(F.when(said, 1).otherwise(0)).alias(name) for name, said in one.items()])
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in one]
    joined = masks.select("doc_id", "part", "failures").join(known, "doc_id", "left")
    return joined.groupBy("part", "failures").agg(F.count(F.lit(1)).alias("docs"), *sums)


NOTHING = (0, 0, 0)


class Diagram:
    """Documents of one part by failure mask, as a decision diagram over an order of filters.

    A node is (weight, passed, failed); below the last filter it has no branches. A weight
    holds three counts: all documents, good ones and toxic ones. A branch that no document
    takes is None.
    """

    def __init__(self, counts: dict[int, tuple[int, int, int]], filters: int):
        self.order = list(range(filters))
        self._stored: dict[tuple, tuple] = {}
        self.top = self._build(counts, 0)

    def _node(self, passed: tuple | None, failed: tuple | None) -> tuple | None:
        if passed is None and failed is None:
            return None
        # Stored nodes stay alive with the diagram, so their identity is a key.
        key = (id(passed), id(failed))
        if key not in self._stored:
            weight = tuple(a + b for a, b in zip(self.weight(passed), self.weight(failed)))
            self._stored[key] = (weight, passed, failed)
        return self._stored[key]

    def _build(self, counts: dict[int, tuple[int, int, int]], level: int) -> tuple | None:
        if not counts:
            return None
        if level == len(self.order):
            (weight,) = counts.values()
            return self._stored.setdefault(weight, (weight, None, None))
        bit = 1 << self.order[level]
        branches = ({m: c for m, c in counts.items() if bool(m & bit) is failed} for failed in (False, True))
        return self._node(*(self._build(b, level + 1) for b in branches))

    @staticmethod
    def weight(node: tuple | None) -> tuple[int, int, int]:
        return node[0] if node else NOTHING

    def swap(self, level: int) -> None:
        """Let the filters of ``level`` and the one below change places."""
        done: dict[int, tuple | None] = {}

        def swapped(node: tuple | None, above: int) -> tuple | None:
            if node is None:
                return None
            if id(node) not in done:
                _, passed, failed = node
                if above:
                    done[id(node)] = self._node(swapped(passed, above - 1), swapped(failed, above - 1))
                else:
                    corners = [side[1:] if side else (None, None) for side in (passed, failed)]
                    done[id(node)] = self._node(*(self._node(*pair) for pair in zip(*corners)))
            return done[id(node)]

        self.top = swapped(self.top, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, tuple[int, int, int], tuple[int, int, int]]]:
        """For each filter in order: the filter, what passes it and all before, and what it removes."""
        found, node = [], self.top
        for used in self.order:
            _, passed, failed = node or (NOTHING, None, None)
            found.append((used, self.weight(passed), self.weight(failed)))
            node = passed
        return found


def neighbour_swaps(size: int) -> list[int]:
    """Levels to swap one after another so that every order of ``size`` things comes up once."""
    if size < 2:
        return []
    inner, found, down = neighbour_swaps(size - 1), [], True
    for turn in range(len(inner) + 1):
        found += range(size - 2, -1, -1) if down else range(size - 1)
        if turn < len(inner):
            # The last thing now stands first or last, which shifts the others by one or not.
            found.append(inner[turn] + down)
        down = not down
    return found


def audit_part(counts: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of all orders."""
    diagram = Diagram(counts, len(filters))
    walks = {"".join(filters[f] for f in diagram.order): diagram.steps()}
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        walks["".join(filters[f] for f in diagram.order)] = diagram.steps()
    shapley, failing, alone = ([0] * len(filters) for _ in range(3))
    for walk in walks.values():
        for used, _, removed in walk:
            shapley[used] += removed[0]
        failing[walk[0][0]] = walk[0][2][0]  # the first filter removes all that fail it
        alone[walk[-1][0]] = walk[-1][2][0]  # the last one only what fails no other
    return [
        (order, step, kept[0], removed[0], failing[used] - removed[0], alone[used], removed[1], removed[2], shapley[used])
        for order, walk in walks.items()
        for step, (used, kept, removed) in enumerate(walk, 1)
    ]


REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, for every part.

    ``counts`` has ``part``, ``failures`` (bit n: the n-th of ``filters`` removes it), ``docs``,
    ``good`` and ``toxic``, one row per part and mask. ``kept``, ``removed``, ``good_lost`` and
    ``toxic_lost`` count the part's documents after and at the step; ``redundant`` those that
    fail its filter but were removed earlier; ``unique_fails`` those that fail no other filter;
    ``shapley`` what the filter removes in all orders together. No rows give no rows.
    """

    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pydict()
        own = dict(zip(rows["failures"], zip(rows["docs"], rows["good"], rows["toxic"])))
        columns = list(zip(*audit_part(own, filters)))
        names = [field.split()[0] for field in REPORT.split(", ")]
        types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
        found = {n: pa.array(c, t) for n, c, t in zip(names[1:], columns, types)}
        return pa.table({"part": pa.array([rows["part"][0]] * len(columns[0]), pa.string()), **found})

    return counts.groupBy("part").applyInArrow(run, REPORT)
