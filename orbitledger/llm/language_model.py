"""Text scores from an interpolated bigram model (deleted interpolation).

The probability of a word after another mixes three estimates: how often it follows that
word, how often it occurs at all, and an equal share for every word. The mixing weights depend
on how often the context word was seen. They are learned by expectation-maximisation on
held-out counts: every occurrence is taken out of the counts once and predicted from the rest.

Counting works on shards of some thousand documents, because a corpus has about as many
different word pairs as words. A shard sends each of its distinct words and pairs once, as a
64-bit hash with the number of occurrences, to the group that adds up that range of hashes;
the totals come back in the same order. A frequent word therefore costs one entry per shard,
no group depends on one key, and no table of the model has to fit on one machine.

A shard is one row of some megabytes. Its long arrays are stored as compressed bytes, which only
the task at work on that shard unpacks, so Spark's readers, writers and batches stay small.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.labels import fold_of
from orbitledger.sources.storage import fresh_location

KEYS_PER_GROUP = 1_000_000
SHARD_TOKENS = 500_000  # a shard is closed once it has so many
BUCKETS = 48  # contexts are grouped by the number of binary digits of their count
BINS_PER_OCTAVE = 2
SHARDS_PER_FILE = 16  # a file's rows may be in memory together, while it is written or read
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _stored(df: DataFrame, kind: str, rows_per_file: int = 0) -> DataFrame:
    """Write number arrays compactly to the shared folder and read them back; 0: files of any length."""
    location = fresh_location(df.sparkSession, kind)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of some hundred documents at a time; 0 is the end of a text."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            numbers, tokens, sizes = {b"": 0}, array("i"), []
            number = numbers.setdefault
            while start + len(sizes) < batch.num_rows and len(tokens) < SHARD_TOKENS:
                words = (batch.column("text")[start + len(sizes)].as_py() or b"").lower().split()
                tokens.extend([number(w, len(numbers)) for w in words])
                tokens.append(0)
                sizes.append(len(words) + 1)
            # The last bit tells words (0) from pairs (1).
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64) & ~np.uint64(1)
            ids, held_out = (_one(pa.concat_arrays([batch.column(c).slice(start, len(sizes))])) for c in ("doc_id", "held_out"))
            columns = [pa.array([uuid.uuid4().hex]), ids, held_out, _one(pa.array(sizes, pa.int32()))]
            columns += [pa.array([v]) for v in (_packed(np.asarray(tokens)), hashes.tobytes())]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_ids", "held_out", "sizes", "tokens", "words"])
            start += len(sizes)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed bytes of whole numbers: all lowest bytes first, as the high ones are nearly all 0."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_buffer()
    n = int.from_bytes(data[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").reshape(n)


def _one(values: pa.Array) -> pa.Array:
    """All values as the single row of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class _Shard:
    """The arrays of one shard row and its distinct word pairs."""

    def __init__(self, row: pa.RecordBatch | pa.Table, n: int):
        def values(name: str) -> np.ndarray:
            return row.column(name)[n].values.to_numpy(zero_copy_only=False)

        self.sizes, self.tokens = values("sizes").astype(np.int64), _unpacked(row.column("tokens")[n])
        self.words = np.frombuffer(row.column("words")[n].as_buffer(), dtype=np.uint64)
        self.learned = ~np.repeat(values("held_out").astype(bool), self.sizes)
        # The word before the first one is the end of a text, which is also the last token of the one before.
        self.context = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        self.pairs, self.pair_of = np.unique(self.context * len(self.words) + self.tokens, return_inverse=True)

    def keys(self) -> np.ndarray:
        """Hashes of all distinct words, then of all distinct pairs."""
        first, second = np.divmod(self.pairs, len(self.words))
        mixed = (self.words[first] * _ODD[0] ^ self.words[second]) * _ODD[1]
        return np.concatenate([self.words, (mixed ^ mixed >> np.uint64(31)) | np.uint64(1)])

    def occurrences(self) -> np.ndarray:
        """How often each key occurs in the documents to learn from."""
        words = np.bincount(self.tokens[self.learned], minlength=len(self.words))
        return np.concatenate([words, np.bincount(self.pair_of[self.learned], minlength=len(self.pairs))])


def _groups(keys: np.ndarray, groups: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _with_totals(shards: DataFrame, groups: int) -> tuple[DataFrame, int]:
    """Each shard with the corpus totals of its words and pairs, and the number of known words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                shard = _Shard(batch, n)
                keys, seen = shard.keys(), shard.occurrences().astype(np.int32)
                group = _groups(keys, groups)
                order = np.argsort(group, kind="stable")
                bounds = np.searchsorted(group[order], np.arange(groups + 1)).astype(np.int32)
                # Within a group of about a million keys, 48 bits tell them apart.
                low, high = keys.astype(np.uint32).view(np.int32), (keys >> np.uint64(32)).astype(np.uint16).view(np.int16)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v[order])) for v in (low, high, seen)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(groups)), pa.array([batch.column("shard")[n].as_py()] * groups), *lists],
                    names=["group", "shard", "low", "high", "seen"],
                )

    def add_up(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low, high, seen = (np.concatenate([v.values.to_numpy() for v in table[name]]) for name in ("low", "high", "seen"))
        keys = low.view(np.uint32).astype(np.int64) | high.view(np.uint16).astype(np.int64) << 32
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, seen, len(distinct)).astype(np.int64)
        bounds = np.cumsum([0, *(len(v) for v in table["low"])]).astype(np.int32)
        known = np.zeros(table.num_rows, dtype=np.int64)
        known[0] = np.count_nonzero(totals[distinct & 1 == 0])
        back = pa.array([_packed(v) for v in np.split(totals[place], bounds[1:-1])])
        return pa.table([table["shard"], table["group"], pa.array(known), back], names=["shard", "group", "known_words", "totals"])

    def attach(shard: pa.Table, parts: pa.Table) -> pa.Table:
        own = _Shard(shard.combine_chunks(), 0)
        group = _groups(own.keys(), groups)
        parts = parts.sort_by("group").combine_chunks()
        totals = np.empty(len(group), dtype=np.int64)
        totals[np.argsort(group, kind="stable")] = np.concatenate([_unpacked(v) for v in parts["totals"]])
        columns = [*(shard[c].combine_chunks() for c in ("doc_ids", "held_out", "sizes", "tokens"))]
        columns += [pa.array([_packed(v)]) for v in (totals[: len(own.words)], totals[len(own.words) :][own.pair_of])]
        return pa.table(columns, names=["doc_ids", "held_out", "sizes", "tokens", "word_totals", "pair_totals"])

    kinds = dict(shards.dtypes)
    sent = shards.mapInArrow(send, "group bigint, shard string, low array<int>, high array<smallint>, seen array<int>")
    summed = sent.groupBy("group").applyInArrow(add_up, "shard string, group bigint, known_words bigint, totals binary")
    summed = _stored(summed, "ngram_totals")
    result = (
        f"doc_ids {kinds['doc_ids']}, held_out array<boolean>, sizes array<int>, tokens binary, "
        "word_totals binary, pair_totals binary"
    )
    joined = shards.groupBy("shard").cogroup(summed.drop("known_words").groupBy("shard")).applyInArrow(attach, result)
    return _stored(joined, "counted_shards", SHARDS_PER_FILE), summed.agg(F.sum("known_words")).first()[0] or 0


class _Counted:
    """Per token of a counted shard: totals of the pair, the context and the word."""

    def __init__(self, batch: pa.RecordBatch, n: int):
        self.ids, self.held_out, sizes = (batch.column(c)[n].values for c in ("doc_ids", "held_out", "sizes"))
        self.sizes = sizes.to_numpy().astype(np.int64)
        tokens, words, self.pair = (_unpacked(batch.column(c)[n]) for c in ("tokens", "word_totals", "pair_totals"))
        self.word = words[tokens]
        self.context = words[np.concatenate([[0], tokens[:-1]])]


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(count.astype(float))[1], BUCKETS - 1)


def _learn_weights(counted: DataFrame, tokens: int, words: int, steps: int = 60) -> np.ndarray:
    """Mixing weights (pair, word, equal share) of each context bucket, by expectation-maximisation.

    Every learned occurrence is predicted with itself taken out of the counts. Occurrences
    with about the same two estimates (half an octave) are counted together in the tasks, so
    the driver gets a small table however large the corpus is.
    """

    def bins(share: np.ndarray) -> np.ndarray:
        return np.where(share > 0, np.round(-BINS_PER_OCTAVE * np.log2(np.maximum(share, 1e-300))), 255).astype(np.int64)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                shard = _Counted(batch, n)
                learned = ~np.repeat(shard.held_out.to_numpy(zero_copy_only=False).astype(bool), shard.sizes)
                pair, context, word = (v[learned] - 1 for v in (shard.pair, shard.context, shard.word))
                cell = _bucket(context) << 16 | bins(pair / np.maximum(context, 1)) << 8 | bins(word / max(tokens - 1, 1))
                cells, count = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": cells, "n": count})

    cells = counted.mapInArrow(tally, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not cells:
        return weights
    cell, n = np.array([(r.cell, r.n) for r in cells]).T
    estimates = [np.where(b == 255, 0, 2.0 ** (-b / BINS_PER_OCTAVE)) for b in (cell >> 8 & 255, cell & 255)]
    estimates = np.stack([*estimates, np.full(len(cell), 1 / (words + 1))], axis=1)
    bucket = cell >> 16
    for _ in range(steps):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        # A little of every estimate is kept, so nothing gets probability zero.
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out_folds: int = 10) -> DataFrame:
    """Score every document with a model learned from all documents outside fold 0.

    A to Z are lower-cased and words are split at ASCII white space; each text ends with an
    end token. A null text is an empty one, and rows without an id are learned from. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the interpolated model).
    """
    held_out = F.coalesce(fold_of(F.col("doc_id"), held_out_folds) == 0, F.lit(False)).alias("held_out")
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", held_out, F.col("text").cast("binary").alias("text"))
    schema = f"shard string, doc_ids array<{kind}>, held_out array<boolean>, sizes array<int>, tokens binary, words binary"
    shards = _stored(texts.mapInArrow(_shards, schema), "numbered_texts", SHARDS_PER_FILE)
    learned = F.zip_with("sizes", "held_out", lambda n, h: F.when(h, 0).otherwise(n))
    sums = shards.select(*(F.aggregate(v, F.lit(0).cast("bigint"), lambda a, b: a + b).alias(c) for c, v in (("n", "sizes"), ("l", learned))))
    everything, tokens = (x or 0 for x in sums.agg(F.sum("n"), F.sum("l")).first())
    counted, words = _with_totals(shards, groups=1 + everything // KEYS_PER_GROUP)
    weights = _learn_weights(counted, tokens, words)
    floor = math.log10(tokens + 0.1 * (words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                shard = _Counted(batch, n)
                mix = weights[_bucket(shard.context)]
                chance = mix[:, 0] * (shard.pair / np.maximum(shard.context, 1))
                chance += mix[:, 1] * (shard.word / max(tokens, 1)) + mix[:, 2] / (words + 1)
                starts = np.cumsum(shard.sizes) - shard.sizes

                def total(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(values, starts)

                columns = [shard.ids, shard.held_out, pa.array(shard.sizes), pa.array(total((shard.word > 0).astype(np.int64)))]
                columns += [pa.array(np.full(len(starts), tokens)), pa.array(total(np.log10(shard.word + 0.1) - floor))]
                names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total(np.log10(chance)))], names=names)

    result = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return counted.mapInArrow(score, result)
