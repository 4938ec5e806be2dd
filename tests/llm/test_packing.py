"""Packing: exact tokens, full sequences, and the same result as placing pieces one by one."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orbitledger.llm import packing
from orbitledger.llm.batches import text_parts
from tests.llm.helpers import ODD_ROWS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition() -> str:
    with open(TOKENIZER, encoding="utf-8") as file:
        return file.read()


@given(st.text(max_size=60))
@settings(max_examples=300, deadline=None)
def test_word_by_word_ids_equal_whole_text_ids(text):
    tokenizer = _word_tokenizer()
    plain = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode([text.encode()])[0].tolist() == plain


def test_every_latin_letter_is_read_as_the_tokenizer_reads_it():
    tokenizer = _word_tokenizer()
    for letter in filter(str.isalpha, map(chr, range(0x180))):
        text = f"{letter}stanbul, a{letter}a"
        plain = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode([text.encode()])[0].tolist() == plain, letter


def _word_tokenizer(made={}):
    if not made:
        with open(TOKENIZER, encoding="utf-8") as file:
            made[0] = packing.WordTokenizer(file.read())
    return made[0]


def test_special_tokens_in_a_text_are_read_as_the_tokenizer_reads_them():
    text = "before <|endoftext|> after<|startoftext|>"
    plain = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert _word_tokenizer().encode([text.encode()])[0].tolist() == plain


def _one_by_one(counts: dict[int, int], capacity: int) -> int:
    """Sequences that best-fit decreasing opens when it places single pieces."""
    free: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [f for f in free if f >= length]
            if fitting:
                free[free.index(min(fitting))] -= length
            else:
                free.append(capacity - length)
    return len(free)


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12), max_size=12))
@settings(max_examples=200, deadline=None)
def test_runs_place_every_piece_once_in_as_few_sequences_as_single_steps(counts):
    runs = sorted(packing.plan_runs(counts, 20))
    used = defaultdict(list)
    for n, run in enumerate(runs):
        end = runs[n + 1].first_rank if n + 1 < len(runs) and runs[n + 1].length == run.length else counts[run.length]
        for rank in range(run.first_rank, end):
            into, nth = divmod(rank - run.first_rank, run.per_sequence)
            used[run.first_sequence + into].append((run.offset + nth * run.length, run.length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 20
    assert len(used) == _one_by_one(counts, 20)


def test_odd_documents_come_back_whole_from_the_sequences(spark, definition):
    docs = documents(spark, ODD_ROWS)
    packed = packing.pack(packing.token_pieces(docs, definition, capacity=256), capacity=256)
    rows = packed.collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in ODD_ROWS:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        for n, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected.append((str(doc_id), n, start, len(part), crc32(part.tobytes())))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = {r.sequence_id: r for r in packing.packed_sequences(packed).collect()}
    assert all(len(s.ids) <= 256 for s in sequences.values())
    for row in rows:
        assert sequences[row.sequence_id].ids[row.offset : row.offset + row.length] == row.ids


def test_an_empty_table_packs_to_nothing(spark, definition):
    docs = documents(spark, ODD_ROWS).limit(0)
    assert packing.pack(packing.token_pieces(docs, definition)).count() == 0


def test_pieces_longer_than_a_sequence_are_refused(spark):
    pieces = spark.createDataFrame([(1, 0, 30)], "doc_id bigint, piece int, length bigint")
    with pytest.raises(ValueError, match="between 1 and 20"):
        packing.pack(pieces, capacity=20)


@given(st.lists(st.one_of(st.none(), st.binary(max_size=30)), max_size=20), st.integers(1, 40))
@settings(max_examples=200, deadline=None)
def test_parts_hold_every_text_in_order(texts, size):
    parts = list(text_parts(pa.array(texts, pa.binary()), size))
    assert [t for part in parts for t in part] == texts
    assert all(parts) and all(sum(len(t or b"") for t in part[1:]) <= size for part in parts)
