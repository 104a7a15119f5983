"""Test that sequence packing preserves every token of every document with little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payvigil.llm import jobs
from payvigil.llm.packing import pack_documents, build_training_windows
from payvigil.llm.tokenizer import ByteTokenizer
from payvigil.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 ​　", "  ", "a", "The", "'s", "'", "7", "!"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenize(vocabulary):
    return ByteTokenizer(vocabulary)


@pytest.fixture(scope="module")
def true_ids(vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)))
def test_token_ids_match_tokenizers_library(tokenize, true_ids, fragments):
    assert tokenize("".join(fragments)).tolist() == true_ids("".join(fragments))


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(vocabulary.replace("byte_bpe_50k", "word_bpe_49k"))


def test_windows_contain_each_token_once_at_recorded_offset(spark, tokenize, true_ids):
    rows = [(n, generate_text(n, n)) for n in range(80)] + EDGE_CASE_ROWS
    chunks = pack_documents(
        documents(spark, rows), tokenize, window=64, min_lane_documents=10
    )
    windows = build_training_windows(chunks, window=64, pad_id=60_000).collect()
    tokens = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in windows
    }
    actual = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            tokens[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks.collect()
    ]
    tokenized_docs = [(doc_id, [*true_ids(text), 0]) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (i, start, len(ids), ids[start : start + 64])
        for i, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    for row in windows:
        assert tokens[row.sequence_id][sum(row.lengths) :] == [60_000] * (
            64 - sum(row.lengths)
        )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenize):
    rows = [(n % 20, generate_text(n, 5 * n)) for n in range(60)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, r), tokenize) for r in (rows, rows[::-1])
    )
    assert collect_tuples(forward_df, "*") == collect_tuples(reversed_df, "*")


@pytest.mark.parametrize("partitions", [1, 4])
def test_few_long_documents_are_distributed_across_lanes(spark, partitions):
    text_expr = "repeat(rpad('7', 500), 2000) AS text"
    long_docs = spark.range(0, 40, 1, partitions).selectExpr("id AS doc_id", text_expr)
    chunks = pack_documents(long_docs, str.split).collect()
    assert len({chunk.sequence_id >> 36 for chunk in chunks}) == 2
    assert sum(chunk.length for chunk in chunks) == 40 * 2_001


def test_job_output_has_low_padding_and_correct_checksums(spark, medium_dir, true_ids):
    texts = dict(
        collect_tuples(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    ids = {
        doc_id: np.array([*true_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    seq_lengths = defaultdict(int)
    for chunk in jobs.packed_sequences(spark, medium_dir).orderBy("offset").collect():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) == 1_024
    assert (
        sum(map(len, ids.values()))
        == sum(seq_lengths.values())
        > 0.97 * 1_024 * len(seq_lengths)
    )


def test_empty_input_returns_no_chunks(spark, tokenize):
    assert pack_documents(documents(spark, []), tokenize).isEmpty()
