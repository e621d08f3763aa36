"""Tests for patched frame-of-reference encoding and token file parity with `tokenizers`."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerflow import ConfigError, DataError
from layerflow.llm import pfor
from layerflow.llm.arrays import sizes_to_offsets
from layerflow.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, load_reference_tokenizer
from tests.support import sort_nulls_first, rows

TOKEN_RUNS = st.lists(
    st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 300)), min_size=1
)


@settings(deadline=None, database=None, derandomize=True)
@given(TOKEN_RUNS, st.sampled_from([0, 50, 90, 100]))
def test_blocks_round_trip(runs, percentile):
    values = np.repeat(*zip(*runs)).astype(np.uint32)
    data, sizes = pfor.encode(values, percentile)
    assert np.array_equal(
        pfor.decode(data, sizes_to_offsets(sizes)[:-1])[: len(values)], values
    )


def test_outliers_are_encoded_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 200]] += 2**18
    header_bytes = 7
    bit_plane_bytes = 3 * 32
    exception_bytes = 2 * (1 + 2)
    assert pfor.encode(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


def test_reads_arbitrary_token_ranges_using_block_index():
    tokens = np.random.default_rng(1).zipf(1.3, 5_000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, percentile=90)
    for doc_id, doc_tokens in enumerate(np.split(tokens, [3, 700])):
        writer.add(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    for start, end in [(0, 1), (255, 257), (256, 512), (4_999, 5_000), (0, 5_000)]:
        assert np.array_equal(token_file.tokens(start, end), tokens[start:end])
    with pytest.raises(DataError):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path, name):
    output_dir, tokenizer = str(tmp_path / "a b%20#é"), load_reference_tokenizer(name)
    manifest = write_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS), output_dir, name, 2**32 - 1, files=4
    )
    doc_ids, texts = zip(*sort_nulls_first(EDGE_CASE_DOCUMENTS))
    tokens = [[*tokenizer.encode(text or "").ids, 2**32 - 1] for text in texts]
    offsets = accumulate(map(len, tokens), initial=0)
    sizes = map(len, tokens)
    packed = [np.array(doc_tokens, "<u4").tobytes() for doc_tokens in tokens]
    actual = rows(read_tokens(spark, output_dir), "start", "doc_id", "n_tokens", "ids")
    assert len(manifest) == 4 and actual == list(zip(offsets, doc_ids, sizes, packed))


def test_commits_empty_input_and_rejects_already_committed_directory(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), "word_bpe_49k.json", 1
    assert write_tokens(*args) == rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(ConfigError, match="committed"):
        write_tokens(*args)
