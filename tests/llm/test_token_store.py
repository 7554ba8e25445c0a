"""Test that token IDs match the reference tokenizer and round-trip through seekable files."""

import io
import struct
import zlib
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, queries
from weatherstream.llm.token_file import (
    CorruptTokenFile,
    TokenFileReader,
    TokenFileWriter,
)
from weatherstream.llm.token_store import read_token_store, write_token_store

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'sA7éΣ\u00a0\u0085\u0301\u2003\u3000한😀\ufdd0",
    "  ",
    "<|endoftext|>",
    "word",
]


@cache
def loaded(make_encoder):
    encoder = make_encoder()
    return encoder, Tokenizer.from_str(encoder.definition)


def encode_reference(make_encoder, text):
    encoder, tokenizer = loaded(make_encoder)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoder.end_id]


def build_store_reference(rows):
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = encode_reference(corpus.storage_encoder, text)
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.fixture
def token_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2)
    for doc_id in range(3):
        writer.add(10 * doc_id, np.arange(100 * doc_id, 100 * doc_id + 100))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    "make_encoder", [corpus.storage_encoder, corpus.training_encoder]
)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(make_encoder, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts) + 1), "text": ["unused", *texts]}
    )
    actual = [
        ids.tolist() for _, ids in loaded(make_encoder)[0].encode([batch.slice(1)])
    ]
    assert actual == [encode_reference(make_encoder, text) for text in texts]


def test_file_is_valid_zstd_with_standard_seekable_footer(token_file):
    reader = zstandard.ZstdDecompressor().stream_reader(
        token_file, read_across_frames=True
    )
    assert reader.read() == np.arange(300, dtype="<u2").tobytes()
    assert struct.unpack("<IBI", token_file[-9:]) == (4, 0x80, 0x8F92EAB1)


def test_corruption_is_detected_and_isolated_to_one_document(token_file):
    # Corrupt the first frame by flipping one bit.
    corrupted = bytearray(token_file)
    corrupted[40] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert reader.read(2).tolist() == list(range(200, 300))
    with pytest.raises(CorruptTokenFile):
        reader.read(0)


@pytest.mark.parametrize("kept", [0, 5, -1])
def test_truncated_file_is_rejected(token_file, kept):
    with pytest.raises(CorruptTokenFile):
        TokenFileReader(io.BytesIO(token_file[:kept]))


def test_edge_case_documents_round_trip_in_order_and_by_id(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, *[(100 + n, generate_text(n, 30)) for n in range(40)]]
    docs = with_clashing_columns(make_documents(spark, rows))
    store_dir = str(tmp_path / "a store")
    assert write_token_store(docs, corpus.storage_encoder(), store_dir, 500).count() > 5
    expected = list(build_store_reference(rows))
    assert sort_rows(read_token_store(spark, store_dir).collect()) == sort_rows(
        expected
    )
    selected_rows = read_token_store(spark, store_dir, [7, 120, 999]).collect()
    assert sort_rows(selected_rows) == sort_rows(
        row for row in expected if row[0] in (7, 120)
    )


def test_supports_token_ids_wider_than_16_bits(spark, tmp_path):
    encoder = replace(corpus.storage_encoder(), end_id=70_000, by_words=False)
    write_token_store(make_documents(spark, [(1, "")]), encoder, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).first().ids == struct.pack(
        "<I", 70_000
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        make_documents(spark, []), corpus.storage_encoder(), str(tmp_path)
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, [(1, "x")]), corpus.storage_encoder(), str(tmp_path)
        )


def test_full_table_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = (
        corpus.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in build_store_reference(rows)
    ]
    assert sort_rows(queries.stored_token_ids(spark, data_dir).collect()) == sort_rows(
        expected
    )
