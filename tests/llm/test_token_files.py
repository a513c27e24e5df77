from __future__ import annotations

import io
import json
import struct
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shapescan.llm import queries
from shapescan.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from shapescan.llm.storage import resolve_tokenizer_path
from shapescan.llm.token_encoder import TokenEncoder
from shapescan.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
)
from tests.support import assert_same_rows

SNIPPETS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "re",
    "'",
    "'s",
    "7",
    ".",
    "é",
    "字",
    "😀",
]


@cache
def tokenizer(name=queries.BYTE_TOKENIZER):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def encoder():
    return TokenEncoder(tokenizer().to_str())


def encode_token_ids(text, name=queries.BYTE_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def write(docs, output_dir, **options):
    return write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=0,
        **options,
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*SNIPPETS * 3, "<|endoftext|>"])).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = encoder().encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        encode_token_ids(text) for text in texts
    ]


def test_seek_table_matches_zstd_seekable_spec():
    sink = io.BytesIO()
    payloads = [b"first" * 50, b"second"]
    writer = SeekableWriter(sink)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    data = sink.getvalue()
    assert struct.unpack("<IBI", data[-9:]) == (3, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[-53:-45]) == (0x184D2A5E, 45)
    offset = 0
    for (compressed_size, size, checksum), payload in zip(
        struct.iter_unpack("<III", data[-45:-9]), payloads
    ):
        assert zstandard.decompress(data[offset : offset + compressed_size]) == payload
        assert (size, checksum) == (
            len(payload),
            xxhash.xxh64_intdigest(payload) % 2**32,
        )
        offset += compressed_size
    for truncated in (data[:-1], data[1:], data[-5:]):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(truncated))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    manifest = (
        write(odd_documents(spark), tmp_path / "my tokens", file_tokens=500)
        .orderBy("start")
        .collect()
    )
    rows = (
        read_token_files(spark, str(tmp_path / "my tokens")).orderBy("start").collect()
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, [*encode_token_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()

    data = b"".join(
        (tmp_path / "my tokens" / row.file).read_bytes() for row in manifest
    )
    stream = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert len(manifest) > 2 and np.frombuffer(stream, "<u2").tolist() == [
        token for row in rows for token in row.ids
    ]


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    (entry,) = write(
        documents(spark, [(i, generate_text(i)) for i in range(6)], partitions=1),
        tmp_path / "tokens",
    ).collect()
    path = tmp_path / "tokens" / entry.file
    corrupted = bytearray(path.read_bytes())
    corrupted[100] ^= 1  # Flip a bit to corrupt the first document's frame.
    path.write_bytes(corrupted)
    (tmp_path / "tokens" / "0000000-00000-99999.zst").write_text(
        "left by a lost attempt"
    )
    rows = read_token_files(
        spark, str(tmp_path / "tokens"), doc_ids=[5, 2, 3, 77]
    ).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        i: [*encode_token_ids(generate_text(i)), 0] for i in (2, 3, 5)
    }
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_files(spark, str(tmp_path / "tokens"), doc_ids=[0]).collect()


def test_doc_id_filter_prunes_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    assert (
        write(
            documents(spark, [(i, "text") for i in (None, *range(30))]),
            path,
            file_tokens=1,
        ).count()
        == 31
    )
    tokens_df = read_token_files(spark, path, doc_ids=[3, 17, 99])
    assert (
        sorted(row.doc_id for row in tokens_df.collect()) == [3, 17]
        and tokens_df.rdd.getNumPartitions() <= 2
    )
    assert read_token_files(spark, path, doc_ids=[]).isEmpty()


def test_write_task_retry_supersedes_failed_attempt(spark, tmp_path, monkeypatch):
    original_finish = SeekableWriter.finish

    def fail_first_attempt(writer, metadata):
        if not TaskContext.get().attemptNumber():
            raise OSError("stopped on purpose")
        original_finish(writer, metadata)

    monkeypatch.setattr(SeekableWriter, "finish", fail_first_attempt)
    manifest = write(
        documents(spark, [(i, generate_text(i)) for i in range(6)]), tmp_path / "tokens"
    )
    assert len(list((tmp_path / "tokens").glob("*.zst"))) == 2 * manifest.count()
    rows = (
        read_token_files(spark, str(tmp_path / "tokens"))
        .select("doc_id", "ids")
        .collect()
    )
    assert_same_rows(
        rows, [(i, [*encode_token_ids(generate_text(i)), 0]) for i in range(6)]
    )


def test_custom_tokenizer_with_ids_above_uint16_range(spark, tmp_path):
    config = json.loads(tokenizer("word_bpe_49k.json").to_str())
    config["model"]["vocab"]["hello</w>"] = 70_000
    (tmp_path / "wide.json").write_text(json.dumps(config))
    write_token_files(
        documents(spark, [(1, "Hello  there")]),
        str(tmp_path / "tokens"),
        tmp_path / "wide.json",
        49407,
    )
    expected = [70_000, *encode_token_ids("there", "word_bpe_49k.json"), 49407]
    assert read_token_files(spark, str(tmp_path / "tokens")).first().ids == expected


def test_special_tokens_can_be_encoded_as_plain_text(spark, tmp_path):
    write(
        documents(spark, [(1, "a<|endoftext|>")]),
        tmp_path / "tokens",
        special_as_text=True,
    )
    assert 50256 not in read_token_files(spark, str(tmp_path / "tokens")).first().ids


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert write(no_documents(spark), tmp_path / "tokens").isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    with pytest.raises(FileExistsError):
        write(no_documents(spark), tmp_path / "tokens")


def test_stored_corpus_index_has_expected_offsets_and_checksums(spark, data_dir):
    docs = read_pandas_table(data_dir).sort_values("doc_id")
    expected = []
    offset = 0
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array([*encode_token_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(queries.token_file_index(spark, data_dir).collect(), expected)
