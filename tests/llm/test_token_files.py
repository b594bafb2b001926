import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orthant.llm import tokenizing
from orthant.llm.planes import PlaneReader, PlaneWriter
from orthant.llm.queries import VOCABULARY_FILE, token_ids
from orthant.llm.token_files import read_tokens, write_tokens
from orthant.llm.tokenizing import Encoder
from tests.llm.support import random_text, table, with_conflicting_columns

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "a",
    "7",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [".", "=", "\u0338", "…", "é", "|"]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, 1, by_word=True)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(ids, ids_per_block, plane_bits) -> bytes:
    writer = PlaneWriter(sink := io.BytesIO(), ids_per_block, plane_bits)
    for chunk in np.array_split(np.array(ids, np.uint32), 3):
        writer.append(chunk)
    writer.finish()
    return sink.getvalue()


@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_range_reads_return_written_ids(ids, ids_per_block, plane_bits, data):
    reader = PlaneReader(io.BytesIO(pack_token_ids(ids, ids_per_block, plane_bits)))
    start = data.draw(st.integers(0, len(ids)))
    assert reader.read(start, len(ids) - start).tolist() == ids[start:]
    assert reader.read(0, start).tolist() == ids[:start]


def test_detects_corrupt_and_truncated_files():
    data = bytearray(pack_token_ids(range(1000), 1000, 8))
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(data[:-1]))
    data[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(data)).read(0, 1)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 500)
    rng = random.Random(0)
    encoder = Encoder(vocabulary, 1, by_word=True)
    for text in (random_text(rng, 50) for _ in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding(vocabulary):
    path = vocabulary.with_name("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="depend on white space"):
        Encoder(path, 1, by_word=True)
    expected = (
        Tokenizer.from_file(str(path)).encode("a  b\n", add_special_tokens=False).ids
    )
    assert Encoder(path, 9).encode(pa.array(["a  b\n", None]))[0].tolist() == [
        *expected,
        9,
        9,
    ]


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, encoder, ids_of):
    rng = random.Random(0)
    rows = [(None, "no id"), (-1, None), (0, ""), (1, "Twice"), (1, "Twice")]
    rows += [
        (2, random_text(rng, 500_000)),
        *((doc_id, random_text(rng, 30)) for doc_id in range(3, 60)),
    ]
    path = str(tmp_path / "a [b] 100%")
    docs = with_conflicting_columns(
        table(spark, rows[::-1]), "content origin file offset"
    )
    write_tokens(docs, path, encoder, block_ids=1000, plane_bits=1, file_ids=100)
    assert len(list(Path(path, "shards").iterdir())) > 1
    # Simulate an orphaned shard left by a failed task.
    Path(path, "shards", "part-0000000-00000-lost.ids").write_bytes(b"unfinished")

    actual = read_tokens(spark, path).orderBy("start").collect()
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    assert read_tokens(spark, path, F.col("doc_id") == 59).collect() == actual[-1:]
    with pytest.raises(FileExistsError):
        write_tokens(docs, path, encoder)


def test_empty_table_round_trips(spark, tmp_path, encoder):
    write_tokens(table(spark, []), str(tmp_path / "tokens"), encoder)
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []


def test_query_returns_offset_length_and_checksum_per_document(spark, data_dir, ids_of):
    input_dir = data_dir / "sf0.001"
    expected, start = [], 0
    for row in sorted(
        spark.read.parquet(str(input_dir / "documents.parquet")).collect()
    ):
        ids = np.array(ids_of(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_ids(spark, str(input_dir)).collect()) == expected
