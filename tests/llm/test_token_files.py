"""Token files: exact round trip, order, random access and damage."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxpanel.llm import tokenfiles
from rxpanel.session import scratch_path

# Made up for the test: odd rows with repeated and missing ids, special strings and odd blanks.
DOCS = [(3, "Once upon a time"), (1, None), (1, ""), (None, "no id"), (3, "Once upon a time"), (7, "a<|endoftext|>B \x1c c d\n e"),
        (-2, "Ünïcode ΣΑΣ " * 50), (9, "x" * 5000), (4, "don't stop, it's 1234!")]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole_text_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_documents_come_back_in_order(spark, vocabulary, monkeypatch, file_bytes):
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", file_bytes)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumns({"key": F.lit("x"), "missing": F.lit(1)})
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(docs, path, vocabulary, end_id=2)
    found = sorted(tokenfiles.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted([d for d, _ in DOCS], key=lambda d: (d is not None, d or 0))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]]).tolist()[:-1]
    ids = sorted((str(r.key), np.frombuffer(r.token_ids, "<u4").tolist()) for r in found)
    assert ids == sorted(zip([str(d) for d, _ in DOCS], whole_text_ids(vocabulary, [t for _, t in DOCS])))
    some = tokenfiles.read_token_files(spark, path, only=[3, 9]).collect()
    assert sorted(r.key for r in some) == [3, 3, 9]


def test_empty_table_gives_no_documents(spark, vocabulary):
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary)
    assert tokenfiles.read_token_files(spark, path).count() == 0


def test_different_spellings_of_a_word_are_kept_once(vocabulary):
    encoder = tokenfiles.WordEncoder(vocabulary)
    # Made up for the test.
    encoder.encode(["Zorble zorble, ZORBLE.", "(zorble) \"Zorble\"\nzorble!"])
    assert [w for w in encoder.known if "zorble" in w.lower()] == ["zorble"]


def test_texts_encoded_together_have_the_ids_of_whole_texts(vocabulary):
    # Made up for the test: pieces that meet in every order, with special strings in either case and odd characters.
    pieces = ["The", "it's", "'", "don'T", " ", "  ", ".", "..", "\n", "\x1c", "_", "12", "É", "e\u0301", "\u0301", "İ", "ß", "ΑΣ", "中文", "“",
              "\x00", "\x7f", "\u00a0", "<|endoftext|>", "<|EndOfText|>", "<|", "|>", "ª", "×", "😀", "\u0958", "\ufb2a"]
    rng = np.random.default_rng(5)
    texts = ["", *pieces, *("".join(rng.choice(pieces, size=n)) for n in rng.integers(1, 12, size=3000))]
    found = tokenfiles.WordEncoder(vocabulary).encode(texts)
    assert [[*np.frombuffer(ids, "<u4").tolist(), 2] for ids in found] == whole_text_ids(vocabulary, texts)


def test_only_the_wanted_frame_is_read_and_checked():
    builder = tokenfiles.FileBuilder()
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 3000)]
    for key, packed in enumerate(ids):
        builder.add(key, packed)
    data = bytearray(builder.content() + tokenfiles.SEEKABLE)
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(ids)
    data[builder.entries[0][0] - 1] ^= 1  # the last byte of the first frame
    file = tokenfiles.TokenFile(io.BytesIO(data))
    assert file.read(1) == b"" and file.read(2) == ids[2] and file.lengths.tolist() == [5, 0, 3000]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.read(0)
    with pytest.raises(ValueError):
        tokenfiles.TokenFile(io.BytesIO(data[:-1]))


def test_documents_of_a_table(spark, sf0001, vocabulary):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r for r in tokenfiles.document_token_files(spark, sf0001).collect()}
    start = 0
    for doc, ids in zip(docs, whole_text_ids(vocabulary, [d.text for d in docs])):
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert tuple(found[doc.doc_id]) == (doc.doc_id, start, len(ids), crc)
        start += len(ids)
    assert len(found) == len(docs)
