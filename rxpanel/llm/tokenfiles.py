"""Token ids in binary files that can be read one document at a time.

A file is a series of independent zstandard frames, one for each document (its
ids as little-endian unsigned 32-bit integers), followed by two skippable frames:
the document ids, and a seek table in the layout of the zstandard seekable format
with sizes and a checksum for every frame. Any zstandard tool can decompress such
a file, and a reader that wants some documents decompresses those frames only.

Files are written and found by Spark's own writers and readers, so they can lie in
any store that Spark reaches, and a repeated task leaves no half-written file.
Spark's text writer ends each record with a separator; a file is one record, and
its separator is the number that closes the seek table.
"""

from __future__ import annotations

import io
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxpanel.llm.batches import read_corpus_table
from rxpanel.llm.bpe import byte_symbols
from rxpanel.llm.words import forget_long, within_limit
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.session import scratch_path

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1.to_bytes(4, "little")
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Between a letter or digit and an ASCII mark or white space, in either order. Some letters from
# U+0900 on, and U+0130, are normalised to end in a combining mark, which belongs to the marks that follow.
PARTS = re.compile(r"(?<=[^\W_\u0130\u0900-\U0010ffff])(?=[\s!-&(-/:-@\[-`{-~])|(?<=[\s!-&(-/:-@\[-`{-~])(?=[^\W_])")
BEYOND_LATIN = re.compile("[^\0-\u024f]")
NOTHING = pa.scalar(b"", pa.large_binary())
# Texts are cut around blanks, and between ASCII letters or digits and ASCII marks other than apostrophes.
BLANK, LETTER, MARK, OTHER = 0, 1, 2, 4
KINDS = bytes(OTHER if c > "~" or not PARTS.search(f"a{c}a") and not c.isalnum() else
              BLANK if c == " " else LETTER if c.isalnum() else MARK for c in map(chr, range(256)))
SYMBOLS = dict(enumerate(byte_symbols()))
BATCH_BYTES = 2 << 20  # of texts encoded at a time
BATCH_TOKENS = 1 << 20  # read back at a time
FILE_BYTES = 32 << 20  # compressed bytes after which a task starts its next file


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def skippable(content: bytes) -> bytes:
    return SKIPPABLE.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


class WordEncoder:
    """Texts to packed token ids, for vocabularies that drop white space, ignore case and split words from marks.

    What stands between blanks is looked up, each different word once for all texts
    at hand. What is new is cut further, between letters or digits and other ASCII
    characters, and the tokenizers library encodes the parts that are still unknown.
    Apostrophes stay with their words. Latin words need no more than lower case and go
    to the library's merges alone; Latin texts are lowered first, so that they hold
    fewer different words.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def lowered(self, text: str) -> str:
        """The text in lower case, or as it is where that might change its ids."""
        if not text.isascii() and BEYOND_LATIN.search(text):
            return text
        low = text.lower()
        return text if any(s.lower() in low for s in self.special) else low

    def learn(self, words: set[str]) -> set[str]:
        """Add unknown words and their parts to the table; returns all that is new in it."""
        mixed = [w for w in words if not w.isalnum()]
        parts = dict(zip(mixed, map(PARTS.split, mixed)))
        together = " ".join(mixed)
        for special in [s for s in self.special if s in together]:
            parts.update((w, [w]) for w in mixed if special in w)
        new = (words - parts.keys()).union(*parts.values()) - self.known.keys() if parts else words
        merge, rest = self.tokenizer.model.tokenize, []
        for part in new:
            low = part.lower()
            if not low.isalpha() or not part.isascii() and BEYOND_LATIN.search(part):
                rest.append(part)
                continue
            if not low.isascii():
                low = low.encode().decode("latin-1").translate(SYMBOLS)
            self.known[part] = array("I", [t.id for t in merge(low)]).tobytes()
        for part, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[part] = array("I", encoded.ids).tobytes()
        self.known.update([(w, b"".join([self.known[p] for p in cut])) for w, cut in parts.items()])
        return words.union(new)

    def cut(self, texts: Iterable[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Words, marks and blanks of all texts in one array, and where each text begins and ends in it."""
        texts = [self.lowered(t) for t in texts]
        data = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, data)])
        joined = b"".join(data)
        kind = np.frombuffer(bytearray(joined.translate(KINDS)), dtype=np.uint8)
        for i in [i for i, t in enumerate(texts) if any(s in t for s in self.special)]:
            own = kind[ends[i]:ends[i + 1]]
            own[own != BLANK] = OTHER
        pair = kind[:-1] * kind[1:]
        begins = np.ones(len(joined) + 1, dtype=bool)
        begins[1:-1] = (pair == LETTER * MARK) | (pair == BLANK) & (kind[:-1] != kind[1:])
        begins[ends] = True
        places = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(joined))
        return words, np.searchsorted(places, ends)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        cut, bounds = self.cut(texts)
        found = cut.dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        needed = set(words)
        self.known = within_limit(self.known, needed)
        new = self.learn(needed - self.known.keys())
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(found.indices)
        forget_long(self.known, new)
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, ids), NOTHING).to_pylist()


class FileBuilder:
    """Collects documents and gives the bytes of a file, without the closing number."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.entries: list[tuple[int, int, int]] = []
        self.keys: list[int | None] = []
        self.size = 0

    def add(self, key: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.frames.append(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        self.keys.append(key)
        self.size += len(frame)

    def content(self) -> bytes:
        keys = pa.record_batch([pa.array(self.keys, pa.int64())], ["key"])
        index = io.BytesIO()
        with pa.ipc.new_stream(index, keys.schema) as out:
            out.write_batch(keys)
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        table += len(self.entries).to_bytes(4, "little") + bytes([HAS_CHECKSUMS])
        # The closing number belongs to the seek table's frame and follows as separator.
        return b"".join([*self.frames, skippable(index.getvalue()), skippable(table + SEEKABLE)[:-len(SEEKABLE)]])


class TokenFile:
    """Documents of one file, given as a binary file object that can seek."""

    def __init__(self, file: io.BufferedIOBase):
        self.file = file
        foot = 5 + len(SEEKABLE)
        size = file.seek(-foot, os.SEEK_END) + foot
        end = file.read(foot)
        if end[5:] != SEEKABLE or end[4] != HAS_CHECKSUMS:
            raise ValueError("not a token file, or cut short")
        count = int.from_bytes(end[:4], "little")
        start = size - foot - count * ENTRY.itemsize
        file.seek(start)
        self.entries = np.frombuffer(file.read(count * ENTRY.itemsize), dtype=ENTRY)
        self.offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self.index_at = int(self.entries["packed"].sum(dtype=np.int64))
        self.index_size = start - 8 - self.index_at
        self.decompressor = zstandard.ZstdDecompressor()

    @property
    def lengths(self) -> np.ndarray:
        """Token count of each document."""
        return self.entries["size"].astype(np.int64) // 4

    def keys(self) -> list[int | None]:
        self.file.seek(self.index_at)
        return pa.ipc.open_stream(self.file.read(self.index_size)[8:]).read_all()["key"].to_pylist()

    def read(self, number: int) -> bytes:
        """Packed ids of the document at a place in the file, checked against its checksum."""
        entry = self.entries[number]
        self.file.seek(int(self.offsets[number]))
        ids = self.decompressor.decompress(self.file.read(int(entry["packed"])), max_output_size=int(entry["size"]))
        if checksum(ids) != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        return ids


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``BATCH_BYTES`` of a text column without nulls (one row at least)."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode the texts and write them below ``path`` in ascending order of ``key``, a whole number.

    ``vocabulary`` is the content of a tokenizers file that drops white space.
    ``end_id`` closes every document. Null texts count as empty, null keys come
    first, and repeated rows and keys stay. Other columns aren't written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = WordEncoder(shared.value), FileBuilder()
        for rows in slices(batches, "text"):
            for k, ids in zip(rows["key"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                file.add(k, ids + end)
                if file.size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [file.content()]})
                    file = FileBuilder()
        if file.keys:
            yield pa.RecordBatch.from_pydict({"content": [file.content()]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "content binary")
    (files.select(F.col("content").cast("string")).write.mode("errorifexists")
     .option("maxRecordsPerFile", 1).option("compression", "none")
     .option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE.decode("latin-1")).text(path))


def _map_files(files: DataFrame, schema: str, columns: list[str],
               read: Callable[[TokenFile, dict], Iterator[dict]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, row in zip(batch["content"], batch.select(columns).to_pylist()):
                for made in read(TokenFile(pa.BufferReader(content.as_buffer())), row):
                    yield pa.RecordBatch.from_pydict(made)
    return files.select("content", *columns).mapInArrow(run, schema)


def read_token_files(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """Documents (key, start, n_tokens, token_ids) of the files below ``path``.

    ``start`` counts the ids of all documents before. With ``only``, a list of
    keys, no other document is decompressed.
    """
    # Tasks and their files are numbered in the order of the keys.
    name = F.element_at(F.split("path", "/"), -1)
    place = [F.regexp_extract(name, p, 1).cast("int").alias(c) for p, c in ((r"^part-(\d+)", "task"), (r"-c(\d+)\.", "file"))]
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(*place, "content")

    def count(file: TokenFile, row: dict) -> Iterator[dict]:
        yield {"task": pa.array([row["task"]], pa.int32()), "file": pa.array([row["file"]], pa.int32()),
               "n": pa.array([file.lengths.sum()], pa.int64())}

    def documents(file: TokenFile, row: dict) -> Iterator[dict]:
        starts = row["before"] + np.cumsum(file.lengths) - file.lengths
        keys = file.keys()
        wanted = np.arange(len(keys)) if only is None else np.flatnonzero([k in listed for k in keys])
        # Few documents at a time, so that a whole file is never decompressed at once.
        part = np.cumsum(file.lengths[wanted]) // BATCH_TOKENS
        for rows in np.split(wanted, np.flatnonzero(np.diff(part)) + 1):
            yield {"key": pa.array([keys[i] for i in rows], pa.int64()), "start": starts[rows],
                   "n_tokens": file.lengths[rows], "token_ids": pa.array([file.read(i) for i in rows], pa.binary())}

    listed = set(only or [])
    order = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, of many thousand documents.
    before = _map_files(files, "task int, file int, n long", ["task", "file"], count).select(
        "task", "file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return _map_files(files.join(broadcast_if_small(before), ["task", "file"]),
                      "key long, start long, n_tokens long, token_ids binary", ["before"], documents)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of every document to binary files and list what they hold.

    The vocabulary is the lower-case word vocabulary in ``TOKENIZER_DIR``; id 2 ends each document.
    """
    path = scratch_path(spark, "token_files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    write_token_files(read_corpus_table(spark, base, "documents"), path, vocabulary, end_id=2)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
