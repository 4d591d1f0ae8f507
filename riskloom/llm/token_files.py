"""Token files: independent zstandard frames with a trailing seek table and per-frame checksums.

A folder holds one file per range of ids, in ascending order. In a file every
document is a frame of its own: its ids, ending with the end id, as
little-endian unsigned 32-bit integers. A skippable frame with the documents'
ids and token counts follows, then the seek table of the public seekable
zstandard format: per frame the compressed size, the size and the low half of
its XXH64. Any zstandard program can decompress a file, and a reader that
wants a few documents reads the tables and only those documents' frames.

Rows are written as they come: a null or empty text is the end id alone, and
repeated document ids stay, ordered by text. A null id sorts first. A table
without rows makes a folder without files, which reads back as no rows.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import word_splitter
from riskloom.llm.words import REMEMBERED_LENGTH, REMEMBERED_WORDS, worker_memory

# Numbers of the public zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
INDEX_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FOOTER = "<IBI"  # frames, flags, magic number
FOOTER_SIZE = struct.calcsize(FOOTER)
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Documents of a file's index; ``known`` is 0 for a null id.
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("n_tokens", "<i8")])
WRITE_COLUMNS = "path string, first_id long, n_docs long, n_tokens long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a path or URI, and the path in it."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


class _WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, each encoded when it is first asked for.

    With a plain byte-level tokenizer the words go straight to its model, in
    the characters that stand for their bytes; others get them as texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer, settings = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        splits = settings.get("pre_tokenizer") or {}
        self.plain = (settings.get("normalizer") is None and splits.get("type") == "ByteLevel" and not splits.get("add_prefix_space")
                      and settings.get("truncation") is None and settings.get("padding") is None
                      and all(token["special"] for token in settings.get("added_tokens", [])))
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        shown = sorted(ByteLevel.alphabet())  # bytes that are no visible character have one from U+0100 on, in order
        own = {ord(c) for c in shown if ord(c) < 256}
        self.characters = {byte: ord(c) for byte, c in zip(
            [*sorted(own), *(byte for byte in range(256) if byte not in own)], shown, strict=True)}

    def __missing__(self, word: str) -> bytes:
        if self.plain:
            found = [token.id for token in self.tokenize(word.encode().decode("latin-1").translate(self.characters))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A text's ids with a byte-level tokenizer of the tokenizers library, which gets each distinct word once."""
    memory = worker_memory("token files")
    key = hash(tokenizer_json)
    if key not in memory:
        memory[key] = word_splitter(), _WordIds(tokenizer_json)
    split, words = memory[key]
    return lambda text: b"".join(map(words.__getitem__, split(text)))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, files: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> list[dict]:
    """Encode every text and write it to ``folder`` in ascending id order; return the list of files.

    ``folder`` must be in a store that all executors share. A task writes
    under a name of its own and lists it only when complete, so tasks that
    ran twice leave an unlisted file at most. The list has one entry per file
    (path, first id, documents, tokens), not per document.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        to_ids, packer = _encoder(tokenizer_json), zstandard.ZstdCompressor(level=3)
        end = np.array([end_id], "<u4").tobytes()
        store, base = file_system(folder)
        entries, index, out, path = [], [], None, f"{base}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if out is None:
                out = store.open_output_stream(path, compression=None)  # the frames are compressed already
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    frame = packer.compress(ids := to_ids(text or "") + end)
                    out.write(frame)
                    entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                    index.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        if out is None:
            return
        index_rows, table = np.array(index, INDEX), np.array(entries, ENTRY)
        body = index_rows.tobytes()
        out.write(struct.pack("<II", INDEX_MAGIC, len(body)) + body)
        # the seek table lists the index as a frame without content
        table = np.append(table, np.array([(len(body) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], ENTRY))
        body = table.tobytes() + struct.pack(FOOTER, len(table), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)
        out.close()
        known = index_rows["doc_id"][index_rows["known"] == 1]
        yield pa.RecordBatch.from_pydict({
            "path": [path], "first_id": pa.array([int(known[0]) if len(known) else None], pa.int64()),
            "n_docs": [len(index)], "n_tokens": [int(index_rows["n_tokens"].sum())]})

    store, base = file_system(folder)
    store.create_dir(base, recursive=True)
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    dealt = chosen.repartitionByRange(files, "id") if files else chosen.repartitionByRange("id")
    listed = dealt.sortWithinPartitions("id", "text").mapInArrow(write, WRITE_COLUMNS).collect()
    return [row.asDict() for row in sorted(listed, key=lambda row: (row.first_id is not None, row.first_id or 0))]


def read_token_files(spark: SparkSession, files: list[dict], doc_ids: set[int] | None = None,
                     id_column: str = "doc_id") -> DataFrame:
    """The documents of the listed files, or only those in ``doc_ids``.

    Columns: the id, ``start`` (ids in all documents before it), ``n_tokens``
    and ``ids``. Only wanted frames are read and decompressed, and each is
    held against its checksum.
    """
    return _read(spark, files, doc_ids, id_column, "ids binary", lambda ids: ids, pa.binary())


def token_file_checksums(spark: SparkSession, files: list[dict], id_column: str = "doc_id") -> DataFrame:
    """Read all documents back and return the CRC-32 of each one's ids instead of the ids."""
    return _read(spark, files, None, id_column, "ids_crc32 long", zlib.crc32, pa.int64())


def _read(spark: SparkSession, files: list[dict], doc_ids: set[int] | None, id_column: str,
          column: str, value, kind: pa.DataType) -> DataFrame:
    before, starts = 0, []
    for file in files:
        starts.append((file["path"], before))
        before += file["n_tokens"]
    names = [id_column, "start", "n_tokens", column.split()[0]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for found in _documents(row["path"], row["start"], doc_ids):
                    ids, n_tokens, offsets, frames = found
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(offsets, pa.int64()), pa.array(n_tokens, pa.int64()),
                         pa.array([value(frame) for frame in frames], kind)], names)

    listed = spark.createDataFrame(starts, "path string, start long")
    return listed.repartition(max(1, len(starts)), "path").mapInArrow(
        read, f"`{id_column}` long, start long, n_tokens long, {column}")


def _documents(path: str, start: int, doc_ids: set[int] | None, group: int = 1000) -> Iterator[tuple]:
    """Groups of (ids, token counts, starts, contents) of one file's wanted documents."""
    import xxhash
    import zstandard

    store, _ = file_system(path)
    unpacker = zstandard.ZstdDecompressor()
    with store.open_input_file(path) as file:
        size = file.size()
        frames, _, magic = struct.unpack(FOOTER, file.read_at(FOOTER_SIZE, size - FOOTER_SIZE))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table_at = size - FOOTER_SIZE - frames * ENTRY.itemsize
        table = np.frombuffer(file.read_at(frames * ENTRY.itemsize, table_at), ENTRY)
        places = np.cumsum(table["packed"].astype(np.int64)) - table["packed"]
        index = np.frombuffer(file.read_at(int(table["packed"][-1]) - 8, int(places[-1]) + 8), INDEX)
        offsets = start + np.cumsum(index["n_tokens"]) - index["n_tokens"]
        wanted = np.arange(len(index))
        if doc_ids is not None:
            wanted = wanted[(index["known"] == 1) & np.isin(index["doc_id"], list(doc_ids))]
        for at in range(0, len(wanted), group):
            some, contents = wanted[at:at + group], []
            for k in some:
                content = unpacker.decompress(file.read_at(int(table["packed"][k]), int(places[k])))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table["checksum"][k]:
                    raise ValueError(f"{path}: frame {k} does not match its checksum")
                contents.append(content)
            yield ([int(row["doc_id"]) if row["known"] else None for row in index[some]],
                   index["n_tokens"][some], offsets[some], contents)
