"""Removal of passages that already stand in an earlier document, byte by byte.

Every 50-byte string of a text is a prefix of one of its suffixes. Strings that
also start in a document with a smaller id are removed, whatever their
alignment; overlapping ones remove their union.

The suffixes are sorted in buckets, one at a time, so memory depends on the
size of a bucket only. Each 50-byte string belongs to the bucket of its
smallest 12-byte substring (by hash), which is the same wherever the string
stands. Neighbouring strings mostly share it, so they travel as one piece of
text, about three and a half bytes for each byte of input before compression.
Pieces that repeat within a batch of documents are settled there: however
many documents quote a passage, a bucket gets it once from each batch.

Null and empty texts, and texts under 50 bytes, lose nothing. Rows without an
id count as the last ones. Rows with the same id do not remove from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.jaccard import _BYTES, _mixed, _powers

LENGTH = 50
CORE = 12  # bytes whose smallest hash names a string's bucket
BUCKET_BYTES = 12_000_000  # text whose strings one task sorts
SHARE_BUCKETS = 8  # as many buckets' worth of documents get their runs together
PARTS = 32  # of a bucket, sorted one after the other
PARTS_AT_ONCE = 4  # unpacked together
STRINGS_AT_ONCE = 500_000  # of a part that a common passage has made large
BATCH_BYTES = 3_000_000
SLICE_BYTES = 500_000  # of a batch, cut into pieces one after the other
ROWS = 1000  # documents whose repeats are cut out at a time
LAST = np.iinfo(np.int64).max
# Documents whose removals are broadcast, some hundred bytes each; beyond, the texts are joined by a shuffle.
BROADCAST_DOCS = 200_000
# With this setting Spark deletes the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PIECE = np.dtype([("doc", "<i4"), ("start", "<i4"), ("length", "<i4"), ("part", "u1")])
_DOC = np.dtype([("doc_id", "<i8"), ("row", "<i8")])
_RUN = np.dtype([("start", "<i4"), ("length", "<i4")])
_OWNED_RUN = np.dtype([("row", "<i8"), *_RUN.descr])


def _prefix_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[:len(raw)], out=sums[1:])
    return sums, down


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def pieces_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array, and their pieces: start, number of strings, bucket hash and content hash."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < LENGTH:
        return (raw, *(np.zeros(0, np.int64),) * 2, *(np.zeros(0, np.uint64),) * 2)
    sums, down = _prefix_hashes(raw)
    cores = _mixed((sums[CORE:] - sums[:-CORE]) * down[:len(raw) - CORE + 1])
    width, span = 1, LENGTH - CORE + 1
    while width < span:  # the smallest of ``width`` neighbours, doubling it
        step = min(width, span - width)
        cores = np.minimum(cores[:-step], cores[step:])
        width += step
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths)
    inside = np.ones(len(cores), bool)  # strings that do not run over the end of a text
    crossing = _ranges(np.maximum(ends - LENGTH + 1, ends - lengths), np.minimum(lengths, LENGTH - 1))
    inside[crossing[crossing < len(inside)]] = False
    new = np.ones(len(cores), bool)
    new[1:] = (cores[1:] != cores[:-1]) | (inside[1:] != inside[:-1])
    new[ends[ends < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(cores)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    contents = _mixed((sums[starts + counts + LENGTH - 1] - sums[starts]) * down[starts] + counts.astype(np.uint64))
    return raw, starts, counts, cores[starts], contents


def text_groups(batch: pa.RecordBatch, column: int = 2) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BATCH_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begins = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES, prepend=-1))
    for begin, end in pairwise([*begins, batch.num_rows]):
        yield batch.slice(begin, end - begin)


def repeated_strings(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows (row, runs): runs of starts of strings to remove from a row of ``docs`` (doc_id, row, text), each row once.

    The runs of a text are found in many buckets. A bucket hands on one packed row
    for each share of the documents, not one for each document.
    """
    shares = -(-buckets // SHARE_BUCKETS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch):  # only these texts are unpacked
                ids = np.array([LAST if i is None else i for i in part.column(0).to_pylist()], np.int64)
                rows, texts = part.column(1).to_numpy(), [text or b"" for text in part.column(2).cast(pa.binary()).to_pylist()]
                order = np.argsort(ids, kind="stable")
                yield deal_out(np.array(list(zip(ids[order], rows[order], strict=True)), _DOC), [texts[i] for i in order])

    def deal_out(known: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        begins = np.cumsum([0, *map(len, texts)])
        cuts = np.flatnonzero(np.diff(begins[1:] // SLICE_BYTES, prepend=0, append=-1))
        found = [(begins[a] + starts, *rest) for a, b in zip([0, *cuts], cuts) for _, starts, *rest in [pieces_of(texts[a:b])]]
        starts, counts, cores, contents = map(np.concatenate, zip(*found))
        raw = np.frombuffer(b"".join(texts), np.uint8)
        doc = np.searchsorted(begins, starts, side="right") - 1
        _, first, same = np.unique(contents, return_index=True, return_inverse=True)  # the first has the smallest id
        again = known["doc_id"][doc] > known["doc_id"][doc[first[same]]]
        del first, same
        # settled pieces that follow on each other, as in a copy, are one run
        ahead = np.ones(len(starts), bool)
        ahead[1:] = ~(again[1:] & again[:-1] & (doc[1:] == doc[:-1]) & (starts[1:] == starts[:-1] + counts[:-1]))
        kept = np.flatnonzero(ahead)
        counts = np.add.reduceat(counts, kept) if len(kept) else counts
        starts, cores, doc, again = starts[kept], cores[kept], doc[kept], again[kept]
        pieces = np.zeros(len(starts), _PIECE)
        pieces["doc"], pieces["start"], pieces["length"] = doc, starts - begins[doc], counts
        pieces["part"] = (cores >> np.uint64(32)) % np.uint64(PARTS)
        bucket = (cores % np.uint64(buckets)).astype(np.int64)
        bucket[again] = -1
        order = np.argsort(bucket, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                used, place = np.unique(doc[part], return_inverse=True)
                sent = pieces[part]
                sent["doc"] = place
                text = b"" if bucket[part[0]] < 0 else raw[_ranges(starts[part], counts[part] + LENGTH - 1)].tobytes()
                columns = b"".join(np.ascontiguousarray(sent[name]).tobytes() for name in _PIECE.names)
                found.append((int(bucket[part[0]]), len(part), packer.compress(columns), known[used].tobytes(), packer.compress(text)))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                          ["bucket", "n", "pieces", "docs", "text"])

    def unpack(rows: pa.Table, first_part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        import zstandard

        unpacker, pieces, docs, texts, before = zstandard.ZstdDecompressor(), [], [], [], 0
        for row in (row for batch in rows.to_batches(64) for row in batch.to_pylist()):
            columns, at = unpacker.decompress(row["pieces"]), 0
            part = np.zeros(row["n"], _PIECE)
            for name in _PIECE.names:
                size = _PIECE[name].itemsize * row["n"]
                part[name] = np.frombuffer(columns[at:at + size], _PIECE[name])
                at += size
            part["doc"] += before
            text = unpacker.decompress(row["text"])
            if text:
                sizes = part["length"].astype(np.int64) + LENGTH - 1
                wanted = np.flatnonzero(part["part"] // PARTS_AT_ONCE == first_part // PARTS_AT_ONCE)
                text = np.frombuffer(text, np.uint8)[_ranges((np.cumsum(sizes) - sizes)[wanted], sizes[wanted])].tobytes()
                part = part[wanted]
            docs.append(np.frombuffer(row["docs"], _DOC))
            before += len(docs[-1])
            pieces.append(part)
            texts.append(text)
        return np.concatenate(pieces), np.concatenate(docs), np.frombuffer(b"".join(texts), np.uint8)

    def runs_by_share(docs: np.ndarray, doc: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
        runs = np.zeros(len(doc), _OWNED_RUN)
        runs["row"], runs["start"], runs["length"] = docs["row"][doc], starts, lengths
        share = runs["row"] % shares
        order = np.lexsort((runs["row"], share))
        found, first = np.unique(share[order], return_index=True)
        return pa.table({"share": pa.array(found, pa.int64()),
                         "runs": pa.array([part.tobytes() for part in np.split(runs[order], first[1:])] if len(found) else [], pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        owned = np.frombuffer(b"".join(rows.column("runs").to_pylist()), _OWNED_RUN)
        owned = owned[np.argsort(owned["row"], kind="stable")]
        runs = np.zeros(len(owned), _RUN)
        runs["start"], runs["length"] = owned["start"], owned["length"]
        found, first = np.unique(owned["row"], return_index=True)
        return pa.table({"row": pa.array(found, pa.int64()),
                         "runs": pa.array([part.tobytes() for part in np.split(runs, first[1:])] if len(found) else [], pa.binary())})

    def sort(key: tuple, rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:  # settled within a batch
            pieces, docs, _ = unpack(rows, 0)
            return runs_by_share(docs, pieces["doc"], pieces["start"], pieces["length"])
        removed = []
        for first in range(0, PARTS, PARTS_AT_ONCE):
            pieces, docs, raw = unpack(rows, first)  # the documents are the same each time
            removed += sort_parts(pieces, docs, raw, range(first, first + PARTS_AT_ONCE))
            del pieces, raw
        columns = [np.concatenate(column) for column in zip(*removed, strict=True)] if removed else [np.zeros(0, np.int64)] * 3
        return runs_by_share(docs, *columns)

    def repeats_of(strings: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """Places of strings that a smaller id also has; ``ids`` own the strings up to ``ends``."""
        shares = np.uint64(-(-len(strings) // STRINGS_AT_ONCE))
        for share in range(int(shares)):  # equal strings are in one
            at = np.flatnonzero(strings % shares == np.uint64(share))
            at = at[np.argsort(strings[at], kind="stable")]
            if len(at):
                owner, found = ids[np.searchsorted(ends, at, side="right")], strings[at]
                first = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
                yield at[owner > np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(at))))]

    def sort_parts(pieces: np.ndarray, docs: np.ndarray, raw: np.ndarray, parts: range) -> list[tuple[np.ndarray, ...]]:
        """Documents, starts and lengths of the runs to remove."""
        sizes = pieces["length"].astype(np.int64) + LENGTH - 1
        offsets = np.cumsum(sizes) - sizes
        removed = []
        for part in parts:
            chosen = np.flatnonzero(pieces["part"] == part)
            if not len(chosen):
                continue
            counts = pieces["length"][chosen].astype(np.int64)
            ends = np.cumsum(counts)
            strings = np.zeros(ends[-1], np.uint64)
            begins = np.flatnonzero(np.diff((ends - 1) // STRINGS_AT_ONCE, prepend=-1))
            for a, b in pairwise(np.unique([0, *begins, len(chosen)])):
                own = chosen[a:b]
                sums, down = _prefix_hashes(raw[_ranges(offsets[own], sizes[own])])
                at = _ranges(np.cumsum(sizes[own]) - sizes[own], counts[a:b])
                strings[ends[a] - counts[a]:ends[b - 1]] = _mixed((sums[at + LENGTH] - sums[at]) * down[at])
            late = np.sort(np.concatenate(list(repeats_of(strings, docs["doc_id"][pieces["doc"][chosen]], ends))))
            if len(late):
                piece = np.searchsorted(ends, late, side="right")
                start = pieces["start"][chosen[piece]] + late - (ends - counts)[piece]
                doc = pieces["doc"][chosen[piece]]
                new = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0))
                removed.append((doc[new], start[new], np.diff(np.append(new, len(late)))))
        return removed

    dealt = docs.select("doc_id", "row", "text").mapInArrow(deal, "bucket int, n int, pieces binary, docs binary, text binary")
    # settled pieces need no partner, so they are spread
    spread = F.when(F.col("bucket") < 0, F.pmod(F.xxhash64("docs"), F.lit(buckets))).otherwise(F.lit(0))
    return dealt.groupBy("bucket", spread.alias("spread")).applyInArrow(sort, "share long, runs binary").groupBy(
        "share").applyInArrow(gather, "row long, runs binary")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the remaining bytes.

    ``n_spans`` counts the maximal removed runs.
    """
    named = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # the pieces take over three times the input on disk: they go before the texts are shuffled
    conf = docs.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        found = repeated_strings(named, max(1, total // BUCKET_BYTES)).checkpoint()
    finally:
        conf.set(CLEANUP, before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            columns: list[list] = [[], [], [], [], []]
            for text, found_runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                runs = np.frombuffer(found_runs or b"", _RUN)
                edges = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edges, runs["start"], 1)
                np.add.at(edges, runs["start"] + runs["length"] + LENGTH - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = raw[~gone].tobytes()
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                for column, value in zip(columns, (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept), strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                                             [id_column, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # only equal rows share a key, so none is hot; the texts are not sorted for the join
    joined = named.join(found.hint("broadcast" if found.count() <= BROADCAST_DOCS else "shuffle_hash"), "row", "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(
        cut, f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
