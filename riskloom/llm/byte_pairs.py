"""Byte-level byte-pair encoding and decoding as recursive SQL inside each partition.

Spark deals out the documents. In each partition the words not seen before
become rows (word, position, token) in an in-memory DuckDB. A recursive query
joins neighbouring tokens with the merge table and contracts, in every word at
once, the leftmost pair of lowest rank, until no pair merges. Decoding joins
the ids with the vocabulary and concatenates the pieces in order.

Nulls and empty texts have no ids. Repeated rows each give a row. Words of
any length are encoded: those over ``QUERY_WORD_BYTES`` contract the same pairs
through a heap, because a recursion adds one step for every merge of its
longest word.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.words import REMEMBERED_WORDS, encode_words, worker_memory

# The public split pattern of the rank files: contractions, letters, numbers, other signs, white space.
# Letters are tried first, which finds the same words in less time.
SPLIT_PATTERN = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
QUERY_WORD_BYTES = 64
QUERY_WORDS = 20_000
QUERY_TOKENS = 100_000
# Documents whose words are held at a time.
ROWS = 250

# Every row knows where the next token of its word starts. ``best`` orders the
# pairs of a word by rank, then position.
ENCODE_SQL = """
WITH RECURSIVE step AS (
  SELECT word, pos, pos + 1 AS next_pos, token, 0 AS round FROM start_tokens
  UNION ALL
  (WITH pairs AS (
     SELECT l.word, r.pos, r.next_pos, rank::BIGINT * 65536 + l.pos AS pair
     FROM step l JOIN step r ON r.word = l.word AND r.pos = l.next_pos
     JOIN merges ON left_token = l.token AND right_token = r.token),
   chosen AS (
     SELECT word, min(pair) AS best, arg_min(pos, pair) AS joined_pos, arg_min(next_pos, pair) AS joined_next
     FROM pairs GROUP BY word)
   SELECT word, pos,
          CASE WHEN pos = best % 65536 THEN joined_next ELSE next_pos END,
          CASE WHEN pos = best % 65536 THEN (best // 65536)::INTEGER ELSE token END,
          round + 1
   FROM step JOIN chosen USING (word)
   WHERE pos <> joined_pos))
SELECT word, token
FROM step JOIN (SELECT word, max(round) AS round FROM step WHERE pos = 0 GROUP BY word) USING (word, round)
ORDER BY word, pos
"""

DECODE_SQL = """
SELECT part, array_to_string(list(piece ORDER BY pos), '') AS piece_text
FROM id_rows JOIN vocabulary USING (token)
GROUP BY part ORDER BY part
"""


def word_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """The function that lists the pattern's matches in a text.

    Python's own expressions take half the time for the public pattern. They
    know no Unicode properties, so these become plain character classes up to
    U+FFFF; texts with characters beyond are split by the pattern as it stands.
    """
    import regex

    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (
        "".join(re.escape(run[0]) + "-" + re.escape(run[-1]) for run in regex.findall(kind + "+", characters))
        for kind in (r"\p{L}", r"\p{N}", r"\s"))
    plain = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    for kind, members in ((r"\p{L}", letters), (r"\p{N}", numbers), (r"\s", spaces), (r"\S", "^" + spaces)):
        plain = plain.replace(kind, f"[{members}]")
    split_plain, beyond = re.compile(plain).findall, re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: split(text) if not text.isascii() and beyond(text) else split_plain(text)


class BytePairCodec:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import duckdb

        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.split = word_splitter(pattern)
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        pairs = [(self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
                 for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if token[:cut] in self.ranks and token[cut:] in self.ranks]
        self._table("merges", pa.table(
            [pa.array(column, pa.int32()) for column in zip(*pairs, strict=True)] if pairs else [pa.array([], pa.int32())] * 3,
            ["left_token", "right_token", "rank"]))
        # one character per byte, so that pieces of characters can be concatenated as text
        self._table("vocabulary", pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                                            "piece": [token.decode("latin-1") for token in self.ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("new_rows", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM new_rows")
        self.db.unregister("new_rows")

    def encode(self, texts: list[str], remembered: int = REMEMBERED_WORDS) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return encode_words([self.split(text) for text in texts], self.words, self._encode_words, remembered)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), QUERY_WORDS):
            raw = [word.encode() for word in words[start:start + QUERY_WORDS]]
            merging = [word for word in raw if word not in self.ranks and len(word) <= QUERY_WORD_BYTES]
            found = dict(zip(merging, self._contract(merging), strict=True))
            for word in raw:
                if word in found:
                    yield found[word]
                elif word in self.ranks:
                    yield self.ranks[word].to_bytes(4, "little")
                else:
                    yield self._contract_long(word)

    def _contract(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        lengths = np.array([len(word) for word in words])
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        tokens = self.first[np.frombuffer(b"".join(words), np.uint8)]
        position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.db.register("start_tokens", pa.table({"word": owner, "pos": position.astype(np.int32), "token": tokens}))
        rows = self.db.sql(ENCODE_SQL).to_arrow_table()
        ends = np.cumsum(np.bincount(rows["word"].to_numpy(), minlength=len(words)))[:-1]
        return [part.tobytes() for part in np.split(rows["token"].to_numpy().astype("<u4"), ends)]

    def _contract_long(self, word: bytes) -> bytes:
        """The same contraction of one long word: a heap of its pairs by (rank, position)."""
        piece = [word[i:i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(word):
                joined = piece[at] + piece[after[at]]
                if joined in self.ranks:
                    heapq.heappush(heap, (self.ranks[joined], at, joined))

        for at in range(len(word)):
            offer(at)
        while heap:
            _, at, joined = heapq.heappop(heap)
            following = after[at]
            if not piece[at] or following >= len(word) or piece[at] + piece[following] != joined:
                continue  # one of the two has merged since
            piece[at], piece[following], after[at] = joined, b"", after[following]
            if after[at] < len(word):
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return np.array([self.ranks[p] for p in piece if p], "<u4").tobytes()

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        pieces: list[list[bytes]] = [[] for _ in encoded]
        owners, parts, waiting = [], [], 0
        for owner, ids in enumerate(encoded):
            for start in range(0, len(ids), 4 * QUERY_TOKENS):
                parts.append(np.frombuffer(ids[start:start + 4 * QUERY_TOKENS], "<u4"))
                owners.append(owner)
                waiting += len(parts[-1])
                if waiting >= QUERY_TOKENS:
                    self._decode_parts(owners, parts, pieces)
                    owners, parts, waiting = [], [], 0
        self._decode_parts(owners, parts, pieces)
        return [b"".join(part) for part in pieces]

    def _decode_parts(self, owners: list[int], parts: list[np.ndarray], pieces: list[list[bytes]]) -> None:
        if not parts:
            return
        lengths = np.array([len(part) for part in parts])
        tokens = np.concatenate(parts).astype(np.int32)
        self.db.register("id_rows", pa.table({"part": np.repeat(np.arange(len(parts), dtype=np.int32), lengths),
                                              "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
        for owner, text in zip(owners, self.db.sql(DECODE_SQL).to_arrow_table()["piece_text"].to_pylist(), strict=True):
            pieces[owner].append(text.encode("latin-1"))


def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    memory = worker_memory("byte pairs")
    key = (hashlib.sha256(rank_file).digest(), pattern)
    if key not in memory:
        memory[key] = BytePairCodec(rank_file, pattern)
    return memory[key]


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    ``rank_file`` is the content of a public vocabulary file, a few hundred
    kilobytes that travel with the task. Other columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in _few_rows(batches):
            ids = codec.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                [id_column, "ids", "n_tokens"])

    chosen = docs.select(id_column, text_column)
    return chosen.mapInArrow(encode, f"`{id_column}` {chosen.dtypes[0][1]}, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id") -> DataFrame:
    """One row per encoded document: its id and ``decoded``, the bytes of its text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, SPLIT_PATTERN)
        for batch in batches:
            decoded = codec.decode([ids or b"" for ids in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.binary())], [id_column, "decoded"])

    chosen = encoded.select(id_column, "ids")
    return chosen.mapInArrow(decode, f"`{id_column}` {chosen.dtypes[0][1]}, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                       id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False,
                       remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Encode every text, decode its ids again, and return the digests of both per document.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256``. The digest of the text
    itself equals the latter wherever the round trip is exact. Both directions
    run in one pass; ``with_ids`` returns the ids as well. A worker
    remembers the ids of up to ``remembered`` words, which changes speed and memory only.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in _few_rows(batches):
            ids = codec.encode([text or "" for text in batch.column(1).to_pylist()], remembered)
            decoded = codec.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(d).hexdigest() for d in decoded]), *([pa.array(ids, pa.binary())] if with_ids else [])],
                [id_column, "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])])

    chosen = docs.select(id_column, text_column)
    return chosen.mapInArrow(both, f"`{id_column}` {chosen.dtypes[0][1]}, n_tokens long, ids_sha256 string, "
                                   "decoded_sha256 string" + ", ids binary" * with_ids)
