"""Token files and byte-pair encoding against the tokenizer libraries. All texts are made up."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import regex

from riskloom.llm import byte_pairs, token_files
from riskloom.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, ids string"  # the last column clashes with a result's name
TEXTS = [None, "", " ", "a", "Hello  world", "don't stop\n\n now ", "naïve Größe 東京 🙂", "a" * 3000, "x   y \n z\t\t1234",
         "<|endoftext|> is plain text", "same text twice", "same text twice", "word " * 4000, "a  b  ", " \x1c b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(3, "a", "other"), (None, "no id", "other")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_byte_pairs_match_the_library(docs):
    import tiktoken

    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    encoded = byte_pairs.encode_documents(docs, ranks)
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(row.ids) // 4
    for row in byte_pairs.decode_documents(encoded, ranks).collect():
        assert row.decoded == texts[row.doc_id].encode()
    for row in byte_pairs.round_trip_digests(docs, ranks).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer.to_str(), 2, files=3)
    rows = sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    expected, start = [], 0
    for row in rows:
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    read = token_files.read_token_files(spark, files).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read] == expected
    sums = {r.start: r.ids_crc32 for r in token_files.token_file_checksums(spark, files).collect()}
    assert sums == {r.start: zlib.crc32(r.ids) for r in read}
    assert {r.doc_id for r in token_files.read_token_files(spark, files, {4, 6}).collect()} == {4, 6}


def test_damaged_frame_is_reported(spark, docs, tmp_path):
    (file,) = token_files.write_token_files(docs.where("doc_id = 12"), str(tmp_path / "tokens"), vocabulary("byte_bpe_50k.json").decode(), 2, files=1)
    with open(file["path"], "r+b") as handle:
        size = os.path.getsize(file["path"])
        handle.seek(size - token_files.FOOTER_SIZE - 2 * token_files.ENTRY.itemsize + 8)
        handle.write(b"\0\0\0\0")  # a checksum that is wrong on purpose
    with pytest.raises(Exception, match="checksum"):
        token_files.read_token_files(spark, [file]).collect()


def test_empty_table(spark, docs, tmp_path):
    none = docs.where("false")
    files = token_files.write_token_files(none, str(tmp_path / "tokens"), vocabulary("byte_bpe_50k.json").decode(), 2)
    assert token_files.read_token_files(spark, files).count() == 0
    assert byte_pairs.round_trip_digests(none, vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_words_are_those_of_the_split_pattern():
    split, wanted = byte_pairs.word_splitter(), regex.compile(byte_pairs.SPLIT_PATTERN).findall
    every = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c} {c}.{c}\n" for c in every[at:at + 500]) for at in range(0, len(every), 500)]
    texts += ["", " ", "it's  we'll\n\n x", "\U0001d400b \U0001d7d8 9\U0001f600!", "[a-z]--&&||~~ ^]"]
    assert [split(text) for text in texts] == [wanted(text) for text in texts]
    assert byte_pairs.word_splitter("[a-c]+")("abcd ca") == ["abc", "ca"]


def test_a_tokenizer_with_a_normalizer_encodes_words_as_texts():
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for normalizer in (None, normalizers.Lowercase()):
        if normalizer:
            tokenizer.normalizer = normalizer
        words, text = token_files._WordIds(tokenizer.to_str()), "Ab"
        assert words.plain == (normalizer is None)
        assert np.frombuffer(words[text], "<u4").tolist() == tokenizer.encode(text).ids
