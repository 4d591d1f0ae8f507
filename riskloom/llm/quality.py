"""Quality rules: repetition and symbol counts, and how well a public vocabulary fits each text.

A text in the language it claims splits into few, varied pieces. Boiler-plate,
mixed-up encodings and random strings split into many short pieces, fall back
to bytes or repeat a few. Three measures of a public SentencePiece vocabulary
show that: characters per token, the share of byte-fallback tokens and the
entropy of the tokens. Each language with a band of its own, or else the text's
script, has fixed bounds for them, so that a document's verdict depends on
nothing but the document.

Null and empty texts have no words and fail the base rules. Repeated rows are
judged alike.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import encode_words, worker_memory

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

# Least characters per token in texts of under and from LONG_TEXT tokens, and the largest share of byte-fallback tokens.
# Set below what a 32,000-piece vocabulary gave on clean text: the first article of the Universal Declaration of Human Rights
# in 16 languages (English 4.2 characters per token, other Latin 1.9 to 2.8, Vietnamese 1.2, Cyrillic 2.2, other scripts
# 0.8 to 1.0), license texts (median 3.9) and invented prose (from 1.3 in short texts and 1.65 in long ones). Random
# letters gave 1.55, random letters with digits 1.2, hexadecimal 1.1 and text decoded in the wrong encoding 0.9 to 1.2.
LONG_TEXT = 128
BANDS = {"Latin": (1.25, 1.6, 0.2), "vi": (0.95, 1.0, 0.3), "Cyrillic": (1.25, 1.4, 0.2), "Greek": (0.6, 0.65, 0.3),
         "Hebrew": (0.6, 0.65, 0.3), "Arabic": (0.6, 0.65, 0.3), "Devanagari": (0.5, 0.55, 0.4), "Kana": (0.5, 0.5, 0.7),
         "Han": (0.45, 0.45, 0.8), "Hangul": (0.4, 0.4, 0.7), "other": (0.3, 0.3, 1.0)}
BANDS |= dict.fromkeys(("en", "de", "fr", "es"), BANDS["Latin"])
MOST_CHARS_PER_TOKEN = 12.0
# Clean text had at least half the entropy that its number of tokens allows, up to LONG_TEXT tokens, and about 8 bits at most.
LEAST_ENTROPY_SHARE = 0.45
MOST_ENTROPY = 11.0
MEASURES = ("chars_per_token", "byte_share", "entropy")
LONGEST_CLASS = 12
REMEMBERED_WORDS = 250_000  # fewer than other operators keep, as workers hold them while later jobs run
AT_ONCE = 500  # texts whose words are held as lists together

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "n_tokens long, chars_per_token double, byte_share double, entropy double"
# Scripts of texts without a language code, by their code points' ranges.
SCRIPTS = {"Latin": (0x41, 0x24F), "Greek": (0x370, 0x3FF), "Cyrillic": (0x400, 0x52F), "Hebrew": (0x590, 0x5FF),
           "Arabic": (0x600, 0x6FF), "Devanagari": (0x900, 0x97F), "Kana": (0x3040, 0x30FF),
           "Han": (0x4E00, 0x9FFF), "Hangul": (0xAC00, 0xD7AF)}


def count_words(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)] if "\n" in text else []
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), np.zeros(len(words) + 1, np.int64)
        starts = np.array([i for i, window in enumerate(windows) if times[window] > 1])
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
        repeated = int((np.cumsum(covered) > 0).sum())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _fertility(texts: list[str], model: bytes) -> list[tuple[int, float | None, float | None, float | None]]:
    import sentencepiece

    memory = worker_memory("fertility")
    key = hashlib.sha256(model).digest()
    if key not in memory:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        memory[key] = pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())]), {}
    pieces, is_byte, words = memory[key]

    def encode(new: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in pieces.encode(new, num_threads=1)]

    found = []
    for ids in encode_words([text.split() for text in texts], words, encode, REMEMBERED_WORDS):
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            found.append((0, None, None, None))
            continue
        times = np.unique(tokens, return_counts=True)[1]
        entropy = math.log2(len(tokens)) - float((times * np.log2(times)).sum()) / len(tokens)
        found.append((len(tokens), 0.0, float(is_byte[tokens].mean()), entropy))
    return [(n, len("".join(text.split())) / n if n else None, share, entropy)
            for text, (n, _, share, entropy) in zip(texts, found, strict=True)]


def word_counts(text: Column) -> Column:
    """A struct of the base counts of a text."""
    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_words(text or "") for text in texts],
                            columns=[part.split()[0] for part in COUNTS.split(", ")])
    return counts.asNondeterministic()(text)  # evaluated once, however many columns use it


def token_fertility(text: Column, model: bytes) -> Column:
    """A struct of the vocabulary's measures of a text; ``model`` is a SentencePiece file's content."""
    @F.pandas_udf(FERTILITY)
    def measures(texts: pd.Series) -> pd.DataFrame:
        found = [one for start in range(0, len(texts), AT_ONCE)
                 for one in _fertility([text or "" for text in texts.iloc[start:start + AT_ONCE]], model)]
        return pd.DataFrame(found,
                            columns=[part.split()[0] for part in FERTILITY.split(", ")])
    return measures.asNondeterministic()(text)  # as above


def _script(text: Column) -> Column:
    """The script of the first letter that has one in ``SCRIPTS``; ``vi`` for Latin with Vietnamese letters."""
    letter = F.regexp_extract(text, r"[A-Za-zÀ-ԯ֐-ۿऀ-ॿ぀-ヿ一-힯]", 0)
    point = F.conv(F.hex(F.encode(letter, "UTF-16BE")), 16, 10).cast("int")

    def named(point: Column) -> Column:
        choice = F
        for name, (low, high) in SCRIPTS.items():
            choice = choice.when((point >= low) & (point <= high), name)
        return choice.otherwise("other")

    # bound once: a plan with a copy of the pattern for every range takes Spark a minute to compile
    script = F.transform(F.array(point), named)[0]
    return F.when((script == "Latin") & text.rlike("[Ạ-ỹ]"), "vi").otherwise(script)


def peer_group(language: Column, text: Column, n_tokens: Column) -> Column:
    """Language code (or script, if the language has no band) and length class; both have a bounded number of values."""
    code = F.lower(F.trim(language))
    spoken = F.when(code.isin([name for name in BANDS if len(name) == 2]), code).otherwise(_script(text))
    size = F.least(F.lit(LONGEST_CLASS), F.floor(F.log2(F.greatest(n_tokens, F.lit(1)))))
    return F.concat_ws("/", spoken, size.cast("string"))


def measure_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                      language_column: str = "lang") -> DataFrame:
    """One row per document: its id, the base counts, the vocabulary's measures and ``peers``, its group."""
    text = F.col(text_column)
    measured = docs.select(F.col(id_column), F.col(language_column).alias("language"), text.alias("body"),
                           word_counts(text).alias("counts"), token_fertility(text, model).alias("fertility"))
    return measured.select(F.col(id_column), "counts.*", "fertility.*",
                           peer_group(F.col("language"), F.col("body"), F.col("fertility.n_tokens")).alias("peers"))


def reads_like_its_language(peers: Column, n_tokens: Column, chars_per_token: Column, byte_share: Column, entropy: Column) -> Column:
    """Whether the vocabulary's measures lie within the fixed bounds of the text's language or script."""
    bounds = F.create_map(*(part for name, band in BANDS.items() for part in (F.lit(name), F.array(*map(F.lit, band)))))
    band = bounds[F.substring_index(peers, "/", 1)]
    least = F.when(n_tokens < LONG_TEXT, band[0]).otherwise(band[1])
    possible = F.log2(F.least(n_tokens, F.lit(LONG_TEXT)))
    return F.coalesce(chars_per_token.between(least, MOST_CHARS_PER_TOKEN) & (byte_share <= band[2])
                      & entropy.between(LEAST_ENTROPY_SHARE * possible, MOST_ENTROPY), F.lit(False))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def judge_documents(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    fits = reads_like_its_language(*map(F.col, ("peers", "n_tokens", *MEASURES)))
    return measured.select("*", failed.alias("base_failed"), (~failed & fits).alias("kept"))


def keep_good_documents(docs: DataFrame, model: bytes, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    text = F.col(text_column)
    measured = docs.select(F.struct(*docs.columns).alias("document"), F.col(language_column).alias("language"), text.alias("body"),
                           word_counts(text).alias("counts"), token_fertility(text, model).alias("fertility"))
    grouped = measured.select("document", "counts.*", "fertility.*", peer_group(
        F.col("language"), F.col("body"), F.col("fertility.n_tokens")).alias("peers"))
    return judge_documents(grouped).where("kept").select("document.*")
