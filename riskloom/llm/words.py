"""Word-level helpers shared by the tokenising operators.

A byte-pair tokenizer never merges across the words its split pattern finds,
and natural text repeats its words. Encoding each distinct word once and
joining the stored ids therefore gives the ids of the whole text.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable

# Words that one worker process remembers, at about 200 bytes each. A full
# memory keeps the words of the texts at hand, which changes the speed only.
REMEMBERED_WORDS = 1_000_000
# Longer words are rarely met again and would fill the memory.
REMEMBERED_LENGTH = 200


def worker_memory(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks.

    A worker that turns to another operator forgets what the last one kept.
    """
    store = sys.modules.setdefault("_riskloom_worker_memory", types.ModuleType("_riskloom_worker_memory"))
    if getattr(store, "owner", None) != name:
        store.owner, store.kept = name, {}
    return store.kept


def encode_words(texts: list[list[str]], memory: dict, encode: Callable[[list[str]], Iterable[bytes]],
                 most: int = REMEMBERED_WORDS) -> list[bytes]:
    """The joined ids of each text, given as its list of words.

    ``encode`` turns the distinct new words of all texts into their ids'
    bytes; ``memory`` keeps up to ``most`` of them for later texts.
    """
    words_met = set().union(*texts)
    fresh = list(words_met.difference(memory))
    if len(memory) + len(fresh) > most:
        in_use = {word: memory[word] for word in words_met if word in memory}
        memory.clear()
        memory.update(in_use)
    memory.update(zip(fresh, encode(fresh), strict=True))
    joined = [b"".join(map(memory.__getitem__, words)) for words in texts]
    for word in fresh:
        if len(word) > REMEMBERED_LENGTH:
            del memory[word]
    return joined
