"""Token ids of whole texts, for tokenizers that drop white space and so never join words.

Such a tokenizer gives a text the ids of its space-separated parts, one after
the other. Natural text repeats its words, so a task remembers the ids of the
parts it has met and asks the tokenizer only for new ones, which it encodes many
at a time. The ids equal those of encoding each text as a whole.
"""

from __future__ import annotations

import functools
import os
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

#: Parts remembered from one call to the next, about 200 bytes each. A call with more different parts holds all of its own.
REMEMBERED = 1_000_000

#: Ids are unsigned, little-endian, 32 bits wide.
ID = np.dtype("<u4")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text, from ``folder`` or else from that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, ID).tobytes() for x in found]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``. Words made of letters are encoded as one text and split at word ends."""
        words = [p for p in parts if p.isalpha()]
        ids = np.frombuffer(self._ids([" ".join(words)])[0], ID)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == len(words):
            data, at = ids.tobytes(), [0, *(ends * ID.itemsize).tolist()]
            self.known.update((w, data[i:j]) for w, i, j in zip(words, at, at[1:]))
            parts = parts.difference(words)
        self.known.update(zip(parts, self._ids(list(parts))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        missing = set(filterfalse(self.known.__contains__, chain.from_iterable(parts)))
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set(chain.from_iterable(parts))
        if missing:
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@functools.lru_cache(1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this process, kept from task to task."""
    return Encoder(tokenizer)
