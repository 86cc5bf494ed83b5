"""Token ids of text slices, tokenised once per distinct slice and worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from skuforge.llm.textblocks import lower_ascii, slice_hashes, word_bounds

REMEMBERED = 2_000_000
SLOT_BITS = 22


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read by the driver and sent with the tasks. folder: TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start:start + length], one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class SliceTokens:
    """Encodes slices of a byte array. `encode` gets distinct slices as bytes and returns the ids of each.

    Slices are recognised by a 64-bit hash, whose lowest bits name the one slot where a slice may be
    remembered. A slice that isn't found there is encoded again, so the memory's size and what it
    drops change the time taken but no result."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.hashes = np.zeros(1, np.uint64)  # entry 0 stands for an empty slot
        self.starts, self.lengths, self.flat = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each slice has."""
        hashes = slice_hashes(data, starts, ends)
        if len(self.hashes) > self.limit:
            self._forget()
        slots = (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
        entries = self.slots[slots].astype(np.int64)
        unknown = np.flatnonzero((self.hashes[entries] != hashes) | (entries == 0))
        if len(unknown):
            _, first, place = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            new = unknown[first]
            found = self.encode([data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            entries[unknown] = len(self.hashes) + place
            self.slots[slots[new]] = len(self.hashes) + np.arange(len(new))
            self.hashes = np.concatenate([self.hashes, hashes[new]])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
        lengths = self.lengths[entries]
        return gather(self.flat, self.starts[entries], lengths), lengths


class WordTokens:
    """Ids of whole texts as the tokenizers library gives them for a vocabulary that ignores case and
    drops white space. Special tokens' strings are ordinary text.

    Such a vocabulary gives a word the same ids in any text, so distinct words are encoded, many in
    one call: a NUL character, which is a word of its own there, stands between them."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.decode())
        tokenizer.encode_special_tokens = True

        def ids(texts: list[str]) -> list[list[int]]:
            return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        (mark,) = ids(["\0"])[0]

        def encode(words: list[bytes]) -> list[list[int]]:
            texts = [x.decode("utf-8", "replace") for x in words]
            plain = [x for x in texts if "\0" not in x]
            runs: list[list[int]] = []
            for at in range(0, len(plain), 200):
                found = ids([" \0 ".join(plain[at : at + 200])])[0]
                start = 0
                for end in [i for i, x in enumerate(found) if x == mark] + [len(found)]:
                    runs.append(found[start:end])
                    start = end + 1
            if len(plain) == len(texts):
                return runs
            rest = iter(runs)
            return [ids([x])[0] if "\0" in x else next(rest) for x in texts]

        self.words = SliceTokens(encode)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        data = lower_ascii(data)
        starts, ends, before = word_bounds(data, offsets)
        ids, lengths = self.words(data, starts, ends)
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][before])


@lru_cache(maxsize=2)
def word_tokens(definition: bytes) -> WordTokens:
    """The worker's tokenizer for a vocabulary file, with what it remembers from earlier tasks."""
    return WordTokens(definition)
