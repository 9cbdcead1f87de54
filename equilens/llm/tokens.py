"""Token ids of whole texts, each distinct word encoded once per worker.

Only for tokenizers that never join text across a blank or a line break, such
as BPE vocabularies with word ends that drop white space: there the ids of a
text are the ids of its words, one after the other. Such tokenizers also part
plain letters and digits from the punctuation after them.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words a worker remembers, about 200 bytes each; more of them save time.
CACHED_WORDS = 250_000
END_ID = 1
# Other letters may end in a mark of their own, which the tokenizer joins to the punctuation.
CLOSING = r"([a-z0-9])([!-&(-/:-@\[-`{-~]+)"


def default_tokenizer() -> str:
    """The vocabulary file taken when a job names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizers file; remembers words until the cache is full."""

    def __init__(self, path: str, most: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.closes_list = self.closes.tolist()
        same = self.tokenizer.encode("Aa", add_special_tokens=False).ids
        self.lowers = same == self.tokenizer.encode("aa", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int32)
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Plain words are encoded in groups and cut after each id that closes a
        word; all others, and groups that do not come apart that way, alone.
        """
        plain, alone = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        groups = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        ids = [got.ids for got in self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)]
        fits = [sum(self.closes_list[i] for i in got) == len(g) and self.closes_list[got[-1]] for g, got in zip(groups, ids, strict=True)]
        alone += [w for g, fit in zip(groups, fits, strict=True) if not fit for w in g]
        flat = np.fromiter(chain.from_iterable(got for got, fit in zip(ids, fits, strict=True) if fit), np.uint32)
        self._remember([w for g, fit in zip(groups, fits, strict=True) if fit for w in g], flat, np.flatnonzero(self.closes[flat]) + 1)
        for at in range(0, len(alone), 4096):
            got = [x.ids for x in self.tokenizer.encode_batch_fast(alone[at : at + 4096], add_special_tokens=False)]
            self._remember(alone[at : at + 4096], np.fromiter(chain.from_iterable(got), np.uint32), np.cumsum([len(x) for x in got]))

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        first = len(self.known) + 1
        while first + len(words) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.ends[first : first + len(words)] = self.used + ends
        self.used += len(ids)
        self.known.update(zip(words, range(first, first + len(words)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end.

        A null text counts as empty; every text is followed by ``END_ID``.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if self.lowers and not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Fewer distinct words: one case, closing punctuation apart.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), CLOSING, r"\1 \2")
        lists = pc.split_pattern(texts, " ")
        first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
        words = lists.values.slice(first, last - first).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.most:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))[words.indices.to_numpy()]
        begins = self.ends[at - 1]
        counts = self.ends[at] - begins
        sums = np.cumsum(counts, dtype=np.int32)
        # One more id, the end, after the last word of each text.
        word_ends = lists.offsets.to_numpy()[1:] - first
        ends = sums[word_ends - 1].astype(np.int64) + np.arange(1, len(word_ends) + 1)
        places = np.repeat(begins - (sums - counts), counts)
        places += np.arange(len(places), dtype=np.int32)
        out = np.full(len(places) + len(word_ends), END_ID, np.uint32)
        keep = np.ones(len(out), bool)
        keep[ends - 1] = False
        out[keep] = self.ids[places]
        return out, ends


@lru_cache(maxsize=1)
def encoder(path: str, most: int = CACHED_WORDS) -> WordEncoder:
    """This worker's encoder for a vocabulary file, which remembers at most ``most`` words."""
    return WordEncoder(path, most)
