"""Token ids of many texts, each different word encoded once."""

from __future__ import annotations

import os

import numpy as np

from paddock.llm import arrays

# The known words are forgotten beyond this number, so that a worker's memory stays bounded.
MOST_WORDS = 1_000_000
_WORDS_AT_ONCE = 4096
# Words encoded as one text; a text of its own for each word takes nearly twice as long.
_WORDS_A_TEXT = 64


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space.

    For such a tokenizer the ids of a text are those of its words, one after another.
    New texts hold few new words, so most ids come from the table of known words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(definition)
        words = ["Two", "words,", "now"]
        spaced = self.encoder.encode("Two\t words,\n\r now", add_special_tokens=False).ids
        apart = [self.encoder.encode(w, add_special_tokens=False).ids for w in words]
        ids, sizes = self._encode(words)
        if not spaced == sum(apart, []) == ids.tolist() or sizes.tolist() != [len(a) for a in apart]:
            raise ValueError("the tokenizer does not encode words independently of the white space about them")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts, self.sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each word has."""
        texts = [" ".join(words[at:at + _WORDS_A_TEXT]) for at in range(0, len(words), _WORDS_A_TEXT)]
        found = self.encoder.encode_batch(texts, add_special_tokens=False)
        ids = np.array([i for e in found for i in e.ids], dtype=np.uint32)
        # An id belongs to the word in which its characters begin.
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        at = np.array([begin for e in found for begin, _ in e.offsets], dtype=np.int64)
        at += np.repeat(text_starts, [len(e) for e in found])
        word_ends = np.cumsum([len(w) + 1 for w in words])
        return ids, np.bincount(np.searchsorted(word_ends, at, side="right"), minlength=len(words))

    def _learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Adds words that are not known yet; ``hashes`` are sorted."""
        found = []
        for at in range(0, len(hashes), _WORDS_AT_ONCE):
            some = slice(at, at + _WORDS_AT_ONCE)
            found.append(self._encode([raw[a:b].decode("utf-8", "replace")
                                       for a, b in zip(starts[some].tolist(), ends[some].tolist())]))
        sizes = np.concatenate([s for _, s in found])
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, begins), np.insert(self.sizes, at, sizes)

    def encode(self, block: arrays.TextBlock, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, each document closed by ``end``, and where each document starts."""
        if len(self.hashes) > MOST_WORDS:
            self._forget()
        words = arrays.words_of(block)
        hashes = arrays.span_hashes(block.rolling(), words.starts, words.ends)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, different)
        known = np.zeros(len(different), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == different[inside]
        if not known.all():
            new = first[~known]
            self._learn(different[~known], block.data.tobytes(), words.starts[new], words.ends[new])
            at = np.searchsorted(self.hashes, different)
        place = at[which]
        sizes = self.sizes[place].astype(np.int64)
        ids = self.ids[arrays.ranges(self.starts[place].astype(np.int64), sizes)]
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        closing = word_ends[words.splits[1:]]
        offsets = word_ends[words.splits] + np.arange(len(block) + 1)
        return np.insert(ids, closing, np.uint32(end)), offsets


_tokenizers: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, which later tasks use with all words it has learnt."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]
