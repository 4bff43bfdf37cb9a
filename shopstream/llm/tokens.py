"""Token ids of whole text columns, for tokenizers that drop white space.

With such a tokenizer a text's ids are its words' ids in a row, so each
distinct word is tokenized once per worker and texts are put together from
the remembered words with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time, and words remembered per worker.
SLICE_BYTES = 2**21
REMEMBERED_WORDS = 200_000
# New words tokenized in one call.
BATCH_WORDS = 100

_MARKS = ".,;:!?#$%&*"
# Letters before this one never split a word.
_LATIN_END = "\u0250"


class WordTokenizer:
    """Ids of texts under a tokenizer that lower-cases and splits at white space.

    Takes the tokenizer's JSON definition.  Ids equal those of ``encode`` on
    the whole text, with no special tokens added.  Texts that spell out a special
    token, which words can't show, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._as_loaded = Tokenizer.from_str(definition)
        self._special = [token.content for token in self._as_loaded.get_added_tokens_decoder().values() if token.special]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[[number for token, number in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        # Ids as little-endian unsigned 32-bit bytes: a tenth of the memory of Python numbers.
        self._known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (UINT32), in order; a null text has none."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1, [len(texts)])))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield from self._slice_ids(texts.slice(start, end - start))

    def _slice_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        # Splitting leaves an empty word at either end of a text with outer blanks; it has no ids.
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        known = [self._known[word] for word in distinct]
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), "<u4")
        starts = np.cumsum(lengths) - lengths
        codes = coded.indices.to_numpy()
        counts = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])]
        text_ends = ends[bounds]
        whole = np.zeros(len(texts), bool)
        for token in self._special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for number, (start, end) in enumerate(zip(text_ends[:-1].tolist(), text_ends[1:].tolist())):
            if whole[number]:
                yield np.array(self._as_loaded.encode(texts[number].as_py(), add_special_tokens=False).ids, "<u4")
            else:
                yield ids[start:end]

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        # Marks after an ASCII letter are tokens of their own, so "end." needs only "end" and ".".
        marked = {}
        for word in words:
            if word not in self._known:
                stem = word.rstrip(_MARKS)
                marked[word] = len(stem) if stem[-1:].isascii() and stem[-1:].isalpha() else len(word)
        parts = {word[:size] for word, size in marked.items()}.union(word[size:] for word, size in marked.items())
        parts.difference_update(self._known)
        plain = [word for word in parts if word.isalpha() and (word.isascii() or max(word) < _LATIN_END)]
        for at in range(0, len(plain), BATCH_WORDS):
            self._learn_plain(plain[at : at + BATCH_WORDS])
        for word in parts.difference(plain):
            self._known[word] = self._encoded(word)
        for word, size in marked.items():
            if size < len(word):
                self._known[word] = self._known[word[:size]] + self._known[word[size:]]

    def _encoded(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Words of Latin letters only: each is one run whose last id ends a word."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):  # a word that ends in a letter the vocabulary lacks
            self._known.update((word, self._encoded(word)) for word in words)
            return
        coded = ids.tobytes()
        self._known.update((word, coded[start:end]) for word, start, end in zip(words, [0, *ends], ends))
