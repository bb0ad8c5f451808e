"""Token ids of whole texts, remembering the ids of words already met.

A tokenizer that lower-cases and drops white space gives every word the same ids
wherever it stands. Only words that are new to a worker are encoded then, and texts are
put together from the words' ids with whole-array operations.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Letters that no Unicode normalisation changes; marks behind them form pieces of their own.
LETTERS = "[a-zß-öø-ÿ]+"
LETTERS_AND_MARKS = f"^(?P<letters>{LETTERS})(?P<marks>[.,;:!?#$%&*|()-]*)$"
WORDS_PER_CALL = 256
CHARS_AT_ONCE = 1 << 22
TEXTS_AT_ONCE = 32


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens.

    ``remember`` bounds the bytes of the words and ids kept in memory; a full memory is emptied.
    So a worker needs no more for a corpus with millions of different words. Beside them are
    only the tokenizer and the words of a few million characters.
    """

    def __init__(self, path: str, remember: int = 16 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self._forget()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.by_word = spec["model"].get("end_of_word_suffix") == "</w>" and "Lowercase" in json.dumps(spec["normalizer"])
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            # the same model behind cheaper preparation, for words that need none
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = None
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )

    def _forget(self) -> None:
        # word i has the ids from bounds[i] to bounds[i + 1]; word 0 is empty
        self.words = pa.array([""])
        self.ids = np.empty(0, dtype="<u4")
        self.bounds = np.zeros(2, dtype=np.int64)

    def remembered(self) -> int:
        """Bytes of the words and ids in memory."""
        return self.words.nbytes + self.ids.nbytes + self.bounds.nbytes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        at, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARS_AT_ONCE)))
            part = pc.fill_null(texts.slice(at, end - at), "")
            if self.by_word:
                yield from self._encode_words(part)
            else:
                for encoding in self.tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False):
                    yield np.array(encoding.ids, dtype="<u4")
            pa.default_memory_pool().release_unused()
            at = end

    def _encode_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # lower-casing first saves encoding a word twice, but must not turn text into a special token
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts, indices = self._parts(words.dictionary), words.indices.to_numpy()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        for at in range(0, len(texts), TEXTS_AT_ONCE):  # small arrays stay in the processor's cache
            text_ends = offsets[at : at + TEXTS_AT_ONCE + 1]
            pieces = parts[indices[text_ends[0] : text_ends[-1]]].reshape(-1)
            starts = self.bounds[pieces]
            lengths = self.bounds[pieces + 1] - starts
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
            text_ends = ends[2 * (text_ends - text_ends[0])].tolist()
            for start, end in zip(text_ends, text_ends[1:]):
                yield ids[start:end]

    def _parts(self, words: pa.Array) -> np.ndarray:
        """Two remembered words for each word: its letters and marks, or all of it and the empty one."""
        found = pc.extract_regex(words, LETTERS_AND_MARKS)
        plain = found.is_valid()
        parts = pa.concat_arrays([pc.if_else(plain, pc.struct_field(found, "letters"), words), pc.fill_null(pc.if_else(plain, pc.struct_field(found, "marks"), ""), "")])
        if self.remembered() > self.remember:
            self._forget()
        places = pc.index_in(parts, self.words)
        if places.null_count:
            self._learn(pc.unique(parts.filter(places.is_null())))
            places = pc.index_in(parts, self.words)
        return places.to_numpy().reshape(2, -1).T

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, f"^{LETTERS}$")
        letters, others = words.filter(plain), words.filter(pc.invert(plain))
        names = letters.to_pylist()
        groups = [" ".join(names[i : i + WORDS_PER_CALL]) for i in range(0, len(names), WORDS_PER_CALL)]
        first = [np.array(x.ids, dtype="<u4") for x in self.plain.encode_batch_fast(groups, add_special_tokens=False)]
        second = [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, dtype="<u4"), *first])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(names):
            raise ValueError("words and their ids don't match")
        lengths = np.diff(np.concatenate([[0], ends, len(ids) + np.cumsum([len(x) for x in second], dtype=np.int64)]))
        self.words = pa.concat_arrays([self.words, letters, others])
        self.ids = np.concatenate([self.ids, ids, *second])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
