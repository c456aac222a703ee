"""Encode texts as packed token ids using a ``tokenizers`` vocabulary."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadledger.llm.batches import to_bytes_list
from roadledger.llm.inputs import resolve_vocabulary_path

VOCABULARY = "word_bpe_49k.json"
# Token ids are packed as contiguous little-endian uint32 values.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_GENERATION = 680_000
_WORDS_PER_CALL = 128
# Appended to each word in a batched call so that the ids can be split back into words.
_SEPARATOR = b"~"
_WHITESPACE = b" \t\n\v\f\r"
_PROBE_TEXT = "It's 12  o'clock,\tisn't it ?\n\n“Sì” \N{COMBINING ACUTE ACCENT} a.b <|endoftext|> z "


class TokenIdEncoder:
    """An encoder that reads its tokenizer file once and can be serialized to executors.

    If the tokenizer splits on whitespace and discards it, words are encoded independently and
    cached. An entry is evicted after going unused for a full cache generation. Other tokenizers
    encode the full text.
    """

    def __init__(self, vocabulary: str = VOCABULARY):
        self._definition = Path(resolve_vocabulary_path(vocabulary)).read_text(
            encoding="utf-8"
        )
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_known": {}, "_older": {}}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return packed ids for each of the binary UTF-8 ``texts``, adding no special tokens."""
        if not self.splits_at_blanks:
            return [self._ids(text).tobytes() for text in to_bytes_list(texts)]
        if len(self._known) > _WORDS_PER_GENERATION:
            self._known, self._older = {}, self._known
        word_lists = pc.ascii_split_whitespace(
            texts.fill_null(b"").cast(pa.string(), safe=False)
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        self._learn([word for word in unique_words if word not in self._known])
        ids = pa.array([self._known[word] for word in unique_words], pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    @cached_property
    def splits_at_blanks(self) -> bool:
        """Whether whitespace yields no ids and a probe text encodes the same whole or by word."""
        per_word_ids = np.concatenate(self._ids_by_word(_PROBE_TEXT.encode().split()))
        return not len(self._ids(_WHITESPACE)) and np.array_equal(
            per_word_ids, self._ids(_PROBE_TEXT.encode())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would oversubscribe the executor.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _learn(self, words: list[bytes]) -> None:
        cache_misses = []
        for word in words:
            if (ids := self._older.pop(word, None)) is None:
                cache_misses.append(word)
            else:
                self._known[word] = ids
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            self._known.update(
                zip(batch, map(np.ndarray.tobytes, self._ids_by_word(batch)))
            )

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _ids_by_word(self, words: list[bytes]) -> list[np.ndarray]:
        """Encode ``words`` in one call, or individually if any word produces the separator's id."""
        ids = self._ids(b"".join(b"%b %b " % (word, _SEPARATOR) for word in words))
        ends = np.flatnonzero(ids == ids[-1:]).tolist()
        if len(ends) != len(words):
            return [self._ids(word) for word in words]
        return [ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends])]
