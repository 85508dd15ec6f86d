"""Encode texts as token ids on executors, using a Hugging Face `tokenizers` file."""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Operators return token ids in a binary column, as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Token cache limits per Python worker: maximum number of words, and maximum bytes per word.
CACHED_WORDS, CACHED_WORD_BYTES = 690_000, 40
# Latin-1 letters with trailing punctuation, and probe words to test how a tokenizer handles them.
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
PROBE_WORDS = "Plain", "tokenisation,", "ÉTÉ?!", "straße.", "aquí", "ÀÖØÞàöøÿ;:"
# Byte-level BPE maps printable bytes to their Latin-1 characters, and others to code points >= 256.
BYTE_SPELLING = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes documents without special tokens and appends `end_id` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. Set
    `by_word` for a tokenizer that splits on whitespace and discards it. Token ids are then cached
    per word, which gives the same output several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and _encode_text(tokenizer, " a\n\ta  a ") != 3 * _encode_text(
            tokenizer, "a"
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        fits_uint16 = max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        self.id_type = np.dtype("<u2") if fits_uint16 else ID_TYPE
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        fast_cache, slow_cache = (
            _TokenCache(tokenizer, self.id_type, fast) for fast in (True, False)
        )
        self._has_short_cut = all(
            fast_cache[word] == slow_cache[word]
            for word in map(str.encode, PROBE_WORDS)
        )
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as packed `id_type` bytes. Texts must not be null."""
        # Workers reuse broadcast values across tasks, so a cache stored there persists too.
        worker_state = self._shared.value
        if "known" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            worker_state["known"] = _TokenCache(
                tokenizer, self.id_type, self._has_short_cut
            )
        lookup_ids = worker_state["known"].__getitem__
        for text in texts.cast(pa.large_binary()):
            segments = text.as_py().split() if self._by_word else [text.as_py()]
            yield b"".join(map(lookup_ids, segments)) + self._end


class _TokenCache(dict):
    """Cache of token ids by text segment, populated on first lookup.

    Normalisation and pre-tokenisation dominate tokenizer run time, so the fast path calls the model
    directly. It is valid only if the tokenizer's preprocessing just lowercases a word matching
    `PLAIN_WORD_PATTERN` and splits off its punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype, use_fast_path: bool):
        self._tokenizer = tokenizer
        self._type_code = id_type.char
        self._model = tokenizer.model if use_fast_path else None

    def __missing__(self, word: bytes) -> bytes:
        match = self._model and PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not match:
            ids = array(
                self._type_code, _encode_text(self._tokenizer, word.decode())
            ).tobytes()
        elif (normalised := match[1].lower().encode()) != word:
            ids = self[normalised] + self[match[2].encode()]
        else:
            bpe_input = (
                match[1]
                if word.isascii()
                else word.decode("latin-1").translate(BYTE_SPELLING)
            )
            ids = array(
                self._type_code, [token.id for token in self._model.tokenize(bpe_input)]
            ).tobytes()
        if len(self) >= CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            oldest_entries = list(islice(self.items(), CACHED_WORDS // 2))
            self.clear()
            self.update(oldest_entries)
        if len(word) <= CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
