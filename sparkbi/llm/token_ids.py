"""Byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sparkbi.llm.arrays import lengths_to_offsets
from sparkbi.llm.texts import (
    Texts,
    binary_column,
    get_byte_buffers,
    split_distinct_parts,
)

ID_TYPE = np.dtype("<u4")

# Bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``.

    Returns the JSON string, so executors don't need access to the file. The tokenizer must use GPT-2
    pre-tokenization, so that no token crosses the boundary at a word's leading space.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    if (
        not {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class WordEncoder:
    """Encodes texts word by word, producing the same IDs as encoding each full text without special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        is_word_start = (texts.data == ord(" ")) & _IS_NON_SPACE_BYTE[
            np.roll(texts.data, -1)
        ]
        is_word_start[texts.offsets[texts.offsets > 0] - 1] = False
        words, word_indices, word_offsets = split_distinct_parts(texts, is_word_start)
        ids, offsets = get_byte_buffers(self._encode_words(words).take(word_indices))
        return ids.view(ID_TYPE), offsets[word_offsets] // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, packing space-prefixed ones into shared strings and splitting the IDs back by byte length."""
        data, offsets = get_byte_buffers(words)
        starts = offsets[:-1]
        joins_previous = (
            (data[starts] == ord(" "))
            & _IS_NON_SPACE_BYTE[data.take(starts + 1, mode="clip")]
            & (np.diff(offsets) > 1)
        )
        joins_previous[::_WORDS_PER_STRING] = False
        raw = data.tobytes()
        strings = [
            raw[start:stop].decode()
            for start, stop in pairwise([*starts[~joins_previous].tolist(), len(raw)])
        ]
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return binary_column(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )
