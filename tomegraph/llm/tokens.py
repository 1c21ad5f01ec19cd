"""Token ids for many texts at once, asking the tokenizer only once for each distinct word."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tomegraph.llm.batches import (
    binary_array,
    bounded_slices,
    byte_view,
    sizes_to_offsets,
)

_KNOWN_WORDS = 800_000
_BYTES_PER_CALL = 2**12


class Encoder:
    """Gives the ids that the tokenizer in the JSON text ``definition`` gives without added special tokens.

    A byte-level tokenizer never merges a visible character with the white space after it, nor a letter with
    a comma or full stop. So texts are cut there, and the ids of a fixed number of such words are remembered.
    Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._cuts_words = _supports_word_splitting(json.loads(definition))
        self._tokenizer = self._token_bytes = None
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null binary ``texts`` end to end, and the offsets between the texts."""
        if self._tokenizer is None:
            self._load()
        if not self._cuts_words:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = byte_view(texts)
        is_cut = _safe_split_points(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        ids = self._look_up(binary_array(data, cuts))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _load(self) -> None:
        # A task has one core, on which the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary spells each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _look_up(self, words: pa.Array) -> pa.Array:
        # The words that were met first are mostly the frequent ones, so it is the later ones that are forgotten.
        n_known = min(len(self._words), _KNOWN_WORDS)
        coded = pa.concat_arrays([self._words[:n_known], words]).dictionary_encode()
        unknown = coded.dictionary[n_known:]
        learnt = [
            self._learn(unknown[rows])
            for rows in bounded_slices(unknown, _BYTES_PER_CALL)
        ]
        self._words, self._ids = coded.dictionary, pa.concat_arrays(
            [self._ids[:n_known], *learnt]
        )
        return self._ids.take(coded.indices[n_known:])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenise words end to end where that is safe, which is quicker, and part the ids by their lengths."""
        data, offsets = byte_view(words)
        is_apart = ~_safe_split_points(data)[offsets]
        ids = self._tokenize(binary_array(data, offsets[is_apart])).values
        reached = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        if reached[-1] != len(data):
            return self._tokenize(words)
        return pa.LargeListArray.from_arrays(np.searchsorted(reached, offsets), ids)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """For each place from before the first byte to after the last, whether it lies inside and no token spans it."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    # None of the two-byte characters from U+00C0 on is white space.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_stop = (data == ord(",")) | (data == ord("."))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_stop[1:]
    return is_cut


def _supports_word_splitting(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", [])
    is_byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    spans_cut = any(
        set(token["content"]) & set(" \n,.") or token["lstrip"] or token["rstrip"]
        for token in added
    )
    return is_byte_level and not (
        splitter.get("add_prefix_space") or definition.get("normalizer") or spans_cut
    )
