"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickbars.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

# Word separator bytes: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Regex matching a whitespace-delimited word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, stored as one flat sequence.

    Text ``i`` spans token positions ``bounds[i]`` to ``bounds[i + 1]``, and ``ids`` index the distinct words in
    ``vocabulary``. ``starts`` and ``stops`` are byte offsets into the batch, where text ``i`` begins at ``origins[i]``.
    """

    texts: Sequence[bytes]
    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    origins: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of every token."""
        return offsets_to_parent_indices(self.bounds)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given token positions."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each position (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as a list. Converting via NumPy avoids creating an Arrow scalar per word."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every token, stable across batches."""
        return hash_words(self.spellings()).take(self.ids)

    def character_spans(
        self, token_starts: np.ndarray, token_stops: np.ndarray
    ) -> np.ndarray:
        """Convert ascending, half-open token ranges to start and stop code point offsets within their texts."""
        text_indices = self.owners_at(token_starts)
        offsets = (
            np.array([self.starts[token_starts], self.stops[token_stops - 1]])
            - self.origins[text_indices]
        )
        for text_index, first, count in zip(
            *np.unique(text_indices, return_index=True, return_counts=True)
        ):
            continuations = np.flatnonzero(
                np.frombuffer(self.texts[text_index], np.uint8) >> 6 == 0b10
            )
            offsets[:, first : first + count] -= np.searchsorted(
                continuations, offsets[:, first : first + count]
            )
        return offsets


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts on ``separators``, which always include the space. ``lower`` lowercases ASCII letters only."""
    table = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *texts, b""]).translate(table.lower() if lower else table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = edges[::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        texts,
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        stops,
        text_offsets,
    )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
