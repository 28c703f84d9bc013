"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.runs import lengths_to_bounds, combine_hashes, concat_ranges

# Texts are processed in chunks of about this size to bound a task's memory usage.
CHUNK_BYTES = 2**20

_SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps every separator to a space."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Tokenization modes: split on ASCII whitespace, preserving case or lowercasing A-Z; or extract
# lowercased runs of letters, digits and non-ASCII characters.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(c) for c in range(128) if not chr(c).isalnum()), True
)


class Words:
    """A tokenized batch of texts, where text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the texts joined by single spaces, in which
    text ``i`` begins at ``text_starts[i]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_SENSITIVE
    ):
        self._joined = b" ".join(texts).translate(translation_table)
        in_word = np.frombuffer(self._joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_bounds(np.fromiter(map(len, texts), np.int64) + 1)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        offsets = 8 * concat_ranges(0, block_counts)
        remaining = (np.repeat(lengths, block_counts) - offsets).astype(np.uint64)
        uint64_view = np.ndarray(
            len(self._joined) + 1, "<u8", self._joined + bytes(8), strides=1
        )
        blocks = uint64_view[np.repeat(self.starts, block_counts) + offsets]
        blocks &= ~np.uint64(0) >> (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            combine_hashes(blocks, combine_hashes(remaining, remaining)),
            lengths_to_bounds(block_counts)[:-1],
        )

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = pa.py_buffer(
            lengths_to_bounds(self.ends - self.starts).astype(np.int32)
        )
        data = pa.py_buffer(self._joined.translate(None, b" "))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their boundary offsets."""
        data = np.frombuffer(self._joined + b" ", np.uint8)
        keep_mask = data != _SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), lengths_to_bounds(self.ends - self.starts + 1)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, never splitting a text."""
    chunk_ids = (
        lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def iter_chunked_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
