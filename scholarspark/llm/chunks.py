"""Split text into chunks and cache the token ids of each distinct chunk.

Byte-level tokenizers split text on ``SPLIT_PATTERN`` and encode each match independently. Some match
boundaries can be detected from the adjacent bytes alone, so entire Arrow buffers are split there into
roughly word-sized chunks. Most chunks repeat, so their ids come from the cache.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache size limit per Python worker, in bytes of chunks and token ids. Eviction affects speed, not results.
MEMORY_BYTES = 40 << 20

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a bare file name against TOKENIZER_DIR; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all chunks and an offsets array: each text's first chunk index, followed by the total chunk count.

    Splits between an ASCII letter and a following ASCII non-letter, and before a space or line feed that
    follows non-whitespace. No ``SPLIT_PATTERN`` match spans or looks ahead across such a boundary.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_letter = (data | 0x20) - ord("a") < 26
    # Non-ASCII whitespace is encoded as two bytes starting with C2 or three starting with E1 to E3.
    ends_non_space = data > ord(" ")
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= data[:-2] - 0xE1 > 2
    is_space = (data == ord(" ")) | (data == ord("\n"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        ends_non_space[:-1] & is_space[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets)


class ChunkedEncoder:
    """Encodes whole texts, calling ``encode_chunks`` only for cache misses."""

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        while self._known.nbytes + self._ids.nbytes > MEMORY_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]

        chunks, text_offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _look_up(self, distinct_chunks: pa.StringArray) -> pa.ListArray:
        # This argument order builds the hash table from the batch's few chunks rather than the whole cache.
        matches = pc.index_in(self._known, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_chunks(cache_misses)])
        self._known = pa.concat_arrays([self._known, cache_misses])
        return self._ids.take(cache_indices)
