"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the product of two encodings is the encoding of their concatenated bytes. Each piece
of text is therefore split recursively, and adjacent encodings are joined by re-encoding a window around their
boundary.

Stopping condition for the window: a token sequence is the encoding of its bytes if and only if each adjacent
pair re-encodes to itself, because the first merge across any boundary would also occur in that pair in
isolation (cf. Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This holds for pairs inside
the new window and inside either input. If the window's first and last tokens are unchanged, the two pairs
that cross its edges are also unchanged, so nothing outside the window can change.

Tokens never span two matches of the split pattern, so at those boundaries the product is plain concatenation.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from scholarspark.llm.chunks import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    ChunkedEncoder,
    resolve_vocabulary_path,
)
from scholarspark.llm.tasks import map_column, sizes_to_offsets, indices_within_segments

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_LEAF_BYTES = 4
_DECODING_FAN_IN = 256
# Short segments and windows recur, so each worker caches them: entries per cache, then the max cached length of each.
_REMEMBERED = 1 << 16
_HALF_BYTES = 12
_WINDOW_BYTES = 128

Tokens = tuple[int, ...]


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a file with one Base64-encoded token and its rank per line. The rank is also the token id."""
    lines = Path(resolve_vocabulary_path(ranks_file)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class TreeCodec:
    """Encodes and decodes text columns using a BPE rank table."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("byte-level ranks need a token for every single byte")
        self._ranks = ranks

    @cached_property
    def encode(self) -> Callable[[pa.StringArray], pa.ListArray]:
        pretokenize = regex.compile(SPLIT_PATTERN).findall

        def encode_chunk(chunk: str) -> list[int]:
            return [
                token
                for piece in pretokenize(chunk)
                for token in self.encode_piece(piece.encode())
            ]

        return ChunkedEncoder(
            lambda chunks: pa.array(
                map(encode_chunk, chunks.to_pylist()), TOKEN_IDS_TYPE
            )
        )

    def encode_piece(self, piece: bytes) -> Tokens:
        """Encode one split-pattern match. A piece in the vocabulary is one token, even if merges cannot produce it."""
        return (self._ranks[piece],) if piece in self._ranks else self._reduce(piece)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        The window consumes ``right`` one token at a time, each time expanding left until its first token is
        unchanged. Stable tokens are not re-encoded, so a change that propagates far takes linear time.
        """
        if not left or not right:
            return left + right
        joined, remaining = list(left), iter(right)
        for token in remaining:
            lookback = 1
            while True:
                original = [*joined[-lookback:], token]
                window = self._window(
                    b"".join(map(self._spellings.__getitem__, original))
                )
                if lookback >= len(joined) or window[0] == original[0]:
                    break
                lookback *= 2
            joined[-lookback:] = window
            if window[-1] == token:
                break
        return (*joined, *remaining)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list by tree reduction of its token bytes. Lists that cannot be fully decoded yield null."""
        ids = id_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        nodes = self._leaves.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._leaves)))
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        while (counts != 1).any():
            parent_counts = np.maximum(-(-counts // _DECODING_FAN_IN), 1)
            starts = (
                np.repeat(sizes_to_offsets(counts)[:-1], parent_counts)
                + indices_within_segments(parent_counts) * _DECODING_FAN_IN
            )
            children = pa.ListArray.from_arrays(
                np.append(starts, len(nodes)).astype(np.int32), nodes
            )
            nodes = pc.binary_join(children, b"")
            counts = parent_counts
        return pc.if_else(id_lists.is_valid(), nodes, None)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._window(data)
        left_bytes, right_bytes = _split_bytes(data)
        left_tokens = self._half(left_bytes)
        return self.join(
            left_tokens,
            left_tokens if right_bytes == left_bytes else self._half(right_bytes),
        )

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: repeatedly merge the lowest-ranked pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, size + 1, start
            if start and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(pairs, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end <= size]
        )

    @cached_property
    def _half(self) -> Callable[[bytes], Tokens]:
        return _memoize_encoder(self._reduce, _HALF_BYTES)

    @cached_property
    def _window(self) -> Callable[[bytes], Tokens]:
        return _memoize_encoder(self._merge, _WINDOW_BYTES)

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _leaves(self) -> pa.BinaryArray:
        return pa.array(
            map(self._spellings.get, range(max(self._spellings) + 1)), pa.binary()
        )


def encode_documents(
    docs: DataFrame, ranks_file: str = DEFAULT_RANKS, decode_again: bool = False
) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``. No special tokens are used, and null text yields no ids.

    If ``decode_again`` is set, also add a binary ``decoded`` column in the same pass for round-trip validation.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_file)

    def encode(texts: pa.StringArray) -> list:
        ids = codec.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([codec.value.decode(ids)] if decode_again else []),
        ]

    output_schema = "ids array<int>, n_tokens bigint" + (
        ", decoded binary" if decode_again else ""
    )
    return map_column(docs, "text", encode, output_schema, keep=False)


def decode_documents(encoded: DataFrame, ranks_file: str = DEFAULT_RANKS) -> DataFrame:
    """Replace ``ids`` with binary ``decoded``, which is null if the array is null or has null or unknown ids."""
    codec = _broadcast_codec(encoded.sparkSession, ranks_file)
    return map_column(
        encoded,
        "ids",
        lambda ids: [codec.value.decode(ids)],
        "decoded binary",
        keep=False,
    )


def _broadcast_codec(spark: SparkSession, ranks_file: str) -> Broadcast:
    """Broadcast the codec. Its size depends only on the vocabulary, not on the corpus."""
    return spark.sparkContext.broadcast(TreeCodec(read_ranks(ranks_file)))


def _split_bytes(data: bytes) -> tuple[bytes, bytes]:
    """Split within the middle third, at a byte offset of the form ``3 * 2**n``.

    Any split point gives the same tokens. However, tokens for a repeated character double in length from its one
    to four bytes, so this offset aligns with a token boundary. A misaligned split would shift all subsequent
    tokens and force them to be re-encoded.
    """
    split_offset = 3 << ((2 * len(data) // 9).bit_length() - 1)
    return data[:split_offset], data[split_offset:]


def _memoize_encoder(
    encode: Callable[[bytes], Tokens], max_bytes: int
) -> Callable[[bytes], Tokens]:
    cached_encode = lru_cache(_REMEMBERED)(encode)
    return lambda data: cached_encode(data) if len(data) <= max_bytes else encode(data)
