"""Tokenize text on executors using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from scholarspark.llm.chunks import (
    TOKEN_IDS_TYPE,
    ChunkedEncoder,
    resolve_vocabulary_path,
)
from scholarspark.llm.tasks import sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNKS_PER_CALL = 1024


class TextTokenizer:
    """Encodes texts without truncating or adding special tokens. Special-token strings are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def encode(self) -> Callable[[pa.StringArray], pa.ListArray]:
        return (
            ChunkedEncoder(self._encode_chunks)
            if self._is_plain_byte_level()
            else self._encode_texts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _is_plain_byte_level(self) -> bool:
        """Return whether pre-tokenization uses only the standard regex and every byte is covered by a token."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        )

    def _encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            batch = words[start : start + _CHUNKS_PER_CALL]
            ids += self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(ids, np.int32)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(pc.binary_length(chunks).to_numpy()),
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a ``TextTokenizer``, built once per Python worker. Its size depends on the file, not the corpus."""
    tokenizer_json = Path(resolve_vocabulary_path(tokenizer_file)).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(TextTokenizer(tokenizer_json))
