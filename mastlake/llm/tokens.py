"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from array import array
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from mastlake.llm.texts import map_texts

SEQUENCE_CAPACITY = 2048
END_TOKEN_ID = 0
CACHED_WORDS = 650_000

_ID_BYTES = 4
_MAX_CACHED_WORD_LENGTH = 32
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at 256.
_BYTE_ALPHABET = dict(
    zip(
        (byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()),
        count(256),
    )
)


def default_tokenizer_path() -> Path:
    """Return the path to the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts on executors as little-endian 32-bit token ids, using a `tokenizers` file.

    A few words make up most of a corpus, so token ids are cached per word when the tokenizer supports
    per-word encoding. The cache lives in a broadcast variable, so it persists across a worker's tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: os.PathLike | str) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._shared = spark.sparkContext.broadcast(
            {"definition": definition, "words": {}}
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        if not self._by_word:
            return [_tokenize(self._tokenizer(), text) for text in texts]
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct_words), pa.large_binary()).take(
            dict_encoded.indices
        )
        separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(text_offsets, ids), separator
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        worker_state = self._shared.value
        if len(worker_state["words"]) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            worker_state["words"] = dict(
                islice(worker_state["words"].items(), CACHED_WORDS * 3 // 4)
            )
        cache = worker_state["words"]
        tokenizer = self._tokenizer()
        tokenize_word = tokenizer.model.tokenize

        def encode_and_cache(word: bytes) -> bytes:
            if _is_plain_word(word):
                tokens = tokenize_word(word.decode("latin-1").translate(_BYTE_ALPHABET))
                ids = array("I", [token.id for token in tokens]).tobytes()
            else:
                ids = _tokenize(tokenizer, word)
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = ids
            return ids

        return [
            ids or encode_and_cache(word)
            for word, ids in zip(words, map(cache.get, words))
        ]

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
            worker_state["tokenizer"].no_truncation()
            worker_state["tokenizer"].no_padding()
        return worker_state["tokenizer"]


def _tokenize(tokenizer: Tokenizer, text: bytes) -> bytes:
    return array(
        "I",
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids,
    ).tobytes()


def _is_plain_word(word: bytes) -> bool:
    """Check whether `word` can skip pre-tokenization: only letters below U+0800, with an optional leading space."""
    letters = word.removeprefix(b" ")
    return letters.isalpha() or (
        letters.decode(errors="replace").isalpha() and max(letters) < 0xE0
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check whether the tokenizer is byte-level and no token can span a `_split_into_words` boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the words and offsets: each text's first word index, then the word count.

    Boundaries fall between a visible character and a space or newline, between a letter and a period or comma,
    and after a single newline followed by a letter.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    prev_bytes, next_bytes = data[:-1], data[1:]
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    prev_is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_boundary[1:-1] = prev_is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    newline_indices = np.flatnonzero(prev_bytes == ord("\n"))
    is_boundary[newline_indices + 1] = (
        is_boundary[newline_indices] & _IS_ASCII_LETTER[next_bytes[newline_indices]]
    )
    punctuation_indices = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[punctuation_indices + 1] = _IS_ASCII_LETTER[
        prev_bytes[punctuation_indices]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)


def tokenize_and_chunk(
    rows: DataFrame,
    tokenizer_file: os.PathLike | str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = END_TOKEN_ID,
) -> DataFrame:
    """Replace `text` with one row per token chunk: piece, start, length and `ids` (packed little-endian 32-bit).

    `eos_id` is appended to each document's token ids. Documents longer than `capacity` are split into
    chunks of that size; the first chunk may be shorter.
    """
    encoder = TextEncoder(rows.sparkSession, tokenizer_file)
    eos = eos_id.to_bytes(_ID_BYTES, "little")

    def split_ids(ids: bytes) -> list[tuple]:
        stops = range(len(ids) // _ID_BYTES, 0, -capacity)[::-1]
        return [
            (
                chunk_index,
                start,
                stop - start,
                ids[start * _ID_BYTES : stop * _ID_BYTES],
            )
            for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops))
        ]

    result_schema = (
        "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    )
    chunks = map_texts(
        rows,
        lambda texts: [[split_ids(ids + eos) for ids in encoder.encode(texts)]],
        result_schema,
    )
    return chunks.select("*", inline("pieces")).drop("pieces")
