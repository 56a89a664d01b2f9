"""Tokenize text into packed binary token IDs using a Hugging Face `tokenizers` file."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from rotorwatch.llm.pair_merges import PairMerges
from rotorwatch.llm.texts import Batches, WordCache, map_texts

ID_BYTES = 4

_PROBE_WORDS = ["It's", "a", "naïve", "test,", "No.", "42", "(too)", "a"]
# End of the Latin, Greek and Cyrillic Unicode blocks, whose letters never compose with each other.
_ALPHABETS_END = 0x530
_IRREGULAR_WORD_CACHE_SIZE = 80_000


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int
) -> DataFrame:
    """Return `doc_id`, `source` and `ids` (the text's token IDs followed by `end_id`) per row.

    IDs are packed as unsigned little-endian 32-bit integers. No other special tokens are added, and
    any truncation or padding configured in the tokenizer file is ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos = end_id.to_bytes(ID_BYTES, "little")

    def tokenize(batch: pa.RecordBatch, texts: list[bytes]) -> Batches:
        ids = pc.binary_join_element_wise(
            text_encoder(definition.value)(texts), eos, b""
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "source": batch["source"], "ids": ids}
        )

    source = F.col("source").cast("string").alias("source")
    return map_texts(docs, tokenize, "doc_id long, source string, ids binary", [source])


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[Sequence[bytes]], pa.BinaryArray]:
    """Return a function that encodes UTF-8 texts as packed token IDs, cached per Python worker.

    If the tokenizer discards whitespace between words, a word's IDs do not depend on its context,
    so each distinct word is tokenized once per call. Otherwise, texts are tokenized whole.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    if not _supports_per_word_encoding(tokenizer):
        return lambda texts: _encode_each(encode, _decode_utf8(texts))
    encode_words = partial(
        _encode_each, WordCache(encode, _IRREGULAR_WORD_CACHE_SIZE).__getitem__
    )
    if _is_plain_bpe(tokenizer):
        encode_words = _PlainWordEncoder(tokenizer, encode_words).encode

    def encode_texts(texts: Sequence[bytes]) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(_decode_utf8(texts))
        ids = _encode_distinct(encode_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    return encode_texts


class _PlainWordEncoder:
    """Vectorized BPE encoder for words made of letters and optional trailing punctuation.

    This covers most words and is much cheaper than calling the tokenizer per word. The tokenizer is
    probed once for each letter's base symbols and for the punctuation that ends a word. Trailing
    punctuation and all other words are passed to `fallback_encoder`.
    """

    def __init__(self, tokenizer: Tokenizer, fallback_encoder: Callable) -> None:
        self._encode_others = fallback_encoder
        split = partial(_pre_tokenize, tokenizer)
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._merges = PairMerges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )

        symbols = {
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        }
        self._at_word_end = np.zeros(max(vocab.values()) + 1, np.int32)
        for symbol in symbols:
            self._at_word_end[vocab[symbol]] = vocab[symbol + suffix]

        def get_symbol_ids(letter: str) -> list[int]:
            chars = "".join(split(letter))
            is_plain = letter.isalpha() and split(f"a{letter}a") == [f"a{chars}a"]
            return (
                [vocab[char] for char in chars]
                if is_plain and symbols >= set(chars)
                else []
            )

        symbol_ids = [
            get_symbol_ids(chr(code_point)) for code_point in range(_ALPHABETS_END)
        ]
        self._spellings = pa.array(symbol_ids, pa.list_(pa.int32()))
        self._letters = "".join(
            chr(code_point) for code_point, ids in enumerate(symbol_ids) if ids
        )
        self._marks = "".join(
            char
            for char in string.punctuation
            if split(f"a{char}") == ["a", *split(char)]
        )

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token IDs for each word."""
        heads = pc.utf8_rtrim(words, self._marks)
        tails = pc.utf8_ltrim(words, self._letters)
        head_len, tail_len, length = (
            pc.binary_length(x).to_numpy() for x in (heads, tails, words)
        )
        is_plain = (head_len + tail_len == length) & (
            head_len <= WordCache.LONGEST_WORD
        )
        return pc.binary_join_element_wise(
            _encode_distinct(self._encode_letters, pc.if_else(is_plain, heads, "")),
            _encode_distinct(self._encode_others, pc.if_else(is_plain, tails, words)),
            b"",
        )

    def _encode_letters(self, words: pa.StringArray) -> pa.BinaryArray:
        (letters,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), ""
        )
        base_ids = self._spellings.take(
            np.frombuffer(letters.as_py().encode("utf-32-le"), "<u4")
        )
        offsets = base_ids.offsets.to_numpy()[
            np.r_[0, np.cumsum(pc.utf8_length(words))]
        ]
        symbols = base_ids.flatten().to_numpy().copy()
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._at_word_end[symbols[last_indices]]
        ids = self._merges.apply(symbols, offsets)
        packed = ids.values.view(pa.binary(ID_BYTES)).cast(pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, packed), b"")


def _decode_utf8(texts: Sequence[bytes]) -> pa.StringArray:
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_each(
    encode: Callable[[str], bytes], texts: pa.StringArray
) -> pa.BinaryArray:
    return pa.array(list(map(encode, texts.to_pylist())), pa.binary())


def _encode_distinct(encode: Callable, words: pa.StringArray) -> pa.BinaryArray:
    """Apply `encode` to the distinct words only, then map the results back to `words`."""
    distinct = words.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _is_plain_bpe(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    return isinstance(model, BPE) and not (
        model.dropout or model.ignore_merges or model.continuing_subword_prefix
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only delimits words and no added token can match a plain word."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if tokenizer.pre_tokenizer is None or not all(
        re.fullmatch(r"[<\[]\S+", tok) for tok in added
    ):
        return False
    expected = [
        token for word in _PROBE_WORDS for token in _pre_tokenize(tokenizer, word)
    ]
    probe_texts = (
        space + space.join(_PROBE_WORDS) + space for space in string.whitespace
    )
    return all(_pre_tokenize(tokenizer, text) == expected for text in probe_texts)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
