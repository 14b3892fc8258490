"""Encode documents as token IDs using a Hugging Face ``tokenizers`` tokenizer file."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ripplewatch.llm.ragged import TOKEN_ID_DTYPE, lengths_to_bounds, pack, slices
from ripplewatch.llm.tasks import apply_in_chunks, cache_per_worker, text_or_empty
from ripplewatch.llm.token_cache import TokenCache, interleave_by_kind
from ripplewatch.llm.words import Words

_CALL_BYTES = 4096
_PLAIN_WORD, _MARKS = "^[A-Za-z]+[.,]?$", ".,"

# Serialized normalizer and pre-tokenizer config of a tokenizer that ignores case and whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _supports_per_word_encoding(config: dict) -> bool:
    """Check that words can be encoded independently and that plain words need only the model."""
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and not config["model"].get("dropout")
        and not any(
            re.search(rf"\s|^[A-Za-z{_MARKS}]+$", content) for content in added_tokens
        )
    )


class _Encoder:
    """Per-worker tokenizer.

    With ``by_word``, each distinct word is encoded once and cached. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._mark_ids = pa.array(map(self._ids_of_text, _MARKS), pa.binary())
        self._cache = TokenCache(self._ids_of_words) if by_word else None

    def _ids_of_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = [*self._through_all_steps(words.filter(~is_plain))]
        parts.append(self._through_model(words.filter(is_plain)))
        return interleave_by_kind(is_plain, pa.concat_arrays(parts))

    def _through_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words with the model alone, skipping the slower normalizer and pre-tokenizer."""
        normalized = pc.ascii_lower(pc.ascii_rtrim(words, _MARKS)).to_numpy(
            zero_copy_only=False
        )
        ids, bounds = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            ids += [token.id for token in tokens]
            bounds.append(len(ids))
        punctuation_indices = pc.index_in(
            pc.utf8_slice_codeunits(words, -1), pa.array(_MARKS)
        )
        punctuation_ids = self._mark_ids.take(punctuation_indices).fill_null(b"")
        word_token_ids = pack(np.array(ids, TOKEN_ID_DTYPE), np.array(bounds))
        return pc.binary_join_element_wise(word_token_ids, punctuation_ids, b"")

    def _through_all_steps(self, words: pa.Array) -> Iterator[pa.Array]:
        strings = words.to_numpy(zero_copy_only=False)
        for chunk in slices(pc.binary_length(words).to_numpy(), _CALL_BYTES):
            encoding = self._tokenizer.encode(
                strings[chunk].tolist(), is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.intp), None, chunk.stop - chunk.start
            )
            yield pack(
                np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_bounds(token_counts)
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            ids = self._cache.ids_of_texts(Words.split(texts))
        else:
            ids = pa.array(map(self._ids_of_text, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")


class DocumentTokenizer:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    A null or empty text is encoded as just ``end_id``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        tokenizer_json = tokenizer.to_str()
        self.by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        get_encoder = cache_per_worker(
            spark, _Encoder, tokenizer_json, end_id, self.by_word
        )
        self.encode_chunk = lambda texts: get_encoder()(texts)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and packed token ``ids`` of each input row."""
        ids = apply_in_chunks(self.encode_chunk, "binary", text_or_empty("text"))
        return docs.select("doc_id", ids.alias("ids"))
