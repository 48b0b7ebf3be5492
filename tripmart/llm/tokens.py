"""Tokenize text and compute global token offsets across partitions."""

import os
import struct
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import Tokenizer

from tripmart.llm.batches import BATCH_BYTES, iter_run_bounds

# Token ids are serialized as binary strings of little-endian unsigned 32-bit integers.
ID_BYTES = 4
EMPTY_BYTES = pa.scalar(b"", pa.large_binary())

# Per-worker word cache limits: maximum entries and maximum bytes per word (about 100 MB in total).
CACHED_WORDS = 700_000
CACHED_WORD_BYTES = 32

# A plain word consists of Latin letters with optional trailing punctuation.
LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)
PUNCTUATION = '.,;:!?"#$%&()*+-/=@^{}~'

# Validates the fast paths: plain and non-plain words separated by every kind of ASCII whitespace.
PROBE_TEXT = f" One two,  it 's\t1 2\n. .\r\né \x0b\u0301 x\x0cy {LETTERS} {LETTERS[::-1]}{PUNCTUATION} "


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a ``tokenizers`` file available on every executor, and the end-of-text token id."""

    path: str
    end_id: int

    def encode(self, text: str | None) -> bytes:
        """Encode the full text, adding no special token but ``end_id``. Treat null as empty."""
        return self.encode_all(pa.array([text], pa.large_string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Encode a batch of texts. Equivalent to calling ``encode`` on each, but much faster."""
        encoder = _get_encoder(self.path)
        end_bytes = serialize_ids([self.end_id])
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = pc.binary_length(texts).to_numpy()
        batch_bounds = iter_run_bounds((np.cumsum(sizes) - sizes) // BATCH_BYTES)
        return [
            ids + end_bytes
            for start, end in batch_bounds
            for ids in encoder.encode_all(texts[start:end])
        ]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def serialize_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def with_token_offset(df: DataFrame) -> DataFrame:
    """Add ``first_token``, each row's global token offset across all partitions.

    ``df`` has the ``partition`` that wrote each row, the row's ``n_tokens`` and its offset within
    that partition, ``tokens_before``. It must be materialized so that task retries cannot change
    the totals. The running sum and the broadcast cover only one row per partition.
    """
    totals_df = df.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("partition")) - col("total")
    offsets_df = totals_df.select("partition", partition_offset.alias("earlier"))
    return (
        df.join(broadcast(offsets_df), "partition")
        .withColumn("first_token", col("earlier") + col("tokens_before"))
        .drop("partition", "earlier", "tokens_before")
    )


class _CachingEncoder(dict):
    """A tokenizer wrapper that caches token ids per word.

    If the tokenizer discards whitespace, a text can be encoded word by word, and most words repeat.
    If it also normalizes plain words character by character, an uncached one is passed directly to
    the model. Each fast path is enabled only if it matches the tokenizer's output on a probe text.
    Arrow splits the texts and joins the ids, so Python handles each distinct word once per batch.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [PROBE_TEXT, *(f"the{mark}" for mark in PUNCTUATION), *added_tokens]
        )

        has_plain_added_token = any(
            set(token) <= set(LETTERS + PUNCTUATION) for token in added_tokens
        )
        self.spellings = (
            {}
            if has_plain_added_token
            else {ord(c): self._prepared(c) for c in LETTERS}
        )
        probe_batch = pa.array([probe], pa.large_string())
        expected = [self._whole(probe)]
        if self._word_by_word(probe_batch) != expected:
            self.spellings = {}
            self.clear()
        self.drops_space = self._word_by_word(probe_batch) == expected

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.large_string()))[0]

    def encode_all(self, texts: pa.LargeStringArray) -> list[bytes]:
        if self.drops_space:
            return self._word_by_word(texts)
        return list(map(self._whole, _to_pylist(texts)))

    def _word_by_word(self, texts: pa.LargeStringArray) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.values)
        ids = self._word_ids(words.dictionary).take(words.indices)
        return _to_pylist(
            pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, ids), EMPTY_BYTES
            )
        )

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode words, looking up a plain word and its trailing punctuation separately."""
        if not self.spellings:
            return self._looked_up(words)
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, PUNCTUATION), "")
        stem_ids = self._looked_up(pc.if_else(is_plain, stems, words))
        suffix_ids = self._looked_up(pc.if_else(is_plain, suffixes, ""))
        return pc.binary_join_element_wise(stem_ids, suffix_ids, EMPTY_BYTES)

    def _looked_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        dict_encoded = pc.dictionary_encode(words)
        keys = _to_pylist(dict_encoded.dictionary.cast(pa.large_binary()))
        ids = pa.array(list(map(self.get, keys)), pa.large_binary())
        if ids.null_count:
            is_cache_miss = ids.is_null()
            ids = pc.replace_with_mask(
                ids,
                is_cache_miss,
                self._learned(dict_encoded.dictionary.filter(is_cache_miss)),
            )
        return ids.take(dict_encoded.indices)

    def _learned(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Tokenize uncached words and add the short ones to the cache."""
        tokenize = self.model.tokenize
        translation_table = self.spellings
        alpha_mask = _to_pylist(pc.equal(pc.utf8_ltrim(words, LETTERS), ""))
        ids = [
            (
                serialize_ids(
                    [token.id for token in tokenize(word.translate(translation_table))]
                )
                if is_alpha and translation_table and word
                else self._whole(word)
            )
            for word, is_alpha in zip(_to_pylist(words), alpha_mask)
        ]
        if len(self) >= CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(CACHED_WORDS // 8):
                self.popitem()
        entries = zip(_to_pylist(words.cast(pa.large_binary())), ids)
        cacheable = (entry for entry in entries if len(entry[0]) <= CACHED_WORD_BYTES)
        self.update(islice(cacheable, CACHED_WORDS - len(self)))
        return pa.array(ids, pa.large_binary())

    def _whole(self, text: str) -> bytes:
        return serialize_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _to_pylist(values: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
