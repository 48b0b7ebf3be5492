import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_documents,
    to_sorted_tuples,
)
from tripmart.llm import addressable_codes as codes
from tripmart.llm import queries, tokens
from tripmart.llm.packing import assemble_sequences, pack_pieces
from tripmart.llm.token_files import (
    TokenShard,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tripmart.llm.tokens import TokenizerConfig, serialize_ids, resolve_tokenizer_path
from tripmart.sources.tables import create_small_dataframe

TEXT_FRAGMENTS = [
    *"aB'sé1.<|>Σİ \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301\u2003",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.one_of(
    st.text(max_size=30),
    st.text(tokens.LETTERS + tokens.PUNCTUATION + " "),
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
)

load_reference_tokenizer = cache(Tokenizer.from_file)


def reference_token_ids(tokenization: TokenizerConfig, text: str | None) -> list[int]:
    encoded = load_reference_tokenizer(tokenization.path).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, tokenization.end_id]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_cached_encoding_matches_reference_tokenizer(name, text):
    tokenization = TokenizerConfig(resolve_tokenizer_path(name), 2)
    assert tokenization.encode(text) == serialize_ids(
        reference_token_ids(tokenization, text)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=100)
@given(st.lists(st.none() | TEXTS, max_size=8))
def test_batch_encoding_matches_reference_tokenizer(name, texts):
    tokenization = TokenizerConfig(resolve_tokenizer_path(name), 2)
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "BATCH_BYTES", 40)
        encoded = tokenization.encode_all(batch)
    assert encoded == [
        serialize_ids(reference_token_ids(tokenization, text)) for text in texts
    ]


def test_word_is_looked_up_once_regardless_of_trailing_punctuation(tokenization):
    lookups = []

    class SpyEncoder(tokens._CachingEncoder):
        def __getitem__(self, word):
            lookups.append(word)
            return super().__getitem__(word)

        def get(self, word):
            lookups.append(word)
            return super().get(word)

    encoder = SpyEncoder(tokenization.path)
    text = "taxi taxi, taxi) taxi?! " * 100
    assert encoder.encode(text) == serialize_ids(
        reference_token_ids(tokenization, text)[:-1]
    )
    assert [word for word in lookups if b"taxi" in word] == [b"taxi"]
    assert [word for word in encoder if b"taxi" in word] == [b"taxi"]


def test_word_cache_size_is_bounded(tokenization, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    encoder = tokens._CachingEncoder(tokenization.path)
    text = generate_text(1, 200)
    assert encoder.encode(text) == serialize_ids(
        reference_token_ids(tokenization, text)[:-1]
    )
    assert encoder.drops_space and encoder.spellings and len(encoder) <= 10


@pytest.mark.parametrize("length", [7, 4096])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, tokenization, length
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((seed, generate_text(seed, seed)) for seed in range(40)),
    ]
    token_stream, expected = [], []
    for doc_id, text in rows:
        ids, start = reference_token_ids(tokenization, text), 0
        while start < len(ids):
            sequence_id, offset = divmod(len(token_stream), length)
            piece = ids[start : start + length - offset]
            document_fields = (
                doc_id,
                start,
                len(piece),
                serialize_ids(piece),
                len(ids),
            )
            expected.append((*document_fields, sequence_id, offset))
            token_stream += piece
            start += len(piece)
    documents_df = make_documents_df(spark, rows)
    assert documents_df.rdd.getNumPartitions() > 1
    pieces_df = pack_pieces(documents_df, tokenization, length)
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(expected)

    sequences = (
        assemble_sequences(pieces_df, 9, length).orderBy("sequence_id").collect()
    )
    remainder = len(token_stream) % length
    padding = [9] * (length - remainder) if remainder.bit_count() > 1 else []
    assert b"".join(row.ids for row in sequences) == serialize_ids(
        token_stream + padding
    )
    assert [tuple(boundary) for row in sequences for boundary in row.boundaries] == [
        (offset, size, doc_id, start)
        for doc_id, start, size, _, _, _, offset in expected
    ]


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, tokenization):
    pieces_df = pack_pieces(make_documents_df(spark, [(1, "a b c")]), tokenization, 16)
    assert len(assemble_sequences(pieces_df, 0, 16).first().ids) == 4 * tokens.ID_BYTES


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**17 - 1), max_size=40),
    st.sampled_from([[17], [8, 9], [3, 5, 9], [1] * 17]),
)
def test_codes_round_trip_with_sequential_and_random_access(base_values, widths):
    values = np.array(base_values * 40, np.uint32)
    levels = codes.encode(values, widths)
    positions = np.random.default_rng(1).permutation(len(values))
    assert codes.decode(levels, len(values)).tolist() == values.tolist()
    assert codes.decode_at(levels, positions).tolist() == values[positions].tolist()


def test_optimal_chunk_widths_depend_on_value_distribution():
    assert codes.find_optimal_widths(np.ones(2**16)) == [16]
    assert codes.find_optimal_widths(
        np.array([10**7] * 16 + [1] * (2**16 - 16))
    ) == [4, 12]
    assert codes.find_optimal_widths(np.array([5])) == [1]


def test_token_files_round_trip_in_id_order(spark, tokenization, tmp_path):
    rows = [
        *((seed * 7 % 40, generate_text(seed, 3 * seed)) for seed in range(40)),
        *EDGE_CASE_DOCUMENTS,
    ]
    output_dir = str(tmp_path / "token files é")
    write_token_files(
        make_documents_df(spark, rows), output_dir, tokenization, shard_tokens=500
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    Path(output_dir, "shards", "000000-0000-lost.dac").write_bytes(b"half a file")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, serialize_ids(reference_token_ids(tokenization, text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    token_stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(manifest) > 5
    for entry in manifest:
        shard = TokenShard.open(f"{output_dir}/{entry.file}")
        positions = np.arange(entry.n_tokens)[::-1]
        assert (
            shard.ids_at(positions) == token_stream[entry.first_token + positions]
        ).all()
        with pytest.raises(IndexError):
            shard.ids_at([len(shard)])
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_dir, tokenization)


@pytest.mark.parametrize("stretch", [70, 10**6])
def test_lookup_returns_token_at_any_corpus_position(
    spark, tokenization, tmp_path, monkeypatch, stretch
):
    monkeypatch.setattr("tripmart.llm.token_files.SHARD_TOKENS", stretch)
    rows = [(seed, generate_text(seed, seed)) for seed in range(20)]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), tokenization, shard_tokens=100
    )
    ids_by_position = dict(
        enumerate(
            token_id
            for _, text in rows
            for token_id in reference_token_ids(tokenization, text)
        )
    )
    positions = [*ids_by_position, 5, 5, -1, len(ids_by_position), 2**63 - 1, None]
    positions_df = create_small_dataframe(
        spark,
        [(position, "other") for position in positions],
        "place long, file string",
    )
    result_df = lookup_tokens(positions_df, str(tmp_path))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (position, ids_by_position.get(position)) for position in positions
    )
    assert lookup_tokens(positions_df.limit(0), str(tmp_path)).count() == 0


def test_shards_use_under_two_bytes_per_token_and_reject_truncated_files(
    tokenization, samples, tmp_path
):
    rows = read_sample_documents(f"{samples}/sf0.001")
    shard = TokenShard.of(
        [(doc_id, tokenization.encode(text)) for doc_id, text in rows]
    )
    shard_path = tmp_path / "shard.dac"
    shard.save(str(shard_path))
    assert len(shard.levels) > 1 and shard_path.stat().st_size < 1.7 * len(shard)
    shard_path.write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="incomplete"):
        TokenShard.open(str(shard_path))


def test_empty_input_produces_no_pieces_or_shards(spark, tokenization, tmp_path):
    empty_df = make_documents_df(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenization)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert assemble_sequences(pack_pieces(empty_df, tokenization), 0).count() == 0


def test_sample_queries_match_reference_tokenizer(spark, tokenization, samples):
    data_dir = f"{samples}/sf0.001"
    rows = sorted(read_sample_documents(data_dir))
    ids_by_doc = {
        doc_id: reference_token_ids(tokenization, text) for doc_id, text in rows
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert to_sorted_tuples(
        queries.token_file_contents(spark, data_dir)
    ) == to_sorted_tuples(
        (doc_id, start, len(ids), zlib.crc32(serialize_ids(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    )
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(serialize_ids(expected))
