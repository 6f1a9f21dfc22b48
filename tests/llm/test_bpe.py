"""Tests for chunked BPE, using the tokenizers library as the reference. All texts are synthetic."""

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, sample_data_dir
from tillbook.llm.bpe import decode_documents, encode_documents, resolve_tokenizer_path
from tillbook.llm.chunk_encoder import ID_TYPE, ChunkEncoder, chunks
from tillbook.llm.queries import TOKENIZER_FILENAME, document_tokens

# Sensitive to chunk boundaries: combining marks, contractions, special tokens, unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *("the", "unbelievable", "e", "\N{COMBINING ACUTE ACCENT}", "ᄒ", "ᅡ", "ΟΔΟΣ", "İ"),
    *(
        "'s",
        "'ll",
        "'",
        "!?",
        ".",
        ",",
        "123",
        "<|endoftext|>",
        "<|startof",
        "text|>",
        "Ñß",
    ),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x1f", "\x85", "\xa0", " ", "​"),
    *("\N{IDEOGRAPHIC SPACE}", "漢字", "👩‍👧", "\0", " Été", " x."),
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_chunks_cover_text_and_are_shift_resistant():
    text = generate_text(1, 5000)
    text_chunks = list(chunks(text, 256))
    assert "".join(text[start:end] for start, end, _ in text_chunks) == text
    assert 200 < len(text) / len(text_chunks) < 400
    shifted_digests = {
        digest for _, _, digest in chunks("Something else first. " + text, 256)
    }
    assert sum(digest not in shifted_digests for _, _, digest in text_chunks) <= 2


def test_chunk_boundary_repair_matches_full_text_encoding(path):
    encoder = ChunkEncoder(Path(path).read_text("utf-8"), max_words=500)
    rng = random.Random(10)
    repair_count = 0
    for _ in range(1500):
        text = "".join(
            rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 9), k=rng.randrange(80))
        )
        encoded_chunks = [
            (digest, encoder.encode(text[slice(*span)]))
            for *span, digest in chunks(text, 8)
        ]
        chunk_cache = {
            digest: ids for digest, ids in encoded_chunks if rng.random() < 0.8
        }
        ids, _ = encoder.assemble(text, chunk_cache, 8)
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == reference_round_trip(encoder.tokenizer, text)[0]
        )
        repair_count += ids != b"".join(ids for _, ids in encoded_chunks)
    assert repair_count > 500


def test_rejects_tokenizer_with_cross_word_context():
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": False}
    with pytest.raises(ValueError, match="neighbouring words"):
        ChunkEncoder(json.dumps(config))


def test_reuses_shared_passages_and_matches_reference_ids(spark_as_if_large, path):
    passage = generate_text("shared", 1500)
    rows = [
        (n, f"{generate_text(n, n)}{passage} {generate_text(-n, 30)}")
        for n in range(1, 40)
    ]
    rows += [
        (100, generate_text(100, 40_000)),
        (101, "漢" * 20_000),
        (1, passage),
        (1, passage),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark_as_if_large, rows), "token_ids", "holder"
    )
    result = collect_sorted_rows(
        decode_documents(encode_documents(docs_df, path), path)
    )

    tokenizer = Tokenizer.from_file(path)
    expected = sort_rows(
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    )
    assert [(doc_id, ids, decoded) for doc_id, ids, _, decoded in result] == expected
    reused_chars = {doc_id: chars for doc_id, _, chars, _ in result}
    assert reused_chars[100] == 0 and all(
        reused_chars[n] > 0.7 * len(passage) for n in range(1, 40)
    )


def test_duplicate_rows_with_null_id_are_spread_across_partitions(spark_as_if_large):
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    text = generate_text("flood", 300)
    encoded_df = encode_documents(
        documents(spark_as_if_large, [(None, text)] * 400, 8), path
    )
    result = collect_sorted_rows(
        encoded_df.select("token_ids", "reused_chars", F.spark_partition_id())
    )
    ids, _ = reference_round_trip(Tokenizer.from_file(path), text)
    assert [row[:2] for row in result] == [(ids, len(text))] * 400
    assert len({partition_id for *_, partition_id in result}) > 2


def test_decode_skips_invalid_ids_and_encode_handles_empty_input(spark, path):
    rows = [(0, None), (1, []), (2, [None, -1, 500, 10**6])]
    decoded_df = decode_documents(
        create_df(spark, "n int, token_ids array<int>", rows), path
    )
    expected_text = Tokenizer.from_file(path).decode([500])
    assert collect_sorted_rows(decoded_df.drop("token_ids")) == [
        (0, ""),
        (1, ""),
        (2, expected_text),
    ]
    assert encode_documents(documents(spark, []), path).isEmpty()


def test_sample_data_digests_match_reference_tokenizer(spark):
    data_dir = sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    expected = []
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(tokenizer, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        document_tokens(spark, data_dir).drop("reused_chars")
    ) == sorted(expected)
