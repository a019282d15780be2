import struct
import zlib
from itertools import accumulate, chain

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paymart.llm import queries
from paymart.llm.encoders import HuggingFaceEncoder, resolve_tokenizer_file
from paymart.llm.token_files import (
    SequenceLayout,
    TokenFile,
    read_documents,
    write_token_files,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_bpe import TEXTS, property_test_settings

LAYOUT = SequenceLayout(end_id=2, sequence_length=16, batch_sequences=4)


@pytest.fixture(scope="module")
def library_encoder():
    return HuggingFaceEncoder(resolve_tokenizer_file(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_layout(doc_ids, encoded):
    return list(
        zip(doc_ids, accumulate(map(len, encoded), initial=0), encoded, strict=False)
    )


def sort_by_hash(texts):
    """Sort texts by Spark's `xxhash64` (signed, seed 42), the tie-breaker for rows with the same ID."""
    return sorted(
        texts,
        key=lambda text: int.from_bytes(
            xxhash.xxh64_digest(text.encode(), 42), signed=True
        ),
    )


@property_test_settings
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(
    library_encoder, library_ids, texts
):
    assert library_encoder.encode_texts(
        pa.array(texts, pa.string())
    ).to_pylist() == list(map(library_ids, texts))


def test_rejects_tokenizer_with_unsupported_pretokenization():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        HuggingFaceEncoder(resolve_tokenizer_file("word_bpe_49k.json"))


def test_documents_and_sequences_round_trip(
    spark, tmp_path, as_if_large, library_encoder, library_ids
):
    rows = [
        (None, "no id"),
        (-5, generate_text(0, 20_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [*((40, text) for text in sort_by_hash("ab")), (41, "#"), (41, "#")]
    doc_ids, texts = zip(*rows, strict=True)
    output_dir = tmp_path / "with space%20"
    docs = add_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "ids", "part"
    ).repartition(3)
    manifest = (
        write_token_files(docs, str(output_dir), library_encoder, LAYOUT)
        .orderBy("part")
        .collect()
    )
    # Simulate a partial file left by a task on a lost executor.
    (output_dir / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")

    encoded = [[*library_ids(text), 2] for text in texts]
    assert collect_rows(
        read_documents(spark, str(output_dir)).orderBy("start")
    ) == expected_token_layout(doc_ids, encoded)

    token_stream, sequence_count = [], 0
    assert len(manifest) > 2
    for entry in manifest:
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            sequence_count,
        )
        with TokenFile(str(output_dir / entry.file)) as file:
            allocated_bytes = pa.total_allocated_bytes()
            reversed_sequences = [file.sequence(i) for i in reversed(range(len(file)))]
            assert pa.total_allocated_bytes() == allocated_bytes
            for tokens, mask in reversed(reversed_sequences):
                assert len(tokens) == len(mask) == 16 and tokens.dtype == "uint16"
                token_stream += tokens[mask.to_pylist()].tolist()
            sequence_count += len(file)
    assert token_stream == list(chain(*encoded))


@pytest.mark.parametrize("variants", [1, 300], ids=["copies", "different texts"])
def test_hot_key_is_distributed_across_files(
    spark, tmp_path, as_if_large, library_encoder, library_ids, variants
):
    docs = spark.range(0, 300, 1, 10).selectExpr(
        "7 AS doc_id", f"concat('text ', id % {variants}) AS text"
    )
    manifest = write_token_files(docs, str(tmp_path), library_encoder, LAYOUT)
    assert max(collect_rows(manifest, "n_documents")) <= (75,)

    encoded = [
        [*library_ids(text), 2]
        for text in sort_by_hash(f"text {i % variants}" for i in range(300))
    ]
    assert collect_rows(
        read_documents(spark, str(tmp_path)).orderBy("start")
    ) == expected_token_layout([7] * 300, encoded)


def test_supports_large_token_ids_and_refuses_to_overwrite_completed_output(
    spark, tmp_path, encoder
):
    layout = SequenceLayout(end_id=70_000, sequence_length=2, batch_sequences=1)
    write_token_files(documents(spark, ["a"]), str(tmp_path), encoder, layout)
    assert collect_rows(read_documents(spark, str(tmp_path))) == [(0, 0, [64, 70_000])]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["b"]), str(tmp_path), encoder, layout)


def test_empty_input_writes_no_token_files(spark, tmp_path, library_encoder):
    assert write_token_files(
        documents(spark, []), str(tmp_path), library_encoder, LAYOUT
    ).isEmpty()
    assert read_documents(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrow")
    )


def test_query_returns_offset_and_checksum_per_document(
    spark, data_dir, corpus, library_ids
):
    expected_layout = expected_token_layout(
        sorted(corpus),
        [[*library_ids(corpus[doc_id]["text"]), 2] for doc_id in sorted(corpus)],
    )
    assert_rows_equal(
        queries.token_file_contents(spark, data_dir),
        [
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for doc_id, start, ids in expected_layout
        ],
    )
