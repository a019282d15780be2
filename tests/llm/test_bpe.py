import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paymart.llm import bpe, encoders, queries, workers
from paymart.llm.prefix_table import PrefixTable
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "s",
    "'",
    "'ll",
    ".",
    "!!",
    "7",
    "é",
    "\xa0",
    "　",
    "語",
    "😀",
    "\x00",
    "—",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}

property_test_settings = settings(max_examples=300, deadline=None, database=None)


class TestPrefixTable:
    @property_test_settings
    @given(
        st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
        st.text("abc", max_size=30),
    )
    def test_matches_tiktoken_for_arbitrary_ranks(self, tokens, text):
        """Random vocabularies cover tokens unreachable by merging and tokens that outrank their own parts."""
        ranks = SINGLE_BYTE_VOCAB | {
            token.encode(): 256 + rank for rank, token in enumerate(tokens)
        }
        reference = tiktoken.Encoding(
            "test", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={}
        )
        assert bpe.BytePairEncoder(ranks).encode(text) == reference.encode_ordinary(
            text
        )

    def test_append_preserves_all_prefix_encodings(self, encoder, expected_ids):
        word = "Donaudampfschifffahrtsgesellschaft"
        table = PrefixTable(encoder.rules)
        for letter in word:
            table.append(letter.encode())
        for length in range(len(word) + 1):
            assert [
                encoder.ranks[token] for token in table.tokens(length)
            ] == expected_ids(word[:length])

    @pytest.mark.parametrize(
        ("start", "stop", "new"),
        [(0, 0, b"un"), (900, 905, b""), (900, 901, b"tion"), (1990, 2000, b"s")],
    )
    def test_replace_recomputes_only_nearby_positions(self, encoder, start, stop, new):
        data = "".join(filter(str.isalpha, generate_text(1, 500))).encode()[:2000]
        table = PrefixTable(encoder.rules, data)
        assert table.replace(start, stop, new) < 3 * encoder.rules.longest_token
        assert (
            table.tokens()
            == PrefixTable(encoder.rules, data[:start] + new + data[stop:]).tokens()
        )


class TestEncoder:
    @property_test_settings
    @given(texts=st.lists(TEXTS, max_size=4))
    def test_batch_encoding_matches_per_text_encoding(
        self, encoder, expected_ids, texts
    ):
        assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
            map(expected_ids, texts)
        )

    def test_unicode_splitting_matches_tiktoken(self, encoder, expected_ids):
        code_points = [
            *range(0x3100),
            *range(0x3100, 0xD800, 7),
            *range(0xE000, 0x40000, 7),
        ]
        texts = [
            f"a{character}'s 1{character}1  {character} "
            for character in map(chr, code_points)
        ]
        actual = encoder.encode_texts(pa.array(texts)).to_pylist()
        assert [
            text
            for text, ids in zip(texts, actual, strict=True)
            if ids != expected_ids(text)
        ] == []

    def test_batch_slicing_and_cache_eviction_do_not_change_output(
        self, encoder, expected_ids, monkeypatch
    ):
        monkeypatch.setattr(workers, "_SLICE_BYTES", 500)
        monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 2000)
        texts = [generate_text(seed, 60) for seed in range(8)]
        assert encoder.encode_texts(pa.array(texts)).to_pylist() == list(
            map(expected_ids, texts)
        )

    @property_test_settings
    @given(
        text=TEXTS, start=st.integers(0, 20), removed=st.integers(0, 5), inserted=TEXTS
    )
    def test_incremental_edit_matches_full_reencoding(
        self, encoder, expected_ids, text, start, removed, inserted
    ):
        edited_ids = encoder.edit(
            pa.array(expected_ids(text), pa.int32()), start, removed, inserted
        )
        assert edited_ids == expected_ids(
            text[:start] + inserted + text[start + removed :]
        )

    def test_rejects_vocabulary_with_missing_bytes(self):
        with pytest.raises(ValueError, match="every single byte"):
            bpe.BytePairEncoder({b"a": 0})


class TestTables:
    def test_round_trips_edge_case_long_and_duplicate_rows(
        self, spark, encoder, expected_ids
    ):
        texts = [*EDGE_CASE_TEXTS, generate_text(2, 40_000), "twice", "twice"]
        docs_df = documents(spark, texts, [None, *range(len(texts) - 3), 7, 7])
        rows = bpe.decode(
            bpe.encode(add_conflicting_columns(docs_df, "ids", "DECODED"), encoder),
            encoder,
        ).collect()
        assert [(row.ids, row.decoded) for row in rows] == [
            (expected_ids(t), (t or "").encode()) for t in texts
        ]
        assert_conflicting_columns_unchanged(rows)

    def test_encodes_invalid_utf8_as_replacement_character(
        self, spark, encoder, expected_ids
    ):
        # Deliberately invalid UTF-8.
        docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
        assert collect_rows(bpe.encode(docs_df, encoder), "ids") == [
            (expected_ids("a�b"),)
        ]

    def test_decode_handles_null_and_unknown_ids(self, spark, encoder):
        ids_df = spark.sql(
            "VALUES (array(64, NULL, -1, 9999999)), (NULL) AS lists(ids)"
        )
        assert collect_rows(bpe.decode(ids_df, encoder), "decoded") == [
            ("a���".encode(),),
            (b"",),
        ]

    def test_appends_and_edits_update_token_ids(self, spark, encoder, expected_ids):
        cases = [("a tok", "enizer", None, None), ("naïve text", "e-t", 4, 3)]
        cases += [(None, "new", 9, 9), ("same", None, 1, None)]
        encoded_df = bpe.encode(
            make_dataframe(
                spark, cases, text="string", new="string", start="int", removed="int"
            ),
            encoder,
        )
        edited_df = bpe.apply_edits(
            encoded_df, encoder, "new", F.col("start"), F.col("removed")
        )
        expected_texts = ["a tokenizer", "naïve-text", "new", "same"]
        assert [row.ids for row in edited_df.collect()] == list(
            map(expected_ids, expected_texts)
        )
        assert bpe.apply_edits(encoded_df, encoder, "new").collect()[
            1
        ].ids == expected_ids("naïve texte-t")

    def test_handles_empty_input(self, spark, encoder):
        assert (
            bpe.decode(bpe.encode(documents(spark, []), encoder), encoder).collect()
            == []
        )

    def test_query_hashes_token_ids_and_decoded_bytes(
        self, spark, data_dir, corpus, expected_ids
    ):
        def build_expected_row(doc_id, text, **_):
            ids = expected_ids(text)
            digests = [
                hashlib.sha256(data).hexdigest()
                for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
            ]
            return doc_id, len(ids), *digests

        assert_rows_equal(
            queries.bpe_round_trip(spark, data_dir),
            [build_expected_row(**row) for row in corpus.values()],
        )
