import base64
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from landtally.llm import rank_bpe
from landtally.llm.pieces import PRETOKENIZE_PATTERN
from landtally.llm.rank_bpe import (
    RankTokenizer,
    decode_by_ranks,
    encode_by_ranks,
    load_ranks,
)
from tests.llm.corpus import (
    FRENCH_SYLLABLES,
    RUSSIAN_SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'''stmdlrve19²٣!_é語😀́\U00010d4a\U000323b0",
    "  ",
    "'ll",
    "'re",
    "'S",
]


def build_tiktoken_encoding(tables):
    ranks = {
        token: rank
        for rank, token in enumerate(tables["spellings"].to_pylist())
        if token
    }
    return tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(tables, texts):
    tokenizer = RankTokenizer(**tables)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == build_tiktoken_encoding(tables).encode_ordinary_batch(
        texts
    )
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def write_rank_file(directory, tokens):
    path = directory / "ranks.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), 2 * rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def tables():
    return load_ranks()


def test_pretokenization_and_merges_match_tiktoken(tables):
    rng = random.Random(1)
    assert_matches_tiktoken(
        tables,
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
            for _ in range(20_000)
        ],
    )


def test_encoding_matches_tiktoken_on_arbitrary_text(tables):
    tokenizer = RankTokenizer(**tables)
    reference = build_tiktoken_encoding(tables)

    @settings(deadline=None, max_examples=25)
    @given(st.lists(st.text()))
    def check(texts):
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )

    check()


def test_very_long_words_match_tiktoken(tables):
    rng = random.Random(2)
    repetitive_texts = [
        " " + "a" * 100_001,
        " " * 5000,
        "=" * 3333,
        "ab" * 4000,
        "語" * 999,
        "0" * 129,
    ]
    assert_matches_tiktoken(
        tables,
        [
            *repetitive_texts,
            "".join(rng.choices("acgt", k=20_000)),
            generate_text(rng, 2000).replace(" ", ""),
        ],
    )


@pytest.mark.parametrize("seed", range(2))
def test_arbitrary_rank_order_matches_tiktoken(tmp_path, monkeypatch, seed):
    # Synthetic vocabulary: longer tokens may rank before their subtokens, or those subtokens may be missing.
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(30)
    )
    monkeypatch.setattr(rank_bpe, "_WINDOW_BYTES", 8)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(300)
    ] + list(map(bytes.decode, tokens))
    assert_matches_tiktoken(
        load_ranks(
            write_rank_file(tmp_path, [*tokens, *(bytes([n]) for n in range(256))])
        ),
        texts,
    )


def test_cache_eviction_does_not_change_encoding(tables, monkeypatch):
    monkeypatch.setattr(rank_bpe, "_REMEMBERED_BYTES", 0)
    tokenizer = RankTokenizer(**tables)
    texts = pa.array([generate_text(random.Random(3), 50)])
    assert tokenizer.encode(texts) == tokenizer.encode(texts)


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="every byte"):
        load_ranks(write_rank_file(tmp_path, [b"a"]))


def test_encode_decode_round_trip(spark, tables):
    rng = random.Random(4)
    rows = [
        (1, generate_text(rng, 90, FRENCH_SYLLABLES)),
        (2, generate_text(rng, 90, RUSSIAN_SYLLABLES)),
        (3, "a<|endoftext|>"),
        *make_edge_case_rows(),
    ]
    encoded_df = encode_by_ranks(documents(spark, rows))
    reference = build_tiktoken_encoding(tables)
    actual = Counter((row.doc_id, *row.token_ids) for row in encoded_df.collect())
    assert actual == Counter(
        (doc_id, *reference.encode_ordinary(text or "")) for doc_id, text in rows
    )
    decoded = Counter(
        (row.doc_id, bytes(row.decoded).decode())
        for row in decode_by_ranks(encoded_df).collect()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, tables):
    rows = [(1, None), (2, []), (3, [None, -1, -7, 0, 2**40]), (4, [-1])]
    decoded_df = decode_by_ranks(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<bigint>")
    )
    assert sorted(decoded_df.collect()) == [
        (1, b""),
        (2, b""),
        (3, tables["spellings"][0].as_py()),
        (4, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_by_ranks(encode_by_ranks(documents(spark, []))).collect() == []
