import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landtally.llm.bpe import DEFAULT_TOKENIZER_FILE, ByteBpeTokenizer
from landtally.llm.chunked_encoding import (
    split_into_chunks,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from tests.llm.corpus import (
    RUSSIAN_SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "ll",
    "the",
    " the",
    "A",
    "12",
    "!",
    "<",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "é",
    "é",
    "中文",
    "😀",
    "\x00",
    "a" * 30,
    "\U00011f04",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def ours():
    return ByteBpeTokenizer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split_token_ids(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_batch_encoding_matches_reference_and_round_trips(library, ours, texts):
    encoded = ours.encode(pa.array(texts, pa.string()))
    assert split_token_ids(*encoded) == [whole(library, text) for text in texts]
    assert ours.decode(*encoded) == texts


def test_encoding_matches_reference_for_all_tokens_and_low_code_points(library, ours):
    texts = [
        library.decode([token_id, (token_id * 7919) % 50_256])
        for token_id in range(50_256)
    ]
    texts += [
        f"a{char}1 {char}{char} {char}!{char}\n" for char in map(chr, range(0x600))
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert split_token_ids(*ours.encode(pa.array(texts))) == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 9))
def test_boundary_repair_matches_unchunked_encoding(library, ours, texts, chunk_size):
    texts = [text for text in texts if text] or ["text"]
    chunks = [
        [text[start : start + chunk_size] for start in range(0, len(text), chunk_size)]
        for text in texts
    ]
    repaired = repair_chunk_boundaries(
        ours,
        *ours.encode(pa.array(sum(chunks, []))),
        np.array([len(text_chunks) for text_chunks in chunks]),
    )
    assert split_token_ids(*repaired) == [whole(library, text) for text in texts]


def test_chunking_is_independent_of_passage_offset():
    rng = random.Random(1)
    passage = generate_text(rng, 3000, RUSSIAN_SYLLABLES)
    chunks = split_into_chunks(
        pa.array([passage, None, f"{generate_text(rng, 17)} {passage} end", passage]),
        128,
    )
    original, _, shifted, duplicate = (
        chunks.hashes[chunks.owner == text_idx].tolist() for text_idx in range(4)
    )
    assert (
        len(original) > 100
        and len(set(original) - set(shifted)) <= 3
        and duplicate == original
    )
    assert all(
        part.tobytes().decode() for part in np.split(chunks.data, chunks.cuts[1:-1])
    )


@pytest.mark.parametrize("chunk_bytes", [32, 256])
def test_document_encoding_matches_reference_and_round_trips(
    spark, as_if_huge, configure, library, chunk_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    passage = generate_text(rng, 300) + "".join(rng.choices(TEXT_FRAGMENTS, k=400))
    rows = [
        (
            n,
            generate_text(rng, n)
            + passage * (n % 3)
            + generate_text(rng, 50, RUSSIAN_SYLLABLES),
        )
        for n in range(40)
    ]
    rows += (
        [(77, passage)] * 4
        + [(None, passage), (77, "same id, other text")]
        + make_edge_case_rows()
    )
    encoded_df = encode_documents(
        documents(spark, rows), chunk_bytes=chunk_bytes
    ).cache()
    actual = Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
    assert actual == Counter(
        (doc_id, tuple(whole(library, text))) for doc_id, text in rows
    )
    assert Counter(map(tuple, decode_documents(encoded_df).collect())) == Counter(
        (n, text or "") for n, text in rows
    )


def test_handles_empty_input_and_invalid_token_ids(spark):
    assert encode_documents(documents(spark, [])).collect() == []
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (1L, NULL), (2L, array(NULL, -1, 64, 999999, 127)) AS t(doc_id, token_ids)"
    )
    assert dict(decode_documents(invalid_df).collect()) == {1: "", 2: "a�"}


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        ByteBpeTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )
