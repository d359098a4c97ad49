import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from landtally.llm.bpe import DEFAULT_TOKENIZER_FILE
from landtally.llm.training_order import permute, read_sequences, write_training_shards
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

END = 50_256
SMALL_SETTINGS = {"sequence_length": 64, "shard_sequences": 500}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_assigns_unique_slots(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_different_keys_produce_uncorrelated_permutations():
    sequence_ids = np.arange(20_000)
    slots_a = permute(sequence_ids, len(sequence_ids), "one")
    slots_b = permute(sequence_ids, len(sequence_ids), "other")
    assert (
        np.abs(
            np.corrcoef([sequence_ids, slots_a, slots_b, np.roll(slots_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert (permute(sequence_ids[5:9], len(sequence_ids), "one") == slots_a[5:9]).all()


def test_shards_contain_all_documents_regardless_of_partitioning(
    spark, tmp_path, request
):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(1, 200))) for n in range(150)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "first")
    index = sorted(
        write_training_shards(
            documents(spark, rows), output_dir, **SMALL_SETTINGS
        ).collect()
    )
    sequences = list(read_sequences(output_dir))
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row, sequence in zip(index[::37], sequences[::37]):
        stored_bytes = (tmp_path / "first" / row.shard).read_bytes()[row.byte_offset :][
            :128
        ]
        assert (
            stored_bytes == sequence.tobytes()
            and hashlib.sha256(stored_bytes).hexdigest() == row.sha256
        )

    unshuffled_index = sorted(index, key=lambda row: row.sequence_id)
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    ).tolist()
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    doc_offsets = (
        spark.read.parquet(f"{output_dir}/documents.parquet")
        .orderBy("first_token")
        .collect()
    )
    texts = dict(rows)
    assert len(doc_offsets) == len(texts) and unshuffled_index != index
    assert token_stream == [
        token_id
        for row in doc_offsets
        for token_id in (*reference_tokenizer.encode(texts[row.doc_id] or "").ids, END)
    ]
    assert all(
        row.doc_id in unshuffled_index[row.first_token // 64].doc_ids
        for row in doc_offsets
    )

    for slot in (499, 500, 777, len(sequences)):
        assert [s.tolist() for s in read_sequences(output_dir, slot)] == [
            s.tolist() for s in sequences[slot:]
        ]

    request.getfixturevalue("as_if_huge")
    rerun_uri = (tmp_path / "again").as_uri()
    assert (
        sorted(
            write_training_shards(
                documents(spark, rows[::-1]).repartition(5), rerun_uri, **SMALL_SETTINGS
            ).collect()
        )
        == index
    )
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, rows), output_dir)


def test_shards_per_task_changes_task_count_but_not_shard_contents(spark, tmp_path):
    rng = random.Random(2)
    corpus_df = documents(spark, [(n, generate_text(rng, 50)) for n in range(40)])
    indexes, shards, task_counts = {}, {}, {}
    for shards_per_task in (1, 4):
        output_dir, options = tmp_path / str(shards_per_task), {
            "sequence_length": 16,
            "shard_sequences": 9,
            "shards_per_task": shards_per_task,
        }
        indexes[shards_per_task] = sorted(
            write_training_shards(corpus_df, str(output_dir), **options).collect()
        )
        shards[shards_per_task] = {
            file.name: file.read_bytes() for file in output_dir.glob("shard-*")
        }
        task_counts[shards_per_task] = len(
            list(output_dir.glob("sequences.parquet/part-*"))
        )
    assert indexes[1] == indexes[4] and shards[1] == shards[4]
    assert task_counts == {1: len(shards[1]), 4: -(-len(shards[1]) // 4)}


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_training_shards(documents(spark, []), str(tmp_path)).collect() == []
    assert list(read_sequences(str(tmp_path))) == []
