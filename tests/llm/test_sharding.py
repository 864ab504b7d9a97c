import zlib
from collections import Counter
from math import ceil, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, create_map, lit, md5

from barloom.llm.queries import shuffled_shards
from barloom.llm.sharding import assign_shards, permute_index, write_shards
from barloom.plans.session import session_settings
from tests.llm.helpers import documents, load_sample_texts, sorted_tuples


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 64, 993, 10_001])
def test_cycle_walking_produces_permutation(spark, count):
    permuted = (
        spark.range(count).select(permute_index(col("id"), count, seed=7)).collect()
    )
    assert sorted(index for (index,) in permuted) == list(range(count))


def test_job_assigns_balanced_contiguous_shards_uncorrelated_with_ids(spark, data_dir):
    texts = load_sample_texts(data_dir)
    rows = shuffled_shards(spark, data_dir).collect()
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(p, 24) for p in range(len(texts))
    ]
    assert (
        abs(np.corrcoef([(row.doc_id, row.slot) for row in rows], rowvar=False)[0, 1])
        < 0.15
    )


def reference_position(index, count, seed):
    width = ceil(sqrt(count))
    height = ceil(count / width)
    while True:
        for round_number in range(8):
            left, right, round_hash = *divmod(index, height), 42
            for part in (seed, round_number, right):
                round_hash = xxhash.xxh64_intdigest(
                    part.to_bytes(8, "little"), round_hash
                )
            index = (
                right * width + (left + round_hash - (round_hash >> 63 << 64)) % width
            )
        if index < count:
            return index


def test_job_matches_reference_feistel_permutation_with_null_texts(spark, tmp_path):
    docs = documents(spark, [(3 * n, None) for n in range(103)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = shuffled_shards(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32", "slot", "shard"
    )
    assert sorted_tuples(actual) == sorted_tuples(
        [(3 * n, 8, 0, *divmod(reference_position(n, 103, 0), 24)) for n in range(103)]
    )


def test_rows_differing_only_in_map_column_get_order_independent_slots(spark):
    def get_assignments(*range_args):
        df = spark.range(*range_args, numPartitions=1).selectExpr(
            "1 AS doc_id", "map(0, id) AS tags"
        )
        return sorted_tuples(assign_shards(df, 3))

    assert get_assignments(0, 9, 1) == get_assignments(8, -1, -1)


def test_shard_assignment_depends_only_on_rows_and_seed(spark):
    edge_cases = [
        (None, "a"),
        (None, None),
        (None, None),
        *[(5, "same")] * 100,
        (6, "x" * 1_000_000),
    ]
    docs = documents(
        spark, [*edge_cases, *((n // 2, str(n)) for n in range(200))]
    ).withColumns(
        {"shard": lit("old"), "row": lit(1), "a.b": create_map(lit(1), lit(2))}
    )

    def get_assignments(df, seed):
        return sorted_tuples(
            assign_shards(df, 7, seed).select("doc_id", md5("text"), "shard", "slot")
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned = get_assignments(docs.repartition(5), seed=0)
    assert (
        repartitioned
        == get_assignments(docs.coalesce(1), seed=0)
        != get_assignments(docs, seed=1)
    )
    assert sorted(slot * 7 + shard for *_, shard, slot in repartitioned) == list(
        range(304)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(documents(spark, [(n, "") for n in range(50)]), 4)
    write_shards(sharded, str(tmp_path / "out"))
    slots_by_shard = [
        pq.read_table(tmp_path / f"out/shard={n}")["slot"].to_pylist() for n in range(4)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert Counter(map(len, slots_by_shard)) == {13: 2, 12: 2}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
