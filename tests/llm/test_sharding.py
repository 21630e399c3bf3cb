import random
from collections import defaultdict
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import create_df, get_physical_plan
from trailhouse.llm.sharding import assign_shards


def compute_min_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(num_groups: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[num_groups]
        return min(
            max(
                min_capacity(split, num_parts - 1),
                prefix_sums[num_groups] - prefix_sums[split],
            )
            for split in range(num_groups + 1)
        )

    return min_capacity(len(sizes), num_shards)


def group_by_shard(rows: list) -> list[list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return list(shards.values())


RNG = random.Random(0)
GROUPS = {
    "even": [[1]] * 25,
    "uneven": [
        [int(RNG.paretovariate(0.9) * 10)] * RNG.randint(1, 3) for _ in range(150)
    ],
    "mild": [[RNG.randint(1, 100)] for _ in range(200)],
    "a third in one group": [
        [9] * 100 if group_id == 70 else [RNG.randint(1, 20)] for group_id in range(200)
    ],
    "fewer groups than shards": [[5], [1, 1], [7]],
}


@pytest.mark.parametrize("case", GROUPS)
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, tiny_batches, case
):
    members = [
        (group_id, size)
        for group_id, sizes in enumerate(GROUPS[case])
        for size in sizes
    ]
    rows = [(doc_id, *member) for doc_id, member in enumerate(members)]
    df = create_df(
        spark,
        {"doc_id": "bigint", "kin": "int", "bytes": "int"},
        RNG.sample(rows, len(rows)),
    )
    shards = group_by_shard(
        assign_shards(df, 12, col("kin"), col("bytes"), page_rows=3).collect()
    )

    assert [row[:3] for shard in shards for row in shard] == rows
    assert all(
        shard[-1].kin != next_shard[0].kin
        for shard, next_shard in zip(shards, shards[1:])
    )
    assert max(
        sum(row.bytes for row in shard) for shard in shards
    ) == compute_min_capacity(list(map(sum, GROUPS[case])), 12)
    assert case == "uneven" or len(shards) == min(12, len(GROUPS[case]))


def test_edge_case_rows_get_unique_slots_and_identical_texts_are_colocated(
    odd_docs, no_docs
):
    sharded_df = assign_shards(odd_docs, 5)
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    rows = [row for shard in group_by_shard(sharded_df.collect()) for row in shard]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.size, row["odd.name"]) for row in rows} == {
        ("own size", "own odd.name")
    }
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert assign_shards(no_docs, 5).collect() == []
