"""Shards against the rules for them: whole, level, and stable when they grow."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from lexforge.llm import sharding
from tests.llm.documents import frame, odd_rows, table_rows


@pytest.fixture
def slot_map(spark, tmp_path):
    path = str(tmp_path / "map")
    sharding.create_map(spark, path)
    return path


@pytest.mark.parametrize("source", ["odd rows", "odd", "sf0.01", "empty"])
def test_every_row_has_one_place(spark, data_root, slot_map, source):
    rows = {"odd rows": odd_rows, "empty": list}.get(source, lambda: table_rows(f"{data_root}/{source}"))()
    got = sharding.shard_records(frame(spark, rows), slot_map).collect()
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    places, bytes_, slots = defaultdict(list), Counter({s: 0 for s in range(8)}), Counter()
    for r in got:
        places[r.shard].append(r.place)
        bytes_[r.shard] += r.size
        slots[r.virtual_slot] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(bytes_.values()) - min(bytes_.values()) <= max(slots.values(), default=0)


def test_many_rows_with_one_id_are_level(spark, slot_map):
    rows = [(7, f"text {i}") for i in range(3000)] + [(None, f"other {i}") for i in range(3000)] + [(i, "same") for i in range(3000)]
    counts = Counter(r.shard for r in sharding.shard_records(frame(spark, rows), slot_map).collect())
    assert len(counts) == 8 and max(counts.values()) < 1.02 * min(counts.values())


def test_growing_moves_little_and_only_what_it_must(spark, data_root, slot_map):
    docs = frame(spark, table_rows(f"{data_root}/sf0.01"))
    sharding.shard_records(docs, slot_map, 8)
    before = {r.slot: (r.version, r.shard) for r in sharding.current_map(spark, slot_map).collect()}
    sharding.shard_records(docs, slot_map, 9)
    after = sharding.current_map(spark, slot_map).collect()
    assert len(before) == len(after) == sharding.SLOTS
    assert {v for v, _ in before.values()} == {1} and {r.version for r in after} == {2}
    total, moved, shards = sum(r.bytes for r in after), 0, Counter()
    for r in after:
        shards[r.shard] += r.bytes
        if r.shard != before[r.slot][1]:
            moved += r.bytes
    assert set(shards) == set(range(9)) and max(shards.values()) < 1.02 * total / 9
    assert moved < 1.1 * total / 9


def test_shards_are_added_to_whole_rows(spark, slot_map):
    docs = frame(spark, odd_rows()).withColumnRenamed("rank", "shard")
    places = sharding.shard_records(docs, slot_map)
    found = sharding.with_shards(docs, sharding.current_map(spark, slot_map))
    assert sorted(found.columns) == sorted(docs.columns)
    assert Counter(r[0] for r in found.select("shard").collect()) == Counter(r[0] for r in places.select("shard").collect())


def test_a_shard_less(spark):
    slots = spark.createDataFrame([(i, 10, i % 4) for i in range(40)], "slot int, bytes long, shard int")
    got = sharding.levelled(slots, 2).collect()
    assert Counter(r.shard for r in got) == {0: 20, 1: 20}
    assert all(r.shard == r.slot % 4 for r in got if r.slot % 4 < 2)
