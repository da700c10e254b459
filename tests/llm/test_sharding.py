from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from chatpulse.llm import sharding
from chatpulse.llm.sharding import balanced_shards


def made_up_docs() -> list[tuple]:
    rng = random.Random(2)
    texts = [None, "", "é", *["copied text " * rng.randrange(1, 30) for _ in range(20)]]
    texts += ["x " * int(rng.paretovariate(1.2) * 20) + str(i) for i in range(3000)]
    texts += ["a very common text"] * 1500 + ["copied text " * 5] * 4
    return [(i, t, i) for i, t in enumerate(texts)]


def test_shards_are_even_and_keep_copies_together(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string, shard int")
    rows = balanced_shards(frame, shards=8).collect()
    texts = {d: t or "" for d, t, _ in docs}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        body = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(body) + 16, crc32(body), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(len(shards) == 1 for text, shards in homes.items() if text != "a very common text")


def test_a_group_that_fits_in_a_shard_stays_whole(spark):
    """Copies that take most of a shard's rows or bytes stay together, and sizes stay even."""
    rng = random.Random(3)
    texts = [f"{i} " + "y" * rng.randrange(200) for i in range(4000)]
    texts += ["short"] * 900 + ["z" * 340] * 250
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes, homes = defaultdict(int), defaultdict(set)
    for r in balanced_shards(frame, shards=5).collect():
        sizes[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    assert max(sizes.values()) < 1.03 * min(sizes.values())


def test_tokens_are_even_in_all_scripts(spark):
    rng = random.Random(6)
    # As many bytes in each text, but one token or hundreds of them.
    texts = ["é" * 10 + "\t" * 580 if rng.random() < 0.9 else rng.choice(["語" * 200, "a\n" * 300]) for _ in range(400)]
    docs = [(i, f"{i:03d}\n{t}") for i, t in enumerate(texts)]
    tokens = {i: 1 + (200 if "語" in t else 300 if "a" in t else 1) for i, t in docs}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    counted = frame.select("doc_id", F.regexp_count("text", F.lit(sharding.TOKEN)).alias("n")).collect()
    assert {r.doc_id: r.n for r in counted} == tokens
    sums = defaultdict(int)
    for r in balanced_shards(frame, shards=4).collect():
        sums[r.shard] += tokens[r.doc_id]
    assert max(sums.values()) < 1.15 * min(sums.values())


def test_no_documents(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
