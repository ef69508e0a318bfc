"""Test singleton detection against a brute-force count of signature blocks."""

from collections import Counter

import numpy as np

from tests.support import create_df
from tierwatch.llm import sieve
from tierwatch.llm.arrays import mix64


def test_only_items_with_no_shared_block_are_singletons(either_spark, monkeypatch):
    monkeypatch.setattr(sieve, "_ENTRIES_PER_SHARD", 50)
    blocks = np.random.default_rng(1).integers(0, 1000, (200, 2), np.uint32)
    items = list(
        zip(mix64(np.arange(200)).view(np.int64).tolist(), blocks, strict=True)
    )
    items += items[:1] * 30 + items[1:2]
    counts = Counter(block for _, sig in items for block in enumerate(sig))
    colliding = [
        key for key, sig in items if max(counts[block] for block in enumerate(sig)) > 1
    ]
    signature_rows = [(key, sig.tobytes()) for key, sig in items]
    df = create_df(
        either_spark, "id long, signature binary", signature_rows
    ).repartition(5)

    singletons, candidates = sieve.split_singletons(df, 2)

    assert sorted(row.id for row in candidates.collect()) == sorted(colliding)
    assert sorted(row.id for row in singletons.collect()) == sorted(
        dict(items).keys() - set(colliding)
    )
