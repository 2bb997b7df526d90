"""Random batches for a small keyed table and a reference merge implementation."""

import random

from pyspark.sql.types import IntegerType, StructField, StructType

SCHEMA = StructType(
    [StructField(n, IntegerType()) for n in ("id", "line", "shelf", "amount")]
)
KEYS = ("id", "line")


def random_batches(seed, key_determines_partition):
    rng = random.Random(seed)
    keys = [(id_, line) for id_ in (None, 1, 2, 3, 4) for line in (None, 1, 2)]
    return [
        [
            (
                *key,
                key[0] if key_determines_partition else rng.choice([None, *range(6)]),
                amount,
            )
            for key in rng.sample(keys, batch_size)
            for amount in [rng.choice([None, *range(9)])]
        ]
        for batch_size in (10, 0, 3, 8)
    ]


def reference_merge(batches, null_safe):
    merged_rows = []
    for batch in batches:
        upsert_keys = {row[:2] for row in batch if null_safe or None not in row[:2]}
        merged_rows = [row for row in merged_rows if row[:2] not in upsert_keys] + batch
    return merged_rows
