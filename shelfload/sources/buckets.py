"""Merge changes into a published table without a full rewrite.

The target table is hash-bucketed by key, and a merge reads and rewrites only the buckets that
contain incoming keys. The bucket count scales with table size in powers of two: a small table
has one bucket, and a growing table is fully rewritten each time it doubles in size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import column, estimated_bytes
from shelfload.sources.namespace import Namespace, TableVersion

BUCKET_BYTES = 256 << 20


class AffectedBuckets:
    """The buckets of table ``name`` that the keys in ``incoming_df`` hash to. ``rows`` holds their existing rows.

    A table that does not exist yet is treated as empty, with the schema of ``incoming_df``.
    """

    def __init__(
        self, target: Namespace, name: str, incoming_df: DataFrame, key: Sequence[str]
    ) -> None:
        current_version = target.versions().get(
            name, TableVersion(name, incoming_df.schema)
        )
        self.rows = target.scan(current_version)
        self._target = target
        self._n_buckets = max(
            current_version.n_buckets,
            1 << (estimated_bytes(self.rows) // BUCKET_BYTES).bit_length(),
        )
        self._key = ",".join(key)
        self._bucket = F.pmod(
            F.xxhash64(*[column(key_col).cast("string") for key_col in key]),
            F.lit(self._n_buckets),
        )
        self._untouched = TableVersion(name, current_version.schema)
        if (current_version.n_buckets, current_version.bucket_key) == (
            self._n_buckets,
            self._key,
        ):
            bucket_ids = [
                bucket_id
                for (bucket_id,) in incoming_df.select(self._bucket)
                .distinct()
                .collect()
            ]
            affected_buckets, self._untouched = current_version.split(bucket_ids)
            self.rows = target.scan(affected_buckets)

    def draft(self, merged_df: DataFrame) -> TableVersion:
        """Draft a full table version in which ``merged_df`` replaces ``rows``.

        ``merged_df`` must only contain keys from ``rows`` or the incoming data.
        """
        name = self._untouched.name
        if self._n_buckets == 1:
            return self._target.draft(name, merged_df)
        # Rebalance to keep the file count per bucket low while still splitting buckets skewed by a hot key.
        bucketed_df = merged_df.withColumn("_bucket", self._bucket).hint(
            "rebalance", "_bucket"
        )
        new_version = self._target.draft(
            name, bucketed_df, partition_by="_bucket"
        ).without_partition_column()
        return replace(
            new_version, n_buckets=self._n_buckets, bucket_key=self._key
        ).added_to(self._untouched)
