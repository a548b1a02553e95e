"""Repeatable hash buckets for splitting rows by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, salt: str, buckets: int) -> Column:
    """Bucket of a key: first 8 hex digits of md5('<salt>:<key>') as an integer, mod ``buckets``.

    The bucket depends only on the key's text, never on partitioning, so the
    same key lands in the same bucket on every run and every cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
