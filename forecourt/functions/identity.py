"""Deterministic ids and hash buckets derived from row content, so task retries are idempotent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName, to_column


def stable_id(namespace: str, key: ColumnOrName) -> Column:
    """Return a name-based (version 3) UUID that is unique to the key within a namespace."""
    digest = F.md5(F.concat(F.lit(f"{namespace}/"), to_column(key).cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def hash_bucket(key: ColumnOrName) -> Column:
    """Return a bucket from 0 to 99: the first 8 hex digits of the key's MD5, modulo 100."""
    hash_prefix = F.substring(F.md5(to_column(key).cast("string")), 1, 8)
    return (F.conv(hash_prefix, 16, 10).cast("bigint") % 100).cast("int")
