"""Hash buckets that split as they fill, for stored tables that are merged by key.

A bucket is named by the first bits of its keys' hash, after a fixed letter. A row
belongs to the longest name on disk that starts its own bits, so a bucket can be
split without touching any other: its rows move to longer names. The size of a
bucket, and with it the work of a small merge, thus stays the same however large
the table grows.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT = "b"
HASH_BITS = 64
BUCKET_ROWS = 1_000_000


class Buckets:
    """The bucket names of a table; the root takes every key that no longer name fits."""

    def __init__(self, names=()):
        self.names = {ROOT, *names}

    @classmethod
    def stored_in(cls, table: DataFrame) -> "Buckets":
        """Those of a stored table, from the names of its folders."""
        found = (re.search(r"/bucket=([^/]+)/", file) for file in table.inputFiles())
        return cls(match.group(1) for match in found if match)

    def holding(self, *key: str) -> Column:
        """The bucket of a row with the columns ``key``; nulls hash like any value."""
        bits = F.concat(F.lit(ROOT), F.lpad(F.bin(F.xxhash64(*key)), HASH_BITS, "0"))
        by_length: dict[int, list[str]] = {}
        for name in self.names:
            by_length.setdefault(len(name), []).append(name)
        starts = {n: F.substring(bits, 1, n) for n in sorted(by_length, reverse=True)}
        return F.coalesce(*[F.when(start.isin(by_length[n]), start) for n, start in starts.items()])

    def split(self, rows: dict[str, int], limit: int) -> "Buckets":
        """The buckets after splitting those with more than ``limit`` of the counted ``rows``.

        Equal keys stay together, so a single key with more rows than that keeps a
        bucket beyond the limit.
        """
        names = set(self.names)
        for name, count in rows.items():
            if count > limit:
                more = min(math.ceil(math.log2(count / limit)), HASH_BITS + len(ROOT) - len(name))
                names |= {name + format(i, f"0{more}b") for i in range(2 ** more)} if more else set()
        return Buckets(names)
