"""Keyed pseudo-random draws that do not depend on partitioning or row order.

A draw is a hash of (seed, salt, key), so the same key always gets the same
number however the data is split across tasks. ``rand()`` would instead
depend on the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Draws use 60 bits of the hash: they fit a signed long and are exact.
DRAW_BITS = 60
DRAW_SCALE = float(1 << DRAW_BITS)


def keyed_draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """A 60-bit non-negative long, uniform over keys, fixed for (seed, salt, key)."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000"))
        for k in keys
    ]
    digest = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1), fixed for (seed, salt, key)."""
    return keyed_draw(seed, salt, *keys).cast("double") / F.lit(DRAW_SCALE)
