"""Allow or block URLs: path rules first, then a list of blocked hosts.

The host list is held in a cascade of Bloom filters. Level 1 encodes the
listed hosts; level 2 the unlisted hosts that level 1 wrongly accepts; level 3
the listed hosts that level 2 wrongly accepts; and so on until no error is
left over the complete set of hosts. Membership is then exact for every host
of that set, and a page is judged by bit tests alone, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.text import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# At most this many keys share one cascade, so one broadcast stays under
# about 70 MB; more keys are split by hash and judged slice by slice.
KEYS_PER_CASCADE = 1 << 25


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains and a path prefix, as in ``example.org/es/``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(text, URL_PARTS, 1), UPPER, LOWER),
        "path": F.regexp_extract(text, URL_PARTS, 2)})


def _first_match(rules: Sequence[Rule], value) -> Column:
    """The value of the longest rule that fits host and path, else null."""
    found = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                    & F.col("path").startswith(r.path), F.lit(value(r)))
             for r in sorted(rules, key=lambda r: (-len(r.pattern), -len(r.host)))]
    return F.coalesce(*found, F.lit(None).cast("string"))


@dataclass(frozen=True)
class Level:
    bits: np.ndarray
    size: int
    hashes: int

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for i in range(self.hashes):
            at = (first + np.uint64(i) * second) % np.uint64(self.size)
            found &= (self.bits[(at >> np.uint64(6)).astype(np.int64)]
                      >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found


def _hashes(key: str, level: int) -> list[Column]:
    """Two non-negative hashes of the key that are new at each level."""
    return [F.shiftrightunsigned(F.xxhash64(F.lit(2 * level + i), F.col(key)), 8) for i in (0, 1)]


def _encode(keys: DataFrame, key: str, level: int, count: int, rate: float) -> Level:
    """A Bloom filter of the keys; each word of bits is merged on the executors."""
    hashes = max(1, round(-math.log2(rate)))
    size = 64 * max(1, math.ceil(count * -math.log(rate) / math.log(2) ** 2 / 64))
    first, second = _hashes(key, level)
    at = keys.select(F.explode(F.transform(
        F.array(*[F.lit(i) for i in range(hashes)]),
        lambda i: (first + i * second) % F.lit(size))).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(size // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return Level(bits, size, hashes)


class Cascade:
    """Exact membership of a fixed set of keys, by alternating Bloom filters."""

    def __init__(self, levels: list[Level], spark: SparkSession, first: int = 0) -> None:
        self._numbers = range(first, first + len(levels))
        self._levels = spark.sparkContext.broadcast(levels)

    def contains(self, key: str) -> Column:
        """Whether the key column is listed; exact for every key of the universe."""
        if not self._numbers:
            return F.lit(False)
        levels = self._levels

        @F.pandas_udf("boolean")
        def listed(*hashes: pd.Series) -> pd.Series:
            columns = [h.to_numpy(np.int64).view(np.uint64) for h in hashes]
            answer = np.zeros(len(columns[0]), bool)
            passing = np.ones(len(columns[0]), bool)
            for i, level in enumerate(levels.value):
                # passing a level points to the class of keys that it encodes
                passing &= level.holds(columns[2 * i], columns[2 * i + 1])
                answer[passing] = i % 2 == 0
            return pd.Series(answer)

        return listed(*[h for level in self._numbers for h in _hashes(key, level)])


def build_cascade(keys: DataFrame, key: str = "key", listed: str = "listed") -> Cascade:
    """Encode which keys of the complete universe are listed.

    ``keys`` has one row per distinct key and a boolean ``listed``. Rows with
    equal keys are harmless; a universe without listed keys gives an empty
    cascade that contains nothing.
    """
    spark = keys.sparkSession
    number = {bool(r[0]): r[1] for r in keys.groupBy(listed).count().collect()}
    current, other = keys.where(F.col(listed)), keys.where(~F.col(listed))
    count, others = number.get(True, 0), number.get(False, 0)
    levels: list[Level] = []
    while count:
        # the first level is strict enough to leave about as many errors as keys
        rate = 0.5 if levels else min(0.5, max(count / max(others, 1), 1e-6))
        level = _encode(current, key, len(levels), count, rate)
        errors = stored(other.where(Cascade([level], spark, len(levels)).contains(key)), "url-cascade")
        levels.append(level)
        current, other, count, others = errors, current, errors.count(), count
    return Cascade(levels, spark)


def listed_hosts(hosts: DataFrame, terms: Sequence[str], host: str = "host") -> DataFrame:
    """Mark the hosts of which a name part, between dots and hyphens, is a blocked term."""
    parts = F.split(F.col(host), r"[.\-]")
    return hosts.select(F.col(host).alias("key"),
                        F.arrays_overlap(parts, F.array(*[F.lit(t) for t in terms])).alias("listed"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], keys: DataFrame,
               keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """Return page_id, host, path, rule and verdict (``allow`` or ``block``) per page.

    ``keys`` is the host universe (``key``, ``listed``) and must hold every host
    of the pages. The longest fitting rule decides; without one, a listed host
    is blocked. A null URL, or one without ``://``, has an empty host and path,
    fits no rule and is allowed unless the empty host is listed. Repeated pages
    give repeated rows; other columns of ``pages`` are not read.
    """
    judged = with_url_parts(pages.select("page_id", "url")).select(
        "page_id", "host", "path", _first_match(rules, lambda r: r.pattern).alias("rule"),
        _first_match(rules, lambda r: r.verdict).alias("ruled"))
    slices = max(1, math.ceil(keys.count() / keys_per_cascade))
    slice_of = lambda key: F.pmod(F.xxhash64(F.col(key)), F.lit(slices))
    parts = []
    for i in range(slices):
        cascade = build_cascade(keys.where(slice_of("key") == i) if slices > 1 else keys)
        rows = judged.where(slice_of("host") == i) if slices > 1 else judged
        parts.append(rows.withColumn("listed", cascade.contains("host")))
    return reduce(DataFrame.union, parts).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
