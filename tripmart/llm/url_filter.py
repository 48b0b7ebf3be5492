"""URL filtering using a small set of site-level rules and an arbitrarily large URL blocklist.

The blocklist is loaded into a size-bounded blocked Bloom filter, which is broadcast. Only pages
that match the filter are shuffled for an exact join against the blocklist, which removes the false
positives. Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    shiftright,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tripmart.operators.skew import plan_salting
from tripmart.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Each block is one cache line of eight words, and a URL sets one bit per word.
BLOCK_WORDS = 8
WORD_BITS = 64

# Cap the filter at 64 MB. A larger blocklist causes more false positives, but no false negatives.
MAX_BLOCKS = 1 << 20

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|$)"


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs with the prefix ``path`` on ``host`` or any of its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, with one row in ``blocks`` per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, urls: DataFrame, bits_per_url: float) -> "BlockedBloomFilter":
        """Build a filter from a materialized DataFrame of ``canonical`` URLs."""
        required_blocks = math.ceil(
            urls.count() * bits_per_url / (BLOCK_WORDS * WORD_BITS)
        )
        size = min(max(required_blocks, 1), MAX_BLOCKS)
        url = col("canonical")
        words = array(*map(bit_or, _bits(url))).alias("words")
        return cls(
            materialize(
                urls.groupBy(_bloom_block_index(url, size).alias("block")).agg(words)
            ),
            size,
        )

    def probed(self, urls: DataFrame) -> DataFrame:
        """Add an ``is_possible`` membership flag, probing one block per ``canonical`` URL."""
        url = col("canonical")
        blocks = broadcast(self.blocks)
        joined = urls.join(
            blocks, _bloom_block_index(url, self.size) == col("block"), "left"
        )
        bit_checks = [
            get("words", i).bitwiseAND(mask) != 0 for i, mask in enumerate(_bits(url))
        ]
        is_candidate = (
            url.isNotNull() & col("block").isNotNull() & reduce(and_, bit_checks)
        )
        return joined.select(*urls.columns, is_candidate.alias("is_possible"))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or "" if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(_url_component(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or "" if the URL has no ``://``."""
    return _url_component(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form. Return null if it is null or has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, trailing slashes and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    parameters = F.filter(
        split(_url_component(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(url_host(url) != "", concat_ws("?", base_url, query))


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``url`` per line from text files. The scheme is optional; ``#`` starts a comment."""
    entry = regexp_extract("value", r"^\s*([^\s#]*)", 1)
    has_scheme = entry.rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    url = when(has_scheme, entry).otherwise(concat(lit("http://"), entry))
    return spark.read.text(path).where(entry != "").select(url.alias("url"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` per input row.
    The longest matching rule applies; ties prefer the longer host, then a blocking rule. If no rule
    matches, a page is blocked when its canonical URL matches that of a ``url`` in ``blocklist``.
    URLs that are null or lack ``://`` match neither a rule nor the blocklist and are allowed.
    """
    canonical = canonical_url(col("url")).alias("canonical")
    blocked_urls = materialize(blocklist.select(canonical).distinct()).dropna()
    parsed_urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        canonical,
    )
    probed = materialize(
        BlockedBloomFilter.of(blocked_urls, bits_per_url).probed(parsed_urls)
    )
    verified_hits = _verify_bloom_hits(probed.where("is_possible"), blocked_urls)
    bloom_misses = probed.where(~col("is_possible")).withColumn("listed", lit(False))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return (
        bloom_misses.unionByName(verified_hits)
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            coalesce("fit.verdict", blocklist_verdict).alias("verdict"),
            "listed",
        )
    )


def _verify_bloom_hits(hits: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Join Bloom filter hits against the blocklist to add an exact ``listed`` flag.

    To handle skew, hits on hot URLs are salted and their blocklist entries are replicated per salt.
    """
    url_hash = xxhash64("canonical")
    salting = plan_salting(hits.select(url_hash.alias("draw")), ["draw"])["draw"]
    num_salts = when(url_hash.isin(salting.hot), salting.lanes).otherwise(1)
    entries = blocked_urls.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    entries = entries.withColumn("listed", lit(True)).hint("shuffle_hash")
    salted = hits.withColumn("lane", pmod(F.hash("page_id"), num_salts))
    return (
        salted.join(entries, ["canonical", "lane"], "left")
        .fillna(False, "listed")
        .drop("lane")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    matches = []
    for verdict, host, path in sorted(rules, key=_precedence, reverse=True):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        decision = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        matches.append(when(host_matches & col("path").startswith(path), decision))
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK


def _url_component(url: Column, group: int) -> Column:
    """Extract the host (group 1), path (group 2) or query string (group 3)."""
    component = regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
    return coalesce(component, lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _bloom_block_index(url: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(url), lit(num_blocks))


def _bits(url: Column) -> list[Column]:
    """Return a single-bit mask per block word, each derived from six bits of one URL hash."""
    url_hash = xxhash64(lit("bits"), url)
    one = lit(1).cast("long")
    shifts = [
        shiftright(url_hash, 6 * i).bitwiseAND(WORD_BITS - 1)
        for i in range(BLOCK_WORDS)
    ]
    return [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
