"""Allow and block rules on URLs, looked up through a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obitus.llm.stages import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of the filter per listed URL, and the most 64-bit blocks it may have
#: (8 MB).  A longer list gives more false hits, which the join removes.
BITS_PER_URL = 16
MAX_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_filter(keys: DataFrame, blocks: int) -> Column:
    """Blocked Bloom filter over the strings in column ``key``, as a scalar
    array of 64-bit blocks; each key sets up to four bits of one block."""
    marks = keys.select(_block("key", blocks).alias("block"), _bits("key").alias("bits"))
    unset = keys.sparkSession.range(blocks).select(F.col("id").cast("int"), F.lit(0).cast("long"))
    merged = marks.union(unset).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    ordered = merged.agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
    return ordered.select("blocks.bits").scalar()


def may_hold(bloom: Column, key: Column, blocks: int) -> Column:
    """False only if ``key`` is surely not in the filter."""
    return F.get(bloom, _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)


def _block(key, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key) -> Column:
    bits = F.lit(0).cast("long")
    for shift in (30, 36, 42, 48):
        at = F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return bits


def _labels(host: str) -> Column:
    """Number of labels of a host name."""
    return F.length(host) - F.length(F.replace(F.col(host), F.lit("."), F.lit(""))) + 1


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Apply the most specific rule to each URL.

    ``rules`` has strings ``host``, ``path`` and ``verdict``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's path.
    The longest rule (host and path together) wins, then the longer host, then
    the verdict later in the alphabet, so ``block`` goes before ``allow``.

    Each URL's possible rules (its host's suffixes with the starts of its path,
    in the sizes that listed rules have) pass a Bloom filter of the listed ones,
    and those left are looked up by an exact hash join.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict`` (``default`` if none fits).  A null URL
    or one without ``://`` has empty host and path, which no rule fits.  Rules
    that can fit no URL are left out: those with a null column, an empty host or
    one with a slash, or a path that starts with anything but a slash.  Other
    columns are ignored.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    fitting = "host != '' and instr(host, '/') = 0 and (path = '' or startswith(path, '/')) and verdict is not null"
    listed = stored(
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").filter(fitting)
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict",
                F.struct(_labels("host").alias("labels"), F.length("path").alias("start")).alias("shape")),
        "rules",
    )
    blocks = min(MAX_BLOCKS, listed.count() * BITS_PER_URL // 64 + 1)
    shapes = listed.agg(F.collect_set("shape")).scalar()
    in_reach = lambda shape: (shape.labels <= F.col("labels")) & (shape.start <= F.length("path"))
    possible = (
        urls.select("host", "path").filter("host != ''").distinct()
        .withColumns({"labels": _labels("host"), "shapes": shapes})
        .select("host", "path", F.explode(F.filter("shapes", in_reach)).alias("shape"))
        .withColumn("key", F.concat(F.expr("substring_index(host, '.', -shape.labels)"), F.left("path", F.col("shape.start"))))
        .filter(may_hold(bloom_filter(listed, blocks), F.col("key"), blocks))
        .select("host", "path", "key")
    )
    best = F.max(F.struct(F.length("key"), "host_length", "verdict", "key"))
    judged = possible.join(listed, "key").groupBy("host", "path").agg(best.alias("best"))
    return urls.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
