"""Judging web addresses by a list of hosts and paths to allow or block.

The listed addresses go into a blocked Bloom filter. Each url's possible list
entries are probed in it, and only the hits take part in the exact hash join,
which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_few, join_spread
from offerlake.llm.line_duplicates import UPPER

PROBES = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    """The bits of a key within the 64 of its block."""
    bits = F.xxhash64(F.lit(1), key)
    mask = F.lit(0).cast("long")
    for probe in range(PROBES):
        # Spark shifts a long by the low six bits of the distance.
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * probe).bitwiseAND(63).cast("int")))
    return mask


def _parents(host: Column, most_labels: int) -> Column:
    """The host and every domain above it, of those with at most ``most_labels`` labels."""
    labels = F.split(F.substring_index(host, ".", -most_labels), r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda start: F.array_join(F.slice(labels, start, F.size(labels)), "."),
    )


def _prefixes(path: Column, most_slashes: int) -> Column:
    """Every start of the path that ends in one of its first slashes, and the whole path."""
    folders = F.transform(
        F.sequence(F.lit(1), F.lit(max(most_slashes, 1))),
        lambda end: F.concat(F.call_function("substring_index", path, F.lit("/"), end), F.lit("/")),
    )
    return F.array_distinct(F.array_append(F.filter(folders, lambda folder: path.startswith(folder)), path))


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", default: str = "allow", max_blocks: int = 1 << 18) -> DataFrame:
    """The verdict of the most specific list entry on every page's url.

    ``listed`` has ``host``, ``path`` and ``verdict``. An entry fits its host and
    all subdomains, for urls whose path is the entry's or continues it after a
    slash, so entries for a whole folder end in ``/``. The longest entry wins;
    of equal entries, the greatest verdict (``block`` before ``allow``). Urls that no entry
    fits get ``default``.

    Returns one row per page: ``page`` (the input row as a struct), ``host``,
    ``path``, ``rule`` (host and path of the entry, or null) and ``verdict``. A
    null url, or one without ``://``, has an empty host and path. An empty list
    leaves all pages with ``default``.

    The filter has at most ``max_blocks`` blocks of 64 bits, which bounds what is
    broadcast; a longer list only sends more false hits to the exact join.
    """
    entries = (
        listed.select(F.concat(F.translate("host", UPPER, UPPER.lower()), "path").alias("rule"), "verdict")
        .where(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
    )
    # No url needs more prefixes than the deepest entry has, which keeps very long ones cheap.
    slashes, labels = (F.length("rule") - F.length(F.replace("rule", F.lit(c))) for c in ("/", "."))
    count, most_slashes, most_dots = entries.agg(F.count("*"), F.coalesce(F.max(slashes), F.lit(0)), F.coalesce(F.max(labels), F.lit(0))).first()
    blocks = min(max(count // 4, 64), max_blocks)
    key = F.col("rule")
    bloom = entries.groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_mask(key)).alias("bits"))
    seen = pages.select(F.struct("*").alias("page"), F.col(url_col).alias("url"))
    seen = seen.select("page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    candidates = (
        seen.select("host", "path").distinct()
        .select("host", "path", F.explode(_parents(F.col("host"), most_dots + 1)).alias("domain"))
        .select("host", "path", "domain", F.explode(_prefixes(F.col("path"), most_slashes)).alias("start"))
        .select("host", "path", F.concat("domain", "start").alias("rule"))
        .withColumns({"block": _block(key, blocks), "mask": _mask(key)})
    )
    hits = candidates.join(F.broadcast(bloom), "block").where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    best = (
        join_few(hits.select("host", "path", "rule"), entries, ["rule"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return join_spread(seen, best, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
