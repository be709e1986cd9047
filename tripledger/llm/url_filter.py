"""Allow or block pages by URL, using a rule list of any size.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule.
These are prefiltered by a semi-join on short hash prefixes, which remain small enough to broadcast
even when the full rules are not. The remaining candidates are verified against the full digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    lit,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
)

from tripledger.llm.columns import lower_ascii, null_to_empty, url_host, url_path
from tripledger.operators.lookup import broadcast_if_small

_PAGE_COLUMNS = ("page_id", "url", "host", "path")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the applied ``rule`` and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` ("allow" or "block"). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties prefer "block", then the longer host. Unmatched URLs get ``default``.

    A URL that is null or has no ``://`` has an empty host and path, and matches no rule. A rule
    without a path matches every path, and one without a host or verdict is ignored. The output is
    deduplicated on ``page_id`` and ``url``.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    url = col("url")
    urls = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    rules = _normalize_rules(rules)
    rule_digests = rules.select(
        _url_digest("host", "path"),
        concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    prefix = (
        conv(left("digest", lit(2 * prefix_bytes)), 16, 10).cast("long").alias("prefix")
    )
    candidates = (
        _expressions(urls, rules)
        .select("*", prefix)
        .join(broadcast_if_small(rule_digests.select(prefix)), "prefix", "left_semi")
    )
    precedence = struct(F.length("rule"), "verdict", "host_length", "rule").alias(
        "best"
    )
    matches = candidates.join(broadcast_if_small(rule_digests), "digest").select(
        *_PAGE_COLUMNS, precedence
    )
    return (
        matches.unionByName(urls, allowMissingColumns=True)
        .groupBy(*_PAGE_COLUMNS)
        .agg(F.max("best").alias("best"))
        .select(
            *_PAGE_COLUMNS,
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid = rules.filter("host <> '' AND verdict IS NOT NULL")
    return valid.select(
        lower_ascii(col("host")).alias("host"), null_to_empty("path"), "verdict"
    )


def _expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one ``digest`` per combination of host suffix and path prefix.

    Only the host label counts and path lengths present in the rules are generated, so the fan-out
    is bounded by the rules regardless of URL length.
    """
    label_counts, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    suffixes = array(*(substring_index("host", ".", -count) for count in label_counts))
    prefixes = array(*(substring("path", 1, length) for length in path_lengths))
    return (
        urls.withColumn("host_suffix", explode(array_distinct(suffixes)))
        .withColumn("path_prefix", explode(array_distinct(prefixes)))
        .select(*_PAGE_COLUMNS, _url_digest("host_suffix", "path_prefix"))
    )


def _url_digest(host_col: str, path_col: str) -> Column:
    # "?" is a safe separator because it cannot appear in a URL's host or path.
    return sha2(concat_ws("?", host_col, path_col), 256).alias("digest")
