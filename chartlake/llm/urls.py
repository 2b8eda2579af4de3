"""URL filtering using explicit allow/block rules, falling back to learnt path templates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import ascii_lower
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.staging import materialize, staged

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_HEX_ID_PATTERN = r"(?i)\b(?=[a-f-]{0,32}[0-9])[0-9a-f][0-9a-f-]{15,}+\b"

_NODE_KEY = ["host", "template"]
# Identifies a depth, measured in path segments, below a tree node.
_NODE_DEPTH_KEY = ["node", "depth"]


class Rule(NamedTuple):
    """An allow/block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Thresholds for generalising and merging path tree branches and for blocking templates."""

    # A segment becomes a wildcard if fewer pages than this have it at the same position.
    min_pages: int = 5
    # A branch with at least min_labels labels is merged if its bad-page rate is within
    # max_difference standard errors of its siblings' rate.
    min_labels: int = 10
    max_difference: float = 2.0
    # Pseudo-count of the prior: the host rate for templates, and the corpus rate for hosts.
    smoothing: float = 5.0
    # Minimum smoothed bad-page rate at which a template is blocked.
    purity: float = 0.7


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), settings: TreeSettings | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``
    for each input row.

    The longest matching rule applies, with ties broken by order in ``rules``. If none matches, a
    page is blocked when the smoothed ``bad_share`` of its path template is at least
    ``settings.purity``. Templates are learnt from every ``url`` and from ``bad``, which is true or
    false for labelled pages and null otherwise.

    Null or malformed URLs have an empty host and path and are scored as one group. If there are no
    labels, no template is blocked. Duplicate rows and rows with a null id are counted and retained.
    """
    settings = settings or TreeSettings()
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        "bad",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    path_shape = F.regexp_replace(
        F.regexp_replace("path", _LONG_HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    parsed = materialize(parsed.withColumn("shape", path_shape))

    leaves = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labels"),
        F.count_if("bad").alias("bad"),
    )
    templates = _with_bad_share(_with_templates(leaves, settings), settings.smoothing)
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("bad_share") >= settings.purity, "block").otherwise(
        "allow"
    )
    return lookup_join(parsed, templates, ["host", "shape"]).select(
        *("page_id", "host", "path"),
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        *("template", "bad_share"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    schema = "struct<rule: string, verdict: string>"
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(schema),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast(schema))


def _with_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a ``template`` for each path shape by traversing each host's path tree to its leaves.

    Branches replaced by the wildcard collapse into a single node, so their subtrees merge as well.
    """
    leaves = leaves.withColumns(
        {"rest": F.split("shape", "(?<!^)(?=/)"), "template": F.lit("")}
    )
    leaves, finished = materialize(leaves), []
    while not leaves.isEmpty():
        leaves = _advance_past_next_fork(leaves, settings)
        finished.append(leaves.filter("size(rest) = 0"))
        leaves = leaves.filter("size(rest) > 0")
    return union_all(finished or [leaves]).drop("rest")


def _advance_past_next_fork(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from ``rest`` to ``template``, up to and including each node's first fork.

    Leaves share a node until they diverge, so all depths up to the fork can be evaluated at once.
    A path therefore needs one pass per fork, regardless of its number of segments.
    """

    # Use hashed keys to avoid copying a long URL into every exploded segment row.
    def hash_path(path_col: str) -> Column:
        return F.unhex(F.sha2(F.concat("host", path_col), 256))

    keyed = leaves.withColumns(
        {"leaf": hash_path("shape"), "node": hash_path("template")}
    )
    segments = keyed.selectExpr(
        "leaf", "node", "pages", "labels", "bad", "posexplode(rest) AS (depth, segment)"
    )
    flagged = lookup_join(
        segments,
        _literal_branches(segments, settings),
        [*_NODE_DEPTH_KEY, "segment"],
        "left",
    )
    with staged(
        flagged.selectExpr(
            "leaf", *_NODE_DEPTH_KEY, "if(literal, segment, '/*') AS name"
        )
    ) as resolved:
        forks = (
            resolved.groupBy(*_NODE_DEPTH_KEY)
            .agg(F.count_distinct("name").alias("ways"))
            .filter("ways > 1")
        )
        first_forks = forks.groupBy("node").agg(F.min("depth").alias("fork"))
        consumed = lookup_join(resolved, first_forks, "node", "left").filter(
            "fork IS NULL OR depth <= fork"
        )
        names = F.sort_array(F.collect_list(F.struct("depth", "name")))["name"].alias(
            "names"
        )
        updated = keyed.join(consumed.groupBy("leaf").agg(names), "leaf").withColumns(
            {
                "template": F.concat("template", F.array_join("names", "")),
                "rest": F.slice("rest", F.size("names") + 1, F.size("rest")),
            }
        )
        return materialize(updated.select(leaves.columns))


def _literal_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return segments to keep literal: frequent, and not similar to siblings in bad-page rate."""
    branches = _totals(segments, [*_NODE_DEPTH_KEY, "segment"]).filter(
        F.col("pages") >= settings.min_pages
    )
    nodes = _totals(segments, _NODE_DEPTH_KEY).selectExpr(
        *_NODE_DEPTH_KEY, "labels AS all_labels", "bad AS all_bad"
    )
    branch_stats = lookup_join(branches, nodes, _NODE_DEPTH_KEY).selectExpr(
        "*",
        "all_labels - labels AS other_labels",
        "abs(try_divide(bad, labels) - try_divide(all_bad - bad, other_labels)) AS difference",
        "try_divide(all_bad, all_labels) AS share",
        "sqrt(try_divide(share * (1 - share) * all_labels, 1D * labels * other_labels)) AS error",
    )
    is_similar = (F.least("labels", "other_labels") >= settings.min_labels) & (
        F.col("difference") <= settings.max_difference * F.col("error")
    )
    literals = branch_stats.filter(~F.coalesce(is_similar, F.lit(False)))
    return literals.selectExpr(*_NODE_DEPTH_KEY, "segment", "true AS literal")


def _with_bad_share(leaves: DataFrame, smoothing: float) -> DataFrame:
    num_labels, num_bad = leaves.agg(F.sum("labels"), F.sum("bad")).first()

    def smooth_share(prior: Column) -> Column:
        return (F.col("bad") + smoothing * prior) / (F.col("labels") + smoothing)

    corpus_share = F.lit(num_bad / num_labels if num_labels else 0.0)
    hosts = _totals(leaves, ["host"]).select(
        "host", smooth_share(corpus_share).alias("host_share")
    )
    templates = lookup_join(_totals(leaves, _NODE_KEY), hosts, "host").select(
        *_NODE_KEY, smooth_share(F.col("host_share")).alias("bad_share")
    )
    return lookup_join(leaves.select(*_NODE_KEY, "shape"), templates, _NODE_KEY)


def _totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("pages", "labels", "bad"))
    )
