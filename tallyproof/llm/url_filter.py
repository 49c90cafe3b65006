"""URL filtering with explicit allow/block rules, falling back to host reputation.

Trust propagates forward along links from allowed seed hosts (TrustRank), since good sites link to good sites. Distrust
propagates backward from blocked seeds (Anti-TrustRank), since a host controls its outbound links but not inbound ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tallyproof.llm.addresses import ascii_lower, extract_host, extract_path
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot, staged

ALLOW, BLOCK = "allow", "block"

# Captures anchor tag attributes. Also matches comments, scripts and styles so that anchors inside them are skipped.
_ANCHORS = r"(?is)<(?:a(\s[^<>]*+)|!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\2|\z))"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]++)"""
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*+=\s*+["']?[a-z ]{0,80}\b(?:nofollow|ugc|sponsored)\b"""
)
_SIGNALS = ("trust", "distrust")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    reputation_df: DataFrame,
    min_distrust: float = 0.05,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and host reputation columns for each ``url``.

    The longest matching rule applies, with block rules winning ties. If no rule matches, the URL is blocked when
    its host is a blocked seed, or is not an allowed seed and has a ``distrust`` that is at least ``min_distrust``
    and greater than its ``trust``. A URL that is null or has no ``://`` gets an empty host and path and is allowed.
    Existing columns with any of these names, or ``seed``, are overwritten.
    """
    parsed_df = pages_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    scored_df = size_aware_join(
        parsed_df.drop("seed", *_SIGNALS),
        reputation_df.select("host", "seed", *_SIGNALS),
        ["host"],
    )
    scored_df = scored_df.withColumns(
        {signal: coalesce(signal, lit(0.0)) for signal in _SIGNALS}
    )
    is_suspect = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("rule.verdict", "seed", when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored_df.withColumn("rule", _best_matching_rule(rules)).withColumns(
        {"rule": col("rule.name"), "verdict": verdict}
    )


def find_seed_hosts(
    pages_df: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return each seed ``host`` for trust propagation, with its verdict in ``seed``.

    A host is blocked if its name contains a blocked word. Otherwise it takes the verdict, if any, that the rules
    assign to more than half of its pages.
    """
    urls_df = pages_df.select(
        extract_host(col("url")).alias("host"), extract_path(col("url")).alias("path")
    )
    labeled_df = urls_df.filter("host <> ''").withColumn(
        "verdict", _best_matching_rule(rules)["verdict"]
    )
    has_majority = {
        verdict: 2 * count_if(col("verdict") == verdict) > count("*")
        for verdict in (ALLOW, BLOCK)
    }
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    seed = when(has_blocked_word | has_majority[BLOCK], BLOCK).when(
        has_majority[ALLOW], ALLOW
    )
    return labeled_df.groupBy("host").agg(seed.alias("seed")).dropna()


def build_host_graph(pages_df: DataFrame) -> DataFrame:
    """Build the edge list between distinct hosts: ``source``, ``target`` and the linking page count as ``weight``.

    Links marked ``nofollow``, ``ugc`` or ``sponsored`` are excluded.
    """
    anchors = regexp_extract_all(col("html").cast("string"), lit(_ANCHORS), 1)
    outlinks = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_PATTERN)
    )
    targets = array_distinct(
        transform(
            outlinks, lambda link: ascii_lower(regexp_extract(link, _LINKED_HOST, 1))
        )
    )
    links_df = pages_df.select(
        extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    cross_host_df = links_df.filter(
        "source <> '' AND target <> '' AND source <> target"
    )
    return cross_host_df.groupBy("source", "target").agg(count("*").alias("weight"))


def propagate_trust(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``trust``, ``distrust`` and the ``seed`` verdict (if any) for each ``host`` reached by either signal.

    Both scores are personalised PageRanks, scaled so that each seed starts at 1 regardless of graph size. In each
    iteration, a host propagates its latest score delta times ``damping`` to its neighbours, in proportion to edge
    weight. Iteration stops once each signal's total delta is at most ``tolerance`` per seed. A host seeded as both
    allowed and blocked is treated as blocked.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must be from 0 to below 1, and the tolerance positive"
        )
    valid_seeds_df = seeds_df.filter(
        col("host").isNotNull() & col("seed").isin(ALLOW, BLOCK)
    )
    initial_df = valid_seeds_df.groupBy("host").agg(F.max("seed").alias("seed"))
    initial_df = initial_df.selectExpr(
        f"if(seed = '{ALLOW}', 'trust', 'distrust') AS signal",
        "*",
        "1D AS score",
        "1D AS fresh",
    )
    delta_metrics = {
        signal: expr(f"coalesce(sum(if(signal = '{signal}', fresh, 0)), 0)")
        for signal in _SIGNALS
    }
    state, transitions_df = snapshot(
        initial_df, **delta_metrics
    ), _transition_probabilities(edges_df)
    thresholds = {signal: tolerance * state.figures[signal] for signal in _SIGNALS}
    while any(state.figures[signal] > thresholds[signal] for signal in _SIGNALS):
        # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by high-degree hosts.
        contributions_df = transitions_df.join(
            state.rows.filter("fresh > 0"), ["signal", "host"]
        ).select(
            "signal",
            col("receiver").alias("host"),
            (damping * col("fresh") * col("share")).alias("fresh"),
        )
        grouped = (
            state.rows.drop("fresh")
            .unionByName(contributions_df, allowMissingColumns=True)
            .groupBy("signal", "host")
        )
        agg_exprs = (
            "max(seed) AS seed",
            "sum(coalesce(score, fresh)) AS score",
            "coalesce(sum(fresh), 0) AS fresh",
        )
        state = snapshot(grouped.agg(*map(expr, agg_exprs)), **delta_metrics)
    scores = (
        expr(f"sum(if(signal = '{signal}', score, 0)) AS {signal}")
        for signal in _SIGNALS
    )
    return state.rows.groupBy("host").agg(F.max("seed").alias("seed"), *scores)


def _transition_probabilities(edges_df: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``host`` to each ``receiver``, per ``signal``."""
    valid_edges_df = staged(
        edges_df.select("source", "target", col("weight").cast("double"))
        .dropna()
        .filter("weight > 0")
    )
    bidirectional_df = valid_edges_df.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, receiver)",
        "weight",
    )
    out_weights_df = bidirectional_df.groupBy("signal", "host").agg(
        F.sum("weight").alias("outflow")
    )
    joined_df = size_aware_join(
        bidirectional_df, out_weights_df, ["signal", "host"], "inner"
    )
    return staged(
        joined_df.selectExpr("signal", "host", "receiver", "weight / outflow AS share")
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority rule matching ``host`` and ``path``, or null."""
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
