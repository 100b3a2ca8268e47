"""Classify URLs by rules, falling back to host scores from the link graph.

Trust propagates along links from trusted hosts as a personalised PageRank (Gyöngyi, Garcia-Molina
and Pedersen, Combating web spam with TrustRank, 2004). Distrust propagates backwards from blocked
hosts (Krishnan and Raj, Web spam detection with Anti-Trust Rank, 2006), so a host is penalised for
its outbound links, not its inbound links. Pages are first reduced to host-level edges, and the
iteration runs only on those.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.llm.frames import attach, attach_inner, get_shuffle_partitions
from curbstar.operators.lookup import lookup
from curbstar.sources.buckets import KEY, read_buckets, write_buckets
from curbstar.sources.scratch import scratch_folder, stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
SUSPECT_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# A host with more neighbours than this is a hub, and its adjacency list is split across tasks.
LIST_HOSTS = 4096

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of an absolute link. Skips nofollow links, which are not endorsements.
_LINK_PATTERN = (
    r"(?i)<a(?=\s)(?![^<>]*\srel\s*=\s*[\"']?[\w\s]*nofollow)"
    r"[^<>]*?\shref\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s<>]+)"
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, matching ``path`` as a prefix."""

    host: str
    path: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and thresholds for blocking a host.

    Every seed starts with a score of 1, so thresholds are independent of graph size. Iteration
    stops when every host gains less than ``tolerance`` in a step. A host is blocked if its distrust
    is at least ``least_distrust`` and more than ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    least_distrust: float = 0.05
    distrust_ratio: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must be from 0 to below 1, and the tolerance positive"
            )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every page.

    The longest rule matching ``url`` sets the verdict, with ties going to the first rule. If none
    matches, the verdict comes from the host link graph built from ``html``. ``seeds`` is a host
    list of any size, passed to :func:`match_listed_hosts`; if omitted, :func:`find_seed_hosts`
    selects the seeds. Hosts that appear only as link targets can also be seeds, since crawlers
    rarely fetch blocked hosts.

    A null or malformed URL has an empty host and path, matches no rule and is allowed, as is any
    unscored host. Null or empty HTML has no links, and long pages are scanned in full. Duplicate
    pages each get a verdict, but their links are deduplicated. Empty input produces empty output.
    Existing columns with the six names above are replaced.
    """
    url_cols = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    pages = pages.drop("trust", "distrust", "verdict").withColumns(url_cols)
    links = stage(extract_host_links(pages))
    urls = pages.select("host", "path").union(links.select("target", F.lit("/")))
    seeds = (
        find_seed_hosts(urls, rules)
        if seeds is None
        else match_listed_hosts(urls, seeds)
    )
    scored_pages = attach(pages, stage(rank_hosts(links, seeds, config)), "host")
    matched_rule = _match_rule(rules, F.col("host"), F.col("path"))
    return scored_pages.withColumns(
        {
            "rule": matched_rule["rule"],
            "trust": F.coalesce("trust", F.lit(0.0)),
            "distrust": F.coalesce("distrust", F.lit(0.0)),
            "verdict": F.coalesce(matched_rule["verdict"], "verdict", F.lit(ALLOW)),
        }
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from ``source`` host to ``target`` host, excluding self-links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1))
    )
    links = pages.select(
        url_host(F.col("url")).alias("source"), targets.alias("target")
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter(~F.col("source").isin("", F.col("target"))).distinct()


def find_seed_hosts(
    urls: DataFrame, rules: Sequence[Rule], suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Derive seed hosts and their ``verdict`` from ``host`` and ``path``, without the link graph.

    A host is blocked if its name contains a suspect word or a rule blocks its home page. Otherwise
    it is trusted if a rule allows any of its pages.
    """
    host = F.col("host")
    is_allowed = _match_rule(rules, host, F.col("path"))["verdict"] == ALLOW
    hosts = (
        urls.filter(host != "")
        .groupBy("host")
        .agg(F.bool_or(is_allowed).alias("allowed"))
    )
    is_suspect = F.exists(
        F.split(host, "[^a-z]+"), lambda word: word.isin(*suspect_words)
    )
    is_blocked = is_suspect | (_match_rule(rules, host, F.lit("/"))["verdict"] == BLOCK)
    verdict = F.when(is_blocked, BLOCK).when(F.col("allowed"), ALLOW)
    return hosts.select("host", verdict.alias("verdict")).dropna()


def match_listed_hosts(urls: DataFrame, host_list: DataFrame) -> DataFrame:
    """Return each ``host`` in ``urls`` that matches a ``host_list`` entry, with its ``verdict``.

    An entry also matches its subdomains, and the most specific match takes precedence. A host
    listed with both verdicts is blocked. Entries without a host or a valid verdict are ignored.
    """
    host = F.col("host")
    depth = F.size(F.split(host, r"\."))
    valid_entries = host_list.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
    domain_verdicts = stage(
        valid_entries.groupBy(_ascii_lower(host).alias("domain")).agg(
            _strictest_verdict().alias("verdict")
        )
    )
    max_depth = valid_entries.agg(F.max(depth)).first()[0] or 1
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(depth, F.lit(max_depth))),
        lambda num_labels: F.call_function(
            "substring_index", host, F.lit("."), -num_labels
        ),
    )
    host_suffixes = (
        urls.select("host").distinct().withColumn("domain", F.explode(suffixes))
    )
    verdict = F.max_by("verdict", F.length("domain")).alias("verdict")
    return (
        attach_inner(host_suffixes, domain_verdicts, "domain")
        .groupBy("host")
        .agg(verdict)
    )


def rank_hosts(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for each ``host`` reached from a seed.

    ``links`` is read several times, so stage a derived DataFrame first. Seeds keep their own
    verdict, and a seed listed with both verdicts is blocked.
    """
    valid_seeds = seeds.filter(
        F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    seed_states = stage(
        valid_seeds.groupBy("host").agg(_strictest_verdict().alias("walk"))
    )
    scores = _propagate(links, seed_states, config)

    def sum_scores(walk: str) -> Column:
        return F.sum(F.when(F.col("state.walk") == walk, F.col("score")).otherwise(0.0))

    hosts = scores.groupBy("state.host").agg(
        sum_scores(ALLOW).alias("trust"),
        sum_scores(BLOCK).alias("distrust"),
        F.max(F.when(F.col("is_seed"), F.col("state.walk"))).alias("verdict"),
    )
    is_distrusted = (F.col("distrust") >= config.least_distrust) & (
        F.col("distrust") > config.distrust_ratio * F.col("trust")
    )
    score_verdict = F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    return hosts.withColumn("verdict", F.coalesce("verdict", score_verdict))


def _propagate(
    links: DataFrame, seed_states: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Return the PageRank series terms: the ``score`` added to each ``state`` per iteration.

    A state pairs a host with the trust or distrust walk, so both walks run in the same jobs. Each
    iteration is materialized to keep query plans short and limit the cost of a lost executor to
    one iteration.
    """
    hubs, adjacency_lists = _build_adjacency_lists(links)
    delta = seed_states.select(
        _walk_state(F.col("walk"), "host"), F.lit(1.0).alias("score")
    )
    deltas = [delta.withColumn("is_seed", F.lit(True))]
    contribution = (config.damping * F.col("score") / F.col("degree")).alias("share")
    while not delta.filter(F.col("score") >= config.tolerance).isEmpty():
        delta = stage(
            lookup(delta, hubs, ["state"])
            .withColumn(
                "part",
                F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)),
            )
            .select(F.struct("state", "part").alias(KEY), "score")
            .join(adjacency_lists, KEY)
            .select(
                F.col(KEY).state.walk.alias("walk"),
                contribution,
                F.explode("hosts").alias("next"),
            )
            .groupBy(_walk_state(F.col("walk"), "next"))
            .agg(F.sum("share").alias("score"))
        )
        deltas.append(delta.withColumn("is_seed", F.lit(False)))
    return reduce(lambda acc, df: acc.union(df), deltas)


def _build_adjacency_lists(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the hubs with their number of ``parts``, and the adjacent ``hosts`` per state and part.

    The adjacency lists are bucketed, so each iteration shuffles only the scores, never the edges.
    """
    spark = links.sparkSession
    edges = links.select(
        _walk_state(F.lit(ALLOW), "source"), F.col("target").alias("next")
    ).union(
        links.select(_walk_state(F.lit(BLOCK), "target"), F.col("source").alias("next"))
    )
    degrees = (
        edges.groupBy("state")
        .count()
        .withColumn("parts", F.ceil(F.col("count") / LIST_HOSTS))
    )
    hubs = stage(degrees.filter(F.col("parts") > 1))
    adjacency_lists = (
        lookup(edges, hubs, ["state"])
        .withColumn("part", F.pmod(F.xxhash64("next"), F.coalesce("parts", F.lit(1))))
        .groupBy(F.struct("state", "part").alias(KEY))
        .agg(
            F.collect_list("next").alias("hosts"),
            F.coalesce(F.max("count"), F.count("*")).alias("degree"),
        )
    )
    path = f"{scratch_folder(spark)}/lists"
    num_buckets = get_shuffle_partitions(spark)
    write_buckets(adjacency_lists, path, num_buckets)
    return hubs.drop("count"), read_buckets(
        spark, path, adjacency_lists.schema, num_buckets
    )


def _strictest_verdict() -> Column:
    return F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)


def _walk_state(walk: Column, host_col: str) -> Column:
    return F.struct(walk.alias("walk"), F.col(host_col).alias("host")).alias("state")


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null if no rule matches."""
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
