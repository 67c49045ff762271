"""Allow or block pages based on URL rules and host reputation, using only Spark SQL.

Reputation is a beta-binomial posterior for the host's share of bad pages. Priors are hierarchical:
a host's comes from the other hosts in its registered domain, a domain's from the other domains
under its suffix, and a suffix's from all labelled pages. The prior strength at each level is
estimated from the variance between siblings (empirical Bayes). A host is blocked only if the lower
bound of its share exceeds the threshold, so a few bad pages are not enough to block it, while an
unseen host in a bad domain can be blocked immediately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_LEVELS = ("site", "domain", "suffix")

# Prior strength in page pseudo-counts: minimum, maximum, and the default for insufficient data.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_USUAL_STRENGTH = 10.0


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its share of bad pages exceeds ``max_bad_share`` at the given ``confidence``.

    ``long_suffixes`` lists the two-label public suffixes; all others are assumed to have one label.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: Sequence[str] = (
        *(
            "ac.uk",
            "co.in",
            "co.jp",
            "co.kr",
            "co.nz",
            "co.uk",
            "co.za",
            "com.ar",
            "com.au",
        ),
        *(
            "com.br",
            "com.cn",
            "com.mx",
            "com.tr",
            "gov.uk",
            "net.au",
            "org.au",
            "org.uk",
        ),
    )


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the :func:`classify_urls` rule table from a short list of ``(verdict, host, path)``."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify pages (``page_id``, ``url``) by ``rules`` and known ``outcomes`` (``url``, ``bad``).

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the page's path. The longest match takes precedence; ties go to the longer host, then
    to ``block``. Pages with no matching rule fall back to host reputation. For each row, returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_share`` and its
    ``lower_bound``.

    A URL that is null or has no ``://`` gets an empty host and path. Rules and outcomes containing
    nulls are ignored, and outcomes are not deduplicated. Without outcomes, only rules can block.
    Duplicate pages and pages without an id are classified normally, other columns are ignored, and
    empty input produces empty output.
    """
    parsed = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    with Workspace(pages.sparkSession) as work:
        hosts = work.step(parsed.select("host").distinct(), "hosts")
        host_lookup = _compute_host_reputations(hosts, outcomes, policy, work)
        host_lookup = work.result(
            host_lookup.join(_find_matching_rules(hosts, rules), "host", "left"),
            "reputations",
        )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.path))
    )
    reputation_verdict = F.when(
        F.col("lower_bound") > policy.max_bad_share, "block"
    ).otherwise("allow")
    enriched = lookup_join(parsed, host_lookup, ["host"]).withColumn("rule", best_rule)
    return enriched.select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _extract_host() -> Column:
    return F.translate(_extract_url_part(1), _UPPER_CASE, _UPPER_CASE.lower())


def _find_matching_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains as structs that sort by precedence."""
    host = F.translate("host", _UPPER_CASE, _UPPER_CASE.lower())
    rule = F.struct(
        F.length(F.concat("host", "path")),
        F.length("host"),
        "verdict",
        host.alias("host"),
        "path",
    )
    valid_rules = rules.select("verdict", "host", "path").dropna()
    keyed_rules = valid_rules.select(host.alias("tail"), rule.alias("rule"))
    label_count = F.size(F.split("host", r"\."))
    max_depth = valid_rules.agg(F.max(label_count)).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(label_count, F.lit(max_depth)))
    suffixes = hosts.select("host", F.explode(depths).alias("depth"))
    suffixes = suffixes.select(
        "host", F.expr("substring_index(host, '.', -depth)").alias("tail")
    )
    matches = lookup_join(suffixes, keyed_rules, ["tail"], "inner")
    return matches.groupBy("host").agg(F.collect_set("rule").alias("rules"))


def _with_host_levels(df: DataFrame, policy: ReputationPolicy) -> DataFrame:
    """Add ``site`` (the host without user info or port), its registered ``domain`` and ``suffix``."""
    tld, last_two, last_three = (
        F.substring_index("site", ".", -depth) for depth in (1, 2, 3)
    )
    has_long_suffix = last_two.isin(*policy.long_suffixes)
    is_ip = F.col("site").rlike(r"^(\[|[0-9.]+$)")
    site = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    return df.withColumn("site", site).withColumns(
        {
            "domain": F.when(is_ip, F.col("site"))
            .when(has_long_suffix, last_three)
            .otherwise(last_two),
            "suffix": F.when(is_ip, "[address]")
            .when(has_long_suffix, last_two)
            .otherwise(tld),
        }
    )


def _compute_host_reputations(
    hosts: DataFrame, outcomes: DataFrame, policy: ReputationPolicy, work: Workspace
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and its ``lower_bound`` for each ``host``."""
    labelled = outcomes.select("url", F.col("bad").cast("int")).dropna()
    observations = _with_host_levels(
        labelled.select(_extract_host().alias("host"), F.lit(1).alias("n"), "bad"),
        policy,
    )
    host_stats = _with_host_levels(hosts, policy)
    prior_strength = {}
    for index, level in enumerate(_HOST_LEVELS):
        sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
        counts = work.step(
            observations.groupBy(*_HOST_LEVELS[index:]).agg(*sums), level
        )
        prior_strength[level] = _estimate_prior_strength(
            counts, _HOST_LEVELS[index + 1 :]
        )
        # Pages within a group are correlated, so roll up only their effective sample size.
        discount = (prior_strength[level] + 1) / (prior_strength[level] + F.col("n"))
        effective_counts = [
            (F.col(name) * discount).alias(name) for name in ("n", "bad")
        ]
        observations = counts.select(*_HOST_LEVELS[index + 1 :], *effective_counts)
        level_counts = F.struct(
            "n", "bad", F.struct(*effective_counts).alias("up")
        ).alias(f"{level}_counts")
        host_stats = lookup_join(
            host_stats, counts.select(level, level_counts), [level]
        )

    n, bad = observations.agg(
        zero_if_null(F.sum("n")), zero_if_null(F.sum("bad"))
    ).first()
    share = F.lit((bad + 1) / (n + 2))
    for level, child in (("suffix", "domain"), ("domain", "site"), ("site", None)):
        n = zero_if_null(f"{level}_counts.n")
        bad = zero_if_null(f"{level}_counts.bad")
        if child:
            # Leave the child's own pages out of its prior to avoid double counting.
            n = n - zero_if_null(f"{child}_counts.up.n")
            bad = bad - zero_if_null(f"{child}_counts.up.bad")
        share = (bad + prior_strength[level] * share) / (n + prior_strength[level])
    host_stats = host_stats.select(
        "host", share.alias("bad_share"), (n + prior_strength["site"]).alias("weight")
    )
    return host_stats.select(
        "host", "bad_share", _wilson_lower_bound(policy.confidence).alias("lower_bound")
    )


def _estimate_prior_strength(counts: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the beta prior's strength from the variance between and within sibling groups."""
    n = F.col("n").cast("double")
    bad = F.col("bad").cast("double")
    parent_stats = counts.groupBy(*parent_cols).agg(
        (F.sum(bad * bad / n) - F.pow(F.sum(bad), 2) / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        F.sum(bad - bad * bad / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("size"),
    )
    totals = parent_stats.agg(
        *(
            zero_if_null(F.sum(name))
            for name in parent_stats.columns[len(parent_cols) :]
        )
    )
    between, between_dof, within, within_dof, size = totals.first()
    if min(between_dof, within_dof) < 1:
        return _USUAL_STRENGTH
    within /= within_dof
    between_var = (between - between_dof * within) / size
    return (
        min(max(within / between_var, _WEAKEST), _STRONGEST)
        if between_var > 0
        else _STRONGEST
    )


def _wilson_lower_bound(confidence: float) -> Column:
    """Approximate a lower quantile of the beta posterior using the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    share = F.col("bad_share")
    weight = F.col("weight")
    margin = z * F.sqrt(
        F.greatest(weight * share * (1 - share), F.lit(0.0)) + z * z / 4
    )
    return (weight * share + z * z / 2 - margin) / (weight + z * z)
