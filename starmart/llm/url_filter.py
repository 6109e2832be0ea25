"""Filter pages by URL allow/block rules and propagate blocks to URL aliases.

Uses only native DataFrame expressions; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from starmart.llm.documents import materialize_step
from starmart.llm.urls import (
    normalize_url,
    extract_canonical_link,
    extract_host,
    extract_path,
    extract_refresh_link,
    resolve_url,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest match wins, and ties resolve to allow. A direct match always takes
    precedence. An unmatched page is blocked if a rule blocks any of its aliases and no rule
    allows any of them.

    Aliases are the connected components of the undirected graph of canonical links, meta refresh
    tags and crawler ``redirects`` (``url``, ``target``), including URLs that were not crawled.
    The output columns are ``page_id``, ``url``, ``host``, ``path``, ``rule`` (the direct match, or
    null), ``verdict``, ``decided_by`` (the deciding rule, or null) and ``alias_group`` (the
    lexicographically smallest normalized URL in the component).

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null HTML yields no links, and long HTML is not truncated. Duplicate rows and null IDs are
    classified as usual, and empty input gives empty output. Rules and redirects containing nulls
    are ignored, as are extra columns. Raises ``ValueError`` if a rule's verdict is neither allow
    nor block.
    """
    url, html = col("url"), col("html")
    alias_links = array(extract_canonical_link(html), extract_refresh_link(html))
    crawled = materialize_step(pages.select("page_id", url, alias_links.alias("links")))
    links = (
        crawled.select(url, explode("links").alias("link"))
        .where(col("link").isNotNull())
        .select(url, resolve_url(url, col("link")).alias("target"))
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize_step(links)

    urls = crawled.select(url).union(links.select(explode(array("url", "target"))))
    url_matches = _match_best_rules(
        urls.where(extract_host(url) != ""), rules
    ).withColumn("node", normalize_url(url))
    edges = links.select(
        normalize_url(url).alias("a"), normalize_url(col("target")).alias("b")
    )
    url_components = materialize_step(
        lookup_join(
            url_matches, connected_components(edges.where("a <> b")), ["node"]
        ).withColumn("component", coalesce("component", "node"))
    )
    # Structs compare by their first field, and "allow" sorts before "block".
    component_decisions = materialize_step(
        url_components.groupBy("component").agg(
            F.min("own").alias("shared"), F.min("node").alias("alias_group")
        )
    )
    verdicts = materialize_step(
        lookup_join(url_components, component_decisions, ["component"], "inner").select(
            "url",
            "own.rule",
            coalesce("own", "shared").alias("decision"),
            "alias_group",
        )
    )
    return lookup_join(crawled.drop("links"), verdicts, ["url"]).select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce("decision.verdict", lit(ALLOW)).alias("verdict"),
        col("decision.rule").alias("decided_by"),
        "alias_group",
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its best rule's verdict and name in ``own``, or null."""
    rules = rules.select("host", "path", "verdict").dropna()
    max_depth, invalid_count = rules.agg(
        F.max(size(split("host", r"\."))), count_if(~col("verdict").isin(ALLOW, BLOCK))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {ALLOW} or {BLOCK}"
        )

    url = col("url")
    candidates = urls.select(
        url, extract_host(url).alias("own_host"), extract_path(url).alias("own_path")
    )
    candidates = candidates.select(
        "*", explode(_domain_suffixes(col("own_host"), max_depth or 1))
    )
    normalized_rules = rules.withColumn(
        "host", extract_host(concat(lit("://"), "host"))
    )
    matches = lookup_join(
        candidates.withColumnRenamed("col", "host"),
        normalized_rules,
        ["host"],
        condition=col("own_path").startswith(col("path")),
    )
    rule_name = concat("host", "path")
    sort_key = struct(
        (-length(rule_name)).alias("brevity"), "verdict", rule_name.alias("rule")
    )
    best_match = F.min(when(col("verdict").isNotNull(), sort_key))
    return matches.groupBy("url").agg(best_match.dropFields("brevity").alias("own"))


def _domain_suffixes(host: Column, max_depth: int) -> Column:
    """Return the host's domain suffixes of up to ``max_depth`` labels, shortest first."""
    depths = sequence(lit(1), least(lit(max_depth), regexp_count(host, lit(r"\.")) + 1))
    return transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
