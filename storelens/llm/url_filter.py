"""Allow or block URLs using explicit rules, falling back to a tree of path templates learned per host.

Numbers, hexadecimal IDs and very long segments are first replaced with wildcards. The tree is then
traversed top-down from the host. At each node, branches that are rare, or whose bad-page rate does not
differ significantly from their siblings', are merged into `*` along with their subtrees. Significantly
different branches merge only with those of similar purity. A node's purity is its fraction of bad
labels, smoothed towards its parent's, and a template is blocked if its purity is high.

Uses only built-in Spark functions, and operates on counts per path shape rather than individual pages.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.rows import carry, restore_input_columns
from storelens.plans.lookups import join_lookup_table
from storelens.runtime.staging import Stager, stage, workspace

ALLOW, BLOCK = "allow", "block"

# Patterns for variable path components and their wildcards, applied in order.
_WILDCARDS = {
    r"[^/]{65,}": "{long}",
    r"(?<![0-9A-Za-z])(?=[0-9-]*[A-Fa-f])(?=[A-Fa-f-]*[0-9])[0-9A-Fa-f-]{12,}(?![0-9A-Za-z])": "{id}",
    r"[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
_NODE_KEY = ["host", "template"]
_PURITY_BANDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Template tree parameters. `smoothing` is the weight of the parent's purity, as a label pseudocount.

    Beyond `spelled_depth`, the tree grows only where a significant split is possible. Other suffixes become `**`.
    """

    block_purity: float = 0.7
    smoothing: float = 5.0
    min_branch_pages: int = 3
    min_z_score: float = 2.5
    spelled_depth: int = 5


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z. Empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label_col: str = "is_bad",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` to each row of `pages`, based on its `url`.

    The longest matching rule applies, and block rules take precedence on ties. If none matches, `rule` is
    null and the template sets the verdict. The boolean `label_col` marks bad pages and is null if unknown.

    URLs that are null or lack `://` have an empty host and path and are allowed, as are pages on hosts
    with no bad labels. The purity threshold is inclusive. Long URLs are not truncated, and duplicate rows
    are counted and preserved. Output columns overwrite input columns of the same name, and empty input
    returns an empty DataFrame.
    """
    templates = learn_templates(pages, label_col, settings)
    templates = templates.select(
        F.xxhash64("host", "shape").alias("shape_key"), "template", "purity", "blocked"
    )
    parsed = _parse_urls(pages, label_col).withColumn(
        "shape_key", F.xxhash64("host", "shape")
    )
    parsed = join_lookup_table(
        parsed, templates, ["shape_key"], F.col("url")
    ).withColumn("rule", _match_longest_rule(rules))
    return restore_input_columns(
        parsed,
        "host",
        "path",
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
        ),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def learn_templates(
    pages: DataFrame, label_col: str = "is_bad", settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template`, its `purity` and a `blocked` flag for each `host` and path `shape`."""
    with workspace(pages.sparkSession, "url-templates") as stager:
        shapes = (
            _parse_urls(pages, label_col)
            .groupBy("host", "shape")
            .agg(
                F.count("*").alias("n_pages"),
                F.count("is_bad").alias("n_labelled"),
                F.count_if("is_bad").alias("n_bad"),
            )
        )
        shapes = stager(shapes, "shapes")
        global_bad_rate = F.sum("n_bad") / (F.sum("n_labelled") + settings.smoothing)
        max_depth, base_rate = (
            shapes.agg(F.max(F.size("shape")), global_bad_rate).fillna(0).first()
        )
        # Cap the prior so that labels from other hosts alone cannot block a host.
        root_columns = {
            "template": F.lit(""),
            "prior": F.lit(min(base_rate, settings.block_purity / 2)),
        }
        shapes = shapes.withColumns(root_columns | {"rest": F.col("shape")})
        for _ in range(min(max_depth, settings.spelled_depth)):
            shapes = stager(_extend_templates(shapes, settings, stager), "shapes")
        while (
            max_depth > settings.spelled_depth
            and not shapes.filter(F.size("rest") > 0).isEmpty()
        ):
            shapes = stager(_collapse_path_suffixes(shapes, settings, stager), "shapes")
            shapes = stager(_extend_templates(shapes, settings, stager), "shapes")
        scored_shapes = shapes.join(
            stager(_aggregate_nodes(shapes, settings), "leaves"), _NODE_KEY
        )
        is_blocked = (F.col("purity") >= settings.block_purity) & (F.col("host") != "")
        return stage(
            scored_shapes.select(
                "host", "shape", "template", "purity", is_blocked.alias("blocked")
            ),
            "url-templates",
        )


def _parse_urls(pages: DataFrame, label_col: str) -> DataFrame:
    url = F.col("url")
    parsed = carry(
        pages,
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.col(label_col).alias("is_bad"),
    )
    normalised_path = F.col("path")
    for pattern, wildcard in _WILDCARDS.items():
        normalised_path = F.regexp_replace(normalised_path, pattern, wildcard)
    return parsed.withColumn(
        "shape", F.regexp_extract_all(normalised_path, F.lit("/([^/]*)"))
    )


def _aggregate_nodes(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute subtree label counts and smoothed `purity` for each current template node."""
    n_labelled = F.sum("n_labelled")
    n_bad = F.sum("n_bad")
    purity = (n_bad + settings.smoothing * F.max("prior")) / (
        n_labelled + settings.smoothing
    )
    return shapes.groupBy(*_NODE_KEY).agg(
        n_labelled.alias("node_labelled"),
        n_bad.alias("node_bad"),
        purity.alias("purity"),
    )


def _collapse_path_suffixes(
    shapes: DataFrame, settings: TreeSettings, stager: Stager
) -> DataFrame:
    """Replace `rest` with `**` where no significant split is possible, else merge its common prefix into one segment.

    The z-score is zero when bad-label rates are equal, and its square is bounded by the label count.
    """
    remaining = F.col("rest")
    has_labels = F.col("n_labelled") > 0
    bad_rate = F.try_divide("n_bad", "n_labelled")
    suffix = F.when(F.size(remaining) > 0, remaining)
    may_split = (F.min(bad_rate) < F.max(bad_rate)) & (
        F.sum("n_labelled") >= settings.min_z_score**2
    )
    may_split &= F.bool_or(has_labels & suffix.isNotNull())
    # The common prefix of the lexicographic min and max is shared by all suffixes.
    segment_matches = F.zip_with(
        F.min(suffix), F.max(suffix), lambda left, right: left.eqNullSafe(right)
    )
    n_shared = F.array_position(F.array_append(segment_matches, False), False) - 1
    suffix_stats = stager(
        shapes.groupBy(*_NODE_KEY).agg(
            may_split.alias("may_split"), n_shared.alias("n_shared")
        ),
        "tails",
    )
    prefix_len = F.greatest("n_shared", F.lit(1)).cast("int")
    merged = F.concat(
        F.array(F.array_join(F.slice(remaining, 1, prefix_len), "/")),
        F.slice(remaining, prefix_len + 1, F.size(remaining)),
    )
    collapsed = (
        F.when(suffix.isNull(), remaining)
        .when(F.col("may_split"), merged)
        .otherwise(F.array(F.lit("**")))
    )
    return (
        shapes.join(suffix_stats, _NODE_KEY)
        .withColumn("rest", collapsed)
        .select(*shapes.columns)
    )


def _extend_templates(
    shapes: DataFrame, settings: TreeSettings, stager: Stager
) -> DataFrame:
    """Extend each shape's template with the first segment of `rest`, if any."""
    shapes = shapes.withColumn("segment", F.get("rest", 0)).withColumn(
        "rest", F.slice("rest", 2, F.size("rest"))
    )
    completed = shapes.filter(F.col("segment").isNull())
    pending = shapes.filter(F.col("segment").isNotNull())
    branches = pending.groupBy(*_NODE_KEY, "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    branches = stager(branches, "branches").join(
        stager(_aggregate_nodes(shapes, settings), "nodes"), _NODE_KEY
    )
    branches = stager(branches.withColumn("class", _branch_class(settings)), "classes")
    class_names = branches.groupBy(*_NODE_KEY, "class").agg(
        _template_segment(settings).alias("name")
    )
    segment_lookup = branches.join(
        stager(class_names, "names"), [*_NODE_KEY, "class"]
    ).select(*_NODE_KEY, "segment", "purity", "name")
    extended = pending.join(segment_lookup, [*_NODE_KEY, "segment"]).withColumns(
        {"template": F.concat("template", F.lit("/"), "name"), "prior": F.col("purity")}
    )
    return completed.unionByName(extended.select(*completed.columns)).drop("segment")


def _template_segment(settings: TreeSettings) -> Column:
    """Return the literal segment for a single frequent branch, `{first,...}` for a significant group, else `*`."""
    is_frequent_singleton = (F.count("*") == 1) & (
        F.sum("n_pages") >= settings.min_branch_pages
    )
    merged_name = F.when(F.col("class") < 0, "*").otherwise(
        F.format_string("{%s,...}", F.min("segment"))
    )
    return F.when(is_frequent_singleton, F.min("segment")).otherwise(merged_name)


def _branch_class(settings: TreeSettings) -> Column:
    """Return the key for merging siblings: -1 if a branch is rare or not significant, else its purity band."""
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    sibling_labelled = F.col("node_labelled") - n_labelled
    sibling_bad = F.col("node_bad") - n_bad
    pooled_rate = F.try_divide("node_bad", "node_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(
            F.col("node_labelled"), n_labelled.cast("double") * sibling_labelled
        )
    )
    z_score = F.try_divide(
        F.try_divide(n_bad, n_labelled) - F.try_divide(sibling_bad, sibling_labelled),
        F.sqrt(variance),
    )
    is_significant = (F.abs(z_score) >= settings.min_z_score) & (
        F.col("n_pages") >= settings.min_branch_pages
    )
    band = F.least(
        F.floor(_PURITY_BANDS * F.try_divide(n_bad, n_labelled)),
        F.lit(_PURITY_BANDS - 1),
    )
    return F.when(is_significant, band).otherwise(-1)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}, not {verdict!r}"
            )
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*candidates)
