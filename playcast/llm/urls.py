"""Allow or block URLs by rule, falling back to a model trained on the rule-labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.frames import (
    MaterializedTable,
    unique_column_name,
    with_column_evaluated_once,
)
from playcast.llm.url_model import UrlTrainer

ALLOW, BLOCK = "allow", "block"

# A rule mapping is inlined into the query plan. Larger rule sets must be passed as a DataFrame.
MAX_INLINE_RULES = 2_000

Rules = Mapping[str, str] | DataFrame


def filter_urls(
    pages_df: DataFrame,
    rules: Rules,
    url_col: str = "url",
    output: str = "url_filter",
    trainer: UrlTrainer = UrlTrainer(),
) -> DataFrame:
    """Add an ``output`` struct with the :func:`apply_rules` fields, ``score`` and ``chance``.

    URLs that match a rule train a model, which predicts the ``verdict`` for unmatched URLs and
    allows those with a probability of at least 0.5. Null URLs are treated as empty strings. The
    model allows everything unless the rules allow at least one URL and block at least one.
    """
    rule_col = unique_column_name(pages_df, f"{output}_rule")
    model_col = unique_column_name(pages_df, f"{output}_model")
    rule_result = F.col(rule_col)
    model_result = F.col(model_col)
    pages_df = apply_rules(pages_df, rules, url_col, rule_col)
    is_allowed = rule_result["verdict"] == ALLOW
    model = trainer.fit(pages_df.select(url_col, is_allowed).toDF("url", "accepted"))
    predicted = F.when(model_result["chance"] >= 0.5, ALLOW).otherwise(BLOCK)
    result = named_struct(
        **{name: rule_result[name] for name in ("host", "path", "rule")},
        verdict=F.coalesce(rule_result["verdict"], predicted),
        **{name: model_result[name] for name in ("score", "chance")},
    )
    return (
        model.judge(pages_df, url_col, model_col)
        .withColumn(output, result)
        .drop(rule_col, model_col)
    )


def apply_rules(
    pages_df: DataFrame, rules: Rules, url_col: str = "url", output: str = "url_rule"
) -> DataFrame:
    """Add an ``output`` struct of ``host``, ``path``, the best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` maps patterns such as ``example.org/es/`` to ``ALLOW`` or ``BLOCK``. A rule matches by
    path prefix on its host and all subdomains. The longest match takes precedence, with ties going
    to ``BLOCK``. If no rule matches, rule and verdict are null.

    A blocklist of any size can be passed as a DataFrame of ``rule`` and ``verdict``. Null rules are
    ignored, and a rule listed with both verdicts resolves to ``BLOCK``.
    """
    parsed_df = with_column_evaluated_once(pages_df, output, _parse_url(F.col(url_col)))
    apply_fn = (
        _apply_rules_by_join if isinstance(rules, DataFrame) else _apply_rules_inline
    )
    return apply_fn(parsed_df, rules, output)


def _apply_rules_inline(
    parsed_df: DataFrame, rules: Mapping[str, str], output: str
) -> DataFrame:
    """Evaluate every rule against every URL, without a shuffle."""
    if len(rules) > MAX_INLINE_RULES:
        raise ValueError(f"Give more than {MAX_INLINE_RULES:,} rules as a table")
    _validate_verdicts(rules.values())
    url_parts = F.col(output)
    matches = [
        F.when(_matches_rule(rule, url_parts["host"], url_parts["path"]), rule)
        for rule in sorted(
            rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
        )
    ]
    best_rule = F.coalesce(*matches, F.lit(None).cast("string"))
    verdicts = F.create_map(*map(F.lit, chain(*rules.items()))).cast(
        "map<string, string>"
    )
    result_df = with_column_evaluated_once(
        parsed_df, output, url_parts.withField("rule", best_rule)
    )
    return result_df.withColumn(
        output, url_parts.withField("verdict", verdicts[url_parts["rule"]])
    )


def _apply_rules_by_join(
    parsed_df: DataFrame, rules_df: DataFrame, output: str
) -> DataFrame:
    match_col = unique_column_name(parsed_df, f"{output}_winner")
    url_parts, match = F.col(output), F.col(match_col)
    best_rules = MaterializedTable.of(
        _find_best_rules(
            parsed_df.select(url_parts.alias("place")), _index_rules(rules_df)
        )
    )
    best_rules = best_rules.for_join.select(F.struct("*").alias(match_col))
    result = named_struct(
        **{field: url_parts[field] for field in ("host", "path")},
        **{field: match["winner"][field] for field in ("rule", "verdict")},
    )
    return (
        parsed_df.join(best_rules, url_parts == match["place"], "left")
        .withColumn(output, result)
        .drop(match_col)
    )


def _index_rules(rules_df: DataFrame) -> MaterializedTable:
    """Index the best rule (``winner``) by ``domain`` and path ``prefix``. Best rules sort first."""
    rule, verdict = F.col("rule"), F.col("verdict")
    rules_df = rules_df.filter(rule.isNotNull())
    _validate_verdicts(row[0] for row in rules_df.select(verdict).distinct().take(3))
    domain, prefix = (
        F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    candidate = named_struct(
        brevity=-F.length(rule), allows=verdict == ALLOW, rule=rule, verdict=verdict
    )
    keys = _ascii_lower(domain).alias("domain"), prefix.alias("prefix")
    return MaterializedTable.of(
        rules_df.groupBy(*keys).agg(F.min(candidate).alias("winner"))
    )


def _find_best_rules(urls_df: DataFrame, rule_index: MaterializedTable) -> DataFrame:
    """Return the best rule (``winner``) for each distinct host and path (``place``) with a match.

    Each path is truncated to the prefix lengths of its domain's rules, and the prefixes are used as
    join keys. This avoids a Cartesian product on domains with many rules and many URLs.
    """
    lengths = F.collect_set(F.length("prefix")).alias("lengths")
    domains = MaterializedTable.of(rule_index.rows.groupBy("domain").agg(lengths))
    max_labels = (
        domains.rows.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    labels = F.split("place.host", r"\.")
    path = F.col("place.path")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    suffixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length(path))
    prefixes = F.transform(valid_lengths, lambda length: F.left(path, length))
    return (
        urls_df.distinct()
        .select("place", F.explode(suffixes).alias("domain"))
        .join(domains.for_join, "domain")
        .select("place", F.explode(prefixes).alias("prefix"), "domain")
        .join(rule_index.for_join, ["domain", "prefix"])
        .groupBy("place")
        .agg(F.min("winner").alias("winner"))
    )


def _validate_verdicts(verdicts: Iterable[str | None]) -> None:
    if not set(verdicts) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url: Column) -> Column:
    url_str = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_str, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return named_struct(host=_ascii_lower(host), path=path)


def _matches_rule(rule: str, host: Column, path: Column) -> Column:
    domain, slash, rest = rule.partition("/")
    domain = domain.encode().lower().decode()
    return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
        slash + rest
    )
