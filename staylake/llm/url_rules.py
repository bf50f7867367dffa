"""Apply host and path allowlist and blocklist rules to pages.

Each URL is exploded into the host suffixes and path prefixes that a rule could match. These are
equi-joined to the rules on a four-byte SHA-256 prefix, and matches are verified against the full digest.
The rule set can be arbitrarily large, since it is only broadcast after a size check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from staylake.llm.expressions import bind_once, text_or_empty
from staylake.names import unique_column_name
from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir, materialize

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches the userinfo before a host, or the trailing dots and port after it.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(?::[0-9]*+)?\z"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL path; a null path matches any path. The longest rule takes precedence,
    then the longest host, then ``block``. Rules without a host are ignored, and a verdict other than
    allow or block raises ``ValueError``.

    If no rule matches the raw URL, ``rule`` is null and the canonical URL is tried: userinfo, port and
    trailing dots are stripped, repeated slashes are collapsed and an empty path becomes ``/``. A match
    is returned as ``canonical_rule`` and sets the verdict; otherwise the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path and matches no rule.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    with ScratchDir(pages.sparkSession) as scratch:
        hashed_rules, rule_stats = scratch.keep_measured(
            _hash_rules(rules, prefix_bytes),
            labels=collect_set(size(split("rule_host", r"\."))),
            lengths=collect_set(F.length("rule") - F.length("rule_host")),
            invalid=count_if(~coalesce(col("verdict").isin(*VERDICTS), lit(False))),
        )
        if rule_stats["invalid"]:
            raise ValueError(
                f"{rule_stats['invalid']} rules have a verdict other than {VERDICTS}"
            )
        match_keys = _explode_match_keys(
            pages.select("url"),
            list(rule_stats["labels"]),
            list(rule_stats["lengths"]),
            prefix_bytes,
        )
        matches = lookup_join(match_keys, hashed_rules, ["prefix"]).filter(
            col("digest") == col("rule_digest")
        )
        precedence = struct(
            "as_written", F.length("rule"), F.length("rule_host"), "verdict", "rule"
        )
        best_match_col = unique_column_name(pages, "_winner")
        best_matches = materialize(
            matches.groupBy("url").agg(F.max(precedence).alias(best_match_col))
        )
    host, path = _parse_host_and_path()
    best_match = col(best_match_col)
    output_columns = {
        "host": host,
        "path": path,
        "rule": when(best_match["as_written"], best_match["rule"]),
        "canonical_rule": when(~best_match["as_written"], best_match["rule"]),
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }
    return (
        lookup_join(pages, best_matches, ["url"], "left")
        .withColumns(output_columns)
        .drop(best_match_col)
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _fold_case(host), path


def _fold_case(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _digest(host: Column, path: Column) -> Column:
    # "?" never appears in a host or path, so it is an unambiguous separator.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _fold_case(col("host"))
    path = text_or_empty("path")
    hashed_rules = rules.filter(host != "").select(
        substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        host.alias("rule_host"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    return hashed_rules.distinct()


def _explode_match_keys(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Return a row per host suffix and path prefix of each URL, limited to the label counts and lengths in the rules."""

    def build_digests(host: Column, path: Column) -> Column:
        labels = split(host, r"\.")
        counts = F.filter(
            lit(label_counts).cast("array<int>"), lambda count: count <= size(labels)
        )
        lengths = F.filter(
            lit(path_lengths).cast("array<int>"),
            lambda length: length <= F.length(path),
        )
        suffixes = transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )
        return bind_once(
            transform(lengths, lambda length: left(path, length)),
            lambda prefixes: flatten(
                transform(
                    suffixes,
                    lambda suffix: transform(
                        prefixes, lambda prefix: _digest(suffix, prefix)
                    ),
                )
            ),
        )

    host, path = col("host"), col("path")
    raw = struct(host, path)
    canonical = struct(
        regexp_replace(host, _HOST_STRIP_PATTERN, "").alias("host"),
        regexp_replace(concat(lit("/"), path), "/+", "/").alias("path"),
    )
    url_forms = urls.select("url", *_parse_host_and_path()).toDF("url", "host", "path")
    url_forms = url_forms.select(
        "url", posexplode(array_distinct(array(raw, canonical))).alias("nth", "form")
    )
    return url_forms.select(
        "url",
        (col("nth") == 0).alias("as_written"),
        explode(build_digests(col("form.host"), col("form.path"))).alias("digest"),
    ).withColumn("prefix", substring("digest", 1, prefix_bytes))
