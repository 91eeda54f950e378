"""Allow or block URLs using a sort-merge range join against an arbitrarily large table of host and path rules.

A join key consists of the reversed host labels, a separator and the path, e.g. ``org.example?/es/``. A rule covers the
interval of keys prefixed by its own key, so any two intervals are nested or disjoint. A URL has one key per host
suffix. Rules and URL keys are range-partitioned on the same boundaries and sorted together. A single sweep per range
keeps the active rules on a stack, with the longest prefix match for the current key on top.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.llm.findings import join_findings
from riskmill.llm.frames import ascii_lower, hash_sample, sanitize_text
from riskmill.runtime import create_local_df, materialize, working_table, working_tables

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character cannot appear in a host or a path.
KEY_SEPARATOR = "?"
MAX_HOST_LABELS = 127
SAMPLED_KEYS_PER_RANGE = 32
BOUNDARY_CHARS = 256


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``filter_urls`` from a small collection of (verdict, host, path) tuples."""
    return create_local_df(spark, rules, "verdict string, host string, path string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` (host and path) and its ``verdict`` to each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows, up
    to ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix.
    The longest rule takes precedence, with ties broken by longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or has no host is blocked.

    A rule with a null path matches every path. Rules with an unknown verdict or without a valid DNS host are ignored.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), URL_PATTERN, group) for group in (1, 2)
    )
    url = F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    urls = pages.select(url.alias("doc")).filter("doc.host != ''").distinct()
    with working_tables():
        matches = _range_join(
            working_table(urls, "addresses"),
            working_table(_normalize_rules(rules), "url-rules"),
        )
        precedence = F.struct(F.length("rule"), "labels", "verdict", "rule")
        best_matches = matches.groupBy("doc").agg(F.max(precedence).alias("best"))
        best_matches = materialize(
            best_matches.select("doc", "best.rule", "best.verdict"), "fitting-rules"
        )
    row_bytes = 96 + F.octet_length(F.concat("doc.host", "doc.path", "rule"))
    joined, match_col = join_findings(pages, url, best_matches, row_bytes)
    verdict = F.coalesce(
        F.col(match_col)["verdict"], F.when(host == "", BLOCK).otherwise(default)
    )
    output_columns = {
        "host": url["host"],
        "path": url["path"],
        "rule": F.col(match_col)["rule"],
        "verdict": verdict,
    }
    return joined.withColumns(output_columns).drop(match_col)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_lookup_key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(KEY_SEPARATOR), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``key``, returning the ``rule`` text, number of host ``labels`` and ``verdict``."""
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    labels = _reversed_labels(host)
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK)
        & (host != "")
        & (F.size(labels) <= MAX_HOST_LABELS)
    )
    return valid_rules.groupBy(
        _build_lookup_key(labels, path).alias("key"),
        F.concat(host, path).alias("rule"),
        F.size(labels).alias("labels"),
    ).agg(F.max("verdict").alias("verdict"))


def _range_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each URL (``doc``) and host suffix, return the longest matching rule whose host equals that suffix."""
    depths = F.lit(
        [row.labels for row in rules.select("labels").distinct().collect()]
    ).cast("array<int>")
    labels = _reversed_labels(F.col("doc.host"))
    probes = urls.withColumn("labels", F.explode(depths)).filter(
        F.col("labels") <= F.size(labels)
    )
    probes = probes.withColumn(
        "key", _build_lookup_key(F.slice(labels, 1, F.col("labels")), F.col("doc.path"))
    )
    events = rules.unionByName(probes, allowMissingColumns=True)

    num_ranges = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = hash_sample(events, SAMPLED_KEYS_PER_RANGE * num_ranges, "key", "doc")
    keys = sorted(
        tuple(row)
        for row in sampled.select(
            F.left("key", F.lit(BOUNDARY_CHARS)), F.hash("doc")
        ).collect()
    )
    boundaries = sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )
    partitioned = events.withColumn(
        "range", F.explode_outer(_assign_range_ids(boundaries))
    ).repartition("range")
    ordered = partitioned.sortWithinPartitions("range", "key", F.asc_nulls_last("rule"))
    return ordered.mapInArrow(
        _sweep_prefix_matches, ordered.select("doc", "labels", "rule", "verdict").schema
    )


def _assign_range_ids(boundaries: Sequence[tuple[str, int]]) -> Column:
    """Return the single range ID of a URL key, or the IDs of all ranges that a rule's interval overlaps.

    Each boundary is a (key, URL hash) pair, so a skewed key shared by many subdomains can be split across ranges.
    """

    def find_range_ids(key: str, tiebreak: int, is_rule: bool) -> range:
        if not is_rule:
            range_id = bisect_right(boundaries, (key, tiebreak))
            return range(range_id, range_id + 1)
        last_range_id = bisect_right(
            boundaries, key, key=lambda boundary: boundary[0][: len(key)]
        )
        return range(bisect_left(boundaries, (key,)), last_range_id + 1)

    @F.arrow_udf("array<int>")
    def key_ranges(
        keys: pa.Array, tiebreaks: pa.Array, rule_flags: pa.Array
    ) -> pa.Array:
        events = zip(keys.to_pylist(), tiebreaks.to_pylist(), rule_flags.to_pylist())
        return pa.array(
            [list(find_range_ids(*event)) for event in events], pa.list_(pa.int32())
        )

    return key_ranges("key", F.hash("doc"), F.col("rule").isNotNull())


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted events for longest prefix matches. A rule is active while its key is a prefix of the current key."""
    stack, current_range_id = [], None
    for batch in batches:
        row_indices, matched_rules = [], []
        events = zip(
            *(batch[name].to_pylist() for name in ("range", "key", "rule", "verdict"))
        )
        for row_index, (range_id, key, rule, verdict) in enumerate(events):
            if range_id != current_range_id:
                stack, current_range_id = [], range_id
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                row_indices.append(row_index)
                matched_rules.append(stack[-1])
        if row_indices:
            _, rules, verdicts = zip(*matched_rules)
            matched = batch.select(["doc", "labels"]).take(row_indices)
            yield matched.append_column("rule", pa.array(rules)).append_column(
                "verdict", pa.array(verdicts)
            )
