"""Allow and block rules for hosts and path prefixes. Rules are held in a DataFrame, so blocklists can be any size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
)

from tillroll.llm.expressions import lower_ascii
from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first :// and the next /, ? or #. Empty if there is no ://."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ? or #."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def parse_rules(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Parse lines such as 'block example.org/ads/' into rows of `action`, `host` and `path`."""
    rules = []
    for line in lines:
        action, _, location = line.partition(" ")
        host, slash, path = location.strip().partition("/")
        if action not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"{line!r} is not 'allow HOST/PATH' or 'block HOST/PATH'")
        rules.append({"action": action, "host": host, "path": slash + path})
    schema = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def _find_longest_matching_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` for each `place` (a host and path struct) with a match.

    To avoid joining a URL to every rule for its domains, look up only its path prefixes at those rules' lengths.
    """
    rules = rules.na.drop(subset=["action", "host", "path"]).withColumn(
        "domain", lower_ascii(col("host"))
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("path")).alias("lengths")
    )
    actions = rules.groupBy(concat("domain", "path").alias("rule")).agg(
        F.min("action").alias("action")
    )
    lengths = materialize(lengths, "rule-lengths")
    actions = materialize(actions, "rule-actions")
    [[max_labels]] = lengths.agg(F.max(size(split("domain", r"\.")))).collect()

    domains = array_distinct(
        array(
            *(
                substring_index("place.host", ".", -n - 1)
                for n in range(max_labels or 1)
            )
        )
    )
    candidates = join_lookup(
        parsed_urls.select("place", explode(domains).alias("domain")),
        lengths,
        "domain",
        "inner",
    )
    prefixes = transform(
        "lengths", lambda length: concat("domain", left(col("place.path"), length))
    )
    matches = join_lookup(
        candidates.select("place", explode(prefixes).alias("rule")),
        actions,
        "rule",
        "inner",
    )
    best_match = F.min(struct(-F.length("rule"), "action", "rule")).alias("best")
    return (
        matches.groupBy("place")
        .agg(best_match)
        .select("place", "best.rule", "best.action")
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `action` to a materialized DataFrame with a `url` column.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. Allow wins ties between rules of
    equal length. Unmatched URLs get a null `rule` and `action`. Rules with a null field are ignored.
    """
    url = col("url")
    parsed_urls = urls.withColumn(
        "place", struct(url_host(url).alias("host"), url_path(url).alias("path"))
    )
    matches = materialize(
        _find_longest_matching_rules(parsed_urls, rules), "ruled-places"
    )
    return join_lookup(parsed_urls, matches, "place").select(
        *urls.columns, "place.*", "rule", "action"
    )
