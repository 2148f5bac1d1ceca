"""Match URLs to allow and block rules by hashed lookup expressions, using only the DataFrame API.

Each URL is expanded into every expression that could match a rule: a host suffix followed by a
path prefix. Expressions are equi-joined to rules with a SHA-256 prefix as the join key, and each
match is verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    flatten,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from shoptrail.llm.tables import ascii_lower, materialize_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("ARRAY<STRUCT<verdict STRING, host STRING, path STRING>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and the next ``/``, ``?`` or ``#``.

    A-Z is lowercased and any port is kept. The result is empty for a null URL or one without
    ``://``.
    """
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and the next ``?`` or ``#``; empty without ``://``."""
    return _url_part(url, 2)


def _host_labels(host: Column | str) -> Column:
    return split(host, r"\.")


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Build a lookup table with one row per expression. On conflict, block overrides allow."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    deduplicated = valid_rules.groupBy(
        ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    ).agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    expression = concat("host", "path")
    compiled = deduplicated.select(
        substring(_digest(expression), 1, prefix_bytes).alias("prefix"),
        _digest(expression).alias("rule_digest"),
        expression.alias("rule"),
        size(_host_labels("host")).alias("host_labels"),
        F.length("path").alias("path_length"),
        when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return materialize_lookup(compiled, "url-rules", octet_length("rule") + 64)


def _rule_shapes(rules: DataFrame) -> Column:
    """Return a scalar subquery of rule shapes: the distinct path lengths per host label count.

    There are few shapes however long the rule list is, and they bound the expansion of a URL with
    thousands of dots or characters.
    """
    shapes = rules.groupBy("host_labels").agg(
        collect_set("path_length").alias("path_lengths")
    )
    return shapes.agg(collect_list(struct("host_labels", "path_lengths"))).scalar()


def _lookup_expressions(shapes: Column) -> Column:
    """Build lookup expressions from a row's ``host`` and ``path`` for each applicable rule shape."""

    def expand_shape(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape.host_labels
        )
        lengths = F.filter(
            shape.path_lengths, lambda length: length <= F.length("path")
        )
        return transform(lengths, lambda length: concat(suffix, left("path", length)))

    applicable = F.filter(
        shapes, lambda shape: shape.host_labels <= size(_host_labels("host"))
    )
    return flatten(transform(applicable, expand_shape))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Classify ``page_id, url`` rows and return ``page_id, host, path, rule, verdict``.

    ``rules`` has ``verdict, host, path``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest matching rule applies, with ties broken by the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path and matches no rule. Rows are
    deduplicated by id, host and path. A rule with a null path matches every path. Rules with no
    host, or with a verdict other than allow or block, are ignored.
    """
    rules = _compile_rules(rules, prefix_bytes)
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    lookups = (
        urls.withColumn("shapes", _rule_shapes(rules))
        .withColumn("expression", explode_outer(_lookup_expressions(col("shapes"))))
        .select("page_id", "host", "path", _digest(col("expression")).alias("digest"))
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
    )
    precedence = struct(F.length("rule"), "host_labels", "rule", "verdict")
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    candidates_by_url = lookups.join(rules, "prefix", "left").groupBy(
        "page_id", "host", "path"
    )
    return candidates_by_url.agg(F.max(verified_match).alias("winner")).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
