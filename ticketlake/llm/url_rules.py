"""Allow and block rules for URLs, looked up by hashes of host-suffix and path-prefix expressions.

Each URL is expanded into the expressions a rule could be written as: every suffix of its host with as many
labels as some rule's host, each with every prefix of its path that has the length of some rule's path. Expressions meet rules in an
equi-join on the first 32 bits of their SHA-256; the full digest then confirms the match, and the
longest rule decides. URLs are looked up once per distinct host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.exact_dedup import fold_ascii_case

PREFIX_DIGITS = 8  # hexadecimal digits of the joined hash prefix


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty where the URL is null or has no ``://``.
    """
    return fold_ascii_case(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def url_verdicts(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` added (replacing any so named).

    ``rules`` has the columns ``rule`` (``host/path``; its host also stands for all subdomains, its
    path for every path that starts with it) and ``verdict``. The longest rule that fits wins; of
    equal rules with different verdicts, ``block`` does. Without a rule, ``rule`` is null and the
    verdict is ``default``. Null rules are ignored. Repeated URLs all get their row.
    """
    added = ("host", "path", "rule", "verdict")
    urls = urls.select(
        *[c for c in urls.columns if c not in added],
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    slash = F.instr("rule", "/")
    known = rules.where(F.col("rule").isNotNull()).select(
        "rule",
        "verdict",
        F.when(slash > 0, F.length("rule") - slash + 1).otherwise(0).alias("path_length"),
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        F.sha2("rule", 256).alias("rule_digest"),
    )
    # lengths, not rules: there are at most as many as the longest rule has characters
    lengths = [r[0] for r in known.select("path_length").distinct().orderBy("path_length").collect()]
    sizes = [r[0] for r in known.select("labels").distinct().orderBy("labels").collect()]

    suffixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in sizes]).cast("array<int>"), lambda n: n <= F.size(F.split("host", r"\."))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))

    looked_up = (
        urls.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .join(known, F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS))
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .agg(F.max(F.struct(F.length("rule").alias("size"), F.col("verdict") == "block", "rule", "verdict")).alias("hit"))
    )
    return urls.join(looked_up, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *urls.columns,
        F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
    )
