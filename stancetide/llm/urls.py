"""URL filters by hashed host suffixes and path prefixes.

A rule allows or blocks a host with all its subdomains below a path.  Every URL
is expanded into the expressions under which a rule for it could be stored, such
as ``example.net/`` and ``net/en/``.  The expressions meet the rules in an equi-join on
short hash prefixes; full digests then confirm each hit, and the longest rule wins.
Everything is a column expression, and rule tables of any size can be used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _occurrences(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _prefix(digest: Column) -> Column:
    """The first 32 bits of a digest, the key on which expressions meet rules."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _stored_rules(rules: DataFrame) -> DataFrame:
    """Rules under the digest of their host and the folders of their path.

    ``labels`` and ``folders`` count both, so URLs are expanded only into kinds of
    expressions that some rule has.
    """
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    in_folder = F.length("path") - F.length(F.substring_index("path", "/", -1))
    stored = F.concat(host, F.substr("path", F.lit(1), in_folder))
    usable = rules.where(F.col("path").isNotNull() & (F.length("host") > 0) & F.col("verdict").isin(ALLOW, BLOCK))
    digest = F.sha2(stored, 256)
    return usable.select(
        _prefix(digest).alias("prefix"),
        digest.alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.concat(host, "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        (_occurrences(host, ".") + 1).alias("labels"),
        _occurrences(F.col("path"), "/").alias("folders"),
    )


def _expressions(host: Column, path: Column, kinds: list[tuple[int, int]]) -> Column:
    """The host's last labels with the path's first folders, for each of ``kinds`` that the URL has."""
    shapes = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("folders")) for n, m in kinds])
    fitting = F.filter(shapes, lambda s: (_occurrences(host, ".") + 1 >= s["labels"]) & (_occurrences(path, "/") >= s["folders"]))

    def expression(s: Column) -> Column:
        folders = F.when(s["folders"] > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), s["folders"]), F.lit("/")))
        return F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.coalesce(folders, F.lit("")))

    return F.transform(fitting, expression)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule
    fits its host and all subdomains where the URL's path starts with the rule's.  The
    longest fitting rule decides; of equally long ones that with the longer host, and of
    two equal ones the block.  ``rule`` is then its host and path.  Without one it is
    null and the URL is allowed.

    Every row stays, also repeated ones.  A null URL or one without ``://`` has an
    empty host and path, which no rule fits.  Rules without a host, path or known
    verdict are left out.  Columns of ``pages`` named like the four are replaced.

    Equal URLs are judged once: their hosts and paths are aggregated before any
    shuffle.  Spark broadcasts the rules only while they are small, and splits
    partitions of a host that many URLs share.
    """
    host, path = url_parts(F.col(url))
    located = pages.withColumns({"host": host, "path": path})
    stored = _stored_rules(rules)
    # At most one row for each number of labels and folders that occurs in rules.
    kinds = sorted(map(tuple, stored.select("labels", "folders").distinct().collect()))
    if not kinds:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    places = located.select("host", "path").distinct()
    asked = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), kinds)).alias("expression"))
    asked = asked.withColumn("prefix", _prefix(F.sha2("expression", 256)))
    # Only the prefix is a join key; the digest is worked out again for the few rows that meet.
    confirmed = F.when(F.startswith("path", "rule_path"), F.sha2("expression", 256) == F.col("rule_digest"))
    hits = asked.join(stored, "prefix").where(confirmed)
    precedence = F.struct(F.length("rule"), -F.length("rule_path"), F.col("rule_verdict") == BLOCK, "rule", "rule_verdict")
    found = hits.groupBy("host", "path").agg(F.max(precedence).alias("found")).select("host", "path", "found.rule", "found.rule_verdict")
    kept = [c for c in located.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = located.select(*kept, "host", "path").join(found, ["host", "path"], "left")
    return judged.select(*kept, "host", "path", "rule", F.coalesce("rule_verdict", F.lit(ALLOW)).alias("verdict"))
