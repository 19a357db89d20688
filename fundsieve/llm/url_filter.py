"""URL allowlist and blocklist filtering, using only built-in DataFrame functions.

A small set of site rules takes precedence. Every other URL is canonicalized and looked up in a
blocklist of any size: a blocked Bloom filter rules out nearly all unlisted URLs without a shuffle,
and only candidate matches are shuffled into an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted
from fundsieve.llm.bloom import MAX_BLOCKS, MAYBE_MEMBER, BlockedBloomFilter
from fundsieve.llm.texts import text_or_empty
from fundsieve.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z_]+|fbclid|gclid|msclkid|mc_cid|mc_eid|ref|sessionid)(=|$)"
)
# The two hex digits of a percent-encoded unreserved character: a letter, a digit or one of -._~
_UNRESERVED_ESCAPE = r"(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "listed")


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    url_column: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to each row.

    The longest matching rule determines the verdict, with ties going to the first. If no rule
    matches, a URL is blocked when it is ``listed``, i.e. a blocklist ``url`` has the same canonical
    form. A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate
    pages are preserved; duplicate or hostless blocklist entries have no effect. Either DataFrame
    may be empty. Existing columns with any of the six output names are overwritten.
    """
    blocked_urls = blocklist.select(
        canonical_url("url").alias("canonical_url")
    ).distinct()
    blocked_urls, metrics = materialize_with_metrics(blocked_urls, n_urls=F.count("*"))
    canonical = F.col("canonical_url")
    # A null in the Bloom filter would send all hostless pages into the join on one skewed key.
    blocked_urls = blocked_urls.where(canonical.isNotNull())
    bloom = BlockedBloomFilter(blocked_urls, canonical, metrics["n_urls"], max_blocks)

    passthrough_cols = quoted(
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    )
    parsed = pages.select(
        F.struct(*passthrough_cols).alias("row"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
        canonical_url(url_column).alias("canonical_url"),
    )
    probed = bloom.probe(parsed, canonical)
    unlisted = probed.where(~F.col(MAYBE_MEMBER)).withColumn("listed", F.lit(False))
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = probed.where(MAYBE_MEMBER).join(lookup, "canonical_url", "left")

    rule = _find_longest_matching_rule(rules)
    is_listed = F.col("listed").eqNullSafe(True)
    return unlisted.unionByName(candidates).select(
        "row.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to a ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return F.translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.`` or ``m.`` prefix, dot segments, empty
    segments, index file name, unnecessary percent-encoding, tracking parameters and fragment. The
    remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        url_host(url), r"^(.*@)?((www\d?|m)\.(?=.+\.))?|\.?(:(80|443)?)?$", ""
    )
    raw_segments = F.split(_normalize_percent_encoding(url_path(url)), "/")
    segments = F.filter(raw_segments, lambda segment: ~segment.isin("", "."))
    resolved = F.when(
        F.array_contains(segments, ".."), _resolve_dot_segments(segments)
    ).otherwise(segments)
    path = F.regexp_replace(
        F.array_join(resolved, "/"), r"(^|/)index\.(html?|php)$", ""
    )
    raw_params = F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    base_url = F.concat_ws("/", host, path)
    query = F.array_join(F.sort_array(params), "&")
    return F.when(
        url_host(url) != "", F.rtrim(F.concat_ws("?", base_url, query), F.lit("?"))
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group_index)


def _resolve_dot_segments(segments: Column) -> Column:
    """Resolve ``..`` path segments with a sort, since a fold would copy the array at every step.

    A segment's height is the number of regular segments after it minus the number of ``..`` after
    it. The resolved path consists of the last segment at each height, down to 0.
    """

    def with_index(segment: Column, reverse_index: Column) -> Column:
        return F.struct(reverse_index.alias("n_later"), segment.alias("name"))

    def with_height(entry: Column, n_later_segments: Column) -> Column:
        height = n_later_segments - (entry["n_later"] - n_later_segments)
        return F.struct(height.alias("height"), entry.alias("entry"))

    def segment_if_last(current: Column, following: Column) -> Column:
        is_last = ~current["height"].eqNullSafe(following["height"])
        return F.when(is_last & (current["height"] >= 0), current["entry"]["name"])

    entries = F.filter(
        F.transform(F.reverse(segments), with_index), lambda x: x["name"] != ".."
    )
    ordered = F.sort_array(F.transform(entries, with_height), asc=False)
    return F.array_compact(
        F.zip_with(ordered, F.slice(ordered, 2, F.size(segments)), segment_if_last)
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column, index: Column) -> Column:
        digits = F.substring(chunk, 1, 2)
        rest = F.substr(chunk, F.lit(3))
        upper_digits = F.translate(digits, "abcdef", "ABCDEF")
        return (
            F.when(index == 0, chunk)
            .when(
                digits.rlike(_UNRESERVED_ESCAPE),
                F.concat(F.unhex(digits).cast("string"), rest),
            )
            .otherwise(F.concat(F.lit("%"), upper_digits, rest))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _find_longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return a struct of the longest matching rule's ``name`` and ``verdict``, or null."""
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))
