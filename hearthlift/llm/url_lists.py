"""Point-in-time filtering of web captures against the blocklists and allowlists in effect at fetch time.

A list is a changelog with the columns ``list_name``, ``pattern``, ``action`` and ``effective_at``. A pattern is a
domain, which also matches its subdomains, optionally followed by a path prefix, which matches on whole segments.
A ``block`` or ``allow`` action applies until the pattern's next entry on that list; ``remove`` only ends it. Among
active entries, the longest domain takes precedence, then the longest path, then block over allow.

URLs and patterns are both normalised to ignore schemes, user info, ports, queries, fragments, host case, and extra
dots and slashes.

Both steps use a range-partitioned sort and propagate each interval to the rows that follow it. This spreads a hot
host or a long history over many tasks, and no capture is joined to more than one interval per pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.operators.ordering import with_neighbours
from hearthlift.sources.storage import materialize

# In ascending priority, to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user info, host (group 1, within the 253-character DNS limit), port, and path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?"
    r"([\p{L}\p{N}_][\p{L}\p{N}_.-]{0,253}|\[[0-9A-Fa-f:.]{2,45}\])(?::\d*)?(/[^?#]*)?(?:[?#]|\s*$)"
)
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Materialize ``list_name``, ``domain``, ``path`` and ``action`` with their ``valid_from`` and ``valid_to``.

    Intervals include their start and exclude their end. A null endpoint is unbounded, so an entry without a date
    has always been in effect. Entries with an unparseable pattern or an unknown action are ignored.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    changes = (
        entries.select(
            "list_name",
            *_parse_url("pattern"),
            F.col("effective_at").try_cast("timestamp").alias("valid_from"),
            priority.alias("strength"),
        )
        .filter("domain IS NOT NULL AND strength > 0")
        .groupBy("list_name", "domain", "path", "valid_from")
        .agg(
            F.element_at(F.lit(list(ACTIONS)), F.max("strength").cast("int")).alias(
                "action"
            )
        )
        .withColumn(
            "place",
            F.expr("struct(struct(list_name, domain, path) AS subject, valid_from)"),
        )
    )
    valid_to = "IF(change_above.subject = place.subject, change_above.valid_from, NULL) AS valid_to"
    intervals = with_neighbours(changes, "place", change="place").filter(
        "action != 'remove'"
    )
    return materialize(
        intervals.selectExpr(
            "list_name", "domain", "path", "action", "valid_from", valid_to
        )
    )


def with_list_verdicts(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``verdict``, ``kept``, and the matched entry's ``list_name``, ``pattern`` and ``listed_since`` to each capture.

    The verdict is ``block``, ``allow``, ``unlisted``, or ``invalid`` if the URL is null or has no host. ``kept`` is
    false for ``block`` and ``invalid``. Captures without a valid timestamp are matched against entries with no end.
    Duplicate captures are preserved and get the same verdict. Ties between lists go to the name that sorts last.
    """
    fetch_micros = F.coalesce(
        F.unix_micros(F.col(fetched_at).try_cast("timestamp")), F.lit(_LATEST)
    )
    request = F.struct(*_parse_url(url), fetch_micros.alias("moment")).alias("request")
    active = _as_of_join(
        _find_candidate_patterns(captures.select(request).distinct(), intervals),
        intervals,
    )
    precedence = "length(domain), length(path), action, list_name, domain || path AS pattern, valid_from"
    best_matches = materialize(
        active.groupBy("request").agg(*named(entry=f"max(struct({precedence}))"))
    )

    joined = captures.select(request, F.struct("*").alias("row")).join(
        best_matches, "request", "left"
    )
    verdict = (
        "IF(request.domain IS NULL, 'invalid', coalesce(entry.action, 'unlisted'))"
    )
    added_cols = {
        "verdict": verdict,
        "kept": f"{verdict} IN ('allow', 'unlisted')",
        "list_name": "entry.list_name",
        "pattern": "entry.pattern",
        "listed_since": "entry.valid_from",
    }
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in added_cols
    )
    return joined.select(*passthrough_cols, *named(**added_cols))


def _parse_url(url_col: str) -> list[Column]:
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\.(?=\.|$)", ""
    )
    path = F.regexp_replace(
        F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), r"/(?=/|$)", ""
    )
    return [F.nullif(host, F.lit("")).alias("domain"), path.alias("path")]


def _find_candidate_patterns(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each request to every matching pattern that has ever been on a list."""
    patterns = materialize(intervals.select("list_name", "domain", "path").distinct())
    max_path_depth = patterns.selectExpr("max(size(split(path, '/')))").first()[0] or 1
    url_parts = requests.filter("request.domain IS NOT NULL").select(
        "request",
        *named(
            labels="IF(request.domain RLIKE '^[0-9.]+$|:', array(request.domain), split(request.domain, '[.]'))",
            segments=f"slice(split(request.path, '/'), 1, {max_path_depth})",
        ),
    )
    domains = "transform(labels, (_, i) -> array_join(slice(labels, i + 1, size(labels)), '.'))"
    paths = "transform(segments, (_, i) -> array_join(slice(segments, 1, i + 1), '/'))"
    candidates = url_parts.withColumn("domain", F.explode(F.expr(domains))).withColumn(
        "path", F.explode(F.expr(paths))
    )
    return candidates.select("request", "domain", "path").join(
        patterns, ["domain", "path"]
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the interval of its list and pattern that was valid at request time, dropping unmatched probes."""
    join_key = "struct(list_name, domain, path) AS subject"
    start_micros = f"coalesce(unix_micros(valid_from), {_EARLIEST}L) AS moment"
    interval_starts = intervals.selectExpr(
        join_key,
        start_micros,
        f"struct({join_key}, action, valid_from, valid_to) AS opened",
    )
    requests = probes.selectExpr(join_key, "request.moment", "request")
    # Interval rows have a null request and nulls sort first, so an interval precedes probes at its exact start time.
    timeline = interval_starts.unionByName(requests, allowMissingColumns=True)
    timeline = timeline.selectExpr(
        "struct(subject, moment, request) AS place", "opened"
    )
    return (
        with_neighbours(timeline, "place", latest="opened")
        .filter("opened IS NULL AND latest_below.subject = place.subject")
        .filter(
            "latest_below.valid_to IS NULL OR place.moment < unix_micros(latest_below.valid_to)"
        )
        .select(
            "place.request",
            "place.subject.*",
            "latest_below.action",
            "latest_below.valid_from",
        )
    )
