"""License detection by digest of the canonical text, using only built-in Spark SQL functions.

Canonicalization lowercases the text, strips copyright lines, list markers, punctuation and whitespace, and
normalizes equivalent spellings. The SHA-256 digest is then hash-joined against a catalog. Matching therefore ignores
line wrapping and comment markers, but fails if the wording has changed. The full text is matched to detect license
files, and each complete paragraph and line is matched to detect notices embedded in other documents.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.functions.expressions import named
from hearthlift.llm.license_texts import list_license_texts
from hearthlift.sources.storage import materialize

# Broadcast catalogs of up to this many digests (about 20 MB). Larger ones use a shuffle hash join.
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants found in licenses to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line and an optional trailing "all rights reserved". A symbol, year or placeholder must
# follow the keyword, since a wrapped sentence may also begin with "copyright", and a list item with "(c)".
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:copyright\h*+:?\h*+(?:\(c\)|[©\d<\[{])|\(c\)\h*\d{4}|©).*"
    r"(?:\n[^\p{L}\p{N}]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_LIST_MARKER = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z])[.)]\h"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the entries in ``license_texts`` as a DataFrame with ``license`` and ``text`` columns."""
    licenses_json = json.dumps(
        [{"license": name, "text": text} for name, text in list_license_texts()]
    )
    entries = F.from_json(
        F.lit(licenses_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of license files into ``license`` (the file name without ``.txt``) and ``text`` columns."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        name.alias("license"), F.col("value").alias("text")
    )


def build_license_digests(licenses: DataFrame) -> DataFrame:
    """Materialize a catalog mapping each ``digest`` to its ``license``, taking the minimum if several share a digest.

    Entries with a null license or an empty canonical text are ignored.
    """
    canonical_df = licenses.select(
        "license", F.array_join(_canonicalize_lines("text"), "").alias("canonical")
    )
    valid_df = canonical_df.filter("license IS NOT NULL AND canonical != ''")
    return materialize(
        valid_df.groupBy(F.sha2("canonical", 256).alias("digest")).agg(
            *named(license="min(license)")
        )
    )


def scan_licenses(
    docs: DataFrame, digests: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's id, canonical ``digest``, full-text ``license`` match and all detected ``licenses``.

    ``license`` is null and the sorted ``licenses`` array is empty if nothing matches, as for null or empty text. Rows
    are deduplicated by id (including null) and digest. Only ids, digests and matches are shuffled.
    """
    lines_df = docs.select(
        F.col(doc_id).alias("id"), _canonicalize_lines(text).alias("lines")
    )
    paragraphs = F.transform(
        F.split(F.array_join("lines", " "), "  "),
        lambda part: F.replace(part, F.lit(" ")),
    )
    passages = F.array_remove(F.array_union("lines", paragraphs), "")
    hashed_df = lines_df.select(
        "id",
        F.sha2(F.array_join("lines", ""), 256).alias("whole"),
        F.transform(passages, lambda passage: F.sha2(passage, 256)).alias("parts"),
    )
    candidates_df = hashed_df.select(
        "id",
        "whole",
        F.explode(F.array_prepend("parts", F.col("whole"))).alias("digest"),
    )
    catalog_df = (
        F.broadcast(digests)
        if digests.count() <= MAX_BROADCAST_DIGESTS
        else digests.hint("shuffle_hash")
    )
    matches_df = candidates_df.join(catalog_df, "digest", "left").filter(
        "digest = whole OR license IS NOT NULL"
    )
    aggs = named(
        license="min(license) FILTER (WHERE digest = whole)",
        licenses="sort_array(collect_set(license))",
    )
    result_df = matches_df.groupBy("id", "whole").agg(*aggs)
    return result_df.select(
        F.col("id").alias(doc_id), F.col("whole").alias("digest"), "license", "licenses"
    )


def _canonicalize_lines(text: str) -> Column:
    """Return an array of canonical lines, with words concatenated so that hyphens and line breaks are ignored."""
    lowercased = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    stripped = F.replace(
        F.regexp_replace(lowercased, _COPYRIGHT_LINE, ""), F.lit("&"), F.lit(" and ")
    )
    spelling_map = F.create_map(
        *(F.lit(word) for pair in SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*SPELLINGS), spelling_map[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        words = F.split(F.regexp_replace(line, _LIST_MARKER, ""), _WORD_SEPARATOR)
        return F.array_join(F.transform(words, normalize_spelling), "")

    return F.transform(F.split(stripped, "\n"), canonicalize_line)
