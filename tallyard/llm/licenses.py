"""Licence detection by hashing canonicalized text, using native DataFrame operations.

Documents and known licence texts are normalized the same way, following the SPDX matching guidelines, and then
joined on their digests. Matching is therefore exact after normalization: a licence with one condition changed,
or a sentence that merely mentions a licence, is not reported.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.corpus import broadcast_if_small, text_or_empty
from tallyard.llm.known_licenses import iter_license_texts
from tallyard.operators.frames import create_small_df
from tallyard.sources.scratch import materialize

# Match scopes within a document, from widest to narrowest.
SCOPES = ("text", "paragraph", "line")

# Maps spelling variants to their canonical form. Variants also match inside longer words.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a year or symbol after "copyright", since a wrapped licence line may begin with "copyright holders".
# A trailing "all rights reserved" is preserved so that it can be matched against the catalogue.
_COPYRIGHT_LINE = (
    r"(?:copyright[ :]*(?:\(c\)|©|\d|[\[<{]y)|©|\(c\) *\d).*?(?=all rights reserved|$)"
)
_LIST_NUMBER = r"\d{1,2}[.)] "
_LINE_NOISE = rf"(?m)^[^\p{{L}}\p{{N}}©(\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
# Matches spaces, punctuation and version formatting, so that "version 2.0" and "v2" both normalize to "2".
_IGNORED_TEXT_PATTERN = r"[^a-z\n\p{L}\p{N}](?:(?<=\d\.)0\b)?|v(?:ersion)?[. ]*+(?=\d)"


def canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, normalize spelling, and strip copyright lines, list numbers, punctuation and spaces.

    Line breaks are preserved so that the result can still be split into lines and paragraphs.
    """
    lowercased = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    stripped = F.regexp_replace(
        F.regexp_replace(lowercased, _LINE_NOISE, ""), _IGNORED_TEXT_PATTERN, ""
    )
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        _EQUIVALENT_SPELLINGS.items(),
        stripped,
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one ``license, text`` row per variant. Union your own rows to extend it."""
    return create_small_df(
        spark, list(iter_license_texts()), "license string, text string"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id, canonical_sha256``, all ``licenses``, primary ``license`` and its ``scope``.

    Matches the full text as well as each whole paragraph and line, which detects notices embedded in prose. The
    primary licence is the match with the widest scope, with ties broken by name, or null if nothing matches.

    Null or empty text has no licence. Rows are deduplicated by id (including null) and canonical text.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    license_texts = catalogue.select(
        "license", canonicalize_lines(text_or_empty()).alias("unit")
    )
    valid_texts = license_texts.filter(
        F.col("license").isNotNull() & F.col("unit").rlike("[^\n]")
    )
    digests = materialize(
        valid_texts.select(
            _hash_canonical_text("unit").alias("digest"), "license"
        ).distinct(),
        "license-digests",
    )

    canonical = F.col("canonical")
    by_scope = F.array(
        F.array(canonical),
        F.split(canonical, "\n\n+"),
        F.array_distinct(F.split(canonical, "\n")),
    )
    segments = (
        docs.select("doc_id", canonicalize_lines(text_or_empty()).alias("canonical"))
        .select(
            "doc_id",
            _hash_canonical_text("canonical").alias("canonical_sha256"),
            by_scope.alias("by_scope"),
        )
        .select(
            "doc_id",
            "canonical_sha256",
            F.posexplode_outer("by_scope").alias("scope", "units"),
        )
        .select(
            "doc_id",
            "canonical_sha256",
            "scope",
            F.explode_outer("units").alias("unit"),
        )
    )
    joined = segments.join(
        broadcast_if_small(digests, digests.count()),
        _hash_canonical_text("unit") == F.col("digest"),
        "left",
    )
    is_match = F.col("license").isNotNull()
    doc_matches = (
        joined.filter(is_match | (F.col("scope") == 0))
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_match, F.struct("scope", "license")))
            ).alias("found")
        )
    )
    primary_match = F.get("found", 0)
    return doc_matches.select(
        "doc_id",
        "canonical_sha256",
        F.sort_array(F.array_distinct("found.license")).alias("licenses"),
        primary_match["license"].alias("license"),
        F.get(F.lit(list(SCOPES)), primary_match["scope"]).alias("scope"),
    )


def _hash_canonical_text(column_name: str) -> Column:
    return F.sha2(F.replace(column_name, F.lit("\n")), 256)
