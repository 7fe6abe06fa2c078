"""Suggested corrections for upstream teams. These are heuristic, so staging never applies them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.operators.reshape import union_by_name
from promolens.plans.model import Model
from promolens.quality.feed_checks import PARENT_FEEDS, find_foreign_key_violations
from promolens.session import checkpoint
from promolens.sources.feeds import feed_key


def _normalize_id(column: str) -> Column:
    return F.upper(F.regexp_replace(column, r"[^\p{L}\p{N}]+", "")).alias("loose_id")


def suggest_id_repairs(model: Model) -> DataFrame:
    """Find orphan IDs that match exactly one parent key, ignoring case, whitespace and punctuation.

    ``orphan_rows`` is the number of rows that the suggested correction would fix.
    """
    orphans = (
        find_foreign_key_violations(model)
        .groupBy("relation", "column_name", "missing_id")
        .count()
    )
    parents = dict.fromkeys(
        parent for feed_parents in PARENT_FEEDS.values() for parent in feed_parents
    )
    parent_ids = union_by_name(
        model.keys_of(parent).unpivot([], feed_key(parent), "column_name", "id")
        for parent in parents
    )
    unambiguous_ids = (
        parent_ids.groupBy("column_name", _normalize_id("id"))
        .agg(F.min("id").alias("suggested_id"), F.count("*").alias("candidates"))
        .filter("candidates = 1 AND loose_id <> ''")
    )
    matched = lookup(
        orphans.select("*", _normalize_id("missing_id")),
        unambiguous_ids,
        ["column_name", "loose_id"],
    )
    return matched.selectExpr(
        "relation", "column_name", "missing_id", "suggested_id", "count AS orphan_rows"
    )


def find_place_name_variants(customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Find region and city names that differ from the most frequent spelling only in case, accents or Unicode form.

    Reports group by exact string, so each variant puts ``row_count`` rows in a separate group.
    """
    names = union_by_name(
        df.unpivot([], ["region", "city"], "column_name", "spelling")
        for df in (customers, merchants)
    )
    counts = (
        names.filter("spelling <> ''")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = checkpoint(counts).withColumn(
        "place", F.collate("spelling", "UNICODE_CI_AI")
    )
    canonical_spellings = spellings.groupBy("column_name", "place").agg(
        F.expr("min_by(spelling, struct(-row_count, spelling)) AS usual_spelling")
    )
    variants = lookup(spellings, canonical_spellings, ["column_name", "place"]).filter(
        "spelling <> usual_spelling"
    )
    return variants.select("column_name", "spelling", "usual_spelling", "row_count")
