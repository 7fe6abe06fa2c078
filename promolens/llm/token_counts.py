"""Token count statistics from an exact histogram of document lengths.

One pass over the corpus counts the documents of each token length. Suffix sums over that small table
then give the total, any quantile, and the tokens kept or truncated at any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.tasks import Batches, map_batches, sanitize_text
from promolens.llm.tokenizer import broadcast_encoder
from promolens.operators.ordered import prefix_scan_groups
from promolens.session import write_through


def length_histogram(
    docs: DataFrame, tokenizer: str, text_col: str = "text"
) -> DataFrame:
    """Count documents (``n_docs``) by untruncated length (``n_tokens``). Every row counts; null text has length 0."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_by_length(batches: Batches) -> Batches:
        for batch in batches:
            lengths, doc_counts = np.unique(
                get_encoder().encode(batch["text"]).lengths, return_counts=True
            )
            yield pa.record_batch({"n_tokens": lengths, "n_docs": doc_counts})

    partial_counts = map_batches(
        docs.select(sanitize_text(text_col).alias("text")),
        count_by_length,
        "n_tokens long, n_docs long",
    )
    return partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def compute_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to each row of a :func:`length_histogram`. An empty corpus yields no rows.

    * ``docs_longer``, ``tokens_longer``: the number of longer documents and their total tokens;
    * ``total_docs``, ``total_tokens``: corpus totals;
    * ``quantile``: the fraction of documents with at most ``n_tokens`` tokens;
    * ``truncated_tokens``: the tokens remaining after truncating every document to ``n_tokens``;
    * ``limit_from``: the lowest context limit this row covers; ``n_tokens`` is the highest.
    """
    lengths = write_through(histogram, "length-histogram").withColumns(
        {"_tokens": F.expr("n_tokens * n_docs"), "_length": F.col("n_tokens")}
    )
    prefix_sums = prefix_scan_groups(
        lengths,
        [],
        ["n_tokens"],
        totals={"_docs_shorter": "n_docs", "_tokens_shorter": "_tokens"},
        previous={"_shorter": "_length"},
        group_totals={"total_docs": "n_docs", "total_tokens": "_tokens"},
    )
    return prefix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "total_docs - _docs_shorter - n_docs AS docs_longer",
        "total_tokens - _tokens_shorter - _tokens AS tokens_longer",
        "total_docs",
        "total_tokens",
        "(total_docs - docs_longer) / total_docs AS quantile",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
        "coalesce(_shorter + 1, 0) AS limit_from",
    )


def compute_length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of documents, from :func:`compute_suffix_sums`."""
    probability_array = F.array(
        *[F.lit(Decimal(str(p))).cast("decimal(13,12)") for p in probabilities]
    )
    return (
        suffix_sums.withColumn("share", F.explode(probability_array))
        .withColumn("rank", F.expr("greatest(ceil(share * total_docs), 1)"))
        .filter("total_docs - docs_longer - rank BETWEEN 0 AND n_docs - 1")
        .select(F.col("share").cast("double"), "n_tokens")
    )


def compute_truncation_totals(
    suffix_sums: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count truncated documents and tokens kept and lost per ``context_limit``, from :func:`compute_suffix_sums`."""
    return (
        suffix_sums.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .filter(
            "context_limit >= limit_from AND (context_limit <= n_tokens OR docs_longer = 0)"
        )
        .selectExpr(
            "context_limit",
            "docs_longer + IF(n_tokens > context_limit, n_docs, 0) AS docs_cut",
            "truncated_tokens - docs_cut * (n_tokens - context_limit) AS tokens_kept",
            "total_tokens - tokens_kept AS tokens_lost",
        )
    )
