"""Corpus token counts, and the number of tokens retained after truncation to any context limit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.tokenizer import Tokenizer
from reelkin.operators.skew import add_running_totals
from reelkin.sources.scratch import materialize


class LengthHistogram:
    """Exact histogram of document lengths in tokens. A null or empty text has length 0.

    The corpus is tokenized once, and all queries use the histogram's suffix sums. A corpus of T tokens has at most
    about sqrt(2 T) distinct lengths, so the histogram stays small for any corpus.
    """

    def __init__(self, docs: DataFrame, tokenizer: Tokenizer) -> None:
        lengths = docs.select(tokenizer.token_count().alias("n_tokens"))
        counts = materialize(
            lengths.groupBy("n_tokens")
            .agg(F.count("*").alias("n_docs"))
            .withColumns(
                {"tokens": F.col("n_tokens") * F.col("n_docs"), "corpus": F.lit(0)}
            )
        )
        self.total_docs, self.total_tokens = (
            counts.agg(F.sum("n_docs"), F.sum("tokens")).fillna(0).first()
        )
        sum_columns = {"docs_from_here": "n_docs", "tokens_from_here": "tokens"}
        self._suffix_sums = add_running_totals(
            counts, ["corpus"], [F.desc("n_tokens")], sum_columns
        )

    def table(self) -> DataFrame:
        """Return truncation statistics for each observed length ``n_tokens``, treated as a context limit.

        ``n_docs`` documents have that length and ``docs_longer`` exceed it; ``quantile`` is the fraction that fits.
        Truncating to that length retains ``tokens_kept`` and drops ``tokens_cut``. Between rows, each extra token of
        context retains ``docs_longer`` more tokens, so any limit can be interpolated from the table.
        """
        docs_longer = F.col("docs_from_here") - F.col("n_docs")
        tokens_cut = F.col("tokens_from_here") - F.col("n_tokens") * F.col(
            "docs_from_here"
        )
        total_docs, total_tokens = (
            F.lit(total).cast("bigint")
            for total in (self.total_docs, self.total_tokens)
        )
        return self._suffix_sums.select(
            "n_tokens",
            "n_docs",
            docs_longer.alias("docs_longer"),
            F.try_divide(total_docs - docs_longer, total_docs).alias("quantile"),
            (total_tokens - tokens_cut).alias("tokens_kept"),
            tokens_cut.alias("tokens_cut"),
            total_docs.alias("total_docs"),
            total_tokens.alias("total_tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the smallest observed length ``n_tokens`` covering each ``share`` of documents, or null if none."""
        if not probabilities or not all(
            0 <= probability <= 1 for probability in probabilities
        ):
            raise ValueError("Give at least one share, each from 0 to 1")
        cumulative_docs = self.total_docs - F.col("docs_longer")
        agg_exprs = []
        for probability in probabilities:
            reaches_quantile = cumulative_docs >= math.ceil(
                Fraction(str(probability)) * self.total_docs
            )
            length = F.min(F.when(reaches_quantile, F.col("n_tokens")))
            agg_exprs.append(
                F.struct(
                    F.lit(float(probability)).alias("share"), length.alias("n_tokens")
                )
            )
        return (
            self.table()
            .agg(F.array(agg_exprs).alias("answers"))
            .select(F.inline("answers"))
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Return the number of truncated documents (``docs_longer``) and ``tokens_kept`` per ``context_limit``."""
        if not limits or min(limits) < 0:
            raise ValueError("Give at least one limit, and none below 0")
        agg_exprs = []
        for limit in limits:
            docs_longer, longer_doc_tokens = (
                F.zeroifnull(F.max(F.when(F.col("n_tokens") > limit, F.col(name))))
                for name in ("docs_from_here", "tokens_from_here")
            )
            tokens_kept = (
                self.total_tokens - longer_doc_tokens + limit * docs_longer
            ).alias("tokens_kept")
            context_limit = F.lit(limit).cast("bigint").alias("context_limit")
            agg_exprs.append(
                F.struct(context_limit, docs_longer.alias("docs_longer"), tokens_kept)
            )
        return self._suffix_sums.agg(F.array(agg_exprs).alias("answers")).select(
            F.inline("answers")
        )
