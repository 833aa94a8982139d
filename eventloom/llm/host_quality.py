"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, its remaining documents are rejected too. Raw failure
rates are noisy for hosts with few documents, so rates are shrunk towards a beta prior fitted across
all hosts. The implementation uses only native Spark expressions and never shuffles document text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from eventloom.functions.values import ColumnOrName, column, null_as_false, make_struct
from eventloom.llm.expressions import WORD_PATTERN, indices, let, sanitise_text
from eventloom.llm.groups import join_groups_with_salting
from eventloom.runtime import checkpoint, checkpoint_with_metrics

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document and for rejecting all documents from a host."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    # Number of posterior standard deviations by which a host's rate must exceed the limit.
    host_margin: float = 2.0

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Map each rule name to its failure condition on a ``compute_text_metrics`` struct."""

        def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * metrics[numerator] > percent * metrics[denominator]

        return {
            "too_short": metrics["n_words"] < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbol_percent, "word_chars"
            ),
            "duplicate_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, given by its mean and effective sample size."""

    mean: float
    strength: float


def evaluate_documents(
    documents: DataFrame,
    host: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each row against the ``text`` quality rules and its host's failure rate.

    Returns one row per input row, with a ``document`` struct of the ``carry`` columns, the
    ``compute_text_metrics`` fields, ``failed_rules``, ``host``, ``host_failure_rate``,
    ``host_rejected`` and ``kept``. A row is kept if it fails no rule and its host is not rejected.

    Null text is treated as empty and fails as too short. Rows with a null host are evaluated on
    their text only. Duplicate rows are counted and evaluated separately, and ids do not affect the
    result. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    metrics_df = documents.select(
        struct(*map(column, carry)).alias("document"),
        column(host).cast("string").alias("host"),
        compute_text_metrics("text", rules.repeat_window).alias("measures"),
    )
    conditions = rules.failures(col("measures"))
    failed_rules = array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
    scored_df = checkpoint(
        metrics_df.select(
            "document", "host", "measures.*", failed_rules.alias("failed_rules")
        )
    )

    hosts_df = evaluate_hosts(scored_df, rules).drop("host_failures")
    joined_df = join_groups_with_salting(
        scored_df, hosts_df, ["host"], "host_documents", spread_by="document"
    )
    is_rejected = null_as_false(col("host_rejected"))
    is_kept = (size("failed_rules") == 0) & ~is_rejected
    return joined_df.drop("host_documents").withColumns(
        {"host_rejected": is_rejected, "kept": is_kept}
    )


def evaluate_hosts(
    scored_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into a smoothed failure rate and a rejection flag.

    A host is rejected if the lower credible bound of its rate exceeds both the configured limit and
    the corpus-wide failure rate.
    """
    num_docs = col("host_documents").cast("double")
    num_failures = col("host_failures")
    counts_df = (
        scored_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    hosts = checkpoint_with_metrics(
        counts_df,
        documents=F.sum(num_docs),
        failures=F.sum(num_failures),
        squared_documents=F.sum(num_docs**2),
        weighted_squared_rates=F.sum(num_failures**2 / num_docs),
    )
    prior = fit_prior(hosts.rows, hosts.metrics)

    posterior_strength = num_docs + prior.strength
    rate = (num_failures + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = lower_bound > max(rules.max_host_failure_rate, prior.mean)
    return hosts.frame.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def fit_prior(num_hosts: int, sums: Mapping[str, float]) -> BetaPrior:
    """Fit a beta-binomial by the method of moments. More overdispersion gives a weaker prior."""
    min_strength, max_strength = PRIOR_STRENGTHS
    if not num_hosts:
        return BetaPrior(0.0, max_strength)
    total_docs = sums["documents"]
    mean = sums["failures"] / total_docs
    dispersion_scale = (
        total_docs - sums["squared_documents"] / total_docs - (num_hosts - 1)
    )
    if mean in (0, 1) or dispersion_scale <= 0:
        return BetaPrior(mean, max_strength)
    chi_squared = (sums["weighted_squared_rates"] - total_docs * mean**2) / (
        mean * (1 - mean)
    )
    overdispersion = chi_squared - (num_hosts - 1)
    strength = (
        dispersion_scale / overdispersion - 1 if overdispersion > 0 else max_strength
    )
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def compute_text_metrics(text: ColumnOrName, repeat_window: int = 8) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an n-gram of ``repeat_window`` words that occurs more than once in the text.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    def tokenise_and_measure(text: Column) -> Column:
        tokenised = make_struct(
            words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        return let(
            tokenised,
            lambda tokens: build_metrics(text, tokens["words"], tokens["lines"]),
        )

    return let(sanitise_text(text), tokenise_and_measure)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words = get(sorted_ngrams, i - 1)["words"]
            next_words = get(sorted_ngrams, i + 1)["words"]
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda s, i: least(s - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda w, i: make_struct(words=w, start=i))
        )
        # Most texts have no repeated n-grams, so check with a hash set first to skip the sort.
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + k] for k in range(ngram_size)))

    return let(
        transform(indices(size(words) - ngram_size + 1), build_ngram), count_repeats
    )
