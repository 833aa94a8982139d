"""Tests for document-level and host-level quality rules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from eventloom.llm.host_quality import (
    fit_prior,
    evaluate_documents,
    compute_text_metrics,
)
from tests.llm.texts import WORD, generate_text

SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_text_metrics_match_reference(documents):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "a ", "a\n", "#😀\t", "\xa0", "\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n\n",
        "a " * 8,
        "a " * 9,
        generate_text(1, 100_000) + " " + generate_text(1, 50),
    ]
    actual = (
        documents(enumerate(texts))
        .select("doc_id", compute_text_metrics("text"))
        .collect()
    )
    assert [tuple(row[1]) for row in sorted(actual)] == [
        compute_reference_metrics(t or "") for t in texts
    ]


def test_drops_all_documents_of_low_quality_host_unless_sample_is_small(
    frame, hot_groups
):
    host_counts = {f"fine{n}": (20, n % 4) for n in range(20)} | {
        "farm": (60, 54),
        "tiny": (3, 2),
    }
    rows = [
        (None, "junk" if n < n_failures else generate_text(n, 30), host)
        for host, (n_documents, n_failures) in host_counts.items()
        for n in range(n_documents)
    ]
    results = evaluate_documents(
        frame(SCHEMA, [*rows, (1, generate_text(0, 30), None)])
    ).collect()
    kept_counts = Counter(row.host for row in results if row.kept)
    rates = {row.host: row.host_failure_rate for row in results}
    assert len(results) == len(rows) + 1
    assert (
        kept_counts["farm"],
        kept_counts["tiny"],
        kept_counts["fine3"],
        kept_counts[None],
    ) == (0, 1, 17, 1)
    assert 0 < rates["fine0"] < rates["tiny"] < 2 / 3 < rates["farm"] < 0.9


def test_reports_failed_rules_by_name(documents):
    line = generate_text(3, 3)
    texts = {
        "": generate_text(1, 20),
        "too_short": None,
        "repetitive": (generate_text(2, 10) + " ") * 3,
        "symbols": generate_text(1, 30).replace(" ", "### "),
        "duplicate_lines": f"{line}\n{line}\n{generate_text(4, 90)}\n{line}\n{line}",
    }
    df = documents(enumerate(texts.values())).withColumn("source", lit("only"))
    results = sorted(
        evaluate_documents(df).select("document", "failed_rules", "kept").collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (rule, not rule) for rule in texts
    ]


def test_fit_prior_recovers_beta_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    sums = {
        "documents": sizes.sum(),
        "failures": failures.sum(),
        "squared_documents": (sizes**2).sum(),
        "weighted_squared_rates": (failures**2 / sizes).sum(),
    }
    prior = fit_prior(len(sizes), sums)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.05)


def test_empty_input_returns_no_rows(frame):
    assert evaluate_documents(frame(SCHEMA, [])).isEmpty()
