"""URL filtering by explicit rules, falling back to the likelihood ratio of two character language models."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from deskline.llm.expressions import columns_except, sanitize_text
from deskline.llm.logistic import fit_logistic
from deskline.operators.joins import broadcast_if_small
from deskline.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROB = 1 / 256
_CLASSES = ("allow", "block")


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MarkovSettings:
    """Maximum context length in characters, number of folds (one is held out to calibrate) and blocking threshold."""

    max_context: int = 4
    calibration_folds: int = 5
    max_risk: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: MarkovSettings = MarkovSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked. Adds these columns, replacing any with the same names:

    - ``host``: the text after the first ``://`` up to a slash, ``?`` or ``#``, with ASCII letters lowercased;
    - ``path``: the text after the host up to ``?`` or ``#``;
    - ``rule``: host and path of the longest matching rule, or null; a blocking rule wins ties;
    - ``verdict``: taken from the rule, or else from :func:`score_urls`, which trains on the URLs that match a rule;
    - ``log_ratio`` and ``risk``: see :func:`score_urls`.

    A null URL is treated as empty. URLs without ``://`` have an empty host and path and are classified by the models.
    Duplicate rows are kept and get identical results. A URL with no matching rule and a null risk is allowed.
    """
    if any(rule.verdict not in _CLASSES for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    url = sanitize_text(url_col)
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    row = struct(
        *columns_except(pages, ("host", "path", "rule", "verdict", "log_ratio", "risk"))
    )
    parsed = pages.select(
        row, url, host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    ).toDF("row", "url", "host", "path")
    with_rule = parsed.withColumn("fit", _longest_matching_rule(rules))
    scores = score_urls(with_rule.select("url", "fit.verdict"), settings)
    model_verdict = when(col("risk") > settings.max_risk, "block").otherwise("allow")
    return with_rule.join(broadcast_if_small(scores), "url", "left").select(
        "row.*",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "risk",
    )


def score_urls(
    urls: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> DataFrame:
    """Score each distinct ``url`` with models trained on the ``verdict`` labels (allow, block, or null if unlabelled).

    Both models interpolate all context lengths with Witten-Bell smoothing, using exact counts over the deduplicated
    labelled URLs outside the calibration fold. ``log_ratio`` is the block model's log-likelihood minus the allow
    model's, per character. A logistic regression fitted on the calibration fold converts it to ``risk``, the
    probability of being blocked. ``risk`` is null unless the fold contains both classes.
    """
    urls = materialize(urls.groupBy("url").agg(F.max("verdict").alias("verdict")))
    is_calibration = pmod(xxhash64("url"), settings.calibration_folds) == 0
    padded = concat(lit(_START * settings.max_context), lower("url"), lit(_END))
    ngrams = regexp_extract_all(
        padded, lit(f"(?s)(?=(.{{{settings.max_context + 1}}})).")
    )
    occurrences = urls.select(
        "*", when(~is_calibration, col("verdict")).alias("teaches")
    ).select("*", explode(ngrams).alias("gram"))
    counts = occurrences.groupBy("gram").agg(
        *(count_if(col("teaches") == label).alias(label) for label in _CLASSES)
    )
    log_ratios = materialize(
        _ngram_log_ratios(materialize(counts), settings.max_context)
    )
    scored = occurrences.join(broadcast_if_small(log_ratios), "gram").groupBy(
        "url", "verdict"
    )
    scored = materialize(scored.agg(avg("log_ratio").cast("double").alias("log_ratio")))
    return scored.select(
        "url",
        "log_ratio",
        _calibrated_risk(scored.filter(is_calibration)).alias("risk"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _ngram_log_ratios(counts: DataFrame, max_context: int) -> DataFrame:
    """Compute the log probability ratio of each n-gram's last character, as a decimal so that sums are exact."""
    suffixes = counts.select(
        "*", explode(sequence(lit(1), lit(max_context + 1))).alias("order")
    )
    suffixes = suffixes.withColumn("ending", right("gram", "order"))
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(label).alias(label) for label in _CLASSES)
    )
    suffix_counts = materialize(
        suffix_counts.withColumn("context", left("ending", length("ending") - 1))
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_types") for label in _CLASSES),
    )
    stats = materialize(
        suffix_counts.join(
            broadcast_if_small(materialize(context_counts)), "context"
        ).drop("context")
    )

    def log_probability(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            types = level[f"{label}_types"]
            return when(
                total > 0, (level[label] + types * backoff_prob) / (total + types)
            ).otherwise(backoff_prob)

        return log(aggregate("levels", lit(_UNSEEN_CHARACTER_PROB), interpolate))

    return (
        suffixes.drop(*_CLASSES)
        .join(broadcast_if_small(stats), "ending")
        .groupBy("gram")
        .agg(
            sort_array(
                collect_list(struct("order", *stats.drop("ending").columns))
            ).alias("levels")
        )
        .select(
            "gram",
            (log_probability("block") - log_probability("allow"))
            .cast("decimal(8, 5)")
            .alias("log_ratio"),
        )
    )


def _calibrated_risk(calibration_df: DataFrame) -> Column:
    """Fit Platt scaling on a histogram of the calibration fold. Log ratios lie within +/-1000, bounding its size."""
    bins = calibration_df.filter(col("verdict").isNotNull()).groupBy(
        F.round("log_ratio", 2)
    )
    histogram = sorted(
        bins.agg(count_if(col("verdict") == "block"), count("*")).collect()
    )
    log_ratios, blocked, totals = np.array(histogram, float).reshape(-1, 3).T
    if not 0 < blocked.sum() < totals.sum():
        return lit(None).cast("double")
    features = np.column_stack([np.ones_like(log_ratios), log_ratios])
    intercept, slope = fit_logistic(
        features, blocked, totals, prior=np.array([0.0, 1.0]), ridge=0.01
    ).tolist()
    return 1 / (1 + exp(-intercept - slope * col("log_ratio")))
