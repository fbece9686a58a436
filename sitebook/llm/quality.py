"""Quality filtering with a statistical bound on the false rejection rate in every stratum.

Labelled documents are split by a hash of their id. The proposal split selects a threshold for each
rule. A document's severity is its highest score-to-threshold ratio. The holdout split is used to
test a grid of severity cutoffs in each stratum with an exact binomial test, and the strictest
cutoff that passes is used.

The tests within a stratum are nested, so their family-wise error rate is no higher than that of a
single test. A Bonferroni correction is applied across strata. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from sitebook.functions.sql import exprs
from sitebook.llm.signals import text_signals
from sitebook.llm.tables import materialize, materialize_with_count, text_key
from sitebook.operators.joins import lookup_join

# Documents matching this condition are rejected regardless of calibration.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Scores between 0 and 1, where higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "marks": "try_divide(n_marks, word_chars)",
    "stutters": "try_divide(n_stutters, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

CUTOFF_GRID = tuple(round(1.1**step, 2) for step in range(25))
_IS_PROPOSAL_SPLIT = "pmod(xxhash64(doc_id), 3) = 0"
_SCORE_BINS = 1000
# Cost of rejecting a good document relative to keeping a bad one, used to propose thresholds.
_FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class RiskBound:
    """Upper bound on each stratum's `false_rejection` rate, at the given `confidence` level.

    The bound applies to good documents that pass the base rules, and assumes the labelled ones are
    a random sample of them. `stratum` is an SQL expression over the documents.
    """

    false_rejection: float = 0.03
    confidence: float = 0.95
    stratum: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must be in (0, 1) and confidence in [0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Return one row per row of `docs`, with its `signals.text_signals` and quality verdict.

    `base_failed` is true if a base rule rejects the document. Otherwise it is `kept` if its
    `severity`, which comes from its `worst_rule`, is at or below its stratum's `cutoff`. A stratum
    with too few labels to certify the bound has no cutoff, so only the base rules apply to it.

    `labels` has `doc_id` and `quality`, where 1 means good. Null labels are ignored, and
    conflicting labels count as good. Null text is treated as empty and fails the base rules. A null
    stratum is treated as the empty string. Rows with null or duplicate ids are evaluated normally,
    and duplicate rows count once in calibration. Text is never truncated. Empty input gives empty
    output, and without labels only the base rules apply. Other columns are ignored.
    """
    return _judge(docs, labels, risk)


def drop_rejected(
    docs: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` keeps, with all their columns.

    Rows are materialized with their signals to avoid shuffling the text in a join to the verdicts.
    """
    return _judge(docs, labels, risk, row=struct("*")).where("kept").select("row.*")


def _judge(
    docs: DataFrame, labels: DataFrame, risk: RiskBound, **extra_cols: Column
) -> DataFrame:
    stratum = expr(f"coalesce(STRING({risk.stratum}), '')")
    passthrough = {"text_key": text_key(docs), "stratum": stratum, **extra_cols}
    rows = docs.select(
        "text", *(column.alias(name) for name, column in passthrough.items())
    )
    signals = materialize(text_signals(rows, *passthrough))
    signals = signals.selectExpr(
        "text_key.doc_id", "*", f"{BASE_FAILURE_CONDITION} AS base_failed"
    )
    doc_labels = (
        labels.groupBy("doc_id").agg(*exprs("max(quality) = 1 AS good")).dropna()
    )
    base_passed = signals.drop(*extra_cols).where("NOT base_failed")
    labelled = materialize(base_passed.distinct().join(doc_labels, "doc_id"))
    worst_expr = _most_severe_rule(
        propose_thresholds(labelled.where(_IS_PROPOSAL_SPLIT))
    )
    holdout = labelled.where(f"good AND NOT {_IS_PROPOSAL_SPLIT}").selectExpr(
        "stratum", f"{worst_expr}.severity"
    )
    cutoffs = certify_cutoffs(holdout.toDF("stratum", "severity"), risk)
    return (
        lookup_join(
            signals, materialize(cutoffs.select("stratum", "cutoff")), "stratum"
        )
        .selectExpr(
            "*",
            f"{worst_expr}.severity AS severity",
            f"{worst_expr}.rule AS worst_rule",
        )
        .selectExpr(
            "*", "NOT base_failed AND coalesce(severity <= cutoff, true) AS kept"
        )
    )


def propose_thresholds(labelled: DataFrame) -> dict[str, float]:
    """Return the score threshold that best separates `good` from bad documents for each rule.

    Rules without a positive net gain are omitted. Each threshold is chosen from a histogram, as the
    midpoint of the gap below the scores it rejects.
    """
    rule_bins = ", ".join(
        f"'{rule}', ceil({score} * {_SCORE_BINS})" for rule, score in RULES.items()
    )
    desc_window = "OVER (PARTITION BY rule ORDER BY step DESC)"
    thresholds = (
        labelled.selectExpr("good", f"stack({len(RULES)}, {rule_bins}) AS (rule, step)")
        .groupBy("rule", "step")
        .agg(*exprs(f"sum(IF(good, -{_FALSE_REJECTION_COST}, 1)) AS gain"))
        .selectExpr(
            "rule",
            f"sum(gain) {desc_window} AS gain",
            f"(step - 1 + lead(step) {desc_window}) / 2 AS middle",
        )
        .where("gain > 0 AND middle > 0")
        .groupBy("rule")
        .agg(*exprs(f"max_by(middle, struct(gain, middle)) / {_SCORE_BINS}"))
    )
    return dict(sorted(thresholds.collect()))  # Safe to collect: one row per rule.


def certify_cutoffs(holdout: DataFrame, risk: RiskBound) -> DataFrame:
    """Return the strictest `severity` `cutoff` that meets the risk bound in each `stratum`.

    `holdout` contains good documents only. The result includes `n_good`, `n_rejected` and the
    `p_value` for the null hypothesis that the cutoff rejects too many of them. Strata where no
    cutoff passes are omitted.
    """
    cutoff_structs = ", ".join(
        f"struct({cutoff}D AS cutoff, count_if(severity > {cutoff}D) AS n_rejected)"
        for cutoff in CUTOFF_GRID
    )
    counts, n_strata = materialize_with_count(
        holdout.groupBy("stratum").agg(
            *exprs("count(*) AS n_good", f"array({cutoff_structs}) AS rungs")
        )
    )
    p_value = binomial_lower_tail("n_rejected", "n_good", risk.false_rejection)
    return (
        counts.selectExpr("stratum", "n_good", "inline(rungs)")
        .selectExpr("*", f"{p_value} AS p_value")
        .where(f"p_value <= {(1 - risk.confidence) / max(n_strata, 1)}D")
        .groupBy("stratum")
        .agg(*exprs("min(struct(cutoff, n_good, n_rejected, p_value)) AS strictest"))
        .select("stratum", "strictest.*")
    )


def binomial_lower_tail(k: str, n: str, rate: float) -> str:
    """Build SQL for the probability of at most `k` events in `n` trials, or 1 if `k` >= the mean.

    Terms over 40 standard deviations below `k` are skipped, as they are negligible in a double.
    """
    log_choose = (
        f"{_log_factorial(n)} - {_log_factorial('i')} - {_log_factorial(f'({n} - i)')}"
    )
    term = f"exp({log_choose} + i * ln({rate}D) + ({n} - i) * log1p(-{rate}D))"
    event_counts = f"sequence(greatest(0, {k} - 40 * ceil(sqrt({k}))), {k})"
    return f"IF({k} >= {n} * {rate}D, 1D, aggregate({event_counts}, 0D, (sum, i) -> sum + {term}))"


def _log_factorial(x: str) -> str:
    """Build SQL for ln(x!). Above 20 it uses Stirling's series, accurate to double precision."""
    series = f"1 / (12D * {x}) - 1 / (360 * pow({x}, 3)) + 1 / (1260 * pow({x}, 5))"
    stirling = f"{x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + {series}"
    return f"IF({x} <= 20, ln(factorial(INT(least({x}, 20)))), {stirling})"


def _most_severe_rule(thresholds: dict[str, float]) -> str:
    """Build SQL for a struct of the highest `severity` and its `rule` (null if all scores are 0)."""
    severities = {
        rule: f"{RULES[rule]} / {threshold}D" for rule, threshold in thresholds.items()
    }
    candidates = [
        f"IF({severity} > 0, struct({severity} AS severity, '{rule}' AS rule), NULL)"
        for rule, severity in severities.items()
    ]
    default = "struct(0D AS severity, STRING(NULL) AS rule)"
    return f"array_max(array({', '.join([default, *candidates])}))"
