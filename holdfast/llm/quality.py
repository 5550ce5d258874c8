"""Document-level and host-level quality filters, using only built-in Spark functions.

If most of a host's documents fail, even those that pass are probably not worth keeping. A raw failure rate would
reject a host based on a single document, so rates are shrunk towards a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from holdfast.llm.columns import bind, quoted_column, sanitized_text, with_struct_fields
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next two only affect its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure predicate over the ``text_metrics`` columns."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
            "many_symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * col("word_chars"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with expected rate ``mean`` and a pseudo-count of ``strength`` documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls,
        n_hosts: int,
        n_docs: int,
        squared_docs: float,
        n_failed: int,
        squared_rates: float,
    ) -> "BetaPrior":
        """Fit the prior to the overdispersion of host failure rates by the method of moments (Kleinman, 1973).

        For hosts with n documents and f failures, the arguments are the sums of 1, n, n * n, f and f * f / n. If
        there is no overdispersion, or it cannot be estimated, the prior strength is the corpus size.
        """
        if not n_docs:
            return cls(0.0, 1.0)
        mean = n_failed / n_docs
        excess = squared_rates - n_docs * mean**2 - mean * (1 - mean) * (n_hosts - 1)
        scale = mean * (1 - mean) * (n_docs - squared_docs / n_docs - (n_hosts - 1))
        if excess <= 0 or scale <= 0:
            return cls(mean, float(n_docs))
        return cls(mean, min(max(scale / excess - 1, 1.0), float(n_docs)))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def extract_host(source: Column) -> Column:
    """Extract the lowercase host of a URL, without ``www.``, or null if empty. A plain source name counts as a host."""
    return nullif(regexp_extract(lower(trim(source)), HOST, 1), lit(""))


def text_metrics(text: Column) -> Column:
    """Return a struct of metrics for a non-null text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated word
    trigram). Runs in O(n log n) of the text length, with no shuffle.
    """

    def build_metrics(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(full_text, lit(SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_metrics(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD))
        words = regexp_extract_all(full_text, lit(WORD), 0)
        return bind(
            words,
            lambda words: bind(
                lines, lambda lines: build_metrics(full_text, words, lines)
            ),
        )

    return bind(text, compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting the position-suffixed n-grams makes duplicates adjacent."""

    def build_indexed_ngram(i: Column) -> Column:
        return concat_ws(
            " ", *(words[i + k] for k in range(REPEAT_WINDOW)), i.cast("string")
        )

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return bind(
            transform(
                sorted_ngrams, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
            ),
            lambda w: F.filter(
                sorted_ngrams,
                lambda _, i: (w[i] == get(w, i - 1)) | (w[i] == get(w, i + 1)),
            ),
        )

    def count_newly_covered(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )

    ngrams = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_indexed_ngram)
    )
    starts = transform(
        bind(ngrams, filter_repeated),
        lambda entry: substring_index(entry, " ", -1).cast("int"),
    )
    return aggregate(
        bind(sort_array(starts), count_newly_covered), lit(0), lambda acc, x: acc + x
    )


def compute_document_metrics(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``text_metrics`` columns and ``failed_rules`` (an array of names) per row."""
    input_df = docs.select(
        quoted_column(id_col),
        extract_host(quoted_column(source_col).cast("string")),
        sanitized_text(text_col),
    )
    metrics_df = with_struct_fields(
        input_df.toDF("doc_id", "host", "text"), text_metrics(col("text"))
    ).drop("text")
    failed_rules = array(
        *(when(predicate, name) for name, predicate in rules.failures().items())
    )
    return metrics_df.withColumn("failed_rules", array_compact(failed_rules))


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate the output of ``compute_document_metrics`` to one row per ``host``.

    ``host_documents`` is the document count, ``host_failure_rate`` is the smoothed fraction failing any rule,
    ``rule_rates`` holds the per-rule rates, each with its own prior, and ``host_kept`` is true if the host passes.
    Documents with a null host are excluded.
    """
    failed = col("failed_rules")
    checks = {"any_rule": size(failed) > 0} | {
        name: array_contains(failed, name) for name in rules.failures()
    }
    counts = [
        F.count("*").alias("host_documents"),
        *(count_if(fails).alias(name) for name, fails in checks.items()),
    ]
    hosts = materialize(
        metrics_df.filter(col("host").isNotNull()).groupBy("host").agg(*counts)
    )

    n_docs = col("host_documents").cast("double")
    moments = (
        struct(F.sum(name), F.sum(col(name) / n_docs * col(name))) for name in checks
    )
    size_sums, *failure_sums = hosts.agg(
        struct(F.count("*"), F.sum(n_docs), F.sum(n_docs * n_docs)), *moments
    ).first()
    rates = {
        name: BetaPrior.from_moments(*size_sums, *sums).shrink(col(name), n_docs)
        for name, sums in zip(checks, failure_sums)
    }
    overall_rate = rates.pop("any_rule")
    return hosts.select(
        "host",
        "host_documents",
        overall_rate.alias("host_failure_rate"),
        struct(*(rate.alias(name) for name, rate in rates.items())).alias("rule_rates"),
        (overall_rate <= rules.max_host_failure_rate).alias("host_kept"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``compute_document_metrics`` plus ``host_failure_rate``, ``host_kept``, ``base_failed`` and ``kept``.

    ``base_failed`` flags documents that are too short or repetitive. A document is kept unless that flag is set or
    its host is rejected; a rate equal to the threshold passes. Null text has no words and fails. Documents with a
    null host skip the host check. Every row is counted and returned, regardless of duplicates or id. Other columns
    are not read.

    Text is read once and never shuffled. Host counts are pre-aggregated before the shuffle. Host results are
    broadcast if their measured size is small; otherwise the join salts skewed hosts.
    """
    metrics_df = materialize(
        compute_document_metrics(docs, rules, id_col, text_col, source_col)
    )
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    joined_df = lookup_join(metrics_df, hosts_df, ["host"], "doc_id")
    return joined_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coalesce("host_kept", lit(True)),
        }
    )
