"""Allow or block URLs using rules, with a logistic regression fallback when no rule matches.

The features are hashed character n-grams of the host and path. The model is trained with Spark ML and
scored with a single column expression, so scoring stays in the JVM and needs no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from postroom.llm.frames import unpack_row, pack_row

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def _parse_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _hashed_ngrams() -> Column:
    """Return the distinct n-gram hashes of ``host`` and ``path``, with boundary markers and namespaced by column."""

    def hash_ngrams(col_name: str, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), col_name, lit("$")), lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return transform(ngrams, lambda ngram: F.hash(lit(col_name), ngram))

    return array_distinct(
        concat(
            *(
                hash_ngrams(col_name, size)
                for col_name in ("host", "path")
                for size in GRAM_SIZES
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 20_000,
        num_buckets: int = 2**14,
        reg_param: float = 1e-3,
    ) -> "UrlModel":
        """Train on at most ``max_rows`` distinct (``url``, ``blocked``) rows, sampled by hash.

        Rows with a null are ignored. If there is only one class, the model always predicts it. With no
        training rows, it allows every URL.
        """
        train_df = (
            labelled_df.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        train_df = train_df.orderBy(xxhash64("url"), "url", "label").limit(max_rows)
        train_df = (
            train_df.select("label", *_parse_host_and_path())
            .select("label", _hashed_ngrams().alias("grams"))
            .cache()
        )
        try:
            positive_rate = train_df.agg(avg("label")).first()[0]
            if positive_rate in (None, 0, 1):
                return cls([0.0], float("inf" if positive_rate else "-inf"))
            features_df = HashingTF(
                numFeatures=num_buckets, inputCol="grams", outputCol="features"
            ).transform(train_df)
            model = LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=60, tol=1e-4
            ).fit(features_df)
            return cls(model.coefficients.toArray().tolist(), model.intercept)
        finally:
            train_df.unpersist()

    def block_probability(self) -> Column:
        """Score the ``host`` and ``path`` columns. ``F.hash`` maps an integer to the same bucket as ``HashingTF``."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        num_buckets = lit(len(self.weights))
        margin = aggregate(
            _hashed_ngrams(),
            lit(self.intercept),
            lambda acc, ngram: acc + get(weights, pmod(F.hash(ngram), num_buckets)),
        )
        return 1 / (1 + exp(-margin))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_json = json.dumps([rule._asdict() for rule in sorted_rules])
    dotted_host = concat(lit("."), "host")
    matching_rules = F.filter(
        from_json(
            lit(rules_json),
            "array<struct<verdict: string, host: string, path: string>>",
        ),
        lambda rule: dotted_host.endswith(concat(lit("."), rule["host"]))
        & col("path").startswith(rule["path"]),
    )
    return get(matching_rules, 0)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``, which the model scores as usual. The longest
    matching rule applies, and block rules win ties. If none matches, ``rule`` is null and the URL is blocked
    when the probability exceeds ``threshold``. Rows are scored independently and are not deduplicated.
    """
    parsed_df = pages.select(pack_row(), *_parse_host_and_path())
    scored_df = parsed_df.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "probability": model.block_probability(),
        }
    )
    return unpack_row(
        scored_df,
        host=col("host"),
        path=col("path"),
        rule=concat("rule.host", "rule.path"),
        verdict=coalesce(
            "rule.verdict", when(col("probability") > threshold, BLOCK).otherwise(ALLOW)
        ),
        block_probability=col("probability"),
    )
