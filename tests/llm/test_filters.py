"""Tests for quality filtering, benchmark decontamination and URL filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from postroom.llm import plans
from postroom.llm.decontamination import BROADCAST_BYTES, find_contamination
from postroom.llm.quality import (
    BASE_COUNT_COLUMNS,
    IsolationForest,
    QualityModel,
    score_quality,
)
from postroom.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, filter_urls
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    create_documents_df,
    assign_doc_ids,
    load_sample_documents,
    words,
)
from tests.rows import assert_same_rows, read_table, to_tuples


def brute_force_statistics(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index.setdefault(tokens[pos : pos + 10], set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (pos, n)
            for n in sizes
            for pos in range(len(tokens) - n + 1)
            if tokens[pos : pos + n] in ngram_index
        ]
        matched_positions = {pos + offset for pos, n in matches for offset in range(n)}
        item_ids = {
            str(item_id)
            for pos, n in matches
            for item_id in ngram_index[tokens[pos : pos + n]] - {None}
        }
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(item_ids)
        ), bool(matched_positions)


def fit_and_score_quality(docs_df, labels_df):
    return score_quality(docs_df, QualityModel.fit(docs_df, labels_df))


def test_quality_statistics_handle_edge_cases_without_usable_labels(spark):
    rng = random.Random(9)
    texts = [
        rng.choice(" \n").join(words(rng, count, size))
        for count in (49, 50, 30_000)
        for size in (3, 30, 900)
    ]
    rows = [
        *assign_doc_ids([*texts, "a #b\n\n \na #b\r\na #b\n \n<|>", *EDGE_CASE_TEXTS]),
        (3, texts[3]),
        (None, texts[5]),
    ]
    labels_df = spark.createDataFrame(
        [(None, 0), (4, None), (5, 0), (5, 1)], "doc_id bigint, quality int"
    )
    scored_df = fit_and_score_quality(
        create_documents_df(spark, rows), labels_df
    ).select("doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept")
    expected = [(doc_id, *brute_force_statistics(text)) for doc_id, text in rows]
    assert_same_rows(scored_df, [(*row, not row[-1]) for row in expected])
    assert fit_and_score_quality(create_documents_df(spark, []), labels_df).count() == 0


def test_isolation_forest_scores_outlier_highest():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[9, 0, 0]]])
    scores = IsolationForest.grow(points, trees=100, tree_rows=128).scores(points)
    assert scores.argmax() == 200 and np.median(scores) < 0.5


def test_quality_model_generalizes_to_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    calibration_df, holdout_df = (
        labels_df.filter(pmod(F.hash("doc_id"), lit(2)) == fold) for fold in (0, 1)
    )
    scored_df = (
        fit_and_score_quality(docs_df, calibration_df)
        .filter(~col("base_failed"))
        .join(holdout_df, "doc_id")
    )
    retention_rates = dict(
        to_tuples(scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_quality_statistics_match_brute_force_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = [
        (doc_id, *brute_force_statistics(text))
        for doc_id, text in load_sample_documents(folder)
    ]
    assert_same_rows(
        plans.quality_verdicts(spark, folder).drop("kept", "anomaly"), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 400])
def test_contamination_handles_edge_case_benchmark_items(spark, broadcast_bytes):
    rng = random.Random(10)
    items = assign_doc_ids(
        [" ".join(words(rng, count, 3)) for count in (1, 2, 3, 5, 9, 10, 11, 40, 200)]
    )
    items += [
        (10, None),
        (11, "?!"),
        (12, "LONE"),
        (None, "naïve, 日本語"),
        (12, "nul inside"),
        (100, items[7][1]),
    ]
    texts = [
        rng.choice([" ", ",\n", "_"]).join(words(rng, rng.randrange(80), 4))
        for _ in range(80)
    ]
    texts += [
        items[7][1].upper(),
        " ".join(words(rng, 50_000, 4)),
        *items[6][1].rsplit(" ", 3),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*assign_doc_ids(texts), (1, texts[1]), (None, texts[2])]
    benchmark_df = spark.createDataFrame(items * 2, "item_id bigint, text string")
    actual_df = find_contamination(
        create_documents_df(spark, rows), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    actual_df = actual_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert_same_rows(actual_df, list(brute_force_contamination(rows, items)))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, -1])
def test_contamination_handles_empty_inputs(spark, broadcast_bytes):
    benchmark_df = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert (
        find_contamination(
            create_documents_df(spark, []),
            benchmark_df,
            broadcast_bytes=broadcast_bytes,
        ).count()
        == 0
    )
    actual_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]),
        benchmark_df.limit(0),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_tuples(actual_df.select("n_words", "contaminated")) == [(2, False)]


def test_contamination_matches_brute_force_on_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = [(row.item_id, row.text) for row in read_table(folder, "benchmark")]
    expected = brute_force_contamination(load_sample_documents(folder), items)
    expected = [
        (*counts, len(ids), digest(",".join(ids)), contaminated)
        for *counts, ids, contaminated in expected
    ]
    assert_same_rows(plans.benchmark_contamination(spark, folder), expected)


def test_contamination_shuffle_path_matches_broadcast_index(spark, data_root):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    shuffle_df, broadcast_df = (
        find_contamination(docs_df, benchmark_df, broadcast_bytes=limit)
        for limit in (0, BROADCAST_BYTES)
    )
    assert sorted(to_tuples(shuffle_df)) == sorted(to_tuples(broadcast_df))


def test_longest_matching_url_rule_takes_precedence(spark):
    rules = [
        Rule(ALLOW, "test", "/"),
        Rule(BLOCK, "a.test", "/en/"),
        Rule(ALLOW, "www.a.test", "/en/"),
    ]
    expected = {
        "http://WWW.A.test/en/X?q=/en/#f": (
            "www.a.test",
            "/en/X",
            "www.a.test/en/",
            ALLOW,
        ),
        "x://m.a.test/en/": ("m.a.test", "/en/", "a.test/en/", BLOCK),
        "x://ba.test/en/\n": ("ba.test", "/en/\n", "test/", ALLOW),
        "x://Ä.test?u=x://a.test/en/": ("Ä.test", "", None, BLOCK),
        "://h/" + "p" * 100_000: ("h", "/" + "p" * 100_000, None, BLOCK),
        "a.test/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages_df = spark.createDataFrame(
        [(url, "other", 1) for url in expected] * 2, "url string, host string, row int"
    )
    block_all_model = UrlModel.fit(pages_df.withColumn("blocked", lit(True)))
    assert_same_rows(
        filter_urls(pages_df, block_all_model, rules),
        [(url, 1, *row, 1.0) for url, row in expected.items()] * 2,
    )
    untrained_model = UrlModel.fit(pages_df.withColumn("blocked", lit(None)))
    assert set(to_tuples(filter_urls(pages_df, untrained_model).select("verdict"))) == {
        (ALLOW,)
    }
    assert filter_urls(pages_df.limit(0), untrained_model).count() == 0


def test_url_model_classifies_unseen_sites_without_python_udfs(spark):
    rng = random.Random(11)

    def generate_labeled_urls(count):
        for _ in range(count):
            blocked, (site, page) = rng.random() < 0.3, words(rng, 2)
            topic = rng.choice(
                ["casino", "pills", "poker"]
                if blocked
                else ["garden", "school", "news"]
            )
            yield rng.choice(
                [
                    f"http://{site}{topic}.test/{page}",
                    f"http://{site}.test/{topic}-{page}",
                ]
            ), blocked

    train_df, holdout_df = (
        spark.createDataFrame(generate_labeled_urls(count), ["url", "blocked"])
        for count in (500, 200)
    )
    scored_df = filter_urls(holdout_df, UrlModel.fit(train_df, max_rows=400))
    assert scored_df.filter((col("verdict") == BLOCK) != col("blocked")).count() <= 2
    assert not re.search(
        "EvalPython|Pandas|InArrow",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )
