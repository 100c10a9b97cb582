"""Scalability tests for scan counts, shuffles, data skew and partitioning."""

import re
from collections import Counter

import pytest
from pyspark import SparkContext
from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, get, lit, sha2, spark_partition_id, when

from corpusmill.jobs import JOBS
from corpusmill.learning.experiment import Experiment
from corpusmill.learning.svm import FOLDS
from corpusmill.learning.training import train
from corpusmill.learning.training_set import (
    partition_for_concurrent_fits,
    partition_for_solver,
)
from corpusmill.learning.vocabulary import build_vocabulary_table
from corpusmill.operators import joins
from corpusmill.operators.cleaning import clean
from corpusmill.operators.quality import flag_issues
from corpusmill.operators.sampling import limit_per_group
from corpusmill.session import temporary_settings
from corpusmill.sources.collector import Collector
from tests.support import write_tables


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def walk_plan(plan):
    """Yield all plan nodes, including AQE stages and subqueries. Reused subplans appear once."""
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        sequences = (plan.children(), plan.subqueries())
        children = [
            sequence.apply(i) for sequence in sequences for i in range(sequence.size())
        ]
    for node in children:
        yield from walk_plan(node)


def find_plan_nodes(df, prefix):
    return [
        node
        for node in walk_plan(get_final_plan(df))
        if node.nodeName().startswith(prefix)
    ]


def get_shuffle_sizes(df):
    """Return the partition sizes in bytes for each shuffle in the executed plan."""
    map_stats = (stage.mapStats() for stage in find_plan_nodes(df, "ShuffleQueryStage"))
    return [
        list(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed corpus in which one text from one source makes up a third of the rows."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 60_000, 1, 8).select(
        col("id").alias("row_id"),
        sha2(when(is_hot, "stock").otherwise(col("id").cast("string")), 256).alias(
            "text"
        ),
        lit("pos").alias("label"),
        when(is_hot, "hot").otherwise((col("id") % 101).cast("string")).alias("source"),
        lit(10**6).alias("limit"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: clean(df, "conservative"),
        flag_issues,
        lambda df: limit_per_group(df, ["source"], ["row_id"], "limit"),
    ],
    ids=["dropping copies", "flagging copies", "numbering a source"],
)
def test_hot_key_does_not_skew_shuffle_partitions(skewed, operator):
    shuffles = get_shuffle_sizes(operator(skewed))
    assert shuffles
    for sizes in filter(lambda sizes: sum(sizes) > 100_000, shuffles):
        assert max(sizes) < 0.25 * sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_above_broadcast_threshold_matches_regular_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_FREQUENT_KEYS", 5)
    df = skewed.select(
        "row_id", when(col("row_id") % 7 > 0, col("source")).alias("source")
    )
    entries = [
        (name, i)
        for i, name in enumerate(["hot", None, "absent", *map(str, range(50))])
    ]
    lookup_df = joins.create_local_dataframe(spark, entries, "source string, value int")
    joined_df = joins.join_lookup(df, lookup_df, ["source"], how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "source", how).collect()
    )


@pytest.mark.parametrize(
    "name", ["clean_zscore_preset", "length_histograms", "describe_lengths"]
)
def test_texts_are_scanned_once(spark, small_data, name):
    assert len(find_plan_nodes(JOBS[name](spark, small_data), "Scan parquet")) == 1


@pytest.mark.parametrize(
    "name",
    [
        "dedup_exact",
        "dedup_near_whitespace",
        "dedup_near_punctuation",
        "build_batch_prompts",
    ],
)
def test_texts_are_shuffled_at_most_once(spark, small_data, name):
    exchange_schemas = (
        node.schema().simpleString()
        for node in find_plan_nodes(JOBS[name](spark, small_data), "Exchange")
    )
    assert (
        sum("text:" in schema or "buf:" in schema for schema in exchange_schemas) <= 1
    )


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("detect_quality_issues", {}),
        ("train_final_model", {}),
        (
            "compare_strategies",
            {"experiment": Experiment(model_key="nb", iterations=1)},
        ),
    ],
)
def test_multi_action_job_scans_texts_once(
    spark, small_data, monkeypatch, name, options
):
    plans = []

    def capture_plans(cls, method, get_df):
        original = getattr(cls, method)

        def spy(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, spy)

    for method in ("parquet", "save", "text"):
        capture_plans(DataFrameWriter, method, lambda writer: writer._df)
    for method in ("collect", "toArrow", "count"):
        capture_plans(type(spark.range(0)), method, lambda df: df)
    JOBS[name](spark, small_data, **options).collect()
    scans = [
        node
        for plan in plans
        for node in walk_plan(plan)
        if node.nodeName().startswith("Scan parquet")
    ]
    assert sum("text" in scan.requiredSchema().fieldNames() for scan in scans) == 1


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the plan nodes of each table version written, keyed by output path."""
    plans, original_save = {}, DataFrameWriter.save

    def spy_save(writer, path):
        plans[path] = list(walk_plan(writer._df._jdf.queryExecution().sparkPlan()))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return plans


def merge_months(spark, output_dir, row_counts):
    """Merge synthetic monthly batches with the given row counts into ``output_dir``."""
    raw_texts = [
        (10_000 * month + n, f"text {month} {n}", None, None, f"2026-{month:02d}-01")
        for month, n_rows in enumerate(row_counts, 1)
        for n in range(n_rows)
    ]
    data_dir = write_tables(
        output_dir / f"{len(row_counts)}-months", raw_texts=raw_texts
    )
    return JOBS["merge_monthly_collections"](spark, data_dir, str(output_dir))


def test_monthly_batches_are_compacted_in_one_pass(spark, tmp_path, saved_plans):
    assert merge_months(spark, tmp_path, [50] * 6).count() == 300
    compaction_plans = [
        plan for path, plan in saved_plans.items() if "/changes/" not in path
    ][1:]
    assert len(compaction_plans) == 1
    node_names = [node.nodeName().strip() for node in compaction_plans[0]]
    assert node_names.count("Scan parquet") == len(
        ["the first month", "the later months"]
    )
    assert not any("Join" in name for name in node_names)


def test_compaction_file_count_scales_with_data_size(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        small_df, large_df = (
            merge_months(spark, tmp_path / str(n), [500] * n) for n in (3, 6)
        )
        assert {name: spark.conf.get(name) for name in settings} == settings
    assert 2 < len(small_df.inputFiles()) < len(large_df.inputFiles())


def test_small_monthly_batch_does_not_shuffle_corpus(spark, tmp_path, saved_plans):
    merge_months(spark, tmp_path, [2000])
    assert merge_months(spark, tmp_path, [2000, 1]).count() == 2001
    nodes = saved_plans[f"{tmp_path}/corpus/v000002"]
    assert any(
        re.match("BroadcastHashJoin.*LeftAnti", node.simpleString(25)) for node in nodes
    )


def test_solver_input_has_one_partition_per_core(spark):
    df = partition_for_solver(spark.range(0, 10**6, 1, 1).toDF("text_id"), 10**6)
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.fixture
def opinions(tmp_path):
    """Return a data directory of synthetic texts with sentiment labels."""
    pairs = [("good fun", "pos"), ("bad and dull", "neg")] * 10
    rows = [
        {"text_id": i, "text": text, "auto_label": label}
        for i, (text, label) in enumerate(pairs)
    ]
    return write_tables(tmp_path, labeled_texts=rows)


@pytest.fixture
def solver_inputs(monkeypatch):
    """Capture the shuffle count and cached RDD IDs in the input plan of each Spark ML fit."""
    fit_inputs, original_fit = [], Estimator.fit

    def spy_fit(estimator, df):
        nodes = list(walk_plan(df._jdf.queryExecution().executedPlan()))
        relations = (
            node.relation() for node in nodes if node.nodeName() == "InMemoryTableScan"
        )
        cached_rdd_ids = tuple(
            rel.cacheBuilder().cachedColumnBuffers().id() for rel in relations
        )
        fit_inputs.append(
            (sum(node.nodeName() == "Exchange" for node in nodes), cached_rdd_ids)
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return fit_inputs


def test_compared_models_share_cached_vectors_without_reshuffling(
    spark, opinions, solver_inputs
):
    assert [
        row.accuracy for row in JOBS["compare_models"](spark, opinions).collect()
    ] == [1] * 4
    [(n_shuffles, cached_rdd_ids)] = set(solver_inputs)
    assert (n_shuffles, len(cached_rdd_ids)) == (0, 1)
    assert cached_rdd_ids[0] not in spark.sparkContext._jsc.getPersistentRDDs()


def test_folds_are_fitted_and_calibrated_without_a_shuffle(
    spark, opinions, solver_inputs
):
    rows = JOBS["train_calibrated_svm"](spark, opinions).collect()
    assert [row.predicted_label == row.auto_label for row in rows] == [True] * 20
    n_fits = FOLDS * len(["neg", "pos"]) * len(["classifier", "sigmoid"])
    assert [n_shuffles for n_shuffles, _ in solver_inputs] == [0] * n_fits


def test_concurrent_fits_use_one_partition_per_core_in_total(spark, monkeypatch):
    fit_inputs = []

    def spy_fit(estimator, df):
        fit_inputs.append(
            (df.rdd.getNumPartitions(), df.filter("not is_ballast").count())
        )
        return Estimator.fit(estimator, df)

    monkeypatch.setattr(LinearSVC, "fit", spy_fit)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    # Synthetic training data.
    examples_df = spark.range(12_000).selectExpr(
        "id text_id",
        "if(id % 2 = 0, 'good fun', 'bad and dull') text",
        "string(id % 2) auto_label",
    )
    predictions_df = train(examples_df, "svm").predict(examples_df)
    assert fit_inputs == [(3, 8000)] * (FOLDS * 2)
    assert predictions_df.filter("predicted_label = auto_label").count() == 12_000


@pytest.mark.parametrize(
    ("cores", "n_rows", "tasks"),
    [(4, 10**4, 2), (12, 10**6, 5), (12, 10**7, 12), (64, 10**6, 16)],
)
def test_concurrent_fit_partitions_scale_with_row_and_core_count(
    spark, monkeypatch, cores, n_rows, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    df = partition_for_concurrent_fits(spark.range(0, n_rows, 1, cores), n_rows)
    assert (df.rdd.getNumPartitions(), df.count()) == (tasks, n_rows)


def test_term_counting_does_not_explode_each_occurrence(spark):
    texts = array(lit("ho ho hum"), lit("hum"), lit("?"), lit(None))
    docs_df = spark.range(0, 400, 1, 4).select(
        get(texts, spark_partition_id()).alias("text")
    )
    vocab_df = build_vocabulary_table(docs_df)
    expected = [
        ("ho", 200, 100),
        ("hum", 200, 200),
        ("ho ho", 100, 100),
        ("ho hum", 100, 100),
    ]
    assert [(row.term, row.n, row.doc_freq) for row in vocab_df.collect()] == expected
    metrics = (
        node.metrics().get("numOutputRows")
        for node in walk_plan(get_final_plan(vocab_df))
    )
    assert max(metric.get().value() for metric in metrics if metric.isDefined()) == 400


def test_cleaning_scans_once_and_reuses_exchange(spark, small_data):
    cleaned_df = clean(
        spark.read.parquet(f"{small_data}/raw_texts.parquet"), "aggressive"
    )
    assert len(find_plan_nodes(cleaned_df, "Scan parquet")) == 1
    assert len(find_plan_nodes(cleaned_df, "ReusedExchange")) == 1


@pytest.mark.parametrize(
    "name", ["normalize_labels", "agreement_by_source", "swap_inverted_labels"]
)
def test_label_jobs_prune_text_column(spark, small_data, name):
    for scan in find_plan_nodes(JOBS[name](spark, small_data), "Scan parquet"):
        assert "text" not in scan.requiredSchema().fieldNames()


def count_json_parses(df):
    """Count JSON parser calls in the optimized plan, excluding fallback attempts."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(concat")


def test_collector_parses_each_item_once(spark, small_data):
    df = Collector.open(spark, small_data).read()
    assert count_json_parses(df) == len(["hub records", "API responses"])
    n_python_udfs = sum(
        node.udfs().size() for node in find_plan_nodes(df, "ArrowEvalPython")
    )
    assert n_python_udfs == len(
        ["archives", "pages", "feeds", "refused records", "refused APIs"]
    )


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("detect_source_columns", 1),
        ("load_hub_datasets", 1),
        ("parse_annotator_replies", 2),
        ("parse_model_advice", 1),
        ("parse_review_exports", 1),
    ],
)
def test_optimizer_does_not_duplicate_json_parsing(spark, small_data, name, parses):
    assert count_json_parses(JOBS[name](spark, small_data)) == parses


def test_top_k_limit_and_filters_are_pushed_down(spark, small_data):
    plan = get_final_plan(JOBS["examples_per_label"](spark, small_data)).toString()
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull(confidence)" in plan


@pytest.mark.parametrize(
    "name", ["annotate_with_supplied_classifier", "tfidf_weights", "train_naive_bayes"]
)
def test_python_evaluation_uses_single_arrow_udf(spark, small_data, name):
    plan = get_final_plan(JOBS[name](spark, small_data))
    [python_node] = [node for node in walk_plan(plan) if "Python" in node.nodeName()]
    assert (python_node.nodeName(), python_node.udfs().size()) == ("ArrowEvalPython", 1)
