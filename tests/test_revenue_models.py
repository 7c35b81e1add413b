"""Test the revenue models against exact and brute-force reference fits and check their holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.operators import forest, joins
from forecourt.operators.evaluation import (
    compute_regression_metrics,
    estimate_density,
    compute_histogram,
)
from forecourt.operators.forest import ForestModel, ForestSettings
from forecourt.operators.linear import LinearModel
from forecourt.operators.trees import (
    Block,
    Rows,
    Split,
    Tree,
    merge_split_stats,
    bootstrap_weights,
    encode,
    tally,
)
from forecourt.plans import revenue_model
from forecourt.plans.revenue_model import (
    INPUTS,
    load_train_test_split,
    load_model,
    run_scoring,
    run_training,
    save_model,
)
from forecourt.runtime import checkpoint, run_in_parallel, create_local_df
from forecourt.sources.tables import read_table
from forecourt.streaming.sales import stream_score_quotes
from tests.support import assert_same_rows, read_report, make_sales_df

NUMBERS = list(INPUTS.numbers)
TEXTS = list(INPUTS.texts)


def indicators(pdf, train):
    """One-hot encode each categorical feature using the categories seen in training, including null."""
    train_categories, input_categories = (
        frame[TEXTS].fillna("(null)") for frame in (train, pdf)
    )
    return pd.DataFrame(
        {
            (name, value): input_categories[name] == value
            for name in TEXTS
            for value in sorted(set(train_categories[name]))
        }
    )


def predict_least_squares(train, pdf):
    """Predict using the exact minimum-norm least-squares solution on the full one-hot design matrix."""

    def build_design_matrix(frame):
        scaled = (frame[NUMBERS] - train[NUMBERS].mean()) / train[NUMBERS].std(
            ddof=0
        ).replace(0, 1)
        return np.hstack([scaled, indicators(frame, train)]).astype(float)

    feature_means = build_design_matrix(train).mean(axis=0)
    target_mean = train.revenue.mean()
    coefficients = np.linalg.lstsq(
        build_design_matrix(train) - feature_means,
        train.revenue - target_mean,
        rcond=1e-10,
    )[0]
    return (build_design_matrix(pdf) - feature_means) @ coefficients + target_mean


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir):
    return load_train_test_split(spark, odd_dir)


def test_linear_scores_and_errors_match_exact_fit(spark, odd_dir, odd_split):
    train, test = (df.orderBy("sale_id").toPandas() for df in odd_split)
    test = test.assign(
        predicted=predict_least_squares(train, test),
        seen=indicators(test, train).sum(axis=1) == len(TEXTS),
    )
    test = test.assign(error=test.revenue - test.predicted)
    expected = test[["sale_id", "seen", "revenue", "predicted", "error"]].itertuples(
        index=False
    )
    assert_same_rows(revenue_model.linear_revenue_scores(spark, odd_dir), expected)

    expected = [
        (
            brand,
            len(group),
            int((group.revenue == 0).sum()),
            float(group.error.abs().mean()),
            float((group.error**2).mean() ** 0.5),
            float(100 * (group.error.abs() / group.revenue)[group.revenue > 0].mean()),
            float(1 - (group.error**2).mean() / group.revenue.var(ddof=0)),
        )
        for brand, group in test[test.seen].groupby("brand")
    ]
    assert_same_rows(revenue_model.linear_errors_by_brand(spark, odd_dir), expected)


def test_reloaded_linear_model_scores_null_and_unseen_categories(
    spark, odd_dir, odd_split
):
    quotes = read_table(spark, odd_dir, "sale_quotes").toPandas()
    scorable = (
        (quotes.units_sold > 0) & (quotes.unit_price > 0) & quotes.discount_pct.notna()
    )
    expected = zip(
        quotes.quote_id,
        scorable,
        predict_least_squares(odd_split[0].toPandas(), quotes).tolist(),
        strict=True,
    )
    assert_same_rows(
        stream_score_quotes(spark, odd_dir),
        [
            (quote_id, is_scorable, value if is_scorable else None)
            for quote_id, is_scorable, value in expected
        ],
    )


def test_linear_model_recovers_dealer_effects_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(60_000).selectExpr(
        "string(id) AS sale_id",
        "id % 7 AS units_sold",
        "1000000 + id % 1013 AS unit_price",
        "3 AS discount_pct",
        "string(id % 3) AS brand",
        "string(NULL) AS fuel_type",
        "string(id % 10007 % 2) AS region",
        "if(id % 3 = 0, 0, id % 10007) AS dealer_number",
        "string(dealer_number) AS dealer",
        "40 * units_sold + 2 * unit_price + 500 * (id % 3) + 9 * dealer_number AS revenue",
    )
    scored = LinearModel.fit(df, INPUTS).predict(df)
    assert scored.selectExpr("max(abs(predicted - revenue))").first()[0] < 1e-3


def test_linear_model_handles_high_cardinality_brands(spark):
    df = spark.range(40_000).selectExpr(
        "string(id) AS sale_id",
        "id % 7 AS units_sold",
        "id % 1013 AS unit_price",
        "id % 11 AS discount_pct",
        "string(id % 2000) AS brand",
        "'CNG' AS fuel_type",
        "string(id % 3) AS region",
        "string((id % 2000 + id % 97) DIV 100) AS dealer",
        "40 * units_sold + 2 * unit_price + pmod(hash(brand), 900) + pmod(hash(dealer), 500) AS revenue",
    )
    scored = LinearModel.fit(df, INPUTS).predict(df)
    assert scored.selectExpr("max(abs(predicted - revenue))").first()[0] < 1e-3


def test_rare_values_get_their_own_split_thresholds(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS sale_id",
        "if(id = 777, 5, id % 2 * 9) AS units_sold",
        "if(id = 3, 1e12, id % 3) AS unit_price",
        "0 AS discount_pct",
        *[f"'x' AS {name}" for name in TEXTS],
        "id % 2 AS revenue",
    )
    model = ForestModel.fit(df, INPUTS, ForestSettings(trees=1, max_depth=1))
    assert model.edges == [[2.5, 7.0], [0.5, 1.5, 5e11 + 1], []]


def test_task_emits_one_split_stats_row_per_tree_and_node():
    numeric_values = pa.array(np.arange(1000.0))
    categories = pa.array(sorted("abcd" * 250))
    hashes = np.random.default_rng(0).integers(2**63, size=1000)
    block = Block(
        Rows(encode([numeric_values, categories], [[250.5, 500.5, 750.5]])),
        np.arange(1000.0),
        hashes,
    )
    trees = {tree_id: Tree(2 * tree_id + 1, {1: (1000, 5e5)}) for tree_id in (4, 9)}
    for tree in trees.values():
        tree.divide(1, Split(0, 2, 1.0), 500, 4e5)
    split_stats = tally(block, trees, depth=1).to_pylist()
    assert [(row["tree"], row["node"]) for row in split_stats] == [
        (4, 2),
        (4, 3),
        (9, 2),
        (9, 3),
    ]
    assert (split_stats[1]["bin"], split_stats[1]["level"]) == (
        [2, 3, 0, 0],
        [None, None, "c", "d"],
    )


@pytest.fixture(scope="module")
def quirky_sales(spark):
    """Return synthetic sales with revenue offsets for some dealers, including the most frequent and the null dealer."""
    rng = np.random.default_rng(4)
    dealers = ["giant"] * 20 + [None, *[f"d{i}" for i in range(39)]]
    dealer_effects = {"giant": 300, None: -900, "d7": 1500, "d23": 1100, "d31": -700}
    rows = []
    for i in range(3000):
        row = {name: int(rng.integers(1, 9)) for name in NUMBERS}
        row |= {name: ["a", "b", None][rng.integers(3)] for name in INPUTS.categories}
        row |= {"sale_id": str(i), "dealer": dealers[rng.integers(len(dealers))]}
        offset = (
            dealer_effects.get(row["dealer"], 0)
            + 250 * (row["brand"] is None)
            + int(rng.integers(200))
        )
        rows.append(
            row
            | {"revenue": 1000 + 15 * row["units_sold"] * row["unit_price"] + offset}
        )
    return checkpoint(make_sales_df(spark, rows))


def predict_brute_force_tree(pdf, weights, max_depth):
    """Predict each row with a regression tree fitted by exhaustive search over all thresholds and one-hot features."""
    threshold_masks = [
        pdf[name] > value for name in NUMBERS for value in sorted(set(pdf[name]))
    ]
    candidate_splits = np.hstack(
        [np.column_stack(threshold_masks), indicators(pdf, pdf)]
    ).T
    target = pdf.revenue.to_numpy(float)

    def squared_error(mask):
        return (
            weights[mask]
            @ (target[mask] - np.average(target[mask], weights=weights[mask])) ** 2
        )

    def predict_subtree(mask, remaining_depth):
        valid_splits = [
            split
            for split in candidate_splits
            if remaining_depth
            and weights[mask & split].any()
            and weights[mask & ~split].any()
        ]
        if not valid_splits:
            return mask * np.average(target[mask], weights=weights[mask])
        best_split = min(
            valid_splits,
            key=lambda split: squared_error(mask & split)
            + squared_error(mask & ~split),
        )
        return predict_subtree(
            mask & best_split, remaining_depth - 1
        ) + predict_subtree(mask & ~best_split, remaining_depth - 1)

    return predict_subtree(np.ones(len(pdf), bool), max_depth)


@pytest.mark.parametrize(
    "task_rows", [3000, 400], ids=["one block", "dealers cut across blocks"]
)
def test_each_tree_matches_brute_force_fit(quirky_sales, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", task_rows)
    settings = ForestSettings(trees=3, max_depth=4)
    model = ForestModel.fit(quirky_sales, INPUTS, settings)
    hashed = quirky_sales.withColumn(
        "hash", F.xxhash64(F.lit(settings.seed), "sale_id", *INPUTS.columns, "revenue")
    )
    for tree in model.trees:
        scored = ForestModel(INPUTS, model.edges, [tree]).predict(hashed).toPandas()
        weights = next(bootstrap_weights(scored.hash.to_numpy(), [tree])).astype(float)
        expected = predict_brute_force_tree(scored, weights, settings.max_depth)
        assert scored.predicted.to_numpy()[weights > 0] == pytest.approx(
            expected[weights > 0]
        )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 700)


def test_task_limits_block_size_and_emits_each_feature_bin_once(spark, small_blocks):
    df = spark.range(25_000).selectExpr(
        *[f"double(id % 2) AS {name}" for name in NUMBERS],
        *[f"string(id % 3) AS {name}" for name in TEXTS],
        "double(id) AS revenue",
        "xxhash64(id) AS _hash",
    )
    serialized_blocks = (
        forest._blocks(df, 25_000, INPUTS, [[0.5]] * 3).where("shard = 0").toArrow()
    )
    block_sizes = [
        pa.ipc.open_stream(block).read_all().num_rows
        for block in serialized_blocks["block"].to_pylist()
    ]
    assert block_sizes == [700] * 35 + [500]

    tree = Tree(7, {1: (25_000, 3e8)})
    blocks = [
        block
        for batch in serialized_blocks.to_batches()
        for block, _ in forest._deserialize_blocks(batch, {0: tree})
    ]
    split_stats = merge_split_stats(
        [tally(block, {0: tree}, depth=0) for block in blocks]
    )
    (root_stats,) = pa.Table.from_batches(split_stats).to_pylist()
    bin_stats = pd.DataFrame(root_stats)
    weighted_target_sum = sum(
        next(bootstrap_weights(block.hashes, [tree])) @ block.target for block in blocks
    )
    assert len(bin_stats) == 2 * len(NUMBERS) + 3 * len(TEXTS)
    assert set(bin_stats.groupby("feature").total.sum()) == {weighted_target_sum}


def test_forest_is_independent_of_block_size_and_tree_batch_size(
    quirky_sales, monkeypatch
):
    settings = ForestSettings(trees=7, max_depth=5)
    baseline = ForestModel.fit(quirky_sales, INPUTS, settings)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 250)
    monkeypatch.setattr(forest, "TREES_AT_ONCE", 5)
    assert ForestModel.fit(quirky_sales, INPUTS, settings) == baseline


def test_residual_histogram_runs_with_bounded_row_and_tree_batches(
    quirky_sales, small_blocks, monkeypatch
):
    def bounded_tally(block, trees, depth):
        if block.rows.count > 700 or len(trees) > 10:
            raise MemoryError(f"{block.rows.count} rows and {len(trees)} trees at once")
        return tally(block, trees, depth)

    monkeypatch.setattr(forest, "tally", bounded_tally)
    train = quirky_sales.where("int(sale_id) >= 600")
    test = quirky_sales.where("int(sale_id) < 600")
    comparison = revenue_model.compare_models(
        train, test, ForestSettings(trees=50, max_depth=2)
    )
    assert [len(tree.splits) for tree in comparison.forest.trees] == [3] * 50
    assert (
        sum(
            row.row_count
            for row in compute_histogram(comparison.scores, "residual").collect()
        )
        == 600
    )


def test_training_does_not_materialize_all_strings_in_a_block(spark, monkeypatch):
    def bounded_encode(inputs, edges):
        if (size := sum(values.nbytes for values in inputs)) > 4_000_000:
            raise MemoryError(f"{size} bytes of inputs at once")
        return encode(inputs, edges)

    monkeypatch.setattr(forest, "encode", bounded_encode)
    df = spark.range(60_000).selectExpr(
        "string(id) AS sale_id",
        *[f"1 AS {name}" for name in NUMBERS],
        *[f"'x' AS {name}" for name in INPUTS.categories],
        "lpad(id % 50, 200, 'x') AS dealer",
        "if(id % 50 = 7, 900, 100) AS revenue",
    )
    (tree,) = ForestModel.fit(df, INPUTS, ForestSettings(trees=1, max_depth=1)).trees
    assert tree.splits[1].cut == "7".rjust(200, "x")


def test_block_serialization_releases_each_batch_after_encoding():
    allocated_bytes = []

    def generate_batches():
        for _ in range(30):
            allocated_bytes.append(pa.total_allocated_bytes())
            batch = pa.record_batch(
                {
                    "dealer": ["x" * 1000] * 1000,
                    "revenue": [1.0] * 1000,
                    "_hash": [7] * 1000,
                }
            )
            # Round-trip through IPC so the columns share one buffer (about 1 MB here), as they do in a Spark task.
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)

    assert (
        pa.ipc.open_stream(forest._serialize_block(generate_batches(), []))
        .read_all()
        .num_rows
        == 30_000
    )
    assert max(allocated_bytes) - allocated_bytes[0] < 5_000_000


@pytest.mark.parametrize("size", [1, 70, 900])
def test_serialized_block_is_independent_of_input_batch_size(size):
    batch = pa.record_batch(
        {
            "unit_price": np.arange(900.0),
            "brand": ["b", None, "", "a"] * 225,
            "region": pa.nulls(900, pa.string()),
            "dealer": [None] * 100 + [f"d{i // 2:03}" for i in range(800)],
            "revenue": np.arange(900.0),
            "_hash": np.arange(900),
        }
    )
    edges = [np.arange(0.5, 900, 3).tolist()]
    serialized = forest._serialize_block(
        (batch.slice(start, size) for start in range(0, 900, size)), edges
    )
    *features, target, hashes = batch.columns
    assert pa.ipc.open_stream(serialized).read_next_batch().columns == [
        *encode(features, edges),
        target,
        hashes,
    ]


def test_importances_label_one_hot_features_and_saved_model_round_trips(
    spark, quirky_sales, tmp_path
):
    model = ForestModel.fit(quirky_sales, INPUTS, ForestSettings(trees=10))
    importances = dict(model.importances(quirky_sales).collect())
    assert len(importances) == 3 + 3 * 3 + 41
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        min(
            importances[name]
            for name in (
                "units_sold",
                "dealer_d7",
                "dealer_giant",
                "dealer_nan",
                "brand_nan",
            )
        )
        > 0.01
    )
    assert importances["region_a"] < 0.001

    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
    unseen = make_sales_df(
        spark,
        [dict(units_sold=99, unit_price=-1, discount_pct=0, brand="new", dealer="new")],
    )
    assert 1000 < model.predict(unseen).first().predicted < 2000


def test_bootstrap_weights_are_poisson_and_independent_across_trees():
    rng = np.random.default_rng(5)
    trees = [Tree(int(salt) * 2 + 1) for salt in rng.integers(2**63, size=2)]
    weights_a, weights_b = bootstrap_weights(
        rng.integers(-(2**63), 2**63, 200_000), trees
    )
    stats = (
        weights_a.mean(),
        weights_a.var(),
        (weights_a == 0).mean(),
        np.corrcoef(weights_a, weights_b)[0, 1],
    )
    assert stats == pytest.approx((1, 1, np.exp(-1), 0), abs=0.01)


def test_constant_revenue_gives_zero_error_and_selects_linear_model(spark):
    sale = dict(units_sold=1, unit_price=5, discount_pct=0, revenue=5)
    sales = make_sales_df(
        spark, [sale | {"sale_id": name, "dealer": name} for name in "abc"]
    )
    train = sales.where("dealer < 'c'")
    test = sales.where("dealer = 'c'")
    comparison = revenue_model.compare_models(train, test)
    zero_error_metrics = (2, 1, 0, None, 0.0, 0.0, 0.0)
    expected = [
        ("Linear Regression", *zero_error_metrics, True),
        ("Random Forest", *zero_error_metrics, False),
    ]
    assert_same_rows(comparison.metrics, expected)


@pytest.mark.parametrize("kind", [LinearModel, ForestModel])
def test_fit_raises_on_empty_training_set(spark, kind):
    with pytest.raises(ValueError, match="no rows"):
        kind.fit(make_sales_df(spark, []), INPUTS)


def test_training_job_selects_saves_and_reports_best_model(spark, sample_dir, tmp_path):
    linear_metrics, forest_metrics = run_training(
        read_table(spark, sample_dir, "vehicle_sales"), tmp_path / "job"
    ).collect()
    assert 0.85 < linear_metrics.r2 < forest_metrics.r2 and forest_metrics.r2 > 0.9
    assert (linear_metrics.is_best, forest_metrics.is_best) == (False, True)
    residuals = (
        spark.read.parquet(f"{tmp_path}/job/predictions.parquet").toPandas().residual
    )
    assert (len(residuals), (residuals**2).mean() ** 0.5) == pytest.approx(
        (forest_metrics.test_rows, forest_metrics.rmse)
    )

    top_features = read_report(spark, tmp_path / "job", "feature_importance").collect()
    assert [row.position for row in top_features] == list(range(1, 13))
    assert {row.feature for row in top_features[:2]} == {"units_sold", "unit_price"}
    assert top_features[0].importance + top_features[1].importance > 0.8

    sales = read_table(spark, sample_dir, "vehicle_sales").toPandas()
    null_counts = read_report(spark, tmp_path / "job", "nulls_by_column").select(
        "column_name", "missing"
    )
    assert dict(null_counts.collect()) == sales.isna().sum().to_dict()
    precheck = read_report(spark, tmp_path / "job", "precheck")
    assert_same_rows(precheck, revenue_model.history_precheck(spark, sample_dir))

    quotes = read_table(spark, sample_dir, "sale_quotes")
    scored = run_scoring(quotes, f"{tmp_path}/job/model", tmp_path / "scores").join(
        quotes, "quote_id"
    )
    assert (
        scored.where("scorable = (predicted_revenue IS NOT NULL)").count()
        == quotes.count()
    )
    revenue_expr = "units_sold * unit_price * (1 - discount_pct / 100) AS actual"
    assert (
        compute_regression_metrics(
            scored.where("scorable").selectExpr(
                revenue_expr, "predicted_revenue AS predicted"
            )
        )
        .first()
        .r2
        > 0.85
    )


@pytest.fixture(scope="module")
def forest_results(spark, sample_dir):
    """Run the queries that train a full forest concurrently and return their results keyed by query name."""
    query_names = (
        "forest_revenue_scores",
        "forest_feature_importance",
        "residual_histogram",
        "score_quotes_saved_model",
    )
    jobs = [
        lambda name=name: getattr(revenue_model, name)(spark, sample_dir).toPandas()
        for name in query_names
    ]
    return dict(zip(query_names, run_in_parallel(spark, *jobs), strict=True))


def test_forest_scores_all_holdout_sales_within_training_range(
    spark, sample_dir, forest_results
):
    train, test = (df.toPandas() for df in load_train_test_split(spark, sample_dir))
    scores = forest_results["forest_revenue_scores"].merge(
        test, on="sale_id", validate="one_to_one"
    )
    assert len(scores) == len(test) and (scores.actual == scores.revenue).all()
    assert scores.predicted.between(train.revenue.min(), train.revenue.max()).all()
    assert (scores.residual == scores.actual - scores.predicted).all()
    assert (scores.residual**2).mean() <= 0.1 * scores.actual.var(ddof=0)


def test_forest_ranks_units_and_price_as_top_features(forest_results):
    top_features = forest_results["forest_feature_importance"].sort_values("position")
    assert (
        list(top_features.position) == list(range(1, 13))
        and top_features.importance.is_monotonic_decreasing
    )
    assert (
        set(top_features.feature[:2]) == {"units_sold", "unit_price"}
        and 0.95 < top_features.importance.sum() <= 1
    )


def test_residual_histogram_uses_best_model(forest_results):
    residuals = forest_results["forest_revenue_scores"].residual
    bins = forest_results["residual_histogram"].sort_values("bin")
    edges = max(
        (np.histogram_bin_edges(residuals, rule) for rule in ("sturges", "fd")), key=len
    )
    assert set(bins.model_name) == {"Random Forest"}
    assert list(bins.lower_bound) == pytest.approx(edges[:-1])
    assert list(bins.row_count) == np.histogram(residuals, edges)[0].tolist()


def test_saved_model_scores_only_valid_quotes(spark, sample_dir, forest_results):
    quotes = read_table(spark, sample_dir, "sale_quotes").toPandas()
    scored = quotes.merge(
        forest_results["score_quotes_saved_model"], how="outer", validate="one_to_one"
    )
    assert (
        scored.scorable
        == (scored.units_sold > 0)
        & (scored.unit_price > 0)
        & scored.discount_pct.notna()
    ).all()
    assert (scored.predicted_revenue.notna() == scored.scorable).all() and set(
        scored.model_name
    ) == {"Random Forest"}
    assert (
        scored.predicted_revenue.corr(
            scored.eval("units_sold * unit_price * (1 - discount_pct / 100)")
        )
        > 0.92
    )


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(6).standard_t(2, 2000),
        np.arange(41) / 10,
        np.array([0.0] * 20 + [1.0, 9.0]),
    ],
    ids=["heavy tails", "values on the edges", "no spread in the middle"],
)
def test_histogram_matches_numpy(spark, values):
    edges = max(
        (np.histogram_bin_edges(values, rule) for rule in ("sturges", "fd")), key=len
    ).tolist()
    counts = np.histogram(values, edges)[0].tolist()
    expected = [
        (n + 1, edges[n], edges[n + 1], count) for n, count in enumerate(counts)
    ]
    assert_same_rows(
        compute_histogram(create_local_df(spark, values[:, None], "x double"), "x"),
        expected,
    )


@pytest.mark.parametrize(
    "values, expected", [([3.0, 3.0, None], [(1, 3.0, 3.0, 2)]), ([], [])]
)
def test_histogram_handles_constant_and_empty_input(spark, values, expected):
    assert_same_rows(
        compute_histogram(
            create_local_df(spark, [[value] for value in values], "x double"), "x"
        ),
        expected,
    )


def test_residual_density_matches_exact_gaussian_kde(spark, odd_dir):
    residuals = (
        revenue_model.linear_revenue_scores(spark, odd_dir)
        .toPandas()
        .residual.to_numpy()
    )
    grid, density = np.array(
        revenue_model.linear_residual_density(spark, odd_dir).collect()
    ).T
    bandwidth = residuals.std(ddof=1) * len(residuals) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - residuals) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert grid == pytest.approx(np.linspace(residuals.min(), residuals.max(), 200))
    assert density == pytest.approx(kernels.mean(axis=1), rel=1e-5)
    assert estimate_density(spark.range(3).selectExpr("1D AS x"), "x").isEmpty()
