"""Model and estimator tests: exact outputs against SQL, the rest by brute force or holdout metrics."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorwatch.jobs import training
from rotorwatch.models import per_turbine, studies
from rotorwatch.models.baseline import compute_odds_ratios
from rotorwatch.models.forest import Forest, ForestSettings
from rotorwatch.models.loading import load_model
from rotorwatch.models.node_table import NodeForest, nodes_of_saved_forest, read_nodes
from rotorwatch.models.per_turbine import TurbineForests
from rotorwatch.models.regimes import assign_regimes
from rotorwatch.queries import learning, quality
from rotorwatch.queries.sql import expected_sql, prepend_shared_views
from rotorwatch.schema import FEATURES, MODEL_FEATURES, OPERATING_FEATURES
from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import MINUTE, TRAINING_PERIOD
from rotorwatch.sources.fleet import Fleet
from tests.support import assert_same_rows, roc_auc, rows, run_sql

IN_TRAINING_PERIOD = "BETWEEN TIMESTAMP '2014-05-01' AND TIMESTAMP '2015-01-01'"
AFTER_TRAINING_PERIOD = "ts > TIMESTAMP '2015-01-01'"
SMALL_FOREST = ForestSettings(trees=5, min_split=10, max_depth=3)


def assert_matches_sql(df, query, data_dir):
    """Compare `df` with `query` on the query's columns and return the full result as pandas."""
    result = df.toArrow()
    expected = run_sql(prepend_shared_views(query), data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    return result.to_pandas()


def compute_auc(scored):
    scored = scored.dropna(subset="proba")
    labels = scored.is_fault.to_numpy()
    return roc_auc(scored.proba.to_numpy(), labels, 1 - labels)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic examples: turbine 1 fails on high `heat`, turbine 2 on low, and turbine 3 never."""
    rng = np.random.default_rng(5)
    data = []
    for turbine_id, count in {1: 1200, 2: 200, 3: 20}.items():
        for i, (heat, noise) in enumerate(rng.random((count, 2)).tolist()):
            ts = TRAINING_PERIOD.end + (i - count * 3 // 4) * MINUTE
            is_fault = {1: heat > 0.7, 2: heat < 0.3, 3: False}[turbine_id]
            data.append((turbine_id, ts, noise, heat, 4.0, int(is_fault)))
    sensor_schema = "noise double, heat double, still double"
    return create_small_dataframe(
        spark,
        data,
        f"turbine_id bigint, ts timestamp_ntz, {sensor_schema}, is_fault int",
    )


def test_feature_importances_favour_predictive_sensors(spark, medium_fleet):
    result = learning.trained_feature_importances(spark, medium_fleet)
    assert rows(result, "feature_no", "feature") == list(enumerate(MODEL_FEATURES))
    importances = dict(rows(result, "feature", "importance"))
    assert sum(importances.values()) == pytest.approx(1)
    assert min(importances.values()) == importances["has_missing"] == 0
    assert all(
        importances["blade_angle"] > importances[name]
        for name in ("ambient_temp", *FEATURES[:2])
    )


def test_model_trained_from_uploads_scores_holdout_readings(spark, medium_fleet):
    expected_query = f"""
        WITH records AS ({expected_sql("ingest_scada_files")}),
        chosen AS (
            SELECT DISTINCT sensor FROM records
            WHERE num_value IS NOT NULL AND ts {IN_TRAINING_PERIOD}
                AND sensor NOT IN ('logger_time', 'error_code')),
        known_from AS (
            SELECT turbine_id, sensor, min(ts) AS first_ts
            FROM records SEMI JOIN chosen USING (sensor) WHERE num_value IS NOT NULL GROUP BY ALL)
        SELECT r.turbine_id, ts,
            (SELECT list(sensor ORDER BY sensor) || ['has_missing'] FROM chosen) AS features,
            (episode_id IS NOT NULL)::INTEGER AS is_fault,
            (SELECT count(*) FROM known_from k WHERE k.turbine_id = r.turbine_id AND first_ts <= ts)
                = (SELECT count(*) FROM chosen) AS is_scored
        FROM (SELECT DISTINCT turbine_id, ts FROM records WHERE {AFTER_TRAINING_PERIOD}) r
        LEFT JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
    """
    result = learning.train_from_uploads(spark, medium_fleet)
    scored = assert_matches_sql(
        result.withColumn("is_scored", F.isnotnull("proba")),
        expected_query,
        medium_fleet,
    )
    assert compute_auc(scored) >= 0.8


def test_model_generalizes_to_holdout_period(spark, medium_fleet):
    expected_query = f"SELECT turbine_id, ts, is_fault FROM fault_examples WHERE {AFTER_TRAINING_PERIOD}"
    scored = assert_matches_sql(
        learning.holdout_fault_scores(spark, medium_fleet), expected_query, medium_fleet
    )
    assert scored.proba.between(0, 1).all()
    assert compute_auc(scored) >= 0.8


def test_early_warning_scores_predict_upcoming_faults(spark, medium_fleet):
    expected_query = f"""
        SELECT x.turbine_id, ts, (e.episode_id IS NOT NULL)::INTEGER AS fault_ahead
        FROM fault_examples x
        LEFT JOIN episode_bounds e ON e.turbine_id = x.turbine_id
            AND e.start_ts BETWEEN ts AND ts + INTERVAL 1 HOUR
        WHERE is_fault = 0 AND {AFTER_TRAINING_PERIOD}
    """
    scored = assert_matches_sql(
        learning.early_warning_scores(spark, medium_fleet), expected_query, medium_fleet
    )
    assert compute_auc(scored.rename(columns={"fault_ahead": "is_fault"})) >= 0.65


def test_model_generalizes_to_unseen_turbines(spark, medium_fleet):
    expected_query = """SELECT turbine_id, ts, is_fault,
                   ((dense_rank() OVER (ORDER BY turbine_id) - 1) % 3)::INTEGER AS fold
               FROM fault_examples"""
    assert (
        compute_auc(
            assert_matches_sql(
                learning.cross_validate_turbines(spark, medium_fleet),
                expected_query,
                medium_fleet,
            )
        )
        >= 0.8
    )


def test_tuning_selects_smallest_depth_with_best_auc(spark, medium_fleet):
    expected_query = f"""SELECT unnest([4, 8, 16]) AS max_depth,
                    count(*) FILTER (ts {IN_TRAINING_PERIOD}) AS train_examples,
                    count(*) FILTER ({AFTER_TRAINING_PERIOD}) AS test_examples
                FROM fault_examples"""
    report = assert_matches_sql(
        learning.tune_fault_model(spark, medium_fleet), expected_query, medium_fleet
    )
    assert report.auc.min() >= 0.8
    assert list(report[report.chosen].max_depth) == [
        report[report.auc == report.auc.max()].max_depth.min()
    ]


def test_per_turbine_model_is_trained_when_both_classes_are_present(
    spark, medium_fleet
):
    result = learning.per_turbine_models(spark, medium_fleet).withColumn(
        "has_model", F.isnotnull("proba")
    )
    expected_query = f"""SELECT turbine_id, ts, is_fault,
                     count(*) FILTER (ts {IN_TRAINING_PERIOD}) OVER turbine AS train_examples,
                     count(DISTINCT is_fault) FILTER (ts {IN_TRAINING_PERIOD}) OVER turbine = 2 AS has_model
                 FROM fault_examples WINDOW turbine AS (PARTITION BY turbine_id) QUALIFY {AFTER_TRAINING_PERIOD}"""
    assert compute_auc(assert_matches_sql(result, expected_query, medium_fleet)) >= 0.7


def test_high_volume_turbine_is_trained_in_shards_covering_all_examples(
    spark, planted, tmp_path
):
    TurbineForests.fit(planted, ["noise", "heat"], examples_per_shard=200).save(
        spark, tmp_path
    )
    forests = TurbineForests.load(spark, tmp_path)
    assert forests.features == ["noise", "heat"]

    roots = (
        forests.nodes.where("node_no = 0").toPandas().eval("size = n_normal + n_fault")
    )
    assert roots.groupby("turbine_id").tree_no.nunique().to_dict() == {1: 100, 2: 100}
    assert roots["size"].max() < 300
    assert roots.query("turbine_id == 1 and tree_no < 6")["size"].sum() == 1200

    scored = forests.score(planted).toPandas()
    assert compute_auc(scored) > 0.99
    assert set(scored[scored.proba.isna()].turbine_id) == {3}

    turbine_forest = NodeForest(forests.nodes.where("turbine_id = 2"), forests.features)
    assert (
        compute_auc(turbine_forest.score(planted.where("turbine_id = 2")).toPandas())
        > 0.99
    )


def test_diagnoses_fault_codes_in_holdout_episodes(spark, medium_fleet):
    expected_query = f"""SELECT e.turbine_id, e.ts, arg_min(fault, f.line_id) AS actual_fault
                 FROM fault_examples e
                 JOIN valid_faults f ON f.turbine_id = e.turbine_id AND tick = start_ts
                 WHERE e.{AFTER_TRAINING_PERIOD} GROUP BY ALL"""
    result = assert_matches_sql(
        learning.diagnose_fault_code(spark, medium_fleet), expected_query, medium_fleet
    )
    assert (result.actual_fault == result.predicted_fault).mean() >= 0.45


def test_diagnose_predicts_null_without_training_examples(planted):
    holdout_df = planted.where("year(ts) = 2015 AND minute(ts) > 0").withColumn(
        "actual_fault", F.lit("F1")
    )
    assert set(rows(studies.diagnose(holdout_df), "predicted_fault")) == {(None,)}


def test_feature_elimination_keeps_only_the_predictive_sensor(planted):
    report = studies.eliminate_features(
        planted.where("turbine_id = 1"),
        ["noise", "heat", "still"],
        settings=SMALL_FOREST,
    )
    assert rows(report, "sensors", "weakest", "chosen") == [
        ("heat", "heat", True),
        ("noise,heat", "noise", False),
        ("noise,heat,still", "still", False),
    ]


def test_sensor_selection_refits_the_full_fault_model(spark, small_fleet):
    with patch.object(Forest, "fit", wraps=Forest.fit) as fit_spy:
        report = learning.select_model_sensors(spark, small_fleet).toPandas()
    assert [call.args[2] for call in fit_spy.call_args_list] == [
        ForestSettings(100, 100, None)
    ] * 10
    feature_sets = [set(sensors.split(",")) for sensors in report.sensors]
    assert feature_sets[0] == set(FEATURES) and report.chosen.sum() == 1
    assert [
        features - {weakest} for features, weakest in zip(feature_sets, report.weakest)
    ] == [*feature_sets[1:], set()]


def tree_depth(tree, node: int = 0) -> int:
    children = tree.left_no[node], tree.right_no[node]
    return (
        0 if children[0] < 0 else 1 + max(tree_depth(tree, child) for child in children)
    )


def test_published_trees_are_complete_and_fully_grown(spark, medium_fleet):
    trees = learning.publish_fault_forest(spark, medium_fleet).collect()
    assert sorted(tree.tree_no for tree in trees) == list(range(100))
    assert np.median([tree_depth(tree) for tree in trees]) > 8
    for tree in trees:
        left = np.array(tree.left_no)
        right = np.array(tree.right_no)
        counts = np.column_stack([tree.n_normal, tree.n_fault])
        is_split = left >= 0
        assert (
            counts[is_split] == counts[left[is_split]] + counts[right[is_split]]
        ).all()
        assert counts[is_split].sum(axis=1).min() >= 100
        assert [bool(name) for name in tree.feature] == is_split.tolist()


def test_cross_validation_requires_two_turbines_and_skips_empty_folds(planted):
    examples = planted.withColumns(dict.fromkeys(FEATURES, F.col("heat")))
    with pytest.raises(ValueError, match="two turbines"):
        studies.cross_validate(examples.where("turbine_id = 1"), settings=SMALL_FOREST)
    with patch.object(Forest, "fit", wraps=Forest.fit) as fit_spy:
        scored = studies.cross_validate(
            examples.where("turbine_id < 3"), settings=SMALL_FOREST
        )
    assert fit_spy.call_count == 2
    assert rows(scored.groupBy("fold").count()) == [(0, 1200), (1, 200)]


def test_fit_does_not_explode_examples_and_sharded_scoring_matches_unsharded(
    planted, capsys
):
    forests = TurbineForests.fit(planted, ["noise", "heat"], SMALL_FOREST)
    forests.nodes.explain()
    assert "Generate" not in capsys.readouterr().out
    expected = forests.score(planted).toArrow()
    with patch.object(per_turbine, "READINGS_PER_PART", 300):
        assert_same_rows(forests.score(planted), expected)


def test_forest_is_deterministic_across_repartitioning_and_save_load(
    spark, planted, tmp_path
):
    forest = Forest.fit(planted, ["noise", "heat"], SMALL_FOREST)
    expected = forest.score(planted).toArrow()
    Forest.fit(planted.repartition(7), ["noise", "heat"], SMALL_FOREST).save(
        spark, tmp_path
    )
    assert_same_rows(load_model(spark, tmp_path).score(planted), expected)

    incomplete_df = create_small_dataframe(
        spark, [(None, 0.5), (0.5, float("nan"))], "noise double, heat double"
    )
    assert rows(forest.score(incomplete_df), "proba") == [(None,), (None,)]


def test_exported_forest_matches_original_probabilities(spark, small_fleet, tmp_path):
    fleet = Fleet(spark, small_fleet)
    model_path = tmp_path / "model"
    nodes_path = tmp_path / "nodes"
    examples = training.publish_model(
        fleet.readings(), fleet.faults(), model_path, settings=SMALL_FOREST
    )
    training.export_model(spark, model_path, nodes_path)
    original, exported = (
        load_model(spark, path).score(examples) for path in (model_path, nodes_path)
    )
    assert_same_rows(exported, original.toArrow())


def test_multi_pass_forest_matches_single_pass(spark, awkward_fleet):
    fleet = Fleet(spark, awkward_fleet)
    nodes = read_nodes(spark, fleet.model_path)
    readings = fleet.readings()
    single_pass = NodeForest(nodes)
    multi_pass = NodeForest(nodes, nodes_per_pass=60)
    assert_same_rows(multi_pass.score(readings), single_pass.score(readings).toArrow())
    complete_df = readings.dropna(subset=FEATURES)
    assert_same_rows(
        multi_pass.explain(complete_df), single_pass.explain(complete_df).toArrow()
    )


def test_forest_learns_from_infinite_feature_values(planted):
    infinite_df = planted.withColumn(
        "heat", F.expr("if(is_fault = 1, double('inf'), noise)")
    )
    forest = Forest.fit(infinite_df, ["heat"], SMALL_FOREST)
    assert compute_auc(forest.score(infinite_df).toPandas()) > 0.95


def test_forest_accepts_single_class_and_rejects_empty_input(planted):
    no_fault_df = planted.where("turbine_id = 3")
    assert set(
        rows(
            Forest.fit(no_fault_df, ["heat"], ForestSettings(trees=3)).score(
                no_fault_df
            ),
            "proba",
        )
    ) == {(0,)}
    with pytest.raises(ValueError, match="no examples"):
        Forest.fit(no_fault_df.limit(0), ["heat"], SMALL_FOREST)


def test_logistic_baseline_matches_newtons_method(spark, medium_fleet):
    examples = run_sql(
        prepend_shared_views(
            f"SELECT * FROM fault_examples WHERE ts {IN_TRAINING_PERIOD}"
        ),
        medium_fleet,
    )
    features = examples.select(FEATURES).to_pandas()
    labels = examples["is_fault"].to_numpy()
    design = ((features - features.mean()) / features.std()).assign(intercept=1.0)
    matrix = design.to_numpy()
    penalty = np.diag([0.01] * 10 + [0.0])
    weights = np.zeros(11)
    for _ in range(30):
        proba = 1 / (1 + np.exp(-matrix @ weights))
        gradient = matrix.T @ (proba - labels) / len(labels) + penalty @ weights
        hessian = (matrix.T * proba * (1 - proba)) @ matrix / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    result = learning.logistic_fault_baseline(spark, medium_fleet)
    assert set(rows(result, "examples")) == {(len(labels),)}
    expected = dict(zip(design.columns, np.exp(weights)))
    assert dict(rows(result, "term", "odds_ratio")) == pytest.approx(expected, rel=1e-6)


def test_baseline_ignores_constant_feature_and_requires_both_classes(planted):
    assert (
        dict(
            rows(compute_odds_ratios(planted, ["heat", "still"]), "term", "odds_ratio")
        )["still"]
        == 1
    )
    assert compute_odds_ratios(planted.where("turbine_id = 3"), ["heat"]).count() == 0


def test_regime_clusters_are_compact_converged_and_ordered_by_wind_speed(
    spark, medium_fleet
):
    readings_query = f"""SELECT turbine_id, ts, {", ".join(OPERATING_FEATURES)} FROM stored_readings
                   WHERE list_count([{", ".join(OPERATING_FEATURES)}]) = 4"""
    readings = run_sql(prepend_shared_views(readings_query), medium_fleet).to_pandas()
    assignments = readings.merge(
        learning.operating_regimes(spark, medium_fleet).toPandas(), "outer"
    )
    assert len(assignments.dropna()) == len(assignments) == len(readings)

    features = assignments[list(OPERATING_FEATURES)]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(assignments.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.wec_ava_windspeed.is_monotonic_increasing
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(standardized)), assignments.regime]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.4 * (standardized.to_numpy() ** 2).sum()


def test_assign_regimes_returns_expected_schema_for_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], "turbine_id bigint, wind double")
    assert assign_regimes(empty_df, ["wind"]).dtypes == [
        ("turbine_id", "bigint"),
        ("regime", "int"),
    ]


def test_two_distinct_points_yield_two_regimes(spark):
    points = create_small_dataframe(
        spark, [(9.0, 1.0)] * 30 + [(2.0, 1.0)] * 3, "wind double, still double"
    )
    assignments = assign_regimes(
        points.withColumn("tag", F.col("wind")), points.columns
    )
    assert set(rows(assignments)) == {
        (2.0, 0),
        (9.0, 1),
    }


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    expected_query = """SELECT turbine_id, sensor, count(*) AS records, count(*) - count(value) AS missing,
                    count(DISTINCT value) AS exact
                FROM (SELECT *, if(sensor = 'control_mode', text_value, num_value::TEXT) AS value
                      FROM stored_records)
                GROUP BY ALL"""
    exact_counts = run_sql(prepend_shared_views(expected_query), data_dir).to_pandas()
    merged = exact_counts.merge(
        quality.sensor_cardinality(spark, data_dir).toPandas(), "outer"
    )
    assert len(merged) == len(exact_counts)
    assert ((merged.distinct_values == 0) == (merged.exact == 0)).all()
    assert (
        (merged.distinct_values - merged.exact).abs()
        <= np.maximum(0.05 * merged.exact, 2)
    ).all()
