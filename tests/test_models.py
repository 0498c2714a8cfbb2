"""Tests that evaluate the models on vehicles held out from training."""

import json
import math

import pytest
from pyspark.sql import functions as F

from fleetloom.config import MANUFACTURER_ALIAS_RULES, NOISE_WORDS
from fleetloom.errors import ConfigError
from fleetloom.operators.cleaning import canonicalize_names, normalize_nulls
from fleetloom.plans.makers.learning import collect_rule_lists, learn_maker_rules
from fleetloom.plans.makers.queries import maker_alias_learning
from fleetloom.plans.models import queries
from fleetloom.plans.models.clusters import FLEET_SHARES, cluster_clients
from fleetloom.plans.models.predictors import (
    DeactivationRiskModel,
    SegmentModel,
    TankCapacityModel,
)
from fleetloom.sources.catalog import read_extract
from tests.support import collect_sorted_rows, build_source_df, write_extracts

MODELS = [SegmentModel, TankCapacityModel, DeactivationRiskModel]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_segment_model_accuracy_on_holdout(spark, data_dir):
    scored = queries.segment_imputation_model(spark, data_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        len(test) >= 300
        and (test.entity_id % 5 == 0).all()
        and (train.entity_id % 5 != 0).all()
    )
    assert (test.predicted_segment == test.known_segment).mean() >= 0.8
    assert set(scored.predicted_segment) <= set(train.known_segment)


def test_capacity_model_beats_median_baseline_on_holdout(spark, data_dir):
    scored = queries.tank_capacity_model(spark, data_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline_mae = (test.known_capacity - train.known_capacity.median()).abs().mean()
    assert (
        test.known_capacity - test.predicted_capacity
    ).abs().mean() <= 0.6 * baseline_mae
    assert scored.predicted_capacity.between(0, math.inf, inclusive="neither").all()


def test_risk_model_auc_and_calibration_on_holdout(spark, data_dir):
    scored = queries.deactivation_risk_model(spark, data_dir).toPandas()
    test = scored[scored.split == "test"]
    positive_scores = test.risk[test.deactivated].to_numpy()
    negative_scores = test.risk[~test.deactivated].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68
    assert test.risk.mean() == pytest.approx(test.deactivated.mean(), abs=0.08)
    assert scored.risk.between(0, 1).all()


@pytest.mark.parametrize("kind", MODELS)
def test_saved_model_scores_edge_cases_without_holdout_label_leakage(
    spark, awkward_dir, tmp_path, kind
):
    vehicles_df = read_extract(spark, awkward_dir, "entities")
    is_holdout = F.col("entity_id") % 5 == 0
    wrong_labels = {
        "vehicle_segment": "Hovercraft",
        "fuel_tank_capacity": 1e9,
        "status": 0,
    }
    mislabelled_df = vehicles_df.withColumns(
        {
            name: F.when(is_holdout, wrong_labels[name]).otherwise(F.col(name))
            for name in wrong_labels
        }
    )
    predictions = []
    for name, df in {"honest": vehicles_df, "mislabelled": mislabelled_df}.items():
        report = kind(str(tmp_path / name)).train(df)
        assert len(report) == 3 and report == json.loads(
            (tmp_path / name / "report.json").read_text()
        )
        predictions.append(
            [
                row[-1]
                for row in collect_sorted_rows(
                    kind(str(tmp_path / name)).score(vehicles_df)
                )
            ]
        )
    assert len(predictions[0]) == vehicles_df.count() and None not in predictions[0]
    assert predictions[0] == pytest.approx(predictions[1])
    with pytest.raises(FileExistsError):
        kind(str(tmp_path / "honest")).train(vehicles_df)


@pytest.mark.parametrize(
    ("kind", "learned"), list(zip(MODELS, ["HCV", 90.0, 0.0], strict=True))
)
def test_model_fits_single_example_and_predicts_null_without_training_data(
    spark, tmp_path, kind, learned
):
    labels = {"vehicle_segment": "HCV", "fuel_tank_capacity": 90.0, "status": 1}
    for labelled_id, expected in [(1, learned), (5, None)]:
        rows = [
            {"entity_id": labelled_id, **labels},
            {"entity_id": 7, "vehicle_type": "new"},
        ]
        vehicles_df = build_source_df(spark, "entities", rows)
        model = kind(str(tmp_path / str(labelled_id)))
        model.train(vehicles_df)
        assert [
            row[-1] for row in collect_sorted_rows(model.score(vehicles_df))
        ] == pytest.approx([expected] * 2)


def test_segment_model_handles_high_cardinality_segments_and_types(spark, tmp_path):
    type_ids = [
        type_id for type_id in range(70) for _ in range(12 if type_id < 40 else 5)
    ]
    rows = [
        {
            "entity_id": n,
            "vehicle_type": f"t{type_id}",
            "vehicle_segment": f"s{type_id}",
        }
        for n, type_id in enumerate(type_ids)
    ]
    assert (
        SegmentModel(str(tmp_path)).train(build_source_df(spark, "entities", rows))[
            "accuracy"
        ]
        == 1
    )


@pytest.mark.parametrize("kind", [TankCapacityModel, DeactivationRiskModel])
def test_model_distinguishes_rare_vehicle_types(spark, tmp_path, kind):
    vehicle_types = [f"common {n}" for n in range(60) for _ in range(20)] + [
        "rare and low",
        "rare and high",
    ] * 10
    low_labels = {"fuel_tank_capacity": 50.0, "status": 1}
    high_labels = {"fuel_tank_capacity": 400.0, "status": 0}
    rows = [
        {
            "entity_id": n,
            "vehicle_type": name,
            **(high_labels if "high" in name else low_labels),
        }
        for n, name in enumerate(vehicle_types)
    ]
    vehicles_df = build_source_df(spark, "entities", rows)
    model = kind(str(tmp_path))
    model.train(vehicles_df)
    *_, low_prediction, high_prediction = [
        row[-1] for row in collect_sorted_rows(model.score(vehicles_df))
    ]
    assert high_prediction > 5 * low_prediction


def test_client_clusters_have_low_within_cluster_variance(spark, data_dir):
    clients = queries.client_fleet_clusters(spark, data_dir).toPandas()
    feature_cols = list(FLEET_SHARES)
    within_sq_errors = (
        clients[feature_cols]
        - clients.groupby("cluster_no")[feature_cols].transform("mean")
    ) ** 2
    total_sq_errors = (clients[feature_cols] - clients[feature_cols].mean()) ** 2
    assert within_sq_errors.to_numpy().sum() <= 0.35 * total_sq_errors.to_numpy().sum()
    assert set(clients.cluster_no) == {0, 1, 2, 3}
    assert (clients.groupby(feature_cols).cluster_no.nunique() == 1).all()


def test_fewer_clients_than_clusters(spark):
    vehicle_types = ["Truck", "Trailer", "truck", None]
    rows = [
        {"client_login_id": login_id, "vehicle_type": vehicle_type}
        for login_id in (None, 1, 2)
        for vehicle_type in vehicle_types
    ]
    assert collect_sorted_rows(
        cluster_clients(build_source_df(spark, "entities", rows))
    ) == [(n, 4, 0.5, 0, 0, 0, 0) for n in (1, 2)]
    assert cluster_clients(build_source_df(spark, "entities", [])).isEmpty()


def test_learned_maker_rules_beat_manual_rules_on_holdout(spark, data_root):
    vehicles_df = read_extract(spark, str(data_root / "sf0.1"), "entities")
    is_holdout = F.col("entity_id") % 5 == 0
    noise_words, rules = collect_rule_lists(
        learn_maker_rules(vehicles_df.where(~is_holdout))
    )
    test_df = normalize_nulls(
        vehicles_df.where(is_holdout).select("maker_description", "vehicle_make")
    ).dropna()

    def get_comparison_key(name: str | None) -> list[str]:
        """Return a key that ignores spacing, word order, and the "motors" suffix of two manually maintained names."""
        return sorted(
            c
            for c in (name or "").lower().removesuffix(" motors")
            if c.isascii() and c.isalnum()
        )

    def compute_accuracy(*rule_lists) -> float:
        pairs = canonicalize_names(test_df, "maker_description", *rule_lists).collect()
        return sum(
            get_comparison_key(predicted) == get_comparison_key(label)
            for predicted, label in pairs
        ) / len(pairs)

    assert {"ltd", "motors", "pvt", "india"} <= set(noise_words)
    assert compute_accuracy(noise_words, rules) > max(
        0.85, compute_accuracy(NOISE_WORDS, MANUFACTURER_ALIAS_RULES)
    )


def test_learns_aliases_and_noise_words_from_small_dataset(spark):
    examples = [
        *[(f"{make} Gmbh", make, None) for make in ("Alder", "Birch", "Cedar")],
        *[("Nord Star", "Nord Star", "Polar")] * 4,
        *[
            ("NordStar Gmbh", "NordStar", None),
            ("Star, Nord", "Star, Nord", None),
            ("Nrod Star", "null", "POLAR"),
        ]
        * 3,
        *[("Shared", "Alder", None), ("Shared", "Birch", None), (None, None, None)] * 2,
    ]
    rows = [
        dict(
            zip(
                ("maker_description", "vehicle_make", "vehicle_model"), row, strict=True
            )
        )
        for row in examples
    ]
    assert [
        row[:4]
        for row in collect_sorted_rows(
            learn_maker_rules(build_source_df(spark, "entities", rows))
        )
    ] == [
        ("alias", "nord star", "nord star", 4),
        ("alias", "nordstar", "nord star", 3),
        ("alias", "nrod star", "nord star", 3),
        ("alias", "star nord", "nord star", 3),
        ("noise", "gmbh", None, 6),
    ]


def test_large_rule_lists_are_not_truncated(spark):
    makes = [f"maker{n}" for n in range(260)]
    expected_noise = [f"noise{n}" for n in range(260)]
    examples = [
        (f"{expected_noise[n - offset]} {make}", make)
        for n, make in enumerate(makes)
        for offset in range(3)
    ]
    rows = [
        {"maker_description": description, "vehicle_make": make}
        for description, make in examples
    ]
    proposals_df = learn_maker_rules(build_source_df(spark, "entities", rows))
    noise_words, rules = collect_rule_lists(proposals_df)
    assert set(noise_words) == set(expected_noise)
    assert {(rule.name, *rule.words) for rule in rules} == {
        (make, make) for make in makes
    }
    with pytest.raises(ConfigError, match="Over 500"):
        collect_rule_lists(proposals_df, max_entries=500)


def test_alias_learning_returns_no_rules_for_empty_input(spark, tmp_path):
    assert maker_alias_learning(spark, write_extracts(tmp_path)).isEmpty()
