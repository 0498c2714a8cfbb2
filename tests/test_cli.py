"""Test the CLI and its deployment configuration file."""

import json

import pyarrow.parquet as pq
import pytest

from fleetloom.cli import main, discover_queries
from fleetloom.deployment import Deployment
from fleetloom.functions.names import AliasRule
from fleetloom.sinks.published import PublishedTable
from tests.exact_queries import EXACT_QUERIES
from tests.small_fleet import build_small_fleet
from tests.support import collect_sorted_rows, build_source_table, utc, write_extracts


@pytest.fixture
def deployment(spark, tmp_path):
    def write_config(partner_id: int) -> str:
        path = tmp_path / "fleet.toml"
        path.write_text(f"""
            profile.partner_id = {partner_id}
            back_office.path = "{write_extracts(tmp_path / "extracts", **build_small_fleet())}"
            warehouse.path = "{tmp_path / "warehouse"}"
        """)
        return str(path)

    return write_config


def test_refresh_then_follow_applies_change_feed(spark, deployment, tmp_path, capsys):
    assert (
        main(["refresh", deployment(7001), "--run-time", "2026-07-01T05:30+05:30"]) == 0
    )
    assert json.loads(capsys.readouterr().out)["rows_written"] == 5
    profile = PublishedTable(spark, tmp_path / "warehouse" / "profile")
    assert collect_sorted_rows(profile.read().select("created_at").distinct()) == [
        (utc("2026-07-01"),)
    ]

    (tmp_path / "feed").mkdir()
    delete_event = build_source_table(
        "entity_changes", [{"change_id": 1, "op": "delete", "entity_id": 1}]
    )
    pq.write_table(delete_event, tmp_path / "feed" / "first.parquet")
    assert (
        main(
            [
                "follow",
                deployment(7001),
                str(tmp_path / "feed"),
                str(tmp_path / "progress"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(profile.read().select("entity_id")) == [(2,), (3,), (4,)]


def test_blocked_refresh_fails_and_reports_reason(deployment, capsys):
    assert main(["preflight", deployment(7001)]) == 0
    assert main(["preflight", deployment(7002)]) == 1
    assert main(["refresh", deployment(7002)]) == 1
    assert "whole_number of manufacturing_year" in capsys.readouterr().err


def test_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert set(EXACT_QUERIES) <= set(discover_queries().values())
    assert main(["list"]) == 0
    assert "idle_sim_cost" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "maker_rule_audit",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 12
    assert main(["query", "absent", awkward_dir]) == 1


def test_loads_jdbc_deployment_config(spark, tmp_path, monkeypatch):
    # The hosts and password are dummy test values.
    monkeypatch.setenv("OFFICE_PASSWORD", "hunter2")
    (tmp_path / "fleet.toml").write_text("""
        transactional = false
        back_office = {url = "jdbc:mysql://office.example/fleet", options = {password = "${OFFICE_PASSWORD}"}}
        platform = {url = "jdbc:postgresql://platform.example/fleet", connections = 2}
        warehouse = {url = "jdbc:clickhouse://warehouse.example/fleet"}
        stored_names.users.username = "login"
        stored_names.etl_checkpoints.job_name = "job"

        [profile]
        partner_id = "all"
        status_labels = {1 = "Live"}
        maker_rules = [{name = "acme", words = ["ac", "me"], needs_all = true}]
    """)
    deployment = Deployment.load(tmp_path / "fleet.toml")
    catalog = deployment.catalog()
    assert catalog["entities"].source.options == {"password": "hunter2"}
    assert catalog["staff_users"].source.connections == 2
    assert catalog["staff_users"].stored_names == {"username": "login"}
    assert catalog["client_details"].row_filter is None
    assert deployment.profile.status_labels == {1: "Live"}
    assert deployment.profile.maker_rules == (
        AliasRule("acme", ("ac", "me"), needs_all=True),
    )
    assert not deployment.target(spark).transactional
    assert deployment.checkpoints(spark).stored_names == {"job_name": "job"}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("not toml", "fleet.toml"),
        ("back_office.path = 'a'", "'profile' is not set"),
        ("profile.partner = 1", "partner"),
        ("profile.partner_id = '7001'", "partner_id must be a whole number"),
        (
            "profile = {partner_id = 1, bowser_devices = 'dv_1'}",
            "bowser_devices must be a list",
        ),
        (
            "profile = {partner_id = 1, maker_rules = [{name = 'acme', words = 'acme'}]}",
            "needs a list of words",
        ),
        (
            "back_office = {url = 'u', options.password = '${UNSET_PASSWORD}'}",
            "'UNSET_PASSWORD' is not set",
        ),
    ],
)
def test_invalid_deployment_config_reports_error(tmp_path, capsys, text, complaint):
    (tmp_path / "fleet.toml").write_text(text)
    assert main(["refresh", str(tmp_path / "fleet.toml")]) == 1
    assert complaint in capsys.readouterr().err
