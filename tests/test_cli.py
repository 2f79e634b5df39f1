"""The command line drives the same jobs."""

from __future__ import annotations

from martworks.__main__ import main
from martworks.plans.incremental import IncrementalFact
from martworks.plans.warehouse import Warehouse


def test_incremental_command_is_repeatable(spark, sf0001, capsys):
    assert main(["incremental", "--raw", sf0001]) == 0
    assert main(["incremental", "--raw", sf0001]) == 0
    printed = [line for line in capsys.readouterr().out.splitlines() if "rows in" in line]
    assert len(printed) == 2 and printed[0] == printed[1]
    assert IncrementalFact(Warehouse(spark)).rows().count() > 0


def test_snapshot_command(spark, sf0001, capsys):
    assert main(["snapshots", "--raw", sf0001]) == 0
    assert "new_keys" in capsys.readouterr().out
