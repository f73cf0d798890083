"""Workspaces follow the tables that their content is made from."""

from __future__ import annotations

from tractml.session import Workspace


def test_workspace_changes_with_its_own_tables_only(spark, tmp_path):
    def deliver(name: str) -> None:
        spark.range(3).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def model_home() -> str:
        return Workspace(spark, str(tmp_path), ["readings"]).root

    deliver("readings")
    first = model_home()
    deliver("requests")
    assert model_home() == first
    deliver("readings")
    assert model_home() != first


def test_only_finished_output_exists(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "readings.parquet"))
    ws = Workspace(spark, str(tmp_path), ["readings"], root=str(tmp_path / "work"))
    assert not ws.exists("table") and not ws.exists("model")
    spark.range(3).write.parquet(ws.path("table"))
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(ws.path("model"))
    assert ws.exists("table") and not ws.exists("model")
    ws.commit("model")
    assert ws.exists("model")
