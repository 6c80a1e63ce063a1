"""Intermediate tables leave nothing on disk but themselves."""

from __future__ import annotations

from larkspur.llm.staging import CLEAN_UP, staged


def _shuffled(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_shuffle_files_go_once_a_table_is_written(spark, tmp_path):
    before, setting = _shuffled(spark), spark.conf.get(CLEAN_UP)
    table = staged(spark.range(1000).repartition(3, "id"), "numbers", str(tmp_path / "numbers"))
    assert _shuffled(spark) <= before
    assert table.count() == 1000
    assert spark.conf.get(CLEAN_UP) == setting
