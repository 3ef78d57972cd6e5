from docharvest.sources.ledger import read_ledger_folders


def test_half_written_ledger_folders_are_ignored(spark, tmp_path):
    from docharvest.sources.ledger import empty_ledger

    row = [("u", "u", None, None, "2025")]
    ledger = spark.createDataFrame(row, "source_file_url string, url_key string, last_modified timestamp, last_seen timestamp, target_year string")
    for run in ("done", "stopped"):
        ledger.write.parquet(f"{tmp_path}/run_id={run}")
    (tmp_path / "run_id=stopped" / "_SUCCESS").unlink()
    found = read_ledger_folders(spark, str(tmp_path))
    assert found.columns == empty_ledger(spark).columns
    assert [r.run_id for r in found.collect()] == ["done"]
