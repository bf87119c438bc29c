"""The command line runs a query, and the single parse pass splits rows exactly as the
separate keep and quarantine rules do."""

from racestar.__main__ import main
from racestar.config import RAW_NAMES
from racestar.plans import silver as S
from racestar.plans.bronze import read_raw_results
from tests.conftest import data_dir


def test_cli_query_writes_output(spark, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["query", "report_kpis", "--folder", data_dir("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.num_results > 0 and row.num_events > 0


def test_classified_rows_split_like_keep_and_reject(spark):
    raw = read_raw_results(spark, data_dir("odd") + "/race_results.parquet").select(*RAW_NAMES)
    classified = S.classified_results(raw)
    kept_a = sorted(map(tuple, S.kept_from_classified(classified).collect()), key=repr)
    kept_b = sorted(map(tuple, S.kept_results(raw).collect()), key=repr)
    assert kept_a == kept_b
    rej_a = sorted(map(tuple, S.rejected_from_classified(classified).collect()), key=repr)
    rej_b = sorted(map(tuple, S.rejected_results(raw).collect()), key=repr)
    assert rej_a == rej_b
    assert len(kept_a) + len(rej_a) == raw.count()
