from pyspark.sql import functions as F

from roomsense.operators.scaling import inverse_minmax
from roomsense.plans import history


def test_stored_ranges_turn_scaled_rows_back(spark, sf001, tmp_path):
    history.write_minmax_scale(spark, sf001, str(tmp_path / "scaled"))
    rows, ranges = (spark.read.parquet(str(tmp_path / "scaled" / part)) for part in ("rows", "ranges"))
    assert {r.measure for r in ranges.collect()} == set(history.MEASURES)
    back = inverse_minmax(rows, ranges, history.MEASURES)
    for measure in history.MEASURES:
        total = F.round(F.sum(measure), 3)
        assert back.agg(total).first() == history.complete_rows(spark, sf001).agg(total).first()


def test_stored_clean_history_reads_back(spark, sf001, tmp_path):
    history.write_clean_history(spark, sf001, str(tmp_path / "clean"))
    stored, rows = spark.read.parquet(str(tmp_path / "clean")), history.device_history_clean(spark, sf001)
    assert stored.count() > 0 and stored.exceptAll(rows).count() == 0 and rows.exceptAll(stored).count() == 0
