"""Prediction, history and upkeep jobs on small tables made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import support
from verdant.plans import compaction, forecasts, history, reports
from verdant.schemas import FLOWER_SAMPLES, HOUSING_TRACTS
from verdant.sources import read_csv, read_format


def test_history_rebuilds_the_table_of_a_moment(spark, odd, duck_odd, scratch_dir):
    history.specimen_history_job(spark, odd, f"{scratch_dir}/h")
    stored = spark.read.parquet(f"{scratch_dir}/h")
    moment = duck_odd.execute("SELECT quantile_disc(received_at, 0.6) FROM flower_samples").fetchone()[0]
    support.assert_same_rows(
        history.known_at(stored, moment),
        duck_odd,
        f"""SELECT * FROM (SELECT DISTINCT * FROM flower_samples WHERE received_at <= '{moment}')
            QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC) = 1""",
    )


def _landing(spark, folder: str, path: str) -> None:
    samples = spark.read.parquet(f"{folder}/flower_samples.parquet")
    day = F.to_date("collected_at")
    samples.withColumn("day", day).repartition("day").write.partitionBy("day").parquet(path)


def test_compaction_keeps_every_row(spark, odd, duck_odd, scratch_dir):
    _landing(spark, odd, f"{scratch_dir}/in")
    for _ in range(2):
        report = compaction.compact_uploads(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", FLOWER_SAMPLES)
        support.assert_same_rows(report, duck_odd, compaction.ROWS_AND_DAYS_PER_MONTH_SQL)
    table = compaction.read_landing(spark, f"{scratch_dir}/out", FLOWER_SAMPLES)
    support.assert_same_rows(table, duck_odd, "SELECT * FROM flower_samples")


def test_compaction_splits_large_months(spark, odd, scratch_dir):
    _landing(spark, odd, f"{scratch_dir}/in")
    report = compaction.compact_uploads(
        spark, f"{scratch_dir}/in", f"{scratch_dir}/out", FLOWER_SAMPLES, max_rows=50
    )
    for row in report.collect():
        most = 1 if row["n_rows"] <= 50 else -(-2 * row["n_rows"] // 50)
        assert 1 <= row["n_files_after"] <= most


def _tracts(spark, path: str, change=lambda x, test: x) -> str:
    """Made-up tracts with nulls, a constant and an empty column."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        x = rng.normal(10, 3, 12).round(3).tolist()
        price = None if i % 11 == 0 else float(3 + 2 * x[0] - x[5] + rng.normal())
        x[3], x[8], x[9] = None, 24, int(x[9] * 30)
        x[1] = 0.1 if i % 3 else None
        x[4] = None if i % 7 == 0 else x[4]
        rows.append((i, *change(x, i % 5 == 0), price))
    spark.createDataFrame(rows, HOUSING_TRACTS).write.parquet(f"{path}/housing_tracts.parquet")
    return path


def test_prices_equal_least_squares(spark, scratch_dir):
    folder = _tracts(spark, f"{scratch_dir}/a")
    out = forecasts.housing_price_job(spark, folder, f"{scratch_dir}/model").toPandas().sort_values("tract_id")
    assert len(out) == 300 and out["predicted_price"].notna().all()
    rows = spark.read.parquet(f"{folder}/housing_tracts.parquet").toPandas().sort_values("tract_id")
    train = (out["side"] == "train").to_numpy()
    x = rows[forecasts.HOUSING_FEATURES].astype(float)
    x = x.fillna(x[train].mean()).fillna(0).to_numpy()
    x = np.column_stack([x - x[train].mean(axis=0), np.ones(300)])
    x[:, :-1][:, np.ptp(x[train][:, :-1], axis=0) < 1e-9] = 0
    fitted = np.linalg.lstsq(x[train], rows["Price"].to_numpy(float)[train], rcond=None)[0]
    assert np.allclose(out["predicted_price"], x @ fitted, rtol=1e-7)
    errors = spark.read.parquet(f"{scratch_dir}/model-errors").first()
    assert 0.9 < errors["r_squared"] <= 1


@pytest.mark.parametrize("change", ["scale", "test rows"])
def test_prices_ignore_scale_and_test_rows(spark, scratch_dir, change):
    def altered(x, test):
        if change == "scale":
            return [x[0] * 1000, *x[1:]]
        return [x[0] + 50, *x[1:]] if test else x

    before, after = (
        forecasts.housing_price_job(spark, folder).where("side = 'train'").toPandas().sort_values("tract_id")
        for folder in (_tracts(spark, f"{scratch_dir}/a"), _tracts(spark, f"{scratch_dir}/b", altered))
    )
    assert np.allclose(before["predicted_price"], after["predicted_price"], rtol=1e-7)


def test_survival_scores_every_held_out_passenger(spark, sf001, scratch_dir):
    out = forecasts.passenger_survival_job(spark, sf001, f"{scratch_dir}/m").toPandas()
    passengers = spark.read.parquet(f"{sf001}/passengers.parquet")
    assert len(out) == passengers.where("passenger_id % 5 = 0").count()
    assert out["probability"].between(0, 1).all()
    assert (out["survived"] == out["prediction"]).mean() >= 0.65
    ranks = out["probability"].rank()
    lived = out["survived"] == 1
    n, m = lived.sum(), (~lived).sum()
    assert (ranks[lived].sum() - n * (n + 1) / 2) / (n * m) >= 0.7


def test_survival_learns_nothing_from_test_rows(spark, sf001):
    """Ages and ports that only test rows have leave other predictions alone."""
    passengers = spark.read.parquet(f"{sf001}/passengers.parquet").limit(500)
    train = passengers.where("passenger_id % 5 != 0")
    model = forecasts.fit_survival(train)
    odd_one = passengers.limit(1).withColumns({"embarked": F.lit("X"), "age": F.lit(None).cast("double")})
    assert model.transform(odd_one).count() == 1
    fill = train.agg(F.avg("age")).first()[0]
    assert repr(fill) in model.stages[0].getStatement()


def test_backtest_trains_on_earlier_quarters_only(spark, sf0001):
    samples = spark.read.parquet(f"{sf0001}/flower_samples.parquet")
    out = {r["quarter_start"]: r for r in forecasts.quarterly_backtest_job(spark, sf0001).collect()}
    known = samples.dropna(subset=["species", "sepal_length", "sepal_width", "petal_length", "petal_width"])
    quarters = known.groupBy(F.date_trunc("quarter", "received_at").cast("date").alias("q")).count()
    sizes = dict(quarters.collect())
    assert set(out) == set(sorted(sizes)[1:])
    for start, row in out.items():
        assert row["n_test"] == sizes[start]
        assert row["n_train"] == sum(n for q, n in sizes.items() if q < start)
        if row["n_test"] >= 200 and row["n_train"] >= 500:
            assert row["accuracy"] >= 0.85 and 0 < row["log_loss"] < 1


def test_backtest_counts_an_unseen_label_as_wrong(spark):
    """Made-up rows: the second quarter has a label that the first lacks."""
    first, second = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    rows = [(first, "ab"[i % 2], float(i % 2), 1.0) for i in range(40)]
    rows += [(second, "a", 0.0, 1.0), (second, "c", 1.0, 1.0)]
    data = spark.createDataFrame(rows, "q date, kind string, x double, y double")
    [row] = forecasts.backtest_by_quarter(data, "q", "kind", ["x", "y"]).collect()
    assert row["n_train"] == 40 and row["accuracy"] == 0.5
    assert row["log_loss"] > -np.log(1e-15) / 2


def test_saved_survival_model_scores_alike(spark, sf001, scratch_dir):
    out = forecasts.passenger_survival_job(spark, sf001, f"{scratch_dir}/m")
    test = spark.read.parquet(f"{sf001}/passengers.parquet").where("passenger_id % 5 = 0")
    again = PipelineModel.load(f"{scratch_dir}/m").transform(test)
    both = out.join(again.select("passenger_id", F.col("prediction").alias("again")), "passenger_id")
    assert both.where("prediction != again").count() == 0


def test_report_text_copies_are_compressed_and_read_back(spark, sf0001, scratch_dir):
    run = reports.run_species_report(spark, sf0001, scratch_dir)
    stored = spark.read.parquet(run.parquet_path)
    copies = {
        "json": read_format(spark, "json", run.json_path, schema=stored.schema),
        "csv": read_csv(spark, run.csv_path, schema=stored.schema, multiline=True),
    }
    for copy in copies.values():
        assert all(f.endswith(".gz") for f in copy.inputFiles())
        assert copy.exceptAll(stored).isEmpty() and stored.exceptAll(copy).isEmpty()
