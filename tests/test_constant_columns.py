"""A column in which all rows agree keeps its values when it is scaled."""

from pyspark.ml import PipelineModel

from claimlens.plans.frames import forest_feature_pipeline


def test_constant_age_stays_unscaled(spark, tmp_path):
    rows = [(f"payer {k % 2}", "CO-45", 40.0, 100.0 * k) for k in range(6)]
    frame = spark.createDataFrame(rows, "insuranceName string, initialcarccode string, age double, totalCharges double")
    forest_feature_pipeline().fit(frame).write().save(str(tmp_path / "model"))
    features = [r.features.toArray() for r in PipelineModel.load(str(tmp_path / "model")).transform(frame).orderBy("totalCharges").collect()]
    assert [f[2] for f in features] == [40.0] * 6
    deviation = (sum((k - 2.5) ** 2 for k in range(6)) / 5) ** 0.5
    assert [round(f[3], 9) for f in features] == [round(k / deviation, 9) for k in range(6)]
