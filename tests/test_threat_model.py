"""The threat model gives the same predictions however its input is partitioned."""

from pyspark.sql import functions as F

from asterion.operators import insights


def test_predictions_do_not_depend_on_partitions(spark):
    draw = lambda name: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(10_000)) / 10_000
    records = spark.range(100_000).select(
        F.lit("file").alias("path"), F.col("id").alias("line_no"), (draw("size") * 900 + 1).alias("diameter_m"),
        (draw("distance") * 3 + 0.1).alias("min_distance_au"), (draw("period") * 700 + 1).alias("orbital_period_days")) \
        .withColumn("threat_level", F.when(F.col("diameter_m") > 700, "ALTO").when(F.col("min_distance_au") < 1, "MEDIO").otherwise("BAJO"))
    found = []
    for partitions in (3, 11):
        model = insights.train_threat_model(records.repartition(partitions))
        rows = insights.predict_levels(model, records).select("line_no", "threat_level", "predicted_level")
        found.append({row.line_no: row.predicted_level for row in rows.collect()})
        assert rows.filter("threat_level = predicted_level").count() > 90_000
    assert found[0] == found[1]
