import json

from pyspark.sql import functions as F

from moodgauge.sources.json_export import LABELLED_FIELDS, encode_labelled_json, write_json_values


def test_labelled_json_round_trips_and_keeps_nulls(spark, sf001, scratch):
    posts = spark.read.parquet(f"{sf001}/labelled_tweets.parquet")
    encoded = encode_labelled_json(posts)
    assert encoded.count() == posts.count()
    assert encoded.where(F.size(F.json_object_keys("value")) != 5).count() == 0
    parsed = encoded.select(F.from_json("value", ", ".join(f"{c} string" for c in LABELLED_FIELDS)).alias("p"), "event_time")
    back = parsed.select(*[F.col(f"p.{c}").alias(c) for c in LABELLED_FIELDS], "event_time")
    original = posts.select(*LABELLED_FIELDS, "event_time")
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    # one JSON object per line in the written folder, control characters escaped
    write_json_values(encoded, f"{scratch}/out")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/out").collect()]
    assert len(lines) == posts.count()
    for line in lines[:500]:
        obj = json.loads(line)
        assert set(obj) == set(LABELLED_FIELDS)
