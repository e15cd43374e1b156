"""Default clock readings in a zone with daylight saving: each case runs in a process of its own."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
from pyspark.sql import SparkSession, functions as F
from moodgauge.plans import trailing
from moodgauge.functions.timing import YEAR

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config(
    "spark.sql.session.timeZone", "Europe/Berlin").config("spark.sql.shuffle.partitions", "2").getOrCreate()
newest, days = int(sys.argv[1]), int(sys.argv[2])
# One post in the newest window, and ten in the very first window of the range that ends there.
rows = [("all", None, newest, 1), ("all", None, newest - days * 86400, 10), ("all", None, newest - days * 86400 - 10, 100)]
windows = spark.createDataFrame(rows, "dimension string, key string, s long, negative long").select(
    "dimension", "key", F.timestamp_seconds("s").alias("window_start"), "negative",
    F.lit(0).cast("long").alias("positive"), F.lit(0).cast("long").alias("neutral"))
print("counted", trailing.trailing_tally(windows, "all", None, days).first()["negative"])
"""


@pytest.mark.parametrize(
    ("newest", "days"),
    [
        (1729989000 - 86400, 1),  # 2024-10-26 00:30 UTC, an ordinary day
        (1729989000, 1),  # 2024-10-27 00:30 UTC, 02:30 for the first time in Berlin
        (1729992600, 1),  # 2024-10-27 01:30 UTC, 02:30 for the second time
        (1743328800, 365),  # 2025-03-30 10:00 UTC, after clocks went forward; a year before they had not
    ],
)
def test_default_clock_reading_ignores_daylight_saving(newest, days):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "Europe/Berlin", "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(newest), str(days)], env=env, capture_output=True, text=True)
    assert "counted 11" in run.stdout, run.stdout + run.stderr[-2000:]
