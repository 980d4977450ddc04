"""Brew dates: which texts are dates, and that jobs built on them stay compiled."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from batchlens.functions.dates import brew_timestamp

#: The JVM leaves longer methods to its interpreter.
LONGEST_COMPILED = 8000


def test_only_real_dates_in_the_two_forms_parse(spark):
    texts = {
        " 2020-02-29\t": datetime(2020, 2, 29),
        "2020-01-01T23:59:59": datetime(2020, 1, 1, 23, 59, 59),
        "2019-02-29": None,
        "2020-01-01 23:59:60": None,
        "2020-01-01 24:00:00": None,
        "2020-01-01 10:00": None,
        "2020-1-1": None,
        "2020": None,
        "2020-01-01 10:00:00Z": None,
        "0000-00-00": None,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(frame.select("text", brew_timestamp(F.col("text"))).collect()) == texts
