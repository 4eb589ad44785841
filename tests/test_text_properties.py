"""Unicode stripping and destination ids against Python's own string rules on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import destination_id, has_visible_char, ustrip

SPACES = "\t\n\r\x0b\x0c \x1c\x1d\x1e\x1f\x85\xa0        　"
text = st.text(alphabet=st.sampled_from(list(SPACES) + list("ab_-/dM1é")), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(text, min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", ustrip(F.col("v")).alias("s"), has_visible_char(F.col("v")).alias("h"),
                    destination_id(F.col("v")).alias("d")).orderBy("i").collect()
    for r, v in zip(got, values):
        s = v.strip()
        assert r.s == s
        assert r.h == bool(s)
        if s and re.fullmatch(r"[A-Za-z0-9_-]+", s):
            assert r.d == s
        else:
            m = re.search(r"/d/([^/]*)", s)
            assert r.d == (m.group(1) if m and m.group(1) else None)
