"""Skew-safe numbering equals row_number on arbitrary small tables (ties, NULLs, hot groups)."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotawise.operators.numbering import number_rows

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3, None]),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.text(alphabet="aåö ", max_size=2)),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_numbers_match_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, k int, s string")
    order = [F.col("k").desc_nulls_last(), F.col("s").asc_nulls_last()]
    got = number_rows(df, order, ["g"], name="n", num_partitions=parts).collect()
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("n", F.row_number().over(w)).collect()

    def numbers(result):
        # Ties on every key may take their numbers in any order: compare the
        # set of numbers given to each distinct (group, key) value.
        out = defaultdict(list)
        for r in result:
            out[(r.g, r.k, r.s)].append(r.n)
        return {key: sorted(v) for key, v in out.items()}

    assert numbers(got) == numbers(want)
