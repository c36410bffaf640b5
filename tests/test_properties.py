"""Properties: no text breaks the field rules, merges ignore input order and
partitioning, and the DOM pass copes with broken markup."""

from hypothesis import  strategies as st
from pyspark.sql import functions as F
from vitrina.operators import bronze as bronze_ops

TEXT = st.one_of(st.none(), st.text(max_size=40),
                 st.sampled_from(["$15,500", "15.500,00", "1.2.3", "km", "45.000 km", "Año 20", " vw\t"]))


def test_daily_upsert_ignores_order_and_partitioning(spark, data_root):
    import os

    base = os.path.join(str(data_root), "odd")
    rows = spark.read.parquet(f"{base}/bronze_listings.parquet")
    late = F.col("scraped_at") >= F.lit("2024-03-01").cast("timestamp")
    one = bronze_ops.bronze_daily_upsert(rows.filter(~late), rows.filter(late))
    shuffled = rows.repartition(7).orderBy(F.rand(3))
    two = bronze_ops.bronze_daily_upsert(shuffled.filter(late), shuffled.filter(~late).coalesce(1))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    again = bronze_ops.bronze_daily_upsert(one, one)
    assert again.exceptAll(one).count() == 0 and one.exceptAll(again).count() == 0


JSON_LEAF = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                      st.text(alphabet=st.sampled_from(list('ab{}[]:,"\\ é\n')), max_size=8))
JSON_VALUE = st.recursive(JSON_LEAF, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)), max_leaves=12)
