from pyspark.sql import functions as F

from labflow.functions.ordered import RANGE, carry_last, in_ranges
from labflow.sources.tables import distinct_events


def test_values_carry_over_chunk_borders(spark):
    rows = [("a", -9, "x"), ("a", -1, None), ("a", 0, None), ("a", 7, "y"), ("a", 25, None), ("b", 3, None), ("b", 4, "z")]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    for span in (1, 4, 1 << 20):
        upto = carry_last(df, ["k"], F.col("seq"), F.col("v"), F.col("v").isNotNull(), "last", span=span)
        assert {(r.k, r.seq): r.last for r in upto.collect()} == {
            ("a", -9): "x", ("a", -1): "x", ("a", 0): "x", ("a", 7): "y", ("a", 25): "y", ("b", 3): None, ("b", 4): "z"}
        before = carry_last(df, ["k"], F.col("seq"), F.col("v"), F.col("v").isNotNull(), "last", inclusive=False, span=span)
        assert {(r.k, r.seq): r.last for r in before.collect()} == {
            ("a", -9): None, ("a", -1): "x", ("a", 0): "x", ("a", 7): "x", ("a", 25): "y", ("b", 3): None, ("b", 4): None}


def test_sparse_numbers_are_cut_and_shuffled_once(spark, capsys):
    """Invented scans with numbers far apart, two stray ones, a station with most rows, and a copy."""
    rows = [("busy" if n % 5 else "calm", n * 10**12, "u" if n % 7 == 1 else None) for n in range(400)]
    rows += [("busy", -10**17, "early"), ("calm", 10**17, None), rows[8]]
    df = spark.createDataFrame(rows, "station string, seq long, v string")
    ranged = in_ranges(df, "seq", rows=20)
    assert 10 < ranged.select(RANGE).distinct().count() < 40
    carried = lambda d: carry_last(
        carry_last(distinct_events(d), ["station"], F.col("seq") * 2, F.col("seq"), F.col("v").isNotNull(), "upto"),
        ["station"], F.col("seq"), F.col("upto"), F.col("v").isNull(), "before", inclusive=False)
    found = carried(ranged).drop(RANGE)
    assert sorted(map(str, found.collect())) == sorted(map(str, carried(df).collect()))
    assert found.count() == 402
    capsys.readouterr()
    found.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert all(f"hashpartitioning({RANGE}" in line or "hashpartitioning(station#" in line and RANGE not in line for line in exchanges)
    assert in_ranges(df.limit(0), "seq").count() == 0
