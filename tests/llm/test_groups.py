"""Candidate pairs between groups that are already connected."""

from pyspark.sql import functions as F

from fundlens.llm import groups


def test_keys_of_both_directions_count_together(spark):
    # 1 and 10 share 20 keys; the group of 1 is the largest in half of them, that of 10 in the others.
    held = {1: range(20), 10: range(20), 2: range(10), 11: range(10, 20), 20: range(11), 21: range(11)}
    rows = spark.createDataFrame([(k, i) for i, keys in held.items() for k in keys], "key long, id long")
    links = spark.createDataFrame([(1, 2), (10, 11)], "a long, b long")
    for least in (1, 11, 12, 20, 21):
        got = [tuple(r) for r in groups.pairs_between_groups(rows, links, F.lit(True), str(least)).collect()]
        connected = {(1, 2), (10, 11)}
        expected = {(a, b) for a in held for b in held if a < b and (a, b) not in connected and len({*held[a]} & {*held[b]}) >= least}
        assert sorted(got) == sorted(expected)
