"""Listing files that come again; all rows are made up for these tests."""
from quarry.plans import rentals_resend


def test_changed_values_of_rows_that_come_go_or_differ(spark):
    schema = "area string, month string, n long, price double"
    before = spark.createDataFrame([("a", "1", 1, 2.5), ("a", None, 3, None), ("b", "1", 4, None)], schema)
    after = spark.createDataFrame([("a", "1", 1, 2.5), ("a", None, 5, 1.0), ("c", "1", None, 0.5)], schema)
    got = {tuple(r) for r in rentals_resend.changed_values(before, after, ["area", "month"]).collect()}
    assert got == {("a", None, "n", 3.0, 5.0), ("a", None, "price", None, 1.0), ("b", "1", "n", 4.0, None), ("c", "1", "price", None, 0.5)}
