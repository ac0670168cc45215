from pyspark.sql import functions as F

from sharesync.operators.changes import delete_returning, insert_if_absent, update_if_changed


def test_insert_if_absent_is_idempotent(spark):
    old = spark.createDataFrame([("a", "u", "r1"), ("a", "u", "r1")], "k string, u string, reason string")
    new = spark.createDataFrame([("a", "u", "r2"), ("b", "u", "r2")], "k string, u string, reason string")
    merged = insert_if_absent(old, new, ["k", "u"])
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [("a", "u", "r1", False), ("b", "u", "r2", True)]
    again = insert_if_absent(merged.drop("inserted"), new, ["k", "u"])
    assert again.filter(F.col("inserted")).count() == 0


def test_update_if_changed_null_safe(spark):
    t = spark.createDataFrame([("1", None), ("2", ""), ("3", "x")], "id string, name string")
    upd = spark.createDataFrame([("1", None), ("2", None), ("3", "y")], "id string, value string")
    out = {r["id"]: (r["name"], r["updated"]) for r in update_if_changed(t, {"name": upd}, "id").collect()}
    assert out == {"1": (None, False), "2": (None, True), "3": ("y", True)}


def test_delete_returning(spark):
    t = spark.createDataFrame([("1",), ("2",)], "id string")
    keys = spark.createDataFrame([("2",), ("9",)], "id string")
    out = {r["id"]: r["deleted"] for r in delete_returning(t, keys, "id").collect()}
    assert out == {"1": False, "2": True}
