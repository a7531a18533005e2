from __future__ import annotations

from cadenza.operators import maintenance as M


def test_insert_follows_earlier_accepted_rows(spark):
    table = spark.createDataFrame([(1, "ann", "1"), (2, "bob", None)], "id long, username string, phone_num string")
    # Row 0 clashes with the table; row 1 is accepted; row 2 clashes with row 1 on phone;
    # row 3 shares a name only with the rejected row 0, so it is accepted.
    new = spark.createDataFrame([(0, "ann", "9"), (1, "cy", "5"), (2, "dee", "5"), (3, "ann2", None), (4, "ann2", "7")],
                                "k int, username string, phone_num string")
    after, rejects = M.insert_rows(table, new, "id", ["username", "phone_num"], ["k"])
    got = sorted((r.id, r.username) for r in after.collect())
    assert got == [(1, "ann"), (2, "bob"), (3, "cy"), (4, "ann2")]
    assert sorted((r.k, r.clash) for r in rejects.collect()) == [(0, "username"), (2, "phone_num"), (4, "username")]


def test_patch_replace_delete(spark):
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, note string")
    ch = spark.createDataFrame([(1, None, "n1", 1), (1, "A", None, 2), (9, "z", "z", 1)], "id long, name string, note string, at int")
    assert sorted(tuple(r) for r in M.patch_rows(t, ch, "id", "at").collect()) == [(1, "A", "n1"), (2, "b", "y")]
    rep = spark.createDataFrame([(2, "B", None)], "id long, name string, note string")
    assert sorted(tuple(r) for r in M.replace_rows(t, rep, "id").collect()) == [(1, "a", "x"), (2, "B", None)]
    keys = spark.createDataFrame([(1,)], "id long")
    assert [tuple(r) for r in M.delete_rows(t, keys, ["id"]).collect()] == [(2, "b", "y")]


def test_insert_decides_every_row_of_a_long_chain(spark):
    table = spark.createDataFrame([(1, "ann", "1")], "id long, username string, phone_num string")
    # Each row shares a value with the next, so that every second one is accepted.
    new = spark.createDataFrame([(i, f"u{i // 2}", f"p{(i + 1) // 2}") for i in range(9)], "k int, username string, phone_num string")
    after, rejects = M.insert_rows(table, new, "id", ["username", "phone_num"], ["k"])
    assert after.count() == 1 + 5 and rejects.count() == 4
