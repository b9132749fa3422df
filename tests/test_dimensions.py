from trafficlake.operators import dimensions


def test_assign_ids_above_existing_and_stable(spark):
    dim = spark.createDataFrame([(5, "a"), (9, "b")], "id long, name string")
    names = spark.createDataFrame([(f"n{i}",) for i in range(500)], "name string")
    first = {r["name"]: r["id"] for r in dimensions.assign_ids(names, dim).collect()}
    again = {r["name"]: r["id"] for r in dimensions.assign_ids(names.repartition(7), dim).collect()}
    assert first == again
    assert len(set(first.values())) == 500 and min(first.values()) > 9
    empty = spark.createDataFrame([], "id long, name string")
    ids = [r["id"] for r in dimensions.assign_ids(names.limit(3), empty).collect()]
    assert sorted(ids) == [1, 2, 3]


def test_upsert_adds_only_unseen_exact_names(spark):
    dim = spark.createDataFrame([(1, "-"), (2, "Alice"), (7, "bob"), (8, "bob")], "id long, name string")
    batch = spark.createDataFrame([("alice",), ("Alice",), ("bob",), ("carol",), ("carol",), (" carol",)],
                                  "login string")
    added, after = dimensions.upsert_dim(batch, "login", dim)
    new = {r["name"]: r["id"] for r in added.collect()}
    assert set(new) == {"alice", "carol", " carol"}
    assert all(i > 8 for i in new.values())
    assert after.count() == 7
    again, _ = dimensions.upsert_dim(batch, "login", after)
    assert again.count() == 0


def test_encode_keeps_rows_and_takes_smallest_id(spark):
    from decimal import Decimal
    dims = {
        "login": spark.createDataFrame([(7, "bob"), (3, "bob")], "id long, name string"),
        "ipaddress": spark.createDataFrame([(1, "10.0.0.1")], "id long, name string"),
        "httpstatus": spark.createDataFrame([(2, "TCP_MISS/200")], "id long, name string"),
    }
    batch = spark.createDataFrame(
        [(Decimal("1.000"), "10.0.0.1", "TCP_MISS/200", 5, "s", "bob", "GET", "-", 1)] * 2
        + [(Decimal("2.000"), "10.0.0.9", "TCP_HIT/200", 6, "s", "eve", "GET", "-", 1)],
        "date decimal(13,3), ipaddress string, httpstatus string, sizeinbytes long, site string, "
        "login string, method string, mime string, numproxy int")
    rows = sorted(dimensions.encode_traffic(batch, dims).collect(), key=lambda r: r["date"])
    assert len(rows) == 3
    assert (rows[0]["login"], rows[0]["ipaddress"], rows[0]["httpstatus"]) == (3, 1, 2)
    assert (rows[2]["login"], rows[2]["ipaddress"], rows[2]["httpstatus"]) == (None, None, None)
    decoded = dimensions.decode(dimensions.encode_traffic(batch, dims), dims).orderBy("date").collect()
    assert decoded[0]["login"] == "bob" and decoded[2]["login"] is None


def test_batch_lookup_keeps_duplicates_and_missing(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, name string")
    batch = spark.createDataFrame([("a",), ("c",), ("c",)], "ipaddress string")
    rows = sorted((r["id"] or 0, r["name"]) for r in dimensions.batch_lookup(batch, "ipaddress", dim).collect())
    assert rows == [(0, "c"), (1, "a"), (2, "a")]


def test_distinct_values_across_columns(spark):
    batch = spark.createDataFrame([("S", "1.1.1.1", "Alice"), ("S", "1.1.1.1", "alice")],
                                  "httpstatus string, ipaddress string, login string")
    rows = sorted(tuple(r) for r in dimensions.distinct_values(batch).collect())
    assert rows == [("httpstatus", "S"), ("ipaddress", "1.1.1.1"), ("login", "Alice"), ("login", "alice")]
