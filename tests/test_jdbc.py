from decimal import Decimal
import datetime
import uuid


def test_missing_store_table_reads_as_empty(spark, scratch):
    from trafficlake import schemas
    from trafficlake.sources.store import Store
    store = Store(spark, scratch + "/never-written")
    df = store.read("traffic")
    assert df.count() == 0
    assert df.schema.simpleString() == schemas.TRAFFIC.simpleString()
    assert not store.exists("traffic")
