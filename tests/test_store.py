"""The versioned table store."""

from __future__ import annotations

import os

from velocast.sources.store import TableStore


def test_versions_empty_writes_batches_and_failed_folders(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.read("t") is None
    store.write("t", df)
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    store.write("t", df.where("k > 5"))
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]
    # A folder without a commit marker, as a failed attempt leaves, is skipped.
    broken = os.path.join(store.path("t").replace("file:", ""), "_version=3")
    os.makedirs(broken)
    assert store.latest_version("t") == 2
    store.write("t", df.where("k = 1"))
    assert store.latest_version("t") == 4 and os.path.isdir(broken)
    assert [r.k for r in store.read("t").collect()] == [1]
    store.append("b", df)
    store.append("b", df.where("k = 2"))
    assert sorted(r.k for r in store.read_all("b").collect()) == [1, 2, 2]


def test_versions_on_a_file_system_that_only_spark_reads(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.velocast.link./shared", f"file://{tmp_path}")
    store = TableStore(spark, "viewfs://velocast/shared/tables")
    assert store.read("t") is None
    for rows in (3, 5):
        store.write("t", spark.range(rows))
    assert store.latest_version("t") == 2 and store.read("t").count() == 5
    store.append("t", spark.range(1))
    assert store.read_all("t").count() == 9
