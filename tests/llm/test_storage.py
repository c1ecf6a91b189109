from trailstar.llm.storage import arrow_uri, filesystem, shared_folder


def test_paths_mean_what_spark_takes_them_for(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        assert shared_folder(spark, "/data/x") == "file:/data/x"
        conf.set("fs.defaultFS", "viewfs://cluster/")
        conf.set("fs.viewfs.mounttable.cluster.link./data", "file:/tmp")
        assert shared_folder(spark, "/data/x") == "viewfs://cluster/data/x"
        assert shared_folder(spark, "file:///data/x") == "file:/data/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_names_of_file_systems():
    assert arrow_uri("s3a://bucket/a/b") == arrow_uri("s3n://bucket/a/b") == "s3://bucket/a/b"
    assert arrow_uri("hdfs://name:8020/a") == "hdfs://name:8020/a"
    assert filesystem("file:/a/b")[1] == filesystem("file:///a/b")[1] == filesystem("/a/b")[1] == "/a/b"
