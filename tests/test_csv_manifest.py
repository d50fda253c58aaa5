"""Record counts of CSV files that several tasks share."""

from tablewatch.sources.csv import dataset_manifest

# Made-up lines: breaks and quotes inside quotes, an empty line, and fields that only look like headers.
RECORDS = ['a,b', '1,"two\nlines"', '2,"a ""quote"""', '3,"three\n\n""\nlines"', '', '4,x', '"5\n",y'] * 40


def test_a_large_file_is_counted_by_several_tasks(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "some.csv").write_text("\n".join(RECORDS) + "\n")
    (tmp_path / "t" / "header.csv").write_text("a,b\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = spark.read.text(str(tmp_path / "t"))
        rows = {r.file_path.rsplit("/", 1)[1]: r.rows for r in dataset_manifest(spark, str(tmp_path), ["t"]).collect()}
        assert lines.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {"some.csv": 6 * 40 - 1, "header.csv": 0}
