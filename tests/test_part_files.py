"""Jobs over tables stored as folders of part files, and saving on a session without a named working folder."""

from conftest import data_dir

from pyspark.sql import functions as F

from quarry.operators.history import backdate_first_version
from quarry.plans import videos as V
from quarry.session import work_root
from quarry.sources.tables import export_csv, read_table
from quarry.streaming import jobs


def _in_parts(spark, folder, tmp_path, partition_by=None):
    for name in ("trending_videos", "video_categories"):
        df = read_table(spark, folder, name)
        writer = df.repartition(5).write
        if partition_by and name == "trending_videos":
            df = df.withColumn("half", F.crc32("file_name") % 2)
            writer = df.repartition(3).write.partitionBy("half")
        writer.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_surplus_rows_do_not_hang_on_how_the_table_is_stored(spark, tmp_path):
    folder = data_dir("sf0.001")
    parts = _in_parts(spark, folder, tmp_path, partition_by=True)
    assert V.trending_table(spark, parts).select("source_row").distinct().count() == V.trending_table(spark, folder).count()
    one, many = (V.duplicates(V.loaded_videos(spark, d)) for d in (folder, parts))
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    folder = data_dir("sf0.001")
    one, many = (jobs.videos_stream_dedupe(spark, d) for d in (folder, _in_parts(spark, folder, tmp_path)))
    assert many.count() == one.count() > 0


def test_local_session_saves_below_its_warehouse(spark):
    assert work_root(spark).startswith(spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir"))


def test_first_versions_are_backdated_to_the_microsecond(spark):
    dim = spark.sql("SELECT k, CAST(t AS timestamp_ntz) AS valid_from FROM VALUES (1, '2020-05-01 02:00:00.000001'), (2, '2020-05-02') AS v(k, t)")
    assert [r.valid_from.year for r in backdate_first_version(dim).orderBy("k").collect()] == [1900, 2020]


def test_export_writes_plain_decimals(spark, tmp_path):
    df = spark.createDataFrame([(12345678.9, 100.0, None)], "a double, b double, c double").coalesce(1)
    export_csv(df, f"{tmp_path}/out")
    assert [r.value for r in spark.read.text(f"{tmp_path}/out").collect()] == ["a,b,c", "12345678.9,100,"]
