import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.index import load_run, publish_run, read_index
from pagepulse.schemas import VECTORS
from pagepulse.sources.sinks import append_load, read_partitioned

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_retried_load_replaces_its_own_partition(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = T.StructType([T.StructField("x", T.LongType())])
    rows = spark.createDataFrame([(1,), (2,)], schema)
    append_load(rows, path, "a")
    append_load(rows, path, "a")  # a retry of the same load
    append_load(rows.limit(1), path, "b")
    counts = {r["load_id"]: r["count"] for r in read_partitioned(spark, path, schema).groupBy("load_id").count().collect()}
    assert counts == {"a": 2, "b": 1}


def test_publishing_a_run_leaves_other_runs_alone(spark, scratch):
    path = os.path.join(scratch, "index")

    def run(run_id, n):
        data = [(f"c{i}", "d", "t", "u", "T", [1.0, 0.0], "m", run_id) for i in range(n)]
        return spark.createDataFrame(data, VECTORS)

    publish_run(run("0417", 3).unionByName(run("0508", 2)), path)
    publish_run(run("0508", 4), path)
    counts = {r["run_id"]: r["count"] for r in read_index(spark, path).groupBy("run_id").count().collect()}
    assert counts == {"0417": 3, "0508": 4}
    assert load_run(spark, path, "508").count() == 0
    assert load_run(spark, path, "0417").schema["run_id"].dataType == T.StringType()
    assert load_run(spark, path, "0417").where(F.col("run_id") == "0417").count() == 3


def test_shared_folder_fallbacks_without_a_configured_checkpoint_dir(tmp_path):
    import subprocess
    import sys
    import textwrap

    script = textwrap.dedent(
        f"""
        from pagepulse.session import build_session, ensure_checkpoint_dir, shared_dir
        spark = build_session("local[1]", **{{"spark.sql.warehouse.dir": "{tmp_path}/warehouse"}})
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        folder = shared_dir(spark)
        assert folder.replace("file:", "", 1) == "{tmp_path}/warehouse/_checkpoints"
        assert ensure_checkpoint_dir(spark, "{tmp_path}/other") == folder
        assert spark.range(3).checkpoint().count() == 3
        print("fallback ok")
        """
    )
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = {**os.environ, "SPARK_CONF_DIR": str(conf_dir), "PYTHONPATH": ROOT}
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "fallback ok" in out.stdout, out.stderr[-2000:]


def test_command_line_runs_a_job(sf001, tmp_path):
    import subprocess
    import sys

    out = tmp_path / "counts"
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run(
        [sys.executable, "-m", "pagepulse", "device_counts", sf001, "--output", str(out), "--master", "local[2]"],
        env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    table = pq.read_table(str(out))
    assert table.column_names == ["device_category", "rows"] and table.num_rows > 0
    unknown = subprocess.run([sys.executable, "-m", "pagepulse", "nope", sf001, "--show", "1"], env=env, capture_output=True, text=True)
    assert unknown.returncode != 0 and "unknown job" in unknown.stderr
