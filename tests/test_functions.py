import duckdb
from pyspark.sql import functions as F

from pagepulse.functions.dates import minute_day

# made up for the test: valid minutes and malformed ones (bad month/day/hour/minute, wrong length)
MINUTES = [
    "202603011200", "202602290000", "202402291259", "202613011200", "202604311200", "202603012400",
    "202603011260", "20260301120", "2026030112000", "2026O3011200", " 202603011200", "",
    "000101010000", "202612312359", "202600011200", "202603001200",
]


def test_minute_parsing_agrees_with_sql(spark):
    df = spark.createDataFrame([(m,) for m in MINUTES], "m string")
    got = {r["m"]: r["d"] for r in df.select("m", minute_day(F.col("m")).alias("d")).collect()}
    con = duckdb.connect()
    want = {
        m: d
        for m, d in con.execute(
            "SELECT m, CAST(try_strptime(m, '%Y%m%d%H%M') AS DATE) FROM (SELECT unnest(?) AS m)", [MINUTES]
        ).fetchall()
    }
    # Twelve-character inputs parse alike; the SQL engine also accepts a shorter minute field or
    # leading space, which the pattern yyyyMMddHHmm (two digits per field) rejects.
    assert {m: d for m, d in got.items() if len(m) == 12} == {m: d for m, d in want.items() if len(m) == 12}
    assert got["20260301120"] is None and got[" 202603011200"] is None and got["2026030112000"] is None
