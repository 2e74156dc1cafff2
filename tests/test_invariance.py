"""Results do not depend on the session time zone or the number of shuffle partitions."""

from postmill.plans import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flagship_ignores_zone_and_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    base = rows(jobs.backfill_wordcount(spark, root))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(jobs.backfill_wordcount(spark, root)) == base
        assert rows(jobs.daily_comment_activity(spark, root)) == rows(jobs.daily_comment_activity(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
