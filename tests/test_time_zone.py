"""Jobs give the same answer whatever the session's time zone."""

import pytest

from civicstar.jobs import feed, models, audits
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [models.open_year_month, models.monthly_counts,
                                 models.duration_minutes, feed.load_stamps,
                                 feed.mark_to_timestamp, audits.late_updates],
                         ids=lambda j: j.__name__)
def test_same_result_in_any_zone(spark, data_dir, job):
    folder = f"{data_dir}/odd"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = spark_rows(job(spark, folder).drop("mark_time"))[1]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = job(spark, folder).drop("mark_time")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert spark_rows(df)[1] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
