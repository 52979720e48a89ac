import os

import pytest

from geotrends.__main__ import jobs, main


def test_job_arguments_reach_the_job(spark, small, scratch):
    out = os.path.join(scratch, "leaders")
    main(["region_leaderboard", small, out, "--set", "measure=deaths", "k=2"])
    rows = spark.read.parquet(out)
    assert rows.agg({"rank": "max"}).first()[0] == 1
    assert sorted(rows.collect()) == sorted(jobs()["region_leaderboard"](spark, small, measure="deaths", k=2).collect())
    for wrong in ("colour=red", "k=many"):
        with pytest.raises(SystemExit):
            main(["region_leaderboard", small, "--set", wrong])


def test_runs_a_job_to_parquet(spark, small, scratch):
    out = os.path.join(scratch, "sequence")
    main(["playback_sequence", small, out])
    assert spark.read.parquet(out).count() > 0
