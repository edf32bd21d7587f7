"""Jobs write below the session's shared folder, a fresh path each run."""

from fareway.session import fresh_dir, shared_dir


def test_fresh_dirs_are_new_and_below_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_dir(spark, "report"), fresh_dir(spark, "report")
    assert a != b
    assert a.startswith(root + "/report-") and b.startswith(root + "/report-")
    assert spark.sparkContext.getCheckpointDir()
