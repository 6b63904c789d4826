from pyspark.sql import functions as F

from streamtally.llm.tables import in_sample


def test_samples_follow_their_share(spark):
    rows = spark.range(200_000)
    for share in (0.0, 0.01, 0.5, 1.0):
        assert abs(rows.where(in_sample("id", F.lit(share))).count() / 200_000 - share) < 0.005
    # One in 25 million, as for 2000 of 50 billion documents, still chooses rows.
    rare = spark.range(200_000_000).where(in_sample("id", F.lit(2000 / 50e9))).count()
    assert 1 <= rare <= 30
