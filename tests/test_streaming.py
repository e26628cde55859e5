"""Streaming collections: replaying a batch and restarting change nothing."""

from __future__ import annotations

import pathlib
import random
import tempfile

from pyspark.sql import functions as F

from grumble.plans import ingest_jobs as IJ


def test_collection_replay_adds_no_rows(spark, odd_dir):
    first = IJ.collect_api_reviews(spark, odd_dir).count()
    assert IJ.collect_api_reviews(spark, odd_dir).count() == first
    assert IJ.collect_api_reviews(spark, odd_dir).select(F.countDistinct("id")).first()[0] == first
