"""Jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import pytest

from grumble.plans import feature_jobs as FJ
from grumble.plans import ingest_jobs as IJ
from grumble.plans import review_jobs as RJ
from grumble.plans import taste_jobs as TA
from grumble.plans import topic_jobs as TJ
from grumble.plans import visit_jobs as VJ

from .conftest import duck

CASES = [
    ("restaurant_reviews", RJ.restaurant_reviews, RJ.RESTAURANT_REVIEWS_SQL),
    ("table_counts", RJ.table_counts, RJ.TABLE_COUNTS_SQL),
    ("activity_counts", RJ.activity_counts, RJ.ACTIVITY_COUNTS_SQL),
    ("rating_histogram", RJ.rating_histogram, RJ.RATING_HISTOGRAM_SQL),
    ("rating_moments", RJ.rating_moments, RJ.RATING_MOMENTS_SQL),
    ("select_venues", RJ.select_venues, RJ.SELECT_VENUES_SQL),
    ("reviews_by_business", RJ.reviews_by_business, RJ.REVIEWS_BY_BUSINESS_SQL),
    ("conditional_means", RJ.conditional_means, RJ.CONDITIONAL_MEANS_SQL),
    ("threshold_accuracy", RJ.threshold_accuracy, RJ.THRESHOLD_ACCURACY_SQL),
    ("baseline_rmse", RJ.baseline_rmse, RJ.BASELINE_RMSE_SQL),
    ("weighted_f1", RJ.weighted_f1, RJ.WEIGHTED_F1_SQL),
    ("user_business_topics", TJ.user_business_topics, TJ.USER_BUSINESS_TOPICS_SQL),
    ("topic_overlap_scores", TJ.topic_overlap_scores, TJ.TOPIC_OVERLAP_SCORES_SQL),
    ("topic_overlap_scorecard", TJ.topic_overlap_scorecard, TJ.TOPIC_OVERLAP_SCORECARD_SQL),
    ("topic_sizes", TJ.topic_sizes, TJ.TOPIC_SIZES_SQL),
    ("load_review_dump", RJ.load_review_dump, RJ.LOAD_REVIEW_DUMP_SQL),
    ("load_venue_dump", RJ.load_venue_dump, RJ.LOAD_VENUE_DUMP_SQL),
    ("load_reviewer_dump", RJ.load_reviewer_dump, RJ.LOAD_REVIEWER_DUMP_SQL),
    ("category_prevalence", RJ.category_prevalence, RJ.CATEGORY_PREVALENCE_SQL),
    ("column_profile", RJ.column_profile, RJ.COLUMN_PROFILE_SQL),
    ("roc_curve", RJ.roc_curve, RJ.ROC_CURVE_SQL),
    ("log_loss_of_rating_rule", RJ.log_loss_of_rating_rule, RJ.LOG_LOSS_OF_RATING_RULE_SQL),
    ("split_reviews", TJ.split_reviews, TJ.SPLIT_REVIEWS_SQL),
    ("sample_bad_reviews", TJ.sample_bad_reviews, TJ.SAMPLE_BAD_REVIEWS_SQL),
    ("user_topic_flags", TJ.user_topic_flags, TJ.USER_TOPIC_FLAGS_SQL),
    ("topic_correlation", TJ.topic_correlation, TJ.TOPIC_CORRELATION_SQL),
    ("active_ratings", FJ.active_ratings, FJ.ACTIVE_RATINGS_SQL),
    ("matrix_density", FJ.matrix_density, FJ.MATRIX_DENSITY_SQL),
    ("topic_matrix", FJ.topic_matrix, FJ.TOPIC_MATRIX_SQL),
    ("search_requests", IJ.search_requests, IJ.SEARCH_REQUESTS_SQL),
    ("page_url_parts", IJ.page_url_parts, IJ.PAGE_URL_PARTS_SQL),
    ("merge_page_cache", IJ.merge_page_cache, IJ.MERGE_PAGE_CACHE_SQL),
    ("bad_scraped_reviews", IJ.bad_scraped_reviews, IJ.BAD_SCRAPED_REVIEWS_SQL),
    ("scraped_rating_histogram", IJ.scraped_rating_histogram, IJ.SCRAPED_RATING_HISTOGRAM_SQL),
    ("profile_new_users", IJ.profile_new_users, IJ.PROFILE_NEW_USERS_SQL),
    ("features_at_visit_time", VJ.features_at_visit_time, VJ.FEATURES_AT_VISIT_TIME_SQL),
    ("find_declining_places", VJ.find_declining_places, VJ.FIND_DECLINING_PLACES_SQL),
    ("learn_user_words", TA.learn_user_words, TA.LEARN_USER_WORDS_SQL),
    ("profile_users_from_friends", TA.profile_users_from_friends, TA.PROFILE_USERS_FROM_FRIENDS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got_df = job(spark, data_dir)
    got = canon(got_df.collect())
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = canon(rel.fetchall())
    assert cols == got_df.columns
    assert len(got) == len(want)
    assert got == want
