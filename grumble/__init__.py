"""grumble: review analytics on Spark that predicts which places a person would dislike.

The package turns review dumps, stored API responses and crawled profile pages into clean
tables, finds complaint topics in negative reviews, profiles users and businesses by those
topics, scores businesses from their attributes, predicts ratings with collaborative
filtering, and evaluates every predictor against simple rating baselines.

Layout:
    sources    reading and writing tables, payloads and pages
    functions  column expressions and text helpers
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  incremental ingestion with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
