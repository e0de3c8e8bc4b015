"""Command-line entry points for the batch and streaming jobs.

    python -m plexus <job> [arguments]

Inputs may be Parquet (paths ending in ``.parquet``) or the text layouts the
jobs also accept (tab-separated adjacency lines, comma-separated profiles,
``::``-separated businesses, reviews and ratings). Outputs are folders.
"""

from __future__ import annotations

import argparse
import json
import sys

from plexus.session import build_session


def _jobs():
    from plexus.plans import classifiers, graph, images, news, ratings, reviews
    from plexus.streaming.topics import FolderTopic, KafkaTopic

    def topic(spec: str, name: str):
        if spec.startswith("kafka://"):
            return KafkaTopic(spec[len("kafka://"):], name)
        return FolderTopic(spec, name)

    def publish(spark, a):
        responses = spark.read.schema(news.SCHEMAS["feed_responses"]).parquet(a.responses)
        return news.publish_feed(spark, responses, topic(a.topic, a.topic_name), a.codes,
                                 a.layout)

    def archive(spark, a):
        news.run_archive(spark, topic(a.topic, a.topic_name), a.archive, a.quarantine,
                         a.checkpoint, available_now=not a.continuous)
        return {"archive": a.archive}

    def replay(spark, a):
        news.run_replay(spark, topic(a.topic, a.topic_name), a.layout, a.start, a.output, a.quarantine, a.checkpoint,
                        available_now=not a.continuous)
        return {"messages": a.output}

    def count(spark, a):
        news.run_message_count(spark, topic(a.topic, a.topic_name), a.count_path, a.checkpoint,
                               available_now=not a.continuous)
        return {"count": a.count_path}

    def classifier(spark, a):
        run = classifiers.run_classifier(spark, a.archive, a.kind, a.model)
        return {"candidates": [r.asDict() for r in run.candidates.collect()],
                "accuracy": [r.asDict() for r in run.accuracy.collect()]}

    def classify(spark, a):
        classifiers.run_classify_stream(spark, a.model, topic(a.topic, a.topic_name), a.output,
                                        a.quarantine, a.checkpoint,
                                        available_now=not a.continuous)
        return {"predictions": a.output}

    def compare(spark, a):
        scores, summary = classifiers.run_compare(spark, a.archive)
        return {"folds": [r.asDict() for r in scores.collect()],
                "summary": [r.asDict() for r in summary.collect()]}

    def tune(spark, a):
        run = ratings.run_tune_als(spark, a.ratings)
        return {"candidates": [r.asDict() for r in run.candidates.collect()],
                "test": run.test_rmse.first().asDict(),
                "split_sizes": [r.asDict() for r in run.split_sizes.collect()]}

    def mlp(spark, a):
        run = images.run_mlp(spark, a.images)
        return {"report": [r.asDict() for r in run.report.collect()],
                "loss": [r.loss for r in run.history.orderBy("iteration").collect()]}

    return {
        "clean-friend-lists": (["friends", "output"], graph.run_clean_friend_lists),
        "mutual-friends": (["friends", "output"], graph.run_mutual_friends),
        "mutual-friend-counts": (["friends", "output"], graph.run_mutual_friend_counts),
        "top-mutual-pairs": (["friends", "output"], graph.run_top_mutual_pairs),
        "mutual-friend-details": (["friends", "profiles", "output"],
                                  graph.run_mutual_friend_details),
        "top-pairs-with-profiles": (["friends", "profiles", "output"],
                                    graph.run_top_pairs_with_profiles),
        "lowest-mean-friend-age": (["friends", "profiles", "output"],
                                   graph.run_lowest_mean_friend_age),
        "ratings-in-category": (["reviews", "businesses", "output"],
                                reviews.run_ratings_in_category),
        "top-rated-in-state": (["reviews", "businesses", "output"],
                               reviews.run_top_rated_in_state),
        "clean-profiles": (["profiles", "output"], graph.run_clean_profiles),
        "feed-articles": (["responses", "output"], news.run_feed_articles),
        "decode-messages": (["messages", "output"], news.run_decode_messages),
        "merge-feed": (["responses", "table"], news.run_merge_feed),
        "message-count": (["topic", "count_path", "checkpoint"], count),
        "validate-ratings": (["ratings", "output"], ratings.run_validate_ratings),
        "validate-images": (["images", "output"], images.run_validate_images),
        "publish-feed": (["responses", "topic", "codes"], publish),
        "archive-messages": (["topic", "archive", "quarantine", "checkpoint"], archive),
        "replay-topic": (["topic", "output", "quarantine", "checkpoint"], replay),
        "article-classifier": (["archive"], classifier),
        "classify-stream": (["model", "topic", "output", "quarantine", "checkpoint"], classify),
        "compare-models": (["archive"], compare),
        "tune-als": (["ratings"], tune),
        "digit-network": (["images"], mlp),
    }


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m plexus")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (args, _) in jobs.items():
        p = sub.add_parser(name)
        for arg in args:
            p.add_argument(arg)
        if name == "publish-feed":
            p.add_argument("--topic-name", default="news-feed")
            p.add_argument("--layout", choices=["plain", "json"], default="plain")
        if name == "replay-topic":
            p.add_argument("--layout", choices=["plain", "json"], default="plain")
            p.add_argument("--start", type=int, default=0, help="first offset to read in each partition")
        if name in ("replay-topic", "archive-messages", "message-count", "classify-stream"):
            p.add_argument("--topic-name", default="news-feed")
            p.add_argument("--continuous", action="store_true",
                           help="keep consuming instead of stopping when caught up")
        if name == "article-classifier":
            p.add_argument("--kind", choices=["svm", "logistic"], default="svm")
            p.add_argument("--model", default=None, help="folder to save the fitted model in")
    ns = parser.parse_args(argv)
    spark = build_session(ns.master, app_name=f"plexus-{ns.job}")
    names, func = jobs[ns.job]
    if ns.job in {"publish-feed", "replay-topic", "archive-messages", "message-count", "article-classifier",
                  "classify-stream", "compare-models", "tune-als", "digit-network"}:
        result = func(spark, ns)
    else:
        result = func(spark, *[getattr(ns, n) for n in names])
    if result is not None:
        print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
