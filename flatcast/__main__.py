"""Command line: ``python -m flatcast <job> [options]`` (see ``flatcast.jobs``)."""

from __future__ import annotations

import argparse

from flatcast import jobs
from flatcast.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flatcast")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="Spark setting, e.g. spark.driver.memory=8g; repeatable")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="clean raw batches")
    s.add_argument("--input", nargs="+", action="extend", required=True, help="batch paths, of one header each")
    s.add_argument("--output", required=True)

    s = sub.add_parser("features", help="derive the feature table")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    for name in ("train-price", "check-price", "train-lag"):
        s = sub.add_parser(name)
        s.add_argument("--features", required=True)
        s.add_argument("--model", required=True)
        s.add_argument("--report", required=True)

    s = sub.add_parser("scenarios", help="generate and price scenarios")
    s.add_argument("--features", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--start", default=None, help="first month, yyyy-MM-dd (default: after the latest sale)")
    s.add_argument("--months", type=int, default=24)
    s.add_argument("--samples", type=int, default=100)
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--step", choices=["calendar", "30d"], default="calendar")

    s = sub.add_parser("forecast", help="24-month town forecast")
    s.add_argument("--features", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--horizon", type=int, default=24)

    s = sub.add_parser("forecast-ranges", help="24-month town forecast with 80%% ranges")
    s.add_argument("--features", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--horizon", type=int, default=24)

    for name, what in (("backtest", "town forecasts"), ("backtest-price", "the price model")):
        s = sub.add_parser(name, help=f"errors of {what} over the last known months")
        s.add_argument("--features", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--horizon", type=int, default=24)

    s = sub.add_parser("town-lags", help="keep each town's newest monthly prices up to date while sales arrive")
    s.add_argument("--source", required=True, help="folder holding the raw batch tables")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--interval", default="10 minutes")
    s.add_argument("--available-now", action="store_true")

    s = sub.add_parser("requests", help="publish scoring requests")
    s.add_argument("--features", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--output", default=None)
    s.add_argument("--as-of", default=None)
    s.add_argument("--n", type=int, default=None)
    s.add_argument("--unpriced", action="store_true", help="one request per latest sale, without a price")
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--kafka-servers", default=None)
    s.add_argument("--kafka-topic", default=None)

    s = sub.add_parser("score-stream", help="score the message stream into a log")
    s.add_argument("--model", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--rejects", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--source", default=None, help="folder of topic Parquet files")
    s.add_argument("--kafka-servers", default=None)
    s.add_argument("--kafka-topic", default=None)
    s.add_argument("--interval", default="10 seconds")
    s.add_argument("--available-now", action="store_true")
    s.add_argument("--once-within", default=None, metavar="TIME", help="leave out copies of a message that follow it within this time, e.g. '7 days'")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    settings = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"flatcast-{args.job}", args.master, settings)
    if args.job == "ingest":
        jobs.ingest_job(spark, args.input, args.output)
    elif args.job == "features":
        jobs.feature_job(spark, args.input, args.output)
    elif args.job == "train-price":
        jobs.price_training_job(spark, args.features, args.model, args.report).show()
    elif args.job == "check-price":
        jobs.model_check_job(spark, args.features, args.model, args.report).show()
    elif args.job == "train-lag":
        jobs.lag_training_job(spark, args.features, args.model, args.report).show()
    elif args.job == "scenarios":
        jobs.scenario_job(spark, args.features, args.model, args.output, args.start, args.months, args.samples,
                          args.seed, args.step)
    elif args.job == "forecast":
        jobs.forecast_job(spark, args.features, args.model, args.output, args.horizon)
    elif args.job == "backtest":
        jobs.backtest_job(spark, args.features, args.output, args.horizon).show()
    elif args.job == "forecast-ranges":
        jobs.range_job(spark, args.features, args.model, args.output, args.horizon)
    elif args.job == "backtest-price":
        jobs.price_backtest_job(spark, args.features, args.output, args.horizon).show()
    elif args.job == "town-lags":
        jobs.town_lag_job(spark, args.source, args.output, args.checkpoint, args.interval, args.available_now).awaitTermination()
    elif args.job == "requests":
        jobs.request_job(spark, args.features, args.model, args.output, args.as_of, args.n, args.seed,
                         args.kafka_servers, args.kafka_topic, not args.unpriced)
    elif args.job == "score-stream":
        jobs.stream_scoring_job(spark, args.model, args.log, args.rejects, args.checkpoint, args.source,
                                args.kafka_servers, args.kafka_topic, args.interval, args.available_now,
                                args.once_within).awaitTermination()


if __name__ == "__main__":
    main()
