"""Run the batch jobs and the ready-made queries from the command line."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from convlab import files
from convlab.operators.sampling import TRAIN_VALIDATION_SPLIT
from convlab.plans import apps, exports, ingest, install_models, upkeep, vocabulary
from convlab.queries import all_queries
from convlab.queries.inputs import read_hashed_examples
from convlab.session import build_session
from convlab.sources.app_store import FetchPolicy, UrlFetcher
from convlab.sources.log_files import open_log_files
from convlab.sources.outputs import Output
from convlab.sources.tables import read_table, stream_table
from convlab.streaming import clicks, models, monitors
from convlab.training import descent
from convlab.training.rule import GradientDescent

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_MODELS = {model.name: model for model in install_models.STANDARD_MODELS}

# Streaming job name -> (start function, streaming input tables, static input tables).
_STREAMS = {
    "ingest": (clicks.start_ingest, ["click_lines"], []),
    "enrich": (clicks.start_enrichment, ["ad_clicks"], ["app_catalog"]),
    "lookup-queue": (clicks.start_lookup_queue, ["ad_clicks"], ["app_catalog"]),
    "label-corrections": (
        clicks.start_label_corrections,
        ["ad_clicks", "late_installs"],
        [],
    ),
    "hourly-rates": (monitors.start_hourly_rates, ["click_lines"], []),
    "loss-monitor": (monitors.start_loss_monitor, ["score_log"], []),
    "score": (models.start_scoring, ["ad_clicks"], ["model_weights"]),
    "live-score": (models.start_live_scoring, ["ad_clicks"], []),
    "learn": (models.start_online_training, ["ad_clicks"], []),
}


def _read_input_table(spark: SparkSession, options: Options, name: str) -> DataFrame:
    if options.data is None:
        raise SystemExit(
            f"convlab: this needs the table {name}; name its folder with --data"
        )
    return read_table(spark, options.data, name)


def _read_click_lines(spark: SparkSession, options: Options) -> DataFrame:
    if options.logs:
        return options.open_inputs.enter_context(open_log_files(spark, options.logs))
    return _read_input_table(spark, options, "click_lines")


def _read_stored_or_initial(
    spark: SparkSession, options: Options, stored_table: str, initial_table: str
) -> DataFrame:
    """Read the table from the latest output version, falling back to the input table on the first run."""
    latest = Output(spark, options.out).latest()
    return (
        latest.read(stored_table)
        if latest
        else _read_input_table(spark, options, initial_table)
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """add new log files to a validated click table"""
    clicks_df = ingest.ingest_log_files(options.logs, Output(spark, options.out))
    print(f"{clicks_df.count()} clicks stored")


def _train(spark: SparkSession, options: Options) -> None:
    """fit, save and evaluate one model"""
    model = replace(
        _MODELS[options.model],
        rule=GradientDescent(options.steps, options.step_size, options.l2),
    )
    model = replace(model, split=TRAIN_VALIDATION_SPLIT) if options.whole_log else model
    responses_df = (
        _read_input_table(spark, options, "app_lookups") if model.needs_apps else None
    )
    output = Output(spark, options.out)
    version = install_models.train_install_model(
        model, _read_click_lines(spark, options), output, responses_df, options.strict
    )
    print(files.read_text(spark, version.location(install_models.SUMMARY)))


def _compare(spark: SparkSession, options: Options) -> None:
    """fit all three models on one split; run it again to resume"""
    lines_df = _read_click_lines(spark, options)
    responses_df = _read_input_table(spark, options, "app_lookups")
    metrics_df = install_models.compare_install_models(
        lines_df, responses_df, Output(spark, options.out)
    )
    metrics_df.orderBy("model", "split").show()


def _score(spark: SparkSession, options: Options) -> None:
    """score a log with a trained model, or else with all those in model_weights"""
    lines_df = _read_click_lines(spark, options)
    output = Output(spark, options.out)
    if options.trained is None:
        exports.score_lines(
            lines_df, _read_input_table(spark, options, "model_weights"), output
        )
        return
    run = Output(spark, options.trained).latest()
    if run is None:
        raise SystemExit(f"convlab: {options.trained} holds no finished run")
    responses_df = (
        _read_input_table(spark, options, "app_lookups")
        if install_models.InstallModel.of_run(run).needs_apps
        else None
    )
    install_models.apply_install_model(run, lines_df, output, responses_df)


def _train_until_converged(spark: SparkSession, options: Options) -> None:
    """fit the hashed model on ad_clicks until its weights settle; run it again to resume"""
    descent.fit_with_early_stopping(
        read_hashed_examples(spark, options.data), Output(spark, options.out)
    )


def _score_onehot(spark: SparkSession, options: Options) -> None:
    """score a log with all the models in onehot_weights"""
    weights_df = _read_input_table(spark, options, "onehot_weights")
    exports.score_lines_onehot(
        _read_click_lines(spark, options), weights_df, Output(spark, options.out)
    )


def _promote(spark: SparkSession, options: Options) -> None:
    """retrain the saved models on corrected labels and publish the best of old and new"""
    tables = (
        _read_input_table(spark, options, name)
        for name in ("ad_clicks", "late_installs", "model_weights")
    )
    upkeep.promote_best_model(*tables, Output(spark, options.out)).orderBy(
        "log_loss"
    ).show()


def _calibrate(spark: SparkSession, options: Options) -> None:
    """fit and apply each model's map from scores to install rates"""
    output = Output(spark, options.out)
    upkeep.calibrate_scores(_read_input_table(spark, options, "score_log"), output)
    output.read_latest("report").orderBy("model").show()


def _append_vocabulary(spark: SparkSession, options: Options) -> None:
    """add the new features of ad_clicks to a stored vocabulary"""
    vocabulary_df = vocabulary.append_to_vocabulary(
        _read_input_table(spark, options, "ad_clicks"), Output(spark, options.out)
    )
    print(f"{vocabulary_df.count()} features stored")


def _export_examples(spark: SparkSession, options: Options) -> None:
    """write train and validation sets of sparse vectors"""
    exports.export_training_sets(
        _read_click_lines(spark, options), Output(spark, options.out)
    )


def _export_enriched(spark: SparkSession, options: Options) -> None:
    """write the log with app attributes appended"""
    lines_df = _read_click_lines(spark, options)
    responses_df = _read_input_table(spark, options, "app_lookups")
    exports.export_enriched_log(lines_df, responses_df, Output(spark, options.out))


def _merge_installs(spark: SparkSession, options: Options) -> None:
    """merge late install notices into the click labels"""
    clicks_df = _read_input_table(spark, options, "ad_clicks")
    late_installs_df = _read_input_table(spark, options, "late_installs")
    ingest.merge_late_installs(clicks_df, late_installs_df, Output(spark, options.out))


def _merge_responses(spark: SparkSession, options: Options) -> None:
    """merge recorded store responses into the app catalog"""
    catalog_df = _read_stored_or_initial(spark, options, "catalog", "app_catalog")
    apps.upsert_catalog(
        catalog_df,
        _read_input_table(spark, options, "app_lookups"),
        Output(spark, options.out),
    )


def _refresh_catalog(spark: SparkSession, options: Options) -> None:
    """ask the store about unknown, incomplete and stale apps, and merge its answers"""
    apps.refresh_catalog(
        _read_input_table(spark, options, "ad_clicks"),
        _read_stored_or_initial(spark, options, "catalog", "app_catalog"),
        UrlFetcher(options.url),
        Output(spark, options.out),
        options.as_of,
        timedelta(days=options.max_age_days),
        FetchPolicy(options.workers, options.requests_per_second, options.attempts),
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """run a streaming job over tables to which files are being added"""
    start_query, streaming_tables, static_tables = _STREAMS[options.name]
    inputs = [stream_table(spark, options.data, name) for name in streaming_tables]
    inputs += [read_table(spark, options.data, name) for name in static_tables]
    if start_query is models.start_live_scoring:
        if options.follow is None:
            raise SystemExit(
                "convlab: name the folder of the published models with --follow"
            )
        inputs.append(Output(spark, options.follow))
    start_query(
        *inputs, Output(spark, options.out), options.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """run a ready-made query and show or save its result"""
    result_df = all_queries()[options.name](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="convlab", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job_parser(
        name: str, handler: Command, reads_log: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--out", required=True, help="folder that gets a new version with each run"
        )
        if handler is _ingest:
            subparser.add_argument(
                "--logs", required=True, help="folder of raw log files"
            )
        else:
            subparser.add_argument(
                "--data", required=not reads_log, help="folder of the input tables"
            )
        if reads_log:
            subparser.add_argument(
                "--logs", help="folder of raw log files, read in place of click_lines"
            )
        return subparser

    add_job_parser("ingest", _ingest)
    train_parser = add_job_parser("train", _train, reads_log=True)
    train_parser.add_argument("model", choices=_MODELS)
    train_parser.add_argument("--steps", type=int, default=GradientDescent.steps)
    train_parser.add_argument(
        "--step-size", type=float, default=GradientDescent.step_size
    )
    train_parser.add_argument("--l2", type=float, default=GradientDescent.l2)
    train_parser.add_argument(
        "--whole-log",
        action="store_true",
        help="train on half the log, validate on the rest",
    )
    train_parser.add_argument(
        "--strict", action="store_true", help="stop if any line is invalid"
    )
    add_job_parser("compare", _compare, reads_log=True)
    add_job_parser("score", _score, reads_log=True).add_argument(
        "--trained", help="the --out folder of a train run"
    )
    add_job_parser("score-onehot", _score_onehot, reads_log=True)
    add_job_parser("promote", _promote)
    add_job_parser("calibrate", _calibrate)
    add_job_parser("export-examples", _export_examples, reads_log=True)
    add_job_parser("export-enriched", _export_enriched, reads_log=True)
    add_job_parser("train-until-stable", _train_until_converged)
    add_job_parser("append-vocabulary", _append_vocabulary)
    add_job_parser("merge-installs", _merge_installs)
    add_job_parser("merge-responses", _merge_responses)

    refresh_parser = add_job_parser("refresh-catalog", _refresh_catalog)
    refresh_parser.add_argument(
        "--url", required=True, help="lookup URL with {app_id} in place of the key"
    )
    today = datetime.now(UTC).date().isoformat()
    refresh_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=today,
        help="default: today, 00:00 UTC",
    )
    refresh_parser.add_argument("--max-age-days", type=int, default=30)
    refresh_parser.add_argument("--workers", type=int, default=FetchPolicy.workers)
    refresh_parser.add_argument("--requests-per-second", type=float, default=10.0)
    refresh_parser.add_argument("--attempts", type=int, default=FetchPolicy.attempts)

    stream_parser = add_job_parser("stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the backlog is done",
    )
    stream_parser.add_argument(
        "--follow",
        help="for live-score: where models are published, such as learn's --out",
    )

    query_listing = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in all_queries().items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        epilog=f"queries:\n{query_listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.set_defaults(run=_run_query, out=None)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with ExitStack() as options.open_inputs:
        options.run(spark, options)
    if options.out and (latest := Output(spark, options.out).latest()):
        print(f"newest version: {latest.path}")
