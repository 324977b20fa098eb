"""Run a job on job postings and their pay. Input tables are Parquet, or CSV if their path ends in .csv."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postlens.config import load_settings
from postlens.models.artifacts import Artifacts
from postlens.models.specs import MODEL_KINDS
from postlens.operators.crawls import PAGE_LIMIT
from postlens.operators.preprocessing import Imputer
from postlens.operators.ttests import ALPHA
from postlens.plans import (
    cleaning,
    collection,
    evaluation,
    experiments,
    exploration,
    flow,
    hypotheses,
    ingestion,
    preparation,
    serving,
    training,
)
from postlens.roles import Roles
from postlens.schemas import POSTINGS, TABLES
from postlens.session import start_session
from postlens.sources.tables import read_table, write_table
from postlens.streaming import jobs

# The continuous jobs and the standard table that each one reads.
STREAM_INPUTS = {
    "estimates": "salary_requests",
    "links": "listing_pages",
    "postings": "job_pages",
    "cleaning": "raw_postings",
    "metrics": "prediction_log",
}
PATH_HELP = {
    "listing-pages": "stored result pages",
    "job-pages": "stored job pages",
    "files": "delivered CSV files, as a table of file_id, file_name and content",
    "raw": "raw postings",
    "postings": "cleaned postings",
    "requests": "pay requests",
    "log": "prediction log",
    "lookups": "folder with the tables place_countries and country_regions",
    "companies": "folder with the tables company_profiles and industry_terms",
    "test": "cleaned postings that no model may learn from",
    "model": "artifact folder of a trained model, or folder with the tables model_features and model_nodes",
    "prepared": "output folder of the prepare job; the model is saved among its artifacts",
    "artifacts": "artifact folder to publish",
    "inbox": "folder in which Parquet files arrive",
    "output": "folder to write to",
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return read_table(spark, path, TABLES[table])


def _read_postings(spark: SparkSession, path: str, roles: Roles) -> DataFrame:
    return read_table(spark, path, roles.widened(POSTINGS))


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Turn stored result pages and job pages into postings."""
    listing = _read(spark, args.listing_pages, "listing_pages")
    job = _read(spark, args.job_pages, "job_pages")
    collection.run_collection(listing, job, args.output, args.page_limit)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of job pages into the table of current jobs."""
    collection.run_upsert(
        spark, [_read(spark, args.job_pages, "job_pages")], args.output
    )


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Turn job pages into raw postings, with their industry and the skills that cleaned postings mention most."""
    job_pages = _read(spark, args.job_pages, "job_pages")
    postings = _read(spark, args.postings, "postings")
    profiles, terms = collection.load_industry_inputs(spark, args.companies)
    collection.run_enrichment(job_pages, postings, profiles, terms, args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Read delivered CSV files into one table."""
    ingestion.run_ingestion(_read(spark, args.files, "posting_files"), args.output)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw postings."""
    raw = _read(spark, args.raw, "raw_postings")
    gazetteer = cleaning.load_gazetteer(spark, args.lookups)
    cleaning.run_cleaning(raw, gazetteer, args.output, strict=args.strict)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write the tables of the exploratory report."""
    exploration.run_exploration(_read(spark, args.postings, "postings"), args.output)[
        "overview"
    ].show()


def _hypotheses(spark: SparkSession, args: Namespace) -> None:
    """Test the three hypotheses on US pay."""
    postings = _read(spark, args.postings, "postings")
    hypotheses.run_hypothesis_tests(
        postings, args.benchmark, args.exchange_rate, args.alpha
    ).tests.show()


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Split and encode cleaned postings."""
    settings = load_settings(args.config)
    postings = _read_postings(spark, args.postings, settings.columns)
    if args.seed is not None:
        settings = replace(settings, seed=args.seed)
    if args.train_share is not None:
        settings = replace(
            settings,
            preparation=replace(settings.preparation, train_share=args.train_share),
        )
    preparation.run_preparation(postings, args.output, settings, args.save).encoded[
        "train"
    ].show(5)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Select features, and compare, tune and train models, on prepared data."""
    settings = load_settings(args.config)
    artifacts = Artifacts(spark, preparation.artifact_folder(args.prepared))
    trainer = flow.load_trainer(spark, args.prepared, settings)
    training.run_training(
        trainer,
        artifacts,
        settings,
        compare=args.compare,
        tune=args.tune,
        train=args.train,
        model_name=args.model_name,
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit the final model on prepared data from the saved selection, model name and tuned settings."""
    encoded = preparation.load_encoded(spark, args.prepared, "train")
    folder = preparation.artifact_folder(args.prepared)
    training.run_retraining(
        encoded, folder, load_settings(args.config), args.features, args.model_name
    )


def _experiment(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate and train the configured model, and score a test set with it."""
    settings = load_settings(args.config)
    tables = (
        _read_postings(spark, path, settings.columns)
        for path in (args.postings, args.test)
    )
    experiments.run_experiment(*tables, args.output, settings).show(5)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Train several kinds of model and judge each on a test set."""
    settings = load_settings(args.config)
    experiments.run_model_report(
        *(
            _read_postings(spark, path, settings.columns)
            for path in (args.postings, args.test)
        ),
        args.output,
        settings,
        kinds=args.kinds or settings.compared_kinds,
        metrics=experiments.report_metrics(),
        deciding_metric=args.decide_by,
        higher_is_better=args.decide_by == "r2",
        features=args.features,
    ).show(100)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Measure and grade a model on cleaned postings."""
    model = serving.load_scorer(spark, args.model)
    test_set = _read_postings(spark, args.postings, model.roles)
    if args.fill_from:
        test_set = Imputer.fit(_read(spark, args.fill_from, "postings")).transform(
            test_set
        )
    evaluation.run_evaluation(test_set, model, args.output, args.save, args.prefix)


def _grade(spark: SparkSession, args: Namespace) -> None:
    """Write the errors and a graded report of every run in a prediction log."""
    logged = _read(spark, args.log, "prediction_log")
    evaluation.run_error_export(logged, args.output)
    evaluation.run_grading(logged, args.output).drop("report").show()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Publish a model's artifacts to a shared folder."""
    print(*Artifacts(spark, args.artifacts).publish(args.output), sep="\n")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Estimate the pay of cleaned postings."""
    schema = serving.load_scorer(spark, args.model).roles.widened(POSTINGS[:1])
    write_table(
        serving.run_scoring(read_table(spark, args.postings, schema), args.model),
        args.output,
        "scores",
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of pay requests."""
    serving.run_serving(
        _read(spark, args.requests, "salary_requests"), args.model, args.output
    )


def _flow(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train and evaluate in one go, or resume after a stop."""
    settings = load_settings(args.config)
    postings = (
        _read_postings(spark, args.postings, settings.columns)
        if args.postings
        else None
    )
    switches = {
        name: getattr(args, name)
        for name in ("stages", "tune", "save", "resume", "model_name")
    }
    summary = flow.run_stages(spark, postings, args.output, settings, **switches)
    if summary is not None:
        summary.show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a continuous job on the files that arrive in a folder."""
    rows = jobs.read_stream(
        spark, args.inbox, STREAM_INPUTS[args.job], args.files_per_batch
    )
    if args.job == "estimates":
        job = jobs.answer_requests(
            rows,
            args.output,
            serving.load_scorer(spark, _get_required_option(args, "model")),
        )
    elif args.job == "cleaning":
        job = jobs.clean_postings(
            rows,
            args.output,
            cleaning.load_gazetteer(spark, _get_required_option(args, "lookups")),
        )
    else:
        define = {
            "links": jobs.track_links,
            "postings": jobs.extract_postings,
            "metrics": jobs.monitor_errors,
        }
        job = define[args.job](rows, args.output)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _get_required_option(args: Namespace, option: str) -> str:
    if not getattr(args, option):
        raise SystemExit(f"The {args.job} job needs --{option}")
    return getattr(args, option)


def build_parser() -> argparse.ArgumentParser:
    """The command line: one subcommand for each job."""
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    on_by_default = {"action": argparse.BooleanOptionalAction, "default": True}

    def command(run: Callable, *paths: str, configurable: bool = False) -> Callable:
        job = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        for path in paths:
            job.add_argument(
                f"--{path}", required=True, metavar="PATH", help=PATH_HELP[path]
            )
        if configurable:
            job.add_argument(
                "--config",
                metavar="FILE",
                help="TOML file with settings that differ from the defaults",
            )
        return job.add_argument

    option = command(_collect, "listing-pages", "job-pages", "output")
    option(
        "--page-limit",
        type=int,
        default=PAGE_LIMIT,
        help="result pages to read in each crawl at most",
    )
    command(_upsert, "job-pages", "output")
    command(_enrich, "job-pages", "postings", "companies", "output")
    command(_ingest, "files", "output")
    option = command(_clean, "raw", "lookups", "output")
    option("--strict", action="store_true", help="fail if a country has no region")
    command(_explore, "postings", "output")

    option = command(_hypotheses, "postings")
    option(
        "--benchmark",
        type=float,
        default=hypotheses.BENCHMARK_USD,
        help="claimed mean pay in dollars",
    )
    option(
        "--exchange-rate",
        type=float,
        default=hypotheses.USD_PER_EURO,
        help="dollars for one euro",
    )
    option("--alpha", type=float, default=ALPHA, help="significance level")

    option = command(_prepare, "postings", "output", configurable=True)
    option("--train-share", type=float, help="overrides the configured share")
    option("--seed", type=int, help="overrides the configured seed")
    option("--save", **on_by_default, help="write the sets and the fitted state")

    option = command(_train, "prepared", configurable=True)
    option(
        "--compare",
        action="store_true",
        help="cross-validate the kinds of model and save the best one's name",
    )
    option("--tune", action="store_true", help="search for the forest's best settings")
    option("--train", **on_by_default, help="fit and save the final model")
    option(
        "--model-name",
        choices=MODEL_KINDS,
        help="the kind to train; by default the saved best one",
    )

    option = command(_retrain, "prepared", configurable=True)
    option("--features", nargs="+", help="overrides the saved selection")
    option(
        "--model-name", choices=MODEL_KINDS, help="overrides the saved kind of model"
    )
    command(_experiment, "postings", "test", "output", configurable=True)

    option = command(_report, "postings", "test", "output", configurable=True)
    option(
        "--kinds",
        nargs="+",
        choices=MODEL_KINDS,
        help="overrides the configured kinds of model",
    )
    option("--features", nargs="+", help="the features to train on; by default all")
    option(
        "--decide-by",
        choices=("mae", "rmse", "mape", "r2"),
        default="mae",
        help="the metric that names the best",
    )

    option = command(_evaluate, "postings", "model", "output")
    option(
        "--fill-from",
        metavar="PATH",
        help="training postings from which to fill gaps for a published model",
    )
    option("--prefix", help="put before the name of every output")
    option("--save", **on_by_default, help="write the results")
    command(_grade, "log", "output")
    command(_export, "artifacts", "output")
    command(_score, "postings", "model", "output")
    command(_serve, "requests", "model", "output")

    option = command(_flow, "output", configurable=True)
    option("--postings", metavar="PATH", help="cleaned postings; needed to prepare")
    option(
        "--stages",
        nargs="+",
        choices=flow.STAGES,
        default=flow.STAGES,
        help="the stages to run; by default all",
    )
    option("--tune", action="store_true", help="tune the forest before training it")
    option("--resume", action="store_true", help="skip the stages that have finished")
    option("--save", **on_by_default, help="keep the results")
    option(
        "--model-name",
        choices=MODEL_KINDS,
        help="overrides the configured kind of model",
    )

    option = command(_stream, "inbox", "output")
    option("job", choices=STREAM_INPUTS)
    option("--model", metavar="PATH", help=PATH_HELP["model"])
    option("--lookups", metavar="PATH", help=PATH_HELP["lookups"])
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; by default stop once caught up",
    )
    option("--files-per-batch", type=int, help="the most files that one batch takes")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
