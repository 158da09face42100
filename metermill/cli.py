"""Clean, enrich and analyse the energy readings of public buildings."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metermill.domain import DataQualityError
from metermill.functions.parsing import DateOrder
from metermill.jobs import analysis, batch, preparation, restatement
from metermill.jobs.enriched_table import EnrichedTable
from metermill.jobs.hourly_store import HourlyStore
from metermill.jobs.outputs import OutputPaths, StoredTables
from metermill.operators import anomalies, quality
from metermill.plans.catalog import PLANS
from metermill.plans.estate import DataStages, StoredDataStages
from metermill.session import create_session
from metermill.sources import deliveries, schemas
from metermill.sources.csv_files import read_csv, write_csv
from metermill.sources.parquet_files import read_parquet, write_parquet
from metermill.sources.storage import HadoopLocation
from metermill.streaming.hourly import HourlyMeans, TownMonthlyCost
from metermill.streaming.job import StreamingJob
from metermill.streaming.monitoring import MeterFaults, ThresholdAlerts
from metermill.streaming.sources import watch_folder
from metermill.streaming.weather_match import GasWeatherMatch

log = logging.getLogger("metermill")

_STREAMING_JOB_NAMES = (
    "hourly_means",
    "meter_faults",
    "threshold_alerts",
    "town_monthly_cost",
    "gas_weather",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:28} {plan.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or create_session(options.master, dict(options.conf))
    try:
        options.handler(spark, options).show(options.rows, truncate=False)
    except (DataQualityError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the batch jobs, from the raw tables to the dashboard."""
    inputs = _build_data_source(spark, options)
    outputs = _outputs(spark, options)
    batch_run = batch.Batch(
        inputs, outputs, options.strict, options.date_order or DateOrder.DAY_FIRST
    )
    return batch.run_jobs(
        batch_run, options.job or tuple(batch.JOBS), resume=options.resume
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split a directory of delivered CSV files into valid records and quarantined lines."""
    lines = deliveries.read_lines(HadoopLocation(spark, options.delivery))
    return preparation.ingest_delivery(lines, _outputs(spark, options))


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a directory of late-arriving CSV files and upsert them into the hourly store."""
    lines = deliveries.read_lines(HadoopLocation(spark, options.delivery))
    return preparation.merge_delivery(
        lines, _outputs(spark, options), options.date_order
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a late delivery, update the enriched table and list the changed monthly costs."""
    _merge(spark, options)
    data_source = _build_data_source(spark, options)
    return restatement.restate_costs(
        data_source.buildings(), data_source.tariffs(), _outputs(spark, options)
    )


def _estimate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a copy of the hourly series with short gaps imputed."""
    buildings = _build_data_source(spark, options).buildings()
    outputs = _outputs(spark, options)
    return preparation.estimate_missing_hours(
        StoredTables(outputs).hourly, buildings, outputs
    )


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and evaluate the daily forecast on the stored enriched table."""
    outputs = _outputs(spark, options)
    return analysis.daily_forecast(StoredTables(outputs).enriched, outputs)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    plan = PLANS[options.name]
    stored_dir = options.stored
    data_source = (
        StoredDataStages(spark, options.data, stored_dir)
        if stored_dir
        else _build_data_source(spark, options)
    )
    if not options.save:
        return plan(spark, data_source)
    target = HadoopLocation(spark, options.save)
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    write = write_csv if target.suffix == "csv" else write_parquet
    return write(plan(spark, data_source), target)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL on the stored tables, exposed as the views hourly, town_type_totals and enriched."""
    outputs = _outputs(spark, options)
    if outputs.hourly_store.exists():
        HourlyStore(outputs.hourly_store).read().createOrReplaceTempView("hourly")
    if outputs.town_type_totals.is_complete():
        read_parquet(outputs.town_type_totals).createOrReplaceTempView(
            analysis.TOTALS_VIEW
        )
    if (enriched_table := EnrichedTable(outputs.enriched)).is_whole():
        enriched_table.read().createOrReplaceTempView("enriched")
    return spark.sql(options.statement)


def _inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preview a CSV file with a header row and describe its inferred schema."""
    df = read_csv(HadoopLocation(spark, options.path))
    df.show(options.rows)
    return quality.table_shape(df).drop("meaning")


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on files arriving in the inbox directory."""
    job = _build_streaming_job(
        options.name,
        HadoopLocation(spark, options.out),
        _build_data_source(spark, options),
    )
    tables = ["meter_readings"]
    if isinstance(job, GasWeatherMatch):
        tables.append("weather_observations")
    inbox = HadoopLocation(spark, options.inbox)
    read_options = {
        "file_format": options.format,
        "one_line_records": options.one_line_records,
    }
    streams = (
        watch_folder(inbox / table, schemas.INPUT_SCHEMAS[table], **read_options)
        for table in tables
    )
    job.start(*streams, every=options.every).awaitTermination()
    return job.result()


def _build_streaming_job(
    name: str, output_dir: HadoopLocation, data_source: DataStages
) -> StreamingJob:
    job_dir = output_dir / "streams" / name
    match name:
        case "hourly_means":
            return HourlyMeans(job_dir)
        case "meter_faults":
            return MeterFaults(job_dir)
        case "town_monthly_cost":
            return TownMonthlyCost(
                job_dir, data_source.buildings(), data_source.tariffs()
            )
        case "gas_weather":
            return GasWeatherMatch(job_dir, data_source.buildings())
        case "threshold_alerts":
            # Compute the thresholds only once so that alerting is consistent across restarts.
            thresholds_path = job_dir / "limits"
            if not thresholds_path.is_complete():
                write_parquet(
                    anomalies.compute_alert_thresholds(data_source.clean_readings()),
                    thresholds_path,
                )
            return ThresholdAlerts(job_dir, read_parquet(thresholds_path))
    raise ValueError(f"There is no streaming job called {name}")


def _build_data_source(spark: SparkSession, options: argparse.Namespace) -> DataStages:
    return DataStages(spark, options.data, one_line_records=options.one_line_records)


def _outputs(spark: SparkSession, options: argparse.Namespace) -> OutputPaths:
    return OutputPaths(HadoopLocation(spark, options.out))


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    shared_args = {
        "--data": {
            "required": True,
            "help": "folder of the raw tables, as NAME.parquet or .csv",
        },
        "--out": {"required": True, "help": "folder of the jobs' outputs"},
        "--delivery": {
            "required": True,
            "help": "folder of delivered CSV files of readings",
        },
        "--date-order": {
            "type": DateOrder,
            "choices": list(DateOrder),
            "help": "how to read 03/04/2023; by default day first, in a merge as the store does",
        },
    }
    parser = argparse.ArgumentParser(prog="metermill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if the environment does not set one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="number of result rows to show"
    )
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no field of a CSV export holds a line break, so many tasks may share one file",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="List the questions that the query command answers."
    )

    def add_command(name: str, handler, *flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in flags:
            subparser.add_argument(flag, **shared_args[flag])
        return subparser

    run_parser = add_command("run", _run, "--data", "--out", "--date-order")
    run_parser.add_argument(
        "--job", action="append", choices=batch.JOBS, help="run only these jobs"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip jobs that are up to date"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop if the enrichment gate fails"
    )
    add_command("ingest", _ingest, "--delivery", "--out")
    add_command("merge", _merge, "--delivery", "--out", "--date-order")
    add_command("restate", _restate, "--data", "--delivery", "--out", "--date-order")
    add_command("estimate", _estimate, "--data", "--out")
    add_command("forecast", _forecast, "--out")
    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--stored", help="output folder of a batch run, to start from its tables"
    )
    query_parser.add_argument(
        "--save", help="new folder for the result; CSV if it ends in .csv"
    )
    add_command("sql", _sql, "--out").add_argument("statement")
    add_command("inspect", _inspect).add_argument("path")
    stream_parser = add_command("stream", _stream, "--data", "--out")
    stream_parser.add_argument("name", choices=_STREAMING_JOB_NAMES)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per raw table"
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; by default, stop when caught up'
    )
    return parser
