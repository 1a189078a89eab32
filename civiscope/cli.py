"""City telemetry analytics on Spark: live jobs, reports and jobs over stored tables."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from civiscope import catalog
from civiscope.feeds import FEEDS
from civiscope.functions import json_values
from civiscope.functions.times import MINUTE_MS
from civiscope.session import build_session
from civiscope.storage.kafka import ACKNOWLEDGEMENTS, COMPRESSIONS, Delivery
from civiscope.streaming import (
    clock_quarantine,
    congestion,
    consumers,
    dead_letter_feed,
    dead_letter_report,
    evidence,
    health_advisories,
    heavy_keys,
    incidents,
    ingest,
    positions,
    recovery,
    rollups,
    sampling,
    silence,
    ward_energy,
    zone_status,
)
from civiscope.streaming.monitoring import await_all
from civiscope.streaming.runner import StreamJob

CommandFactory = Callable[
    [str, str, Callable[[SparkSession, Namespace], None]], ArgumentParser
]

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0
    if args.command == "run":
        job_params = inspect.signature(catalog.JOBS[args.job]).parameters
        for name in _get_job_options(args).keys() - job_params:
            parser.error(f"{args.job} takes no --{name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiscope").setLevel(logging.INFO)
    try:
        args.action(
            spark or build_session(f"civiscope {args.command}", args.local), args
        )
    except (FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        logger.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="civiscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs that 'run' takes")

    def add_command(name: str, description: str, action: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--local", type=_count, metavar="CORES", help="run on this machine"
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_run_command(add_command)
    _add_streaming_commands(add_command)
    _add_report_commands(add_command)
    _add_lookup_commands(add_command)
    return parser


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a whole number from 1 up, not {text!r}")
    return int(text)


def _moment(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _print_jobs() -> None:
    for subject, jobs in catalog.SUBJECTS.items():
        print(f"{subject}:")
        for job in jobs:
            print(f"  {job.__name__:<28}{catalog.get_job_description(job)}")


def _add_run_command(add_command: CommandFactory) -> None:
    run_parser = add_command(
        "run", "run a job over a folder of stored tables", _run_job
    )
    run_parser.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="a job named by 'list'"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="where a job that keeps tables or topics puts them"
    )
    run_parser.add_argument(
        "--result", help="a new Parquet folder for the result; otherwise it is shown"
    )
    run_parser.add_argument(
        "--cutoff", type=_moment, help="end of training, or of the first load, in UTC"
    )
    run_parser.add_argument(
        "--schedule", help="a schedule CSV file for route_schedule_load"
    )


def _get_job_options(args: Namespace) -> dict[str, object]:
    options = {name: getattr(args, name) for name in ("output", "cutoff", "schedule")}
    return {name: value for name, value in options.items() if value is not None}


def _run_job(spark: SparkSession, args: Namespace) -> None:
    result_df = catalog.JOBS[args.job](spark, args.data, **_get_job_options(args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _add_streaming_commands(add_command: CommandFactory) -> None:
    def add_stream(
        name: str, description: str, start: Callable, *parameters: str
    ) -> ArgumentParser:
        subparser = add_command(
            name, description, partial(_run_live, start, parameters)
        )
        _add_stream_options(subparser)
        for option, label in (
            ("zones", "zone profile"),
            ("schedule", "route schedule"),
        ):
            if option in parameters:
                subparser.add_argument(
                    f"--{option}", required=True, help=f"the {label} CSV file"
                )
        if "air_input" in parameters:
            subparser.add_argument(
                "--air-input", help="the air readings, if not in --input"
            )
        return subparser

    ingest_parser = add_stream(
        "ingest",
        "validate messages and route or dead-letter them",
        _start_gate,
        "topics",
    )
    ingest_parser.add_argument(
        "--topics", nargs="+", default=[], choices=[feed.topic for feed in FEEDS]
    )

    add_stream(
        "ward-energy",
        "summarise meters per ward and quarter hour",
        ward_energy.start_ward_energy,
    )
    add_stream(
        "advisories",
        "publish health advisories",
        health_advisories.start_advisories,
        "zones",
    )
    add_stream(
        "enrich",
        "add schedule details to bus positions",
        positions.start_enrichment,
        "schedule",
    )

    incidents_parser = add_stream(
        "incidents", "publish incident alerts", _start_detectors, "only"
    )
    incidents_parser.add_argument(
        "--only", choices=incidents.DETECTORS, help="run a single detector"
    )
    incidents_parser.add_argument(
        "--sample", help="afterwards, export the first five incidents to this file"
    )
    incidents_parser.set_defaults(action=_run_incidents)

    consumer_parser = add_stream(
        "consumer", "read traffic, report lag", consumers.start_consumer, "mode", "rate"
    )
    consumer_parser.add_argument("--mode", required=True, choices=consumers.MODES)
    consumer_parser.add_argument(
        "--rate", type=_count, help="the most messages to take per second"
    )

    add_stream(
        "clock-quarantine",
        "hold back impossible times",
        clock_quarantine.start_clock_quarantine,
    )
    add_stream(
        "dlq-feed",
        "report each dead letter as it comes",
        dead_letter_feed.start_dead_letter_feed,
    )
    add_stream(
        "rollups", "keep hourly, daily and monthly rollups", rollups.start_rollups
    )
    add_stream(
        "zone-status",
        "keep a table of each zone's air, traffic and incidents",
        zone_status.start_zone_status,
        "zones",
        "air_input",
    )
    add_stream("dedup", "remove resent bus fixes", positions.start_resend_dedup)
    add_stream(
        "last-position", "keep each bus's last position", positions.start_last_position
    )
    add_stream("silences", "notice silent air sensors", silence.start_sensor_silence)
    add_stream(
        "heavy-keys", "track the keys that dominate topics", heavy_keys.start_heavy_keys
    )
    add_stream(
        "congestion",
        "publish congestion episodes",
        congestion.start_congestion_sessions,
    )
    add_stream(
        "polluted-congestion",
        "flag zones that are both congested and polluted",
        congestion.start_congestion_pollution,
        "air_input",
    )
    add_stream(
        "platform",
        "rebuild all core outputs from the log, then keep them live",
        recovery.start_platform,
        "zones",
        "schedule",
    )


def _add_input_option(subparser: ArgumentParser) -> None:
    subparser.add_argument(
        "--input", required=True, help="Parquet files, or kafka://brokers/topics"
    )


def _add_stream_options(subparser: ArgumentParser) -> None:
    _add_input_option(subparser)
    subparser.add_argument(
        "--output", required=True, help="the folder for topics and tables"
    )
    subparser.add_argument(
        "--restart", required=True, help="this job's folder of progress and state"
    )
    subparser.add_argument(
        "--decoded", action="store_true", help="the input is typed rows, not JSON"
    )
    subparser.add_argument(
        "--interval", help="keep running, e.g. every '10 seconds'; else catch up"
    )
    subparser.add_argument(
        "--duration", type=_count, help="keep running, for so many seconds"
    )
    subparser.add_argument(
        "--intake", type=_count, help="the most files or records per batch"
    )
    subparser.add_argument(
        "--lateness", type=_count, metavar="MINUTES", help="expire older state"
    )
    subparser.add_argument("--brokers", help="Kafka brokers to publish to as well")
    subparser.add_argument(
        "--namespace", help="the dotted prefix of topics on those brokers"
    )
    subparser.add_argument("--acks", choices=ACKNOWLEDGEMENTS, default=Delivery.acks)
    subparser.add_argument("--idempotence", action=BooleanOptionalAction, default=True)
    subparser.add_argument("--retries", type=int, default=Delivery.retries)
    subparser.add_argument(
        "--compression", choices=COMPRESSIONS, default=Delivery.compression
    )
    subparser.add_argument(
        "--expire", action="store_true", help="apply retention to what it writes"
    )
    subparser.add_argument(
        "--echo", action="store_true", help="print each batch's first messages"
    )


def _start_gate(
    spark: SparkSession, job: StreamJob, topics: list[str]
) -> StreamingQuery:
    return ingest.start_ingest(
        spark, job, *(feed for feed in FEEDS if feed.topic in topics)
    )


def _start_detectors(
    spark: SparkSession, job: StreamJob, only: str | None
) -> StreamingQuery:
    if only:
        return incidents.start_detector(spark, job, only)
    return incidents.start_incidents(spark, job)


def _run_live(
    start: Callable, parameters: Sequence[str], spark: SparkSession, args: Namespace
) -> None:
    job = StreamJob(
        source=args.input,
        output=args.output,
        restart=args.restart,
        decoded=args.decoded,
        interval=args.interval or (args.duration and "1 second"),
        intake=args.intake,
        lateness_ms=args.lateness and args.lateness * MINUTE_MS,
        brokers=args.brokers,
        namespace=args.namespace,
        delivery=Delivery(args.acks, args.idempotence, args.retries, args.compression),
        expire=args.expire,
        echo=args.echo,
    )
    queries = start(spark, job, *(getattr(args, name) for name in parameters))
    await_all(queries if isinstance(queries, list) else [queries], args.duration)


def _run_incidents(spark: SparkSession, args: Namespace) -> None:
    _run_live(_start_detectors, ["only"], spark, args)
    if args.sample:
        incidents.export_first_incidents(spark, args.output, args.sample)


def _add_report_commands(add_command: CommandFactory) -> None:
    report_parser = add_command(
        "dlq-report", "count dead letters by error category", _report_letters
    )
    _add_input_option(report_parser)
    report_parser.add_argument(
        "--report-dir", required=True, help="the folder for the CSV and Markdown"
    )
    report_parser.add_argument(
        "--duration", type=_count, help="seconds to collect; else until caught up"
    )

    sample_parser = add_command(
        "sample", "save a topic's first messages as JSON lines", _export_sample
    )
    _add_input_option(sample_parser)
    sample_parser.add_argument("--output", required=True, help="the file to write")
    sample_parser.add_argument("--topic", help="the topic to sample; else each one")
    sample_parser.add_argument("--count", type=_count, default=sampling.DEFAULT_COUNT)
    sample_parser.add_argument(
        "--timeout", type=_count, help="seconds to wait; else take what is there"
    )


def _report_letters(spark: SparkSession, args: Namespace) -> None:
    report_df = dead_letter_report.collect_report(
        spark, args.input, args.report_dir, args.duration
    )
    report_df.show(truncate=False)


def _export_sample(spark: SparkSession, args: Namespace) -> None:
    sampling.export_sample(
        spark, args.input, args.output, args.topic, args.count, args.timeout
    )


def _add_lookup_commands(add_command: CommandFactory) -> None:
    def add_lookup(name: str, description: str, action: Callable) -> ArgumentParser:
        subparser = add_command(name, description, action)
        subparser.add_argument(
            "--store", required=True, help="the output folder of the keeping job"
        )
        return subparser

    add_lookup("zone", "show a zone's stored status", _show_zone).add_argument(
        "zone_id"
    )

    series_parser = add_lookup("series", "show a device's stored rollups", _show_series)
    series_parser.add_argument("device_id")
    series_parser.add_argument("--grain", required=True, choices=rollups.GRAINS)
    series_parser.add_argument("--since", required=True, type=_moment)
    series_parser.add_argument("--until", required=True, type=_moment)

    evidence_parser = add_lookup(
        "evidence", "export an incident's archived messages", _export_evidence
    )
    evidence_parser.add_argument(
        "msg_id", type=int, help="the message that raised the incident"
    )
    evidence_parser.add_argument(
        "--other-bus", help="which of a fix's bunching alerts is meant"
    )
    evidence_parser.add_argument(
        "--output", required=True, help="a new folder for the JSON lines"
    )


def _show_zone(spark: SparkSession, args: Namespace) -> None:
    status_df = zone_status.read_zone_status(spark, args.store, args.zone_id)
    status_df.show(vertical=True, truncate=False)


def _show_series(spark: SparkSession, args: Namespace) -> None:
    filter_args = args.device_id, args.grain, args.since, args.until
    series_df = rollups.read_device_rollups(spark, args.store, *filter_args).orderBy(
        "measure", "period_start"
    )
    for (line,) in series_df.select(
        json_values.to_json_object(*series_df.columns)
    ).toLocalIterator():
        print(line)


def _export_evidence(spark: SparkSession, args: Namespace) -> None:
    evidence.export_evidence(
        spark, args.store, args.msg_id, args.output, args.other_bus
    )
