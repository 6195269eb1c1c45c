"""Run one job from the command line and write its result as Parquet.

    python -m keyflow <job> <data_dir> <output_dir> [--master local[8]]

``data_dir`` holds the raw tables as ``<name>.parquet`` (for
``csv_sensor_table`` it is the CSV file or folder); the result is written
to ``output_dir`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import time

from keyflow.plans import activity, device_time, kafka, monitor, payments, probes, release, reports, sensors, words

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (sensors, [
            "ingest_positional", "ingest_positional_rejects", "ingest_prefixed", "ingest_prefixed_rejects",
            "jump_alerts", "jump_alerts_no_initial", "jump_flags", "jump_alerts_device_time",
            "jump_alerts_stream", "jump_flags_stream", "probe_jump_alerts", "running_min", "running_max",
            "running_extremes", "running_min_text", "running_min_reduce", "running_min_stream",
            "route_label", "route_select_high", "route_counts", "route_counts_stream", "route_high_low", "route_branches_write",
            "keyed_count", "keyed_count_stream", "latest_reading_documents", "sensor_median_approx",
            "csv_roundtrip", "fan_out_files", "readings_csv_stream", "readings_csv_stream_rejects", "union_all_lines",
            "co_map_readings", "readings_union_count",
        ]),
        (kafka, [
            "ingest_labelled", "ingest_labelled_rejects", "kafka_csv_table", "kafka_sensor_filter",
            "kafka_sensor_filter_sql", "kafka_payloads", "kafka_typed_projection", "kafka_sensor_values",
            "kafka_jump_alerts", "kafka_jump_alerts_rejects", "kafka_projection_fanout", "sensor_count_changelog", "sensor_count_changelog_stream",
            "csv_sensor_table",
            "sensor_count_documents", "sensor_count_jdbc_upsert", "sensors_per_count", "sensor_topic_mirror",
        ]),
        (payments, ["fraud_alerts", "fraud_alerts_event_order", "fraud_alerts_stream", "fraud_alerts_wall_clock",
                    "payment_flag_outcomes", "fraud_rate_by_hour", "fraud_rule_backtest"]),
        (probes, ["readings_with_probe"]),
        (release, ["sensor_release"]),
        (activity, ["ingest_activity", "ingest_activity_rejects", "activity_jdbc_append", "activity_append_stream",
                    "activity_append_stream_rejects"]),
        (device_time, ["jump_alerts_device_time_stream"]),
        (monitor, ["sensor_monitor_stream"]),
        (reports, ["feed_quality_report", "sensor_hourly_summary", "sensor_silence_alerts", "sensor_high_episodes", "user_retention"]),
        (words, [
            "batch_word_count", "tokenize_lines", "word_count_running", "word_vocabulary_approx",
            "word_heavy_hitters_approx", "stream_word_count", "word_count_running_stream",
            "word_count_jdbc_upsert", "word_collocations",
        ]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    from keyflow.session import build_session

    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--run-dir", help="folder of a streaming job's output and checkpoint; call again with it to go on")
    parser.add_argument("--every", type=float, help="seconds between runs of a streaming job that is left running")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    resumable = "run_dir" in inspect.signature(job).parameters
    if (args.run_dir or args.every) and not resumable:
        parser.error(f"{args.job} is not a streaming job")
    if args.every and not args.run_dir:
        parser.error("--every needs --run-dir")
    spark = build_session(f"keyflow-{args.job}", master=args.master)
    options = {"run_dir": args.run_dir} if args.run_dir else {}
    job(spark, args.data_dir, **options).write.parquet(args.output_dir)
    while args.every:
        time.sleep(args.every)
        # Only what this process has written is replaced.
        job(spark, args.data_dir, **options).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
