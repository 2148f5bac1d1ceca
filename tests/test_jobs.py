"""Tests for batch job outputs, rerun behaviour and recovery from interruptions."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail import cli
from shoptrail.jobs import evaluation, exports, history
from shoptrail.jobs.incremental import PurchaseMatrices, ItemStats
from shoptrail.operators.covisitation import stack_matrices
from shoptrail.plans import (
    exports_sql,
    item_graph_sql,
    live_sql,
    logs_sql,
    profiles_sql,
    validation_sql,
)
from shoptrail.plans.inputs import materialize_jsonl_files, split_log_into_loads
from shoptrail.sources.database import Database
from shoptrail.sources.parquet import read_table, table_path
from shoptrail.sources.versioned import LoadLedger
from tests.brute_force import BruteForceReference, load_histories
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def write_export(path: Path, *lines) -> str:
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    return str(path)


def make_session_line(session: int, *aids: int) -> dict:
    return {
        "session": session,
        "events": [{"aid": aid, "ts": 0, "type": "clicks"} for aid in aids],
    }


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda table: spark.read.parquet(f"{output}/{table}").drop(
        "computed_at", "load_id"
    )


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a helper that interrupts a load after its table writes, before the ledger commit."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run_interrupted(add_load, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(LoadLedger, "record", raise_interrupt)
            add_load(*args)

    return run_interrupted


@pytest.mark.parametrize(
    "job",
    [
        exports.convert_sessions,
        exports.batch_analysis,
        exports.funnel_analysis,
        exports.seed_popular_items,
    ],
)
def test_missing_export_raises_path_not_found(spark, tmp_path, output, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "nowhere"), output)


def test_schema_mismatch_fails_before_writing_output(spark, awkward_shop, output):
    with pytest.raises(ValueError, match="lacks the columns"):
        history.build_matrices(
            spark, table_path(awkward_shop, "collected_events"), output
        )
    assert not Path(output).exists()


def test_conversion_quarantines_malformed_lines_and_overwrites_output(
    spark, tmp_path, output, stored
):
    # Synthetic lines, deliberately malformed.
    bad_lines = [
        '{"session": "2"}',
        '{"session": 3, "events": [{"type": 4}]}',
        '{"session": 5} x',
        "[1]",
    ]
    exports.convert_sessions(
        spark, write_export(tmp_path / "old", make_session_line(9, 9), "x"), output
    )
    export_path = write_export(
        tmp_path / "new", {"session": 1, "events": [None, {}]}, "", " \t", *bad_lines
    )

    assert collect_sorted_rows(
        exports.convert_sessions(spark, export_path, output)
    ) == [(1, [None, (None,) * 3])]
    assert collect_sorted_rows(stored("bad_lines")) == [
        (line,) for line in sorted(bad_lines)
    ]
    assert list(Path(output, "sessions").glob("*.zstd.parquet"))


def test_batch_analysis_writes_four_tables_idempotently(
    spark, awkward_shop, output, stored
):
    for keep_order in (False, True):
        exports.batch_analysis(
            spark,
            materialize_jsonl_files(spark, awkward_shop, "session_lines", keep_order),
            output,
        )
    sql_by_table = {
        "popular_items": exports_sql.POPULAR_ITEMS,
        "stats_sessions": exports_sql.SESSION_SEGMENTS,
        "stats_hourly": exports_sql.HOURLY_TRAFFIC,
        "funnel_stats": exports_sql.VISIT_FUNNEL,
    }
    for table, sql in sql_by_table.items():
        assert_same_rows(stored(table), run_sql(sql, awkward_shop))


def test_new_export_is_appended_and_updates_current_ranking(
    spark, tmp_path, output, stored
):
    for aid in (1, 2):
        hourly_df = exports.batch_analysis(
            spark, write_export(tmp_path / "export", make_session_line(7, aid)), output
        )
    assert [
        df.count()
        for df in (hourly_df, stored("stats_sessions"), stored("funnel_stats"))
    ] == [1, 1, 2]
    assert collect_sorted_rows(
        exports.read_popular_items(spark, output).select("aid")
    ) == [(2,)]


def test_export_without_events_leaves_funnel_tables_unchanged(
    spark, tmp_path, output, stored
):
    exports.funnel_analysis(
        spark, write_export(tmp_path / "full", make_session_line(1, 5, 6)), output
    )
    assert exports.funnel_analysis(
        spark, write_export(tmp_path / "bare", make_session_line(2)), output
    ).isEmpty()
    assert collect_sorted_rows(stored("funnel_stats")) == [(1, 1, 0, 0, 0.0, 0.0, 0.0)]
    assert collect_sorted_rows(stored("advanced_funnel_stats")) == [(2, 0, 0)]
    assert collect_sorted_rows(stored("stats_sessions")) == [
        ("browse_only", 1, 2.0, 0.0, 100.0)
    ]


def test_dashboard_shows_latest_funnel_and_handles_missing_tables(spark, output):
    assert exports.latest_reports(spark, output).isEmpty()
    for total_sessions, computed_at in (
        (1, timestamp_at(5)),
        (2, timestamp_at(5)),
        (3, timestamp_at(0)),
    ):
        funnel_df = make_df(
            spark,
            [(total_sessions, computed_at)],
            "total_sessions BIGINT, computed_at TIMESTAMP",
        )
        funnel_df.write.parquet(f"{output}/funnel_stats", mode="append")
    report_rows = collect_sorted_rows(exports.latest_reports(spark, output))
    assert (
        len(report_rows) == 7
        and ("funnel", 1, None, "total_sessions", 2.0) in report_rows
    )


def test_traffic_chart_sums_exports_without_double_counting(spark, tmp_path, output):
    assert exports.latest_hours(spark, output).isEmpty()
    for session, aids in ((1, (1, 2, 3)), (2, (4,)), (2, (4,))):
        export_path = write_export(
            tmp_path / "export", make_session_line(session, *aids)
        )
        exports.batch_analysis(spark, export_path, output)
    chart_df = exports.latest_hours(spark, output).drop("window_start", "window_end")
    assert collect_sorted_rows(chart_df) == [(1, 4, 4, 0, 0)]


def test_seeding_overwrites_existing_popular_items(spark, tmp_path, output, stored):
    for aids in ((1, 2, 3), (4,)):
        exports.seed_popular_items(
            spark,
            write_export(tmp_path / "export", make_session_line(1, *aids)),
            output,
        )
    assert collect_sorted_rows(stored("popular_items")) == [
        ("all_time", "clicks", 4, 1, 1)
    ]


def test_profile_job_writes_all_profiles_for_both_datasets(
    spark, awkward_shop, output, stored
):
    paths = (
        table_path(awkward_shop, f"{name}_sessions") for name in ("history", "recent")
    )
    history.profile_datasets(spark, *paths, output)
    sql_by_table = {
        "session_length_stats": profiles_sql.SESSION_LENGTH_STATS,
        "event_type_counts": profiles_sql.EVENT_TYPE_COUNTS,
        "item_long_tail": f"SELECT 'history', * FROM ({profiles_sql.ITEM_LONG_TAIL})",
        "hour_of_day_counts": f"SELECT 'history', * FROM ({profiles_sql.HOUR_OF_DAY_COUNTS})",
    }
    for table, sql in sql_by_table.items():
        assert collect_sorted_rows(stored(table).select("dataset").distinct()) == [
            ("history",),
            ("recent",),
        ]
        expected = [
            row
            for row in collect_sorted_rows(run_sql(sql, awkward_shop))
            if row[0] == "history"
        ]
        assert_same_rows(stored(table).filter("dataset = 'history'"), expected)


def test_matrix_rebuild_overwrites_pairs_and_matrices(
    spark, awkward_shop, output, stored
):
    for table in ("recent_sessions", "history_sessions"):
        matrices_df = history.build_matrices(
            spark, table_path(awkward_shop, table), output
        )
    assert_same_rows(matrices_df, run_sql(item_graph_sql.ALL_MATRICES, awkward_shop))
    assert stored("clicks").columns == ["aid1", "aid2", "weight"]
    assert_same_rows(
        stored("covisit_pairs"), run_sql(item_graph_sql.COVISIT_PAIRS, awkward_shop)
    )
    assert_same_rows(
        stored("buy_pairs"), run_sql(item_graph_sql.BUY_PAIRS, awkward_shop)
    )


def test_split_depends_on_seed_and_overwrites_previous_split(
    spark, awkward_shop, output, stored
):
    sessions_path = table_path(awkward_shop, "history_sessions")
    custom_seed_rows = collect_sorted_rows(
        history.split_history(spark, sessions_path, output, seed=1)
    )
    assert (
        collect_sorted_rows(history.split_history(spark, sessions_path, output))
        != custom_seed_rows
    )
    assert_same_rows(
        stored("train_sessions"), run_sql(validation_sql.TRAIN_SESSIONS, awkward_shop)
    )
    assert stored("valid_labels").select("labels.*").columns == [
        "clicks",
        "carts",
        "orders",
    ]
    assert len({file.parent for file in Path(output).glob("*/*.zstd.parquet")}) == 3


def test_evaluation_appends_every_run_and_revises_daily_metrics_on_change(
    spark, tmp_path, output, stored
):
    ground_truth_path = write_export(
        tmp_path / "truth", make_session_line(1, 9), make_session_line(1, 5, 6)
    )
    for predicted, recall in (([4, 5], 0.5), ([6, 5], 1.0), ([6, 5], 1.0)):
        predictions_path = write_export(
            tmp_path / "lists", {"session": 1, "predictions": predicted}
        )
        assert ("recall@5", recall, 1) in collect_sorted_rows(
            evaluation.evaluate_predictions(
                spark, ground_truth_path, predictions_path, output
            )
        )
        daily_metrics = collect_sorted_rows(
            evaluation.track_metrics(
                spark, ground_truth_path, predictions_path, output
            ).drop("eval_day")
        )
        assert len(daily_metrics) == 18 and ("recall@5", recall, 1) in daily_metrics
    assert (stored("evaluation_results").count(), stored("metric_history").count()) == (
        54,
        18 + 15,
    )


def test_item_stats_apply_loads_exactly_once_and_timestamp_only_changed_rows(
    spark, awkward_shop, output, stopped_before_commit
):
    stats = ItemStats(spark, output)
    stats.add_history(read_table(spark, awkward_shop, "history_sessions"))
    loads = split_log_into_loads(spark, awkward_shop, loads=3)
    for load_id, load_df in loads.items():
        rows_before = collect_sorted_rows(stats.read())
        stopped_before_commit(stats.add_load, load_df, load_id)
        assert collect_sorted_rows(stats.read()) == rows_before
        stats.add_load(load_df, load_id)
        stats.add_load(loads["load-1"], "load-1")

    expected = run_sql(logs_sql.ITEM_STATS, awkward_shop)
    assert_same_rows(stats.read().select(expected.column_names), expected)
    last_updated_df = stats.read().filter(
        col("last_updated") == stats.read().agg(F.max("last_updated")).scalar()
    )
    last_load_items_df = (
        load_df.filter("event_type IN ('clicks', 'carts', 'orders')")
        .select("aid")
        .distinct()
    )
    assert collect_sorted_rows(last_updated_df.select("aid")) == collect_sorted_rows(
        last_load_items_df
    )


def test_incremental_matrices_match_full_rebuild_across_load_boundaries(
    spark, awkward_shop, output, stopped_before_commit
):
    matrices = PurchaseMatrices(spark, output)
    loads = split_log_into_loads(spark, awkward_shop, loads=3)
    with pytest.raises(ValueError, match="history"):
        matrices.add_load(loads["load-1"], "load-1")
    matrices.add_history(read_table(spark, awkward_shop, "history_sessions"))
    matrices.add_load(loads["load-1"], "load-1")
    stopped_before_commit(matrices.add_load, loads["load-2"], "load-2")
    for load_id, load_df in loads.items():
        matrices.add_load(load_df, load_id)
    expected = run_sql(item_graph_sql.REBUILT_BUYING_MATRICES, awkward_shop)
    assert_same_rows(stack_matrices(matrices.read()), expected)


def test_cli_runs_pipeline_from_export_to_recommendations(
    spark, awkward_shop, tmp_path, output, stored
):
    export_path = str(tmp_path / "export")
    read_table(spark, awkward_shop, "history_sessions").write.json(export_path)
    recent_path = table_path(awkward_shop, "recent_sessions")
    model_args = f"--matrices {output} --popular {output} --model {awkward_shop}"
    for command in (
        f"convert-sessions --export {export_path}",
        f"seed-popular-items --export {export_path} --k 40",
        f"build-matrices --history {output}/sessions",
        f"recommend --sessions {recent_path} {model_args}",
    ):
        cli.main([*command.split(), "--output", output])
    expected = [
        (session, *BruteForceReference(awkward_shop).hybrid(aids))
        for session, aids in load_histories(awkward_shop).items()
    ]
    assert_same_rows(stored("recommendations"), expected)


def test_cli_writes_refreshed_matrices_to_serving_paths(awkward_shop, output, stored):
    sessions_path, log_path = (
        table_path(awkward_shop, name)
        for name in ("history_sessions", "collected_events")
    )
    for command in ("refresh-matrices", "update-item-stats"):
        cli.main(
            [
                command,
                "--history",
                sessions_path,
                "--load",
                log_path,
                "--load-id",
                "all",
                "--output",
                output,
            ]
        )
    matrices_df = stack_matrices(
        {name: stored(name) for name in ("carts_orders", "buy2buy")}
    )
    assert_same_rows(
        matrices_df, run_sql(item_graph_sql.REBUILT_BUYING_MATRICES, awkward_shop)
    )


def test_cli_runs_streaming_job_and_publishes_table(
    spark, awkward_shop, tmp_path, output, stored
):
    topic_path = str(tmp_path / "topic")
    read_table(spark, awkward_shop, "event_messages").write.parquet(topic_path)
    jdbc_url = Database.resolve(spark).url
    cli.main(
        ["bot-alerts", "--events", topic_path, "--home", output, "--url", jdbc_url]
    )
    cli.main(
        [
            "publish-table",
            "--source",
            f"{output}/anomaly_logs",
            "--table",
            "copy",
            "--url",
            jdbc_url,
        ]
    )
    alert_dfs = [
        stored("anomaly_logs"),
        *(spark.read.jdbc(jdbc_url, name) for name in ("anomaly_logs", "copy")),
    ]
    assert {df.count() for df in alert_dfs} == {
        run_sql(live_sql.BOT_ALERTS, awkward_shop).num_rows
    }


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_cli_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"shoptrail {command}" in capsys.readouterr().out
