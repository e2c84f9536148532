"""Test the CLI commands end to end, from pending records to the published table."""

import re

import pytest

from tests.helpers import START, values, write_parquet
from tidegate import schemas
from tidegate.cli import main
from tidegate.plans import all_plans
from tidegate.sources.warehouse import DEFAULT_TABLES


@pytest.fixture
def records(tmp_path):
    pending_records = [
        {"record_no": n, "batch_id": "a", "event_type": "event_one", "message": "tide"}
        for n in range(20)
    ]
    write_parquet(tmp_path / "records.parquet", pending_records, schemas.PENDING_RECORD)
    return f"--records={tmp_path / 'records.parquet'}"


@pytest.fixture
def run(sandbox, capsys):
    def run_command(*arguments):
        main(
            [
                *arguments,
                *(
                    f"--{role}={sandbox.name(role)}"
                    for role in ("raw", *DEFAULT_TABLES)
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_processes_batch_end_to_end(run, records, warehouse, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    write_parquet(
        requests_path,
        [{"batch_id": "a", "run_ts": START, "null_message": "3"}],
        schemas.LOAD_REQUEST,
    )

    assert "ids 1 to 20" in run(
        "load", f"--requests={requests_path}", records, "--defect-seed=1"
    )
    assert "success" in run(
        "stage", "--start=2026-10-31T19:50:00+05:30", "--end=2026-10-31T14:30:00Z"
    )
    assert "success" in run(
        "stage",
        "--start=2026-10-31T14:20:00Z",
        "--end=2026-10-31T14:30:00Z",
        "--atomic",
    )
    assert "success" not in run("catch-up")
    assert "success" not in run("replay-late")
    assert "1 windows published" in run("publish")
    run("redrive")
    assert (
        warehouse.prod.read().count(),
        values(warehouse.quarantine.read(), "error_count"),
    ) == (17, [1, 1, 1])
    assert "1 windows dropped" in run("expire", "--days=0")


def test_duplicate_ids_block_publish_until_threshold_is_lowered(
    run, records, warehouse
):
    assert "ids 1 to 20" in run(
        "load-run", records, "--duplicate-id=5", "--extra-user-id=all"
    )
    assert "[user_id]" in run("catch-up", "--since=2020-01-01T00:00:00Z")
    assert "[distinct_ids]" in run("audit")
    assert "0 windows published, 1 held back" in run("publish", "--drop-retries")
    assert "1 windows published, 0 held back" in run(
        "publish", "--min-distinct-ids=0.75"
    )
    assert warehouse.prod.read().count() == 20


def test_follow_publishes_and_archived_rows_survive_expiration(
    spark, sandbox, run, records, warehouse
):
    follow_args = ("follow", f"--progress={sandbox.progress_folder}")
    run(*follow_args)
    run("load-run", records, "--missing-event-ts=4")
    run("catch-up")
    run(*follow_args)
    assert (warehouse.staging.read().count(), warehouse.prod.read().count()) == (0, 16)

    run(
        "archive",
        f"--archive={sandbox.name('archive')}",
        "--since=2020-01-01T00:00:00Z",
    )
    run("expire", "--days=0")
    assert (
        warehouse.quarantine.read().count(),
        spark.table(sandbox.name("archive")).count(),
    ) == (0, 4)


def test_repaired_rows_reach_prod_and_the_replaced_version_is_retired(
    run, records, warehouse
):
    run("load-run", records, "--missing-event-ts=4")
    run("catch-up")
    assert re.search(r"staging *\|1 .*\|1 *\|0 *\|0 *\|\n", run("partitions"))
    run("publish")
    assert "true" in run("recover")
    assert "1 versions retired" in run("retire", "--grace-hours=0")
    assert (warehouse.prod.read().count(), warehouse.quarantine.partitions()) == (
        20,
        set(),
    )


def test_streaming_to_prod_and_compacting(sandbox, run, records, warehouse, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    progress_arg = f"--progress={sandbox.progress_folder}"
    write_parquet(
        requests_path,
        [{"batch_id": "a", "run_ts": START, "null_message": "3"}],
        schemas.LOAD_REQUEST,
    )
    for _ in range(2):
        run("load", f"--requests={requests_path}", records, "--defect-seed=1")
        run("stream", progress_arg)
    assert run("compact", progress_arg).count("1 partitions compacted") == 2
    assert warehouse.prod.read().count() == 34


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ in help_text
        for name, plan in all_plans().items()
    )


def test_plan_command_prints_or_writes_results(spark, data_dir, tmp_path, capsys):
    arguments = ["plan", "raw_preview", str(data_dir / "sf0.001")]
    main(arguments)
    assert "hashed_json" in capsys.readouterr().out
    main([*arguments, f"--output={tmp_path / 'preview'}"])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 10


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["stage", "--start=2026-10-31T14:20:00", "--end=2026-10-31T14:30:00Z"],
            "invalid instant",
        ),
        (["plan", "nothing", "anywhere"], "invalid plan"),
    ],
)
def test_usage_errors(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
