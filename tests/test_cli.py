import pytest

from sparkbi.cli import main, parse_settings
from sparkbi.delivery.rows import selected_user_resend
from sparkbi.delivery.senders import stand_in_profile
from sparkbi.registry import get_all_jobs
from tests.rows import make_poll, make_user
from tests.support import read_stored_rows


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_job_settings(capsys):
    main(["describe", "single_split_rerun"])
    assert "split_no = 3" in capsys.readouterr().out


def test_settings_are_parsed_by_type():
    assignments = [
        "target=007",
        'users=["007"]',
        "sender=sparkbi.delivery.senders:stand_in_profile",
    ]
    assert parse_settings(selected_user_resend, assignments) == {
        "target": "007",
        "users": ["007"],
        "sender": stand_in_profile,
    }


def test_unknown_setting_raises_usage_error():
    with pytest.raises(SystemExit, match="it has: splits, split_no"):
        main(["run", "single_split_rerun", "data", "split=1"])


def test_missing_required_setting_raises_usage_error():
    with pytest.raises(SystemExit, match="needs delivered_dir"):
        main(["run", "fragment_content_audit", "data"])


def test_run_applies_settings_and_writes_output(spark, tables, target):
    data_dir = tables.add("user_attributes", [make_user(n) for n in range(5)])
    main(
        [
            "run",
            "single_split_rerun",
            data_dir,
            "splits=2",
            "split_no=1",
            "--output",
            f"{target}/split.parquet",
        ]
    )
    assert read_stored_rows(target, "split", "record_id", "row_num") == [(3, 4), (4, 5)]


def test_gate_command_fails_until_table_is_loaded(spark, tables):
    command = [
        "gate",
        tables.add("status_polls", [make_poll(1, "t", '{"status": "RUNNING"}')]),
        "core-prod.outbound.t",
    ]
    with pytest.raises(SystemExit, match="ETL FAIL: RUNNING"):
        main(command)
    tables.add("status_polls", [make_poll(2, "t")])
    main(command)
