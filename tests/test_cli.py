from pathlib import Path

import pytest

from chainring.cli import main
from chainring.entities import FEED_SCHEMA, PLACED
from chainring.registry import JOBS
from chainring.streaming.inboxes import STREAMS
from tests.shops import TINY_SHOP
from tests.support import assert_same_rows, make_change_record, create_df

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in (*JOBS, *STREAMS) if f"| `{name}` |" not in job_docs] == []


def test_refresh_then_query_then_stream(spark, tiny_shop, tmp_path, capsys):
    warehouse, query_output, stream_output = (
        str(tmp_path / name) for name in ("warehouse", "answer", "live")
    )
    assert (
        main(
            ["refresh", tiny_shop, warehouse, "--discount-mode", "rate", "--quarantine"]
        )
        == 0
    )
    rejected_df = spark.read.parquet(f"{warehouse}/quarantine/table=staffs")
    expected_reasons = [(2, "not_active"), (4, "first_name_missing")]
    assert_same_rows(rejected_df.select("staff_id", "reasons"), expected_reasons)
    assert "vendasMesLoja" in capsys.readouterr().out
    query = "SELECT Cidade, TotalVendas FROM totalVendasLoja"
    assert main(["sql", warehouse, query, "--save", query_output]) == 0
    assert_same_rows(
        spark.read.parquet(query_output), [("Austin", 275.0), ("Salem", 200.0)]
    )

    inbox = tmp_path / "inbox" / "order_items"
    inbox.mkdir(parents=True)
    (inbox / "lines.csv").write_text(TINY_SHOP["order_items"])
    assert (
        main(
            [
                "stream",
                "monthly_units",
                str(inbox.parent),
                warehouse,
                "--save",
                stream_output,
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(stream_output), spark.table("vendasMesLoja"))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("raw_feed", 2),
        ("clean_orders", 4),
        ("sales", 6),
        ("current_orders", 2),
        ("store_activity", 8),
        ("overdue_alerts", 1),
    ],
)
def test_streams_start_on_empty_inbox_and_ingest_new_files(spark, tmp_path, job, rows):
    inbox = tmp_path / "inbox"
    for name in ("orders", "order_items", "order_feed"):
        (inbox / name).mkdir(parents=True)
    command = ["stream", job, str(inbox), str(tmp_path / "warehouse"), "--save"]
    assert main([*command, str(tmp_path / "before")]) == 0
    for name in ("orders", "order_items"):
        (inbox / name / "drop.csv").write_text(TINY_SHOP[name])
    records = [
        make_change_record(1, 1, at=0, order_status=PLACED),
        make_change_record(2, 2, at=100),
    ]
    create_df(spark, FEED_SCHEMA, records).write.parquet(
        str(inbox / "order_feed"), "append"
    )
    assert main([*command, str(tmp_path / "after")]) == 0
    counts = [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("before", "after")
    ]
    assert counts == [0, rows]


def test_failed_refresh_exits_nonzero_and_reports_errors(tmp_path, capsys):
    assert (
        main(["refresh", str(tmp_path / "nowhere"), str(tmp_path / "warehouse")]) == 1
    )
    assert (
        "orders blocked: waits for customers, stores, staffs" in capsys.readouterr().err
    )


def test_run_forwards_options_to_job(tiny_shop, tmp_path, capsys):
    assert main(["run", "stock_days_of_cover", tiny_shop, "--as-of", "2016-01-31"]) == 0
    assert "225.0" in capsys.readouterr().out
    assert main(["run", "silver_brands", tiny_shop, "--warehouse", str(tmp_path)]) == 0
    assert Path(tmp_path, "silver", "table=brands").is_dir()


def test_run_rejects_unsupported_job_option(tiny_shop):
    with pytest.raises(SystemExit, match="order_totals does not take --as-of"):
        main(["run", "order_totals", tiny_shop, "--as-of", "2024-01-01"])
