"""End-to-end CLI tests for the deployment lifecycle. The owner and address are synthetic."""

import json

import pytest

from pacewatch.cli import main
from pacewatch.deployment import run_deployment
from pacewatch.feeds import Feed
from pacewatch.sources.topics import FileTopics
from pacewatch.streaming.detector import unmatched_audit
from tests.comparison import collect_sorted_rows

EVENT_HEADER = "event_id,batch_id,car_plate,camera_id,timestamp,speed_reading\n"
FILES = {
    "vehicles.csv": "car_plate,owner_name,owner_addr,vechicle_type,registration_date\n"
    "P 1,Ann Lee,1 Elm Row,Van,2020-01-01\n",
    "cameras.csv": "camera_id,latitude,longitude,position,speed_limit\n1,0,0,1,110\n2,0,0,2,110\n",
    "A.csv": EVENT_HEADER
    + "a,1,P 1,1,2024-04-01T08:00:00,130\nb,1,Q 2,1,2024-04-01T08:00:00,90\n",
    "B.csv": EVENT_HEADER + "c,1,P 1,2,2024-04-01T08:00:30,100\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def test_pipeline_generates_notices_from_csv_files(spark, store, folder):
    def run_cli(command):
        main([*command.format(folder).split(), "--store", store.root], spark)

    run_cli("setup --vehicles {0}/vehicles.csv --cameras {0}/cameras.csv")
    run_cli("publish {0}/A.csv --producer A --topics {0}/topics")
    run_cli("publish {0}/B.csv --producer B --topics {0}/topics")
    run_cli("stream --topics {0}/topics --mode drain --jobs detector archive")
    ledger_rows = collect_sorted_rows(store.ledger.read())

    for command in (
        "backfill --days 2024-04-01 2024-04-01",
        "compact",
        "purge",
        "anonymise",
    ):
        run_cli(command)
        assert collect_sorted_rows(store.ledger.read()) == ledger_rows

    run_cli("export --out {0}/documents")
    (document,) = [
        json.loads(path.read_text()) for path in folder.glob("documents/*.json")
    ]
    assert (document["car_plate"], document["date"]) == ("P 1", "2024-04-01")
    assert document["violations"][0]["timestamp_end"] == "2024-04-01T08:00:30.000000Z"

    run_cli("snapshot --out {0}/snapshot")
    main(
        f"query violation_notices --data {folder}/snapshot --out {folder}/notices".split(),
        spark,
    )
    (notice,) = spark.read.parquet(f"{folder}/notices").collect()
    assert (notice.owner_name, notice.instant_count, notice.average_count) == (
        "Ann Lee",
        1,
        1,
    )


def test_review_shows_and_exports_named_detector_audit(spark, store, folder, capsys):
    def run_cli(command):
        main([*command.format(folder).split(), "--store", store.root], spark)
        return capsys.readouterr().out

    run_cli("setup --vehicles {0}/vehicles.csv --cameras {0}/cameras.csv")
    run_cli("publish {0}/A.csv --producer A --topics {0}/topics")
    run_cli(
        "stream --topics {0}/topics --mode finish --detector north A B,C 1 --state-partitions 2"
    )
    assert "Q 2" in run_cli("review unmatched")
    table_names = run_cli("review").split()
    assert {"refused_events_A", "refused_messages", "last_seen"} < set(table_names)
    run_cli(f"review {' '.join(table_names)} --out {{0}}/export")
    assert sorted(path.name for path in folder.glob("export/*")) == sorted(table_names)
    lines = "".join(
        path.read_text() for path in folder.glob("export/*/*.json")
    ).splitlines()
    assert sorted(json.loads(line)["car_plate"] for line in lines) == ["P 1", "Q 2"]


def test_fresh_rerun_on_existing_topics_reproduces_ledger_and_audit(
    spark, store, runner, folder
):
    topics = FileTopics(spark, f"{folder}/topics")
    event_paths = {Feed.of_producer(name): f"{folder}/{name}.csv" for name in "AB"}
    results = []
    for _ in range(2):
        run_deployment(
            runner,
            topics,
            f"{folder}/vehicles.csv",
            f"{folder}/cameras.csv",
            event_paths,
        )
        unmatched_df = unmatched_audit(store).read().select("car_plate")
        results.append(
            (
                collect_sorted_rows(store.ledger.read()),
                collect_sorted_rows(unmatched_df),
            )
        )
    assert results[0] == results[1]
    assert len(results[0][0]) == 1 and results[0][1] == [("Q 2",)]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "cloned_plates: The plates seen at two places" in capsys.readouterr().out
