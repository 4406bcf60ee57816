"""Damaged, renamed and vanished inputs, made up for these tests."""

import datetime as dt
import logging

import pytest
from trendlake.lake import new_run_folder
from trendlake.sinks.writers import write_table
from trendlake.sources.documents import region_snapshots, validate_documents

ITEM = '{"kind": "k", "etag": "e", "id": "1", "snippet": {"title": "Film", "assignable": true, "channelId": "c"}}'
DOCUMENT = f'{{"items": [{ITEM}]}}'


@pytest.mark.parametrize(
    "body,status",
    [
        (DOCUMENT, "ok"),
        (DOCUMENT + DOCUMENT, "invalid_json"),
        (DOCUMENT + " junk }", "invalid_json"),
        ('{"items": "[1, 2]"}', "no_items"),
        (DOCUMENT.replace('"1"', '"10\\n"'), "bad_id"),
    ],
)
def test_document_status(spark, body, status):
    docs = spark.createDataFrame([("a.json", body)], "file_path string, body string")
    assert validate_documents(docs).first().status == status


def test_documents_of_one_time_make_one_snapshot(spark):
    at = dt.datetime(2020, 5, 1)
    docs = spark.createDataFrame([("a.json", "ca", at, DOCUMENT), ("b.json", "ca", at, DOCUMENT)], "file_path string, region string, fetched_at timestamp, body string")
    assert region_snapshots(docs).count() == 1


def test_partitions_without_files_leave_the_catalog(spark):
    path = new_run_folder(spark, "partitions") + "/t"
    rows = spark.createDataFrame([(1, "ca"), (2, "gb")], "n long, region string")
    name = write_table(spark, rows, path, "vanished_partitions", "t", partition_by=["region"])
    write_table(spark, rows.where("region = 'ca'"), path, "vanished_partitions", "t", partition_by=["region"])
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["region=ca"]
