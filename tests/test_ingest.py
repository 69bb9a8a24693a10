"""Tests for feed page and CSV ingestion. All inputs, including malformed ones, are synthetic."""

import csv
import io
import json
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from fairrent.sources import csv_loads, feed
from tests import support
from tests.made_up import day, make_table_df, make_page
from tests.support import column, records

FULL_PAGE = [{"id": "a"}, {"id": "b"}]


def parse_csv(spark, *texts):
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    parsed_df = csv_loads.parse_loads(make_table_df(spark, "csv_loads", files))
    return records(parsed_df.orderBy("file_id", "record_no"))


def load_records(workspace):
    paths = Path(workspace.training_loads.current().folder).glob("*.csv")
    buffers = (io.StringIO(path.read_bytes().decode(), newline="") for path in paths)
    return [record for buffer in buffers for record in csv.DictReader(buffer)]


def test_pagination_stops_at_first_incomplete_page(spark):
    expected = [
        ("ok", 2, 5, 4, 1),
        ("absent_page", 2, 0, 2, 0),
        ("bad_page", 1, 0, 2, 0),
    ]
    pulls = [
        [FULL_PAGE, FULL_PAGE, FULL_PAGE[:1], FULL_PAGE],
        [FULL_PAGE, FULL_PAGE],
        [FULL_PAGE, '[{"id": '],
    ]
    pages = [
        make_page(pull_id, *page)
        for pull_id, bodies in enumerate(pulls)
        for page in enumerate(bodies)
    ]
    validated_df = feed.validate_pages(
        make_table_df(spark, "listing_pages", pages * 2), feed.Paging(2)
    )
    audit_df = feed.audit_pulls(validated_df).orderBy("pull_id")
    assert audit_df.drop("pull_id", "batch_date").collect() == expected


def test_only_arrays_of_objects_are_valid(spark):
    valid = {"[]": 0, ' [\n{"id": {"a": 1}, "id": 2}, {}]\n': 2}
    invalid = [
        "",
        "{}",
        "null",
        "[null]",
        '[""]',
        "[[]]",
        "[{},]",
        "[{}] []",
        '[{"a": NaN}]',
        None,
    ]
    invalid.append('[{"id":"a"}],null] junk')
    pages = [
        make_page(pull_id, 0, body) for pull_id, body in enumerate([*valid, *invalid])
    ]
    sizes_df = feed.compute_page_sizes(
        make_table_df(spark, "listing_pages", pages)
    ).orderBy("pull_id")
    assert column(sizes_df, "size") == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.usefixtures("like_a_cluster")
def test_only_accepted_duplicate_page_bodies_are_shuffled(open_workspace):
    duplicate = make_page(2, 0, FULL_PAGE)
    pages = [
        make_page(1, 0, FULL_PAGE),
        make_page(1, 1, FULL_PAGE),
        duplicate,
        duplicate,
        make_page(3, 0, None),
    ]
    pages_df = open_workspace(listing_pages=pages).landed_pages()
    listings_df = feed.read_listings(
        pages_df, feed.filter_accepted_pages(feed.validate_pages(pages_df))
    )
    _, shuffle_subplan = re.split(
        r"\bExchange ", support.get_physical_plan(listings_df)
    )
    assert re.search(r"BroadcastHashJoin.*copies#\d+L > 1", shuffle_subplan, re.DOTALL)
    assert sorted(column(listings_df, "pull_id")) == [1, 1, 2, 2]


def test_fields_are_profiled_by_type_per_batch_date(open_workspace):
    first_body = '[{"price": 1, "price": "call", "history": 1}, {"price": "2"}, {"price": [3]}, {}]'
    pages = [
        make_page(1, 0, first_body),
        make_page(2, 0, [{"Price": True, "price": None}], on=1),
    ]
    pages_df = open_workspace(listing_pages=pages).landed_pages()
    profile_df = feed.profile_fields(
        pages_df, feed.filter_accepted_pages(feed.validate_pages(pages_df))
    )
    assert profile_df.orderBy("batch_date", "field").collect() == [
        (day(0), "Price", False, 4, 0, 0, 0, 0, 0, 0),
        (day(0), "price", True, 1, 0, 0, 2, 0, 1, 2),
        (day(1), "Price", False, 0, 0, 0, 0, 1, 0, 0),
        (day(1), "price", True, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_pages_are_read_from_files(spark, tmp_path):
    partition_dir = tmp_path / f"batch_date={day(0)}" / "pull_id=4"
    partition_dir.mkdir(parents=True)
    assert feed.read_page_files(spark, str(tmp_path)).isEmpty()
    (partition_dir / "10.json").write_text(json.dumps(FULL_PAGE, indent=1))
    (partition_dir / "notes.txt").write_text("not a page")
    sizes_df = feed.compute_page_sizes(feed.read_page_files(spark, str(tmp_path)))
    assert sizes_df.collect() == [(4, 10, day(0), 2)]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    first_csv = '﻿zipCode,"id",price\r\n007, a ,N/A\r\n\r\n,"",2,surplus\n0'
    second_csv = 'price,other,id\n1.5,x,5" nails\n3,y,lone\rreturn\n4,z,"never closed\n'
    rows = parse_csv(spark, first_csv, second_csv, "id,price\n", "")
    assert [
        (r["file_id"], r["record_no"], r["id"], r["zip_code"], r["price"]) for r in rows
    ] == [
        (0, 1, " a ", "007", None),
        (0, 2, None, None, 2.0),
        (0, 3, None, "0", None),
        (1, 1, '5" nails', None, 1.5),
        (1, 2, "lone\rreturn", None, 3.0),
        (1, 3, "never closed\n", None, 4.0),
    ]


def test_csv_load_preserves_row_order_across_partitions(spark, tmp_path):
    for name, numbers in {"b.csv": range(300, 700), "a.csv": range(300)}.items():
        lines = (f"{number},00{number},x\r\n" for number in numbers)
        (tmp_path / name).write_text("price,zipCode,odd.name\r\n" + "".join(lines))
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        loaded_df = csv_loads.read_load(spark, str(tmp_path), multi_line=False)
    assert records(loaded_df.orderBy("row_no")) == [
        {"price": n, "zip_code": f"00{n}", "odd.name": "x", "row_no": n + 1}
        for n in range(700)
    ]


def test_csv_load_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price\na,1\n")
    (tmp_path / "b.csv").write_text("price,id\n2,b\n")
    with pytest.raises(Exception, match="does not conform"):
        csv_loads.read_load(spark, str(tmp_path))


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    [row] = parse_csv(spark, 'remarks\n"' + 'a""\n' * 200_000 + '"')
    assert row["remarks"] == 'a"\n' * 200_000


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(*[st.text('a ,"\\\r\n\U0001f686', max_size=6)] * 2), max_size=30)
)
def test_csv_round_trip_preserves_text(spark, pairs):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("remarks", "id"), *pairs])
    actual = [
        (row["remarks"] or "", row["id"] or "")
        for row in parse_csv(spark, buffer.getvalue())
    ]
    assert actual == pairs
