"""Tests for loading raw tables with schema inference."""

import gzip
import json
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.plans.ingest import ingest
from tallyhouse.plans.load import landed_to_revenue_fact, load_landed, load_raw_tables
from tallyhouse.sources.declarations import PAYMENTS
from tallyhouse.sources.tables import get_source_schema
from tallyhouse.staging.payments import stage_payments
from tallyhouse.storage.inferred import InferredTable
from tallyhouse.streaming.raw_load import stream_raw_load
from tests.rows import make_charge, make_landed_lines, make_response, parse_utc
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    write_tables,
)


def test_schema_evolution_handles_added_removed_and_retyped_keys(spark, table, out):
    records_by_day = {
        "2025-07-01": {"n": 1, "level": 2, "gone": True, "later": None, "tags": ["a"]},
        "2025-07-02": {
            "n": 1.5,
            "level": "low",
            "later": 7,
            "tags": [{"b": 1}],
            "never": None,
        },
    }
    for day, record in records_by_day.items():
        report_df = load_landed(
            table(
                "landed_records",
                make_landed_lines("tickets", [record, "cut off {"], day),
            ),
            out,
        )
    assert report_df.select("rows_loaded", "table_rows").collect() == [(1, 2)]

    tickets_df = InferredTable(spark, out, "tickets").read().orderBy("_partition_date")
    assert tickets_df.selectExpr(
        "n", "level", "gone", "later", "to_json(tags)", "never"
    ).collect() == [
        (1.0, "2", True, None, '["a"]', None),
        (1.5, "low", None, 7, '[{"b":1}]', None),
    ]
    parquet_df = (
        spark.read.option("mergeSchema", True)
        .parquet(f"{out}/tickets_raw")
        .orderBy("_partition_date")
    )
    assert parquet_df.filter("_loaded_at IS NULL").isEmpty()
    assert parquet_df.select("level", "level__string").collect() == [
        (2, None),
        (None, "low"),
    ]


def test_invalid_and_colliding_keys_are_renamed_without_data_loss(spark, table, out):
    record = {"": 0, "ID": 1, "_loaded_at": 2, "a.b": 3, "id": 4}
    for _ in range(2):
        load_landed(table("landed_records", make_landed_lines("../odd", [record])), out)
    [row] = InferredTable(spark, out, "../odd").read().collect()
    assert [row[name] for name in ("_", "ID", "_loaded_at_2", "a_b", "id_2")] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert list_data_files(out)


def test_wide_records_get_one_typed_column_per_key(spark, table, out):
    wide_record = {f"key{index}": index for index in range(600)}
    load_landed(
        table(
            "landed_records", make_landed_lines("tickets", [{"rare": 1}], "2025-07-01")
        ),
        out,
    )
    load_landed(
        table(
            "landed_records",
            make_landed_lines(
                "tickets", [wide_record, wide_record | {"rare": 424242}], "2025-07-02"
            ),
        ),
        out,
    )
    last_row = (
        InferredTable(spark, out, "tickets")
        .read()
        .filter("_record_id = 1")
        .first()
        .asDict()
    )
    assert {key: last_row[key] for key in [*wide_record, "rare"]} == wide_record | {
        "rare": 424242
    }


def test_appends_late_records_and_skips_replayed_batches(table, out):
    first_batch = make_landed_lines("tickets", [{"id": 1}, {"id": 1}, {"id": 2}])
    late_batch = make_landed_lines("tickets", [{"id": 3}])
    reports = [
        load_landed(table("landed_records", batch), out).first()
        for batch in (first_batch, late_batch, first_batch, late_batch)
    ]
    assert [(report.rows_loaded, report.table_rows) for report in reports] == [
        (3, 3),
        (1, 4),
        (0, 4),
        (0, 4),
    ]


def make_landed_charge(payment_id, **overrides):
    return {
        "payment_id": payment_id,
        "amount": 1,
        "currency": "usd",
        "status": "succeeded",
        "created_at": 0,
        **overrides,
    }


def test_fact_load_casts_each_value_and_reports_cast_failures(spark, tmp_path, out):
    charges = [
        make_landed_charge("a", amount=7),
        make_landed_charge(
            "a", amount="-2.345", paid="TRUE", created_at="86400", customer_id="c1"
        ),
        make_landed_charge(
            "b", amount="12,50", paid=1, created_at=1.5, Customer_ID="c1"
        ),
        make_landed_charge("c", amount=1e17, paid="yes", created_at=10**15),
        make_landed_charge("d", amount=1.005, paid=False),
    ]
    contacts = [
        {
            "customer_id": "c1",
            "email": " C1@x.example",
            "created_at": "2024-01-01T00:00:00Z",
        }
    ]
    data_dir = write_tables(
        tmp_path,
        landed_records=make_landed_lines("payments", charges)
        + make_landed_lines("contacts", contacts),
    )
    fact_df = landed_to_revenue_fact(spark, data_dir, output_dir=out)
    assert sorted(
        fact_df.select(
            "payment_id", "amount", "is_paid", "payment_date", "email"
        ).collect()
    ) == [
        ("a", Decimal("-2.35"), True, date(1970, 1, 2), "c1@x.example"),
        ("b", None, None, None, None),
        ("c", None, None, None, None),
        ("d", Decimal("1.01"), False, date(1970, 1, 1), None),
    ]
    cast_failures_df = (
        spark.read.parquet(f"{out}/uncast_values")
        .filter("uncast > 0")
        .select("column_name", "uncast")
    )
    assert dict(cast_failures_df.collect()) == {"amount": 2, "paid": 2, "created_at": 2}


def reference_cast(value, data_type):
    text = json.dumps(value) if isinstance(value, bool) else value
    if data_type == "string" or text is None:
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    if data_type == "bigint":
        return None if Decimal(text) % 1 else int(Decimal(text))
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_fact_from_sample_data_matches_reference_cast(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.1")
    raw_tables = {"payments_raw": [], "contacts_raw": []}
    accepted_dates = {
        row["run_date"]
        for row in run_sql_definition(data_dir, "load_raw_tables").to_pylist()
        if row["accepted"]
    }
    sort_keys = [(name, "ascending") for name in ("run_date", "landed_at", "record_id")]
    for index, line in enumerate(
        run_sql_definition(data_dir, "landed_objects").sort_by(sort_keys).to_pylist()
    ):
        if (table_name := f"{line['source_name']}_raw") in raw_tables and line[
            "run_date"
        ] in accepted_dates:
            load_metadata = {
                "_partition_date": line["run_date"],
                "_loaded_at": parse_utc("2025-08-01") + timedelta(seconds=index),
            }
            raw_tables[table_name].append(
                json.loads(line["payload"], parse_float=str, parse_int=str)
                | load_metadata
            )
    for table_name, records in raw_tables.items():
        column_types = {
            field.name: field.dataType.simpleString()
            for field in get_source_schema(table_name)
        }
        typed_rows = (
            record
            | {
                key: reference_cast(record.get(key), data_type)
                for key, data_type in column_types.items()
            }
            for record in records
        )
        raw_tables[table_name] = [
            row for row in typed_rows if row[next(iter(column_types))] is not None
        ]
    expected = run_sql_definition(
        write_tables(tmp_path, **raw_tables), "revenue_fact_build"
    )
    assert expected.num_rows
    assert_same_rows(landed_to_revenue_fact(spark, data_dir), expected)


def test_staging_combines_api_batch_and_streaming_rows(spark, table, tmp_path, out):
    load_landed(
        table(
            "landed_records",
            make_landed_lines(
                "payments", [make_landed_charge("loaded", amount=2.5)], "2025-07-01"
            ),
        ),
        out,
    )
    ingest(
        table("api_responses", [make_response({"data": [make_charge("paged")]})]),
        PAYMENTS,
        out,
    )
    stream_dir = write_tables(
        tmp_path,
        landed_records=make_landed_lines("payments", [make_landed_charge("streamed")]),
    )
    stream_raw_load(spark, stream_dir, output_dir=out)
    amounts_df = stage_payments(spark, out).select("payment_id", "amount")
    assert dict(amounts_df.collect()) == {"loaded": 2.5, "paged": 10, "streamed": 1}


def test_one_failed_source_rejects_all_sources_for_that_date(table, out):
    report_df = load_landed(
        table(
            "landed_records",
            make_landed_lines("tickets", [{"id": 1}])
            + make_landed_lines("payments", [{}]),
        ),
        out,
    )
    assert report_df.select("accepted", "table_rows").collect() == [(False, 0)] * 2
    assert not list_data_files(out)


def test_json_files_are_loaded_like_landed_records(spark, tmp_path, out):
    partition_dir = (
        tmp_path / "landed_json" / "source_name=tickets" / "run_date=2025-07-01"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text('{"id": 1}\nnot json\n')
    (partition_dir / "b.json.gz").write_bytes(
        gzip.compress('{"id": 2, "subject": "café"}\r\n'.encode())
    )
    assert [
        load_raw_tables(spark, str(tmp_path), output_dir=out).first().rows_loaded
        for _ in range(2)
    ] == [2, 0]
    assert sorted(
        spark.read.parquet(f"{out}/tickets_raw").select("id", "subject").collect()
    ) == [(1, None), (2, "café")]
