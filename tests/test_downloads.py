"""Test the download parsing jobs against a per-file reference built on Python's CSV reader."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.tables import append_parquet_file, read_rows, write_tables
from wardlens import NotEnoughDataError
from wardlens.functions.text import normalise_names
from wardlens.operators import downloads
from wardlens.plans import checks, loading
from wardlens.schema import PORTAL_FIELDS, REQUEST_FIELDS
from wardlens.sources import inputs
from wardlens.sources.files import read_csv

TYPE_PARSERS = {
    "string": str,
    "bigint": int,
    "double": float,
    "timestamp_ntz": lambda text: datetime.fromisoformat(text.removesuffix("Z")),
}

LONG_NOTE = "long, " * 20_000

# Synthetic test data, including deliberately malformed records.
CSV_BODIES = [
    'unique_key,complaint_type,created_date,incident_zip\n1,Elevator,2024-03-10T02:30:00.000,00501\n\n2,"",,\n',
    ':Created_At,"#UNIQUE__KEY",unique_key,"Ward, ""Old""",77,%\r\n2024-05-06T07:08:09.123456Z,3,x,a,b,\r\n\r\n,4,y,,,',
    'resolution_description,unique_key\n"two\nlines, ""quoted""\r\n\\",5\n  padded\\ ,6\n"'
    + LONG_NOTE
    + '",7\n',
    "unique_key,latitude,closed_date\n8,1d,\n9,,2024\n10,,2024-02-30T00:00:00\n1.5,,\n11,NaN,2024-02-29\n12\n13,,,\n",
    "cross_street,cross_street,cross_street_2,only_here\na,b,c,\n",
    "header,only",
    "," * 70 + "unique_key\n" + "," * 70 + "14\n" + "," * 63 + "15\n",
    f'descriptor,city\n#a{chr(0xFFFF)}b,"c{chr(0xFFFF)}"\n\0,"\0\r"\n "a",5" pipe\n"""",\t\n,\n',
    "one\n1\n\n2",
    "\n\n",
    "",
    None,
]


def make_download(extract_id, body, status=200):
    return {
        "extract_id": extract_id,
        "file_name": f"{extract_id}.csv",
        "http_status": status,
        "body": body,
    }


def random_csv_body(rng):
    values_by_column = {
        " Complaint_Type": ["Elevator", "ELEVATOR DOOR", "Damp", ""],
        ":created_date": [
            "2024-05-06T07:08:09.000",
            "2024-12-31T23:59:59Z",
            "2025-01-01T00:00:00",
            "soon",
            "",
        ],
        "CLOSED__DATE": ["2024-05-01T00:00:00.000", "2025-01-02T00:00:00.000", ""],
        "unique_key": ["1", "2", "-3"],
        "latitude": ["40.5", "41", "n/a"],
        "code": ["007", "7"],
        "borough": [
            "".join(rng.choices(['"', ",", "\n", "\r\n", "\\", " ", "é"], k=4))
            for _ in range(3)
        ],
    }
    header = rng.sample(list(values_by_column), rng.randint(5, 7))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [
            header,
            *(
                [rng.choice(values_by_column[name]) for name in header]
                for _ in range(20)
            ),
        ]
    )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(2)
    bodies = [
        *CSV_BODIES,
        CSV_BODIES[0],
        CSV_BODIES[3],
        *(random_csv_body(rng) for _ in range(12)),
    ]
    rows = [
        make_download(extract_id, body) for extract_id, body in enumerate(bodies, 1)
    ] + [make_download(0, CSV_BODIES[0], 500), make_download(-1, None, 503)]
    data_dir = tmp_path_factory.mktemp("downloads")
    for part in range(3):
        append_parquet_file(data_dir, inputs.EXTRACTS, rows[part::3])
    return str(data_dir)


def files(data_dir):
    """Yield each successful download with its raw header, normalised header and records."""
    for row in read_rows(data_dir, inputs.EXTRACTS):
        if row["http_status"] == 200:
            header, *records = [
                line
                for line in csv.reader(io.StringIO(row["body"], newline=""))
                if line
            ] or [[]]
            yield row, header, [normalise_names([name])[0] for name in header], records


def reference_load(data_dir):
    """Return the valid records as dictionaries, and the extract ID of each rejected record."""
    valid_records, rejected_ids = [], []
    for row, _, names, records in files(data_dir):
        for record in records:
            try:
                raw_values = dict(reversed(list(zip(names, record, strict=True))))
                parsed_values = {
                    name: (
                        TYPE_PARSERS[dtype.simpleString()](raw_values[name])
                        if raw_values.get(name)
                        else None
                    )
                    for name, dtype in REQUEST_FIELDS.items()
                }
                valid_records.append({"extract_id": row["extract_id"], **parsed_values})
            except ValueError:
                rejected_ids.append((row["extract_id"],))
    return valid_records, rejected_ids


def reference_clean(data_dir, columns):
    for row in reference_load(data_dir)[0]:
        created = row["created_date"]
        closed = row["closed_date"]
        complaint_type = (row["complaint_type"] or "").lower()
        if created and created.year == 2024 and "elevator" in complaint_type:
            row |= {
                "complaint_type": complaint_type,
                "closed_in_days": closed and (closed.date() - created.date()).days,
            }
            yield tuple(row[name] for name in columns)


def test_reload_is_idempotent_and_keeps_extra_fields_and_rejection_reasons(
    spark, awkward_dir, tmp_path
):
    counts = [
        loading.load_raw_table(spark, awkward_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1] == spark.table("raw_requests").count()
    raw_df = spark.table("raw_requests")
    assert raw_df.filter("extract_id = 2 AND unique_key = 3").first().extra_fields == {
        "unique_key_2": "x",
        'ward, "old"': "a",
        "col": "b",
        "col_2": None,
    }
    assert raw_df.filter("extract_id = 5").first().extra_fields == {
        "cross_street": "a",
        "cross_street_3": "b",
        "only_here": None,
    }
    rejected_df = spark.table("raw_requests_rejected").filter(
        "extract_id = 4 AND record_number IN (1, 6)"
    )
    assert_same_rows(
        rejected_df,
        [
            (4, 1, "unreadable latitude", "8,1d,"),
            (4, 6, "wrong number of fields", "12"),
        ],
    )


def test_ingest_without_valid_records_fails_and_preserves_existing_tables(
    spark, awkward_dir, tmp_path
):
    row_count = loading.ingest_and_clean(spark, awkward_dir, f"{tmp_path}/out").count()
    invalid_dir = write_tables(
        tmp_path / "in",
        request_extracts=[
            make_download(1, "unique_key\nx"),
            make_download(2, CSV_BODIES[0], 500),
        ],
    )
    with pytest.raises(NotEnoughDataError):
        loading.ingest_and_clean(spark, invalid_dir, f"{tmp_path}/out")
    assert (
        spark.table("ingested_raw").count()
        > spark.table("ingested_clean").count()
        == row_count
    )


def test_extra_fields_do_not_collide_with_declared_columns(spark):
    raw_df = spark.sql(
        "SELECT 7 AS extract_id, map('extract_id', 'theirs', 'a.b', 'c') AS extra_fields"
    )
    assert downloads.flatten_extra_fields(raw_df).first().asDict() == {
        "extract_id": 7,
        "a.b": "c",
        "extract_id_2": "theirs",
    }


@pytest.mark.parametrize(("kind", "unknown_columns"), [("Damp", 1), ("Elevator", 502)])
def test_wide_file_does_not_displace_columns_from_other_files(
    spark, tmp_path, kind, unknown_columns
):
    extra_header = ",".join(f"junk{i}" for i in range(501))
    bodies = [
        "complaint_type,created_date,ward\nElevator,2024-05-06T07:08:09,7\n",
        f"complaint_type,created_date,{extra_header}\n{kind},2024-05-06T07:08:09{',x' * 501}\n",
    ]
    extracts = [make_download(*id_and_body) for id_and_body in enumerate(bodies)]
    loading.ingest_and_clean(spark, write_tables(tmp_path, request_extracts=extracts))
    clean_df = spark.table("ingested_clean")
    assert clean_df.filter("extract_id = 0").first().ward == "7"
    assert (
        len(set(clean_df.columns) - {"extract_id", "closed_in_days", *REQUEST_FIELDS})
        == unknown_columns
    )


def test_header_normalisation(spark, data_dir):
    expected = [
        (row["extract_id"], position, *names)
        for row, header, _, _ in files(data_dir)
        for position, names in enumerate(zip(header, normalise_names(header)), 1)
    ]
    assert_same_rows(checks.normalize_columns(spark, data_dir), expected)


def test_extract_audit(spark, data_dir):
    expected = {
        row["extract_id"]: ("failed", None, None, None)
        for row in read_rows(data_dir, inputs.EXTRACTS)
    }
    seen = set()
    for row, _, names, records in sorted(
        files(data_dir), key=lambda file: file[0]["extract_id"]
    ):
        ragged_count = sum(len(record) != len(names) for record in records)
        status = (
            "empty"
            if not records
            else "repeat" if row["body"] in seen else "ragged" if ragged_count else "ok"
        )
        expected[row["extract_id"]] = (
            status,
            len(records),
            ragged_count,
            len(set(PORTAL_FIELDS) - set(names)),
        )
        seen.add(row["body"])
    assert_same_rows(
        checks.extract_audit(spark, data_dir),
        [(key, *values) for key, values in expected.items()],
    )


def test_type_inference(spark, data_dir):
    def is_timestamp(value):
        try:
            return re.fullmatch(
                r".{10}T.{8}(\.\d+)?Z?", value
            ) and datetime.fromisoformat(value)
        except ValueError:
            return False

    type_checks = {
        "bigint": re.compile(r"-?(?!0\d)\d{1,18}").fullmatch,
        "double": re.compile(r"-?(?!0\d)\d+(\.\d+)?").fullmatch,
        "timestamp_ntz": is_timestamp,
    }
    values_by_column = defaultdict(list)
    for _, _, names, records in files(data_dir):
        for i, name in enumerate(names):
            values_by_column[name] += [
                record[i]
                for record in records
                if len(record) == len(names) and record[i]
            ]
    expected = [
        (
            name,
            next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            ),
            len(values),
        )
        for name, values in values_by_column.items()
    ]
    assert_same_rows(checks.infer_extract_types(spark, data_dir), expected)


def test_chunking_large_bodies_does_not_change_results(spark, awkward_dir, monkeypatch):
    transforms = (downloads.parse_records, downloads.audit, downloads.infer_field_types)
    downloads_df = inputs.downloads(spark, awkward_dir)
    unchunked_results = [transform(downloads_df).collect() for transform in transforms]
    monkeypatch.setattr(downloads, "LARGE_BODY_BYTES", 1)
    monkeypatch.setattr(downloads, "RECORDS_PER_PIECE", 2)
    for transform, expected in zip(transforms, unchunked_results):
        assert_same_rows(transform(downloads_df), expected)


@pytest.mark.parametrize("large_body_bytes", [downloads.LARGE_BODY_BYTES, 1])
def test_landing_file_with_unescaped_quote_loads_at_any_size(
    spark, tmp_path, monkeypatch, large_body_bytes
):
    monkeypatch.setattr(downloads, "LARGE_BODY_BYTES", large_body_bytes)
    records = [
        '0,5" pipe',
        *(f'{key},"first line\r\nsecond, line"' for key in range(1, 3001)),
    ]
    (tmp_path / "notes.csv").write_text(
        "\n".join(["unique_key,descriptor", *records]), encoding="utf-8", newline=""
    )
    raw_df = loading.load_raw_table(
        spark, "unused", f"{tmp_path}/_out", landing_dir=str(tmp_path)
    )
    expected = [
        (0, '5" pipe'),
        *((key, "first line\r\nsecond, line") for key in range(1, 3001)),
    ]
    assert_same_rows(raw_df.select("unique_key", "descriptor"), expected)
