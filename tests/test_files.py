"""CSV and JSON writers and the CSV folder loader, by exact round trip through a fresh folder."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from clinirank.sources.files import read_csv, write_csv, write_json_by
from clinirank.sources.inference import catalogue
from clinirank.sources.loader import load_directory, table_for_file
from clinirank.tables import SCHEMAS

# Made-up provider rows with accents, quotes, commas, leading zeros, NULLs and long doubles.
ODD_PROVIDERS = [
    (1, 'clínica "são josé", centro', "01001000", -23.55052, -46.633308, 35, True, False, datetime(2025, 1, 2, 3, 4, 5)),
    (2, "", "00000001", None, -43.2, 33, None, True, datetime(2024, 6, 1, 0, 0, 0, 123456)),
    (4, "  edge blanks kept ", "0", 1.0, 2.0, 35, True, True, datetime(2026, 7, 1)),
    (3, "posto\nnovo", None, 0.1 + 0.2, 1e-300, 31, False, None, None),
]


def _by_id(df):
    return {r.provider_id: r.asDict() for r in df.collect()}


def _fresh():
    return tempfile.mkdtemp(prefix="clinirank-files-")


def test_csv_round_trip_keeps_text_numbers_and_nulls(spark):
    schema = SCHEMAS["health_provider"]
    df = spark.createDataFrame(ODD_PROVIDERS, schema)
    path = os.path.join(_fresh(), "providers")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schema, multi_line=True)
    assert _by_id(back) == _by_id(df)


def test_csv_without_line_breaks_reads_split(spark):
    schema = SCHEMAS["health_provider"]
    df = spark.createDataFrame([r for r in ODD_PROVIDERS if "\n" not in r[1]], schema)
    path = os.path.join(_fresh(), "providers")
    write_csv(df, path)
    assert _by_id(read_csv(spark, path, schema)) == _by_id(df)


def test_json_lines_split_by_state(spark):
    df = spark.createDataFrame(ODD_PROVIDERS, SCHEMAS["health_provider"]).drop("provider_created_at")
    path = os.path.join(_fresh(), "by_uf")
    write_json_by(df, path, "uf")
    folders = sorted(d for d in os.listdir(path) if d.startswith("uf="))
    assert folders == ["uf=31", "uf=33", "uf=35"]
    back = spark.read.schema(df.schema).json(path).select(*df.columns)
    assert _by_id(back) == _by_id(df)
    expected = {}
    for row in ODD_PROVIDERS:
        expected[row[5]] = expected.get(row[5], 0) + 1
    for folder in folders:
        part = spark.read.json(os.path.join(path, folder))
        assert part.count() == expected[int(folder.split("=")[1])]


def test_table_names_from_file_names():
    assert table_for_file("7_provider_certification.csv") == "provider_certification"
    assert table_for_file("3_accommodation_table.csv") == "accommodation"
    assert table_for_file("10_2_specialties.csv") == "2_specialties"


def test_loader_binds_by_header_and_assigns_fresh_ids(spark):
    folder, root = _fresh(), _fresh()
    # Made-up files: longitude listed before latitude, a dimension numbered in ``id``, a bridge with ids.
    with open(os.path.join(folder, "1_specialties.csv"), "w", encoding="utf-8") as fh:
        fh.write("specialty_name,specialty_denormalized_name,id\nPré-natal,pre_natal,1\nPediatria,pediatria,2\n")
    with open(os.path.join(folder, "2_health_provider.csv"), "w", encoding="utf-8") as fh:
        fh.write("provider_id,provider_name,zip_code,longitude,latitude,uf,online_service,weekend_service\n"
                 '5,"clínica ""a""",01001000,-46.6,-23.5,35,1,0\n')
    with open(os.path.join(folder, "3_provider_specialties.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,specialty_id,provider_id\n90,1,5\n91,2,5\n")
    listing = {r.table_name: r.n_rows for r in load_directory(spark, folder, root).collect()}
    assert listing == {"specialties": 2, "health_provider": 1, "provider_specialties": 2}
    hp = spark.read.parquet(os.path.join(root, "health_provider")).first()
    assert (hp.latitude, hp.longitude, hp.zip_code, hp.provider_name) == (-23.5, -46.6, "01001000", 'clínica "a"')
    assert (hp.online_service, hp.weekend_service) == (True, False)
    dims = {r.specialty_id: r.specialty_name for r in spark.read.parquet(os.path.join(root, "specialties")).collect()}
    assert dims == {1: "Pré-natal", 2: "Pediatria"}
    ids = sorted(r.id for r in spark.read.parquet(os.path.join(root, "provider_specialties")).collect())
    assert ids == [1, 2]
    load_directory(spark, folder, root)
    ids = sorted(r.id for r in spark.read.parquet(os.path.join(root, "provider_specialties")).collect())
    assert ids == [1, 2, 3, 4]


def test_line_breaks_survive_in_both_loaders(spark):
    folder, root = _fresh(), _fresh()
    # Made-up files: a declared table and one that nobody declared, each with a line break inside quotes.
    with open(os.path.join(folder, "1_specialties.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('id,specialty_name,specialty_denormalized_name\n1,"Pré\nnatal",pre_natal\n')
    with open(os.path.join(folder, "2_visits.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('code,n,share,at,note,"odd, name",none,big,month\n'
                 '007,1,0.5,2024-01-02T03:04:05Z,"a ""b"",\r\n é ",1 ,,9223372036854775808,2024-13-01T00:00:00\n'
                 '7,-20,NaN,2024-01-02 03:04:05.5,"",2,,1,2024-12-01T00:00:00\n8,,-1.5E-3,,  ,3,"",2,\n')
    listing = {r.table_name: r.n_rows for r in load_directory(spark, folder, root).collect()}
    assert listing == {"specialties": 1, "visits": 3}
    assert spark.read.parquet(os.path.join(root, "specialties")).first().specialty_name == "Pré\nnatal"
    visits = spark.read.parquet(os.path.join(root, "visits"))
    assert dict(visits.dtypes) == {"code": "string", "n": "bigint", "share": "double", "at": "timestamp", "note": "string", "odd, name": "string",
                                   "none": "string", "big": "double", "month": "string"}
    assert {r.code: r.note for r in visits.collect()} == {"007": 'a "b",\r\n é ', "7": None, "8": "  "}
    about = {r.column_name: (r.position, r.data_type, r.n_rows, r.n_nulls, r.max_length) for r in catalogue({"visits": visits}).collect()}
    assert about["note"] == (5, "STRING", 3, 1, 11) and about["n"] == (2, "BIGINT", 3, 1, None) and about["none"] == (7, "STRING", 3, 3, None)
