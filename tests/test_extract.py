"""Extract parsing against a brute-force line-by-line parser."""

import csv
import random
import re

import pytest
from pyspark.sql import functions as F

from obligo.jobs.ingest import extract_quarantine, ingest_demographic_extract
from obligo.sources.extract import NULL_TOKENS, classify_lines, csv_records, quarantine, read_csv, typed_rows
from tests.conftest import data_root

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def brute_force(rows):
    """Classify (line_id, file_name, line_no, line) tuples one by one in Python."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r[1], []).append(r)
    valid, rejected = {}, {}
    for lines in by_file.values():
        lines.sort(key=lambda r: r[2])
        header = lines[0][3].rstrip("\r")
        header = header[1:] if header.startswith("﻿") else header
        for line_id, _, _, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            bare = text[1:] if text.startswith("﻿") else text
            if text == "" or bare == header:
                continue
            fields = next(csv.reader([text]))
            fields = [None if f in NULL_TOKENS else f for f in fields]
            if len(fields) != 13:
                rejected[line_id] = "field_count"
                continue
            ints_ok = all(f is not None and INT.match(f) for f in fields[:4])
            age_ok = fields[4] is None or bool(DEC.match(fields[4]))
            if not (ints_ok and age_ok):
                rejected[line_id] = "bad_number"
                continue
            valid[line_id] = (int(fields[0]), int(fields[1]), int(fields[2]), int(fields[3]),
                              None if fields[4] is None else float(fields[4]), *fields[5:])
    return valid, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_matches_brute_force(spark, scale):
    root = data_root(scale)
    lines = spark.read.parquet(f"{root}/extract_lines.parquet")
    valid, rejected = brute_force([tuple(r) for r in lines.collect()])
    classified = classify_lines(lines)
    got_valid = {r[0]: tuple(r[3:]) for r in typed_rows(classified).collect()}
    got_rejected = {r.line_id: r.reason for r in quarantine(classified).collect()}
    assert got_rejected == rejected
    assert got_valid == valid


def test_extract_edge_lines(spark):
    # Made-up extract lines for the test: quotes, tokens, bad numbers, blanks.
    header = "nit_enmascarado,year,month,ingestion_day,edad_cli,cod_tipo_doc,tipo_cli,ctrl_terc," \
             "subsegm,region_of,nivel_academico,segm,nicho"
    lines = [
        (1, "f.csv", 1, "﻿" + header + "\r"),
        (2, "f.csv", 2, '7,2023,12,31,NA,CC,PN,CLIENTE,ALTO,"REGION, SUR","say ""hi""",,N/A\r'),
        (3, "f.csv", 3, ""),
        (4, "f.csv", 4, header),
        (5, "f.csv", 5, "8,2023,12,31,treinta,CC,PN,CLIENTE,ALTO,SUR,X,Y,Z"),
        (6, "f.csv", 6, "9,2023,12,31,30"),
        (7, "f.csv", 7, "NULL,2023,12,31,30,CC,PN,CLIENTE,ALTO,SUR,X,Y,Z"),
        (8, "f.csv", 8, "10,2023,12,31,1e1,CC,PN,CLIENTE,ALTO,SUR,X,Y, Z "),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    classified = classify_lines(df)
    reasons = {r.line_id: r.reason for r in quarantine(classified).collect()}
    assert reasons == {5: "bad_number", 6: "field_count", 7: "bad_number"}
    rows = {r.line_id: r for r in typed_rows(classified).collect()}
    assert set(rows) == {2, 8}
    assert rows[2].edad_cli is None and rows[2].region_of == "REGION, SUR"
    assert rows[2].nivel_academico == 'say "hi"' and rows[2].segm is None and rows[2].nicho is None
    assert rows[8].edad_cli == 10.0 and rows[8].nicho == " Z "


def test_ingest_writes_both_tables(spark, tmp_path):
    root = data_root("sf0.01")
    out = str(tmp_path / "ingest")
    typed = ingest_demographic_extract(spark, root, out)
    bad = spark.read.parquet(out + "/extract_quarantine")
    total_lines = typed.count() + bad.count()
    assert bad.count() == extract_quarantine(spark, root).count()
    assert total_lines > 0


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    """Equal to the one-task reader of multi-line files, wherever the file is cut."""
    # Made-up rows with line breaks, doubled quotes and separators inside fields.
    pick = random.Random(7)
    fields = ['"two\nlines"', '"say ""hi"", now"', "plain", "", '"a\n\n""b"",\n,c"', "NA", '"x,y"', '"' + "long\n" * 300 + '"']
    rows = [f"{i},{pick.choices(fields, [9, 9, 40, 9, 9, 9, 9, 0.3])[0]},{pick.choice(fields[:-1])}" for i in range(3000)]
    rows.insert(1500, "")
    (tmp_path / "many").mkdir()
    (tmp_path / "one.csv").write_text("\ufeffn,a,b\n" + "\n".join(rows) + "\n", encoding="utf-8")
    for part in range(3):
        text = "n,a,b\r\n" + "\r\n".join(r for r in rows[part::3] if "\n" not in r) + "\r\n"
        (tmp_path / "many" / f"{part}.csv").write_bytes(text.encode())
    schema = spark.createDataFrame([], "n long, a string, b string").schema
    small = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        for path in (str(tmp_path / "one.csv"), str(tmp_path / "many")):
            plain = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
                     .toDF("n", "a", "b"))
            expected = [(int(r.n), *(None if x in NULL_TOKENS else x for x in (r.a, r.b))) for r in plain.collect()]
            assert csv_records(spark, path)[1].select(F.spark_partition_id()).distinct().count() > 3
            found = read_csv(spark, path, schema).collect()
            assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[0]) and len(found) > 1500
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)


def test_lines_are_not_shuffled_to_leave_out_the_header(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n" + "1,x\n" * 50)
    # As with large files, where sizes are not known to be small.
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = csv_records(spark, str(path))[1]
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
        assert records.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
