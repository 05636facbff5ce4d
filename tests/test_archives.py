"""Archive unpacking, routing, record parsing, quarantine and ingest.

All archive contents below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from registry_engine.schemas import LAYOUTS

ARCHIVE_SCHEMA = "path string, content binary"


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


CODES = "\n".join([
    '"01";"São; ""x"""',
    '"02"',
    '"03";"a";"extra"',
    '"04";""',
    '"05";"NULL"',
    "",
    '"06";"fim\\"',
    '"07";"linha\nquebrada"',
    '"08";"NA"',
    '"09";"N/A "',
]).encode("latin-1") + b"\r\n" + '"10";"crlf"\r\n'.encode("latin-1")

COMPANY = ('"00000001";"EMPRESA ÁGUA LTDA";"2062";"49";"1000,00";"01";""\n'
           '"00000002";"OUTRA";"2062";"49";"n/d";"03"\n'
           '"00000003";"LONGA";"2062";"49";"1";"01";"";"EXTRA"\n').encode("latin-1")


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        ("m/Cnaes.zip", make_zip({"F.K03200$Z.D51213.CNAECSV": CODES})),
        ("m/Empresas0.zip", make_zip({"K3241.K03200Y0.D51213.EMPRECSV": COMPANY})),
        # Same member name in a second archive, plus a nested member and an unknown one.
        ("m/Extra.zip", make_zip({"K3241.K03200Y0.D51213.EMPRECSV": COMPANY,
                                  "lote/X.EMPRECSV": COMPANY, "LEIAME.pdf": b"%PDF"})),
        ("m/Broken.zip", make_zip({"X.SOCIOCSV": b'"1"\n'})[:30]),
        ("m/Vazio.zip", b""),
        ("m/Pasta.zip", make_zip({"sub/": b""})),
    ]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], ARCHIVE_SCHEMA)


def test_parse_matches_snapshot_archives(spark, small_dir):
    from registry_engine import jobs
    report = {r.table_name: r.rows for r in jobs.ingest_snapshot(spark, small_dir).collect()}
    for table in ("empresas", "estabelecimentos", "socios", "simples"):
        assert getattr(jobs, f"parse_{table}")(spark, small_dir).count() == report[table]
    code_rows = jobs.parse_code_tables(spark, small_dir).count()
    assert code_rows == sum(v for k, v in report.items() if len(LAYOUTS[k]) == 2)


def test_extracted_files_splittable_read(spark, tmp_path):
    from registry_engine.sources.csv_files import read_layout_csv
    # Made-up company rows without quoted line breaks, repeated to span several splits.
    body = ('"00000001";"EMPRESA A";"2062";"49";"1000,00";"01";""\r\n'
            '"00000002";"EMPRESA;B";"2062";"49";"n/d";"03"\n'
            '"00000003";"LONGA";"2062";"49";"1";"01";"";"EXTRA"\n') * 2000
    path = tmp_path / "big.EMPRECSV"
    path.write_bytes(body.encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        split = read_layout_csv(spark, str(path), "empresas", multiline=False)
        whole = read_layout_csv(spark, str(path), "empresas", multiline=True)
        assert split.rdd.getNumPartitions() > 1
        a = sorted(tuple(r) for r in split.collect())
        b = sorted(tuple(r) for r in whole.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b and len(a) == 4000
    assert ("00000002", "EMPRESA;B", "2062", "49", "n/d", "03", None) in a
