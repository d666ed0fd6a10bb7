"""Deliveries that arrive whole, cut short, altered, unannounced or not at all; all lines are made up."""

from __future__ import annotations

import datetime as dt
import zlib

from starloom.plans.verified import HELD_BACK_TABLE, load_verified_deliveries, verified_rows
from starloom.sources.tables import LANDING_SCHEMA
from starloom.sources.warehouse import Warehouse

FILE = "source_erp/LOC_A101.csv"
LINES = ["﻿CID,CNTRY\r", "CS-1,Österreich\r", "CS-2,DE\r", "too,many,fields\r"]


def landing(spark, deliveries):
    when = dt.datetime(2024, 5, 1)
    rows = [(d, FILE, n + 1, line, when) for d, lines in deliveries.items() for n, line in enumerate(lines) if line is not None]
    return spark.createDataFrame(rows + rows[:2], LANDING_SCHEMA)


def test_only_complete_deliveries_are_loaded(spark, tmp_path):
    checksum = sum(zlib.crc32(line.encode()) for line in LINES)
    sent = [(d, FILE, len(LINES), checksum) for d in (1, 2, 3, 4, 4)]
    manifests = spark.createDataFrame(sent, "delivery_id bigint, file_name string, lines bigint, checksum bigint")
    arrived = {1: LINES, 2: [LINES[0], None, *LINES[2:]], 3: [*LINES[:3], "CS-9,FR\r"], 5: LINES}
    wh = Warehouse(spark, str(tmp_path / "warehouse"))

    found = {r.delivery_id: (r.status, r.received_lines, r.rows_loaded) for r in
             load_verified_deliveries(wh, landing(spark, arrived), manifests, "first").collect()}
    assert found == {1: ("complete", 4, 2), 2: ("incomplete", 3, 0), 3: ("altered", 4, 0), 4: ("not_arrived", 0, 0), 5: ("no_manifest", 4, 0)}
    assert {r.delivery_id for r in wh.read("bronze", HELD_BACK_TABLE).collect()} == {2, 3, 5}

    arrived[2] = LINES
    found = {r.delivery_id: r.rows_loaded for r in load_verified_deliveries(wh, landing(spark, arrived), manifests, "second").collect()}
    assert found == {1: 2, 2: 2, 3: 0, 4: 0, 5: 0}
    assert sorted((r.delivery_id, r.cntry) for r in verified_rows(wh, "erp_loc_a101").collect()) == [
        (1, "DE"), (1, "Österreich"), (2, "DE"), (2, "Österreich")]
    assert {r.delivery_id for r in wh.read("bronze", HELD_BACK_TABLE).collect()} == {3, 5}
