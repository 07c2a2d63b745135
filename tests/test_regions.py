"""Splitting the register by federal state, on a small register made up for the test."""

import uuid

import pytest

from gridledger.plans.regions import split_by_state, state_table
from gridledger.plans.warehouse import Warehouse, publish
from gridledger.session import work_root
from gridledger.spec import FieldSpec, Registry, TableSpec

# Fields of each table, its key, and its rows.
TABLES = {
    "EinheitWind": ("EinheitMastrNummer LokationMaStRNummer AnlagenbetreiberMastrNummer Bundesland", "EinheitMastrNummer", [
        ("W1", "L1", "A1", 1), ("W2", "L1", "A1", 1), ("W3", "L2", "A1", 2), ("W4", "L3", "A2", None), ("W5", None, None, 3),
    ]),
    "EinheitSolar": ("EinheitMastrNummer EegMaStRNummer Bundesland", "EinheitMastrNummer", [("S1", "E1", 2), ("S2", "E1", 2)]),
    "EinheitWasser": ("EinheitMastrNummer Bundesland", "EinheitMastrNummer", []),
    "Marktakteur": ("MastrNummer", "MastrNummer", [("A1",), ("A2",), ("a1",)]),
    "Marktrolle": ("MastrNummer MarktakteurMastrNummer", "MastrNummer", [("R1", "A1"), ("R2", "A1"), ("A1", "A2")]),
    "Ertuechtigung": ("Id EegMastrNummer", "Id", [("1", "E1"), ("2", "E2"), ("3", None)]),
    "Lokation": ("MastrNummer", "MastrNummer", [("L1",), ("L2",), ("L3",)]),
    "Netzanschlusspunkt": ("NetzanschlusspunktMastrNummer LokationMaStRNummer NetzMaStRNummer", "NetzanschlusspunktMastrNummer", [
        ("P1", "L1", "N1"), ("P2", "L1", "N1"), ("P3", "L2", "N2"), ("P4", "L3", "N3"), ("P5", None, "N3"),
    ]),
    "Netz": ("MastrNummer", "MastrNummer", [("N1",), ("N2",), ("N3",)]),
    "EinheitenAenderungNetzbetreiberzuordnung": ("EinheitMastrNummer", None, [("W1",), ("W1",), ("S1",), ("L1",), (None,)]),
    "Katalogwert": ("Id", "Id", [("7",), ("8",)]),
}
EXPECTED = {
    1: {"EinheitWind": ["W1", "W2"], "Marktakteur": ["A1"], "Marktrolle": ["R1", "R2"], "Lokation": ["L1"], "Netzanschlusspunkt": ["P1", "P2"], "Netz": ["N1"],
        "EinheitenAenderungNetzbetreiberzuordnung": ["W1", "W1"], "Katalogwert": ["7", "8"]},
    2: {"EinheitWind": ["W3"], "EinheitSolar": ["S1", "S2"], "Marktakteur": ["A1"], "Marktrolle": ["R1", "R2"], "Ertuechtigung": ["1"], "Lokation": ["L2"],
        "Netzanschlusspunkt": ["P3"], "Netz": ["N2"], "EinheitenAenderungNetzbetreiberzuordnung": ["S1"], "Katalogwert": ["7", "8"]},
    3: {"EinheitWind": ["W5"], "Katalogwert": ["7", "8"]},
}


@pytest.fixture(scope="module")
def wh(spark):
    specs = [
        TableSpec(f"{t}s", t, tuple(FieldSpec(f, "short") if f == "Bundesland" else FieldSpec(f) for f in fields.split()), key, i)
        for i, (t, (fields, key, _)) in enumerate(TABLES.items())
    ]
    wh = Warehouse(spark, f"{work_root(spark)}/test-regions-{uuid.uuid4().hex[:8]}", Registry(tuple(specs)))
    for spec in specs:
        spark.createDataFrame(TABLES[spec.element][2], spec.schema()).write.parquet(wh.run_path("a", f"tables/{spec.element}"))
    return publish(wh, "a", "load", list(TABLES))


def test_each_state_gets_its_units_and_what_they_name(wh):
    path = f"{wh.root}-states"
    report = {(r.Bundesland, r.table): r.rows for r in split_by_state(wh, path).collect()}
    assert report == {(s, t): len(EXPECTED[s].get(t, [])) for s in EXPECTED for t in TABLES}
    for s, t in report:
        table = state_table(wh, path, s, t)
        assert table.columns == TABLES[t][0].split()
        assert sorted(r[0] for r in table.collect()) == EXPECTED[s].get(t, [])
