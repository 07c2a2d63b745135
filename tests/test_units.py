"""Jobs over stored units against plain Python, on a register made up for the test."""

import datetime as dt
import math
import random
import uuid
from collections import defaultdict

import pytest

from gridledger.plans import units as U
from gridledger.plans.analytics import UNIT_REFERENCES, orphans
from gridledger.plans.warehouse import Warehouse, publish
from gridledger.session import work_root
from gridledger.sources.census import CENSUS_TABLE
from gridledger.spec import GENERATING_UNIT_TABLES, FieldSpec, Registry, TableSpec

UNIT = {
    "EinheitMastrNummer": "string", "LokationMaStRNummer": "string", "EegMaStRNummer": "string", "GenMastrNummer": "string",
    "AnlagenbetreiberMastrNummer": "string", "Gemeindeschluessel": "string", "Bundesland": "short", "Energietraeger": "short",
    "EinheitBetriebsstatus": "byte", "Laengengrad": "float", "Breitengrad": "float", "Nettonennleistung": "float",
    "Inbetriebnahmedatum": "date", "Registrierungsdatum": "date", "DatumEndgueltigeStilllegung": "date", "Ort": "string",
}
OWN = {
    "EinheitWind": {"Rotordurchmesser": "float", "Hausnummer": "string"},
    "EinheitKernkraft": {"Hausnummer": "byte"},
    "EinheitStromSpeicher": {"Batterietechnologie": "short", "SpeMastrNummer": "string"},
}
OTHERS = {
    "Netzanschlusspunkt": {"NetzanschlusspunktMastrNummer": "string", "LokationMaStRNummer": "string", "NetzMaStRNummer": "string", "Spannungsebene": "short", "MaximaleEinspeiseleistung": "float", "NochInPlanung": "boolean"},
    "AnlageStromSpeicher": {"MaStRNummer": "string", "NutzbareSpeicherkapazitaet": "float", "VerknuepfteEinheitenMaStRNummern": "string"},
    "AnlageEegWind": {"EegMaStRNummer": "string", "VerknuepfteEinheitenMaStRNummern": "string"},
    "Lokation": {"MastrNummer": "string", "VerknuepfteEinheitenMaStRNummern": "string"},
    "Marktakteur": {"MastrNummer": "string", "Firmenname": "string"},
    "Katalogwert": {"Id": "int", "Wert": "string"},
}
FIELDS = {t: UNIT | OWN.get(t, {}) for t in GENERATING_UNIT_TABLES} | OTHERS
REGISTRY = Registry(tuple(TableSpec(f"{t}s", t, tuple(FieldSpec(*f) for f in fields.items()), next(iter(fields)), i) for i, (t, fields) in enumerate(FIELDS.items())))


def made_up():
    draw = random.Random(5)
    day = lambda: draw.choice([None, *(dt.date(2020 + draw.randrange(3), 1 + draw.randrange(12), 1 + draw.randrange(28)) for _ in range(6))])
    tables = {t: [] for t in FIELDS}
    for i in range(240):
        table = draw.choice(["EinheitWind", "EinheitWind", "EinheitSolar", "EinheitStromSpeicher", "EinheitKernkraft"])
        place = draw.choice([(8.5, 53.25), (13.0, 48.5), (draw.uniform(5.8, 15.1), draw.uniform(47.2, 55.1)), (179.999, 10.0), (-179.999, 10.0), (0.0, 0.0), (None, 50.0), (None, None), (10.0, 90.0)])
        tables[table].append({
            "EinheitMastrNummer": f"SEE{i}", "LokationMaStRNummer": draw.choice([None, "SEL1", "SEL2", f"SEL{i % 40}"]),
            "EegMaStRNummer": draw.choice([None, f"EEG{i % 30}", f" EEG{i % 30} "]), "GenMastrNummer": draw.choice([None, "", "SGE1"]),
            "AnlagenbetreiberMastrNummer": draw.choice([None, "ABR1", "ABR2", "abr1"]), "Gemeindeschluessel": draw.choice([None, "01001000", "01001001", "0100", "09999001"]),
            "Bundesland": draw.choice([None, 1, 2]), "Energietraeger": draw.choice([None, 7, 8]), "EinheitBetriebsstatus": draw.choice([None, 3]),
            "Laengengrad": place[0], "Breitengrad": place[1], "Nettonennleistung": draw.choice([None, 1.5, 20.0, 300.25]),
            "Inbetriebnahmedatum": day(), "Registrierungsdatum": day(), "DatumEndgueltigeStilllegung": draw.choice([None, None, day()]), "Ort": " a ",
            "Rotordurchmesser": draw.choice([None, 0.0, 100.0]), "Hausnummer": 7, "Batterietechnologie": draw.choice([None, 1]), "SpeMastrNummer": draw.choice([None, f"SSE{i % 12}"]),
        })
    tables["Netzanschlusspunkt"] = [
        {"NetzanschlusspunktMastrNummer": f"SAN{i}", "LokationMaStRNummer": draw.choice([None, f"SEL{i % 9}"]), "NetzMaStRNummer": draw.choice([None, "SNE1", "SNE2", "SNE3"]),
         "Spannungsebene": draw.choice([None, 1, 2]), "MaximaleEinspeiseleistung": draw.choice([None, 10.0, 500.5, 70.0]), "NochInPlanung": draw.choice([None, False, True])} for i in range(30)
    ]
    tables["AnlageStromSpeicher"] = [{"MaStRNummer": f"SSE{i}", "NutzbareSpeicherkapazitaet": draw.choice([None, 5.5, 9.0]), "VerknuepfteEinheitenMaStRNummern": "SEE1, SEE2,,SEE1"} for i in range(9)]
    tables["AnlageEegWind"] = [{"EegMaStRNummer": f"EEG{i}", "VerknuepfteEinheitenMaStRNummern": draw.choice([None, "", f"SEE{i}, SEE{i + 30}\n"])} for i in range(20)]
    tables["Lokation"] = [{"MastrNummer": f"SEL{i}", "VerknuepfteEinheitenMaStRNummern": "SEE5"} for i in range(20)]
    tables["Marktakteur"] = [{"MastrNummer": "ABR1", "Firmenname": "One"}, {"MastrNummer": "ABR3", "Firmenname": "Three"}]
    tables["Katalogwert"] = [{"Id": 7, "Wert": "Wind"}, {"Id": 3, "Wert": "running"}, {"Id": 1, "Wert": "North"}]
    return tables


TABLES = made_up()
ALL_UNITS = [(t, u) for t in GENERATING_UNIT_TABLES for u in TABLES[t]]


@pytest.fixture(scope="module")
def wh(spark):
    wh = Warehouse(spark, f"{work_root(spark)}/test-units-{uuid.uuid4().hex[:8]}", REGISTRY)
    filled = [t for t, rows in TABLES.items() if rows]
    for t in filled:
        spec = REGISTRY.get(t)
        value = lambda r, f: str(r[f.name]) if f.name == "Hausnummer" and f.xsd == "string" else r.get(f.name)
        rows = [tuple(value(r, f) for f in spec.fields) for r in TABLES[t]]
        spark.createDataFrame(rows, spec.schema()).coalesce(2).write.parquet(wh.run_path("a", f"tables/{t}"))
    spark.createDataFrame([("01001000", "Town", 500)], "AGS string, Gemeinde string, AnzahlPersonen long").write.parquet(wh.run_path("a", f"tables/{CENSUS_TABLE}"))
    return publish(wh, "a", "load", [*filled, CENSUS_TABLE])


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in expected), key=repr)


def total(values):
    known = [v for v in values if v is not None]
    return float(sum(known)) if known else None


def test_capacity_by_grid_operator(spark, wh):
    operators = {"SNE1": "ABR7", "SNE2": None}
    groups = defaultdict(list)
    for _, u in ALL_UNITS:
        at = u["LokationMaStRNummer"]
        points = {(operators.get(p["NetzMaStRNummer"]), p["Spannungsebene"]) for p in TABLES["Netzanschlusspunkt"] if at and p["LokationMaStRNummer"] == at}
        for pair in points or {(None, None)}:
            groups[pair].append(u["Nettonennleistung"])
    frame = spark.createDataFrame([(k, v, "x") for k, v in operators.items()], "grid_number string, operator_number string, operator_name string")
    same(U.grid_operator_capacity(wh, frame), [(*k, len(v), total(v)) for k, v in groups.items()])


def test_plant_capacity_counts_once(wh):
    year = lambda u: u["Inbetriebnahmedatum"] and u["Inbetriebnahmedatum"].year
    units = [u for u in TABLES["EinheitStromSpeicher"] if u["Batterietechnologie"] is not None]
    groups = defaultdict(lambda: ([], []))
    for u in units:
        groups[u["Bundesland"], year(u)][0].append(u["Nettonennleistung"])
    for plant in TABLES["AnlageStromSpeicher"]:
        owners = [u for u in units if u["SpeMastrNummer"] == plant["MaStRNummer"]]
        if owners:
            u = min(owners, key=lambda u: (u["Inbetriebnahmedatum"] is None, u["Inbetriebnahmedatum"] or dt.date.max, u["EinheitMastrNummer"]))
            groups[u["Bundesland"], year(u)][1].append(plant["NutzbareSpeicherkapazitaet"])
    same(U.battery_capacity(wh), [(*k, len(kw), total(kw), total(kwh)) for k, (kw, kwh) in groups.items()])


def test_percentiles_of_lags_are_lags_that_occur(wh):
    groups = defaultdict(list)
    for _, u in ALL_UNITS:
        if u["Inbetriebnahmedatum"] and u["Registrierungsdatum"]:
            groups[u["Energietraeger"], u["Inbetriebnahmedatum"].year].append((u["Registrierungsdatum"] - u["Inbetriebnahmedatum"]).days)
    expected = []
    for key, lags in groups.items():
        lags.sort()
        at = [lags[math.ceil(len(lags) * p / 100) - 1] for p in (25, 50, 75, 90)]
        expected.append((*key, len(lags), sum(x < 0 for x in lags), lags[0], *at, lags[-1], sum(lags) / len(lags)))
    same(U.lag_distribution(wh), expected)


def test_points_and_units_do_not_multiply(wh):
    expected = []
    for at in {p["LokationMaStRNummer"] for p in TABLES["Netzanschlusspunkt"]} - {None}:
        limits = [p["MaximaleEinspeiseleistung"] for p in TABLES["Netzanschlusspunkt"] if p["LokationMaStRNummer"] == at and p["NochInPlanung"] is not True]
        units = [u["Nettonennleistung"] for _, u in ALL_UNITS if u["LokationMaStRNummer"] == at and u["Inbetriebnahmedatum"] and not u["DatumEndgueltigeStilllegung"]]
        if limits:
            allowed, installed = None if None in limits else total(limits), total(units) or 0.0
            expected.append((at, len(limits), allowed, len(units), installed, None if allowed is None else allowed - installed))
    same(U.location_headroom(wh), expected)


def test_links_name_the_sides_that_state_them(wh):
    by_unit = {(u["EinheitMastrNummer"], (u.get(c) or "").strip()) for t, u in ALL_UNITS for c in U.PARTNER_COLUMNS if c in FIELDS[t]}
    by_partner = {(x.strip(), next(iter(r.values()))) for t in OTHERS for r in TABLES[t] for x in (r.get(U.UNIT_LIST) or "").split(",")}
    stated = {p for p in by_unit | by_partner if all(p)}
    same(U.stated_links(wh), [(*p, p in by_unit, p in by_partner) for p in stated])


def test_positions_fall_back_to_ever_larger_areas(wh):
    located = [u for _, u in ALL_UNITS if 5.8 <= (u["Laengengrad"] or 0) <= 15.1 and 47.2 <= (u["Breitengrad"] or 0) <= 55.1]
    areas = {"location": lambda u: u["LokationMaStRNummer"], "municipality": lambda u: u["Gemeindeschluessel"], "district": lambda u: u["Gemeindeschluessel"] and u["Gemeindeschluessel"][:5], "state": lambda u: u["Bundesland"]}
    got = {(r.table, r.EinheitMastrNummer): r for r in U.located_units(wh).collect()}
    assert len(got) == len(ALL_UNITS)
    for t, u in ALL_UNITS:
        basis, same_area = "own" if u in located else "none", [u]
        for name, area in areas.items() if basis == "none" else ():
            if area(u) is not None and (same_area := [o for o in located if area(o) == area(u)]):
                basis = name
                break
        r = got[t, u["EinheitMastrNummer"]]
        assert r.basis == basis
        if basis != "none":
            assert r.longitude == pytest.approx(sum(o["Laengengrad"] for o in same_area) / len(same_area), abs=1e-5)
            assert r.latitude == pytest.approx(sum(o["Breitengrad"] for o in same_area) / len(same_area), abs=1e-5)


def test_directory_has_every_unit_once(wh):
    labels, firms = {r["Id"]: r["Wert"] for r in TABLES["Katalogwert"]}, {r["MastrNummer"]: r["Firmenname"] for r in TABLES["Marktakteur"]}
    expected = []
    for t, u in ALL_UNITS:
        place = ("Town", 500) if u["Gemeindeschluessel"] == "01001000" else (None, None)
        codes = (labels.get(u[c]) for c in ("Energietraeger", "EinheitBetriebsstatus", "Bundesland"))
        expected.append((t, u["EinheitMastrNummer"], *codes, firms.get(u["AnlagenbetreiberMastrNummer"]), *place, None, " a ", "7" if "Hausnummer" in FIELDS[t] else None, u["Inbetriebnahmedatum"]))
    same(U.resolved_units(wh).drop("Laengengrad", "Breitengrad", "Nettonennleistung"), expected)


def test_nearest_turbine_however_far(wh):
    def metres(a, b):
        (x, y), (v, w) = ((math.radians(u["Laengengrad"]), math.radians(u["Breitengrad"])) for u in (a, b))
        h = math.sin((w - y) / 2) ** 2 + math.cos(y) * math.cos(w) * math.sin((v - x) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))

    turbines = {u["EinheitMastrNummer"]: u for u in TABLES["EinheitWind"] if u["Laengengrad"] is not None and u["Breitengrad"] is not None}
    got = {r.EinheitMastrNummer: r for r in U.turbine_spacing(wh).collect()}
    assert set(got) == set(turbines)
    for number, u in turbines.items():
        r = got[number]
        nearest = min(metres(u, o) for n, o in turbines.items() if n != number)
        assert r.nearest != number and r.distance_m == pytest.approx(nearest, abs=1)
        assert r.distance_m == pytest.approx(metres(u, turbines[r.nearest]), abs=1)
        assert r.rotor_diameters == (pytest.approx(r.distance_m / 100) if u["Rotordurchmesser"] else None)


def test_references_without_a_parent(wh):
    parents = {"AnlagenbetreiberMastrNummer": "Marktakteur", "LokationMaStRNummer": "Lokation", "EegMaStRNummer": "AnlageEegWind"}
    keys = {c: {next(iter(r.values())) for r in TABLES[t]} for c, t in parents.items()}
    expected = [(t, u["EinheitMastrNummer"], c, u[c]) for t, u in ALL_UNITS for c in parents if u[c] is not None and u[c] not in keys[c]]
    same(orphans(wh, list(GENERATING_UNIT_TABLES), UNIT_REFERENCES), expected)
