"""Data-quality models over the stored sf0.001 register, each compared with a
plain-Python computation over the same stored rows."""

import re
from collections import Counter

import pytest

from gridledger.plans.modelling import LEGAL_FORMS, impute_energy_carrier, match_names, operator_name_matching
from gridledger.plans.warehouse import warehouse_for


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def sf(data_root, request):
    return f"{data_root}/{request.param}"


def mode_share(values):
    c = Counter(values)
    best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
    return best[0], best[1] / len(values)


def test_impute_energy_carrier_matches_group_modes(spark, sf):
    wh = warehouse_for(spark, sf)
    units = [tuple(r) for r in wh.units("EinheitMastrNummer", "Energietraeger", "Technologie").collect()]
    known_tech, known_table = {}, {}
    for table, _, carrier, tech in units:
        if carrier is not None:
            known_table.setdefault(table, []).append(carrier)
            if tech is not None:
                known_tech.setdefault((table, tech), []).append(carrier)
    brute = set()
    for table, unit, carrier, tech in units:
        if carrier is not None:
            continue
        if tech is not None and (table, tech) in known_tech:
            p, s = mode_share(known_tech[(table, tech)])
            brute.add((table, unit, p, round(s, 9), "table_technology"))
        elif table in known_table:
            p, s = mode_share(known_table[table])
            brute.add((table, unit, p, round(s, 9), "table"))
        else:
            brute.add((table, unit, None, None, None))
    got = {
        (r.table, r.EinheitMastrNummer, r.predicted_energietraeger,
         None if r.confidence is None else round(r.confidence, 9), r.basis)
        for r in impute_energy_carrier(spark, sf).collect()
    }
    assert got == brute


def py_normalized(name):
    s = name.lower()
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"), ("&", " und ")):
        s = s.replace(a, b)
    words = [w for w in re.sub(r"[^a-z0-9]+", " ", s).strip().split(" ") if w and w not in LEGAL_FORMS]
    return " ".join(sorted(set(words)))


def test_operator_name_matching_matches_python_grouping(spark, sf):
    wh = warehouse_for(spark, sf)
    actors = [tuple(r) for r in wh.table("Marktakteur").select("MastrNummer", "Firmenname").collect()]
    groups = {}
    for nr, name in actors:
        if name is not None and py_normalized(name):
            groups.setdefault(py_normalized(name), []).append((nr, name))
    brute = {
        (nr, name, key, min(m[0] for m in members), len(members))
        for key, members in groups.items() if len(members) > 1
        for nr, name in members
    }
    got = {tuple(r) for r in operator_name_matching(spark, sf).collect()}
    assert got == brute


# Made-up company names: spelling variants, legal forms, umlauts, NULL and empty names.
NAMES = [
    ("A1", "Müller Energie GmbH"),
    ("A2", "Mueller Energie"),
    ("A3", "ENERGIE MÜLLER GmbH & Co. KG"),
    ("A4", "Sonnenpark Nord AG"),
    ("A5", "sonnenpark-nord"),
    ("A6", "Windkraft Süd"),
    ("A7", None),
    ("A8", "GmbH"),
    ("A9", "GmbH & Co KG"),
    ("A0", "Windkraft Süd"),
]


def _brute_groups(actors):
    groups = {}
    for nr, name in actors:
        if name is not None and py_normalized(name):
            groups.setdefault(py_normalized(name), []).append((nr, name))
    return {
        (nr, name, key, min(m[0] for m in members), len(members))
        for key, members in groups.items() if len(members) > 1
        for nr, name in members
    }


def test_match_names_on_made_up_actors(spark):
    got = {tuple(r) for r in match_names(spark.createDataFrame(NAMES, "MastrNummer string, Firmenname string")).collect()}
    assert got == _brute_groups(NAMES)
    by_group = {}
    for nr, _, _, g, _ in got:
        by_group.setdefault(g, set()).add(nr)
    # 'und' is dropped like a legal form, so the '& Co. KG' variant joins the Müller group.
    assert sorted(by_group.values(), key=min) == [{"A0", "A6"}, {"A1", "A2", "A3"}, {"A4", "A5"}]


def test_dotted_legal_forms_are_dropped(spark):
    # Made-up names.
    names = ["Windfreunde e.V.", "Windfreunde e. V.", "Windfreunde G.m.b.H.", "Windfreunde"]
    frame = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "MastrNummer string, Firmenname string")
    assert {(r.name_key, r.group_size) for r in match_names(frame).collect()} == {("windfreunde", 4)}
