"""Headline analytics over the stored sf0.01 register, each compared with a
plain-Python computation over the stored unit tables read one by one."""

import datetime as dt
from collections import defaultdict

import pytest

from gridledger.plans import analytics as A
from gridledger.plans.warehouse import warehouse_for
from gridledger.spec import GENERATING_UNIT_TABLES


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def units(spark, sf):
    """Every stored unit as a dict, with its table name; absent columns are None."""
    wh = warehouse_for(spark, sf)
    out = []
    for t in GENERATING_UNIT_TABLES:
        for r in wh.table(t).collect():
            d = r.asDict()
            d["table"] = t
            out.append(d)
    return out


def num(x):
    return None if x is None else float(x)


def add(a, b):
    """SQL sum: NULLs are skipped, all-NULL stays NULL."""
    if b is None:
        return a
    return b if a is None else a + b


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b)))


def test_capacity_by_state_carrier(spark, sf, units):
    brute = defaultdict(lambda: [0, None, None])
    for u in units:
        g = brute[(u.get("Bundesland"), u.get("Energietraeger"))]
        g[0] += 1
        g[1] = add(g[1], num(u.get("Bruttoleistung")))
        g[2] = add(g[2], num(u.get("Nettonennleistung")))
    got = {(r.Bundesland, r.Energietraeger): (r.units, r.gross_kw, r.net_kw)
           for r in A.capacity_by_state_carrier(spark, sf).collect()}
    assert got.keys() == brute.keys()
    for k, (n, g, net) in brute.items():
        assert got[k][0] == n and close(got[k][1], g) and close(got[k][2], net)


def monthly(units):
    m = defaultdict(lambda: [0, None])
    for u in units:
        d = u.get("Inbetriebnahmedatum")
        if d is not None:
            g = m[(dt.date(d.year, d.month, 1), u.get("Energietraeger"))]
            g[0] += 1
            g[1] = add(g[1], num(u.get("Nettonennleistung")))
    return m


def test_monthly_and_cumulative(spark, sf, units):
    m = monthly(units)
    got = {(r.month, r.Energietraeger): (r.units, r.net_kw) for r in A.monthly_commissioning(spark, sf).collect()}
    assert got.keys() == m.keys()
    assert all(got[k][0] == v[0] and close(got[k][1], v[1]) for k, v in m.items())
    running, brute = defaultdict(lambda: [0, None]), {}
    for (month, carrier) in sorted(m, key=lambda k: (repr(k[1]), k[0])):
        acc = running[carrier]
        acc[0] += m[(month, carrier)][0]
        acc[1] = add(acc[1], m[(month, carrier)][1])
        brute[(carrier, month)] = tuple(acc)
    cum = {(r.Energietraeger, r.month): (r.cum_units, r.cum_net_kw) for r in A.cumulative_capacity(spark, sf).collect()}
    assert cum.keys() == brute.keys()
    assert all(cum[k][0] == v[0] and close(cum[k][1], v[1]) for k, v in brute.items())


def test_top_operators_by_state(spark, sf, units):
    sums = defaultdict(lambda: None)
    seen = set()
    for u in units:
        s, o = u.get("Bundesland"), u.get("AnlagenbetreiberMastrNummer")
        if s is not None and o is not None:
            seen.add((s, o))
            sums[(s, o)] = add(sums[(s, o)], num(u.get("Nettonennleistung")))
    per_state = defaultdict(list)
    for (s, o) in seen:
        if sums[(s, o)] is not None:
            per_state[s].append((-sums[(s, o)], o))
    brute = {(s, i + 1): o for s, xs in per_state.items() for i, (_, o) in enumerate(sorted(xs)[:10])}
    got = {(r.Bundesland, r.rank): r.AnlagenbetreiberMastrNummer for r in A.top_operators_by_state(spark, sf).collect()}
    assert got == brute


def test_operator_portfolio(spark, sf, units):
    wh = warehouse_for(spark, sf)
    names = {r.MastrNummer: r.Firmenname for r in wh.table("Marktakteur").select("MastrNummer", "Firmenname").collect()}
    brute = defaultdict(lambda: [0, None, set()])
    for u in units:
        o = u.get("AnlagenbetreiberMastrNummer")
        if o is not None:
            g = brute[o]
            g[0] += 1
            g[1] = add(g[1], num(u.get("Nettonennleistung")))
            if u.get("Energietraeger") is not None:
                g[2].add(u.get("Energietraeger"))
    got = {r.AnlagenbetreiberMastrNummer: r for r in A.operator_portfolio(spark, sf).collect()}
    assert got.keys() == brute.keys()
    for o, (n, net, carriers) in brute.items():
        r = got[o]
        assert (r.units, r.carriers, r.Firmenname) == (n, len(carriers), names.get(o)) and close(r.net_kw, net)


def test_decommissioning_by_year(spark, sf, units):
    brute = defaultdict(lambda: [0, None])
    for u in units:
        d = u.get("DatumEndgueltigeStilllegung")
        if d is not None:
            g = brute[(d.year, u.get("Energietraeger"))]
            g[0] += 1
            g[1] = add(g[1], num(u.get("Nettonennleistung")))
    got = {(r.year, r.Energietraeger): (r.units, r.net_kw) for r in A.decommissioning_by_year(spark, sf).collect()}
    assert got.keys() == brute.keys()
    assert all(got[k][0] == v[0] and close(got[k][1], v[1]) for k, v in brute.items())


def test_coordinate_outliers(spark, sf, units):
    brute = set()
    for u in units:
        lon, lat = num(u.get("Laengengrad")), num(u.get("Breitengrad"))
        if lon is None or lat is None:
            brute.add((u["table"], u["EinheitMastrNummer"], "missing"))
        elif not (A.LON_MIN <= lon <= A.LON_MAX and A.LAT_MIN <= lat <= A.LAT_MAX):
            brute.add((u["table"], u["EinheitMastrNummer"], "outside"))
    got = {(r.table, r.EinheitMastrNummer, r.reason) for r in A.coordinate_outliers(spark, sf).collect()}
    assert got == brute


def test_per_capita_and_unmatched_keys(spark, sf, units):
    wh = warehouse_for(spark, sf)
    census = {r.AGS: r for r in wh.census().collect()}
    per_key = defaultdict(lambda: [0, None])
    for u in units:
        k = u.get("Gemeindeschluessel")
        if k is not None:
            per_key[k][0] += 1
            per_key[k][1] = add(per_key[k][1], num(u.get("Nettonennleistung")))
    got = {r.AGS: r for r in A.capacity_per_capita(spark, sf).collect()}
    assert got.keys() == per_key.keys() & census.keys()
    for k, r in got.items():
        n, kw = per_key[k]
        people = census[k].AnzahlPersonen
        assert (r.units, r.AnzahlPersonen, r.Gemeinde) == (n, people, census[k].Gemeinde) and close(r.net_kw, kw)
        assert close(r.kw_per_person, None if not people or kw is None else kw / people)
    unmatched = {r.Gemeindeschluessel: r.units for r in A.unmatched_municipality_keys(spark, sf).collect()}
    assert unmatched == {k: v[0] for k, v in per_key.items() if k not in census}


def test_decode_status_labels(spark, sf, units):
    wh = warehouse_for(spark, sf)
    labels = {r.Id: r.Wert for r in wh.table("Katalogwert").select("Id", "Wert").collect()}
    counts = defaultdict(int)
    for u in units:
        counts[u.get("EinheitBetriebsstatus")] += 1
    got = {r.code: (r.label, r.units) for r in A.decode_status_labels(spark, sf).collect()}
    assert got == {c: (labels.get(c), n) for c, n in counts.items()}


def test_capacity_quantiles_within_rank_error(spark, sf, units):
    acc = 10000
    per = defaultdict(list)
    for u in units:
        if u.get("Energietraeger") is not None and u.get("Nettonennleistung") is not None:
            per[u["Energietraeger"]].append(num(u["Nettonennleistung"]))
    got = {r.Energietraeger: r for r in A.approx_capacity_quantiles(spark, sf, accuracy=acc).collect()}
    assert got.keys() == per.keys()
    for c, xs in per.items():
        xs.sort()
        n = len(xs)
        assert got[c].n == n
        for p, v in ((0.25, got[c].p25), (0.5, got[c].p50), (0.75, got[c].p75), (0.99, got[c].p99)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i + 1 - p * n) for i in ranks) <= n / acc + 1
