"""Distances between sources against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gridledger.llm import divergence


def expected(rows, least, top):
    """By the definition: smoothed shares of each term, and their differences summed up."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for (lang, source), counts in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        same = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(counts), shares(sum(same.values(), Counter()))
        pairs = [(sum(abs(p[t] - o[t]) for t in kept), s) for s, o in ((s, shares(c)) for s, c in same.items() if s != source)]
        terms = [(p[t] - q[t], t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            yield from ((lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:limit]))


def made_up(n):
    draw = random.Random(n)
    words = [f"{a}{b}" for a in ("Ta", "ri", "MO", "shé", "日本", "öl") for b in "abcdefghijklmnopqrstuvwxyz"]
    for i in range(n):
        source = draw.choice(["hot", "hot", "s1", "s2", None, "é"])
        text = " ".join(draw.choice(words[: draw.choice([5, 40, 156])]) for _ in range(draw.randrange(60))) + draw.choice(["", "1x-y_z", "\x00\x1c"])
        yield draw.choice([text, text, text, None, ""]), draw.choice(["en", "en", "de", None]), source
    yield "", "lone", "s"
    yield "1 2", "none", "a"
    yield None, "none", "b"


@pytest.mark.parametrize("numbered, held", [(1 << 12, 1 << 19), (40, 20)])
def test_distances_and_terms_equal_plain_counting(spark, monkeypatch, numbered, held):
    monkeypatch.setattr(divergence, "NUMBERED_TERMS", numbered)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = list(made_up(600))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    got = divergence.source_divergence(docs, 12, 7).collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows, 12, 7))
    assert len(got) == len(set(got)) > 50


def test_counts_beyond_64_bits_stay_exact(spark):
    row = spark.range(1).select(divergence.share("4000000000000L", "7000000000001L", "3L").alias("p")).first()
    assert row.p == 1 + 10**9 * (4 * 10**12 + 5) // (7 * 10**12 + 16)


def test_empty_table(spark):
    docs = spark.createDataFrame([("a", "en", "s")], "text string, lang string, source string").limit(0)
    assert divergence.source_divergence(docs).count() == 0
