"""License detections against a plain search, on texts made up for the tests."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from gridledger.llm.license_rules import PHRASES, Rule, all_rules
from gridledger.llm.licenses import WORD_BYTES, Scanner, document_licenses, resolve, with_licenses

NOTICES = ["Released under the MIT License.", "Apache License, Version 2.0", "(CC BY-NC 4.0)", "GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"]


@pytest.mark.parametrize("rule", [r for r in all_rules()], ids=lambda r: f"{r.label}-{r.pattern[:30]}")
def test_every_match_of_a_rule_holds_one_of_its_keywords(rule):
    @settings(max_examples=8, deadline=None, database=None, suppress_health_check=list(HealthCheck))
    @given(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
    def check(text):
        assert set(rule.keywords) & set(text.split())

    check()


def test_containment_follows_its_definition():
    draw = random.Random(3)
    for _ in range(300):
        found = []
        for i in range(draw.randrange(12)):
            start = draw.randrange(12)
            found.append((f"label{i}", start, start + draw.randint(1, 6), draw.randint(1, 4), draw.random() < 0.2))

        def rank(d):
            return (d[1] - d[2], -d[3], not d[4], d[0])

        def gives_way(d):
            return not d[4] and any(e is not d and e[1] <= d[1] and e[2] >= d[2] and e[3] >= d[3] and rank(e) < rank(d) for e in found)

        assert sorted(resolve(found)) == sorted(d for d in found if not gives_way(d))


def test_places_and_labels_of_documents(spark, tmp_path):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    draw = random.Random(8)
    texts = [None, "", " \n", "mit Lizenz, für İstanbul", "under the MIT license under the mit-license", "x" * 5000]
    texts += ["\n".join(draw.choice([*NOTICES, "plain ünïcode words", "12 34"]) for _ in range(draw.randint(1, 40))) for _ in range(60)]
    rows = [(i // 2 if i < 4 else i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        w = words(text)
        at = sorted((i, r.label) for r in PHRASES for i in range(len(w)) if w[i : i + len(r.pattern.split())] == r.pattern.split())
        starts = [i for i, _ in at]
        expected.append((doc_id, len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))))
    got = document_licenses(spark, str(tmp_path)).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:6]) for r in got)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_a_version_replaces_the_bare_name():
    scanner = Scanner(all_rules(), len(PHRASES))
    labels = [{d[0] for d in scanner.scan(n.encode().translate(WORD_BYTES).split())} for n in NOTICES]
    assert labels == [{"mit"}, {"apache-2"}, {"cc-by-nc"}, {"gpl-3"}, {"gpl-3"}]


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", 1, "MIT License", "b")], "start string, n_words int, text string, `odd name` string")
    row = with_licenses(docs).first()
    assert (row.start, row["odd name"], row.n_words, row.licenses[0].label) == ("a", "b", 2, "mit")
    assert with_licenses(docs.limit(0)).count() == 0
    assert with_licenses(docs, [Rule("own", 1, ("license",), "license")], 0).first().licenses[0].label == "own"
