"""License scan: ordered signature rules, gated by keywords and resolved by priority."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from . import license_rules
from .license_rules import PHRASES, Rule, all_rules
from .storage import read_table

ship_by_value(__name__)
ship_by_value(license_rules.__name__)

#: Letters, digits and all bytes of non-ASCII characters stay, in lower case; the rest parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
#: How sure a detection of each priority makes a license.
CONFIDENCE = {4: 1.0, 3: 0.9, 2: 0.7, 1: 0.2}

FOUND = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int32()), ("phrase", pa.bool_())])
FOUND_SQL = "array<struct<label:string,start:bigint,end:bigint,priority:int,phrase:boolean>>"


class Scanner:
    """Finds the rules' licenses in normalized words.  The first ``phrases`` rules are
    reported at every place; the others give way to what contains them."""

    def __init__(self, rules: list[Rule], phrases: int):
        self.rules = [(r.label, r.priority, re.compile(f"(?<= )(?:{r.pattern})(?= )".encode()), i < phrases) for i, r in enumerate(rules)]
        self.gates = defaultdict(list)
        for i, r in enumerate(rules):
            for word in r.keywords:
                self.gates[word.encode()].append(i)
        self.keywords = frozenset(self.gates)

    def scan(self, words: list[bytes]) -> list[tuple[str, int, int, int, bool]]:
        """``(label, first word, word after the last, priority, phrase)`` of each license, in text order."""
        present = self.keywords.intersection(words)
        if not present:
            return []
        text = b" " + b" ".join(words) + b" "
        starts = None
        found = []
        for i in sorted({i for word in present for i in self.gates[word]}):
            label, priority, pattern, phrase = self.rules[i]
            for m in pattern.finditer(text):
                starts = starts or list(accumulate((len(w) + 1 for w in words), initial=1))
                found.append((label, bisect_left(starts, m.start()), bisect_left(starts, m.end() + 1), priority, phrase))
        return resolve(found)


def resolve(found: list[tuple[str, int, int, int, bool]]) -> list[tuple[str, int, int, int, bool]]:
    """Leave out each detection that lies within another of the same or a higher priority;
    of equal places the higher priority stays, then the first label.  Phrases always stay.

    From left to right, a detection lies within an earlier one exactly if one of them ends
    no sooner, so the furthest end of each priority is all that has to be kept."""
    furthest: dict[int, int] = {}
    kept = []
    for d in sorted(found, key=lambda d: (d[1], -d[2], -d[3], not d[4], d[0])):
        _, _, end, priority, phrase = d
        if phrase or all(p < priority or e < end for p, e in furthest.items()):
            kept.append(d)
        furthest[priority] = max(end, furthest.get(priority, 0))
    return kept


def with_licenses(docs: DataFrame, rules: list[Rule] | None = None, phrases: int = len(PHRASES)) -> DataFrame:
    """``docs`` with each text replaced by ``n_words`` and ``licenses``, its detections.

    Null texts count as empty; they and texts without a license have no detections.  Whole
    texts are read, however long.  Repeated rows stay, and an empty table gives an empty
    result.  A column of ``docs`` named like one of the two results is replaced.
    """
    rules = all_rules() if rules is None else rules
    rest = [f for f in docs.schema.fields if f.name not in ("text", "n_words", "licenses")]
    names = [*(f.name for f in rest), "n_words", "licenses"]

    def scan(batches):
        scanner = Scanner(rules, phrases)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts, found = [], []
            for t in texts:
                words = (t.as_py() or b"").translate(WORD_BYTES).split()
                counts.append(len(words))
                found.append([dict(zip(("label", "start", "end", "priority", "phrase"), d)) for d in scanner.scan(words)])
            own = [pa.array(counts, pa.int64()), pa.array(found, pa.list_(FOUND))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *own], names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "n_words bigint", f"licenses {FOUND_SQL}"])
    kept = docs.select(*(F.col(f"`{f.name}`") for f in rest), F.col("text").cast("string").cast("binary").alias("text"))
    return kept.mapInArrow(scan, schema)


def _labels(found: str) -> F.Column:
    return F.expr(f"array_join(array_sort(array_distinct(transform({found}, x -> x.label))), ',')")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document: labels, places of the phrases, and how sure the
    surest of the detections is."""
    scanned = with_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    sure = F.expr("CASE " + " ".join(f"WHEN exists(licenses, x -> x.priority = {p}) THEN {c}D" for p, c in CONFIDENCE.items()) + " ELSE 0D END")
    return scanned.withColumn("_phrases", F.expr("filter(licenses, x -> x.phrase)")).select(
        "doc_id",
        "n_words",
        F.size("_phrases").cast("long").alias("n_base"),
        F.expr("array_min(transform(_phrases, x -> x.start))").alias("first_word"),
        F.expr("array_max(transform(_phrases, x -> x.start))").alias("last_word"),
        _labels("_phrases").alias("base_labels"),
        _labels("licenses").alias("labels"),
        sure.alias("score"),
    )
