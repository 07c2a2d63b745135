"""The dataset manifest against a plain tree, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from gridledger.llm import merkle

ROW = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)))


def tree(digests):
    """The root, and each leaf's siblings before and after it on every level."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 8])))
        level = [h(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(r, r[1]), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    low = {g: tree([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order}
    root, above = tree([low[g][0] for g in order])
    for g, upper in zip(order, above):
        for (_, _, digest, r), path in zip(sorted(groups[g], key=lambda x: x[:3]), low[g][1]):
            path = path + upper
            changed = r[0] is not None and crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None
            folded = leaf(r, re.sub("[A-Z]", lambda m: m[0].lower(), r[1])) if changed else digest
            for before, after in path:
                folded = h(before, folded, after)
            yield (r[0], digest, low[g][0], root, h(*(b + a for b, a in path)), folded, folded == root)


def rows(n, langs):
    draw = random.Random(n)
    for i in range(n):
        text = draw.choice([None, "", "Übung A", "lower", "Mixed Case ÄÖ", "x" * 50])
        yield (draw.choice([i, i, 7]), text, draw.choice(langs), draw.choice([None, "", "s"]), draw.choice([None, i]))


# A fanout of 8 and stretches of 64 leaves put several stretches above each other.
@pytest.mark.parametrize("levels", [1, 2, 4])
@pytest.mark.parametrize("n, langs", [(1, ["en"]), (9, ["en"]), (700, ["en", "en", "en", None, "", "é", "z"]), (90, [f"l{i}" for i in range(80)])])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels, n, langs):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "STRETCH", 8**levels)
    made = [*rows(n, langs), *([(None, "no Id", None, None, None)] * 2 if n > 9 else [])]
    spark.createDataFrame(made, ROW).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter(manifest(made))


def test_other_columns_keep_their_values(spark):
    frame = spark.createDataFrame([(i, "g", f"{i:064}", i * 2, "r", "b") for i in range(20)], "at int, tree string, digest string, size int, root string, place string")
    got = merkle.with_proofs(frame, "tree", "at", "digest").collect()
    assert {(r["at"], r.tree, r.digest, r.size, r.place) for r in got} == {(i, "g", f"{i:064}", i * 2, "b") for i in range(20)}
    assert merkle.with_proofs(frame.limit(0), "tree", "at", "digest").count() == 0
