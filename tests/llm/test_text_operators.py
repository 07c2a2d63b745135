"""Each operator against a brute-force version, on small texts made up for the tests."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gridledger.llm import bpe, chat, decontamination, line_dedup, neighbours, repeats, sharding, simhash, storage, toxicity

ODD = [(90, None), (91, ""), (92, " \n\t"), (93, "one"), (93, "one"), (94, "x" * 3000)]


def prose(seed, n):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "shé", "lun", "ek", "os"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def test_byte_pair_encoding_equals_the_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, (1, "It's  ΑΣ <|endoftext|> don't 12\x1cé €😀!!"), (2, prose(1, 300))]
    got = {(r.doc_id, r.n_tokens, r.ids, r.decoded) for r in bpe.encode_and_decode(documents(texts), path).collect()}
    expected = set()
    for i, text in texts:
        e = library.encode(text or "", add_special_tokens=False)
        expected.add((i, len(e.ids), " ".join(map(str, e.ids)), library.decode(e.ids, skip_special_tokens=False)))
    assert got == expected


def test_encoding_takes_little_memory_beside_the_texts():
    import tracemalloc

    import pyarrow as pa

    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        encoder = bpe.PrefixEncoder(f.read())
    texts = pa.RecordBatch.from_pydict({"text": [prose(n % 7, 50) + " it" * 5000 for n in range(300)]})
    tracemalloc.start()
    tokens = sum(sum(b.column("n_tokens").to_pylist()) for b in bpe._encoder_scan(encoder, bpe._as_is, ["n_tokens", "ids", "decoded"])(iter([texts])))
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()
    assert tokens > 300 * 5050


def test_simhash_groups_equal_all_pairs(documents):
    base = prose(2, 400).split()
    copies = [(i, " ".join(base[: i * 5] + ["changed"] + base[i * 5 + 1 :])) for i in range(30)]
    texts = [*ODD, *copies, *((100 + i, prose(i + 50, 30)) for i in range(20))]

    def code(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [(i, code(t)) for i, t in texts]
    group = {i: i for i, _ in codes}
    for _ in codes:
        for i, a in codes:
            group[i] = min(group[j] for j, b in codes if (a ^ b).bit_count() <= 2 or i == j)
    got = {(r.doc_id, r.code % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    assert got == {(i, c, group[i]) for i, c in codes}


def test_large_sets_link_like_pairs(spark, monkeypatch):
    draw = random.Random(4)
    codes = sorted({7 ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(63)) ^ (draw.random() < 0.2) * 0b111100 for _ in range(60)})
    codes = [c - (1 << 64) if c >> 63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    results = []
    for most in (64, 2):
        monkeypatch.setattr(simhash, "PAIRWISE_UP_TO", most)
        links = simhash.fingerprint_links(frame)
        results.append(sorted(map(tuple, simhash.connected_components(links).collect())))
    assert results[0] == results[1]


def test_repeated_strings_equal_brute_force(documents):
    shared, other = prose(5, 150), prose(6, 200)
    texts = [*ODD, (1, shared + prose(7, 80)), (2, prose(8, 50) + shared), (3, other), (4, other), (5, other[100:700] + "!" + other[702:]), (6, prose(9, 10))]
    raw = [(t or "").encode() for _, t in texts]
    seen = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    expected = Counter()
    for (doc_id, _), text in zip(texts, raw):
        gone = [False] * len(text)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = [True] * 400
        expected[doc_id, bytes(b for b, g in zip(text, gone) if not g), sum(gone)] += 1
    got = Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in repeats.without_repeats(documents(texts)).collect())
    assert got == expected


def test_lines_of_different_length_do_not_repeat(documents):
    # Made up for the test: each text has a line of dashes of another length, and no 400 bytes occur twice.
    words = " ".join(map(str, range(100, 140)))
    texts = [(n, words[:70] + "-" * n + words[-70:]) for n in range(300, 308)]
    got = {(r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in repeats.without_repeats(documents(texts)).collect()}
    assert got == {(i, t, 0) for i, t in texts}


def test_staging_leaves_no_shuffle_on_disk(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = blocks.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(storage.SHUFFLE_CLEANUP, None)
    rows = storage.staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark removes them in the background
        if left := shuffled() - before:
            time.sleep(0.2)
    assert not left and rows.count() == 7 and spark.conf.get(storage.SHUFFLE_CLEANUP, None) == setting


def test_benchmark_passages_with_edits(spark, documents):
    items = [prose(20, 40), prose(21, 30)]
    edited = items[0][:50] + "#" + items[0][52:]
    benchmark = spark.createDataFrame([(1, items[0]), (2, items[1]), (3, None), (4, "")], "item_id long, text string")
    docs = documents([*ODD, (1, prose(22, 50) + " " + edited), (2, items[1].upper().replace("É", "é")), (3, prose(23, 300))])
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()} == {3, 90, 91, 92, 93, 94}


def edited(text, n, draw):
    """``text`` with ``n`` replaced, missing or extra bytes."""
    for _ in range(n):
        at = draw.randrange(1, len(text) - 1)
        text = text[:at] + draw.choice([b"", b"#", b"#" + text[at : at + 1]]) + text[at + 1 :]
    return text


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` nearest to it."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        row, above = [i], row
        for j, y in enumerate(text, 1):
            row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
    return min(row)


def test_every_occurrence_of_an_item_is_found():
    draw = random.Random(24)
    for seed in range(60):
        item = prose(seed, 12).encode()[: draw.choice([12, 25, 40, 90])].strip()
        index = decontamination.Benchmark([(1, item)])
        budget = decontamination.edit_budget(len(item))
        parts, starts = [], []
        for _ in range(draw.randint(1, 4)):
            parts.append(b"|" * draw.randint(1, 9))
            starts.append(sum(map(len, parts)))
            parts.append(edited(item, draw.randint(0, budget), draw))
        found = sorted(start for _, start, _, _ in index.matches(b"".join(parts) + b"|"))
        assert len(found) == len(starts) and all(abs(a - b) <= budget for a, b in zip(found, starts))
        text = edited(item, draw.randint(0, 2 * budget + 2), draw)
        fewest = fewest_edits(item, text)
        assert [m[3] for m in index.matches(text)] == [fewest] * (fewest <= budget)


def test_short_items_match_whole_words():
    index = decontamination.Benchmark([(1, b"no"), (2, b" \n "), (3, b"-")])
    assert index.matches("I know. No, não; no-no".encode()) == [(1, 8, 10, 0), (1, 18, 20, 0), (1, 21, 23, 0), (3, 20, 21, 0)]


def test_ruled_lines_take_bounded_memory():
    import tracemalloc

    index = decontamination.Benchmark([(1, b"-" * 400), (2, prose(25, 60).encode())])
    tracemalloc.start()
    found = index.matches(b"-" * 1_000_000)
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    starts = [m[1] for m in found]
    assert starts[0] == 0 and starts[-1] > 999_200 and {m[3] for m in found} == {0}
    assert all(200 <= b - a < 400 for a, b in zip(starts, starts[1:]))


def test_lines_within_two_edits_are_linked(documents):
    line = prose(30, 20)
    variants = [line, line[:10] + "#" + line[11:], line + "ab", line[:5] + line[7:], "##" + line[3:], prose(31, 20)]
    docs = documents([*ODD, *((i, "short\n" + v) for i, v in enumerate(variants))])

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        return row[-1]

    expected = Counter(d for i, a in enumerate(variants) for b in variants[:i] if (d := edits(a, b)) <= 2)
    assert Counter(r.edits for r in line_dedup.line_links(line_dedup.document_lines(docs)).collect()) == expected
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept[0] == "short\n" + line and kept[5] == variants[5] and 1 not in kept and kept[93] == "one" and 90 in kept


def test_short_lines_are_grouped(documents):
    line = prose(32, 20)[:40].replace(" ", "-")
    docs = documents([(1, "Yes\n" + line), (2, "Yet\n\n \t\nno"), (3, "no\nYes\n" + line[1:])])
    classes = {(r.doc_id, r.line_no): (r.class_doc, r.class_line, r.n_links) for r in line_dedup.line_classes(docs).collect()}
    assert classes == {(1, 0): (1, 0, 1), (1, 1): (1, 1, 1), (2, 0): (1, 0, 1), (2, 3): (2, 3, 0), (3, 0): (2, 3, 0), (3, 1): (1, 0, 1), (3, 2): (1, 1, 1)}
    # An edit makes "Yet" another word, which stays.
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == {1: "Yes\n" + line, 2: "Yet\n\n \t\nno"}


def test_documents_with_text_of_their_own_stay(documents):
    opener = prose(33, 20)
    texts = [(1, opener + "\nFirst"), (2, opener + "\nSecond"), (3, opener + "\nFirst"), (4, "Second\nFirst"), (None, opener + "\nThird"), (2, "Fourth\n" + opener)]
    kept = Counter((r.doc_id, r.text) for r in line_dedup.without_repeated_lines(documents(texts[:4])).collect())
    assert kept == Counter([(1, texts[0][1]), (2, "Second"), (3, texts[0][1])])
    kept = Counter(r.text.replace(opener, "").strip() for r in line_dedup.without_repeated_lines(documents(texts)).collect())
    assert kept == Counter(["First", "First", "Second", "Third", "Fourth"])


def test_rows_without_an_id_of_their_own(spark, documents):
    # "grubnak" and "vexolurt" are invented insults.
    clean, other, bad = prose(40, 60), prose(41, 60), prose(42, 60) + " grubnak " + prose(43, 3) + " vexolurt"
    docs = documents([(None, clean), (None, clean), (7, other), (7, other), (None, bad), (7, bad)])
    assert Counter((r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()) == Counter([(None, clean), (7, other), (7, bad)])
    benchmark = spark.createDataFrame([(1, bad)], "item_id long, text string")
    rest = Counter([(None, clean), (None, clean), (7, other), (7, other)])
    assert Counter((r.doc_id, r.text) for r in decontamination.without_contaminated(docs, benchmark).collect()) == rest
    known = documents([(100 + i, prose(i, 60) + (" grubnak " + prose(i + 900, 3) + " vexolurt" if i % 4 == 0 else "")) for i in range(300)])
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    left = toxicity.without_toxic(docs.unionByName(known), labels).where("doc_id is null or doc_id = 7").collect()
    assert Counter((r.doc_id, r.text) for r in left) == rest


def test_shards_are_even_and_whole(documents):
    docs = documents([*ODD, *((i % 7, "same") for i in range(200))])
    rows = sharding.sharded(docs, F.lit(100_000), 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r._shard].append(r._slot)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_neighbours_reach_nine_in_ten(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 16))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id].add(r.vec_id)
    found = 0
    for q in range(0, 600, 50):
        apart = ((vectors - vectors[q]) ** 2).sum(1)
        apart[q] = np.inf
        found += len(got[q] & set(np.argsort(apart)[:10].tolist()))
    assert set(got) == set(range(0, 600, 50)) and found >= 0.9 * 120


def test_neighbours_among_few_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 20)
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in (1, 2, 4)] * 100, "vec_id long, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [(1, 1, 2, 1.0), (1, 2, 4, 3.0)]


def test_toxic_words_are_learned(spark, documents):
    # "grubnak" and "vexolurt" are invented insults.
    texts = [(i, prose(i, 60) + (" grubnak " + prose(i + 900, 3) + " vexolurt " + prose(i + 500, 9) if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents([*texts, (990, None), (991, "")]), labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[990] == scores[991] < 0.5


def test_roles_without_markers(spark):
    # An invented chat; the third turn has lost its marker.
    lines = ["User: Where is it?", "AI: It is over there.", "And how far?", "AI: Not far.", "User: Thanks"]
    roles = ["user", "assistant", "user", "assistant", "user"]
    labelled = spark.createDataFrame([(x, r, True) for x, r in zip(lines, roles)] * 20, "line string, role string, is_first boolean")
    chats = spark.createDataFrame([(c, i, x) for c in (1, 2) for i, x in enumerate(lines)], "conv_id long, line_no long, line string")
    turns = chat.canonical_turns(chats, chat.fit(labelled)).orderBy("conv_id", "first_line").collect()
    assert [t.role for t in turns] == roles * 2 and turns[0].text == "Where is it?"
    assert turns[0].rendered == "<|user|>\nWhere is it?\n<|end|>"
    assert chat.canonical_turns(chats.limit(0), chat.fit(labelled)).count() == 0


def test_columns_of_the_user_stay(spark, documents):
    names = ["_text", "text_key", "_row", "row", "_copy", "copy", "lines", "_of", "whole", "runs", "_position", "_bucket", "stays", "a.b"]
    docs = documents([(1, "one\ntwo"), (2, "one\nthree"), (3, prose(60, 90))]).select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    benchmark = spark.createDataFrame([(1, "four")], "item_id long, text string")
    stages = [
        lambda d: decontamination.without_contaminated(d, benchmark), simhash.keep_one_per_group, line_dedup.without_repeated_lines,
        repeats.without_repeats, lambda d: sharding.sharded(d, F.lit(1), 2),
    ]
    for stage in stages:
        rows = stage(docs).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3] and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_empty_tables(documents):
    none = documents([(1, "a")]).limit(0)
    assert bpe.encode_and_decode(none, bpe.tokenizer_path()).count() == 0
    for run in (simhash.near_duplicate_groups, repeats.without_repeats, line_dedup.line_classes, line_dedup.without_repeated_lines):
        assert run(none).count() == 0
    assert sharding.shuffled(none, F.lit(1)).count() == 0
