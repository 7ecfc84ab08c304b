"""Filter audit, importance resampling and fingerprint groups against brute-force versions.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash

from editflow.llm import filter_audit, resampling, similar_fingerprints
from editflow.llm.spans import Buffer, Words

# ``component``, ``failed``, ``place`` and ``rank`` are extra columns with names the operators use themselves.
DOCS = "doc_id long, text string, source string, component string, failed int, place string, rank int"
LABELS = "doc_id long, quality int, toxic int"
SPACE = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "re", "lin", "so", "mek"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


TEXTS = [
    None, "", " ", "a", "A b", "a\n\na  b\t", "\x1c\x85 y", "é🙂 X", "50% & more", "SHOUTED WORDS " * 30, "word " * 60,
    *[prose(i, 30 + 10 * i) for i in range(12)], *[prose(3, 60)] * 5, prose(1, 5000),
    *[edited(prose(90, 400), i, i % 5) for i in range(40)], "x" * 3000, "same text here", "same text here",
]
ROWS = [(i, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(TEXTS)]


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", 7, "y", 1) for row in rows], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def as_tuples(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_hashes_of_stretches_equal_the_library():
    rng = random.Random(5)
    data = rng.randbytes(900)
    starts = np.array([rng.randrange(500) for _ in range(2000)])
    ends = starts + np.array([rng.choice([0, 1, 3, 4, 7, 8, 12, 31, 32, 33, 63, 64, 100, 399]) for _ in starts])
    for seed in (0, 42):
        expected = [xxhash.xxh64_intdigest(data[a:b], seed=seed) for a, b in zip(starts, ends)]
        assert Buffer(data).hashes(starts, ends, seed).tolist() == expected
    assert Buffer(data).checksums(starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_runs_whose_hashes_collide_stay_apart(monkeypatch):
    monkeypatch.setattr(Buffer, "hashes", lambda self, starts, ends, seed=0: np.full(len(starts), 3, np.uint64))
    words = Words([b"one two one", b"two three two one"], resampling.WORD_BYTES)
    table = resampling.RunTable(words.buffer, words.starts, words.ends)
    names = [words.buffer.data[a:b] for a, b in zip(words.starts, words.ends)]
    assert dict(zip(names, table.counts[table.slots].tolist())) == {b"one": 3, b"two": 3, b"three": 1}
    assert all(table.buckets[slot] == zlib.crc32(name) % resampling.BUCKETS for slot, name in zip(table.slots, names))


def audited(rows, labels):
    """The audit by applying the filters in every order."""
    first, marks, parts, found = {}, defaultdict(lambda: (False, False)), defaultdict(list), []
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, quality, toxic in labels:
        marks[doc_id] = (marks[doc_id][0] or quality == 1, marks[doc_id][1] or toxic == 1)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(SPACE, text)
        failures = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(set(text) & set("#$%&*|")),
            "E": first[text] < doc_id,
        }
        parts[source or ""].append(("".join(k for k, failed in failures.items() if failed), *marks[doc_id]))
    for part, members in parts.items():
        total, steps = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = members
            for i, letter in enumerate(order):
                gone, left = [m for m in left if letter in m[0]], [m for m in left if letter not in m[0]]
                total[letter] += len(gone)
                failing = sum(letter in m[0] for m in members)
                alone = sum(m[0] == letter for m in members)
                steps.append((part, order, i + 1, len(left), len(gone), failing - len(gone), alone,
                              sum(m[1] for m in gone), sum(m[2] for m in gone)))
        found += [(*step, total[step[1][step[2] - 1]]) for step in steps]
    return sorted(found, key=repr)


def test_filter_audit_equals_filtering_in_every_order(spark):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, len(ROWS), 3)] + [(3, None, 1), (3, 1, None), (None, 1, 1)]
    got = filter_audit.audit_filters(spark, documents(spark, ROWS), spark.createDataFrame(labels, LABELS))
    assert as_tuples(got) == audited(ROWS, labels)


def test_repeated_rows_are_no_copies_of_each_other(spark):
    rows = [(1, "one", "web"), (1, "one", "web"), (None, "one", "web"), (2, "one", "web")]
    got = filter_audit.audit_filters(spark, documents(spark, rows), spark.createDataFrame([], LABELS))
    step = got.where("filter_order = 'EABCD' and step = 1").first()
    assert (step["kept"], step["removed"], step["shapley"]) == (3, 1, 60)


def resampled(rows, target):
    """The draw with dictionaries instead of tables."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in found]

    corpus, wanted = Counter(), Counter()
    for _, text, _ in rows:
        corpus.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    result, scores = [], []
    for doc_id, text, _ in rows:
        n_words, buckets = runs(text)
        noise = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, buckets))
        score = weight + math.floor(-1000 * math.log(-math.log(noise)))
        result.append((doc_id, len(buckets), weight, score))
        if n_words >= 20:
            scores.append((-score, doc_id))
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(scores)[: 5 * len(scores) // 100])}
    return sorted(((*row, ranks.get(row[0])) for row in result), key=repr)


@pytest.mark.parametrize("target", [["So so RELIN, relin!", None, prose(4, 50)], []])
def test_resampling_equals_brute_force(spark, target):
    got = resampling.resample(spark, documents(spark, ROWS), spark.createDataFrame([(t,) for t in target], "text string"))
    assert as_tuples(got) == resampled(ROWS, target)


def test_runs_across_tables_and_texts(spark, monkeypatch):
    words = Words([(text or "").encode() for text in TEXTS], resampling.WORD_BYTES)
    whole = sum(np.bincount(table.buckets, table.counts, 10_000) for table, _ in resampling.run_tables(words))
    monkeypatch.setattr(resampling, "TABLE_WORDS", 7)
    cut = sum(np.bincount(table.buckets, table.counts, 10_000) for table, _ in resampling.run_tables(words))
    assert (whole == cut).all()


def test_ranks_run_over_all_tasks(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as score").repartition(5)
    ranked = resampling.with_rank(spark, rows, 990, [rows["score"].desc(), rows["id"]]).toPandas()
    ranked = ranked.sort_values(["score", "id"], ascending=[False, True])
    assert ranked["rank"].tolist()[:990] == list(range(1, 991)) and ranked["rank"][990:].isna().all()


def grouped(rows):
    """Fingerprints bit by bit, all pairs compared."""
    def fingerprint(text):
        words = re.findall(SPACE, lower(text))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    signs = {doc_id: fingerprint(text) for doc_id, text, _ in rows}
    component = {doc_id: doc_id for doc_id in signs}
    changed = True
    while changed:
        changed = False
        for one in signs:
            for other in signs:
                if (signs[one] ^ signs[other]).bit_count() <= 3 and component[one] < component[other]:
                    component[other], changed = component[one], True
    return sorted(((d, f"{signs[d]:016x}", component[d]) for d in signs), key=repr)


def test_fingerprint_groups_equal_brute_force(spark):
    got = as_tuples(similar_fingerprints.group_by_fingerprint(spark, documents(spark, ROWS)))
    assert got == grouped(ROWS)
    assert len({row[2] for row in got}) < len({row[1] for row in got})  # some different fingerprints are linked


def test_no_link_within_three_bits_is_lost(spark):
    """Chains and crowds of made-up fingerprints, at and just beyond the limit."""
    rng = random.Random(8)
    flip = lambda value, n: value ^ sum(1 << b for b in rng.sample(range(64), n))
    values = set()
    for _ in range(20):
        value = rng.getrandbits(64)
        for i in range(30):
            values.add(value)
            value = flip(value, 3 + i % 2)
    crowd = rng.getrandbits(64)
    values |= {flip(crowd, rng.randint(1, 6)) for _ in range(200)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = similar_fingerprints.close_pairs(spark, spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links.collect():
        assert ((a ^ b) % 2**64).bit_count() <= 3
        parent[root(a)] = root(b)
    assert all(
        root(a) == root(b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3
    )


def test_empty_tables_and_missing_ids(spark):
    none, labels = documents(spark, []), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(spark, none, labels).count() == 0
    assert resampling.resample(spark, none, none).count() == 0
    assert similar_fingerprints.group_by_fingerprint(spark, none).count() == 0
    unnamed = documents(spark, [(None, prose(1, 40), None), (None, prose(1, 40), None), (5, prose(1, 40), None)])
    assert resampling.resample(spark, unnamed, unnamed).count() == 3
    assert {row.component_id for row in similar_fingerprints.group_by_fingerprint(spark, unnamed).collect()} == {5}
