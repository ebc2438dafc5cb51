"""Ranked search, hash trees and source mixes against plain versions, on small made-up texts with odd rows."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from sparkfit.llm import lexical_search, manifest, mixing, queries

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, size int, term string"
ITEMS = "item_id long, text string, doc_id string"


def _made_up_documents(n=70):
    """Few words in many documents, with copies, repeated rows and ids, missing values and one very long text."""
    rng = random.Random(3)
    words = [a + b for a in "bdkmß" for b in ("a", "EI", "o", "ü", "7")]
    texts = [" ".join(rng.choices(words, weights=range(1, 26), k=rng.randint(1, 40))) for _ in range(n)]
    texts += texts[:9] + [None, "", " \n!", "x-y x_y", " ".join(rng.choices(words, k=20_000))]
    rows = [(i * 7 % 101, f"s{i % 4}" if i % 9 else None, ("en", "de", None, "", "éé")[min(i % 6, 4)], len(t or "") if i % 8 else None, t)
            for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (rows[6][0], "s1", "en", 3, "bEI da"), (None, None, None, None, None), (None, "s0", "en", 2, "BA ba")]
    rows += [(200, "lonely", "xx", 6, "ba 7 ba")]
    return [(*r, "extra", 1, "extra") for r in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("made-up")
    spark.createDataFrame(_made_up_documents(), DOCS).repartition(3).write.parquet(str(path / "documents.parquet"))
    items = [(1, "ba BA da. unheard", "x"), (2, "kEI7 ß7, ma; mü bo", "x"), (3, None, "x"), (4, "?!", "x"), (5, "unheard", "x"), (2, "ßa", "x"),
             (1, "ba BA da. unheard", "x"), (None, "x y", "x"), (6, "ba da ka ma ßa bei dei kei mei ßei bo do ko mo", "x")]
    spark.createDataFrame(items, ITEMS).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain_search(docs, items, k=10):
    counts = [(d, collections.Counter(_terms(t))) for d, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for doc, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -s) for rank, (s, missing, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("batch_terms", [10**6, 4])
def test_search_ranks_as_scoring_every_document_does(spark, folder, monkeypatch, batch_terms):
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", batch_terms)
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted(map(tuple, queries.benchmark_search(spark, folder).collect()), key=str)
    assert got == _plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert lexical_search.ranked_documents(docs.where("false"), items, "item_id").count() == 0
    assert lexical_search.ranked_documents(docs, items.where("false"), "item_id").count() == 0


def test_search_over_many_runs_of_documents(spark):
    # made-up texts: enough documents that intervals are split and later runs are pruned by earlier ones
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(60)], k=rng.randint(3, 30)))) for i in range(1_500)]
    items = [(i, " ".join(rng.sample(words, 12))) for i in range(15)]
    got = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                          spark.createDataFrame(items, "item_id long, text string"), "item_id", 7)
    assert sorted(map(tuple, got.collect()), key=str) == _plain_search(docs, items, 7)


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _plain_tree(leaves):
    """The root, and for each leaf its siblings from the lowest level on as (is left, sibling)."""
    paths, level = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    hashes = list(leaves)
    while len(hashes) > 1:
        for i, own in enumerate(level):
            other = hashes[i ^ 1] if i ^ 1 < len(hashes) else None
            for leaf in own:
                paths[leaf].append((i % 2 == 0, other))
        hashes = [_hash(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
        level = [sum(level[i:i + 2], []) for i in range(0, len(level), 2)]
    return hashes[0], paths


def _plain_manifest(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    record = lambda r, more=0: _hash(*map(value, (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text)))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.lang].append((r.doc_id is None, r.doc_id or 0, record(r), r))
    trees = {}
    for lang, members in groups.items():
        members.sort(key=lambda m: m[:3])
        trees[lang] = (members, *_plain_tree([m[2] for m in members]))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root, upper = _plain_tree([trees[x][1] for x in order])
    for lang, above in zip(order, upper):
        members, subroot, paths = trees[lang]
        for (_, _, leaf, r), path in zip(members, paths):
            path = path + above
            own = record(r, 1) if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0 else leaf
            for left, other in path:
                own = _hash(own, other or "") if left else _hash(other, own)
            yield r.doc_id, leaf, subroot, root, _hash(*[o for _, o in path if o]), own, own == root


@pytest.mark.parametrize("block_levels", [10, 2])
def test_manifest_equals_a_tree_built_level_by_level(spark, folder, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    got = queries.document_manifest(spark, folder).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(_plain_manifest(rows.collect()))
    assert {r.verified for r in got} == {True, False}
    leaf = rows.select("doc_id", "lang", F.lit("ab").alias("leaf"))
    assert manifest.manifest(leaf.where("false"), "lang", "doc_id", "leaf").count() == 0


def test_source_mix_meets_its_targets(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    totals = collections.Counter()
    for r in rows:
        totals[r.source] += size(r.text)
    names = sorted(totals, key=lambda s: (s is None, s))
    targets = dict(zip(names, mixing.target_sizes([totals[n] for n in names], [(5, 2, 1)[i % 3] for i in range(len(names))],
                                                  1.5 * sum(totals.values()))))
    assert math.isclose(sum(targets.values()), 1.5 * sum(totals.values()))
    got = queries.source_mix(spark, folder).collect()
    assert sorted(map(str, ((r.doc_id, r.size) for r in got))) == sorted(map(str, ((r.doc_id, size(r.text)) for r in rows)))
    taken = collections.Counter()
    source = {(totals[n], round(targets[n], 6)): n for n in names}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.source_size, round(r.target, 6)]] += r.taken
    assert all(abs(taken[n] - targets[n]) <= 1 for n in names)
    assert sorted(map(tuple, queries.source_mix(spark, folder).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_targets_stop_at_twice_the_size():
    assert mixing.target_sizes([10, 100, 100, 0], [5, 2, 1, 1], 210) == pytest.approx([20, 380 / 3, 190 / 3, 0])
    assert mixing.target_sizes([], [], 0) == []


def test_overlapping_sources_share_their_documents(spark):
    # made-up documents: those of both a and b can serve either; c asks for more than it has
    member = {0: ["a"], 1: ["a", "b"], 2: ["b"], 3: ["c", "c"], 4: [], 5: None, 6: [None]}
    docs = spark.createDataFrame([(i, 5 + i % 3, member[i % 7]) for i in range(140)], "doc_id long, words int, sources array<string>")
    weigh = lambda names: {4: [6, 6, 1, 1]}[len(names)]
    got = mixing.mix(docs, F.col("sources"), F.col("words"), weigh, share=0.9).collect()
    assert len(got) == 140 and all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert all(r.taken == 0 for r in got if not r.sources)
    targets = {s.name: s.target for r in got for s in r.sources}
    assert abs(sum(r.taken for r in got) - sum(targets.values())) <= len(targets)
    assert mixing.mix(docs.where("false"), F.col("sources"), F.col("words"), lambda names: []).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_flow_is_the_largest_with_the_fewest_repeats(seed):
    rng = random.Random(seed)
    supplies = [rng.randint(0, 4) for _ in range(3)]
    members = [sorted(rng.sample(range(3), rng.randint(0, 3))) for _ in supplies]
    demands = [rng.randint(0, 6) for _ in range(3)]
    best = (0, 0)
    for given in itertools.product(*(range(2 * s + 1) for s in supplies)):
        # By Hall's theorem, these amounts can be placed if no group of sets asks more of its sources than they take.
        groups = itertools.product((0, 1), repeat=3)
        if all(sum(g for g, on in zip(given, group) if on) <= sum(demands[s] for s in {s for m, on in zip(members, group) if on for s in m})
               for group in groups):
            best = max(best, (sum(given), -sum(max(0, g - s) for g, s in zip(given, supplies))))
    got = mixing.cheapest_flow(supplies, members, demands)
    assert (sum(got), -sum(max(0, g - s) for g, s in zip(got, supplies))) == best


@pytest.mark.parametrize("table", ["documents"])
def test_given_tables(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    got = sorted(map(tuple, queries.benchmark_search(spark, folder).collect()), key=str)
    assert got == _plain_search([(r.doc_id, r.text) for r in rows.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert collections.Counter(map(tuple, queries.document_manifest(spark, folder).collect())) == collections.Counter(_plain_manifest(rows.collect()))
