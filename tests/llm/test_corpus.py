"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import collections
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from sparkfit.llm import (archives, byte_pairs, decontamination, jaccard_join, language, packing, perspectives, quality,
                          sketches, toxicity)
from sparkfit.llm.components import connected_components
from sparkfit.llm.samples import rows_where, score_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _made_up_texts(n=60):
    """Random words with exact copies, near copies, short, empty, null and one very long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(n)]
    for i in range(0, 20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += texts[:5] + ["", None, "one", "One", "a b c", " \n\t ", "x " * 30, "it's <|endoftext|> 'tis 12٣!!\n\n  ok"]
    texts.append(" ".join(word() for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = _made_up_texts()
    rows = [(i * 3, t, "en", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _empty(docs):
    return docs.where("false")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_token_counts_are_those_of_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in byte_pairs.token_counts(docs, TOKENIZER).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in _texts(docs).items()}
    assert byte_pairs.token_counts(_empty(docs), TOKENIZER).count() == 0


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(packing.token_pieces(docs, TOKENIZER)).collect()
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in _texts(docs).items():
        ids = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert ids == library.encode(text, add_special_tokens=False).ids + [0]
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack(packing.token_pieces(_empty(docs), TOKENIZER)).count() == 0


def test_packing_shuffles_token_ids_at_most_once(spark, capsys):
    pieces = packing.token_pieces(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"), TOKENIZER)
    packing.pack(pieces).explain("formatted")
    plan = capsys.readouterr().out
    exchanges = [part for part in plan.split("\n\n") if "Exchange" in part.split("\n")[0] and "Input" in part]
    assert exchanges and sum("tokens#" in part for part in exchanges) <= 1


@pytest.mark.parametrize("n", [0, 1, 50, 2_000])
def test_patterns_cover_the_demand(n):
    demand = np.bincount(np.random.default_rng(n).integers(1, 65, n), minlength=65)[1:]
    made = np.zeros_like(demand)
    for pattern, times in packing.cutting_patterns(demand):
        assert sum(size * count for size, count in pattern.items()) <= 64
        for size, count in pattern.items():
            made[size - 1] += count * times
    assert (made == demand).all()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10)] + [(20, i) for i in range(21, 30)] + [(40, 40)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 11)} | {i: 20 for i in range(21, 30)}


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for i, text in _texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_documents(_empty(docs)).count() == 0


def test_benchmark_hits_match_a_search_for_every_window(spark, docs):
    texts = _texts(docs)
    long = next(t for t in texts.values() if len(t) > 10_000).split()
    items = [(1, " ".join(long[5000:5014])), (2, " ".join(long[100:109]) + " unheard"), (3, "a B c"), (4, ""), (5, None),
             (6, "x"), (6, "x"), (7, " ".join(long[5008:5030]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[k:k + 10])].add(str(item))
    for r in decontamination.benchmark_hits(docs, benchmark).collect():
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (own := windows.get(tuple(words[k:k + size]))):
                    hit |= set(range(k, k + size))
                    found |= own
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(texts)


def test_pipeline_removes_rows_whatever_their_ids(spark, tmp_path):
    # made-up documents: copies with one id or none, and an id that a clean and a contaminated text share
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (2, "leak"), (None, "leaked"), (None, "d"), (4, "e"), (3, "e")]
    docs = spark.createDataFrame([(i, text(t), 7) for i, t in rows], "doc_id long, text string, row long").repartition(3)
    spark.createDataFrame([(1, text("leak")), (2, text("leaked"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "row"]
    assert {r["row"] for r in docs.collect()} == {7}
    got = collections.Counter((r.doc_id, r.text) for r in docs.collect())
    assert got == collections.Counter((i, text(t)) for i, t in [(1, "a"), (None, "b"), (2, "c"), (None, "d"), (3, "e")])


def test_rows_that_share_an_id_are_searched_apart(spark):
    # made-up texts: one of two rows with the same id, or none, repeats the benchmark
    leak = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, leak), (1, "clean text"), (None, leak), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, leak)], "item_id long, text string")
    got = collections.Counter((r.doc_id, r.n_words, r.n_hit) for r in decontamination.benchmark_hits(docs, benchmark).collect())
    assert got == collections.Counter([(1, 12, 12), (1, 2, 0), (None, 12, 12), (None, 0, 0)])


def test_sketches_estimate_overlap_and_merge(spark, docs):
    words = [f"w{i}" for i in range(3_000)]
    pair = spark.createDataFrame([(" ".join(words[:2_000]), " ".join(words[1_000:])), ("", None)], "a string, b string")
    pair = sketches.with_sketch(sketches.with_sketch(pair, "a", "x"), "b", "y")
    from pyspark.sql import functions as F

    x, y = F.col("x"), F.col("y")
    row, empty = pair.select(sketches.resemblance(x, y), sketches.containment(x, y), sketches.distinct_shingles(x)).collect()
    assert abs(row[0] - 1 / 3) < 0.15 and abs(row[1] - 1 / 2) < 0.2 and abs(row[2] - 1_996) < 600
    assert tuple(empty) == (1.0, 1.0, 0.0)
    texts = _texts(docs)
    order = sorted(texts, reverse=True)
    following = {r.doc_id: r.next_text for r in sketches.with_next(docs).collect()}
    assert following == {i: texts[order[(k + 1) % len(order)]] for k, i in enumerate(order)}
    assert sketches.with_next(_empty(docs)).count() == 0


def test_perspectives_mark_what_each_speaker_said(spark):
    # made-up turns, with a null text, a null role and a repeated row
    turns = [(1, 0, "system", "Rules."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
             (2, None, None, "Who?"), (3, 0, "system", "Alone")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r.conv_id, r.speaker): [r.text[s.start:s.start + s.length] for s in r.learn] for r in rows}
    end = "<|im_end|>"
    assert said == {(1, "ann"): ["Hi" + end, "Bye" + end, "Bye" + end], (1, "bob"): [end], (2, "unknown"): ["Who?" + end]}
    assert "user name=bob" in next(r.text for r in rows if r.speaker == "ann")


@pytest.mark.parametrize("n_turns,first", [(255, 0), (256, 0), (257, 0), (600, 0), (300, 130)])
def test_parts_of_a_long_dialogue_join_to_the_whole(spark, monkeypatch, n_turns, first):
    # made-up turns: ann speaks early only, system turns lie in between, and one dialogue has no id
    who = lambda i: "system" if i % 50 == 0 else "ann" if i < 20 and i % 3 == 0 else "bob"
    turns = [(c, first + i, who(i), f"{i}") for c in (1, None) for i in range(n_turns)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    parts = perspectives.rotate_perspectives(turns).orderBy("part").collect()
    monkeypatch.setattr(perspectives, "PART_TURNS", 10_000)
    whole = perspectives.rotate_perspectives(turns).collect()
    assert len(whole) == 4 and (len(parts) > 4) == (first + n_turns > 256)
    said = lambda rows: [r.text[s.start:s.start + s.length] for r in rows for s in r.learn]
    for r in whole:
        own = [p for p in parts if (p.conv_id, p.speaker) == (r.conv_id, r.speaker)]
        assert "".join(p.text for p in own) == r.text and sum(p.n_turns for p in own) == r.n_turns == n_turns
        assert said(own) == said([r]) == [f"{i}<|im_end|>" for i in range(n_turns) if who(i) == r.speaker]


def test_archives_survive_the_round_trip(spark, tmp_path):
    # made-up archives of both versions, with an empty payload, a repeated one and one that is no valid text
    payloads = [b"<p>one</p>", b"", b"\xff\xfe\r\n\r\nWARC/1.1", b"<p>one</p>", b""]
    for version, extra in ((1, ""), (2, " 200 - - 0 x.arc")):
        about = f"{version} 0 test\nfields\n".encode()
        data = b"filedesc://x.arc 0.0.0.0 20260101 text/plain %d\n%s\n" % (len(about), about)
        for i, p in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(p), p)
            data += f"http://a.invalid/a b/{version}{i} 192.0.2.1 20260102030405 text/html{extra} {len(block)}\n".encode() + block + b"\n"
        (tmp_path / f"{version}.arc").write_bytes(data)
    records = archives.with_revisits(archives.read_arc(spark, str(tmp_path / "*.arc")), "url")
    archives.write_warc(records, str(tmp_path / "warc"))
    got = {r.url[-2:]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == 10
    for name, r in got.items():
        payload = payloads[int(name[1])]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.payload_digest(payload))
        assert (r.type == "response") == (name in ("10", "11", "12"))
        assert r.type == "response" or payloads[int(r.refers_to_url[-1])] == payload
    with pytest.raises(ValueError):
        list(archives.arc_records(b"http://a 1.1.1.1 2026 text/html 99\nshort"))


def _labelled(spark):
    """Made-up texts: shouting is of low quality, a made-up insult is toxic, endings tell the language."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        lang = ("en", "de", "fr", "es")[i % 4]
        ending = {"en": "ing", "de": "ung", "fr": "eau", "es": "ado"}[lang]
        words = ["".join(rng.choice("bdklmnrst") for _ in range(3)) + ending for _ in range(40)]
        low, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            words[rng.randrange(40)] = "zvorpil" + rng.choice("aeiou")
        text = " ".join(words) + "."
        rows.append((i, text.upper() + "!!" if low else text, lang, int(not low), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_classifiers_hold_on_texts_they_were_not_fitted_on(spark):
    rows = _labelled(spark)
    learn, held = rows.where("doc_id % 7 > 1"), rows.where("doc_id % 7 <= 1").toPandas()
    import pyarrow as pa

    texts = pa.array(held["text"])
    assert ((quality.fit_quality(learn, learn)(texts) >= 0.5) == (held["quality"] == 1)).mean() > 0.95
    model = toxicity.fit_toxicity(learn, learn)
    plain = held["quality"] == 1
    assert ((model(texts) >= toxicity.THRESHOLD) == (held["toxic"] == 1))[plain].mean() > 0.9
    speech = language.fit_languages(learn)
    assert (speech(texts)["lang_pred"] == held["lang"]).mean() > 0.95
    odd = spark.createDataFrame([(1, None, None), (None, "", "x"), (3, "12 !!", "y"), (3, "wort " * 20_000, "z")],
                                "doc_id long, text string, score string")
    assert sorted(r.lang_pred for r in language.predict_languages(odd, speech).collect())[1:] == ["und"] * 3
    scores = [r.score for r in score_rows(odd, lambda c: {"score": model(c)}, "score double").collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert rows_where(odd, lambda c: model(c) >= 0).columns == odd.columns
    assert score_rows(odd.where("false"), lambda c: {"score": model(c)}, "score double").count() == 0


def test_components_of_two_thousand_texts_match_all_pairs(spark):
    # made-up texts: a passage that a third of them share, clusters of near copies that chain, and exact copies
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3_000)]
    passage, texts = rng.sample(words, 30), []
    while len(texts) < 2_000:
        own = rng.choices(words, k=rng.randint(8, 60))
        if rng.random() < 1 / 3:
            own = passage + own
        for _ in range(rng.choice((1, 1, 1, 2, 40))):
            texts.append(" ".join(own))
            if rng.random() < 0.8:
                own = [*own]
                own[rng.randrange(len(own))] = rng.choice(words)
    sets = [{tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} for t in map(str.split, texts)]
    holders = collections.defaultdict(list)
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].append(i)
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, s in enumerate(sets):
        for j, same in collections.Counter(j for shingle in s for j in holders[shingle] if j < i).items():
            if 100 * same >= 75 * (len(s) + len(sets[j]) - same) and find(i) != find(j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}
