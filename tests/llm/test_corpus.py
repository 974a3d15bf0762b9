"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditlens.llm import exact_dedup, jaccard_join, language_model, licenses, packing, quality, segmentation, sharding, substring_dedup, token_counts
from auditlens.llm.components import components

ODD = ["", None, " ", "  \n\t ", "a", "one two", "\n\n a  b \r\n", "日本語 のテキスト 🙂", "it's we'll, don't. <s> <|endoftext|>  x", "▁ ▁a", "w" * 300]


def made_up(n, seed, words=60, vocabulary=400):
    chance = random.Random(seed)
    known = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(chance.choice(known) for _ in range(words)) + "." for _ in range(n)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus():
    texts = [*ODD, *made_up(40, 1)]
    return [*enumerate(texts), (None, texts[20]), (None, None), (3, texts[20]), (3, texts[3]), (99, "the end " * 5000)]


def test_token_counts_equal_the_library(stored, corpus, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = token_counts.with_token_counts(stored(corpus), file, limit=50).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t in corpus)


def test_best_spellings_are_the_best_of_all(tokenizers):
    model = segmentation.pieces(f"{tokenizers}/piece_bpe_32k.model")
    for word in (" there", " aé", " 🙂b", "xyz"):
        every = []
        for cuts in product((False, True), repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in model.found or len(p) == 1 for p in parts):
                every.append(sum(model.found[p][1] if p in model.found else model.byte_score * len(p.encode()) for p in parts))
        assert np.allclose([s for s, _ in model.best(word, 5)], sorted(every, reverse=True)[:5])


def test_spellings_of_texts_are_ordered_and_decode(stored, corpus, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = stored(corpus)
    for r in docs.select("text", segmentation.best_ids("text", file, 4).alias("best")).collect():
        scores = [b.score for b in r.best]
        assert scores == sorted(scores, reverse=True) and len({tuple(b.ids) for b in r.best}) == len(r.best)
        assert all(library.decode(b.ids) == (r.text or "").replace("▁", " ") for b in r.best)
    ranked = segmentation.ranked_spellings(docs, file)
    assert ranked.where("NOT restored").isEmpty() and ranked.where("place = 0").count() == len(corpus)


def test_ranked_spellings_have_their_ids(stored, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    docs = stored([(0, "two words"), (1, "Größe 😀"), (2, None)])
    texts = {0: "two words", 1: "Größe 😀", 2: ""}
    rows = segmentation.ranked_spellings(docs, file).withColumn("text", segmentation.decoded("ids", file)).collect()
    assert {r.doc_id for r in rows} == set(texts) and len({(r.doc_id, *r.ids) for r in rows}) == len(rows)
    for r in rows:
        assert r.text == texts[r.doc_id] and len(r.ids) == r.n_tokens and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32


def test_choices_of_spellings_match_brute_force():
    losses = [[0, 0.5, 0.9], [0], [0, 0.3, 2.0], [0, 0.3]]
    every = sorted(sum(c) for c in product(*losses))
    assert np.allclose([loss for loss, _ in segmentation.combined(losses, 4)], every[:4])


def test_packing_places_every_token(stored, corpus, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    encoder = Tokenizer.from_file(file)
    rows = packing.pack_documents(stored(corpus), file, most=64, block=50).collect()
    whole = Counter()
    for i, t in corpus:
        ids = [*encoder.encode(t or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            whole[i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == whole
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= 1.03 * math.ceil(sum(r.length for r in rows) / 64) + 1


def test_many_new_words_are_encoded_in_parts(tokenizers, monkeypatch):
    file = f"{tokenizers}/byte_bpe_50k.json"
    encoder, sizes = packing.Encoder(file), []
    whole = encoder.tokenizer
    monkeypatch.setattr(packing, "AT_ONCE", 7)
    encoder.tokenizer = type("Counted", (), {"encode": lambda _, t, **k: (sizes.append(len(t.split())), whole.encode(t, **k))[1]})()
    words = [" " + w for w in sorted(set(made_up(1, 91, words=60)[0].split()))]
    flat, begins, ends = encoder.ids(pa.array(words))
    assert [flat[a:b].tolist() for a, b in zip(begins, ends)] == [whole.encode(w, add_special_tokens=False).ids for w in words]
    assert max(sizes) <= 7


def test_children_use_every_document_once():
    chance = random.Random(5)
    supply = Counter(chance.randint(1, 60) for _ in range(200))
    parents = [packing.evolve(supply, [], 64, seed, children=0, size=1) for seed in (1, 2)]
    child = packing.child(*parents, supply, 64, chance)
    assert Counter(n for s in child for n in s) == supply and max(map(sum, child)) <= 64


def test_quality_counts(spark):
    run = "a b c d e f g h"
    texts = [*ODD, f"{run} x {run} y #|\nsame line\nsame line\n \n \nSame line", "a " * 12]
    got = quality._measures(pa.array([t or "" for t in texts]), np.zeros(quality.BUCKETS)).to_pylist()
    for t, m in zip(texts, got):
        words, lines = words_of(t), [x for x in (t or "").split("\n") if words_of(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        expected = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered)
        assert tuple(m.values())[:5] == expected, t


def test_quality_verdicts_on_held_out_documents(spark, stored):
    good, poor = made_up(300, 2), made_up(60, 3, vocabulary=50)
    docs = stored([*enumerate(good + poor), (None, None), (None, good[0])])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(docs, labels).collect()}
    assert sum(kept[i] for i in range(200, 300)) >= 90 and sum(kept[i] for i in range(300, 360)) <= 3
    assert quality.without_poor_documents(docs, labels).columns == docs.columns
    assert quality.quality_verdicts(docs, labels.limit(0)).where("NOT base_failed AND NOT kept").isEmpty()


def test_a_few_wrong_labels_keep_the_score_rule(spark, stored):
    good, poor = made_up(600, 25), made_up(200, 26)
    docs = stored([*enumerate(good), *enumerate(poor, 600)])
    # Made-up labels: 12 poor documents are called good.
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(500), *range(600, 612)]] + [(i, 0, 0) for i in range(612, 700)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, labels).where("kept").collect()}
    assert len(kept & set(range(500, 600))) >= 98 and len(kept & set(range(700, 800))) <= 2


def test_every_labelled_document_counts(spark):
    labels = spark.range(50_000).selectExpr("id AS doc_id", "int(id % 2) AS quality", "0 AS toxic")
    assert quality.trusted_ids(labels).count() == quality.poor_ids(labels).count() == 25_000


def test_only_texts_of_labelled_documents_move(spark, stored):
    docs = stored([*((i, f"text {i}") for i in range(3000)), (7, "again"), (None, "no id")])
    ids = spark.createDataFrame([(i,) for i in range(0, 3000, 60)], "doc_id int")
    chosen = quality.likely_among(docs, ids)
    assert "Exchange" not in chosen._jdf.queryExecution().executedPlan().toString()
    found = {r.doc_id for r in chosen.collect()}
    assert set(range(0, 3000, 60)) <= found and len(found) <= 60


def test_the_threshold_has_the_fewest_errors(spark):
    chance = random.Random(81)
    rows = [(good, round(chance.gauss(0.3 if good else -0.2, 0.3), 2)) for good in [True] * 300 + [False] * 90]
    scores = sorted({s for _, s in rows})
    good, poor = ([s for g, s in rows if g == kind] for kind in (True, False))
    best = min(range(len(scores)), key=lambda i: sum(s < scores[i] for s in good) / 300 - sum(s < scores[i] for s in poor) / 90)
    frame = spark.createDataFrame(rows, "good boolean, score double")
    assert quality.dividing_score(frame, 300, 90) == (scores[max(best - 1, 0)] + scores[best]) / 2
    assert quality.lowest_but(frame.where("good"), 300, 0.01) == pytest.approx(np.quantile(good, 0.01))


def test_shards_grow_into_the_new_one_only(stored, corpus):
    rows = sharding.shard_documents(stored([*corpus, *((i, "x") for i in range(1000, 3000))])).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 16
    assert 60 < sum(r.grown_shard == 16 for r in rows) < 190
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows)[(1, 1, 0)] == 1


def test_weights_set_the_share_of_a_shard(spark):
    counts = spark.range(20000).groupBy(sharding.rendezvous_shard("id", [1, 3, 0]).alias("s")).count().collect()
    assert {r.s: round(r["count"] / 5000) for r in counts} == {0: 1, 1: 3}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.pmod(F.xxhash64(t), F.lit(5)).cast("string")])
def test_exact_groups(stored, corpus, digest):
    docs = stored(corpus)
    rows = exact_dedup.exact_duplicates(docs, digest).join(docs.select(F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position")).alias("locator"), "text"), "locator").collect()
    groups = defaultdict(list)
    for i, t in corpus:
        groups[t or ""].append(i)
    assert len(rows) == len(corpus) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        own = groups[r.text or ""]
        assert (r.group_size, r.keep_id) == (len(own), max((i for i in own if i is not None), default=None))
        assert not r.kept or r.doc_id == r.keep_id
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_state_is_kept_between_runs(spark, stored, workdir):
    for docs in (stored([(1, "a"), (2, "b")]), stored([(5, "a")])):
        found = exact_dedup.arrivals(docs).drop("text")
        found.write.mode("append").parquet(f"{workdir}/arrived")
        exact_dedup.remember(found, f"{workdir}/arrived", f"{workdir}/state")
    seen = {r.digest: (r.copies, r.kept.doc_id) for r in exact_dedup.remembered(spark, f"{workdir}/state").collect()}
    assert seen == {hashlib.sha256(t).hexdigest(): v for t, v in ((b"a", (2, 5)), (b"b", (1, 2)))}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_match_brute_force(stored, corpus, width, percent):
    chance, texts = random.Random(7), made_up(8, 8, words=80)
    copies = []
    for t in texts * 12:  # near copies by made-up changes of words
        words = t.split()
        for _ in range(chance.randint(0, 4)):
            words[chance.randrange(len(words))] = chance.choice("pqrst")
        copies.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate([t for _, t in corpus] + copies)]
    sets = {}
    for i, t in rows:
        w = words_of(lower(t))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = stored(rows)
    got = jaccard_join.document_components(docs, width, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(sets[i]), least[i]) for i in sorted(sets)]
    left = jaccard_join.without_near_duplicates(docs, width, percent)
    assert sorted(r.doc_id for r in left.collect()) == [i for i in sorted(sets) if least[i] == i]


def test_signatures_are_shared_by_similar_sizes_only():
    found = np.random.default_rng(2).integers(0, 1 << 63, 2, np.uint64)
    for n, percent in product(range(1, 3000, 7), (80, 90, 100)):
        own = jaccard_join.by_size(found, n, percent)
        for other in {n, -(-percent * n // 100), 100 * n // percent}:
            assert len(np.intersect1d(own, jaccard_join.by_size(found, other, percent))) >= 2
        assert not len(np.intersect1d(own, jaccard_join.by_size(found, 8 * n, percent)))


def test_frequent_shingles_still_bring_near_sets_together():
    chance, everything = np.random.default_rng(1), np.ones(1 << jaccard_join.COUNTERS, bool)
    for n, percent in product((9, 30, 63, 64, 129, 700), (80, 90)):
        a = np.unique(chance.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        gone = (100 - percent) * len(a) // 100
        b = np.sort(chance.permutation(a)[gone:])
        for frequent in (everything, ~everything, chance.random(len(everything)) < 0.7):
            shared = np.intersect1d(jaccard_join.signatures(a, frequent, percent), jaccard_join.signatures(b, frequent, percent))
            assert len(shared) or len(a) * percent // 100 > len(b)


def test_large_sets_have_few_signatures_and_a_common_passage_is_none():
    chance, rare = np.random.default_rng(4), np.zeros(1 << jaccard_join.COUNTERS, bool)
    passage = chance.integers(0, 1 << 63, 50, np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate([passage, chance.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)])) for n in (500,) * 39 + (20000,)]
    for percent in (80, 90):
        own = [jaccard_join.signatures(s, rare, percent) for s in sets]
        assert max(map(len, own)) < 100
        assert sum(len(np.intersect1d(a, b)) for a, b in combinations(own, 2)) < 40


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id a", "id + 1 b").unionByName(spark.sql("SELECT 1000L a, 900L b"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 301)}, 1000: 900}


def test_repeated_passages_go_and_the_rest_stays(stored):
    passage, own = made_up(1, 20, words=60)[0], made_up(6, 21, words=80, vocabulary=3000)
    docs = stored([(0, own[0]), (1, f"{own[1]} {passage} {own[2]}"), (2, f"é{own[3]} {passage} {own[4]}"), (3, None), (None, ""), (4, own[5]), (5, own[5])])
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got[0].text == own[0] and got[1].text.count(passage) == 1 and got[3].text is None and got[None].text == ""
    cut = got[2]
    assert len(cut.removed) == 1 and len(cut.text) < len(own[3]) + len(own[4]) + 100
    assert cut.text.startswith("é" + own[3]) and cut.text.endswith(own[4]) and set(cut.text.split()) <= set(f"é{own[3]} {passage} {own[4]}".split())
    assert got[4].text == own[5] and got[5].text == ""


def test_every_shared_run_of_words_goes_whole(stored):
    own, passages = made_up(160, 22, words=30, vocabulary=3000), made_up(40, 23, words=25, vocabulary=3000)
    rows = [(2 * i + k, f"{own[4 * i + 2 * k]} {p} {own[4 * i + 2 * k + 1]}") for i, p in enumerate(passages) for k in (0, 1)]
    rows += [(100, "again " * 60), (101, " ".join(passages[0].split()[:24]))]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(stored(rows)).collect()}
    for i in range(len(passages)):
        assert got[2 * i].text == rows[2 * i][1]
        assert got[2 * i + 1].text == f"{own[4 * i + 2]}  {own[4 * i + 3]}"
    assert got[100].text == rows[-2][1] and got[101].text == rows[-1][1]


def test_chunks_are_few_and_every_shared_run_has_one():
    own, shared = made_up(400, 71, words=40, vocabulary=3000), made_up(200, 72, words=25, vocabulary=3000)
    texts = [f"{own[2 * i + k]} {p} {own[2 * i + k]}" for i, p in enumerate(shared) for k in (0, 1)]
    cut = substring_dedup.chunks(pa.array([*texts, "again " * 5000]), substring_dedup.chunk_words(25))
    each = [set(cut.high[a:b].tolist()) for a, b in zip(cut.firsts, cut.firsts[1:])]
    assert all(each[2 * i] & each[2 * i + 1] for i in range(200))
    assert sum(map(len, each[:-1])) < (len(cut.words) - 5000) / 6 and cut.firsts[-1] - cut.firsts[-2] < 5000 / 12


def test_a_passage_that_goes_is_still_whole_elsewhere(stored):
    words = made_up(1, 31, words=400, vocabulary=5000)[0].split()
    rows = [(1, words[:25]), (2, words[:26]), (3, words[1:26]), (4, words[100:200]), (5, words[150:260]), (6, words[190:300]), (7, words[100:300]), (8, words[180:230])]
    rows += [(9, words[300:360] + words[0:60]), (10, words[330:400] + words[20:70]), (11, words[0:400])]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(stored([(i, " ".join(w)) for i, w in rows])).collect()}
    left = [f" {' '.join(r.text.split())} " for r in got.values()]
    for i, body in rows:
        old = " ".join(body).encode()
        for span in got[i].removed:
            gone = old[span.start : span.end].decode().split()
            # What goes as one range may be copied from several places; every 25 words of it are whole in one or cross such a seam.
            runs = [" ".join(gone[k : k + 25]) for k in range(len(gone) - 24)]
            assert runs and any(f" {run} " in text for run in runs[:1] for text in left) and any(f" {runs[-1]} " in text for text in left)
    assert {w for text in left for w in text.split()} == set(words)
    assert got[2].text.strip() == words[25] and got[3].text == " ".join(words[1:26])


def test_recall_of_shared_passages_against_a_comparison_of_all_runs(stored):
    own, shared = made_up(120, 41, words=90, vocabulary=900), made_up(30, 42, words=51, vocabulary=900)
    bodies = [f"{own[k]} {shared[k % 30]} {own[(k * 7 + 1) % 120] if k % 5 == 0 else ''}" for k in range(120)]
    got = {r.doc_id: r.text.split() for r in substring_dedup.remove_repeated_passages(stored(list(enumerate(bodies)))).collect()}
    seen, repeated, missed = set(), 0, 0
    for k, body in enumerate(bodies):
        words, after = body.split(), " ".join(got[k])
        runs = {" ".join(words[i : i + 25]) for i in range(len(words) - 24)}
        repeated += len(runs & seen)
        missed += sum(run in after for run in runs & seen)
        seen |= runs
    assert repeated > 1000 and missed / repeated < 0.02


def test_licences_are_found_despite_small_changes(stored):
    mit = licenses.TEMPLATES[3][1]
    changed = mit.replace("free of charge", "free of any charge").replace("\n", " ").upper()
    rows = [(1, f"Some code.\n# Released under the\n# MIT License.\nmore"), (2, f"intro {changed} outro"), (3, "the license is under the version"), (4, None), (5, "")]
    found = {(r.doc_id, r.license): r for r in licenses.licensed_passages(stored(rows)).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT")}
    assert found[2, "MIT"].coverage > 0.97 and (found[2, "MIT"].first_word, found[2, "MIT"].last_word) == (1, len(changed.split()))


def test_licences_and_versions_are_told_apart(stored):
    full = {name: " ".join(t.replace("{{", "").replace("}}", "").split()) for name, t in licenses.TEMPLATES if len(t) > 900}
    notices = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "LGPL-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    gap = full["GPL-2.0"].split()
    longer = " ".join([*gap[:900], *made_up(1, 24, words=40)[0].split(), *gap[900:]])
    rows = [*full.items(), *notices.items(), ("GPL-2.0", longer), (None, notices["GPL-2.0"].replace("version 2", "version 7"))]
    found = defaultdict(list)
    for r in licenses.licensed_passages(stored([(i, f"before {t} after") for i, (_, t) in enumerate(rows)])).collect():
        found[r.doc_id].append((r.license, r.coverage > 0.99, r.first_word, r.last_word))
    for i, (name, t) in enumerate(rows):
        assert found[i] == ([(name, True, 1, len(t.split()))] if name else []), name


def test_scores_match_a_plain_model(stored, corpus):
    docs = [(i, t) for i, t in corpus if i != 99]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 if i is not None else False for i, _ in docs}
    known, contexts = Counter(), [defaultdict(Counter) for _ in range(language_model.ORDER + 1)]

    def read(t):
        return b"\n" * language_model.ORDER + " ".join(words_of(lower(t))).encode() + b"\n"

    for i, t in docs:
        if not held[i]:
            known.update([*words_of(lower(t)), None])
            s = read(t)
            for at, k in product(range(language_model.ORDER, len(s)), range(language_model.ORDER + 1)):
                contexts[k][s[at - k : at]][s[at]] += 1

    def score(t):
        s, total = read(t), 0.0
        for at in range(language_model.ORDER, len(s)):
            gone = set()
            for k in range(language_model.ORDER, -1, -1):
                live = {b: c for b, c in contexts[k][s[at - k : at]].items() if b not in gone}
                if s[at] in live:
                    total += math.log10((live[s[at]] - 0.5) / sum(live.values()))
                    break
                if live:
                    total += math.log10(len(live) / 2 / sum(live.values()))
                    gone |= set(live)
            else:
                total -= math.log10(256 - len(contexts[0][b""]))
        return total

    n, v = known.total(), len(known)
    expected = []
    for i, t in docs:
        tokens = [*words_of(lower(t)), None]
        base = sum(math.log10((known[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        expected.append((i is None, i, held[i], len(tokens), sum(known[w] > 0 for w in tokens), n, round(base, 6), round(score(t), 6)))
    got = [(r.doc_id is None, *tuple(r)[:5], round(r.base_score, 6), round(r.score, 6)) for r in language_model.score_documents(stored(docs)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_tables(spark, stored, tokenizers):
    docs = stored([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    piece, byte = f"{tokenizers}/piece_bpe_32k.model", f"{tokenizers}/byte_bpe_50k.json"
    results = [packing.pack_documents(docs, byte), quality.quality_verdicts(docs, labels), segmentation.ranked_spellings(docs, piece), licenses.licensed_passages(docs), sharding.shard_documents(docs), jaccard_join.document_components(docs), exact_dedup.document_groups(docs), substring_dedup.remove_repeated_passages(docs), token_counts.with_token_counts(docs, piece), language_model.score_documents(docs)]
    assert all(r.isEmpty() for r in results)
