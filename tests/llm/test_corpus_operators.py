"""Corpus operators against plain versions of the same rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import copy
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from snapfeed.llm import (
    cover_tree, digests, language, line_dedup, main_text, mixing, personal_data, segmentation, simhash, url_rules,
)

DOCS = "doc_id long, text string, source string, fp string, _lost string"
WORDS = "the of and to in that is was for on with as by at from river stone light winter carry under seven paper".split()


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts, near copies, repeated rows, and null, empty, blank and very long ones."""
    rnd = random.Random(seed)
    texts = ["\n".join(" ".join(rnd.choices(WORDS, k=12)) + "." for _ in range(rnd.randint(1, 30))) for _ in range(n)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), None, "", " \n\t", "one", "É ß 日本\nx", " ".join(rnd.choices(WORDS, k=40_000))]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "a", "b") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[0], "s0", "a", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


def groups(n: int, linked) -> list[int]:
    """The smallest member of each one's group, from all pairs."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked(i, j) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    rows = sorted({r[:2] for r in documents() if r[0] is not None})
    prints = [plain_simhash(t) for _, t in rows]
    label = groups(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(documents())
    named = {r.doc_id: (r.fingerprint, r.component_id) for r in got}
    assert {i: named[i] for i, _ in rows} == {i: (f"{p:016x}", rows[k][0]) for (i, _), p, k in zip(rows, prints, label)}
    assert named[None][1] == 0


def test_anchors_meet_every_near_pair():
    rnd = np.random.default_rng(3)
    a = rnd.integers(0, 2**64, 300, dtype=np.uint64)
    b = a.copy()
    for i in range(300):
        for bit in rnd.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    homes = list(simhash.home_anchors(a))
    visits = [set() for _ in a]
    for found, at in simhash.anchors_within(b, 2):
        for x, i in zip(found, at):
            visits[i].add(x)
    assert all(any(h[i] in visits[i] for h in homes) for i in range(300))


def test_crowded_anchors_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 5)
    values = [(1 << i) | (1 << j) for i in range(8) for j in range(8)]
    fps = spark.createDataFrame([(v,) for v in sorted(set(values))], "fp long")
    links = simhash.components(simhash.near_fingerprints(fps)).collect()
    assert {r.label for r in links} == {1} and len(links) == len(set(values))


def test_embedding_links(spark):
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(40, 16))
    points = np.concatenate([base, base[:15] + rnd.normal(scale=0.12, size=(15, 16)), base[:1], base[1:2] * 3])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = groups(len(points), lambda i, j: near[i, j])
    want = {i: (int(near[i].sum()), label[i], label[i] == i) for i in range(len(points))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    got = cover_tree.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


@pytest.mark.parametrize("block", [8192, 8])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rnd = np.random.default_rng(6)
    rows, want = [], {}
    for n, count in ((16, 30), (8, 20), (3, 1)):
        for v in rnd.normal(size=(count, n)):
            first = len(rows)
            rows += [(first, v.tolist()), (first + 1, v.tolist()), (first + 2, (v * 2 + 1e-3).tolist())]
    for i, v in rows:
        near = [j for j, w in rows if len(w) == len(v) and np.dot(v, w) >= 0.999 * np.linalg.norm(v) * np.linalg.norm(w)]
        want[i] = (len(near) - 1, min(near))
    got = cover_tree.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.999).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_joined_trees_find_every_link():
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(6, 8))
    points = np.concatenate([c + rnd.normal(scale=s, size=(150, 8)) for c, s in zip(centres, (0.02, 0.05, 0.1, 0.2, 0.4, 0.8))])
    import pandas as pd

    unit = cover_tree.unit_vectors(list(points))
    frame = pd.DataFrame({"node": range(900), "copies": 1, "vector": list(points), "place": range(900), "path": list(cover_tree.nest(unit))})
    tree = cover_tree._Tree(frame)
    assert list(cover_tree.join_trees(tree, tree, 0.95))
    near = unit @ unit.T >= 0.95
    assert dict(zip(tree.ids, tree.found)) == dict(enumerate(near.sum(1) - 1))


def test_repeated_lines(docs):
    rows = sorted({r[:2] for r in documents() if r[0] is not None})
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders: dict[str, list[int]] = {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(i)
    gone = {k: ids[0] for k, ids in holders.items() if len(k) >= 10 and len(ids) > 1}
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, counts_col="n", bits=1 << 16).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), i) == i]
        assert (got[i].text, got[i].n.lines, got[i].n.dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (got[i].fp, got[i]._lost) == ("a", "b")
    assert got[None].text == "" and sum(r.n.dropped for r in got.values()) > 0


def test_fixed_url_rules_and_mined_ones(spark):
    fixed = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = ["http://EXAMPLE.com/en/1", "http://www.example.com/en/x?q", "https://a.b.com/", "http://b.com", "http://notcom/x", "x", "", None,
            "http://spam.net/buy/1", "http://spam.net/ok/1?a=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("http://spam.net/buy/%d" % i, True) for i in range(30)] + [("http://spam.net/ok/%d" % i, False) for i in range(30)]
    rules = url_rules.mine_rules(spark.createDataFrame([*seen, (None, None)], "url string, blocked boolean"), 7, 0.9)
    assert [r.tokens for r in rules.collect()] == [["dir=buy"]]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, fixed, rules).collect()}
    assert got == {
        0: ("example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        2: ("a.b.com", "/", "com/", "allow"), 3: ("b.com", "", None, "allow"), 4: ("notcom", "/x", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("spam.net", "/buy/1", None, "block"), 9: ("spam.net", "/ok/1", None, "allow"),
    }


@pytest.mark.parametrize("others", [20, 5000])
@pytest.mark.parametrize("fits", [True, False])
def test_a_bad_host_is_blocked_on_the_same_evidence_at_any_size(spark, monkeypatch, others, fits):
    if not fits:
        monkeypatch.setattr(url_rules, "bounded_broadcast", lambda rules: (rules, False))
    # Made-up hosts: one with five blocked pages, one with four, and many allowed pages elsewhere.
    seen = [(f"http://bad.org/{i}", True) for i in range(5)] + [(f"http://rare.net/{i}", True) for i in range(4)]
    seen += [(f"http://good{i % 7}.com/{i}", False) for i in range(others)]
    rules = url_rules.mine_rules(spark.createDataFrame(seen, "url string, blocked boolean"), min_pages=5)
    pages = spark.createDataFrame([(1, "http://bad.org/77"), (2, "http://rare.net/77"), (3, "http://good1.com/77"), (3, None)], "page_id long, url string")
    got = sorted((r.page_id, r.verdict, r.confidence) for r in url_rules.judge_urls(pages, [], rules).collect())
    assert got[0] == (1, "block", 1.0) and [g[:2] for g in got[1:]] == [(2, "allow"), (3, "allow"), (3, "allow")]


def test_labels_that_say_nothing_about_urls_give_no_rules(spark):
    # Made-up pages on 40 hosts; a quarter is blocked by lot, and all but one in ten on one more host.
    lot = random.Random(5)
    seen = [(f"http://h{i % 40}.com/{lot.choice('abcdefgh')}/{i}", lot.random() < 0.25) for i in range(1200)]
    mined = lambda rows: url_rules.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert mined(seen).count() == 0
    rules = mined(seen + [(f"http://bad.org/{i}", i % 10 > 0) for i in range(40)]).collect()
    assert rules and all({"host=bad.org", "site=bad.org", "sub=bad", "tld=org"} & set(r.tokens) for r in rules)


def test_personal_data_equals_patterns_on_random_texts():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, text: str) -> bool:
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(x) < 256 for x in text.split(".") if x.isdigit()), "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits)}[kind]

    rnd = random.Random(7)
    parts = ["@", ".", "a", "1", "25", "256", "-", " ", "+", "b.c", "4242424242424242", "(", ")", "3.3", "é", "://"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 24)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == want, text


def test_added_personal_data(docs):
    # Identifiers made up for the test.
    text = "see ftp://ann:pw@host.org/x or IBAN: DE89 3704 0044 0532 0130 00, account no 12-3456; the account of the river"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text) if k in ("address", "account")] == [
        ("address", "ftp://ann:pw@host.org"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "12-3456")]
    assert personal_data.personal_data(docs).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("shares", [None, {"s0": 5, "s1": 1}])
def test_mix_deviates_less_than_a_block(spark, shares):
    rows = [(i, "s0" if i % 3 else f"s{i % 5}" if i % 4 else None, "x") for i in range(900)] + [(7, "s0", "x"), (None, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, _plan string")
    got = mixing.mix_sources(docs, shares=shares, total_shares=50, block_docs=4).collect()
    assert Counter((r.doc_id, r.source, r._plan) for r in got) == Counter(rows)
    assert len({r.place.position for r in got}) == len(rows)
    weight = {r.source: r.place.share / r.place.period for r in got}
    slots = {r.place.slot: r.source for r in got if r.place.complete}
    assert sorted(slots) == list(range(len(slots))) and len(slots) > 5
    served = Counter()
    for slot in sorted(slots):
        served[slots[slot]] += 1
        assert all(abs(served[s] - w * (slot + 1)) < 1 for s, w in weight.items())
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_large_source_keeps_its_weight_among_thousands_of_small_ones(spark):
    small = 3000
    docs = spark.range(3 * small).selectExpr("id AS doc_id", f"if(id < {small}, 'hot', concat('s', id % {small})) AS source")
    got = mixing.mix_sources(docs, temperature=0.5, block_docs=1).where("place.complete").select("source", "place.slot").collect()
    assert len(got) > small
    whole = small * 2**0.5 + small**0.5
    weight = {r.source: (small if r.source == "hot" else 2) ** 0.5 / whole for r in got}
    served = Counter()
    for n, (slot, source) in enumerate(sorted((r.slot, r.source) for r in got)):
        assert slot == n
        served[source] += 1
        # Rounding the weights to whole shares adds less than a tenth of a block.
        assert abs(served[source] - weight[source] * (n + 1)) < 1.1 and abs(served["hot"] - weight.get("hot", 0) * (n + 1)) < 1.1
    assert len(served) == small + 1


def test_language_of_held_out_texts(spark):
    # Made-up sentences of each language's common words.
    common = {"en": "the of and to in that is was for on with", "de": "der die und das nicht ist ein mit auf sich", "fr": "le la les et des est pas que une dans"}
    rnd = random.Random(9)
    rows = [(i, " ".join(rnd.choices(common[lang].split(), k=rnd.randint(3, 60))), lang) for i in range(600) for lang in [rnd.choice(list(common))]]
    rows += [(900, None, "en"), (901, "12 34", "de"), (902, "le la les", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 <> 1"))
    got = language.identify(docs, model).collect()
    held_out = [r for r in got if r.doc_id % 3 == 1 and r.lang and r.doc_id < 900]
    assert np.mean([r.language.lang == r.lang for r in held_out]) > 0.97
    assert {r.doc_id for r in got if r.language.lang == "und"} == {900, 901}
    assert all(r.language.rejected and r.language.score == 0 for r in got if r.doc_id in (900, 901))
    assert np.mean([r.language.rejected for r in held_out]) < 0.01
    # Made-up sentences of a language that the model has not learned.
    other = [(i, " ".join(rnd.choices("och att det som en på är av för med den till inte har jag".split(), k=40))) for i in range(50)]
    assert language.identify(spark.createDataFrame(other, "doc_id long, text string"), model).where("not language.rejected").count() == 0
    empty = language.train(docs.limit(0))
    assert language.identify(docs, empty).count() == len(rows)


def test_digests_tell_edited_texts_from_others(docs):
    texts = [(t or "").encode() for _, t, *_ in documents()]
    ranks = digests.rarity(digests.entropy_counts(docs))
    made = digests.digests(texts, ranks)
    assert digests.digests(texts[::-1], ranks)[::-1] == made
    assert made[texts.index(b"")] == b""
    rnd = random.Random(4)
    for text in (t for t in texts[:40] if len(t) > 400):
        fresh = " ".join(rnd.choices([w[::-1] for w in WORDS], k=len(text))).encode()
        edited, other = digests.digests([text[: len(text) * 3 // 4] + fresh[: len(text) // 4], fresh[: len(text)]], ranks)
        own = digests.digests([text], ranks)[0]
        assert digests.likeness(own, own) == 1 and digests.likeness(own, edited) > 0.4 > digests.likeness(own, other) >= 0
    bins = digests._entropy_bins(np.frombuffer(texts[0], np.uint8))
    window = Counter(texts[0][9 : 9 + digests.WINDOW]).values()
    assert bins[9] == sum(digests._TERM[c] for c in window) * (digests.ENTROPY_BINS - 1) // digests._TERM[-1]


@pytest.fixture(scope="module")
def model():
    return segmentation.load_model()


def test_sampled_encodings_spell_the_text(docs, model):
    encoded = segmentation.sample_segmentations(docs, model, k=3)
    rows = segmentation.decode_pieces(encoded, model).collect()
    texts = {(i, t or "") for i, t, *_ in documents()}
    assert {(r.doc_id, r.text) for r in rows} == texts
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len({(r.doc_id, r["sample"]) for r in rows})
    odd = ["x▁y", " ▁", "  lead", "trail  ", "a\n\nb", "😀 \x00 \t日本", "a▁ b"]
    lattices = segmentation.Lattices(model)
    for text in odd:
        words = segmentation.split_words(text)
        lattices.add(set(words))
        assert {lattices.pieces.decode(ids.tolist()) for ids, *_ in segmentation.sample(lattices, [words], 4, [1])[0]} == {text}


def test_many_new_words_are_solved_in_little_memory(model):
    lattices = segmentation.Lattices(model)
    words = {f" {hashlib.sha256(str(i).encode()).hexdigest()[:12]}" for i in range(30_000)}
    tracemalloc.start()
    lattices.add(words)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lattices.words.keys() == words
    assert peak < 3 * kept, (kept, peak)


def test_words_that_end_alike_are_solved_once(model):
    ends = ["ingness", "ationally", "é.", "©.", "Ʃ.", "ⓩ.", "▁", " ▁"]  # the last letters have bytes in common
    words = {f" {a}{b}{end}" for a in "abcdefgh" for b in "rstuvwxy" for end in ends[:-2]} | {"▁", " ", "\n", "é.", "\0é."}
    empty, edges = segmentation.Lattices(model), 0
    together = copy.copy(empty)
    together.words = {}
    together.add(words)
    for word in sorted(words):
        alone = copy.copy(empty)
        alone.words = {}
        alone.add({word})
        edges += len(alone.to)
        drawn = [[(ids.tolist(), *rest) for ids, *rest in segmentation.sample(x, [[word]], 4, [5])[0]] for x in (alone, together)]
        assert drawn[0] == drawn[1], word
        assert {together.pieces.decode([together.byte_ids[65], *ids]) for ids, *_ in drawn[1]} == {f"A{word}"}
    assert len(together.to) < edges / 2


def test_texts_are_split_where_no_piece_reaches_across():
    texts = ["a  b\n\n c ", None, "", "▁▁x ▁", " ", "é\u2580\u00a0日本 \n"]
    parts, sizes = segmentation.split_texts(pa.array(texts))
    parts, ends = parts.to_pylist(), np.cumsum(sizes)
    assert [parts[b - n : b] for b, n in zip(ends, sizes)] == [
        [" a", "  b", "\n", "\n", " c", " "], [], [], [" ", "▁", "▁", "x", " ", "▁"], ["  "], [" é\u2580\u00a0日本", " ", "\n"]
    ]
    parts, sizes = segmentation.split_texts(pa.array([None, ""], pa.string()))
    assert len(parts) == 0 and sizes.tolist() == [0, 0]


def test_any_pieces_are_decoded(model):
    spelling = segmentation.Spelling(model)
    pieces = spelling.pieces
    rnd = random.Random(3)
    plain = [[rnd.randrange(259, pieces.get_piece_size()) for _ in range(rnd.randrange(9))] for _ in range(300)]
    space = pieces.piece_to_id("▁")
    odd = [[], None, [space], [space, space], [1, space, 400], [0], [400, 2, 400], pieces.encode("日本 😀"), [3 + 0xE6, 400], [3 + 0x20, space]]
    wanted = [None if row is None else pieces.decode(row) for row in plain + odd]
    assert spelling.spell(pa.array(plain, pa.list_(pa.int32()))).to_pylist() == wanted[:300]
    assert spelling.spell(pa.array(plain + odd, pa.list_(pa.int32()))[299:]).to_pylist() == wanted[299:]
    for row, text in zip(odd, wanted[300:]):
        assert spelling.spell(pa.array([row], pa.list_(pa.int32()))).to_pylist() == [text]


def test_samples_follow_the_lattice(model):
    lattices = segmentation.Lattices(model)
    words = segmentation.split_words("the cat")
    lattices.add(set(words))

    def ways(edge: int) -> list[tuple[tuple, float]]:
        if edge < 0:
            return [((), 0.0)]
        return [
            ((int(lattices.piece[e]), *rest), float(lattices.chance[e]) + p)
            for e in lattices.siblings(edge)
            for rest, p in ways(lattices.to[e])
        ]

    chance = {a + b: math.exp(p + q) for a, p in ways(lattices.words[words[0]]) for b, q in ways(lattices.words[words[1]])}
    assert abs(sum(chance.values()) - 1) < 1e-5
    n, first, second, length = 6000, Counter(), Counter(), 0.0
    for seed in range(n):
        drawn = segmentation.sample(lattices, [words], 2, [seed])[0]
        a, b = (tuple(ids.tolist()) for ids, *_ in drawn)
        assert a != b
        first[a] += 1
        second[b] += 1
        length += sum(len(ids) * math.exp(p - included) for ids, p, included in drawn)
    for way, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != way)
        assert abs(first[way] / n - p) < 0.03 and abs(second[way] / n - after) < 0.03
    assert abs(length / n - sum(len(way) * p for way, p in chance.items())) < 0.1


def test_samples_stay_the_same_in_other_company(model, monkeypatch):
    texts = [segmentation.split_words(t or "") for _, t, *_ in documents()]
    lattices = segmentation.Lattices(model)
    lattices.add(set().union(*texts))
    together = segmentation.sample(lattices, texts, 3, list(range(len(texts))))
    monkeypatch.setattr(segmentation, "KEPT_EDGES", 2000)  # solved words are dropped and solved again
    lattices = segmentation.Lattices(model)
    for seed, words in enumerate(texts):
        lattices.add(set(words))
        alone = segmentation.sample(lattices, [words], 3, [seed])[0]
        assert [(ids.tolist(), *rest) for ids, *rest in alone] == [(ids.tolist(), *rest) for ids, *rest in together[seed]]


def test_main_text():
    # A page made up for the test.
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy the best of the best and be happy with it all of the time, it is on sale.</div>
    <article><h1>Tea &amp; toast</h1><p>The water  is\nhot and the toast is on the plate for all of us to eat in the garden.<br>
    <p>Yes.</p><div class="comments"><p>I like it.</p></div></article><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == (
        "Tea & toast\nThe water is hot and the toast is on the plate for all of us to eat in the garden.\nYes."
    )
    prose = "The water is hot and the toast is on the plate for all of us to eat in the garden with the others."
    plain = f"<p>{prose}</p><p>Short.</p><p>{prose}</p><p><a href=x>All of the links to the other pages</a></p><p>Note</p><ul><li><a>Next</a></li></ul>"
    assert main_text.main_text(plain) == f"{prose}\nShort.\n{prose}"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<nav>x</nav>")] == ["", "", "", ""]


def test_links_left_open_end_with_their_block():
    prose = "The water is hot and the toast is on the plate for all of us to eat in the garden with the others."
    for start in ('<a name="top">', "<p><a name=top>Top</p>", "<p><a href=x>To the start of the page</p>", "<p><a href=x>To the start of the page"):
        page = f"<article>{start}<p>{prose}</p><p>{prose}</p></article>"
        assert main_text.main_text(page).endswith(f"{prose}\n{prose}"), start
    card = f"<div><a href=x><div>Next</div><p>{prose}</p></a></div><p>{prose}</p>"
    assert main_text.main_text(card) == prose


def test_wrapped_articles_and_other_languages_keep_their_text():
    # Pages made up for the test.
    prose = "The water is hot and the toast is on the plate for all of us to eat in the garden with the others."
    side = f'<div class="left-sidebar"><p>{prose}</p></div>'
    pages = [
        f'<div class="content with-sidebar"><article><p>{prose}</p></article>{side}</div>',
        f'<form id=aspnet><div class=menu>Home</div><article><p>{prose}</p></article></form>',
        f'<form action=/><h1>Tea</h1><p>{prose}</p><textarea>{prose}</textarea></form>',
        f'<p>{prose}</p><form><p>{prose}</p><input name=mail></form>',
    ]
    assert [main_text.main_text(x) for x in pages] == [prose, prose, f"Tea\n{prose}", prose]
    foreign = [
        "Woda w czajniku jest gorąca, chleb leży już na talerzu, wszyscy siedzą w ogrodzie i czekają cierpliwie na śniadanie.",
        "やかんのお湯はもう熱く、皿の上には焼きたてのパンが並んでいて、家族はみんな庭に座って朝ごはんを静かに待っています。" * 2,
    ]
    for text in foreign:
        links = "".join(f"<li><a href=/{i}>{text[:30]}</a></li>" for i in range(9))
        assert main_text.main_text(f"<ul>{links}</ul><h1>{text[:9]}</h1><p>{text}</p><div class=footer>{text}</div>").endswith(text)
        assert main_text.main_text(f"<ul>{links}</ul>") == ""


def test_different_texts_with_one_id_stay(spark):
    import corpus_pipeline

    rnd = random.Random(4)
    first, second, third = (" ".join(rnd.choices(WORDS, k=200)) for _ in range(3))
    rows = [(1, first), (2, first), (2, second), (3, second + " end"), (3, third), (3, third), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (2, second), (3, third), (None, first)])


def test_sampled_encodings_are_decoded(spark, data_root):
    from snapfeed.llm import queries

    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.sampled_encodings(spark, folder).collect()
    assert len(got) >= len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in got)


def test_queries_and_pipeline_on_odd_tables(spark, data_root):
    import corpus_pipeline
    from snapfeed.llm import queries

    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").toPandas()
    texts: dict = {}
    for i, text in zip(rows["doc_id"], rows["text"]):
        texts.setdefault(i, []).append(text or "")
    result = corpus_pipeline.run(spark, folder)
    kept = {r[0] for r in result.select("doc_id").distinct().collect()}
    assert kept <= set(texts) and len(kept) > 0.8 * len(texts)


@pytest.mark.parametrize("together", [10_000, 7])
def test_digests_of_edited_texts(spark, scratch_dir, monkeypatch, together):
    from snapfeed.llm import queries

    monkeypatch.setattr(queries, "NEIGHBOURS", together)
    rows = [(i, t) for i, t, *_ in documents() if i is not None]
    # One id twice, the same row three times, and rows without an id.
    rows += [(5, "another text"), rows[9], rows[9], (None, rows[3][1]), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.document_digests(spark, scratch_dir).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    edit = lambda a, b: hashlib.sha256((a[: len(a) - len(a) // 4] + b[: len(a) // 4]).encode()).hexdigest()
    own: dict = {}
    for i, t in rows:
        own.setdefault(i, set()).add(t or "")
    ids = sorted(i for i in own if i is not None)
    following = {None: {""}} | {i: own[n] | (own[i] if i in (5, 9) else set()) for i, n in zip(ids, ids[1:] + ids[:1])}
    prints = {}
    for r in got:
        assert r.edited_sha256 in {edit(a, b) for a in own[r.doc_id] for b in following[r.doc_id]}
        assert (r.near_next is None) == (r.doc_id is None) and 0 <= r.near_edited <= 1
        prints.setdefault(r.doc_id, set()).add(r.fingerprint)
    assert prints[None] == prints[3] | {""}


def test_pipeline_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    rows = [(i, t, "en", s, 1, "k", "p", "l", "d") for i, t, s, *_ in documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int, _key string, _place string, _language string, doc string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select("key", "_key", "_place", "_language", "doc").collect()} == {(1, "k", "p", "l", "d")}, name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, bits=1 << 16).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cover_tree.near_embeddings(vectors).count() == 0
