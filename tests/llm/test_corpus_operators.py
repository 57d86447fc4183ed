"""Corpus operators on small tables that the tests build. All texts, names and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from readmit.llm import corpus, embedding_dedup, exact_dedup, main_text, mixing, packing, pii, quality, simhash, toxicity
from readmit.llm.components import connected_components, local_roots

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, component string"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base = [words(rng, rng.randint(5, 120)) for _ in range(30)]
    texts = [*base, *base[:6], base[7].upper(), None, "", "   ", "one", base[8] + ".\n" + base[9], words(rng, 9000)]
    made = [(k, t, "en", f"s{k % 4}" if k % 9 else None, 0.5, "x") for k, t in enumerate(texts)]
    return [*made, made[3], (None, base[2], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    corpus.prepare(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    corpus.prepare(spark)
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("id_bits", [64, 3])
def test_exact_duplicates_match_grouping_by_text(docs, rows, id_bits):
    """Identifiers of three bits clash, so that the verified, longer ones are used."""
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    got = exact_dedup.exact_duplicates(docs, id_bits).collect()
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = by_digest[row["text_sha256"]]
        keep = max((i for i in ids if i is not None), default=None)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), row["doc_id"] == keep)


def test_simhash_components_match_all_pairs(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got if r["doc_id"] is not None}
    ids = sorted(prints)
    pairs = [(a, b) for a in range(len(ids)) for b in range(a) if (prints[ids[a]] ^ prints[ids[b]]).bit_count() <= 4]
    roots = local_roots(len(ids), *(np.array(x) for x in zip(*pairs)))
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == {i: ids[r] for i, r in zip(ids, roots)}
    assert prints[37] == prints[38] == 0  # NULL and empty texts


def test_ball_links_reach_every_fingerprint_within_the_distance(spark, empty):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(20)}
    values = sorted(values)
    table = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(values)], "id bigint, fingerprint bigint")
    got = {r["node"]: r["component"] for r in connected_components(simhash.ball_links(table, 4)).collect()}
    pairs = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    roots = local_roots(len(values), *(np.array(x) for x in zip(*pairs)))
    assert [got.get(k, k) for k in range(len(values))] == roots.tolist()


def test_one_document_of_each_group_stays(docs, rows):
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.where("doc_id is not null").collect()]
    assert len(texts) == len({(t or "").lower().strip() for t in texts})


def test_components_of_a_chain_a_star_and_loops(spark, empty):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (300, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 300: 200}


def test_links_that_are_stars_already_take_no_round(spark, empty):
    links = spark.createDataFrame([(1, 2), (3, 1), (10, 11)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links, max_rounds=0).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}
    with pytest.raises(RuntimeError):
        connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint"), max_rounds=0)


def jaccard(a: str, b: str) -> float:
    one, two = ({t[k:k + 5] for k in range(len(t) - 4)} for t in (a, b))
    return len(one & two) / len(one | two)


def test_mix_reaches_targets_and_reruns_agree(docs, rows):
    got = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    again = [r.asDict() for r in mixing.mix_sources(docs.repartition(5)).collect()]
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text_key"], r["copies"])
    assert len(got) == len(rows) and sorted(got, key=key) == sorted(again, key=key)
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    assert sum(r["size"] for r in got) == total
    assert all(r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in got)
    assert sum({(r["source_size"], r["target"]): r["target"] for r in got}.values()) == pytest.approx(1.5 * total)


def test_mix_with_a_source_without_words(spark, empty):
    table = spark.createDataFrame([(1, "one two three", "a"), (2, None, "b"), (3, "", "b"), (4, "  ", "b")], "doc_id bigint, text string, source string")
    got = {r["doc_id"]: (r["source_size"], r["taken"]) for r in mixing.mix_sources(table).collect()}
    assert got.keys() == {1, 2, 3, 4} and got[1][1] > 0 and got[2] == got[3] == got[4] == (0, 0)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    size = rng.integers(1, 500, 3000).astype(float)
    due = np.full(3000, 0.3)
    chance = mixing.flight(due, size, rng)
    assert ((chance > 0) & (chance < 1)).sum() <= 2
    assert chance.sum() == pytest.approx(900) and chance @ size == pytest.approx(0.3 * size.sum())


def test_packing_is_gapless_and_whole(docs, rows):
    definition = packing.tokenizer_definition()
    got = packing.pack_pieces(packing.token_pieces(docs, definition, 64), 64).collect()
    plain = packing.Encoder(definition)._plain
    by_id = {r[0]: (plain(r[1] or "") + packing.END, 0) for r in rows}
    for row in got:
        assert bytes(row["ids"]) == by_id[row["doc_id"]][0][4 * row["start"]:4 * (row["start"] + row["length"])]
    at: dict[int, int] = {}
    for row in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == at.get(row["sequence_id"], 0)
        at[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(at.values()) <= 64 and len(at) <= -(-sum(at.values()) // 64) + 1


def test_open_bins_match_a_search_of_all_bins():
    rng, bins, room = random.Random(5), packing.OpenBins(50), []
    for _ in range(600):
        length = rng.randint(1, 50)
        fits = [r for r in room if r >= length]
        bin_, offset = bins.place(length)
        if bin_ == len(room):
            assert not fits
            room.append(50)
        else:
            assert room[bin_] == min(fits)
        assert offset == 50 - room[bin_]
        room[bin_] -= length


def test_vectors_match_all_pairs(spark, empty):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.02 * rng.standard_normal((20, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [1.0, None], []]
    labels = [k % 3 for k in range(40)] + [k % 3 for k in range(20)] + [0, 1, 1, 1, 1, 1]
    table = spark.createDataFrame([(k, v, l, 5) for k, (v, l) in enumerate(zip(vectors, labels))] + [(99, base[1].tolist(), None, 5)],
                                  "vec_id bigint, embedding array<float>, label int, size int")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = np.array(vectors[:61], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & (np.array(labels[:61])[:, None] == np.array(labels[:61]))
    np.fill_diagonal(links, False)
    roots = local_roots(61, *np.nonzero(links))
    assert len(got) == 67 and [got[k]["n_links"] for k in range(61)] == links.sum(axis=1).tolist()
    assert [got[k]["component_id"] for k in range(61)] == roots.tolist()
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in (61, 62, 63, 64, 65, 99))


def test_lexicon_automaton_matches_edit_distance():
    def distance(a: str, b: str) -> int:
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            line, before = [i], line
            for j, y in enumerate(b, 1):
                line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
        return line[-1]

    rng, terms = random.Random(6), ["abcab", "bcabca", "caab", "aaaaaa"]
    automaton = toxicity.LexiconAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
        best = min((d for t in terms if (d := distance(word, t)) <= (len(t) >= toxicity.FUZZY_LENGTH)), default=None)
        assert automaton.match(word) == best


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, prose with invented insults, and shouted text."""
    corpus.prepare(spark)
    rng, docs, labels = random.Random(8), [], []
    for k in range(600):
        toxic, good = k % 4 == 0, k % 3 != 0
        text = words(rng, 60).split()
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(60), rng.choice(["zworglump", "quibbnard", "yuxlepott"]))
        docs.append((k, " ".join(text) if good else " ".join(text).upper() + "!!", 1.0))
        labels.append((k, int(good), int(toxic)))
    docs += [(1000, "you zworglunp", 1.0), (1001, None, 1.0), (None, "", 1.0)]
    return spark.createDataFrame(docs, "doc_id bigint, text string, score double"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


@pytest.mark.parametrize("fit, score, label", [(toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"), (quality.fit_quality, quality.score_quality, "quality")])
def test_classifiers_do_well_on_held_out_documents(labelled, fit, score, label):
    docs, labels = labelled
    scored = score(docs, fit(docs, labels), "score")
    assert scored.columns == docs.columns and scored.count() == 603 and scored.where("score is null or score < 0 or score > 1").isEmpty()
    apart = scored.join(labels, "doc_id").where(corpus.held_out(scored["doc_id"])).collect()
    assert len(apart) > 60 and np.mean([(r["score"] >= 0.5) == r[label] for r in apart]) > 0.95
    if label == "toxic":
        assert scored.where("doc_id = 1000").first()["score"] > scored.where("doc_id = 1001").first()["score"]


def test_classifiers_without_labels(labelled):
    docs, labels = labelled
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        assert score(docs, fit(docs, labels.limit(0)), "p").where("p between 0 and 1").count() == 603


def test_personal_data_patterns():
    text = "a.b@c.example.org@d.e 10.0.0.256 10.0.0.255 4111 1111 1111 1111 4111111111111112 +1 (555) 010-7788 x@y"
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in sorted(pii.pattern_spans(text))]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-7788")]
    assert pii.pattern_spans("card 4111 1111 1111 1111.") == [(2, 5, 24)]


def test_personal_data_keeps_pattern_spans(spark, empty):
    rng = random.Random(9)
    texts = [f"{words(rng, 20)} mail{k}@example.com {words(rng, 9)} +1 555 010 {1000 + k} {words(rng, 200)} 192.0.2.{k}" for k in range(60)] + [None, "", "none"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = pii.personal_data(table, pii.fit_tagger(table)).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [(pii.KINDS.index(s["kind"]), s["start"], s["end"]) for s in row["base"]] == sorted(pii.pattern_spans(texts[row["doc_id"]] or ""))
        assert all(s in row["spans"] for s in row["base"])


def test_main_text_without_semantic_markup(spark, empty):
    body = "<p>First paragraph of the story, which is long enough.</p><p>Second one &amp; more,\n with <i>emphasis</i>.</p>"
    pages = [f'<body><nav><a href="#">Menu</a></nav><{tag}><h1>Title</h1>{body}</{end}><footer>Imprint</footer></body>'
             for tag, end in [("article", "article")] * 30 + [('div class="content"', "div")]] + [None, "", "<p>", "<a <b \"'>"]
    table = spark.createDataFrame([(k, "u", p, "t") for k, p in enumerate(pages)], "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.main_text(table, main_text.fit_extractor(table)).collect()}
    story = "First paragraph of the story, which is long enough.\n\nSecond one & more, with emphasis."
    assert len(got) == len(pages) and got[0] == "Title\n\n" + story and story in got[30] and "Menu" not in got[30] and got[31] == got[32] == ""
