"""The text operators on small rows, among them odd ones: nulls, empty and very
long texts, repeated rows and ids, extra columns and empty tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    byte_pairs,
    chat,
    components,
    curriculum,
    decontamination,
    exact_dedup,
    html_text,
    lm_scores,
    pii,
    simhash,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, id int"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text, source) with more columns, some named as operators name theirs."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", 7) for i, t, s in rows], DOCS)


ODD = [
    (1, None, None),
    (2, "", "a"),
    (3, " \n\t ", "a"),
    (4, "same  text here", "a"),
    (5, "same text\nhere", "b"),
    (5, "same text\nhere", "b"),
    (6, prose(1), "b"),
    (None, prose(2), "b"),
    (7, prose(3, 60_000), None),
    (8, "Ärger über ß \U0001f600", "a"),
]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(6, 1, 0), (7, 0, 1), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def tables(spark, labels, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    labels.write.parquet(f"{folder}/labels.parquet")
    items = spark.createDataFrame([(1, prose(1)[:200]), (2, None), (3, "")], "item_id int, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_exact_copies_match_brute_force(spark):
    got = exact_dedup.copy_groups(documents(spark, ODD), carry={"chars": F.length("text")}).collect()
    groups = collections.defaultdict(list)
    for i, text, _ in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = collections.Counter()
    for ids in groups.values():
        least = min((i for i in ids if i is not None), default=None)
        want.update((i, least, len(ids), i == least) for i in ids)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want


def test_every_stage_takes_odd_rows_and_empty_tables(spark, tables):
    for rows in (ODD, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, tables)
            assert set(docs.columns) <= set(kept.columns), name
            assert kept.count() <= 2 * max(1, len(rows)), name


def test_stages_keep_clean_rows_whatever_is_missing(spark, tables, tmp_path):
    """Made up: no labels, and a benchmark whose only answer is one word."""
    docs = documents(spark, [(i, f"{prose(i)} Paris {prose(i + 50)}", "a") for i in range(30)])
    folder = str(tmp_path)
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{folder}/labels.parquet")
    bench = spark.createDataFrame([(1, "Paris"), (2, prose(3, 20))], "item_id int, text string")
    bench.write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, folder).count() == 30
    assert corpus_pipeline.without_benchmark(spark, docs, folder).where("doc_id != 3").count() == 29
    assert decontamination.find_leaks(docs, bench).where("item_id = 1").count() == 30


def test_a_named_run_goes_on_where_it_stopped(spark, tables, tmp_path, monkeypatch):
    rows = documents(spark, [(i, prose(i % 20), "ab"[i % 2]) for i in range(40)])
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    for name, count in (("labels", 0), ("benchmark", 3)):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(count).write.parquet(f"{tmp_path}/{name}.parquet")
    ran, fails = [], [True]

    def noted(name, stage):
        def run(spark, docs, folder):
            ran.append(name)
            if name == "near copies" and fails:
                raise RuntimeError("stopped for the test")
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noted(name, stage)) for name, stage in corpus_pipeline.STAGES])
    run = f"test-{tmp_path.name}-{random.random()}"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), run)
    fails.clear()
    ran.clear()
    # The first of them repeats the benchmark.
    assert corpus_pipeline.run(spark, str(tmp_path), run).select("doc_id").distinct().count() == 19
    assert ran == ["near copies", "benchmark passages", "mix of sources"]


def test_item_ids_of_documents_and_benchmark_are_kept_apart(spark):
    docs = spark.createDataFrame([(7, prose(5))], "item_id int, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, prose(5))], "item_id int, text string"), "item_id")
    assert [(r.item_id, r.benchmark_item_id) for r in found.collect()] == [(7, 1)]


def test_stages_keep_one_of_each_group(spark, tables):
    rows = [(i, prose(i % 4), "a") for i in range(12)] + [(3, prose(3), "a")]
    kept = corpus_pipeline.without_copies(spark, documents(spark, rows), tables)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]
    kept = corpus_pipeline.without_near_copies(spark, documents(spark, rows), tables)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]
    kept = corpus_pipeline.without_benchmark(spark, documents(spark, rows), tables)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 3, 4, 6, 7, 8, 10, 11]


def test_texts_that_share_an_id_are_told_apart(spark, tables):
    rows = [(5, prose(1), "a"), (5, prose(2), "b"), (5, prose(3), "a"), (None, prose(4), "a"), (None, prose(5), None)]
    docs = documents(spark, rows)
    texts = sorted(text for _, text, _ in rows)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.mixed):
        kept = stage(spark, docs, tables).select("text").distinct()
        assert sorted(r.text for r in kept.collect()) == texts
    # Only the first of them repeats a benchmark item.
    assert corpus_pipeline.without_benchmark(spark, docs, tables).count() == 4


@pytest.mark.parametrize(("max_bits", "crowded"), [(1, 1000), (2, 1000), (1, 2), (2, 2)])
def test_fingerprint_links_match_all_pairs(spark, max_bits, crowded):
    pick = random.Random(max_bits)
    prints = {0, -1, -(2**63)}
    for _ in range(12):
        centre = pick.getrandbits(64)
        for _ in range(12):
            near = centre
            for _ in range(pick.randint(0, 4)):
                near ^= 1 << pick.randrange(64)
            prints.add(near - (near >> 63 << 64))
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for x, y in itertools.combinations(sorted(prints), 2):
        if ((x ^ y) & (2**64 - 1)).bit_count() <= max_bits:
            a, b = sorted((root(x), root(y)))
            parent[b] = a
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits, crowded)
    found = {r.node: r.root for r in components.connected_components(links, "x", "y").collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_components_of_a_long_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.connected_components(path, "a", "b").collect()} == {0}


def test_near_copies_of_odd_rows(spark):
    found = simhash.near_copies(documents(spark, ODD))
    assert found.count() == len(ODD)
    assert {r.component_id for r in found.where("print = 0").collect()} == {1}


def test_targets_are_shared_out_again_above_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 1000, 1.0), ("c", 500, 2.0), ("d", 0, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in curriculum.source_targets(sources).collect()}
    # 2265 words: a gives 20, d none, c stops at 1000, b takes the rest.
    assert got == pytest.approx({"a": 20, "b": 1245, "c": 1000, "d": 0})


def test_mix_gives_each_source_its_target(spark):
    docs = documents(spark, [(i, prose(i, 1 + i % 90), "abc"[i % 3] if i % 7 else None) for i in range(600)] + ODD)
    plan = curriculum.mix_plan(docs, curriculum.ranked_schedule(docs), rows_per_block=20).collect()
    assert len(plan) == 600 + len(ODD)
    taken = collections.Counter()
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size and sum(u.words for u in r.uses) == r.taken
        taken[r.target] += r.taken
    assert all(abs(target - words) <= 1 for target, words in taken.items())
    first = [r.uses[0].position for r in plan if r.uses]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1


def test_position_inverts_the_schedule(spark):
    rows = spark.createDataFrame([(d / 10, s, e) for d in range(11) for s, e in ((1.0, 1.0), (0.0, 2.0), (2.0, 0.0), (3.0, 1.0))], "d double, s double, e double")
    for r in rows.select("*", curriculum.position(F.col("d"), F.col("s"), F.col("e")).alias("t")).collect():
        asked = r.s * r.t + (r.e - r.s) * r.t**2 / 2
        assert asked == pytest.approx(r.d * (r.s + r.e) / 2, abs=1e-9)


def test_factorization_machine_learns_pairs():
    """Made up: a text is toxic only where both of two terms occur."""
    pick = np.random.default_rng(3)
    rows, toxic = [], []
    for _ in range(1500):
        has = pick.random(2) < 0.5
        rows.append(np.unique(np.concatenate([np.flatnonzero(has), pick.integers(10, 500, 20)])))
        toxic.append(float(has.all()))
    model = toxicity.fit(rows[:1200], np.array(toxic[:1200]))
    right = [(model.score(r) >= 0.5) == bool(t) for r, t in zip(rows[1200:], toxic[1200:])]
    assert np.mean(right) > 0.97


def test_toxicity_without_labels(spark, labels):
    scored = toxicity.score_documents(documents(spark, ODD), labels.where("false")).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)


def test_leaks_survive_substitutions_and_clean_texts_stay(spark):
    items = {k: prose(100 + k, 30).split() for k in range(20)}
    rows = []
    for k, words in items.items():
        changed = [w if n % 6 or not k % 2 else "zz" for n, w in enumerate(words)]
        rows.append((k, f"{prose(k, 40)} {' '.join(changed).upper()}, {prose(k + 50, 40)}", "a"))
        rows.append((1000 + k, f"{prose(k + 500)} {' '.join(words[:8])} {prose(k + 700)}", "a"))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(99, None), (98, "one two")], "item_id int, text string")
    for block_chars in (10**6, 1000):
        found = decontamination.find_leaks(documents(spark, rows + ODD), bench, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(k, k, 40) for k in range(20)]
        assert {round(r.similarity, 2) for r in found} == {1.0, 0.83}


def test_chats_read_back(spark):
    """The turns are made up of control strings and escapes."""
    pick, parts = random.Random(1), ["<|end|>", "<|turn|>", "<|text|>", "<\\|", "<\\\\|", "<", "|", "\\", "$1", "\n", "é", "ok ", "</s>[INST]"]
    rows = [(c, t, pick.choice(["user", "assistant", "assistant", "a<|end|>"]), "".join(pick.choices(parts, k=pick.randint(0, 8)))) for c in range(80) for t in range(4)]
    rows += [(-1, None, None, None), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    talks = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert talks.where("not same").count() == 0
    read = {r.conv_id: r for r in chat.read_back(talks).collect()}
    for conv, turns in itertools.groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert read[conv].n_turns == len(turns) and read[conv].loss_chars == len(learned)
        assert read[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert read[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_sections_share_out_all_tokens(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"a\n": 256, b"\n\n": 257, b"\n\nb": 258, b"ab": 259}
    rows = [*ODD, (20, "ab\na\n\nb\n", "a"), (21, "\n\n\n", "a")]
    docs = documents(spark, rows).where("doc_id is not null").dropDuplicates(["doc_id"])
    found = collections.defaultdict(list)
    for r in token_counts.section_tokens(docs, ranks).orderBy("doc_id", "section").collect():
        found[r.doc_id].append(r)
    assert [(r.start, r.end) for r in found[20]] == [(0, 3), (3, 5), (5, 6), (6, 8)]
    assert [r.tokens for r in found[1]] == [0] and len(found[21]) == 3
    import tiktoken

    encoding = tiktoken.Encoding("bytes", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, text, _ in rows:
        if i is not None:
            assert sum(r.tokens for r in found[i]) == len(encoding.encode_ordinary(text or ""))


def test_crossing_tokens_go_where_most_of_them_lies():
    assert token_counts.allocate(np.array([2, 5, 7]), np.array([3, 6, 7])).tolist() == [1, 2, 0]
    assert token_counts.allocate(np.array([4]), np.array([1, 3, 4])).tolist() == [0, 1, 0]


def test_page_text_on_unseen_pages():
    model, right = html_text.default_model(), []
    for html in html_text.labelled_pages(100, seed=99):
        page = html_text.Page(html)
        for node in page.nodes[1:]:
            node.label = page.nodes[node.parent].label if node.label is None else node.label
        belief, _ = model.marginals(page, html_text._features(page))
        right += [(belief[node] > 0) == (page.nodes[node].label == 1) for node, _ in page.blocks]
    assert np.mean(right) > 0.93


def test_marginals_equal_those_of_all_states():
    page = html_text.Page("<div class=x><p>a<p><a>b</a></div><nav><ul><li>c</ul></nav>")
    model = html_text.TreeModel({"tag p": 0.7, "tag nav": -1.2, "name x": 0.4, "links 3": -0.5, "within content False": 1.1, "within other False": -0.8, "within content True": 0.2})
    looks = html_text._features(page)
    total, content = 0.0, np.zeros(len(page.nodes))
    for states in itertools.product((0, 1), repeat=len(page.nodes)):
        weight = 1.0
        for k, (node, look) in enumerate(zip(page.nodes, looks)):
            weight *= np.exp(states[k] * sum(model.weights.get(f, 0) for f in look))
            if k:
                chance = model.edge(node)[1 - states[node.parent]]
                weight *= chance if states[k] else 1 - chance
        total += weight
        content += weight * np.array(states)
    belief, _ = model.marginals(page, looks)
    assert 1 / (1 + np.exp(-np.array(belief))) == pytest.approx(content / total)


def test_page_text_of_a_whole_page():
    html = """<head><title>no</title></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one
      <b>two</b><br>three<p>four<script>var x = "</p>"</script></article><div class="comments"><p>Nice read!</p></div><footer>c</footer>"""
    model = html_text.default_model()
    assert model.text(html) == "A & B\none two three\nfour"
    assert model.text(None) == model.text("") == ""
    assert model.text("<div>" * 20_000) == ""


SENTENCES = [" ".join(f"Sentence {k} of part {j} tells of the town and its people." for j in range(8)) for k in range(4)]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in SENTENCES)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/us">About us</a></li><li><a href="/c">Contact</a></li></ul>'
FOOT = "<footer>Copyright 2020 Example Ltd. All rights reserved.</footer>"


@pytest.mark.parametrize("page", [
    f"<html><body>{PARAGRAPHS}</body></html>",
    f"<body>{MENU}{PARAGRAPHS}{FOOT}</body>",
    f"<body><div>{PARAGRAPHS}</div></body>",
    f"<body><div>{MENU}</div><div>{PARAGRAPHS}</div><div class=footer>Copyright 2020</div></body>",
    f"<body><section>{PARAGRAPHS}</section></body>",
    f"<body><table><tr><td>{MENU}</td><td>{PARAGRAPHS}</td></tr></table>{FOOT}</body>",
    f'<body><nav>{MENU}</nav><div class="entry-content">{PARAGRAPHS}</div>{FOOT}</body>',
    f'<body><div id="page"><div id="top">{MENU}</div><div><div>{PARAGRAPHS}</div></div></div>{FOOT}</body>',
])
def test_articles_in_plain_layouts(page):
    assert html_text.default_model().text(page) == "\n".join(SENTENCES)


def test_odd_markup_stops_no_job(spark):
    pages = [f"<body><![foo[x]]><![if IE]><article>{PARAGRAPHS}</article>", "<![", "<div>" * 20_000 + "</p>" * 20_000 + "</ul>" * 20_000]
    table = spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "page_id int, html string")
    found = dict(table.select("page_id", html_text.main_text(F.col("html"))).collect())
    assert found[0] == "\n".join(SENTENCES) and found[2] == ""


def test_long_numbers_stop_no_job(spark):
    texts = ["0" * 5000 + ".1.1.1", " ".join(str(k * 7919) for k in range(20_000)), "Call 555-123-4567 or tel 726 555 7857"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.found for r in table.select("doc_id", pii.find_private(F.col("text")).alias("found")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].base] == [("ip", 0, 5006)]
    assert [(s.kind, texts[2][s.start : s.end]) for s in found[2].added] == [("phone", "555-123-4567"), ("phone", "726 555 7857")]


def test_a_region_read_in_parts_gives_the_same_spans():
    """All numbers are made up for the test."""
    model = pii.default_model()
    text = " ".join(line for line, _ in pii.labelled_regions(60, seed=12))
    text = "".join(c if c in "0123456789 +().-" else " " for c in text)
    whole = list(pii.decoded(model, text, 0, len(text), size=10**9))
    assert whole and list(pii.decoded(model, text, 0, len(text), size=200)) == whole


def test_personal_data_patterns_and_model():
    """All names and numbers are made up for the test."""
    text = "x a.b@c.example.com, 10.0.0.1 and 300.1.1.1; +1 (726) 555-7857 4325404893167225. Ann (at) mail (dot) com"
    base, added = pii.private_spans(text, pii.default_model())
    assert [(k, text[s:e]) for k, s, e in base] == [("email", "a.b@c.example.com"), ("ip", "10.0.0.1")]
    assert [(k, text[s:e]) for k, s, e in added] == [("phone", "+1 (726) 555-7857"), ("card", "4325404893167225"), ("email", "Ann (at) mail (dot) com")]
    assert pii.private_spans(None, pii.default_model()) == ([], [])


def test_address_pattern_equals_the_plain_expression():
    plain, pick = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices("12...", k=16))
        found = [(s, e) for k, s, e in pii.pattern_spans(text) if k == "ip"]
        assert found == [m.span() for m in plain.finditer(text) if pii._is_ip(m[0])]
    assert pii.pattern_spans("1" * 300_000) == []


def test_email_pattern_equals_the_plain_expression():
    plain, pick = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choices("ab@@.. -é", k=14))
        assert [(s, e) for k, s, e in pii.pattern_spans(text) if k == "email"] == [m.span() for m in plain.finditer(text)]


def test_model_finds_spans_in_unseen_lines():
    model, lines = pii.default_model(), pii.labelled_regions(200, seed=77)
    assert np.mean([model.best(pii.Region(line, 0, len(line))) == spans for line, spans in lines]) > 0.95


def test_cross_entropy_difference_prefers_the_target(spark):
    """Made up: good documents use other words than the rest."""
    pick = random.Random(4)
    words = {q: [prose(1000 + 200 * q + k, 1) for k in range(150)] for q in (0, 1)}
    rows = [(i, " ".join(pick.choices(words[i % 2] + words[0][:50], k=80)), "a") for i in range(400)]
    marks = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = lm_scores.cross_entropy_difference(documents(spark, rows + ODD), marks).collect()
    assert len(scored) == 400 + len(ODD)
    held = {r.doc_id: r.difference for r in scored if r.doc_id is not None and r.doc_id % 5 == 0 and r.words == 80}
    good, other = [d for i, d in held.items() if i % 2], [d for i, d in held.items() if not i % 2]
    assert max(good) < min(other)
    assert all(r.difference is None for r in scored if r.words == 0)


def test_losses_are_those_of_exact_counts(spark):
    """Made up: many more pairs of words than documents."""
    rows = [(i, prose(i, 150) + " of the" * (i % 3), "a") for i in range(60)]
    marks = spark.createDataFrame([(i, int(i % 2)) for i in range(60)], "doc_id int, quality int")
    split = {i: text.split() for i, text, _ in rows}
    target = {i for i in split if i % 2 and zlib.crc32(str(i).encode()) % 5}
    vocabulary = len({w for words in split.values() for w in words})

    def loss(words, corpus):
        one = collections.Counter(w for other in corpus for w in other)
        two = collections.Counter(p for other in corpus for p in itertools.pairwise(other))
        alone = {w: (one[w] + 0.5) / (one.total() + 0.5 * vocabulary) for w in words}
        after = [(two[a, b] + 20 * alone[b]) / (one[a] + 20) for a, b in itertools.pairwise(words)]
        return -(np.log(alone[words[0]]) + np.log(after).sum()) / len(words)

    scored = lm_scores.cross_entropy_difference(documents(spark, rows), marks, block_chars=500).collect()
    assert sorted(r.doc_id for r in scored) == sorted(split)
    for r in scored:
        words = split[r.doc_id]
        assert r.words == len(words)
        assert r.background_loss == pytest.approx(loss(words, [w for i, w in split.items() if i != r.doc_id]))
        assert r.target_loss == pytest.approx(loss(words, [split[i] for i in target - {r.doc_id}]))


def test_every_good_document_is_in_the_target(spark):
    """Labels of other documents, however many, leave the losses as they are."""
    docs = documents(spark, [(i, prose(i), "a") for i in range(40)])
    few = spark.range(40).selectExpr("id as doc_id", "1 as quality")
    many = spark.range(60_000).selectExpr("id as doc_id", "1 as quality")
    found = [{r.doc_id: r.target_loss for r in lm_scores.cross_entropy_difference(docs, marks).collect()} for marks in (few, many)]
    assert found[0] == pytest.approx(found[1])


def test_excerpts_with_words_replaced_near_their_ends_are_found(spark):
    """Made up: "0" marks the replaced words of an excerpt."""
    leaks = ["111111111111" + "0111", "110111111111111011", "11011101111111011011", "1110111111111"]
    clean = ["110" * 6, "1" * 10]
    item = prose(900, 60).split()
    rows = []
    for k, marks in enumerate(leaks + clean):
        excerpt = [w if m == "1" else "zz" for w, m in zip(item[20:], marks)]
        rows.append((k, f"{prose(k + 910, 30)} {' '.join(excerpt)} {prose(k + 950, 30)}", "a"))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontamination.find_leaks(documents(spark, rows), bench).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(leaks)))
    assert all(r.words >= 13 and r.similarity >= 0.8 for r in found)


def test_a_repeated_phrase_is_no_long_work():
    """Made up: a document and an item that say one word over and over."""
    index = decontamination.SeedIndex.build([(1, "so " * 500), (2, prose(1))], 0.8)
    started = time.process_time()
    found = index.leaks(prose(1) + " so" * 16_000, 0.8, 13)
    assert [(f["item_id"], f["first_word"], f["words"]) for f in found] == [(1, 60, 500), (2, 0, 60)]
    assert time.process_time() - started < 5


def test_short_items_are_found_wherever_enough_words_match():
    """Made up: every way to replace up to a fifth of an item's words."""
    for n in range(1, 13):
        item = prose(n, n).split()
        index = decontamination.SeedIndex.build([(n, " ".join(item))], 0.8)
        for gone in itertools.combinations(range(n), n // 5):
            changed = ["zz" if k in gone else w for k, w in enumerate(item)]
            found = index.leaks(f"yy xx {' '.join(changed)} xx yy", 0.8, 13)
            assert [(f["first_word"], f["words"]) for f in found] == [(2, n)]
        assert index.leaks("yy xx yy", 0.8, 13) == []
