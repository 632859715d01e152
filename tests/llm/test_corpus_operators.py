"""The corpus operators against brute-force versions on small made-up rows.

All texts, pages and labels here are invented for the tests.
"""

import collections
import hashlib
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import (
    components,
    decontaminate,
    exact_dedup,
    gru,
    language_id,
    language_model,
    main_text,
    mixing,
    near_dedup,
    quality,
    token_counts,
    warc,
)
from sparkprep.llm.html_tree import blocks, parse

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, size string, n string, word string"


def documents(spark, rows):
    """Documents with columns whose names the operators use inside."""
    full = [(i, t, l, s, None if t is None else len(t), 1, "x", "y", "z") for i, t, l, s in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    dice = random.Random(4)
    vocabulary = ["".join(dice.choices("abcdefghij", k=dice.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(120):
        text = " ".join(dice.choices(vocabulary, k=dice.randint(1, 200)))
        rows.append((i, text, dice.choice(("en", "de", None)), dice.choice(("a", "b", "B", None))))
    for i in range(120, 200):  # exact and near copies
        words = rows[dice.choice((3, 5, 7, dice.randrange(60)))][1].split()
        for _ in range(dice.choice((0, 0, 1, 1, 2, 5))):
            words[dice.randrange(len(words))] = dice.choice(vocabulary)
        rows.append((i, " ".join(words), "en", "a"))
    rows += [(200, None, "en", "a"), (201, "", None, None), (202, " \n ", "de", "b"), (203, "123 !!", "en", "a"),
             (204, "Ünï   çode", None, "c"), (205, "word " * 30_000, "en", "a"), (205, "word " * 30_000, "en", "a")]
    return documents(spark, rows)


def pandas(df):
    return df.toPandas()


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for i, text in texts_of(docs):
        groups[text].append(i)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.copy_groups(docs, salts=2).collect())) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def jaccard_groups(rows):
    sets = {}
    for i, text in rows:
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"REGION_ROWS": 4, "BLOCK_SHINGLES": 500}])
def test_near_copies(docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_dedup, name, value)
    expected = jaccard_groups(texts_of(docs))
    found = near_dedup.near_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)


def test_near_copies_of_a_large_cluster_with_several_families(spark, monkeypatch):
    """Members that are only linked through their own family's original are found in a cluster of any size."""
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    dice = random.Random(8)
    shared, rows = [f"s{i}" for i in range(225)], []
    for family in range(3):
        original = shared + [f"f{family}x{i}" for i in range(35)]
        rows.append(original)
        for copy in range(40):
            words = list(original)
            for place in dice.sample(range(0, 260, 7), 3):
                words[place] = f"c{family}x{copy}x{place}"
            rows.append(words)
    dice.shuffle(rows)
    docs = documents(spark, [(i, " ".join(words), None, None) for i, words in enumerate(rows)])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs).collect()}
    assert found == jaccard_groups(texts_of(docs))


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 100), (7, 7)] + [(200, 200 + i) for i in range(1, 20)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, 100: 50, **{200 + i: 200 for i in range(1, 20)}}


def brute_hits(docs, items):
    windows = collections.defaultdict(set)
    for name, text in items:
        words = decontaminate.words((text or "").encode())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(name))
    out = {}
    for i, text in texts_of(docs):
        words, hit, names = decontaminate.words(text.encode()), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        out[i] = (len(words), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_benchmark_overlap(spark, docs, block_words):
    some = [t for _, t in texts_of(docs) if len(t.split()) > 40][:8]
    items = [(k, " ".join(t.upper().replace(" ", "-- ", 3).split()[5:5 + 9 + k])) for k, t in enumerate(some)]
    items += [(20, "word word word"), (21, None), (22, ""), (23, "never seen anywhere " * 5), (24, items[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark, block_words=block_words).distinct().collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == brute_hits(docs, items)
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_proximity(spark):
    rows = [(1, "alpha x x x beta gamma", None, None), (2, "alpha " + "x " * 30 + "beta gamma", None, None)]
    benchmark = spark.createDataFrame([(5, "gamma alpha beta")], "item_id long, text string")
    found = decontaminate.contamination(documents(spark, rows), benchmark, near=8).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in found} == {1: ([], ["5"]), 2: ([], [])}


def test_source_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 2, "e": 0, None: 50}
    weights = dict(zip(["a", "b", "c", "d", "e", None], itertools.cycle((5, 2, 1))))
    capped, total = set(), sum(sizes.values())
    while True:
        share = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        more = {s for s in sizes if s not in capped and share * weights[s] > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    for row in found:
        assert row.target == pytest.approx(3 * sizes[row.source] if row.source in capped else share * weights[row.source])


def test_mix(docs):
    found = pandas(mixing.mix(docs, group_rows=40))
    again = pandas(mixing.mix(docs.repartition(3), group_rows=40))
    assert len(found) == docs.count()
    key = ["doc_id", "copies"]
    assert found.sort_values(key)[key].values.tolist() == again.sort_values(key)[key].values.tolist()
    assert (found["taken"] == found["copies"] * found["size"]).all() and found["copies"].between(0, 3).all()
    assert set(mixing.mixed(docs).columns) == {*docs.columns, "copy_no"}


def test_settling_keeps_chances_and_totals():
    size = np.array([900, 300, 250, 200, 150, 120, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5, 5, 5])
    rows = pd.DataFrame({"doc_id": range(len(size)), "source": "a", "size": size, "part": 0.4})
    runs = [mixing.settle(rows, seed, True).sort_values("doc_id")["part"].to_numpy() for seed in range(600)]
    assert set(np.unique(runs)) == {0.0, 1.0}
    assert np.abs(np.mean(runs, 0) - 0.4).max() < 0.09
    assert np.abs(runs @ size - 0.4 * size.sum()).mean() < 0.05 * size.sum()


SYLLABLES = {"xx": ("ka", "mo", "ti", "ru"), "yy": ("sch", "ein", "gro", "uff")}


def test_language(spark):
    dice = random.Random(1)
    rows = [(i, " ".join("".join(dice.choices(SYLLABLES[l], k=3)) for _ in range(30)), l, "s")
            for i in range(60) for l in [("xx", "yy")[i % 2]]]
    docs = documents(spark, rows)
    profiles = language_id.fit_profiles(docs.filter("doc_id < 40"))
    probe = documents(spark, rows[40:] + [(90, None, "xx", "s"), (91, "12 34", "xx", "s"), (92, "", None, None)])
    found = {r.doc_id: r for r in language_id.predict_language(probe, profiles).collect()}
    assert all(found[i].lang_pred == l for i, _, l, _ in rows[40:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (90, 91, 92))
    kept = language_id.keep_identified(probe, profiles)
    assert kept.columns == probe.columns and kept.count() == 20
    assert language_id.keep_identified(probe, profiles, languages={"yy"}).count() == 10
    assert {r.lang_pred for r in language_id.predict_language(probe, {}).collect()} == {"und"}


def test_language_agrees_with_plain_distances(spark):
    """Profiles and predictions equal those counted letter by letter."""
    def grams(text):
        text = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
        text = " ".join(["", *text.split(), ""])
        found = collections.Counter(text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        del found[" "]
        return found

    def order(found):  # ties by the packed code of the n-gram
        return sorted(found, key=lambda g: (-found[g], sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))))[:400]

    dice = random.Random(8)
    rows = [(i, " ".join("".join(dice.choices(SYLLABLES[l] + ("la", "\u00d6n", "-"), k=3)) for _ in range(dice.randint(1, 9))), l, "s")
            for i in range(80) for l in [("xx", "yy")[i % 2]]]
    totals = {l: collections.Counter() for l in SYLLABLES}
    for _, text, l, _ in rows[:60]:
        totals[l].update(grams(text))
    profiles = {l: {g: i for i, g in enumerate(order(c))} for l, c in totals.items()}
    docs = documents(spark, rows)
    found = language_id.predict_language(docs, language_id.fit_profiles(docs.filter("doc_id < 60")))
    scores = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    for i, text, _, _ in rows:
        own = order(grams(text))
        near = {l: 1 - np.mean([min(abs(p[g] - k), 400) if g in p else 400 for k, g in enumerate(own)]) / 400
                for l, p in profiles.items()}
        best = max(sorted(near), key=near.get)
        assert scores[i][0] == best and scores[i][1] == pytest.approx(near[best])


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(0)
    rows, starts, labels = rng.random((9, quality.FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = {k: v + rng.normal(0, 0.1, v.shape) for k, v in quality.train([], np.empty(0)).items()}

    def loss():
        p = quality._forward(model, rows, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in quality._gradients(model, rows, starts, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model[name][at] += 1e-5
        high = loss()
        model[name][at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3, abs=1e-8)
        model[name][at] += 1e-5


def test_quality_learns(spark):
    dice = random.Random(2)
    rows = []
    for i in range(300):
        words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(dice.randint(20, 300))]
        rows.append((i, " ".join(w.upper() + "!!" if i % 3 == 0 and k < 80 else w for k, w in enumerate(words)), None, None))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    docs = documents(spark, rows + [(900, None, None, None), (901, "", None, None)])
    model = quality.fit_quality(docs, labels.filter("doc_id < 200"))
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95


def test_gru_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = {k: v.astype(np.float64) for k, v in gru.new_model(5).items()}
    model["output"] += rng.normal(0, 0.5, model["output"].shape)
    y = rng.integers(0, 5, (6, 3))
    x = np.concatenate((np.full((1, 3), 5), y[:-1]))
    x[3, 1] = 5  # a new text begins inside the window
    size = gru.HIDDEN

    def loss():
        h, total = np.zeros((3, size)), 0.0
        for t in range(6):
            h = h * (x[t] != 5)[:, None]
            given, held = model["input"][x[t]], h @ model["state"]
            keep, reset = (1 / (1 + np.exp(-(given + held)[:, i * size:(i + 1) * size])) for i in (0, 1))
            new = np.tanh(given[:, 2 * size:] + reset * held[:, 2 * size:])
            h = keep * h + (1 - keep) * new
            scores = h @ model["output"] + model["bias"]
            total -= (scores[np.arange(3), y[t]] - np.log(np.exp(scores).sum(1))).sum()
        return total / y.size

    for name, gradient in gru._window_gradients(model, x, y, np.zeros((size, 3)), 5)[0].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model[name][at] += 1e-4
        high = loss()
        model[name][at] -= 2e-4
        assert (high - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-2)
        model[name][at] += 1e-4


def test_gru_learns_and_carries_its_state():
    texts = [np.array([0, 1, 2, 3] * 30), np.array([3, 2, 1, 0] * 20)] * 40
    model = gru.train(gru.new_model(4), texts, epochs=300)
    found = gru.log_likelihoods(model, [texts[0], texts[1], np.array([2])], together=2)
    assert found[0] / 120 > -0.2 and found[1] / 80 > -0.2
    assert gru.log_likelihoods(model, [texts[0]])[0] == pytest.approx(found[0], rel=1e-4)


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_language_model_counts(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    learn = F.col("doc_id") % 3 != 0
    found = language_model.score_texts(docs, learn).collect()
    assert len(found) == docs.count()
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts_of(docs)}
    counts = collections.Counter()
    for i, _ in texts_of(docs):
        counts.update(tokens[i] if i % 3 else [])
    for row in found:
        own = tokens[row.doc_id]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_word_shares_add_up_to_one():
    top = [(b"the", 50), (b"of", 30), *((f"w{i}en".encode(), 9) for i in range(60))]
    tails = [(b"en", 12, 5), (b"th", 3, 3)]
    frequent = {w: i for i, (w, _) in enumerate(top)}
    by_kind = np.random.default_rng(2).integers(0, 9, (len(top) + language_model.ENDINGS, language_model.KINDS))
    classes = language_model.build_classes(np.array([n for _, n in top]), tails, 7, by_kind)
    shares = np.zeros(len(classes.size_log))
    for word, n in top:
        shares[classes.of(language_model.number_words([word], frequent))[0]] += n + 1
    for ending, n, kinds in tails:
        shares[classes.of(language_model.number_words([b"xx" + ending], frequent))[0]] += n + kinds
    shares[-1 - language_model.KINDS:-1] += 1
    shares[-1] = 8
    used = shares > 0
    assert np.allclose(np.log10(shares[used]), classes.size_log[used])


PAGE = """<!doctype html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>The &amp; title</h1><p>First   <b>bold</b> words, of a text that goes on.<p>Second &lt;one&gt;<br>goes on, and on.
<div class="comments"><p>A reader says something long, at length, about it.</p></div></article>
<form><label>Name</label><input name=q></form><footer>&copy; site</footer>"""


@pytest.mark.parametrize("part, seen", [
    ('<svg class="icon"/>', ""), ("<svg><path d='M0'/><text>no</text></svg>", ""), ("<svg viewBox='0 0 1 1'>", ""),
    ("<button>Go", "Go"), ("<select><option>One</select>", ""), ("<object data='x'>", ""), ("<button>Go</button>", "")])
def test_skipped_elements_end(part, seen):
    page = parse(f"<body><p>before</p><div>{part}</div><p>after</p><svg><g/></svg><button>Send</button><p>last</p></body>")
    assert blocks(page, [True] * len(page.tags)).split() == ["before", *seen.split(), "after", "last"]
    assert parse("<p>text</p><script>if (a) <p>b</p>").texts == [(1, "text", True)]


def test_quotes_open_values_only_behind_an_equals_sign():
    page = parse("<p>one</p><img alt='It's here'><p>two</p><p>it's three</p><a title='a > b'>four</a><p class=x'y>five")
    assert blocks(page, [True] * len(page.tags)).split("\n") == ["one", "two", "it's three", "four", "five"]


def test_main_text(spark):
    assert blocks(parse("<p>a<i>b</i> c<li>d<!-- x --><li>e &#233;<td"), [True] * 9) == "ab c\nd\ne é"
    dice = random.Random(3)

    def line():
        return " ".join("".join(dice.choices("abcdefg", k=5)) for _ in range(dice.randint(5, 60))) + ", and so on."

    pages = [(i, f"u{i}", f"<body><nav><a href=1>{line()[:9]}</a></nav><article>{''.join(f'<p>{line()}</p>' for _ in range(4))}"
              f"</article><footer>{line()[:20]}</footer></body>") for i in range(150)]
    trees = main_text.fit_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    story = "".join(f"<p>{line()}</p>" for _ in range(4))
    state = [(f"<body class='has-sidebar no-comments'><nav><a href=1>x</a></nav><article class='post comments-open'>{story}</article>"
              "<footer>end</footer></body>")]
    whole = blocks(parse(story), [True] * 5)
    found = main_text.extract_main_text(spark.createDataFrame([(1, "u", state[0])], "page_id long, url string, html string"), trees)
    assert found.first().text == whole
    odd = [(1, None, PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<<<>>>&&"), (4, "u", "<div>" * 3000)]
    found = main_text.extract_main_text(spark.createDataFrame(odd, "page_id long, url string, html string"), trees).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 5 and all(r.n_chars == len(r.text) for r in found)
    assert texts[1] == "The & title\nFirst bold words, of a text that goes on.\nSecond <one> goes on, and on."
    assert texts[2] == texts[3] == ""


def test_kept_elements_have_kept_parents():
    rng = np.random.default_rng(5)
    page = parse("<div><p>a<b>b</b></p><ul><li>c<li>d</ul></div>")
    for _ in range(50):
        odds = rng.normal(0, 2, len(page.tags))
        best = max((c for c in itertools.product((False, True), repeat=len(odds) - 1)
                    if all(not k or p == 0 or c[p - 1] for k, p in zip(c, page.parents[1:], strict=True))),
                   key=lambda c: sum(-np.log1p(np.exp(-o if k else o)) for k, o in zip(c, odds[1:], strict=True)))
        assert main_text.decode(page, odds)[1:] == list(best)


def test_archives_come_back(spark, tmp_path):
    long = "<p>x\r\n\r\nWARC/1.1\r\n é</p>" * 90
    rows = [(1, "http://www.a.com/x/", long), (2, "https://a.com/x?utm_source=f", long), (3, "http://b.com/\r\nq", "short"),
            (4, None, "short"), (5, "http://a.com/x#top", long), (6, "::bad[", None), (7, "http://c.com", long + "!")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2026-01-01 00:00:00")
    found = warc.merge_index(warc.read_index(spark, path)).collect()
    by_page = {r.page_id: r for r in found}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (by_page[i].payload_bytes, by_page[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (by_page[i].record_type, by_page[i].refers_to) == (("revisit", 5) if i in (1, 2) else ("response", None))
    assert [r.page_id for r in found if r.url_key == "com,a)/x"] == [1, 2, 5]
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)


def test_loser_tree():
    dice = random.Random(6)
    for k in range(7):
        runs = [sorted(dice.choices(range(9), k=dice.randint(0, 6))) for _ in range(k)]
        merged = list(warc.merge_runs(runs))
        assert merged == sorted(((r, i) for r, run in enumerate(runs) for i in range(len(run))), key=lambda x: (runs[x[0]][x[1]], x))


def test_tokens_of_sections(docs):
    ranks = token_counts.read_ranks()
    found = pandas(token_counts.section_tokens(docs, ranks))
    encoder = token_counts.encoding(ranks)[0]
    for i, text in dict(texts_of(docs)).items():
        own = found[found["doc_id"] == i].drop_duplicates().sort_values("section")
        assert own["n_tokens"].sum() == len(encoder.encode_ordinary(text)) == own["doc_tokens"].iloc[0]
        assert "".join(text[a:b] for a, b in zip(own["start"], own["end"], strict=True)) == text


def test_tokens_across_borders():
    starts, ends = np.array([0, 3, 7, 8]), np.array([3, 7, 8, 12])
    assert attribute_list(starts, ends, [0, 5, 12]) == [2, 2]  # two characters on either side: the earlier section
    assert attribute_list(starts, ends, [0, 4, 12]) == [1, 3]
    assert attribute_list(np.array([0]), np.array([9]), [0, 1, 8, 9]) == [0, 1, 0]


def attribute_list(starts, ends, borders):
    return token_counts.attribute(starts, ends, np.array(borders)).tolist()


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    warc.write_archives(pages, str(tmp_path / "none"), "2026-01-01 00:00:00")
    results = [exact_dedup.copy_groups(none), near_dedup.near_groups(none), mixing.mix(none), mixing.mixed(none),
               decontaminate.contamination(none, benchmark), quality.score_quality(none, quality.fit_quality(none, labels)),
               language_id.predict_language(none, language_id.fit_profiles(none)),
               language_model.score_texts(none, F.lit(True)), token_counts.section_tokens(none, token_counts.read_ranks()),
               main_text.extract_main_text(pages, main_text.fit_main_text(pages)),
               warc.merge_index(warc.read_index(spark, str(tmp_path / "none")))]
    assert [r.count() for r in results] == [0] * len(results)
