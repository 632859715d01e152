"""Manifest, phrases and secrets against brute-force versions.

All texts, keys and passwords here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkprep.llm import collocations, merkle, secrets

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id int, key string, digest string, "
          "tree string, at int, n int, row int, size int, place int")


def documents(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, l, s, None if t is None else len(t), 1, "k", "d", "t", 2, 3, 4, 5, 6)
                                  for i, t, l, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    dice = random.Random(11)
    words = ["the", "of", "Zug", "été", "文字", "a", "new", "york", "city", "x1"]
    rows = []
    for i in range(90):
        text = "".join(dice.choice(words) + dice.choice((" ", " ", " ", "  ", "\t", ". ", ",", "\n")) for _ in range(dice.randint(0, 60)))
        rows.append((i, text + " New York City", dice.choice(("en", "en", "de", None)), dice.choice(("a", "b/c", None))))
    long_text = "new york city hall " * 20_000
    return rows + [(90, None, None, None), (91, "", "en", "a"), (92, " . , ", "fr", "a"), (93, long_text, "en", "a"),
                   (93, long_text, "en", "a"), (93, "other", "en", "a"), (None, "no id", "en", "a")]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def runs(level, fanout):
    return [level[i:i + fanout] for i in range(0, len(level), fanout)]


def brute_tree(leaves, fanout):
    """The root, and per leaf the digests before and after it on every level."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            run = runs(level, fanout)[place // fanout]
            proof.append(("".join(run[:place % fanout]), "".join(run[place % fanout + 1:])))
        level = [sha(*run) for run in runs(level, fanout)]
        places = [p // fanout for p in places]
    return level[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_trees_built_in_memory(spark, odd_rows, fanout):
    docs = documents(spark, odd_rows)
    got = merkle.manifest(docs, ["doc_id", "source", "text"], "lang", "doc_id", fanout, carry=["tree"])
    assert got.columns == ["doc_id", "tree", "leaf", "subroot", "root", "proof"]

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = defaultdict(list)
    for i, text, lang, source in odd_rows:
        trees[lang].append((i is not None, i or 0, sha(*map(field, (i, source, text)))))
    names = sorted(trees, key=lambda name: (name is not None, name or ""))
    built = [brute_tree([leaf for *_, leaf in sorted(trees[name])], fanout) for name in names]
    root, above = brute_tree([subroot for subroot, _ in built], fanout)
    expected = [(i if known else None, leaf, subroot, root, proof + above[k])
                for k, (name, (subroot, proofs)) in enumerate(zip(names, built))
                for (known, i, leaf), proof in zip(sorted(trees[name]), proofs)]
    rows = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert got.filter(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert got.filter(merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_manifest_of_one_row_and_of_none(spark):
    one = merkle.manifest(documents(spark, [(1, "x", "en", "a")]), ["text"], "lang", "doc_id").first()
    assert one.root == one.leaf == one.subroot == sha("1:x") and one.proof == []
    assert merkle.manifest(documents(spark, []), ["text"], "lang", "doc_id").count() == 0


def brute_phrases(rows, min_count, longest):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return {(lang, " ".join(p)): n for lang, c in counts.items() for p, n in c.items() if n >= min_count}, total


@pytest.mark.parametrize("sample", [0.0001, 0.3, 1.0])
def test_phrase_counts_do_not_depend_on_the_sample(spark, odd_rows, sample):
    docs = documents(spark, odd_rows).repartition(3)
    expected, total = brute_phrases(odd_rows, 4, 4)
    got = collocations.frequent_phrases(docs, min_count=4, longest=4, sample=sample).collect()
    assert {(r.lang, r.phrase): r.n for r in got if r["size"]} == expected
    assert {r.lang: r.n for r in got if not r["size"]} == {k: n for k, n in total.items() if n}
    assert len(got) == len(expected) + sum(n > 0 for n in total.values())


def test_collocations_keep_the_longest_phrase(spark, odd_rows):
    got = collocations.collocations(documents(spark, odd_rows), min_count=4, top=5).collect()
    known, total = brute_phrases(odd_rows, 4, 3)
    assert max(Counter(r.lang for r in got).values()) == 5
    for r in got:
        words = r.phrase.split(" ")
        cuts = [(known[r.lang, " ".join(words[:k])], known[r.lang, " ".join(words[k:])]) for k in range(1, len(words))]
        scores = [1_000_000 * r.a ** 2 // (left * right) for left, right in cuts]
        assert r.a == known[r.lang, r.phrase] and r.n == total[r.lang]
        assert r.score == min(scores) and (r.l, r.r) == cuts[scores.index(r.score)]
        longer = [n for (lang, p), n in known.items() if lang == r.lang and p != r.phrase and f" {r.phrase} " in f" {p} "]
        assert all(100 * n < 50 * r.a for n in longer)
    assert ("de", "new york city") in {(r.lang, r.phrase) for r in got}
    assert collocations.collocations(documents(spark, [])).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 2, 3_000_000_019), ("en", "a", 1, 4_000_000_007), ("en", "b", 1, 5_000_000_029), ("en", "", 0, 10 ** 12)]
    monkeypatch.setattr(collocations, "frequent_phrases",
                        lambda *_: spark.createDataFrame(counts, "lang string, phrase string, size int, n long"))
    assert collocations.collocations(None).first().score == 10 ** 6 * 3_000_000_019 ** 2 // (4_000_000_007 * 5_000_000_029)


KEY = "AKIA" + "Q7RT2M9XK4BD6PLW"  # made up
TOKEN = "Zk8vQ2mT7xLp4RsN9wBc3HdF"  # made up


def test_spans_of_each_kind():
    def spans(text):
        return [(s, secrets.KINDS[k], text[s:e]) for s, k, e, _ in secrets.candidates(text)]

    assert spans(f"éé {KEY} end") == [(3, "access", KEY)]
    assert spans("API_KEY: 'abcdef-12345.x'") == [(0, "assign", "API_KEY: 'abcdef-12345.x")]
    assert spans("token=" + "0a" * 10) == [(0, "assign", "token=" + "0a" * 10), (6, "hex", "0a" * 10)]
    assert spans(f"see {TOKEN}.") == [] and spans(f"see {TOKEN} now") == [(4, "random", TOKEN)]
    assert spans("token=secret:abcdefghijklmn") == []  # the short match ends behind "secret"
    assert spans("paſsword=abcdefghijklmn AKIASHORT 0a0a0a0a ANOTHERLONGSTRING_without_digits") == []


def test_verdicts_follow_the_owners(spark):
    text = f"key {KEY} here"
    rows = [(i, text, "en", f"host/owner{i % 3}/repo{i}") for i in range(6)]  # three owners
    rows += [(10, f"mine {TOKEN} end", "en", "host/one/a"), (11, f"mine {TOKEN} end", "en", "host/one/b")]  # one owner
    rows += [(12, "password=zzzzzzzzzzzzzzzz", "en", None), (13, None, "en", None), (13, "", "en", None), (None, text, None, None)]
    got = secrets.find_secrets(documents(spark, rows))
    assert got.columns == ["doc_id", "spans"]
    found = sorted(((r.doc_id, [(s.kind, s.start, s.end, s.verdict) for s in r.spans]) for r in got.collect()), key=str)
    copied = [("access", 4, 24, "copied")]
    live = [("random", 5, 29, "live")]
    assert found == sorted([(i, copied) for i in range(6)] + [(None, copied), (10, live), (11, live), (13, []), (13, []),
                                                              (12, [("assign", 0, 25, "weak")])], key=str)
    assert secrets.find_secrets(documents(spark, [])).count() == 0
