"""Operators that compare documents, each against a brute-force version."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendsmith.llm import components, decontaminate, line_dedup, simhash, substring_dedup


def rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def linked(nodes, near):
    """The least node that a chain of near ones reaches, by comparing all pairs."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in itertools.combinations(nodes, 2):
            if near(a, b):
                root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def copies(words):
    """Made-up texts with exact and near copies, shared passages, no words, and no text."""
    texts = {n: words(120, n) for n in range(20)}
    texts |= {20 + n: texts[n] for n in range(5)}
    texts |= {30 + n: texts[n][:60] + ["changed"] + texts[n][61:] for n in range(5)}
    texts |= {40 + n: words(30, 100 + n) + texts[7][20:85] + words(20, 200 + n) for n in range(4)}
    texts |= {50: texts[8][:50], 51: texts[8][:49], 52: texts[9] * 3}
    return {n: " ".join(t) for n, t in texts.items()} | {60: None, 61: "", 62: "\n", 63: "Two words", 64: "two WORDS"}


def test_near_duplicates_match_all_pairs(docs, copies, monkeypatch):
    monkeypatch.setattr(simhash, "RUN", 4)
    prints = {n: simhash.fingerprint_of(t) for n, t in copies.items()}
    expected = linked(sorted(copies), lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4)
    table = docs(copies).withColumn("fp", F.lit("x")).withColumn("component_id", F.lit(0))
    got = rows(simhash.near_duplicates(table), "component_id")
    assert got == {n: (root,) for n, root in expected.items()}
    assert got[20] == (0,) and got[61] == (60,) and got[64] == (63,)
    assert {r.doc_id for r in simhash.keep_first(table).collect()} == set(expected.values())


def test_links_between_tiles_keep_dense_groups_connected():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (6, 200), dtype=np.uint64)
    prints = np.unique(base[:, None] ^ flips)
    u, v = simhash.links(prints[::2], prints[1::2], 4)
    assert len(u) < len(prints)
    root = {int(n): int(n) for n in prints}
    for a, b in zip(u.tolist(), v.tolist()):
        root[a] = b
    assert len(set(root.values())) == 6


def test_components_follow_long_chains_and_hubs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(1_000, n) for n in range(1_001, 1_300)] + [(5, 5), (7, 6)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {n: 0 for n in range(1, 61)} | {n: 1_000 for n in range(1_001, 1_300)}
    assert components.components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("held", [1 << 20, 100])
def test_repeated_passages_match_brute_force(docs, copies, monkeypatch, held):
    monkeypatch.setattr(substring_dedup, "HELD", held)
    split = {n: (t or "").split() for n, t in copies.items()}
    first = {}
    for n in sorted(split):
        for k in range(len(split[n]) - 49):
            first.setdefault(tuple(split[n][k:k + 50]), n)
    expected = {}
    for n, words in split.items():
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < n for j in range(50)}
        expected[n] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = rows(substring_dedup.remove_repeats(docs(copies).repartition(3)), "n_words", "n_removed", "text")
    assert got == expected
    assert expected[20][1] == 120 and expected[40][1] == 65 and expected[50][1] == 50 and expected[51][1] == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1:] == b[at + 1:] or a[at:] == b[at + 1:] or a[at + 1:] == b[at:]


def test_repeated_lines_match_brute_force(docs, words):
    draw = random.Random(4)
    base = [words(n, n) for n in (3, 5, 9, 10, 11, 14, 25, 40)]
    texts = {}
    for n in range(60):
        lines = []
        for line in draw.choices(base, k=4):
            line = list(line)
            for _ in range(draw.choice((0, 0, 1, 2))):
                at = draw.randrange(len(line))
                line[at:at + draw.choice((0, 1))] = draw.choice(([], [draw.choice("xyz")]))
            lines.append(draw.choice((" ", "  ")).join(line))
        texts[n] = "\n".join(lines)
    texts |= {70: None, 71: "", 72: "\n\n", 73: texts[0]}
    lines = [(n, k, line.split()) for n, t in sorted(texts.items()) for k, line in enumerate((t or "").split("\n"))]
    gone = {(n, k) for at, (n, k, line) in enumerate(lines) if (len(line) >= 5 or len("".join(line)) >= 15) and any(
        line == other or (min(len(line), len(other)) >= 10 and one_edit(line, other)) for _, _, other in lines[:at])}
    table = docs(texts).withColumn("doc", F.lit("x")).withColumn("gone", F.lit(1))
    got = {r.row.doc_id: r for r in line_dedup.remove_repeated_lines(table).collect()}
    for n, t in texts.items():
        kept = [line for k, line in enumerate((t or "").split("\n")) if (n, k) not in gone]
        assert (got[n].text, got[n].n_removed) == ("\n".join(kept), sum(a == n for a, _ in gone)), n
    assert got[73].all_gone and not got[70].all_gone and len(gone) > 60


def test_long_lines_of_few_words_are_compared(docs):
    chinese = "".join(chr(0x4E00 + 7 * n) for n in range(40))
    texts = {1: f"{chinese}\nTerms and conditions\nHome", 2: f"{chinese}\nTerms and conditions\nHome",
             3: f"{chinese[:20]}新{chinese[21:]}\nother", 4: f"{chinese[:20]}新的{chinese[22:]}", 5: f"{chinese[::-1]}"}
    got = {r.row.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs(texts)).collect()}
    # The fourth differs by two characters from the first, but by one from the third.
    assert got == {1: texts[1], 2: "Home", 3: "other", 4: "", 5: texts[5]}


def test_a_document_goes_only_if_nothing_new_is_left(docs, words):
    footer = " ".join(words(12, 1))
    texts = {1: f"{footer}\nHome", 2: f"Eggs\nMilk\n{footer}", 3: f"Home\n\n{footer}", 4: f"Milk\n{footer}", 5: "Milk"}
    got = {r.row.doc_id: r.all_gone for r in line_dedup.remove_repeated_lines(docs(texts)).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: False}


def test_texts_without_an_id_are_documents_of_their_own(spark, docs, words):
    shared, other = " ".join(words(60, 1)), [" ".join(words(80, n)) for n in (2, 3)]
    mixed = f"{other[0]}\n{shared}"
    table = docs([(1, shared), (None, shared), (None, mixed), (None, other[1]), (None, "short"), (2, " ".join(other[1].split()[:55])), (2, "brief")])
    cut = sorted((r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(table).filter("doc_id is null").collect())
    assert cut == [(1, 0), (60, 60), (80, 55), (140, 60)]
    lines = {r.row.text: r.text for r in line_dedup.remove_repeated_lines(table).filter("row.doc_id is null").collect()}
    assert lines == {shared: "", mixed: other[0], other[1]: other[1], "short": "short"}
    assert {r.text for r in simhash.keep_first(table).filter("doc_id is null").collect()} >= {mixed, other[1], "short"}
    bench = spark.createDataFrame([(1, shared)], "item_id long, text string")
    clean = decontaminate.remove_contaminated(table, bench).filter("doc_id is null")
    assert {r.text for r in clean.collect()} == {other[1], "short"}


def test_benchmark_passages_match_brute_force(spark, docs, words):
    items = {1: words(40, 1), 2: words(10, 2), 3: words(4, 3), 10: words(12, 2), 4: [], 5: words(40, 1)[5:30], 6: ["sole"]}
    bench = spark.createDataFrame([(i, "; ".join(w)) for i, w in items.items()] + [(7, None)], "item_id long, text string")
    texts = {n: " ".join(words(n, 50 + n) + items[1][n:n + 7 + n] + words(9, 80 + n)) for n in range(12)}
    texts |= {20: " ".join(items[2]).upper(), 21: "-".join(["q"] + items[3] + ["r"]), 22: None, 23: "", 24: "Sole!", 25: "é" + items[6][0]}
    windows = {}
    for i, item in items.items():
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            windows.setdefault(tuple(item[k:k + size]), set()).add(str(i))
    expected = {}
    for n, t in texts.items():
        split = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        hits = [(k, w) for w in windows for k in range(len(split)) if tuple(split[k:k + len(w)]) == w]
        expected[n] = (len(split), len({k + j for k, w in hits for j in range(len(w))}),
                       sorted(set().union(*(windows[w] for _, w in hits))))
    assert rows(decontaminate.find_passages(docs(texts), bench), "n_words", "n_hit", "items") == expected
    assert expected[20][1] == 10 and expected[24][1] == 1 and expected[25][1] == 0
    clean = {r.doc_id for r in decontaminate.remove_contaminated(docs(texts), bench).collect()}
    assert clean == {n for n, (_, hit, _) in expected.items() if not hit}
    assert decontaminate.find_passages(docs(texts), bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_texts_of_many_or_very_long_lines(docs):
    """Two made-up logs whose lines all start alike, and lines of many words with one change."""
    def log(k):
        return "\n".join(f"entry number {k}{i} of the long log says that all went well on this day" for i in range(20_000))
    words = [f"w{i}" for i in range(100_000)]
    edits = [words, [*words[:51_234], "other", *words[51_235:]], [*words[:300], "in", *words[300:]], words[:-1], words[5:]]
    texts = {1: log(1), 2: log(2)} | {n: " ".join(w) for n, w in enumerate(edits, 3)}
    got = line_dedup.remove_repeated_lines(docs(texts)).select("row.doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 19_999), (2, 20_000), (3, 0), (4, 1), (5, 1), (6, 1), (7, 0)]


@pytest.mark.parametrize("run", [3, 256])
def test_edits_at_the_edges_of_hashed_runs(docs, monkeypatch, run):
    monkeypatch.setattr(line_dedup, "RUN", run)
    words = [f"w{i}" for i in range(13)]
    others = [words[:i] + change + words[i + skip:] for i in range(13) for change, skip in (([], 1), (["x"], 1), (["x"], 0))]
    texts = {0: " ".join(words)} | {n: " ".join(w) for n, w in enumerate(others, 1)}
    got = line_dedup.remove_repeated_lines(docs(texts)).filter("n_removed = 1").select("row.doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(1, len(texts)))
