"""The text jobs over a small data folder, each against a plain Python version of what it returns."""

import hashlib
import itertools
import re

import pytest
import xxhash

from trendsmith.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(words):
    """Made-up documents: copies, shared passages, benchmark passages, repeated lines, made-up keys, and odd ones."""
    base = {n: words(90, n) for n in range(12)}
    base |= {20: base[1], 21: base[2][:44] + ["Other"] + base[2][45:], 22: words(9, 70) + base[3][10:75] + words(9, 71),
             23: base[4][:10], 24: ["ABC"] * 130, 25: words(20, 72) + base[5][30:45], 26: ["one", "two"]}
    plain = {n: " ".join(w) for n, w in base.items()}
    return plain | {40: None, 41: "", 42: " \n\x0b", 43: "Één woord ЖЖ 🙂 #a|b\nx y\n\nx y\n", 44: "x" * 5_000,
                    45: 'password="hunter22" AKIA' + "Z9" * 9 + " and " + "0a" * 13 + " secret:abc", 46: "line one two\n" * 30}


@pytest.fixture(scope="module")
def items(texts):
    return [("b", " ".join(texts[5].upper().split()[30:45])), ("a", texts[6]), ("s", "One, TWO"), ("z", None), ("n", "none of this is anywhere")]


@pytest.fixture(scope="module")
def folder(spark, docs, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs(texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    page = "<p>één 🙂</p>" * 9
    pages = [(4, "http://a-casino.example.net/en/x?y#z", page), (2, None, page), (7, "https://b.org/fr", None), (9, "http://c.com", "<p>small</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r.pop(key): r for r in rows}


def test_secret_scan(spark, folder, texts):
    formats = (("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
               ("access", r"(AKIA[A-Z0-9]+)", 1, 20), ("hex", r"([0-9a-f]+)", 1, 24))
    got = by_id(queries.secret_scan(spark, folder))
    for n, text in texts.items():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(formats)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        assert got[n]["base_sha256"] == sha(",".join(f"{formats[k][0]}:{a}:{b}" for a, k, b in spans)), n
        assert [got[n][f"n_{kind}"] for kind, *_ in formats] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert {f"{formats[k][0]}:{a}:{b}" for a, k, b in spans} <= set(got[n]["spans"].split(",") if got[n]["spans"] else [])
    assert (got[45]["n_assign"], got[45]["n_access"], got[45]["n_hex"]) == (1, 1, 1)


def test_web_archive(spark, folder):
    got = by_id(queries.web_archive(spark, folder), "page_id")
    assert {n: (r["record_type"], r["refers_to"]) for n, r in got.items()} == {
        2: ("response", None), 4: ("revisit", 2), 7: ("response", None), 9: ("response", None)}
    assert got[7]["payload_digest"] == sha("") and got[7]["payload_bytes"] == 0
    assert got[4]["payload_digest"] == sha("<p>één 🙂</p>" * 9)


def test_near_duplicate_groups(spark, folder, texts):
    def fingerprint(text):
        found = SPACED.findall((text or "").translate(LOWER))
        shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    prints = {n: fingerprint(t) for n, t in texts.items()}
    root = {n: n for n in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    assert by_id(queries.near_duplicate_groups(spark, folder)) == {
        n: {"fingerprint": f"{prints[n]:016x}", "component_id": root[n]} for n in texts}


def test_repeated_passages(spark, folder, texts):
    split = {n: SPACED.findall(t or "") for n, t in texts.items()}
    first = {}
    for n in sorted(split):
        for i in range(len(split[n]) - 49):
            first.setdefault(tuple(split[n][i:i + 50]), n)
    expected = {}
    for n, found in split.items():
        gone = {j for i in range(len(found) - 49) if first[tuple(found[i:i + 50])] < n for j in range(i, i + 50)}
        expected[n] = {"n_words": len(found), "n_removed": len(gone),
                       "kept_sha256": sha(" ".join(w for j, w in enumerate(found) if j not in gone))}
    assert expected[20]["n_removed"] == 90 and expected[22]["n_removed"] == 65 and expected[24]["n_removed"] == 0
    assert by_id(queries.repeated_passages(spark, folder)) == expected


def test_quality_verdicts(spark, folder, texts):
    got = by_id(queries.quality_verdicts(spark, folder))
    for n, text in texts.items():
        found, lines = SPACED.findall(text or ""), [line for line in (text or "").split("\n") if SPACED.search(line)]
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        mine = got[n]
        assert (mine["n_words"], mine["word_chars"], mine["n_symbols"], mine["n_dup_lines"], mine["n_repeat_words"], mine["base_failed"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed), n
        assert not (failed and mine["kept"])


def test_benchmark_leaks(spark, folder, texts, items):
    windows = {}
    for item, text in items:
        found = TERMS.findall((text or "").translate(LOWER))
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item)
    expected = {}
    for n, text in texts.items():
        found = TERMS.findall((text or "").translate(LOWER))
        places = [(i, w) for w in windows for i in range(len(found) - len(w) + 1) if tuple(found[i:i + len(w)]) == w]
        hit = {j for i, w in places for j in range(i, i + len(w))}
        leaked = sorted(set().union(*(windows[w] for _, w in places)))
        expected[n] = {"n_words": len(found), "n_hit": len(hit), "n_items": len(leaked), "items_sha256": sha(",".join(leaked)),
                       "contaminated": bool(hit)}
    assert expected[25]["n_hit"] == 15 and expected[26]["n_items"] == 1 and expected[46]["n_hit"] == 60
    assert by_id(queries.benchmark_leaks(spark, folder)) == expected


def test_url_verdicts(spark, folder):
    got = by_id(queries.url_verdicts(spark, folder), "page_id")
    assert got[4] == {"host": "a-casino.example.net", "path": "/en/x", "rule": "example.net/en/", "verdict": "allow"}
    assert got[2] == {"host": "", "path": "", "rule": None, "verdict": got[2]["verdict"]}
    assert got[7]["rule"] is None and {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_packed_sequences(spark, folder, texts):
    rows = queries.packed_sequences(spark, folder).toPandas()
    assert set(rows.doc_id) == set(texts)
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    ends = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g.offset.iloc[1:].to_numpy() == (g.offset + g.length).iloc[:-1].to_numpy()).all() and g.offset.iloc[0] == 0 for _, g in ends)
