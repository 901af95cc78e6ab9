"""Operators that judge each document alone: secrets, quality, token counts, packing."""

import os
import random
import re
import string
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendsmith.llm import packing, quality, secrets, token_counts, tokenizer

# Made-up texts: empty, without words, with odd white space, long without any space, with special-token text, and with a huge gap.
ODD = {1: None, 2: "", 3: " \n\t ", 4: "één\u00a0woord\x0btwee\nЖ 🙂🙂\n\n", 5: "x" * 60_000, 6: "end <|endoftext|> here\r\n", 7: "a\n" * 3_000,
       8: "gap" + " " * 1_200_000 + "gap" + "\n" * 3, 9: "gap" + " " * 100_000 + "<|endoftext|>"}


@pytest.fixture(scope="module")
def encoder():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def test_packing_restores_every_document(docs, encoder):
    table = docs([*ODD.items(), (None, "no id"), (7, ODD[7])]).withColumn("ids", F.lit(1)).withColumn("n", F.lit("x"))
    pieces = packing.pack(table.repartition(3), size=64).toPandas().sort_values(["sequence_id", "offset"])
    place = pieces.sequence_id * 64 + pieces.offset
    assert place.iloc[0] == 0 and (place + pieces.length).iloc[:-1].tolist() == place.iloc[1:].tolist()
    assert (pieces.offset + pieces.length).max() <= 64
    for doc_id, text in ODD.items():
        mine = pieces[pieces.doc_id == doc_id].sort_values("start", kind="stable")
        ids = encoder(text) + [0]
        assert mine.length.sum() == len(ids) * (2 if doc_id == 7 else 1)
        for row in mine.itertuples():
            part = np.array(ids[row.start:row.start + row.length], "<u4").tobytes()
            assert (row.ids, row.ids_crc32, row.doc_tokens) == (part, zlib.crc32(part), len(ids))
    assert pieces.doc_id.isna().sum() >= 1


def test_no_documents_give_no_rows(docs):
    none = docs({}).filter("doc_id is null")
    assert packing.pack(none).count() == token_counts.section_tokens(none).count() == 0


def test_token_counts_add_up_to_the_whole_document(docs, encoder):
    rows = token_counts.section_tokens(docs(ODD)).toPandas()
    for doc_id, text in ODD.items():
        mine = rows[rows.doc_id == doc_id].sort_values("section")
        assert mine.n_tokens.sum() == len(encoder(text)) == mine.doc_tokens.iloc[0]
        lines = [(text or "")[a:b] for a, b in zip(mine.start, mine.stop)]
        assert lines == (re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""])


def test_tokens_that_cross_a_boundary_count_where_they_start():
    owned, crossing = token_counts.attribute(np.array([2, 3, 1]), np.array([0, 4]))
    assert owned.tolist() == [2, 1] and crossing.tolist() == [1, 0]


def test_quality_rejects_repetition_and_noise_and_keeps_prose(docs, words):
    draw = random.Random(3)
    texts = ODD | {10: " ".join(words(400, 1)), 11: "buy now cheap " * 200, 12: " ".join(words(9, 2)),
                   13: " ".join("".join(map(chr, draw.choices(range(0x4E00, 0x9FA0), k=30))) for _ in range(60)),
                   14: "one two three four five six seven\n" + "one two three four five six seven\n" + " ".join(words(80, 3))}
    rows = {r.doc_id: r.q for r in docs(texts).select("doc_id", quality.quality(F.col("text")).alias("q")).collect()}
    assert rows[10].kept and not rows[10].base_failed
    assert not rows[11].kept and rows[12].base_failed and not rows[12].kept
    assert not rows[13].base_failed and not rows[13].kept
    assert (rows[14].n_dup_lines, rows[14].n_repeat_words) == (1, 14)
    assert (rows[1].n_words, rows[1].kept) == (0, False) and rows[4].n_words == 4 and rows[4].word_chars == 16


def test_secrets_in_known_formats_and_random_strings(spark, docs, words):
    # All keys here are made up for the test.
    key = "q7Zk29XvLm4TpW8sYc3RbN6d"
    texts = ODD | {20: 'api_key = "abc123XYZ" and PASSWORD: short1', 21: "token=tiny", 22: "AKIA" + "Q7" * 8,
                   23: "see " + "0f" * 12 + " there", 24: f"use {key} now", 25: "a_very_long_identifier_name_2 " + " ".join(words(50, 5)),
                   26: "token : " + "ab" * 20, 27: "number 12345678901234567890123"}
    ordinary = [(w, 0) for w in words(3_000, 9)] + [(f"{a}_{b}_{n}", 0) for n, (a, b) in enumerate(zip(words(500, 1), words(500, 2)))]
    samples = spark.createDataFrame(ordinary + [(s, 1) for s in secrets.random_strings(900)], "text string, label int")
    found = {r.doc_id: r for r in secrets.scan(docs(texts), secrets.train(samples), threshold=0.5).collect()}
    assert found[20].spans == "assign:0:20,assign:26:42" and found[21].spans == "" and found[1].spans == ""
    assert (found[22].n_access, found[23].base) == (1, "hex:4:28")
    assert found[24].spans == f"random:4:{4 + len(key)}" and found[24].base == ""
    assert found[25].spans == found[27].spans == ""
    assert found[26].spans == "assign:0:48,hex:8:48"


def test_character_models_tell_held_out_strings_apart(spark):
    # Made-up identifiers from common syllables, as names in text and code look.
    def names(n, seed):
        draw = random.Random(seed)
        parts = ("get", "set", "user", "name", "the", "ing", "er", "tion", "data", "_", "-", "list", "an", "re", "2", "com", "Id", "Map")
        return ["".join(draw.choices(parts, k=draw.randint(3, 9))) for _ in range(n)]
    samples = spark.createDataFrame([(w, 0) for w in names(4_000, 1)] + [(s, 1) for s in secrets.random_strings(1_500)],
                                    "text string, label int")
    ratios = secrets.train(samples)
    keys = [secrets.score(s, ratios) >= 0.5 for s in secrets.random_strings(600, seed=99)]
    plain = [secrets.score(s, ratios) >= 0.5 for s in names(600, 2)]
    assert np.mean(keys) > 0.95 and np.mean(plain) < 0.02


def test_keys_in_a_third_of_the_documents_are_still_found(spark, docs, sf001):
    # All keys here are made up for the test.
    draw = random.Random(8)
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(600).collect()]
    keys = {n: ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(5)] for n in range(0, 600, 3)}
    table = docs({n: " ".join([t, *keys.get(n, [])]) for n, t in enumerate(texts)})
    found = {r.doc_id: r.n_random for r in secrets.secrets_in(table).collect()}
    assert sum(found[n] for n in keys) >= 0.99 * 5 * len(keys)
    assert sum(found[n] for n in found if n not in keys) < 5


def test_keys_of_all_kinds_are_found_at_the_threshold_in_use(spark, sf001):
    # All keys here are made up for the test.
    ratios = secrets.train(secrets.labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet")))
    draw = random.Random(11)
    kinds = {"hex": ("0123456789ABCDEF", 40, ""), "base 32": (string.ascii_uppercase + "234567", 32, ""),
             "base 62": (string.ascii_letters + string.digits, 40, ""),
             "in a path": (string.ascii_letters + string.digits, 24, "/users/reset/session/")}
    for kind, (signs, n, before) in kinds.items():
        keys = [before + "".join(draw.choices(signs, k=n)) for _ in range(300)]
        assert np.mean([secrets.score(key, ratios) >= secrets.THRESHOLD for key in keys]) > 0.95, kind


def test_ordinary_identifiers_are_no_secrets(spark, sf001):
    ratios = secrets.train(secrets.labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet")))
    for name in ("src/main/java/com/example/App2Test", "how-to-bake-bread-in-10-minutes", "AbstractSingletonProxyFactoryBean2",
                 "getUserProfileById2FromCache", "/articles/2024/05/weather-in-the-north", "customer_order_history_table_v2"):
        assert secrets.score(name, ratios) < secrets.THRESHOLD, name


def test_a_long_list_of_checksums_takes_linear_time(words):
    # A made-up list of checksums and file names.
    text = "\n".join(f"{n:032x}  release/file{n}_{w}_linux_x64" for n, w in enumerate(words(60_000, 4)))
    flat = np.full((len(secrets.ALPHABET),) * 2, -1.0)
    known = secrets.base_spans(text)
    start = time.process_time()
    assert len(known) == 60_000 and secrets.random_spans(text, known, flat) == []
    assert secrets.random_spans(text, known, -flat, 0.5)[0][0] == text.index("release")
    assert time.process_time() - start < 60


def test_special_tokens_have_their_own_id(encoder):
    encode, sizes = tokenizer.load(os.environ["TOKENIZER_DIR"])
    assert encode(ODD[6])[:4] == encoder(ODD[6])[:4] == [437, 220, 50256, 994]
    assert sizes[50256] == len("<|endoftext|>")
