"""Ranks with ties; digest lengths and publishable boundaries."""

import pytest
from trendsmith.operators.ranking import rank_desc, score_ranks


def test_ties_share_a_rank(spark):
    rows = [(g, float(s)) for g in ("a", "b") for s in [5, 3, 3, 9, 1, 9, 9, 2, 0, 0, 7]]
    df = spark.createDataFrame(rows, "g string, s double")
    ranks = {(r["g"], r["s"]): r["rank"] for r in score_ranks(df, "s", ("g",)).collect()}
    assert ranks[("a", 9.0)] == 1 and ranks[("a", 7.0)] == 4 and ranks[("a", 3.0)] == 6
    ranked = rank_desc(df, "s", ("g",))
    assert ranked.count() == len(rows)


def _rows(spark, titles, names=("Ada Lovelace", "Alan Turing", "Grace Hopper")):
    data = [(i + 1, f"10.1/{i}", t, i, n) for i, (t, n) in enumerate(zip(titles, names))]
    return spark.createDataFrame(data, "trending_ranking int, publication_doi string, title string, "
                                       "author_id bigint, name string")
