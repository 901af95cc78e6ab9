"""Jobs over the stored trend snapshot: rankings, topic views, digests and
summaries by author, entity and publication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import DEFAULT_AS_OF, HORIZON_NAMES
from trendsmith.functions.text import smart_truncate as truncate_col
from trendsmith.functions.text import surname
from trendsmith.functions.timefn import minus, to_col
from trendsmith.operators import digest as D
from trendsmith.operators import topics as TP
from trendsmith.operators.ranking import rank_desc
from trendsmith.plans.common import TimeLike, job, points
from trendsmith.session import new_run_dir
from trendsmith.sources.sinks import append_rows, refresh_ranking, replace_topics
from trendsmith.sources.tables import read_table
from trendsmith.sql import RAW_POINTS_SQL, ts_sql

DEFAULT_TOPIC = "COVID-19"
_A = ts_sql(DEFAULT_AS_OF)
RANKING_COLUMNS = ("trending_ranking",) + schemas.PUBLICATION_COLUMNS + schemas.TREND_COLUMNS


def _snapshot(spark, data_dir):
    return read_table(spark, data_dir, "prior_trends")


def ranked_snapshot(snapshot: DataFrame, publications: DataFrame) -> DataFrame:
    """Snapshot rows of known publications with their rank within the duration.

    Rows whose DOI is not a publication drop out before ranking.
    """
    joined = snapshot.join(publications, snapshot["publication_doi"] == publications["doi"])
    ranked = rank_desc(joined, "score", ("duration",), out="trending_ranking")
    return ranked.select(*RANKING_COLUMNS)


def entity_table(spark, data_dir) -> DataFrame:
    return TP.entity_counts(read_table(spark, data_dir, "discussion_counts"),
                            read_table(spark, data_dir, "discussion_terms"))


def topic_filtered(ranked: DataFrame, top: DataFrame, topic: str) -> DataFrame:
    """Ranked rows whose publication has a top entity containing ``topic``; ranks keep their gaps."""
    return ranked.join(TP.topic_matches(top, topic), "publication_doi", "left_semi")


@job
def rank_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with its rank by score within its duration (no publication join)."""
    snap = _snapshot(spark, data_dir)
    return rank_desc(snap, "score", ("duration",), out="trending_ranking").select(
        "publication_doi", "duration", "score", "trending_ranking")


@job
def global_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known publication of the snapshot ranked within its duration, with bibliographic data."""
    return ranked_snapshot(_snapshot(spark, data_dir), read_table(spark, data_dir, "publications"))


@job
def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed mentions per publication and entity value."""
    return entity_table(spark, data_dir)


@job
def top_entities(spark: SparkSession, data_dir: str, k: int = TP.TOP_ENTITIES) -> DataFrame:
    """The top ``k`` entities (ties kept) of each publication."""
    return TP.top_entities(entity_table(spark, data_dir), k)


@job
def topic_papers(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publications with a top entity containing ``topic``, with the number of such entities."""
    return TP.topic_matches(TP.top_entities(entity_table(spark, data_dir)), topic)


def topic_ranking_rows(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    ranked = ranked_snapshot(_snapshot(spark, data_dir), read_table(spark, data_dir, "publications"))
    return topic_filtered(ranked, TP.top_entities(entity_table(spark, data_dir)), topic)


@job
def topic_ranking(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                  store: str | None = None) -> DataFrame:
    """The materialized topic view: ranked snapshot rows of publications on ``topic``.

    The result is checked for unique (publication_doi, duration) and
    overwrites the stored ranking table at ``store`` as a whole.
    """
    store = store or new_run_dir(spark, "topic_ranking")
    return refresh_ranking(topic_ranking_rows(spark, data_dir, topic), f"{store}/ranking")


@job
def topic_ranking_multi(spark: SparkSession, data_dir: str,
                        topics: tuple[str, ...] = ("COVID-19", "Influenza", "Genome"),
                        store: str | None = None) -> DataFrame:
    """Topic views of several topics from one global ranking, one stored ranking per topic."""
    ranked = ranked_snapshot(_snapshot(spark, data_dir), read_table(spark, data_dir, "publications"))
    matched = TP.topics_matched(TP.top_entities(entity_table(spark, data_dir)), list(topics))
    rows = ranked.join(matched, "publication_doi").select("topic", *RANKING_COLUMNS)
    store = store or new_run_dir(spark, "topic_ranking_multi")
    return replace_topics(rows, f"{store}/ranking", topics)


def _digest_rows(spark, data_dir, duration, topic):
    ranking = topic_ranking_rows(spark, data_dir, topic).filter(F.col("duration") == F.lit(duration))
    return D.top_distinct_ranks(ranking, read_table(spark, data_dir, "publication_authors"),
                                read_table(spark, data_dir, "authors"))


@job
def top_distinct_ranks(spark: SparkSession, data_dir: str, duration: str = "today",
                       topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The three best ranks of a topic view, one publication and one author each."""
    return _digest_rows(spark, data_dir, duration, topic)


@job
def digest_lines(spark: SparkSession, data_dir: str, length: int = 40, duration: str = "today",
                 topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The numbered digest line of each selected publication at one title length."""
    return D.digest_lines(_digest_rows(spark, data_dir, duration, topic), length)


@job
def daily_digest(spark: SparkSession, data_dir: str, header: str = D.DEFAULT_HEADER,
                 footer: str = D.DEFAULT_FOOTER, duration: str = "today", topic: str = DEFAULT_TOPIC,
                 store: str | None = None) -> DataFrame:
    """The daily digest text, written to the digest table; publishing is left to the caller,
    and only rows with ``publishable`` set should be published."""
    out = D.daily_digest(_digest_rows(spark, data_dir, duration, topic), header, footer)
    store = store or new_run_dir(spark, "daily_digest")
    return append_rows(out, f"{store}/digests")


@job
def smart_truncate(spark: SparkSession, data_dir: str, length: int = 100,
                   suffix: str = " (...)") -> DataFrame:
    """Publication titles shortened at word breaks."""
    pubs = read_table(spark, data_dir, "publications")
    return pubs.select("doi", truncate_col(F.col("title"), length, suffix).alias("short_title"))


@job
def author_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family name of each author as the digest shows it."""
    return read_table(spark, data_dir, "authors").select("id", surname(F.col("name")).alias("surname"))


def _total(value: str) -> Column:
    """A sum at six decimals: equal ones tie, whatever order their parts were added in."""
    return F.round(F.sum(value), 6)


@job
def author_trend_scores(spark: SparkSession, data_dir: str, duration: str = "today") -> DataFrame:
    """Per author, the number and summed snapshot score of their trending publications, ranked."""
    snap = _snapshot(spark, data_dir).filter(F.col("duration") == F.lit(duration))
    joined = (snap.select("publication_doi", "score")
              .join(read_table(spark, data_dir, "publication_authors"), "publication_doi")
              .join(read_table(spark, data_dir, "authors").withColumnRenamed("id", "author_id"), "author_id"))
    per_author = joined.groupBy("author_id").agg(
        F.first("name").alias("name"),
        F.count_distinct("publication_doi").alias("n_publications"),
        _total("score").alias("total_score"))
    return rank_desc(per_author, "total_score").select(
        "author_id", "name", "n_publications", "total_score", "rank")


@job
def entity_trend_scores(spark: SparkSession, data_dir: str, duration: str = "month") -> DataFrame:
    """Per entity value, the publications mentioning it and their summed snapshot score, ranked."""
    snap = _snapshot(spark, data_dir).filter(F.col("duration") == F.lit(duration))
    joined = entity_table(spark, data_dir).join(snap.select("publication_doi", "score"), "publication_doi")
    per_value = joined.groupBy("value").agg(
        F.count_distinct("publication_doi").alias("n_publications"),
        _total("score").alias("trend_score"),
        F.sum("count").cast("long").alias("mentions"))
    return rank_desc(per_value, "trend_score").select(
        "value", "n_publications", "trend_score", "mentions", "rank")


@job
def rising_entities(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                    period: timedelta = timedelta(days=7)) -> DataFrame:
    """Each entity's share of all attention in the last ``period`` against the one before, ranked by gain.

    Shares, not sums, are compared, so a busy week does not lift every entity.
    """
    t = to_col(as_of)
    rows = points(spark, data_dir).filter((F.col("ts") >= minus(t, 2 * period)) & (F.col("ts") < t))
    now = F.col("ts") >= minus(t, period)
    # One row per publication before anything is joined.
    attention = rows.groupBy("doi").agg(*[
        F.coalesce(F.sum(F.when(when, F.col("score"))), F.lit(0.0)).alias(name) for name, when in (("now", now), ("before", ~now))]).checkpoint()
    total = attention.agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    entities = entity_table(spark, data_dir).select(F.col("publication_doi").alias("doi"), "value")
    sums = attention.join(entities, "doi").groupBy("value").agg(
        F.count(F.lit(1)).alias("n_publications"), F.sum("now").alias("now"), F.sum("before").alias("before"))

    def share(part: str) -> Column:
        return F.when(F.col(f"all_{part}") == 0, F.lit(0.0)).otherwise(F.try_divide(part, f"all_{part}")).alias(f"share_{part}")
    shares = sums.join(F.broadcast(total)).select("value", "n_publications", share("now"), share("before"))
    ranked = rank_desc(shares.withColumn("change", F.round(F.col("share_now") - F.col("share_before"), 9)), "change")
    return ranked.select("value", "n_publications", "share_now", "share_before", "change", "rank")


RISING_ENTITIES_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL}),
halves AS (SELECT doi, sum(CASE WHEN ts >= {_A} - INTERVAL 7 DAY THEN score ELSE 0 END) AS now,
                  sum(CASE WHEN ts < {_A} - INTERVAL 7 DAY THEN score ELSE 0 END) AS before
           FROM raw WHERE ts >= {_A} - INTERVAL 14 DAY AND ts < {_A} GROUP BY doi),
named AS (SELECT DISTINCT publication_doi AS doi, value FROM discussion_counts
          JOIN discussion_terms t ON t.id = discussion_data_point_id AND t.type = 'entity'),
shares AS (SELECT value, count(*) AS n_publications, sum(now) / (SELECT sum(now) FROM halves) AS share_now,
                  sum(before) / (SELECT sum(before) FROM halves) AS share_before
           FROM halves JOIN named USING (doi) GROUP BY value)
SELECT *, round(share_now - share_before, 9) AS change,
       CAST(rank() OVER (ORDER BY round(share_now - share_before, 9) DESC) AS INTEGER) AS rank FROM shares
"""


@job
def publication_trend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot publication: its score and rank in every horizon."""
    snap = _snapshot(spark, data_dir)
    ranked = rank_desc(snap.select("publication_doi", "duration", "score"), "score", ("duration",))
    wide = ranked.groupBy("publication_doi").agg(
        *[F.max(F.when(F.col("duration") == h, F.col("score"))).alias(f"score_{h}") for h in HORIZON_NAMES],
        *[F.max(F.when(F.col("duration") == h, F.col("rank"))).cast("int").alias(f"rank_{h}")
          for h in HORIZON_NAMES])
    pubs = read_table(spark, data_dir, "publications").select(
        F.col("doi").alias("publication_doi"), "title", "year")
    return wide.join(pubs, "publication_doi", "left").select(
        "publication_doi", "title", "year", *[f"score_{h}" for h in HORIZON_NAMES],
        *[f"rank_{h}" for h in HORIZON_NAMES])


# Reference statements over the input tables (DuckDB dialect), one per job.
RANK_TRENDS_SQL = """
SELECT publication_doi, duration, score,
       CAST(rank() OVER (PARTITION BY duration ORDER BY score DESC) AS INTEGER) AS trending_ranking
FROM prior_trends
"""

GLOBAL_RANKING_SQL = """
SELECT CAST(rank() OVER (PARTITION BY t.duration ORDER BY t.score DESC) AS INTEGER) AS trending_ranking,
       p.doi, p.title, p.pub_date, p.year, p.citation_count, t.*
FROM prior_trends t JOIN publications p ON t.publication_doi = p.doi
"""

ENTITY_COUNTS_SQL = """
SELECT c.publication_doi, t.value, CAST(sum(c.count) AS BIGINT) AS count
FROM discussion_counts c JOIN discussion_terms t ON c.discussion_data_point_id = t.id
WHERE t.type = 'entity'
GROUP BY 1, 2
"""

TOP_ENTITIES_SQL = f"""
SELECT * FROM (
  SELECT publication_doi, value, count,
         CAST(rank() OVER (PARTITION BY publication_doi ORDER BY count DESC) AS INTEGER) AS rn
  FROM ({ENTITY_COUNTS_SQL})) WHERE rn <= 3
"""

TOPIC_PAPERS_SQL = f"""
SELECT publication_doi, count(*) AS matches FROM ({TOP_ENTITIES_SQL})
WHERE contains(value, 'COVID-19') GROUP BY 1
"""

TOPIC_RANKING_SQL = f"""
SELECT * FROM ({GLOBAL_RANKING_SQL}) g
WHERE g.publication_doi IN (SELECT publication_doi FROM ({TOPIC_PAPERS_SQL}))
"""

TOP_DISTINCT_RANKS_SQL = f"""
SELECT trending_ranking, b.publication_doi, b.title, b.author_id, b.name FROM (
  SELECT trending_ranking, min({{'publication_doi': r.publication_doi, 'author_id': a.id,
                                 'title': r.title, 'name': a.name}}) AS b
  FROM ({TOPIC_RANKING_SQL}) r
  JOIN publication_authors pa ON pa.publication_doi = r.publication_doi
  JOIN authors a ON a.id = pa.author_id
  WHERE r.duration = 'today'
  GROUP BY trending_ranking)
ORDER BY trending_ranking LIMIT 3
"""

SMART_TRUNCATE_SQL = """
SELECT doi, CASE WHEN length(title) <= 100 THEN title
  ELSE array_to_string(list_slice(string_split(substring(title, 1, 101), ' '), 1,
                                  len(string_split(substring(title, 1, 101), ' ')) - 1), ' ') || ' (...)'
  END AS short_title
FROM publications
"""

AUTHOR_SURNAME_SQL = """
SELECT id, CASE WHEN name IS NULL THEN NULL
  ELSE string_split(name, ' ')[len(string_split(name, ' '))] END AS surname
FROM authors
"""

AUTHOR_TREND_SCORES_SQL = """
WITH s AS (
  SELECT a.id AS author_id, first(a.name) AS name, count(DISTINCT t.publication_doi) AS n_publications,
         round(sum(t.score), 6) AS total_score
  FROM prior_trends t JOIN publication_authors pa ON pa.publication_doi = t.publication_doi
  JOIN authors a ON a.id = pa.author_id
  WHERE t.duration = 'today' GROUP BY a.id)
SELECT *, CAST(rank() OVER (ORDER BY total_score DESC) AS INTEGER) AS rank FROM s
"""

ENTITY_TREND_SCORES_SQL = f"""
WITH e AS ({ENTITY_COUNTS_SQL}),
s AS (SELECT e.value, count(DISTINCT e.publication_doi) AS n_publications, round(sum(t.score), 6) AS trend_score,
             CAST(sum(e.count) AS BIGINT) AS mentions
      FROM e JOIN prior_trends t ON t.publication_doi = e.publication_doi AND t.duration = 'month'
      GROUP BY e.value)
SELECT *, CAST(rank() OVER (ORDER BY trend_score DESC) AS INTEGER) AS rank FROM s
"""

PUBLICATION_TREND_PROFILE_SQL = """
WITH r AS (SELECT publication_doi, duration, score,
                  CAST(rank() OVER (PARTITION BY duration ORDER BY score DESC) AS INTEGER) AS rk
           FROM prior_trends),
w AS (SELECT publication_doi,
        max(score) FILTER (WHERE duration = 'currently') AS score_currently,
        max(score) FILTER (WHERE duration = 'today') AS score_today,
        max(score) FILTER (WHERE duration = 'week') AS score_week,
        max(score) FILTER (WHERE duration = 'month') AS score_month,
        max(score) FILTER (WHERE duration = 'year') AS score_year,
        max(rk) FILTER (WHERE duration = 'currently') AS rank_currently,
        max(rk) FILTER (WHERE duration = 'today') AS rank_today,
        max(rk) FILTER (WHERE duration = 'week') AS rank_week,
        max(rk) FILTER (WHERE duration = 'month') AS rank_month,
        max(rk) FILTER (WHERE duration = 'year') AS rank_year
      FROM r GROUP BY publication_doi)
SELECT w.publication_doi, p.title, p.year, score_currently, score_today, score_week, score_month,
       score_year, rank_currently, rank_today, rank_week, rank_month, rank_year
FROM w LEFT JOIN publications p ON p.doi = w.publication_doi
"""

TOPIC_RANKING_MULTI_SQL = f"""
SELECT t.topic, g.* FROM ({GLOBAL_RANKING_SQL}) g
JOIN (SELECT DISTINCT te.publication_doi, v.topic
      FROM ({TOP_ENTITIES_SQL}) te, (VALUES ('COVID-19'), ('Influenza'), ('Genome')) v(topic)
      WHERE contains(te.value, v.topic)) t ON t.publication_doi = g.publication_doi
"""

DIGEST_LINES_SQL = f"""
SELECT trending_ranking,
       CAST(trending_ranking AS VARCHAR) || '. ' || coalesce(string_split(name, ' ')[-1], '') || ' et al. '
       || coalesce(CASE WHEN length(title) <= 40 THEN title
            ELSE array_to_string(list_slice(string_split(substring(title, 1, 41), ' '), 1,
                 len(string_split(substring(title, 1, 41), ' ')) - 1), ' ') || ' (...)' END, '') AS line
FROM ({TOP_DISTINCT_RANKS_SQL})
"""
