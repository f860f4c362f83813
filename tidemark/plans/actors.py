"""Film-credit jobs: the cumulative actors dimension and its type-2 history.

An actor is identified by the name as stored; its ``actorid`` is the greatest
id seen with that name.  Each yearly snapshot row carries every film of the
actor up to that year, ordered by (year, filmid), the quality class of the
latest film's rating, whether the actor had a film that year, and how many
years have passed since the last film.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import QUALITY_CLASSES, classify
from tidemark.functions.schema import flat_schema
from tidemark.operators.cumulative import append_items, end_bound, expand_periods, items_up_to
from tidemark.operators.links import separation
from tidemark.operators.patterns import state_label
from tidemark.operators.roll import (period_marks, period_range, read_partition, read_state,
                                     run_roll, scalar)
from tidemark.operators.scd import scd2_backfill, scd2_step
from tidemark.operators.validation import check_constraints, repeated_keys, require, row_violations, union_all, violations
from tidemark.plans.common import load, materialize, quarantine
from tidemark.session import checkpointed, work_path
from tidemark.sources.catalog import write_snapshot

FILM_FIELDS = ["filmid", "film", "year", "votes", "rating"]
FILM_TYPE = flat_schema("filmid STRING, film STRING, year INT, votes INT, rating DOUBLE")
FILMS_TYPE = T.ArrayType(FILM_TYPE)
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("actorid", T.StringType()), T.StructField("actor", T.StringType()),
    T.StructField("films", FILMS_TYPE), T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("current_year", T.IntegerType())])
HISTORY_SCHEMA = flat_schema(
    "actor STRING, quality_class STRING, is_active BOOLEAN, start_year INT, end_year INT, "
    "current_year INT")
TRACKED = ["quality_class", "is_active"]


def _film(f) -> F.Column:
    return F.struct(*[f[x].alias(x) for x in FILM_FIELDS])


def film_history(actor_films: DataFrame) -> DataFrame:
    """One row per actor: greatest actorid, first film year and all films sorted by (year, filmid).

    ``collect_set`` drops credits repeated as identical rows and is partially
    aggregated on every task before the shuffle on the actor name.
    """
    return actor_films.groupBy("actor").agg(
        F.max("actorid").alias("actorid"),
        F.min("year").alias("_first"),
        F.array_sort(F.collect_set(F.struct("year", "filmid", "film", "votes", "rating")))
         .alias("_films"))


def actor_snapshots(actor_films: DataFrame, *, start: int | None = None,
                    end: int | None = None, with_state: bool = False) -> DataFrame:
    """Yearly snapshots from each actor's first film year to ``end`` (default: last year).

    ``start`` limits the emitted years to ``start..end`` without changing
    their content, so one year's snapshot costs no more than the history
    aggregation.  ``with_state`` adds the year-over-year activity ``state``.
    """
    hist = film_history(actor_films)
    if end is None:
        hist = hist.crossJoin(F.broadcast(end_bound(actor_films, "year")))
        end_col = F.col("_end")
    else:
        end_col = F.lit(end)
    if start is not None:
        hist = hist.withColumn("_from", F.greatest(F.col("_first"), F.lit(start)))
    else:
        hist = hist.withColumn("_from", F.col("_first"))
    snaps = expand_periods(hist, "_from", end_col, "current_year")
    snaps = snaps.withColumn("_so_far", items_up_to(F.col("_films"), F.col("current_year"), "year"))
    last = F.element_at(F.col("_so_far"), -1)
    year = F.col("current_year")
    cols = [F.col("actorid"), F.col("actor"),
            F.transform("_so_far", _film).alias("films"),
            classify(last["rating"]).alias("quality_class"),
            (last["year"] == year).alias("is_active"),
            (year - last["year"]).cast("int").alias("years_since_last_film"),
            year.cast("int").alias("current_year")]
    if with_state:
        previous = F.exists("_films", lambda f: f["year"] == year - 1)
        cols.append(state_label(year == F.col("_first"), previous, last["year"] == year)
                    .alias("state"))
    return snaps.select(*cols)


def actors_step(previous: DataFrame | None, actor_films: DataFrame, year: int) -> DataFrame:
    """Roll the actors dimension forward to ``year``.

    Previous films are kept in order and the year's films, ordered by filmid,
    are appended.  Without a film this year the previous class stays and the
    actor is inactive.  One full join on the actor name.
    """
    spark = actor_films.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    new = (actor_films.filter(F.col("year") == F.lit(year))
           .groupBy("actor").agg(
               F.max("actorid").alias("_new_id"),
               F.array_sort(F.collect_set(F.struct(*FILM_FIELDS))).alias("_new")))
    prev = previous.select("actor", F.col("actorid").alias("_prev_id"),
                           F.col("films").alias("_prev"), F.col("quality_class").alias("_prev_class"))
    j = prev.join(new, "actor", "full")
    active = F.col("_new").isNotNull()
    return j.select(
        F.greatest("_prev_id", "_new_id").alias("actorid"),
        F.col("actor"),
        append_items(F.col("_prev"), F.col("_new"), FILMS_TYPE).alias("films"),
        F.when(active, classify(F.element_at("_new", -1)["rating"]))
         .otherwise(F.col("_prev_class")).alias("quality_class"),
        active.alias("is_active"),
        F.lit(year).cast("int").alias("current_year"))


def with_greatest_ids(snapshot: DataFrame, actor_films: DataFrame) -> DataFrame:
    """Snapshot rows with each name's greatest actorid of any year, also of years after the snapshot's."""
    ids = actor_films.groupBy("actor").agg(F.max("actorid").alias("_id"))
    return snapshot.join(ids, "actor", "left").withColumn("actorid", F.coalesce("_id", "actorid")).select(*SNAPSHOT_SCHEMA.names)


def _year_bounds(actor_films: DataFrame) -> tuple[int, int]:
    row = actor_films.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    return row["lo"], row["hi"]


def check_snapshots(snaps: DataFrame) -> None:
    """One row per actor and year; quality class within its domain."""
    require(check_constraints(snaps, keys=["actor", "current_year"],
                              domains={"quality_class": QUALITY_CLASSES}), "actor snapshots")


# Jobs -------------------------------------------------------------------------------------

def actors_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly snapshot at once, checked and then written partitioned by current_year.

    The check reads only the columns it needs; snapshots that fail it leave the stored table as it was.
    """
    snaps = actor_snapshots(load(spark, data_dir, "actor_films"))
    check_snapshots(snaps.select("actor", "current_year", "quality_class"))
    return materialize(spark, snaps, data_dir, "actors_snapshots", partition_by=["current_year"])


def actors_cumulative_step(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Year ``year`` (default: the last credit year) from last year's snapshot.

    The previous snapshot is built and written first; the step reads only
    that year's partition and replaces only year ``year`` in the target.
    """
    films = load(spark, data_dir, "actor_films")
    if year is None:
        year = scalar(films, F.max("year"))
    prev_path = work_path(spark, data_dir, "actors_step_previous")
    prev = actor_snapshots(films, start=year - 1, end=year - 1).drop("years_since_last_film")
    write_snapshot(prev, prev_path, "current_year")
    prev = read_partition(spark, prev_path, "current_year", year - 1, SNAPSHOT_SCHEMA)
    target = work_path(spark, data_dir, "actors")
    write_snapshot(with_greatest_ids(actors_step(prev, films, year), films), target, "current_year")
    return read_partition(spark, target, "current_year", year, SNAPSHOT_SCHEMA)


def actors_yearly_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the yearly step from the first to the last credit year, resumably.

    The credits are first written with a partition for each year; a step
    reads its own.  Years whose credits changed since the last run are
    rolled again, with all years after them.
    """
    films = materialize(spark, load(spark, data_dir, "actor_films"), data_dir, "actor_films_by_year",
                        partition_by=["year"])
    years = period_range(*_year_bounds(films))
    marks = period_marks(films, "year", years)
    table = work_path(spark, data_dir, "actors_rolled")
    run_roll(spark, years, lambda y, prev: actors_step(prev, films, y), table_path=table,
             progress_path=table + "_progress", period_col="current_year", schema=SNAPSHOT_SCHEMA,
             marks=marks)
    return with_greatest_ids(read_state(spark, table, SNAPSHOT_SCHEMA, marks.values()), films)


def actor_history(snapshots: DataFrame, as_of: int | None = None) -> DataFrame:
    """Type-2 history of (quality_class, is_active) per actor."""
    return scd2_backfill(snapshots, ["actor"], TRACKED, "current_year", as_of=as_of)


def actors_history_scd_backfill(spark: SparkSession, data_dir: str,
                                as_of: int | None = None) -> DataFrame:
    """History of each actor's class and activity up to ``as_of``, stamped with it."""
    films = load(spark, data_dir, "actor_films")
    snaps = actor_snapshots(films, end=as_of)
    hist = actor_history(snaps, as_of)
    out = work_path(spark, data_dir, "actors_history_scd")
    write_snapshot(hist, out, "current_year")
    stamp = as_of if as_of is not None else scalar(films, F.max("year"))
    return read_partition(spark, out, "current_year", stamp, HISTORY_SCHEMA)


def actors_history_scd_step(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Year ``year``'s history from last year's history and this year's snapshot."""
    films = load(spark, data_dir, "actor_films")
    if year is None:
        year = scalar(films, F.max("year"))
    last_path = work_path(spark, data_dir, "actors_history_step_input")
    write_snapshot(actor_history(actor_snapshots(films, end=year - 1), year - 1),
                   last_path, "current_year")
    last = read_partition(spark, last_path, "current_year", year - 1, HISTORY_SCHEMA)
    snap = actor_snapshots(films, start=year, end=year)
    target = work_path(spark, data_dir, "actors_history")
    write_snapshot(scd2_step(last, snap, ["actor"], TRACKED, year), target, "current_year")
    return read_partition(spark, target, "current_year", year, HISTORY_SCHEMA)


def actors_history_scd_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the history step year after year, keeping each year's history.

    Years whose snapshots changed since the last run are rolled again, with
    all years after them.
    """
    films = load(spark, data_dir, "actor_films")
    snaps = materialize(spark, actor_snapshots(films), data_dir, "actors_history_roll_snapshots",
                        partition_by=["current_year"])
    years = period_range(*_year_bounds(films))
    marks = period_marks(snaps, "current_year", years)

    def step(y, prev):
        if prev is None:
            prev = spark.createDataFrame([], HISTORY_SCHEMA)
        return scd2_step(prev, snaps.where(F.col("current_year") == y), ["actor"], TRACKED, y)

    table = work_path(spark, data_dir, "actors_history_rolled")
    run_roll(spark, years, step, table_path=table, progress_path=table + "_progress",
             period_col="current_year", schema=HISTORY_SCHEMA, marks=marks)
    return read_state(spark, table, HISTORY_SCHEMA, marks.values()).where(F.col("current_year") == years[-1])


def actor_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each actor-year labelled by how activity changed from the previous year."""
    snaps = actor_snapshots(load(spark, data_dir, "actor_films"), with_state=True)
    return snaps.select("actor", "current_year", "is_active", "state")


def actor_quality_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors per year, quality class and activity."""
    snaps = actor_snapshots(load(spark, data_dir, "actor_films"))
    return (snaps.groupBy("current_year", "quality_class", "is_active")
                 .agg(F.count(F.lit(1)).alias("actors")))


def film_cast_at_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, its actors by the quality class that was in force the year before it came out.

    Facts meet the version of their time: each credit is joined to the one history row
    of its actor that covers the year before, so later ratings change nothing.
    """
    films = load(spark, data_dir, "actor_films")
    cast = films.select("filmid", "year", "actor").distinct()
    versions = actor_history(actor_snapshots(films)).select(
        F.col("actor").alias("name"), "quality_class", "start_year", "end_year")
    before = cast["year"] - 1
    rated = cast.join(versions, (cast["actor"] == versions["name"]) & (versions["start_year"] <= before)
                      & (before <= versions["end_year"]), "left")
    number = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    of_class = lambda c: F.col("quality_class") == c
    return rated.groupBy("filmid", "year").agg(
        F.count(F.lit(1)).alias("cast_size"), number(of_class("star"), "stars"), number(of_class("good"), "good"),
        number(of_class("average"), "average"), number(of_class("bad"), "bad"),
        number(F.col("quality_class").isNull(), "newcomers"))


def actor_separation(spark: SparkSession, data_dir: str, actorid: str | None = None) -> DataFrame:
    """For each actor, the fewest shared films that lead to ``actorid`` (default: the one with the most films)."""
    credits = checkpointed(load(spark, data_dir, "actor_films").select("actorid", "filmid").distinct())
    if actorid is None:
        busiest = credits.groupBy("actorid").count().orderBy(F.desc("count"), "actorid").first()
        actorid = busiest["actorid"] if busiest else None
    reached = separation(credits, "actorid", "filmid", actorid, work_path(spark, data_dir, "separation", uuid.uuid4().hex))
    return credits.select("actorid").distinct().join(reached, "actorid", "left")


VALIDATION_COLUMNS = {"actor": T.StringType(), "actorid": T.StringType(), "filmid": T.StringType()}


def actor_films_violations(actor_films: DataFrame) -> DataFrame:
    """Rows breaking the dimension's rules: repeated credits, shared names, bad ratings."""
    c = F.col
    repeated = repeated_keys(actor_films, ["actorid", "filmid"], {"actor": F.min("actor")})
    shared = (actor_films.groupBy("actor").agg(F.countDistinct("actorid").alias("_ids"))
              .filter(c("_ids") > 1))
    rating = c("rating")
    credit = {name: c(name) for name in VALIDATION_COLUMNS}
    return union_all([
        violations("repeated_credit", repeated, VALIDATION_COLUMNS, credit, c("_rows")),
        violations("name_shared", shared, VALIDATION_COLUMNS, {"actor": c("actor")}, c("_ids")),
        row_violations(actor_films, {"null_rating": rating.isNull(), "rating_range": (rating < 0) | (rating > 10)},
                       VALIDATION_COLUMNS, credit),
    ])


def actor_films_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the actors dimension's rules, written to quarantine."""
    return quarantine(spark, actor_films_violations(load(spark, data_dir, "actor_films")),
                      data_dir, "actor_films")


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

_SNAPSHOTS = """
WITH c AS (SELECT DISTINCT actor, filmid, film, year, votes, rating FROM actor_films),
last AS (SELECT max(year) AS y FROM actor_films),
a AS (SELECT actor, max(actorid) AS actorid, min(year) AS first_year FROM actor_films GROUP BY actor),
grid AS (SELECT actor, actorid, first_year,
                unnest(generate_series(first_year, (SELECT y FROM last))) AS current_year FROM a),
snap AS (
  SELECT g.actorid, g.actor, g.first_year, CAST(g.current_year AS INT) AS current_year,
         (SELECT list(struct_pack(filmid := c.filmid, film := c.film, year := c.year,
                                  votes := c.votes, rating := c.rating) ORDER BY c.year, c.filmid)
          FROM c WHERE c.actor = g.actor AND c.year <= g.current_year) AS films,
         (SELECT max(c.year) FROM c WHERE c.actor = g.actor AND c.year <= g.current_year) AS last_year,
         (SELECT c.rating FROM c WHERE c.actor = g.actor AND c.year <= g.current_year
          ORDER BY c.year DESC, c.filmid DESC LIMIT 1) AS last_rating
  FROM grid g),
snapshots AS (
  SELECT actorid, actor, films,
         CASE WHEN last_rating > 8 THEN 'star' WHEN last_rating > 7 THEN 'good'
              WHEN last_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
         last_year = current_year AS is_active,
         CAST(current_year - last_year AS INT) AS years_since_last_film, current_year, first_year
  FROM snap)"""

ACTORS_CUMULATIVE_BACKFILL_SQL = _SNAPSHOTS + """
SELECT actorid, actor, films, quality_class, is_active, years_since_last_film, current_year
FROM snapshots
"""

ACTORS_CUMULATIVE_STEP_SQL = _SNAPSHOTS + """
SELECT actorid, actor, films, quality_class, is_active, current_year FROM snapshots
WHERE current_year = (SELECT y FROM last)
"""

ACTORS_YEARLY_ROLL_SQL = _SNAPSHOTS + """
SELECT actorid, actor, films, quality_class, is_active, current_year FROM snapshots
"""

ACTOR_STATE_CHANGES_SQL = _SNAPSHOTS + """
SELECT actor, current_year, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN NOT lag(is_active) OVER w AND is_active THEN 'Returned from Retirement'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN NOT lag(is_active) OVER w AND NOT is_active THEN 'Stayed Retired'
            ELSE 'Unknown' END AS state
FROM snapshots WINDOW w AS (PARTITION BY actor ORDER BY current_year)
"""

ACTOR_QUALITY_CLASS_COUNTS_SQL = _SNAPSHOTS + """
SELECT current_year, quality_class, is_active, count(*) AS actors
FROM snapshots GROUP BY current_year, quality_class, is_active
"""

_HISTORY = _SNAPSHOTS + """,
f AS (SELECT actor, current_year, quality_class, is_active,
             CASE WHEN lag(current_year) OVER w IS NULL
                    OR lag(quality_class) OVER w IS DISTINCT FROM quality_class
                    OR lag(is_active) OVER w IS DISTINCT FROM is_active THEN 1 ELSE 0 END AS chg
      FROM snapshots WINDOW w AS (PARTITION BY actor ORDER BY current_year)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY actor ORDER BY current_year) AS grp FROM f)
SELECT actor, quality_class, is_active, min(current_year) AS start_year, max(current_year) AS end_year,
       (SELECT y FROM last) AS current_year
FROM r GROUP BY actor, grp, quality_class, is_active
"""

ACTORS_HISTORY_SCD_BACKFILL_SQL = _HISTORY
ACTORS_HISTORY_SCD_STEP_SQL = _HISTORY
ACTORS_HISTORY_SCD_ROLL_SQL = _HISTORY

ACTOR_FILMS_VALIDATION_SQL = """
SELECT 'repeated_credit' AS rule, min(actor) AS actor, actorid, filmid, count(*) AS rows
FROM actor_films GROUP BY actorid, filmid HAVING count(*) > 1
UNION ALL
SELECT 'name_shared', actor, NULL, NULL, count(DISTINCT actorid) FROM actor_films
GROUP BY actor HAVING count(DISTINCT actorid) > 1
UNION ALL
SELECT 'null_rating', actor, actorid, filmid, 1 FROM actor_films WHERE rating IS NULL
UNION ALL
SELECT 'rating_range', actor, actorid, filmid, 1 FROM actor_films WHERE rating < 0 OR rating > 10
"""

FILM_CAST_AT_RELEASE_SQL = f"""
WITH h AS ({_HISTORY}),
c AS (SELECT DISTINCT filmid, year, actor FROM actor_films)
SELECT filmid, year, count(*) AS cast_size, count(*) FILTER (WHERE quality_class = 'star') AS stars,
       count(*) FILTER (WHERE quality_class = 'good') AS good, count(*) FILTER (WHERE quality_class = 'average') AS average,
       count(*) FILTER (WHERE quality_class = 'bad') AS bad, count(*) FILTER (WHERE quality_class IS NULL) AS newcomers
FROM c LEFT JOIN h ON h.actor = c.actor AND year - 1 BETWEEN start_year AND end_year
GROUP BY filmid, year
"""

ACTOR_SEPARATION_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT actorid, filmid FROM actor_films),
e AS (SELECT DISTINCT a.actorid AS one, b.actorid AS other FROM c a JOIN c b USING (filmid)),
r AS (SELECT (SELECT actorid FROM c GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1) AS actorid, 0 AS separation
      UNION SELECT e.other, r.separation + 1 FROM r JOIN e ON e.one = r.actorid WHERE r.separation < 12)
SELECT actorid, CAST(min(r.separation) AS INT) AS separation
FROM (SELECT DISTINCT actorid FROM c) LEFT JOIN r USING (actorid) GROUP BY actorid
"""
