"""Ranking and relationship questions over medal rows and featured entries.

Every ordering breaks ties by key ascending, so each top-k answer is unique. Top-k results are
planned as distributed ``TakeOrderedAndProject`` (each task keeps its own k best rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import MEDALS, is_medal
from podium.operators.lookup import materialize
from podium.operators.relational import number_rows, pair_by_position, top_k_per_group
from podium.plans.medals import medal_rows


def participation_by_sex(entries: DataFrame) -> DataFrame:
    """Entry rows per sport split by sex (rows, not distinct athletes); 0 when none."""
    return (entries.groupBy("sport")
            .agg(F.count_if(F.col("sex") == "M").cast("bigint").alias("males"),
                 F.count_if(F.col("sex") == "F").cast("bigint").alias("females"))
            .orderBy(F.desc("males"), F.asc("sport")))


#: Fixed outlier rules on raw measures: (name, column, comparison, bound).
OUTLIER_RULES = [
    ("height_gt_200", "height", ">", 200.0),
    ("height_lt_140", "height", "<", 140.0),
    ("weight_gt_175", "weight", ">", 175.0),
    ("age_gt_40", "age", ">", 40.0),
]


def outlier_entries(entries: DataFrame, rules=OUTLIER_RULES) -> DataFrame:
    """One row per (rule, entry meeting it), from a single scan.

    Each entry carries the array of rules it meets and is exploded over it, so an entry
    meeting two rules appears twice. Null measures never meet a rule.
    """
    hits = [
        F.when((F.col(c) > F.lit(b)) if op == ">" else (F.col(c) < F.lit(b)), F.lit(name))
        for name, c, op, b in rules
    ]
    flagged = entries.withColumn("rule", F.explode(F.filter(F.array(*hits), lambda r: r.isNotNull())))
    return flagged.select("rule", *entries.columns)


def team_medal_counts(rows: DataFrame, k: int | None, by: str = "team", name: str = "medals") -> DataFrame:
    """Rows per ``by`` value, largest first with ties by value; the first ``k`` if given."""
    counted = rows.groupBy(by).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(by))
    return counted.limit(k) if k is not None else counted


def top_teams(entries: DataFrame, k: int = 5, season: str | None = None, sport: str | None = None) -> DataFrame:
    """Teams with the most medal rows, optionally within one season and/or sport."""
    rows = medal_rows(entries)
    if season is not None:
        rows = rows.where(F.col("season") == season)
    if sport is not None:
        rows = rows.where(F.col("sport") == sport)
    return team_medal_counts(rows.select("team"), k)


def gold_table(entries: DataFrame, k: int = 5, season: str | None = None, complete: bool = False) -> DataFrame:
    """Top ``k`` teams by gold, with silver and bronze counts.

    Each medal kind ranks teams by its own count (ties by team). Silver (bronze) is shown only
    when the team is within the silver (bronze) top ``k``, else NULL; ``complete`` shows the
    real counts instead (0 when none).
    """
    rows = medal_rows(entries)
    if season is not None:
        rows = rows.where(F.col("season") == season)
    counts = rows.groupBy("medal", "team").agg(F.count(F.lit(1)).alias("n"))
    if complete:
        gold = counts.where(F.col("medal") == "Gold").orderBy(F.desc("n"), F.asc("team")).limit(k)
        per_team = counts.groupBy("team").pivot("medal", MEDALS).agg(F.first("n"))
        table = gold.select("team").join(per_team, "team", "left")
        table = table.select(
            "team",
            F.col("Gold").alias("gold"),
            F.coalesce(F.col("Silver"), F.lit(0)).alias("silver"),
            F.coalesce(F.col("Bronze"), F.lit(0)).alias("bronze"),
        )
    else:
        # Ranking windows run over the per-(medal, team) counts, one partition per medal kind.
        ranked = top_k_per_group(counts, ["medal"], [F.desc("n"), F.asc("team")], k)
        table = (ranked.groupBy("team").pivot("medal", MEDALS).agg(F.first("n"))
                 .where(F.col("Gold").isNotNull())
                 .select("team", F.col("Gold").alias("gold"), F.col("Silver").alias("silver"),
                         F.col("Bronze").alias("bronze")))
    return (table.select("team", *[F.col(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze")])
            .orderBy(F.desc("gold"), F.asc("team")))


def leader_sports(entries: DataFrame, season: str | None = None, k: int = 5, team: str | None = None) -> DataFrame:
    """Best sports of ``team``, or else of the team with most medal rows in ``season``, counting both seasons.

    The leader is computed (ties by team), not typed in; it is one row, so the semi-join that
    restricts the medal rows to it is a broadcast of a single key.
    """
    rows = medal_rows(entries).select("team", "sport")
    if team is not None:
        mine = rows.where(F.col("team") == team)
    else:
        leader = top_teams(entries, 1, season=season).select("team")
        mine = rows.join(F.broadcast(leader), "team", "left_semi")
    return (mine.groupBy("team", "sport").agg(F.count(F.lit(1)).alias("medals"))
            .orderBy(F.desc("medals"), F.asc("sport")).limit(k))


def best_sports_by_team(entries: DataFrame, k: int = 5) -> DataFrame:
    """Every team's ``k`` sports with most medal rows, with their share of the team's medal rows.

    The windows run over one row per team and sport.
    """
    counts = medal_rows(entries).groupBy("team", "sport").agg(F.count(F.lit(1)).alias("medals"))
    shared = counts.withColumn("share", F.col("medals") / F.sum("medals").over(Window.partitionBy("team")))
    ranked = top_k_per_group(shared, ["team"], [F.desc("medals"), F.asc("sport")], k, rank="place")
    return ranked.select("team", "place", "sport", "medals", "share")


def athlete_leaderboard(entries: DataFrame, page_size: int = 10) -> DataFrame:
    """All athletes with a medal by medal rows, ties by id, numbered and in pages of ``page_size``."""
    totals = entries.groupBy("athlete_id").agg(F.min("name").alias("name"), F.count_if(is_medal("medal")).alias("medals"))
    placed = number_rows(totals.where("medals > 0"), [F.desc("medals"), F.asc("athlete_id")])
    page = F.floor((F.col("place") - 1) / page_size) + 1
    return placed.select(page.cast("bigint").alias("page"), "place", "athlete_id", "name", "medals")


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """Each athlete's value of ``column`` on most rows, the smallest on a tie, and the number of its values."""
    counts = rows.groupBy("athlete_id", column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("athlete_id").agg(
        F.min(F.struct(-F.col("n"), F.col(column)))[column].alias(column), F.count(F.lit(1)).alias(f"{column}_values"))


def athlete_registry(entries: DataFrame) -> DataFrame:
    """One settled record per athlete id: name, sex, career span, medals, contradictions and namesakes.

    Names are compared without outer and repeated spaces. Every value is counted before it is
    ranked, so an athlete or a name with very many rows is no single task's.
    """
    rows = entries.withColumn("name", F.trim(F.regexp_replace("name", " +", " ")))
    # sets are joined before and after one shuffle; several distinct counts would shuffle every entry once for each
    different = lambda column: F.size(F.collect_set(column)).cast("long")
    careers = rows.groupBy("athlete_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        different("games").alias("games"), different("event").alias("events"), different("team").alias("teams"),
        different(F.when(is_medal("medal"), F.struct("games", "event", "medal"))).alias("medals"))
    settled = materialize(careers.join(_most_frequent(rows, "name"), "athlete_id").join(_most_frequent(rows, "sex"), "athlete_id"), "athletes")
    shared = settled.groupBy("name").agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    return settled.join(shared, "name").select(
        "athlete_id", "name", "sex", "first_year", "last_year", "games", "events", "teams", "medals",
        ((F.col("name_values") > 1) | (F.col("sex_values") > 1)).alias("conflict"), "namesakes")


def team_measure(rows: DataFrame, measure: str, name: str) -> DataFrame:
    """Per team: row count (``medals``) and the mean of ``measure`` (as ``name``)."""
    return rows.groupBy("team").agg(F.count(F.lit(1)).alias("medals"), F.avg(measure).alias(name))


def measure_vs_medals(
    featured: DataFrame,
    sport: str,
    measure: str,
    name: str,
    medalists_only: bool = True,
    k: int | None = None,
    pairing: str = "team",
) -> DataFrame:
    """Per team of one sport: rows and mean ``measure``.

    ``medalists_only`` keeps medal rows (otherwise every entry counts). ``k`` keeps the top
    teams by count. ``pairing="position"`` sorts the two measures apart and pairs them by
    rank, reproducing a scatter of two separately sorted vectors.
    """
    rows = featured.where(F.col("sport") == sport)
    if medalists_only:
        rows = rows.where(is_medal("medal"))
    per_team = team_measure(rows.select("team", measure), measure, name)
    if pairing == "position":
        return pair_by_position(per_team, name, "medals", "team").select("position", name, "medals")
    ordered = per_team.orderBy(F.desc("medals"), F.asc("team"))
    return ordered.limit(k) if k is not None else ordered


def _varies(name: str) -> Column:
    """Whether a column's values differ by more than the last bits that summing leaves."""
    return F.max(name) - F.min(name) > 1e-12 * F.greatest(F.abs(F.max(name)), F.abs(F.min(name)))


def association(per_team: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation and least-squares slope of ``y`` on ``x`` over per-team rows.

    Both are NULL with fewer than two rows or a constant ``x``; ``r`` also with a constant
    ``y``. Returns one row: n, r, slope.
    """
    stats = per_team.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r"),
        F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("_slope"),
        _varies(x).alias("_x_varies"),
        _varies(y).alias("_y_varies"),
    )
    ok = (F.col("n") >= 2) & F.coalesce(F.col("_x_varies"), F.lit(False))
    return stats.select(
        "n",
        F.when(ok & F.coalesce(F.col("_y_varies"), F.lit(False)), F.col("_r")).alias("r"),
        F.when(ok, F.col("_slope")).alias("slope"),
    )


def name_totals(entries: DataFrame) -> DataFrame:
    """Medal rows per exact name, every name included (0 when none)."""
    return entries.groupBy("name").agg(F.count_if(is_medal("medal")).cast("bigint").alias("all_time_total"))


def top_athletes_by_name(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most medal rows (namesakes merge), ties by name."""
    return name_totals(entries).orderBy(F.desc("all_time_total"), F.asc("name")).limit(k)


def top_athletes(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first distinct (name, all_time_total, team) triples by total, name, team.

    Only the ``k`` best names can place (each name gives at least one triple), so the teams
    are looked up for those names alone: a join with a broadcast table of at most ``k`` rows
    instead of a distinct over every (name, team) pair joined to every total.
    """
    best = top_athletes_by_name(entries, k)
    # ``best`` is used once, so the per-name aggregate over every entry runs once.
    return (entries.select("name", "team").join(F.broadcast(best), "name", "inner")
            .select("name", "all_time_total", "team").distinct()
            .orderBy(F.desc("all_time_total"), F.asc("name"), F.asc("team")).limit(k))


def frequent_athlete_history(entries: DataFrame, k: int = 10) -> DataFrame:
    """Year-by-year entries, medals and running medal total of the ``k`` athletes with most rows.

    The ``k`` ids (ties by id) are a bounded table, broadcast into a semi-join; the running
    total is a window over those athletes' per-year rows only.
    """
    frequent = (entries.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n"))
                .orderBy(F.desc("_n"), F.asc("athlete_id")).limit(k).select("athlete_id"))
    mine = entries.select("athlete_id", "name", "year", "medal").join(F.broadcast(frequent), "athlete_id", "left_semi")
    per_year = mine.groupBy("athlete_id", "year").agg(
        F.min("name").alias("_name"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal("medal")).cast("bigint").alias("medals"),
    )
    by_athlete = Window.partitionBy("athlete_id")
    running = by_athlete.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select(
        "athlete_id",
        F.min("_name").over(by_athlete).alias("name"),
        "year",
        "entries",
        "medals",
        F.sum("medals").over(running).cast("bigint").alias("medals_to_date"),
    ).orderBy("athlete_id", "year")


def winning_streaks(entries: DataFrame) -> DataFrame:
    """Every run of at least two consecutive editions of an event that one committee won: ``event, noc, first_games,
    last_games, wins, current`` (whether it includes the event's last edition).

    Entries are first reduced to one row per event, edition and committee, so the windows run over an event's
    editions, however many members a winning team has.
    """
    fielded = materialize(entries.groupBy("event", "games", "noc").agg(F.min("year").alias("year"), F.max(F.coalesce(F.col("medal") == "Gold", F.lit(False))).alias("won")), "fielded")
    by_event = Window.partitionBy("event")
    editions = fielded.groupBy("event", "games").agg(F.min("year").alias("year")).select(
        "event", "games", F.row_number().over(by_event.orderBy("year", "games")).alias("edition"), F.count(F.lit(1)).over(by_event).alias("editions"))
    won = fielded.where("won").select("event", "noc", "games").join(editions, ["event", "games"])
    # within a streak, the edition's number grows as fast as the number of wins
    streak = F.col("edition") - F.row_number().over(Window.partitionBy("event", "noc").orderBy("edition"))
    return won.withColumn("streak", streak).groupBy("event", "noc", "streak").agg(
        F.min_by("games", "edition").alias("first_games"), F.max_by("games", "edition").alias("last_games"),
        F.count(F.lit(1)).alias("wins"), (F.max("edition") == F.max("editions")).alias("current")).where("wins >= 2").drop("streak")
