"""Medal tables: medal regions, tallies, the integrated table and per-athlete features.

Medals are counted per entry row: each member of a winning team has a medal row, and a
repeated row counts each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import MEDALS, bmi, is_medal
from podium.operators.lookup import attach, materialize
from podium.operators.relational import category_tally, complete_rows, lookup_join, union_by_name


def medal_rows(entries: DataFrame) -> DataFrame:
    """Entries holding a Gold, Silver or Bronze medal."""
    return entries.where(is_medal("medal"))


def medal_tally(entries: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medal rows per (noc, year), seasons pooled, every code."""
    t = category_tally(medal_rows(entries).select("noc", "year", "medal"), ["noc", "year"], "medal", MEDALS)
    return t.select("noc", "year", "gold", "silver", "bronze", "total")


def medal_regions(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Medal rows as (team, noc, year, medal) with their code's region.

    An inner join: rows whose code is not in ``regions`` are dropped. ``regions`` is a fixed
    lookup read from a file, so Spark broadcasts it on its own.
    """
    medals = medal_rows(entries).select("team", "noc", "year", "medal")
    return lookup_join(medals, regions.select("noc", "region"), "noc", "inner").select(
        "team", "noc", "year", "medal", "region")


def region_medal_totals(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medal rows per region, with the number of committee
    codes that won them. Only codes in ``regions`` with a region name count; several codes
    can share a region, so this is the regional view of :func:`medal_tally`."""
    regional = medal_regions(entries, regions).where(F.col("region").isNotNull())
    aggs = [F.count_if(F.col("medal") == F.lit(m)).cast("bigint").alias(m.lower()) for m in MEDALS]
    return (regional.groupBy("region")
            .agg(*aggs, F.count(F.lit(1)).alias("total"), F.count_distinct("noc").cast("bigint").alias("codes"))
            .orderBy(F.desc("total"), F.asc("region")))


def integrate_medals(
    entries: DataFrame,
    regions: DataFrame,
    standings: DataFrame,
    keep_year: bool = False,
    standings_year: int = 2021,
) -> DataFrame:
    """Each medal-region row with the gold/silver/bronze/total tallies of its (noc, year),
    followed by one row per standings entry.

    Standings rows have no year unless ``keep_year`` (then ``standings_year``). Tallies are
    repeated on every row of their (noc, year), so summing ``total`` overcounts by design.
    """
    regional = medal_regions(entries, regions)
    tallies = category_tally(regional.select("noc", "year", "medal"), ["noc", "year"], "medal", MEDALS)
    detailed = attach(regional.select("team", "noc", "year"), tallies, ["noc", "year"], how="left")
    detailed = detailed.select("team", "year", "gold", "silver", "bronze", "total")
    year = F.lit(standings_year if keep_year else None).cast("int")
    appended = standings.select("team", year.alias("year"), "gold", "silver", "bronze", "total")
    return union_by_name(detailed, appended)


def integrated_team_weights(entries: DataFrame, regions: DataFrame, standings: DataFrame, by_medals: bool) -> DataFrame:
    """(team, weight) rows of the integrated table: one per medal-region row with weight 1,
    and one per standings row with weight 1, or its total when ``by_medals``.

    Counting these gives the integrated table's per-team row (or medal) count without
    computing the tallies it does not need.
    """
    regional = medal_regions(entries, regions).select("team", F.lit(1).cast("bigint").alias("weight"))
    w = F.col("total") if by_medals else F.lit(1).cast("bigint")
    return regional.unionByName(standings.select("team", w.cast("bigint").alias("weight")))


def medal_totals(entries: DataFrame, key: str = "name", name: str = "all_time_total") -> DataFrame:
    """Medal rows per ``key`` (only keys with at least one medal)."""
    return medal_rows(entries.select(key, "medal")).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def add_bmi(cleaned: DataFrame, standard: bool = False) -> DataFrame:
    """Add ``bmi``: the source's scale (standard index / 100) unless ``standard``."""
    return cleaned.withColumn("bmi", bmi("weight", "height", standard=standard))


def add_features(cleaned: DataFrame, entries: DataFrame, standard: bool = False, key: str = "name") -> DataFrame:
    """Cleaned rows plus ``bmi`` and ``all_time_total``: the medal rows of ``entries`` sharing
    this row's ``key`` (by default the exact name, so namesakes merge), 0 if none.

    The totals are aggregated from the raw ``entries`` (only key and medal are read) and
    joined back; the totals table is materialised and broadcast only when its size allows.
    """
    featured = add_bmi(cleaned, standard)
    totals = medal_totals(entries, key)
    featured = attach(featured, totals, [key], how="left")
    return featured.withColumn("all_time_total", F.coalesce(F.col("all_time_total"), F.lit(0).cast("bigint")))


def medalists(featured: DataFrame) -> DataFrame:
    """Featured rows with no missing value in any column."""
    return complete_rows(featured)


def career_totals_by_athlete(entries: DataFrame) -> DataFrame:
    """Entries and medal rows per athlete id, in one aggregate."""
    return entries.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal("medal")).cast("bigint").alias("all_time_total"),
    )


def find_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``text`` the ``name`` whose words stand in it side by side and in order; texts without one are left out.

    Words are runs of letters and digits, whatever their case. Of several names the one with most words counts, then
    the first. Every stretch of words of a text, up to the longest name, is looked up, so texts and names are never
    compared in pairs.
    """
    words = lambda c: F.regexp_extract_all(F.lower(F.col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)
    known = names.select("name").distinct().withColumn("words", words("name")).where(F.size("words") > 0)
    known = materialize(known.select("name", F.size("words").alias("n"), F.array_join("words", " ").alias("phrase")), "names")
    longest = known.agg(F.max("n")).first()[0] or 0
    split = texts.select("text").distinct().withColumn("words", words("text")).where(F.size("words") > 0)
    starts = split.select("text", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("at"))
    ends = starts.select("text", "words", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(max(longest, 1)), F.size("words") - F.col("at") + 1))).alias("n"))
    phrases = ends.select("text", F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("phrase"))
    return phrases.join(known, "phrase").groupBy("text").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name"))


def medal_table_to_2021(entries: DataFrame, regions: DataFrame, standings: DataFrame) -> DataFrame:
    """All-time medals per region name up to 2021, best first: ``name, gold, silver, bronze, total, total_2021, place``.

    Entries count under their code's region, or the code if it has none; a medal that a team won counts once, however
    many members have it. The teams of the 2021 standings are matched to regions by name and else keep their own.
    Equals share a place.
    """
    named = medal_rows(entries).join(regions.select("noc", "region"), "noc").select(F.coalesce("region", "noc").alias("name"), "games", "event", "team", "medal")
    counts = [m.lower() for m in MEDALS]
    won = named.distinct().groupBy("name").agg(*(F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS))
    found = find_names(standings.select(F.col("team").alias("text")), regions.select(F.col("region").alias("name")).where("name is not null"))
    later = standings.join(found.withColumnRenamed("text", "team"), "team", "left").select(F.coalesce("name", "team").alias("name"), *counts, F.col("total").alias("total_2021"))
    both = won.withColumn("total_2021", F.lit(0)).unionByName(later).groupBy("name").agg(*(F.sum(c).alias(c) for c in [*counts, "total_2021"]))
    # one row per region name, so ranking them all together is cheap
    best = Window.orderBy(*(F.desc(c) for c in counts))
    table = both.withColumn("total", sum(F.col(c) for c in counts)).where("total > 0")
    return table.select("name", *counts, "total", "total_2021", F.rank().over(best).cast("bigint").alias("place"))
