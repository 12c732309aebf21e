"""One entry point per named query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` with declared schemas, runs the plan and
returns the result in full precision. Jobs that write outputs put them in a fresh folder under the session's shared checkpoint folder
(see :mod:`podium.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators import profile
from podium.plans import entries as entry_plans
from podium.plans import medals as medal_plans
from podium.plans import questions as q
from podium.sources.tables import entries as read_entries
from podium.sources.tables import read_table
from podium.session import output_dir

def _cleaned(spark: SparkSession, data_dir: str, fill_age: bool = True) -> DataFrame:
    return entry_plans.clean_entries(read_entries(spark, data_dir), fill_age=fill_age).filled


def _with_bmi(spark: SparkSession, data_dir: str, standard: bool = False) -> DataFrame:
    return medal_plans.add_bmi(_cleaned(spark, data_dir), standard)


# --- entries and cleaning ---------------------------------------------------------------

def load_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw entries: valid rows (normalised) go to ``valid``, failing rows with the
    first failed check to ``quarantine``, both as parquet tables under ``out_dir``; returns
    the valid table as stored."""
    out_dir = out_dir or output_dir(spark, "load_entries")
    valid, rejected = entry_plans.split_valid(read_table(spark, data_dir, "athlete_events"))
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(schemas.ATHLETE_EVENTS).parquet(f"{out_dir}/valid")


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with weight, height and age imputed (two group levels, then overall age)."""
    return _cleaned(spark, data_dir, fill_age=True)


def clean_entries_no_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with weight and height imputed; age left as it is (the batch job's cleaning)."""
    return _cleaned(spark, data_dir, fill_age=False)


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age, height and weight before cleaning and after each imputation stage."""
    return entry_plans.clean_entries(read_entries(spark, data_dir), fill_age=True).audit


def imputation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the cleaning's fill values miss known measures."""
    return entry_plans.imputation_check(read_entries(spark, data_dir))


# --- medal tables -----------------------------------------------------------------------

def medal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows with a known committee code, with its region."""
    return medal_plans.medal_regions(read_entries(spark, data_dir), read_table(spark, data_dir, "noc_regions"))


def region_medal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows per region (through the committee-code lookup) and the codes behind them."""
    return medal_plans.region_medal_totals(read_entries(spark, data_dir), read_table(spark, data_dir, "noc_regions"))


def _integrate(spark: SparkSession, data_dir: str, keep_year: bool) -> DataFrame:
    return medal_plans.integrate_medals(
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "noc_regions"),
        read_table(spark, data_dir, "medal_standings"),
        keep_year=keep_year,
    )


def integrate_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal-region rows with their code-year tallies, then the standings without a year."""
    return _integrate(spark, data_dir, keep_year=False)


def integrate_medals_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrated medal table with standings rows dated 2021."""
    return _integrate(spark, data_dir, keep_year=True)


def medal_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold, silver, bronze and total medal rows per committee code and year."""
    return medal_plans.medal_tally(read_entries(spark, data_dir))


def career_totals_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and medal rows per athlete id (namesakes kept apart)."""
    return medal_plans.career_totals_by_athlete(read_entries(spark, data_dir))


def _featured(spark: SparkSession, data_dir: str, standard: bool = False) -> DataFrame:
    raw = read_entries(spark, data_dir)
    cleaned = entry_plans.clean_entries(raw, fill_age=True).filled
    return medal_plans.add_features(cleaned, raw, standard=standard)


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned entries with the body-mass feature and each name's all-time medal count."""
    return _featured(spark, data_dir)


def add_features_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`add_features` with the body-mass index in standard units."""
    return _featured(spark, data_dir, standard=True)


def medalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured entries with no missing value in any column."""
    return medal_plans.medalists(_featured(spark, data_dir))


def _integrated_top(spark: SparkSession, data_dir: str, by_medals: bool, k: int = 5) -> DataFrame:
    rows = medal_plans.integrated_team_weights(
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "noc_regions"),
        read_table(spark, data_dir, "medal_standings"),
        by_medals=by_medals,
    )
    return (rows.groupBy("team").agg(F.sum("weight").cast("bigint").alias("medals"))
            .orderBy(F.desc("medals"), F.asc("team")).limit(k))


def top_teams_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with most rows in the integrated medal table (a standings row counts one)."""
    return _integrated_top(spark, data_dir, by_medals=False)


def top_teams_all_time_by_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with most medals in the integrated table (a standings row counts its total)."""
    return _integrated_top(spark, data_dir, by_medals=True)


def medal_table_to_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time medal table per region, the 2021 standings included by name."""
    return medal_plans.medal_table_to_2021(
        read_entries(spark, data_dir), read_table(spark, data_dir, "noc_regions"), read_table(spark, data_dir, "medal_standings"))


def medal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a medal for every entry since 2000, learned from the Games before."""
    from podium.plans.forecast import forecast_medals

    return forecast_medals(read_entries(spark, data_dir))


# --- questions --------------------------------------------------------------------------

def participation_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry rows per sport split by sex."""
    return q.participation_by_sex(read_entries(spark, data_dir))


def outlier_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries meeting each fixed outlier rule on raw height, weight and age."""
    return q.outlier_entries(read_entries(spark, data_dir))


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five teams by gold, silver/bronze shown only within their own top five."""
    return q.gold_table(read_entries(spark, data_dir))


def gold_table_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five teams by gold with their full silver and bronze counts."""
    return q.gold_table(read_entries(spark, data_dir), complete=True)


def gold_table_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`gold_table` within the Summer Games."""
    return q.gold_table(read_entries(spark, data_dir), season="Summer")


def gold_table_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`gold_table` within the Winter Games."""
    return q.gold_table(read_entries(spark, data_dir), season="Winter")


def top_teams_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five teams with most Summer medal rows."""
    return q.top_teams(read_entries(spark, data_dir), 5, season="Summer")


def top_teams_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five teams with most Winter medal rows."""
    return q.top_teams(read_entries(spark, data_dir), 5, season="Winter")


def summer_leader_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best sports (both seasons) of the team with most Summer medals."""
    return q.leader_sports(read_entries(spark, data_dir), "Summer")


def winter_leader_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best sports (both seasons) of the team with most Winter medals."""
    return q.leader_sports(read_entries(spark, data_dir), "Winter")


def best_sports_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sports that brought each team the most medals."""
    return q.best_sports_by_team(read_entries(spark, data_dir))


def top_teams_athletics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten teams with most Athletics medal rows."""
    return q.top_teams(read_entries(spark, data_dir), 10, sport="Athletics")


def top_teams_ice_hockey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten teams with most Ice Hockey medal rows."""
    return q.top_teams(read_entries(spark, data_dir), 10, sport="Ice Hockey")


def _height(spark, data_dir, **kw) -> DataFrame:
    return q.measure_vs_medals(_cleaned(spark, data_dir), "Athletics", "height", "avg_height", **kw)


def height_vs_medals_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows and medallists' mean height for the ten teams with most Athletics medals."""
    return _height(spark, data_dir, k=10)


def height_vs_medals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows and medallists' mean height for every team with an Athletics medal."""
    return _height(spark, data_dir)


def height_vs_medals_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletics mean heights and medal counts sorted apart and paired by rank."""
    return _height(spark, data_dir, pairing="position")


def _bmi(spark, data_dir, **kw) -> DataFrame:
    return q.measure_vs_medals(_with_bmi(spark, data_dir), "Ice Hockey", "bmi", "avg_bmi", **kw)


def bmi_vs_medals_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and mean body-mass feature for the ten Ice Hockey teams with most entries."""
    return _bmi(spark, data_dir, medalists_only=False, k=10)


def bmi_vs_medals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and mean body-mass feature for every Ice Hockey team."""
    return _bmi(spark, data_dir, medalists_only=False)


def bmi_vs_medals_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ice Hockey mean body mass and entry counts sorted apart and paired by rank."""
    return _bmi(spark, data_dir, medalists_only=False, pairing="position")


def bmi_vs_medals_medalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal rows and medallists' mean body mass for the ten Ice Hockey teams with most medals."""
    return _bmi(spark, data_dir, medalists_only=True, k=10)


def association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and slope of medals on team body measures, for Athletics and Ice Hockey."""
    cleaned = medal_plans.add_bmi(_cleaned(spark, data_dir))
    heights = q.measure_vs_medals(cleaned, "Athletics", "height", "avg_height")
    masses = q.measure_vs_medals(cleaned, "Ice Hockey", "bmi", "avg_bmi", medalists_only=False)
    rows = [
        q.association(heights, "avg_height", "medals").select(
            F.lit("Athletics").alias("sport"), F.lit("avg_height").alias("x_name"),
            F.lit("medals").alias("y_name"), "n", "r", "slope"),
        q.association(masses, "avg_bmi", "medals").select(
            F.lit("Ice Hockey").alias("sport"), F.lit("avg_bmi").alias("x_name"),
            F.lit("medals").alias("y_name"), "n", "r", "slope"),
    ]
    return rows[0].unionByName(rows[1])


def top_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best (name, all-time total, team) triples."""
    return q.top_athletes(read_entries(spark, data_dir))


def top_athletes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten names with the most medal rows."""
    return q.top_athletes_by_name(read_entries(spark, data_dir))


def frequent_athlete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year entries, medals and running medal total of the ten most frequent athletes."""
    return q.frequent_athlete_history(read_entries(spark, data_dir))


def athlete_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All medal-winning athletes in order of their medals, in pages of ten.

    The table is stored in order of place, so a filter on ``page`` reads only the part that holds it.
    """
    out_dir = out_dir or output_dir(spark, "athlete_leaderboard")
    board = q.athlete_leaderboard(read_entries(spark, data_dir))
    board.sortWithinPartitions("place").write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive editions of an event that one committee won."""
    return q.winning_streaks(read_entries(spark, data_dir))


def athlete_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled record per athlete id, with contradictions and namesakes."""
    return q.athlete_registry(read_entries(spark, data_dir))


# --- profiling --------------------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's name, position and type, with row, column and cell counts."""
    return profile.table_shape(read_table(spark, data_dir, "athlete_events"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw entries (NaN and the medal marker ``NA`` included)."""
    return profile.null_counts(read_table(spark, data_dir, "athlete_events"), markers={"medal": ["NA"]})


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric column."""
    return profile.describe_numeric(read_entries(spark, data_dir), schemas.NUMERIC_ENTRY_COLUMNS)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`describe_numeric` with sketch quartiles (rank error at most 0.01% of n)."""
    return profile.describe_numeric(read_entries(spark, data_dir), schemas.NUMERIC_ENTRY_COLUMNS, approx=True)


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`describe_numeric` per (sex, sport)."""
    return profile.describe_numeric(read_entries(spark, data_dir), schemas.NUMERIC_ENTRY_COLUMNS,
                                            keys=["sex", "sport"])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, most frequent value and its frequency of each text column."""
    return profile.describe_categorical(read_entries(spark, data_dir), schemas.TEXT_ENTRY_COLUMNS)


def approx_weight_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median of present weights per (sex, sport); NULL for a group without weights."""
    from podium.operators.quantiles import approx_quantiles

    e = read_entries(spark, data_dir)
    groups = e.groupBy("sex", "sport").agg(F.count("weight").alias("n"))
    med = approx_quantiles(e, ["sex", "sport"], "weight", {"median_weight": 0.5}).drop("n")
    out = groups.join(med, ["sex", "sport"], "left")
    return out.select("sex", "sport", F.col("n").cast("bigint").alias("n"), "median_weight")


def profile_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each year's value counts of height, weight and age; profile all entries up to each year from them."""
    from podium.plans import yearly_profile

    out_dir = out_dir or output_dir(spark, "profile_by_year")
    yearly_profile.store_value_counts(read_entries(spark, data_dir), f"{out_dir}/value-counts")
    return yearly_profile.profile_by_year(spark, f"{out_dir}/value-counts")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density-scaled equal-width histogram of raw height, weight and age."""
    return profile.histogram(read_entries(spark, data_dir), schemas.MEASURE_COLUMNS)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of raw height, weight and age on a 200-point grid."""
    return profile.density_curve(read_entries(spark, data_dir), schemas.MEASURE_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of raw height, weight and age."""
    return profile.box_stats(read_entries(spark, data_dir), schemas.MEASURE_COLUMNS)


# --- posts, search and sentiment --------------------------------------------------------

def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound lexicon sentiment of every distinct post text."""
    from podium.operators.sentiment import distinct_texts, score_texts

    posts = read_table(spark, data_dir, "posts")
    scored = score_texts(distinct_texts(posts), read_table(spark, data_dir, "sentiment_lexicon"))
    return scored.select("text", "compound")


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (post, topic) pair where the post meets the topic's rule."""
    from podium.operators.search import match_topics as match

    return match(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "topic_rules")).select(
        "post_id", "topic")


def latest_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest matching posts each daily run of each topic would fetch."""
    from podium.operators.search import filter_runs
    from podium.operators.search import latest_per_run as latest
    from podium.operators.search import match_topics as match
    from podium.plans.sentiment import RUN_END, RUN_START

    rules = read_table(spark, data_dir, "topic_rules")
    posts = filter_runs(read_table(spark, data_dir, "posts"), rules, RUN_START, RUN_END)
    return latest(match(posts, rules), rules, RUN_START, RUN_END)


def topic_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts each daily run logs per topic and the topic's share of the day's log."""
    from podium.plans.sentiment import topic_daily_volume as volume

    return volume(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "topic_rules"))


def _daily(spark: SparkSession, data_dir: str, dedupe: bool, out_dir: str | None) -> DataFrame:
    from podium.plans.sentiment import daily_sentiment as run

    out_dir = out_dir or output_dir(spark, "daily_sentiment")
    series = run(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "topic_rules"),
                 read_table(spark, data_dir, "sentiment_lexicon"), out_dir, dedupe=dedupe)
    return series


def daily_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfilled daily job: log each run's hits and record each topic's all-time mean."""
    return _daily(spark, data_dir, False, out_dir)


def daily_sentiment_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`daily_sentiment` with each post logged only at the first run that fetched it."""
    return _daily(spark, data_dir, True, out_dir)


def scores_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily score series with one column per topic, written one partition per run date."""
    from podium.plans.sentiment import append_scores

    out_dir = out_dir or output_dir(spark, "scores_wide")
    rules = read_table(spark, data_dir, "topic_rules")
    series = _daily(spark, data_dir, False, f"{out_dir}/daily")
    # The topic names become column names, so they are read from the small rule table.
    topics = sorted(r["topic"] for r in rules.select("topic").distinct().collect())
    append_scores(series, f"{out_dir}/wide", topics)
    return spark.read.parquet(f"{out_dir}/wide").select("run_date", *topics)


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved search pages flattened into one row per hit."""
    from podium.sources.files import scan_search_pages as scan
    from podium.sources.tables import table_path

    return scan(spark, table_path(data_dir, "post_pages"))


def average_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's mean compound over every hit of its saved pages."""
    from podium.plans.sentiment import average_sentiment_of_pages

    return average_sentiment_of_pages(read_table(spark, data_dir, "post_pages"),
                                              read_table(spark, data_dir, "sentiment_lexicon"))


def saved_log_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each topic's fetched texts as a CSV log, reload the logs and score every text in them."""
    from podium.plans.sentiment import save_text_logs, score_text_logs

    out_dir = out_dir or output_dir(spark, "saved_log_scores")
    save_text_logs(read_table(spark, data_dir, "post_pages"), f"{out_dir}/logs")
    return score_text_logs(spark, f"{out_dir}/logs", read_table(spark, data_dir, "sentiment_lexicon"), f"{out_dir}/scores")


def search_sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean scores of all posts that each run could see, and of those that its saved pages hold."""
    from podium.plans.public_mood import search_sample_check as check

    return check(*(read_table(spark, data_dir, t) for t in ("posts", "post_pages", "topic_rules", "sentiment_lexicon")))


def sentiment_vs_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's mean post sentiment beside its team's medals."""
    from podium.plans.public_mood import sentiment_vs_medals as compare

    return compare(*(read_table(spark, data_dir, t) for t in ("posts", "topic_rules", "sentiment_lexicon", "medal_standings")))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of each topic's posts with and without each lexicon word."""
    from podium.plans.public_mood import sentiment_drivers as drivers

    return drivers(*(read_table(spark, data_dir, t) for t in ("posts", "topic_rules", "sentiment_lexicon")))


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's score as first recorded and as late pages have changed it since."""
    from podium.plans.public_mood import score_revisions as revisions

    return revisions(*(read_table(spark, data_dir, t) for t in ("post_pages", "topic_rules", "sentiment_lexicon")))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each original post spread through direct and indirect reposts."""
    from podium.plans.reposts import repost_cascades as cascades

    return cascades(read_table(spark, data_dir, "posts"))


# --- batch job --------------------------------------------------------------------------

def games_results_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch job (four CSV outputs) and return the featured entries."""
    from podium.plans.etl import run_games_etl

    out_dir = out_dir or output_dir(spark, "games_results_etl")
    outputs = run_games_etl(read_table(spark, data_dir, "athlete_events"), read_table(spark, data_dir, "noc_regions"),
                            read_table(spark, data_dir, "medal_standings"), out_dir)
    return outputs.featured_rows


def games_results_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the three inputs as CSV files, run the batch job on those and return the integrated medal table."""
    from podium.plans.etl import CSV_INPUTS, read_csv_inputs, run_games_etl, write_csv_inputs

    out_dir = out_dir or output_dir(spark, "games_results_from_csv")
    write_csv_inputs({name: read_table(spark, data_dir, name) for name in CSV_INPUTS}, f"{out_dir}/inputs")
    tables = read_csv_inputs(spark, f"{out_dir}/inputs")
    return run_games_etl(*(tables[name] for name in CSV_INPUTS), out_dir).integrated_rows


# --- streaming --------------------------------------------------------------------------

def stream_ingest_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the saved pages into the post log (partitioned by topic and run date), exactly
    once per page, and return the whole log."""
    from podium.sources.tables import table_path
    from podium.streaming.ingest import ingest_pages

    out_dir = out_dir or output_dir(spark, "stream_ingest_pages")
    return ingest_pages(spark, table_path(data_dir, "post_pages"), f"{out_dir}/log", f"{out_dir}/checkpoint")


def stream_running_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the saved pages and keep every topic's all-time mean per run date."""
    from podium.sources.tables import table_path
    from podium.streaming.running import running_sentiment

    out_dir = out_dir or output_dir(spark, "stream_running_sentiment")
    series = running_sentiment(
        spark, table_path(data_dir, "post_pages"), read_table(spark, data_dir, "sentiment_lexicon"),
        read_table(spark, data_dir, "topic_rules"), out_dir, f"{out_dir}/checkpoint")
    return series
