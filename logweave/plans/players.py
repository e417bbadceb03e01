"""What players do between log lines: who is online at once, and who is about to leave.

Both jobs read the good lines of :func:`logweave.plans.game.parse_game_log`.
Rows are reduced to distinct moments or days per player before anything is
compared, so neither line order nor repeated lines matter.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.neighbours import paired_spans
from logweave.plans.game import GOOD_GAME_EVENTS_SQL, LOGIN, LOGOUT, REGISTER, parse_game_log
from logweave.sources.tables import GAME_LOG, read_table

SECONDS_PER_DAY = 86_400
CHURN_DAY = date(2026, 3, 30)
#: Days looked back for a player's activity, and days ahead in which a player must come back.
ACTIVE_DAYS, AWAY_DAYS = 14, 7
#: Weight of the squared coefficients in the loss.
PENALTY = 0.005


def player_sessions(good: DataFrame) -> DataFrame:
    """Times online: (player, login_ts, logout_ts), each login with the logout right after it."""
    events = good.where(F.col("event_type").isin(LOGIN, LOGOUT)).select(
        "player", "day", "event_ts", (F.col("event_type") == LOGIN).alias("login"))
    spans = paired_spans(events, ["player"], "event_ts", "login", "day")
    return spans.select("player", F.col("event_ts").alias("login_ts"), F.col("until").alias("logout_ts"))


def daily_peak_players(good: DataFrame) -> DataFrame:
    """Most players online at once per day: (day, peak_players, peak_ts, play_seconds).

    A player is online from the login up to, but not at, the logout.  A
    session is cut at midnight and counts on each day that it touches.  Starts
    and ends are summed per second first, so the running total of a day passes
    over 86,400 rows at most.  Days without a good line have no row; on days
    without a session the peak is 0 and has no time.

    Days are those of the log's clock, so ``good`` must be parsed in UTC.
    """
    begin, end = F.unix_seconds("login_ts"), F.unix_seconds("logout_ts")

    def of_day(day: Column) -> Column:
        first, last = F.greatest(begin, day * SECONDS_PER_DAY), F.least(end, (day + 1) * SECONDS_PER_DAY)
        return F.array(F.struct(day.alias("day"), first.alias("second"), F.lit(1).alias("change"), (last - first).alias("played")),
                       F.struct(day.alias("day"), last.alias("second"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("played")))

    days = F.sequence(F.floor(begin / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY))
    changes = player_sessions(good).select(F.inline(F.flatten(F.transform(days, of_day))))
    seconds = changes.groupBy("day", "second").agg(F.sum("change").alias("change"), F.sum("played").alias("played"))
    online = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    peak = F.max(F.struct("online", (-F.col("second")).alias("earliest")))
    peaks = seconds.withColumn("online", online).groupBy("day").agg(peak.alias("peak"), F.sum("played").alias("play_seconds"))
    seen = good.select("day").distinct()
    return seen.join(peaks.withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))), "day", "left").select(
        "day", F.coalesce("peak.online", F.lit(0)).alias("peak_players"),
        F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_ts"),
        F.coalesce("play_seconds", F.lit(0)).alias("play_seconds"))


def churn_features(good: DataFrame, day: date) -> DataFrame:
    """Per player what they did before ``day`` and before the week that led up to it.

    ``now`` and ``then`` hold days_away and active_days over 14 days (NULL for
    players who weren't active in them); ``stayed_away`` tells whether they did
    nothing in that last week.  Rows of ``day`` and later are not read.
    """
    week_ago = day - timedelta(days=AWAY_DAYS)

    def activity(before: date) -> Column:
        held = F.when((F.col("day") < F.lit(before)) & (F.col("day") >= F.lit(before - timedelta(days=ACTIVE_DAYS))), F.col("day"))
        return F.when(F.count(held) > 0, F.struct(F.date_diff(F.lit(before), F.max(held)).alias("days_away"),
                                                  F.count(held).cast("int").alias("active_days")))

    first = week_ago - timedelta(days=ACTIVE_DAYS)
    active = good.where(F.col("event_type").isin(REGISTER, LOGIN) & (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(day)))
    return active.select("player", "day").distinct().groupBy("player").agg(
        activity(day).alias("now"), activity(week_ago).alias("then"), (F.max("day") < F.lit(week_ago)).alias("stayed_away"))


def churn_model(features: DataFrame) -> tuple[float, float, float] | float | None:
    """Intercept and the weights of days_away and active_days, learned from the week before.

    A plain number is the probability for everybody, where all players did the
    same; None means that there was nobody to learn from.  Players are counted
    by their two features first, so the fit reads a few hundred rows at most.
    """
    groups = (features.where(F.col("then").isNotNull())
              .groupBy("then.days_away", "then.active_days", F.col("stayed_away").cast("double").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("players")).coalesce(1).checkpoint())
    labels = [row.label for row in groups.select("label").distinct().collect()]
    if len(labels) < 2:
        return labels[0] if labels else None
    vectors = VectorAssembler(inputCols=["days_away", "active_days"], outputCol="features").transform(groups)
    # The fit counts half of regParam times the squared weights.
    fitted = LogisticRegression(weightCol="players", regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=500).fit(vectors)
    return (float(fitted.intercept), *map(float, fitted.coefficients))


def player_churn_scores(good: DataFrame, day: date = CHURN_DAY) -> DataFrame:
    """Probability that a player active in the last 14 days stays away for the week from ``day``.

    (player, days_away, active_days, churn_probability): a logistic regression
    learned on the same features a week earlier, when the outcome is known.
    """
    features = churn_features(good, day)
    model = churn_model(features)
    if isinstance(model, tuple):
        intercept, away, active = model
        score = 1 / (1 + F.exp(-(F.lit(intercept) + away * F.col("now.days_away") + active * F.col("now.active_days"))))
    else:
        score = F.lit(model).cast("double")
    return features.where(F.col("now").isNotNull()).select("player", "now.days_away", "now.active_days", score.alias("churn_probability"))


# --- jobs over a log folder -------------------------------------------------

def run_daily_peak_players(spark: SparkSession, folder: str) -> DataFrame:
    return daily_peak_players(parse_game_log(read_table(spark, folder, GAME_LOG)).good)


def run_player_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    return player_churn_scores(parse_game_log(read_table(spark, folder, GAME_LOG)).good)


# --- reference SQL (DuckDB) over the raw tables -------------------------------

DAILY_PEAK_PLAYERS_SQL = f"""
WITH e AS ({GOOD_GAME_EVENTS_SQL}),
days AS (SELECT DISTINCT day, CAST(day AS TIMESTAMP) AS from_ts, CAST(day + 1 AS TIMESTAMP) AS to_ts FROM e),
moves AS (SELECT DISTINCT player, event_ts AS ts, event_type = '2' AS login FROM e WHERE event_type IN ('2', '3')),
pairs AS (SELECT ts AS a, login, lead(ts) OVER w AS b, lead(login) OVER w AS again
          FROM moves WINDOW w AS (PARTITION BY player ORDER BY ts, login)),
parts AS (SELECT day, greatest(a, from_ts) AS a, least(b, to_ts) AS b
          FROM pairs JOIN days ON a < to_ts AND b > from_ts WHERE login AND NOT again),
starts AS (SELECT DISTINCT day, a AS ts FROM parts),
online AS (SELECT s.day, s.ts, count(*) AS n FROM starts s JOIN parts p ON p.day = s.day AND p.a <= s.ts AND p.b > s.ts GROUP BY 1, 2),
peaks AS (SELECT day, ts, n FROM online QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, ts) = 1),
played AS (SELECT day, CAST(sum(epoch(b) - epoch(a)) AS BIGINT) AS seconds FROM parts GROUP BY day)
SELECT days.day, coalesce(n, 0) AS peak_players, ts AS peak_ts, coalesce(seconds, 0) AS play_seconds
FROM days LEFT JOIN peaks ON peaks.day = days.day LEFT JOIN played ON played.day = days.day
"""
