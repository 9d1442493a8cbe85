"""Report and analytics queries over a dataset's stored calls.

Each ``_SQL`` constant is a DuckDB reference query that computes the same result independently of the Spark code.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import agents, customers, estimates, reports, retries, traffic
from ringledger.schema import OUTCOMES
from ringledger.sources.tables import raw_calls, stored_calls

# {0} as a percentage of {1}: truncated to three decimal places by integer division, then rounded half up to two.
PERCENT_TEMPLATE_SQL = "((100000 * ({0}) // nullif({1}, 0) + 5) // 10 / 100)::DOUBLE"

_CONNECTED = "count(*) FILTER (call_outcome = 'connected')"
_CALLBACKS = "count(*) FILTER (call_outcome = 'callback_requested')"
_BY_OUTCOME = ", ".join(
    f"count(*) FILTER (call_outcome = '{outcome}') AS {outcome}" for outcome in OUTCOMES
)
_CONNECT_RATE = PERCENT_TEMPLATE_SQL.format(_CONNECTED, "count(call_id)")
_CALLBACK_RATE = PERCENT_TEMPLATE_SQL.format(_CALLBACKS, "count(call_id)")
_SHARE_OF_ALL = PERCENT_TEMPLATE_SQL.format(
    "count(*)", "(SELECT count(*) FROM stored_calls)"
)
_IS_OBSERVED = "NOT is_amount_imputed AND isfinite(amount_promised)"


def _load_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compute_call_metrics(stored_calls(spark, data_dir))


def connect_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connect rate for each language, highest first."""
    return reports.connect_rate_by_language(_load_call_metrics(spark, data_dir))


CONNECT_RATE_BY_LANGUAGE_SQL = f"""
SELECT language, count(*) AS total_calls, {_CONNECTED} AS connected_calls, {_CONNECT_RATE} AS connect_rate_pct
FROM stored_calls GROUP BY ALL ORDER BY connect_rate_pct DESC, language DESC
"""


def callback_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five local hours with the highest callback request rate."""
    return reports.callback_rate_by_hour(_load_call_metrics(spark, data_dir))


CALLBACK_RATE_BY_HOUR_SQL = f"""
SELECT call_hour, count(*) AS total_calls, {_CALLBACKS} AS callbacks, {_CALLBACK_RATE} AS callback_rate_pct
FROM stored_calls GROUP BY ALL ORDER BY callback_rate_pct DESC, call_hour DESC LIMIT 5
"""


def duration_bucket_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duration bucket's share of calls and mean promised amount."""
    return reports.duration_bucket_analysis(_load_call_metrics(spark, data_dir))


DURATION_BUCKET_ANALYSIS_SQL = f"""
SELECT duration_bucket, total_calls, pct_of_total,
    (sign(millionths) * ((abs(millionths) // nullif(promises, 0) + 5000) // 10000) / 100)::DOUBLE AS avg_amount_promised
FROM (
    SELECT duration_bucket, count(*) AS total_calls, {_SHARE_OF_ALL} AS pct_of_total,
        count(*) FILTER ({_IS_OBSERVED}) AS promises,
        sum(if({_IS_OBSERVED}, amount_promised::DECIMAL(24, 6) * 1000000, 0)::HUGEINT) AS millionths
    FROM stored_calls GROUP BY duration_bucket)
ORDER BY total_calls DESC, duration_bucket DESC
"""


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by call volume, with call counts by outcome."""
    return reports.top_agents(_load_call_metrics(spark, data_dir))


TOP_AGENTS_SQL = f"""
SELECT agent_id, count(*) AS total_calls, {_BY_OUTCOME}
FROM stored_calls GROUP BY ALL ORDER BY total_calls DESC, agent_id DESC LIMIT 3
"""


def call_volume_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and connected calls for each local date."""
    return reports.call_volume_by_date(_load_call_metrics(spark, data_dir))


CALL_VOLUME_BY_DATE_SQL = f"""
SELECT call_date, count(*) AS total_calls, {_CONNECTED} AS connected FROM stored_calls GROUP BY ALL ORDER BY call_date
"""


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's call volume, connect rate, customer count, mean duration and total promised."""
    return agents.scorecard(stored_calls(spark, data_dir))


AGENT_SCORECARD_SQL = f"""
SELECT agent_id, count(*) AS total_calls, {_CONNECTED} AS connected, count(DISTINCT customer_phone) AS customers,
    {_CONNECT_RATE} AS connect_rate_pct,
    avg(call_duration_seconds) FILTER (call_duration_seconds >= 0) AS avg_duration_seconds,
    count(*) FILTER ({_IS_OBSERVED}) AS promises,
    coalesce(sum(amount_promised) FILTER ({_IS_OBSERVED}), 0) AS total_promised,
    rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM stored_calls GROUP BY agent_id
"""


def top_agents_by_day_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by call volume for each local date and language."""
    return agents.busiest_by_day_and_language(stored_calls(spark, data_dir))


TOP_AGENTS_BY_DAY_LANGUAGE_SQL = f"""
SELECT call_date, language,
    row_number() OVER (PARTITION BY call_date, language ORDER BY count(*) DESC, agent_id DESC)::INTEGER AS place,
    agent_id, count(*) AS total_calls, {_CONNECTED} AS connected
FROM stored_calls GROUP BY call_date, language, agent_id QUALIFY place <= 3
"""


def agent_drop_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's daily dropped calls with that agent's trailing four-week baseline."""
    return agents.dropped_call_spikes(stored_calls(spark, data_dir))


AGENT_DROP_SPIKES_SQL = """
WITH days AS (
    SELECT agent_id, call_date, count(*) AS total_calls, count(*) FILTER (call_outcome = 'dropped') AS dropped
    FROM stored_calls GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.total_calls), 0)::BIGINT AS baseline_calls,
        coalesce(sum(b.dropped), 0)::BIGINT AS baseline_dropped
    FROM days d LEFT JOIN days b ON b.agent_id = d.agent_id AND d.call_date - b.call_date BETWEEN 1 AND 28 GROUP BY ALL)
SELECT *, total_calls * baseline_dropped / nullif(baseline_calls, 0) AS expected_dropped,
    dropped >= 5 AND dropped * baseline_calls > 3 * total_calls * baseline_dropped AS is_spike
FROM compared
"""


def agent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's talk time, busy time and peak concurrency per local date."""
    return agents.occupancy(stored_calls(spark, data_dir))


AGENT_OCCUPANCY_SQL = """
WITH spans AS (
    SELECT agent_id, midnight::DATE AS call_date, call_id, epoch_us(greatest(start_time_ist, midnight)) AS opens,
        epoch_us(least(end_time_ist, midnight + INTERVAL 1 DAY)) AS closes
    FROM (SELECT *, unnest(range(start_time_ist::DATE::TIMESTAMP, end_time_ist, INTERVAL 1 DAY)) AS midnight
          FROM stored_calls WHERE end_time_ist > start_time_ist)
), compared AS (
    SELECT c.*, count(*) FILTER (o.closes > c.opens) AS lines,
        max(o.closes) FILTER ((o.opens, o.call_id) < (c.opens, c.call_id)) AS covered_until
    FROM spans c JOIN spans o USING (agent_id, call_date) WHERE o.opens <= c.opens GROUP BY ALL)
SELECT agent_id, call_date, count(*) AS total_calls, (sum(closes - opens) // 1000000)::BIGINT AS talk_seconds,
    (sum(greatest(closes - greatest(opens, covered_until), 0)) // 1000000)::BIGINT AS busy_seconds,
    max(lines) AS peak_calls
FROM compared GROUP BY ALL
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of five calls per agent and outcome for review."""
    return agents.review_sample(stored_calls(spark, data_dir))


def call_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report metrics by date, language and duration bucket, with all subtotals."""
    return traffic.metrics_cube(stored_calls(spark, data_dir))


CALL_METRICS_CUBE_SQL = f"""
SELECT call_date, language, duration_bucket, count(*) AS total_calls, {_CONNECTED} AS connected,
    {_CALLBACKS} AS callbacks, {_CONNECT_RATE} AS connect_rate_pct, {_SHARE_OF_ALL} AS pct_of_total,
    avg(amount_promised) FILTER ({_IS_OBSERVED}) AS avg_amount_promised
FROM stored_calls GROUP BY CUBE (call_date, language, duration_bucket) HAVING count(*) > 0
"""


def weekday_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connect and callback rates for every weekday and local hour."""
    return traffic.weekday_hour_rates(stored_calls(spark, data_dir))


WEEKDAY_HOUR_RATES_SQL = f"""
SELECT (cell // 24 + 1)::INTEGER AS weekday_no, (cell % 24)::INTEGER AS call_hour, cell >= 120 AS is_weekend,
    count(call_id) AS total_calls, {_CONNECT_RATE} AS connect_rate_pct, {_CALLBACK_RATE} AS callback_rate_pct
FROM range(168) week(cell) LEFT JOIN stored_calls s ON cell // 24 + 1 = isodow(s.call_date) AND cell % 24 = s.call_hour
GROUP BY cell
"""


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily call volume per language, with a seven-day moving average and week-over-week change."""
    return traffic.daily_volume_trend(stored_calls(spark, data_dir))


DAILY_VOLUME_TREND_SQL = """
WITH days AS (
    SELECT language, call_date, count(call_id) AS total_calls
    FROM (SELECT language, unnest((SELECT generate_series(min(call_date), max(call_date), INTERVAL 1 DAY)
                                   FROM stored_calls))::DATE AS call_date
          FROM (SELECT DISTINCT language FROM stored_calls))
    LEFT JOIN stored_calls USING (language, call_date) GROUP BY ALL)
SELECT *, avg(total_calls) OVER (w ROWS 6 PRECEDING) AS avg_calls_7d,
    total_calls - lag(total_calls, 7) OVER w AS change_from_last_week,
    (sum(total_calls) OVER w)::BIGINT AS running_calls
FROM days WINDOW w AS (PARTITION BY language ORDER BY call_date)
"""


def disposition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts by outcome and the mean promised amount for each disposition code."""
    return traffic.disposition_outcomes(stored_calls(spark, data_dir))


DISPOSITION_OUTCOMES_SQL = f"""
SELECT disposition_code, count(*) AS total_calls, {_BY_OUTCOME},
    avg(amount_promised) FILTER ({_IS_OBSERVED}) AS avg_amount_promised
FROM stored_calls GROUP BY ALL
"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact call duration percentiles by language and outcome."""
    return traffic.duration_percentiles(stored_calls(spark, data_dir))


DURATION_PERCENTILES_SQL = """
SELECT language, call_outcome, n AS total_calls, seconds[(50 * n + 99) // 100] AS p50_seconds,
    seconds[(90 * n + 99) // 100] AS p90_seconds, seconds[(99 * n + 99) // 100] AS p99_seconds,
    seconds[n] AS max_seconds
FROM (SELECT language, call_outcome, count(*) AS n, list_sort(list(call_duration_seconds)) AS seconds
      FROM stored_calls WHERE call_duration_seconds >= 0 GROUP BY ALL)
"""


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls for each local date."""
    return traffic.peak_concurrency(stored_calls(spark, data_dir))


PEAK_CONCURRENT_CALLS_SQL = """
SELECT call_date, count(*) AS calls_started, max(lines) AS peak_calls,
    first(start_time_ist ORDER BY lines DESC, start_time_ist) AS peak_at
FROM (SELECT c.call_id, c.call_date, c.start_time_ist, count(*) AS lines
      FROM stored_calls c JOIN stored_calls o
        ON o.start_time_ist <= c.start_time_ist AND c.start_time_ist < o.end_time_ist
      WHERE c.end_time_ist > c.start_time_ist GROUP BY ALL)
GROUP BY ALL
"""


def customer_contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's attempts, connects, last outcome, latest promise and most used language."""
    return customers.contact_summary(stored_calls(spark, data_dir))


CUSTOMER_CONTACT_SUMMARY_SQL = f"""
SELECT customer_phone, count(*) AS total_calls, {_CONNECTED} AS connected, min(start_time_ist) AS first_call_at,
    max(start_time_ist) AS last_call_at, last(call_outcome ORDER BY start_time_ist, call_id) AS last_outcome,
    last(amount_promised ORDER BY start_time_ist, call_id) FILTER (NOT is_amount_imputed) AS last_amount_promised,
    last(language ORDER BY language_calls, language) AS main_language
FROM (SELECT *, count(*) OVER (PARTITION BY customer_phone, language) AS language_calls FROM stored_calls) GROUP BY ALL
"""


def callback_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each callback request's follow-up call, if any, with its wait time and outcome."""
    return customers.callback_follow_up(stored_calls(spark, data_dir))


CALLBACK_FOLLOW_UP_SQL = """
SELECT r.call_id, r.customer_phone, n.call_id AS next_call_id, n.call_outcome AS next_outcome,
    date_sub('second', r.start_time_ist, n.start_time_ist) AS wait_seconds
FROM stored_calls r LEFT JOIN stored_calls n
  ON n.customer_phone = r.customer_phone AND n.start_time_ist > r.start_time_ist
WHERE r.call_outcome = 'callback_requested'
QUALIFY row_number() OVER (PARTITION BY r.call_id ORDER BY n.start_time_ist, n.call_id) = 1
"""


def over_contacted_customers(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the customers called more than ``limit`` times in any 24-hour period."""
    return customers.over_contacted(stored_calls(spark, data_dir), limit)


OVER_CONTACTED_CUSTOMERS_SQL = """
SELECT customer_phone, count(*) AS calls_over_limit, max(calls_24h) AS max_calls_24h,
    min(start_time_ist) AS first_over_at
FROM (SELECT c.call_id, c.customer_phone, c.start_time_ist, count(*) AS calls_24h
      FROM stored_calls c JOIN stored_calls o ON o.customer_phone = c.customer_phone
       AND o.start_time_ist <= c.start_time_ist AND o.start_time_ist > c.start_time_ist - INTERVAL 24 HOUR GROUP BY ALL)
WHERE calls_24h > 3 GROUP BY ALL
"""


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each call to the first attempt in its retry chain."""
    return retries.chains(stored_calls(spark, data_dir))


_ATTEMPTS_SQL = """
SELECT call_id, call_outcome, first(call_id) OVER in_order AS first_call_id, row_number() OVER in_order AS attempt_no,
    lag(call_outcome) OVER in_order AS previous_outcome, count(*) OVER whole AS chain_calls,
    bool_or(call_outcome = 'connected') OVER whole AS chain_connected
FROM (SELECT *, count(*) FILTER (NOT retry_flag)
          OVER (PARTITION BY customer_phone ORDER BY start_time_ist, call_id) AS chain_no
      FROM stored_calls)
WINDOW whole AS (PARTITION BY customer_phone, chain_no), in_order AS (whole ORDER BY start_time_ist, call_id)
"""
RETRY_CHAINS_SQL = f"SELECT call_id, first_call_id, attempt_no, chain_calls, chain_connected FROM ({_ATTEMPTS_SQL})"


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connect rate by attempt number and previous outcome."""
    return retries.effectiveness(stored_calls(spark, data_dir))


RETRY_EFFECTIVENESS_SQL = f"""
SELECT attempt_no, previous_outcome, count(*) AS total_calls, {_CONNECTED} AS connected,
    {_CONNECT_RATE} AS connect_rate_pct
FROM ({_ATTEMPTS_SQL}) GROUP BY ALL
"""


def connect_probability_by_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of connecting within one to ten retries of a failed call."""
    return retries.connect_probability(stored_calls(spark, data_dir))


CONNECT_CHANCE_BY_RETRIES_SQL = """
WITH RECURSIVE steps AS (
    SELECT language, call_outcome AS source, target,
        (sum(count(*)) OVER (PARTITION BY language, call_outcome))::BIGINT AS observed_steps,
        count(*) / observed_steps AS chance
    FROM (SELECT *, lead(call_outcome) OVER w AS target, lead(retry_flag) OVER w AS is_retried
          FROM stored_calls WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time_ist, call_id))
    WHERE is_retried AND call_outcome <> 'connected' GROUP BY language, call_outcome, target
), walks AS (
    SELECT language, source AS last_outcome, observed_steps, 1 AS retries, target, chance FROM steps
    UNION ALL
    SELECT w.language, w.last_outcome, w.observed_steps, w.retries + 1, coalesce(s.target, w.target),
        sum(w.chance * coalesce(s.chance, 1))
    FROM walks w LEFT JOIN steps s ON s.language = w.language AND s.source = w.target WHERE w.retries < 10 GROUP BY ALL)
SELECT language, last_outcome, retries, observed_steps, sum(if(target = 'connected', chance, 0)) AS connect_chance
FROM walks GROUP BY ALL
"""


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct customer counts per language."""
    return estimates.customer_reach(stored_calls(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of promised amounts by language and duration bucket."""
    return estimates.amount_quantiles(stored_calls(spark, data_dir))


def approx_frequent_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency phone numbers in a raw batch, such as placeholders and numbers in dialling loops."""
    return estimates.frequent_values(raw_calls(spark, data_dir), "customer_phone")
