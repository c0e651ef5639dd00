"""Reference SQL (DuckDB dialect) stating what the jobs in ``usage`` return, with their default parameters."""

from tminus.plans.reference_sql import EXPORT_STORE_ENTRIES, STATUS_TIMELINE, VALIDATED_COMMANDS

# Every line under all points of a phone runs at V or below at their mean time; of those at V, the slope nearest 0 is taken.
PHONE_CLOCK_OFFSETS = """
WITH sent AS (
    SELECT DISTINCT device_id, seq, epoch_us(changed_at) AS made_at, epoch_us(received_at) - epoch_us(changed_at) AS lag
    FROM submissions WHERE changed_at IS NOT NULL
),
phones AS (
    SELECT device_id, count(*) AS commands, max(made_at) AS last_at, min(made_at) AS first_at, avg((made_at - t0)::DOUBLE) AS mean
    FROM sent JOIN (SELECT device_id, min(made_at) AS t0 FROM sent GROUP BY ALL) USING (device_id) GROUP BY device_id
),
points AS (
    SELECT device_id, (made_at - first_at)::DOUBLE - mean AS x, min(lag)::DOUBLE AS y
    FROM sent JOIN phones USING (device_id) GROUP BY ALL
),
heights AS (
    SELECT a.device_id, min(CASE WHEN a.x = b.x THEN a.y ELSE a.y - a.x * (b.y - a.y) / (b.x - a.x) END) AS v
    FROM points a JOIN points b ON a.device_id = b.device_id AND a.x <= 0 AND b.x >= 0 AND (a.x < b.x OR a.x = 0)
    GROUP BY a.device_id
),
slopes AS (
    SELECT device_id, v, max((y - v) / x) FILTER (x < 0) AS least, min((y - v) / x) FILTER (x > 0) AS most
    FROM points JOIN heights USING (device_id) GROUP BY ALL
),
lines AS (
    SELECT *, CASE WHEN least > 0 THEN least WHEN most < 0 THEN most ELSE 0 END AS slope FROM slopes
)
SELECT device_id, commands, make_timestamptz(last_at) AS last_changed_at,
    -(v + slope * (last_at - first_at - mean)) / 1000 AS ahead_ms, -slope * 86400000 AS drift_ms_per_day
FROM phones JOIN lines USING (device_id)
"""

PEAK_COUNTDOWNS = f"""
WITH saves AS (SELECT DISTINCT seq, device_id FROM submissions),
counting AS (SELECT device_id, start_at, end_at FROM ({STATUS_TIMELINE}) JOIN saves USING (seq) WHERE status = 'COUNTING'),
scoped AS (SELECT * FROM counting UNION ALL SELECT NULL, start_at, end_at FROM counting),
ends AS (SELECT device_id, start_at AS made_at, 1 AS step FROM scoped UNION ALL SELECT device_id, end_at, -1 FROM scoped),
steps AS (SELECT device_id, made_at, sum(step) AS step FROM ends GROUP BY ALL),
levels AS (SELECT device_id, made_at, sum(step) OVER (PARTITION BY device_id ORDER BY made_at) AS level FROM steps),
tops AS (SELECT *, max(level) OVER (PARTITION BY device_id) AS peak FROM levels),
starts AS (SELECT *, min(made_at) FILTER (level = peak) OVER (PARTITION BY device_id) AS peak_start FROM tops)
SELECT device_id, peak::BIGINT AS peak, peak_start, min(made_at) FILTER (made_at > peak_start AND level < peak) AS peak_end
FROM starts GROUP BY ALL
"""

COUNTDOWN_SURVIVAL = f"""
WITH accepted AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY deadline_id ORDER BY changed_at, seq) AS next_at,
        target_ts + INTERVAL 500 MILLISECONDS AS fire_at, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS until
    FROM ({VALIDATED_COMMANDS}) WHERE reject_reason IS NULL
),
saves AS (
    SELECT changed_at, coalesce(next_at <= fire_at AND next_at <= until, false) AS changed,
        epoch_us(CASE WHEN next_at <= fire_at AND next_at <= until THEN next_at ELSE least(fire_at, until) END) - epoch_us(changed_at) AS life
    FROM accepted WHERE op = 'save' AND changed_at < until
),
lives AS (SELECT life, count(*) AS saves, count(*) FILTER (changed) AS changed FROM saves GROUP BY life),
steps AS (SELECT *, sum(saves) OVER (ORDER BY life DESC) AS at_risk FROM lives),
hours AS (SELECT range AS hour, range * 3600000000 AS t FROM range(1465))
SELECT hour::INTEGER AS hour, coalesce(sum(saves) FILTER (life >= t), 0)::BIGINT AS at_risk,
    coalesce(sum(changed) FILTER (life <= t), 0)::BIGINT AS changed,
    coalesce(product(1 - changed / at_risk) FILTER (life <= t), 1) AS surviving
FROM hours CROSS JOIN steps GROUP BY hour
"""

EDIT_SESSIONS = f"""
WITH commands AS (
    SELECT *, lag(changed_at) OVER (PARTITION BY device_id ORDER BY changed_at, seq) AS before
    FROM ({VALIDATED_COMMANDS}) WHERE changed_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR changed_at - before > INTERVAL 30 MINUTES)
        OVER (PARTITION BY device_id ORDER BY changed_at, seq) AS session
    FROM commands
),
words AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, session, deadline_id ORDER BY changed_at DESC, seq DESC) = 1 AS last_word
    FROM numbered
)
SELECT device_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS commands,
    count(DISTINCT nullif(deadline_id, 0)) AS widgets, count(*) FILTER (reject_reason = 'not_future') AS refused,
    count(*) FILTER (last_word AND reject_reason = 'not_future') AS given_up
FROM words GROUP BY device_id, session
"""

BACKUP_PATCH = f"""
WITH latest AS (SELECT device_id, max(dumped_at) AS dumped_at FROM pref_dump GROUP BY device_id),
old AS (
    SELECT DISTINCT device_id, pref_key, long_value, string_value FROM pref_dump JOIN latest USING (device_id, dumped_at)
    WHERE regexp_full_match(pref_key, '(target_millis|label)_[1-9][0-9]{{0,2}}')
),
touched AS (
    SELECT DISTINCT deadline_id // 1000 AS device_id, (deadline_id % 1000)::VARCHAR AS n
    FROM ({VALIDATED_COMMANDS}) WHERE reject_reason IS NULL AND changed_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
),
kept AS (
    SELECT old.* FROM old LEFT JOIN touched t ON old.device_id = t.device_id AND split_part(pref_key, '_', -1) = t.n WHERE t.n IS NULL
),
new AS (
    SELECT * FROM kept UNION ALL
    SELECT device_id, pref_key, long_value, string_value FROM ({EXPORT_STORE_ENTRIES}) WHERE device_id IN (SELECT device_id FROM latest)
)
SELECT device_id, pref_key, CASE WHEN old.pref_key IS NULL THEN 'add' WHEN new.pref_key IS NULL THEN 'remove' ELSE 'change' END AS action,
    old.long_value AS old_long, old.string_value AS old_string, new.long_value AS new_long, new.string_value AS new_string
FROM old FULL JOIN new USING (device_id, pref_key)
WHERE old.pref_key IS NULL OR new.pref_key IS NULL
    OR old.long_value IS DISTINCT FROM new.long_value OR old.string_value IS DISTINCT FROM new.string_value
"""
