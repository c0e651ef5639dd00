"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one complete query over views named after the tables
(``submissions``, ``instances``, ``refreshes``, ``pref_dump``), with the
jobs' default parameters.  They restate the rules in plain SQL so the
Spark jobs can be compared with an independent formulation.  All instants
compare in whole milliseconds, as the jobs do: ``epoch_us(x) // 1000``
floors the microseconds (DuckDB's ``epoch_ms`` would round them).
"""

# Characters a label is stripped of: U+0009-000D, U+001C-001F and the Unicode
# separator categories (Zs, Zl, Zp), as chr() code points.
_WHITESPACE = " || ".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)

# Distinct submissions with ``label_capped``: the longest prefix of whole code
# points of the typed label whose UTF-16 length is at most 24.
_CAPPED_CTES = """
sub AS (SELECT DISTINCT * FROM submissions),
split AS (
    SELECT *, string_split(coalesce(label, ''), '') AS chars FROM sub
),
units AS (
    SELECT *, list_transform(chars, lambda c: CASE WHEN unicode(c) > 65535 THEN 2 ELSE 1 END) AS w FROM split
),
capped AS (
    SELECT *,
        array_to_string(chars[1:len(list_filter(range(1, len(chars) + 1), lambda i: list_sum(w[1:i]) <= 24))], '')
            AS label_capped
    FROM units
)
"""

VALIDATED_COMMANDS = f"""
WITH {_CAPPED_CTES},
resolved AS (
    SELECT seq, deadline_id, device_id, op, changed_at, received_at,
        CASE WHEN op = 'save' AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND day >= 1
                  AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
                  AND zone IN (SELECT name FROM pg_timezone_names())
             THEN CASE WHEN day <= day(last_day(make_date(year, month, 1)))
                       THEN make_timestamptz(year, month, day, hour, minute, 0.0, zone) END
        END AS target_ts,
        CASE WHEN op = 'delete' THEN '' ELSE trim(label_capped, {_WHITESPACE}) END AS label
    FROM capped
)
SELECT seq, deadline_id, device_id, op, changed_at, received_at, target_ts, label,
    CASE WHEN deadline_id IS NULL OR deadline_id = 0 THEN 'invalid_id'
         WHEN op IS NULL OR op NOT IN ('save', 'delete') OR changed_at IS NULL THEN 'invalid_command'
         WHEN op = 'save' AND target_ts IS NULL THEN 'invalid_datetime'
         WHEN op = 'save' AND (epoch_us(target_ts) // 1000) <= (epoch_us(changed_at) // 1000) THEN 'not_future'
    END AS reject_reason
FROM resolved
"""

INGEST_SUMMARY = f"""
WITH v AS ({VALIDATED_COMMANDS}),
o AS (
    SELECT coalesce(reject_reason, 'accepted_' || op) AS outcome, count(*) AS n FROM v GROUP BY 1
)
SELECT names.outcome, coalesce(o.n, 0) AS commands
FROM (VALUES ('accepted_save'), ('accepted_delete'), ('invalid_id'), ('invalid_command'),
             ('invalid_datetime'), ('not_future')) AS names(outcome)
LEFT JOIN o USING (outcome)
"""

_ACCEPTED = f"SELECT * FROM ({VALIDATED_COMMANDS}) WHERE reject_reason IS NULL"


def _records_at(as_of: str) -> str:
    return f"""
    SELECT deadline_id, device_id, seq, changed_at, target_ts, label FROM (
        SELECT *, row_number() OVER (PARTITION BY deadline_id ORDER BY changed_at DESC, seq DESC) AS rn
        FROM ({_ACCEPTED}) WHERE changed_at <= TIMESTAMPTZ '{as_of}+00'
    ) WHERE rn = 1 AND op = 'save'
    """


CURRENT_DEADLINES = _records_at("2026-04-15 00:00:00")

ORPHAN_RECORDS = f"""
SELECT * FROM ({_records_at("2026-05-01 00:00:00")}) r
WHERE deadline_id NOT IN (SELECT deadline_id FROM instances)
"""

PENDING_ALARMS = f"""
SELECT deadline_id, seq, target_ts, target_ts + INTERVAL 500 MILLISECOND AS fire_at
FROM ({CURRENT_DEADLINES})
WHERE target_ts + INTERVAL 500 MILLISECOND > TIMESTAMPTZ '2026-04-15 00:00:00+00'
"""


def _board(target: str, label: str, at: str, compact: bool = False) -> str:
    """Board columns for a record's ``target`` and ``label`` expressions at instant expression ``at``.

    ``compact`` gives the phone's short text, ``MM:SS`` under one hour.
    """
    left = f"((epoch_us({target}) // 1000) - (epoch_us({at}) // 1000))"
    secs = f"({left} // 1000)"
    unset = f"{target} IS NULL"
    short = (
        f"WHEN {left} < 3600000 THEN printf('%02d:%02d', ({secs} // 60) % 60, {secs} % 60)" if compact else ""
    )
    reached = f"(epoch_us({target}) // 1000) <= (epoch_us({at}) // 1000)"
    return f"""
        CASE WHEN {unset} THEN 'UNSET' WHEN {reached} THEN 'REACHED' ELSE 'COUNTING' END AS status,
        CASE WHEN {unset} THEN 'TAP TO SET' WHEN {label} = '' THEN 'COUNTDOWN' ELSE {label} END AS display_label,
        CASE WHEN NOT ({unset}) THEN {target} END AS target_ts,
        CASE WHEN {unset} THEN NULL WHEN {reached} THEN 0 ELSE {left} END AS remaining_ms,
        CASE WHEN {unset} THEN NULL WHEN {reached} THEN 'EVENT REACHED'
             {short}
             ELSE printf('%d:%02d:%02d', {secs} // 3600, ({secs} // 60) % 60, {secs} % 60) END AS display_text
    """


_WIDGETS = "SELECT deadline_id, any_value(device_id) AS device_id FROM instances GROUP BY deadline_id"

COUNTDOWN_BOARD = f"""
SELECT w.deadline_id, w.device_id, TIMESTAMPTZ '2026-04-15 00:00:00+00' AS as_of,
    {_board("r.target_ts", "r.label", "TIMESTAMPTZ '2026-04-15 00:00:00+00'")}
FROM ({_WIDGETS}) w LEFT JOIN ({CURRENT_DEADLINES}) r USING (deadline_id)
"""

COUNTDOWN_BOARD_COMPACT = f"""
SELECT w.deadline_id, w.device_id, TIMESTAMPTZ '2026-04-15 00:00:00+00' AS as_of,
    {_board("r.target_ts", "r.label", "TIMESTAMPTZ '2026-04-15 00:00:00+00'", compact=True)}
FROM ({_WIDGETS}) w LEFT JOIN ({CURRENT_DEADLINES}) r USING (deadline_id)
"""

BOARD_STATUS_COUNTS = f"""
SELECT s.status, count(b.status) AS widgets
FROM (VALUES ('UNSET'), ('COUNTING'), ('REACHED')) AS s(status)
LEFT JOIN ({COUNTDOWN_BOARD}) b USING (status)
GROUP BY s.status
"""

SAVE_CONFIRMATIONS = f"""
SELECT a.seq, a.deadline_id, a.changed_at, a.target_ts + INTERVAL 500 MILLISECOND AS fire_at,
    {_board("a.target_ts", "a.label", "a.changed_at")}
FROM ({_ACCEPTED}) a WHERE a.op = 'save'
"""

SAVE_OUTCOMES_ALL = f"""
WITH a AS (SELECT * FROM ({_ACCEPTED})),
n AS (
    SELECT *, lead(op) OVER w AS next_op, lead(changed_at) OVER w AS next_at, lead(seq) OVER w AS next_seq
    FROM a WINDOW w AS (PARTITION BY deadline_id ORDER BY changed_at, seq)
)
SELECT seq, deadline_id, target_ts, target_ts + INTERVAL 500 MILLISECOND AS fire_at,
    CASE WHEN next_at <= target_ts + INTERVAL 500 MILLISECOND AND next_op = 'save' THEN 'replaced'
         WHEN next_at <= target_ts + INTERVAL 500 MILLISECOND AND next_op = 'delete' THEN 'deleted'
         WHEN target_ts + INTERVAL 500 MILLISECOND <= TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'completed'
         ELSE 'pending' END AS outcome,
    CASE WHEN next_at <= target_ts + INTERVAL 500 MILLISECOND THEN next_at
         WHEN target_ts + INTERVAL 500 MILLISECOND <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
         THEN target_ts + INTERVAL 500 MILLISECOND END AS ended_at,
    CASE WHEN next_at <= target_ts + INTERVAL 500 MILLISECOND THEN next_seq END AS ended_by_seq,
    label, next_at
FROM n WHERE op = 'save'
"""

SAVE_OUTCOMES = f"""
SELECT seq, deadline_id, target_ts, fire_at, outcome, ended_at, ended_by_seq FROM ({SAVE_OUTCOMES_ALL})
"""

COMPLETION_EVENTS = f"""
SELECT seq, deadline_id, target_ts, fire_at, CASE WHEN label = '' THEN 'COUNTDOWN' ELSE label END AS display_label
FROM ({SAVE_OUTCOMES_ALL}) WHERE outcome = 'completed'
"""

DECODE_STORE_DUMP = """
WITH latest AS (
    SELECT * FROM pref_dump p
    WHERE dumped_at = (SELECT max(dumped_at) FROM pref_dump q WHERE q.device_id = p.device_id)
),
e AS (
    SELECT device_id, dumped_at, long_value, string_value,
        regexp_extract(pref_key, '^(target_millis|label)_([1-9][0-9]{0,2})$', 1) AS kind,
        regexp_extract(pref_key, '^(target_millis|label)_([1-9][0-9]{0,2})$', 2) AS n
    FROM latest
)
SELECT device_id * 1000 + CAST(n AS BIGINT) AS deadline_id, device_id, max(dumped_at) AS dumped_at,
    max(CASE WHEN kind = 'target_millis' AND long_value > 0 THEN make_timestamptz(long_value * 1000) END) AS target_ts,
    coalesce(max(CASE WHEN kind = 'label' THEN string_value END), '') AS label
FROM e WHERE kind <> '' GROUP BY device_id, n
"""

RESTORE_AND_APPLY = f"""
WITH a AS (SELECT * FROM ({_ACCEPTED})),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deadline_id ORDER BY changed_at DESC, seq DESC) AS rn FROM a
    ) WHERE rn = 1
),
dump AS (SELECT * FROM ({DECODE_STORE_DUMP}) WHERE target_ts IS NOT NULL)
SELECT deadline_id, device_id, 'log' AS source, seq, changed_at, target_ts, label FROM last WHERE op = 'save'
UNION ALL
SELECT deadline_id, device_id, 'dump', NULL, NULL, target_ts, label FROM dump
WHERE deadline_id NOT IN (SELECT deadline_id FROM a)
"""

EXPORT_STORE_ENTRIES = f"""
WITH r AS ({_records_at("2026-05-01 00:00:00")})
SELECT device_id, 'target_millis_' || CAST(deadline_id - device_id * 1000 AS VARCHAR) AS pref_key,
    (epoch_us(target_ts) // 1000) AS long_value, CAST(NULL AS VARCHAR) AS string_value FROM r
UNION ALL
SELECT device_id, 'label_' || CAST(deadline_id - device_id * 1000 AS VARCHAR), NULL, label FROM r
"""

_REQUESTS = """
SELECT DISTINCT request_id, device_id, deadline_id, action, requested_at FROM refreshes
WHERE action IN ('update', 'target_reached', 'refresh', 'boot')
"""

# The record in force is the last accepted command at or before an instant;
# commands of a key at one instant keep only the greatest seq, so the as-of
# join has one candidate per instant.
_LAST_PER_INSTANT = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY deadline_id, changed_at ORDER BY seq DESC) AS rn FROM ({_ACCEPTED})
) WHERE rn = 1
"""

REFRESH_SNAPSHOTS = f"""
WITH q AS ({_REQUESTS}),
covered AS (
    SELECT q.request_id, q.action, w.deadline_id, q.requested_at FROM q
    JOIN ({_WIDGETS}) w ON w.device_id = q.device_id
    WHERE q.action = 'boot' OR q.deadline_id IS NULL OR q.deadline_id = 0
    UNION ALL
    SELECT request_id, action, deadline_id, requested_at FROM q
    WHERE NOT (action = 'boot' OR deadline_id IS NULL OR deadline_id = 0)
),
c AS ({_LAST_PER_INSTANT}),
j AS (
    SELECT covered.*, CASE WHEN c.op = 'save' THEN c.target_ts END AS rec_target,
        CASE WHEN c.op = 'save' THEN c.label END AS rec_label
    FROM covered ASOF LEFT JOIN c
    ON covered.deadline_id = c.deadline_id AND covered.requested_at >= c.changed_at
)
SELECT request_id, action, deadline_id, requested_at,
    {_board("j.rec_target", "j.rec_label", "j.requested_at")}
FROM j
"""

BOOT_REARM = f"""
WITH q AS ({_REQUESTS} AND action = 'boot'),
covered AS (
    SELECT q.request_id, q.device_id, w.deadline_id, q.requested_at FROM q
    JOIN ({_WIDGETS}) w ON w.device_id = q.device_id
),
c AS ({_LAST_PER_INSTANT}),
j AS (
    SELECT covered.*, CASE WHEN c.op = 'save' THEN c.target_ts END AS target_ts
    FROM covered ASOF LEFT JOIN c
    ON covered.deadline_id = c.deadline_id AND covered.requested_at >= c.changed_at
)
SELECT request_id, device_id, deadline_id, requested_at, target_ts,
    target_ts + INTERVAL 500 MILLISECOND AS fire_at
FROM j
WHERE target_ts IS NOT NULL AND (epoch_us(target_ts) // 1000) > 0
  AND (epoch_us(target_ts) // 1000) > (epoch_us(requested_at) // 1000)
"""

PERIODIC_SNAPSHOTS = f"""
WITH ticks AS (
    SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' + to_milliseconds(n * 1800000) AS tick_at
    FROM range(48) t(n)
),
probes AS (SELECT ticks.tick_at, w.deadline_id FROM ticks CROSS JOIN ({_WIDGETS}) w),
c AS ({_LAST_PER_INSTANT}),
j AS (
    SELECT probes.*, CASE WHEN c.op = 'save' THEN c.target_ts END AS rec_target,
        CASE WHEN c.op = 'save' THEN c.label END AS rec_label
    FROM probes ASOF LEFT JOIN c
    ON probes.deadline_id = c.deadline_id AND probes.tick_at >= c.changed_at
)
SELECT tick_at, deadline_id, {_board("j.rec_target", "j.rec_label", "j.tick_at")}
FROM j
"""

ALARM_DELIVERY_DELAYS = f"""
WITH done AS (SELECT * FROM ({SAVE_OUTCOMES_ALL}) WHERE outcome = 'completed'),
r AS (
    SELECT deadline_id, requested_at, min(request_id) AS request_id FROM refreshes
    WHERE action = 'target_reached' AND deadline_id IS NOT NULL
    GROUP BY deadline_id, requested_at
),
m AS (
    SELECT done.seq, done.deadline_id, done.fire_at, done.next_at, r.request_id, r.requested_at
    FROM done ASOF LEFT JOIN r ON done.deadline_id = r.deadline_id AND r.requested_at >= done.fire_at
)
SELECT seq, deadline_id, fire_at,
    CASE WHEN ok THEN request_id END AS request_id,
    CASE WHEN ok THEN requested_at END AS requested_at,
    CASE WHEN ok THEN (epoch_us(requested_at) // 1000) - (epoch_us(fire_at) // 1000) END AS delay_ms
FROM (SELECT *, request_id IS NOT NULL AND (next_at IS NULL OR requested_at < next_at) AS ok FROM m)
"""

# Status intervals, stated as: the status at every breakpoint (window start,
# command instants, target instants inside the window), with equal
# neighbours merged.
STATUS_TIMELINE = f"""
WITH a AS ({_ACCEPTED}),
c AS ({_LAST_PER_INSTANT}),
pts AS (
    SELECT DISTINCT deadline_id, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS p FROM a
    UNION
    SELECT deadline_id, changed_at FROM a
    WHERE changed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND changed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    UNION
    SELECT deadline_id, target_ts FROM a WHERE op = 'save'
      AND target_ts > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND target_ts < TIMESTAMPTZ '2026-05-01 00:00:00+00'
),
st AS (
    SELECT pts.deadline_id, pts.p,
        CASE WHEN c.op IS NULL OR c.op = 'delete' THEN 'UNSET'
             WHEN c.target_ts <= pts.p THEN 'REACHED' ELSE 'COUNTING' END AS status,
        CASE WHEN c.op = 'save' THEN c.seq END AS seq
    FROM pts ASOF LEFT JOIN c ON pts.deadline_id = c.deadline_id AND pts.p >= c.changed_at
),
chg AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(seq) OVER w AS prev_seq
    FROM st WINDOW w AS (PARTITION BY deadline_id ORDER BY p)
),
starts AS (
    SELECT * FROM chg
    WHERE prev_status IS NULL OR prev_status <> status OR prev_seq IS DISTINCT FROM seq
)
SELECT deadline_id, p AS start_at,
    coalesce(lead(p) OVER (PARTITION BY deadline_id ORDER BY p), TIMESTAMPTZ '2026-05-01 00:00:00+00') AS end_at,
    status, seq
FROM starts
"""

PROPOSE_TARGETS = f"""
WITH j AS (
    SELECT w.deadline_id, r.target_ts, r.label,
        r.target_ts IS NOT NULL AND (epoch_us(r.target_ts) // 1000) > 0 AS has
    FROM ({_WIDGETS}) w LEFT JOIN ({CURRENT_DEADLINES}) r USING (deadline_id)
),
loc AS (
    SELECT *,
        CASE WHEN has THEN timezone('America/New_York', target_ts)
             ELSE timezone('America/New_York', TIMESTAMPTZ '2026-04-15 00:00:00+00') + INTERVAL 7 DAY END AS t
    FROM j
)
SELECT deadline_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
    CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
    CASE WHEN has THEN coalesce(label, '') ELSE '' END AS label, NOT has AS is_default
FROM loc
"""

# DuckDB resolves a repeated wall time to the later instant and a skipped one
# with the offset from before the change.  A wall time is skipped when that
# instant reads back as a different wall time; it is repeated when reading it
# with the offset from a day earlier gives an earlier instant with the same
# wall time.
AMBIGUOUS_LOCAL_TIMES = f"""
WITH s AS (
    SELECT a.seq, a.deadline_id, sub.zone, a.target_ts,
        make_timestamp(sub.year, sub.month, sub.day, sub.hour, sub.minute, 0.0) AS wall_time
    FROM ({_ACCEPTED}) a JOIN (SELECT DISTINCT seq, zone, year, month, day, hour, minute FROM submissions) sub
    USING (seq)
    WHERE a.op = 'save'
),
o AS (
    SELECT *,
        timezone(zone, target_ts) AS back,
        wall_time - (timezone(zone, target_ts - INTERVAL 1 DAY) - (target_ts - INTERVAL 1 DAY)::TIMESTAMP) AS earlier_naive
    FROM s
),
e AS (
    SELECT *, timezone('UTC', earlier_naive::TIMESTAMP) AS earlier_instant FROM o
)
SELECT seq, deadline_id, zone, wall_time,
    CASE WHEN back <> wall_time THEN 'gap' ELSE 'repeat' END AS kind,
    target_ts,
    CASE WHEN back = wall_time THEN earlier_instant END AS earlier_ts
FROM e
WHERE back <> wall_time
   OR (earlier_instant < target_ts AND timezone(zone, earlier_instant) = wall_time)
"""

QUARANTINE_BY_DEVICE = f"""
SELECT device_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, reject_reason, count(*) AS commands
FROM ({VALIDATED_COMMANDS}) WHERE reject_reason IS NOT NULL
GROUP BY ALL
"""

LABEL_TRUNCATIONS = f"""
WITH {_CAPPED_CTES},
l AS (
    SELECT seq, deadline_id, coalesce(label, '') AS typed_label, label_capped,
        trim(label_capped, {_WHITESPACE}) AS stored_label
    FROM capped WHERE op = 'save'
)
SELECT seq, deadline_id, typed_label, stored_label, label_capped <> typed_label AS cut,
    stored_label <> label_capped AS stripped, substr(typed_label, length(label_capped) + 1) AS lost
FROM l WHERE label_capped <> typed_label OR stored_label <> label_capped
"""

DEADLINE_SLIPPAGE = f"""
WITH s AS (
    SELECT o.*, a.changed_at,
        lag(outcome) OVER w AS before, lag(o.target_ts) OVER w AS target_before
    FROM ({SAVE_OUTCOMES_ALL}) o JOIN ({_ACCEPTED}) a USING (seq)
    WINDOW w AS (PARTITION BY o.deadline_id ORDER BY a.changed_at, seq)
),
r AS (
    SELECT *, count(*) FILTER (before IS DISTINCT FROM 'replaced') OVER (
        PARTITION BY deadline_id ORDER BY changed_at, seq) AS run FROM s
)
SELECT deadline_id, arg_min(seq, (changed_at, seq)) AS first_seq, arg_max(seq, (changed_at, seq)) AS last_seq,
    min(changed_at) AS started_at, count(*) AS saves,
    count(*) FILTER (before = 'replaced' AND target_ts > target_before) AS postponements,
    arg_min(target_ts, (changed_at, seq)) AS first_target_ts, arg_max(target_ts, (changed_at, seq)) AS last_target_ts,
    (epoch_us(arg_max(target_ts, (changed_at, seq))) - epoch_us(arg_min(target_ts, (changed_at, seq)))) // 1000
        AS slip_ms,
    arg_max(outcome, (changed_at, seq)) AS outcome, max(ended_at) FILTER (outcome <> 'replaced') AS ended_at
FROM r GROUP BY deadline_id, run
"""

SCREEN_AUDIT = f"""
WITH draws AS (
    SELECT deadline_id, changed_at AS at FROM ({_ACCEPTED}) WHERE op = 'save'
    UNION ALL SELECT deadline_id, requested_at FROM ({REFRESH_SNAPSHOTS})
),
d AS (
    SELECT w.deadline_id, w.device_id, max(draws.at) AS drawn_at, TIMESTAMPTZ '2026-04-15 00:00:00+00' AS as_of
    FROM ({_WIDGETS}) w
    LEFT JOIN draws ON draws.deadline_id = w.deadline_id AND draws.at <= TIMESTAMPTZ '2026-04-15 00:00:00+00'
    GROUP BY ALL
),
c AS ({_LAST_PER_INSTANT}),
shown AS (
    SELECT d.*, CASE WHEN c.op = 'save' THEN c.target_ts END AS target FROM d ASOF LEFT JOIN c
    ON d.deadline_id = c.deadline_id AND d.drawn_at >= c.changed_at
),
due AS (
    SELECT shown.*, CASE WHEN c.op = 'save' THEN c.target_ts END AS due_target FROM shown ASOF LEFT JOIN c
    ON shown.deadline_id = c.deadline_id AND shown.as_of >= c.changed_at
),
rated AS (
    SELECT deadline_id, device_id, drawn_at, as_of, target,
        CASE WHEN drawn_at IS NULL THEN NULL WHEN target IS NULL THEN 'UNSET'
             WHEN target <= drawn_at THEN 'REACHED' ELSE 'COUNTING' END AS shown_status,
        CASE WHEN due_target IS NULL THEN 'UNSET' WHEN due_target <= as_of THEN 'REACHED' ELSE 'COUNTING' END
            AS due_status
    FROM due
),
removed AS (
    SELECT rated.deadline_id, min(c.changed_at) AS removed_at FROM rated
    JOIN c ON c.deadline_id = rated.deadline_id AND c.op = 'delete' AND c.changed_at > drawn_at AND c.changed_at <= as_of
    GROUP BY ALL
)
SELECT deadline_id, device_id, drawn_at, shown_status, due_status, coalesce(shown_status <> due_status, false) AS stale,
    CASE WHEN shown_status <> due_status
         THEN least(removed_at, CASE WHEN shown_status = 'COUNTING' THEN target END) END AS stale_since
FROM rated LEFT JOIN removed USING (deadline_id)
"""
