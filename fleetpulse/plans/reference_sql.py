"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant is an independent formulation of one published query over the
raw tables registered as views under their own names (``trip_feed``,
``rider_feed``, ``metric_targets`` ...).  The tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

_NUM = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _clean(c: str) -> str:
    return f"replace(replace(replace(replace({c}, ',', ''), ' ', ''), chr(9), ''), chr(10), '')"


def _int(c: str, t: str = "BIGINT") -> str:
    s = _clean(c)
    return f"(CASE WHEN regexp_matches({s}, {_NUM}) THEN TRY_CAST(round(CAST({s} AS DECIMAL(38,10))) AS {t}) END)"


def _dec(c: str, p: int, s_: int) -> str:
    s = _clean(c)
    return f"(CASE WHEN regexp_matches({s}, {_NUM}) THEN TRY_CAST(CAST({s} AS DECIMAL(38,10)) AS DECIMAL({p},{s_})) END)"


def _epoch(c: str) -> str:
    s = _clean(c)
    return (f"(CASE WHEN regexp_matches({s}, {_NUM}) AND CAST({s} AS DECIMAL(38,10)) BETWEEN -62135596800 AND "
            f"253402300799 THEN make_timestamp(CAST(round(CAST({s} AS DECIMAL(38,10)) * 1000000) AS BIGINT)) END)")


def _bool(c: str) -> str:
    return (f"(CASE WHEN lower(trim({c})) IN ('true','t','1') THEN true "
            f"WHEN lower(trim({c})) IN ('false','f','0') THEN false END)")


def _txt(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


_LONG_DATE = "'%B %-d, %Y'"

TYPED_TRIPS_CTE = f"""typed AS (
  SELECT business_unit AS org_id, {_txt('office')} AS office, {_txt('product_type')} AS product_type,
         {_int('trip_id')} AS trip_id, CAST(try_strptime(trim(trip_date), {_LONG_DATE}) AS DATE) AS trip_date,
         {_txt('trip_direction')} AS trip_direction, {_txt('vendor_id')} AS vendor_name,
         {_txt('actual_cab_registration')} AS plate, {_txt('shift_type')} AS shift_type,
         {_epoch('planned_end_epoch')} AS scheduled_arrival, {_epoch('actual_start_epoch')} AS actual_departure,
         {_epoch('actual_end_epoch')} AS actual_arrival, {_dec('planned_km', 10, 3)} AS planned_km,
         {_bool('actual_escort')} AS actual_escort, {_int('actualemployee_cnt', 'INTEGER')} AS passenger_count,
         {_txt('source_month')} AS source_month, {_txt('actual_cab_fuel_type')} AS fuel_type,
         {_dec('traveled_km', 10, 3)} AS traveled_km, {_dec('delay_minutes', 10, 2)} AS delay_minutes,
         {_bool('is_driver_nc')} AS is_driver_nc, {_bool('is_cab_nc')} AS is_cab_nc,
         NULLIF(trim(delay_reason), '') IS NOT NULL AS has_reason, upper(trim(delay_reason)) AS reason_text,
         {_txt('planned_cab_registration')} AS planned_plate, {_int('actual_cab_capacity', 'INTEGER')} AS cab_capacity,
         {_epoch('planned_start_epoch')} AS scheduled_departure,
         CASE WHEN trim(delay_reason) <> '' THEN delay_reason END AS delay_reason,
         {_txt('route_source')} AS route_source, {_txt('trip_nodal')} AS trip_nodal,
         {_int('plannedemployee_cnt', 'INTEGER')} AS planned_passengers, {_int('noshow_cnt', 'INTEGER')} AS noshow_cnt
  FROM trip_feed)"""

# Rows sharing a trip id, arrival and month are ordered by every remaining column (NULL first).
_TRIP_TIE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "org_id", "office", "product_type", "trip_date", "shift_type", "trip_direction", "vendor_name", "planned_plate",
    "plate", "cab_capacity", "scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival",
    "planned_km", "traveled_km", "delay_minutes", "delay_reason", "route_source", "fuel_type", "actual_escort",
    "is_driver_nc", "is_cab_nc", "trip_nodal", "planned_passengers", "passenger_count", "noshow_cnt"])

# One vendor per normalised name: the most frequent (spelling, tenant) pair.
VENDOR_DIM_SQL = f"""
WITH names AS (
  SELECT {_txt('vendor_id')} AS name, business_unit AS org_id FROM trip_feed
  UNION ALL SELECT {_txt('vendor')}, business_unit FROM bill_feed),
counted AS (
  SELECT lower(name) AS norm_name, name, org_id, count(*) AS n FROM names WHERE name IS NOT NULL GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY norm_name ORDER BY n DESC, name, org_id) AS r FROM counted)
SELECT row_number() OVER (ORDER BY norm_name) AS vendor_id, norm_name, name, org_id FROM best WHERE r = 1
"""

_TRIP_FACT_CTE = f"""{TYPED_TRIPS_CTE},
trip AS (
  SELECT * EXCLUDE (r), CASE WHEN actual_departure IS NOT NULL AND actual_arrival IS NOT NULL THEN 'completed'
         WHEN actual_departure IS NULL AND actual_arrival IS NULL THEN 'cancelled' ELSE 'in_progress' END AS status,
         (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60000000.0 AS delay
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY actual_arrival DESC NULLS LAST, source_month,
                                     {_TRIP_TIE_ORDER}) r
        FROM typed WHERE trip_id IS NOT NULL AND trip_date IS NOT NULL) WHERE r = 1),
daily AS (SELECT org_id, trip_date, count(*) AS n FROM trip GROUP BY ALL),
anchor AS (SELECT org_id, coalesce(max(trip_date) FILTER (WHERE n >= 20), max(trip_date)) AS anchor
           FROM daily GROUP BY org_id)"""

_KEYS_CTE = f"""vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
route_ids AS (
  SELECT org_id, office, product_type,
         row_number() OVER (ORDER BY org_id, office NULLS LAST, product_type NULLS LAST) AS route_id
  FROM (SELECT DISTINCT org_id, office, product_type FROM typed)),
driver_ids AS (
  SELECT vendor_id, plate, row_number() OVER (ORDER BY vendor_id, plate) AS driver_id
  FROM (SELECT DISTINCT v.vendor_id, t.plate FROM typed t JOIN vendors v ON v.norm_name = lower(t.vendor_name)
        WHERE t.plate IS NOT NULL)),
tripk AS (
  SELECT t.*, r.route_id, v.vendor_id, d.driver_id FROM trip t
  LEFT JOIN route_ids r ON r.org_id = t.org_id AND r.office IS NOT DISTINCT FROM t.office
                       AND r.product_type IS NOT DISTINCT FROM t.product_type
  LEFT JOIN vendors v ON v.norm_name = lower(t.vendor_name)
  LEFT JOIN driver_ids d ON d.vendor_id = v.vendor_id AND d.plate = t.plate)"""

# The de-duplicated trip fact: one row per trip id with status, passengers, delay, escort and keys.
TRIP_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE}
SELECT trip_id, org_id, route_id, vendor_id, driver_id, trip_date, trip_direction, status,
       coalesce(passenger_count, 0) AS passenger_count, actual_escort, delay_minutes, actual_departure,
       actual_arrival, scheduled_arrival, source_month
FROM tripk
"""

# Per tenant, the latest trip date with at least 20 trips.
DENSE_ANCHOR_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT org_id, anchor FROM anchor
"""

# First and last trip date, trip count and dense end per tenant.
DATA_COVERAGE_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT t.org_id, min(trip_date) AS first_date, max(trip_date) AS last_date, count(*) AS trip_count,
       any_value(a.anchor) AS dense_end
FROM trip t JOIN anchor a USING (org_id) GROUP BY t.org_id
"""

# Routes breaching the tenant's delay threshold over the latest week.
DELAY_BREACH_SQL = f"""
WITH {_TRIP_FACT_CTE},
rule AS (
  SELECT org_id, TRY_CAST(json_extract_string(params, '$.delay_threshold_minutes') AS DOUBLE) AS t
  FROM signal_rules WHERE signal_type = 'delay_breach'),
routes AS (
  SELECT org_id, office, product_type,
         lower(regexp_replace(org_id || '-' || office || '-' || product_type, '[^a-zA-Z0-9]+', '-', 'g')) AS route_code,
         row_number() OVER (ORDER BY org_id, office NULLS LAST, product_type NULLS LAST) AS route_id
  FROM (SELECT DISTINCT org_id, office, product_type FROM typed)),
timed AS (
  SELECT t.*, coalesce(r.t, 15) AS threshold FROM trip t JOIN anchor a USING (org_id) LEFT JOIN rule r USING (org_id)
  WHERE status = 'completed' AND scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL
    AND trip_date >= a.anchor - INTERVAL 7 DAY),
g AS (
  SELECT org_id, office, product_type, count(*) AS trip_count, avg(delay) AS avg_delay_minutes,
         max(delay) AS max_delay_minutes, 100.0 * count(*) FILTER (WHERE delay > threshold) / count(*) AS pct_over_threshold
  FROM timed GROUP BY org_id, office, product_type)
SELECT g.org_id, r.route_id, r.route_code, trip_count, avg_delay_minutes, max_delay_minutes, pct_over_threshold,
       CASE WHEN avg_delay_minutes >= 35 OR pct_over_threshold >= 80 THEN 'critical'
            WHEN avg_delay_minutes >= 20 OR pct_over_threshold >= 50 THEN 'high' ELSE 'medium' END AS severity
FROM g JOIN routes r ON g.org_id = r.org_id AND g.office IS NOT DISTINCT FROM r.office
                    AND g.product_type IS NOT DISTINCT FROM r.product_type
WHERE trip_count >= 3 AND (pct_over_threshold >= 25 OR avg_delay_minutes >= 20)
"""

# Raw trip rows with an unparseable date or id.
FLAG_UNPARSEABLE_TRIPS_SQL = f"""
SELECT business_unit AS org_id, 'ride_data_trip' AS source_table, coalesce(trip_id, '(null)') AS source_pk,
       'malformed_timestamp' AS issue_type, 'medium' AS severity
FROM trip_feed WHERE try_strptime(trim(trip_date), {_LONG_DATE}) IS NULL
UNION ALL
SELECT business_unit, 'ride_data_trip', coalesce(trip_id, '(null)'), 'other', 'high'
FROM trip_feed WHERE {_int('trip_id')} IS NULL
"""

# Alerts whose severity is set but unknown.
FLAG_DIRTY_SEVERITY_SQL = """
SELECT business_unit AS org_id, 'alerts_data' AS source_table, event_id AS source_pk, 'other' AS issue_type,
       'low' AS severity
FROM alert_feed WHERE severity IS NOT NULL AND severity NOT IN ('Sev-1', 'Sev-2', 'Sev-3')
"""

# The latest benchmark row per tenant and metric.
LATEST_BENCHMARK_SQL = """
SELECT org_id, metric_name, target_value, threshold_value, effective_from FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id, metric_name ORDER BY effective_from DESC, id DESC) AS r
  FROM metric_targets) WHERE r = 1
"""

# Per gate key, the trailing run of suppress decisions.
SUPPRESSION_STREAK_SQL = """
WITH last AS (
  SELECT org_id, persona, signal_type, scope,
         max(created_at) FILTER (WHERE action <> 'suppress') AS last_t
  FROM gate_decisions GROUP BY ALL),
lastid AS (
  SELECT g.org_id, g.persona, g.signal_type, g.scope, l.last_t,
         max(g.id) FILTER (WHERE g.action <> 'suppress' AND g.created_at = l.last_t) AS last_id
  FROM gate_decisions g JOIN last l USING (org_id, persona, signal_type, scope) GROUP BY ALL)
SELECT g.org_id, g.persona, g.signal_type, g.scope,
       CAST(least(count(*) FILTER (WHERE l.last_t IS NULL OR g.created_at > l.last_t
                                    OR (g.created_at = l.last_t AND g.id > l.last_id)), 1000) AS INTEGER) AS streak
FROM gate_decisions g JOIN lastid l USING (org_id, persona, signal_type, scope) GROUP BY ALL
"""

# Per notice, the effect of operator clicks.
APPLY_FEEDBACK_SQL = """
WITH fp AS (
  SELECT notice_id, min(acted_at) AS fp_at FROM notice_verdicts WHERE verdict = 'false_positive' GROUP BY notice_id),
ar AS (
  SELECT notice_id, arg_min(verdict, (acted_at, verdict_id)) AS verdict, min(acted_at) AS at
  FROM notice_verdicts WHERE verdict IN ('approve', 'reject') GROUP BY notice_id)
SELECT n.id, n.org_id,
       CASE WHEN fp.fp_at IS NOT NULL THEN 'resolved'
            WHEN n.status = 'needs_intervention' AND ar.verdict = 'approve' THEN 'acked'
            WHEN n.status = 'needs_intervention' AND ar.verdict = 'reject' THEN 'resolved' ELSE n.status END AS status,
       CASE WHEN fp.fp_at IS NOT NULL THEN true ELSE n.is_false_positive END AS is_false_positive,
       CASE WHEN fp.fp_at IS NOT NULL THEN fp.fp_at ELSE n.false_positive_marked_at END AS false_positive_marked_at,
       CASE WHEN fp.fp_at IS NOT NULL THEN fp.fp_at
            WHEN n.status = 'needs_intervention' AND ar.verdict IS NOT NULL THEN ar.at ELSE n.updated_at END AS updated_at
FROM notices n LEFT JOIN fp ON fp.notice_id = n.id LEFT JOIN ar ON ar.notice_id = n.id
"""

REFERENCE_SQL = {
    "vendor_dim": VENDOR_DIM_SQL,
    "trip_fact": TRIP_FACT_SQL,
    "dense_anchor": DENSE_ANCHOR_SQL,
    "data_coverage": DATA_COVERAGE_SQL,
    "delay_breach": DELAY_BREACH_SQL,
    "flag_unparseable_trips": FLAG_UNPARSEABLE_TRIPS_SQL,
    "flag_dirty_severity": FLAG_DIRTY_SEVERITY_SQL,
    "latest_benchmark": LATEST_BENCHMARK_SQL,
    "suppression_streak": SUPPRESSION_STREAK_SQL,
    "apply_feedback": APPLY_FEEDBACK_SQL,
}


TYPED_RIDERS_CTE = f"""riders AS (
  SELECT business_unit AS org_id, {_txt('product_type')} AS product_type,
         CASE WHEN regexp_matches(trim(trip_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(trim(trip_date) AS DATE) END AS trip_date,
         {_int('trip_id')} AS trip_id, {_int('stwid')} AS stwid, {_txt('gender')} AS gender,
         {_epoch('actual_pickup_epoch')} AS boarding_time, {_epoch('planned_pickup_epoch')} AS planned_pickup,
         {_txt('boarding_status')} AS boarding_status, {_bool('is_no_show')} AS is_no_show,
         {_txt('signintype')} AS signintype, {_epoch('actual_drop_epoch')} AS alighting_time,
         {_dec('planned_km', 10, 3)} AS planned_km, {_dec('traveled_km', 10, 3)} AS traveled_km,
         trip_id AS trip_id_raw, stwid AS stwid_raw
  FROM rider_feed)"""

_LEGS_CTE = f"""{TYPED_RIDERS_CTE},
legs AS (
  SELECT l.stwid AS employee_id, l.trip_id, l.org_id, l.trip_date AS log_date,
         CASE WHEN l.product_type = 'BUS' THEN 'shuttle' ELSE 'cab' END AS mode,
         CASE WHEN l.boarding_status = 'Boarded' THEN 'completed' ELSE 'missed' END AS status,
         l.boarding_time, l.planned_pickup, l.is_no_show
  FROM riders l WHERE l.stwid IS NOT NULL AND l.stwid <> 0 AND l.trip_date IS NOT NULL)"""

# Rider legs with a negative planned or traveled distance.
FLAG_NEGATIVE_DISTANCE_SQL = f"""
WITH {TYPED_RIDERS_CTE}
SELECT org_id, 'emp_data' AS source_table, trip_id_raw || ':' || stwid_raw AS source_pk,
       'out_of_range_value' AS issue_type, 'low' AS severity
FROM riders WHERE planned_km < 0 OR traveled_km < 0
"""

# One attendance row per rider and day from the earliest boarded LOGIN leg.
ATTENDANCE_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE},
login AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.employee_id, l.log_date
                                 ORDER BY l.boarding_time NULLS LAST, l.trip_id, l.org_id NULLS FIRST,
                                          l.planned_pickup NULLS FIRST, l.status NULLS FIRST) AS r
  FROM legs l JOIN trip t ON t.trip_id = l.trip_id WHERE t.trip_direction = 'LOGIN'),
first AS (SELECT *, (epoch_us(boarding_time) - epoch_us(planned_pickup)) AS late_us FROM login WHERE r = 1)
SELECT employee_id, log_date AS work_date, org_id, boarding_time AS clock_in_time,
       CASE WHEN status <> 'completed' THEN 'absent' WHEN late_us > 600000000 THEN 'late' ELSE 'present' END AS status,
       CAST(CASE WHEN status = 'completed' AND late_us IS NOT NULL
                 THEN greatest(0, round(late_us / 60000000.0)) ELSE 0 END AS INTEGER) AS late_minutes
FROM first
"""

# Distinct unescorted trips carrying at least one rider whose modal gender is FEMALE.
UNESCORTED_RIDE_COUNT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE},
gender_counts AS (
  SELECT stwid, gender, count(*) AS n FROM riders
  WHERE stwid IS NOT NULL AND stwid <> 0 AND gender IS NOT NULL GROUP BY ALL),
emp AS (
  SELECT stwid, gender FROM (SELECT *, row_number() OVER (PARTITION BY stwid ORDER BY n DESC, gender) AS r
                             FROM gender_counts) WHERE r = 1),
bad AS (
  SELECT DISTINCT t.org_id, t.trip_id FROM trip t JOIN legs l ON l.trip_id = t.trip_id
  JOIN emp e ON e.stwid = l.employee_id
  WHERE t.actual_escort = false AND e.gender = 'FEMALE')
SELECT o.org_id, CAST(count(b.trip_id) AS BIGINT) AS trips
FROM (SELECT DISTINCT org_id FROM trip) o LEFT JOIN bad b USING (org_id) GROUP BY o.org_id
"""

# Daily no-show percentage of rider legs over the 45 days ending at the dense leg date.
NO_SHOW_TREND_SQL = f"""
WITH {_LEGS_CTE},
ld AS (SELECT org_id, log_date, count(*) AS n FROM legs GROUP BY ALL),
anc AS (SELECT org_id, coalesce(max(log_date) FILTER (WHERE n >= 20), max(log_date)) AS until FROM ld GROUP BY ALL),
tagged AS (
  SELECT l.*, CASE WHEN l.log_date > a.until - INTERVAL 45 DAY AND l.log_date <= a.until THEN 'current'
                   WHEN l.log_date > a.until - INTERVAL 90 DAY AND l.log_date <= a.until - INTERVAL 45 DAY
                   THEN 'previous' END AS period
  FROM legs l JOIN anc a USING (org_id)),
daily AS (
  SELECT org_id, period, log_date, count(*) AS legs, count(*) FILTER (WHERE is_no_show) AS no_shows
  FROM tagged WHERE period IS NOT NULL GROUP BY ALL),
pooled AS (
  SELECT org_id,
         round(100.0 * sum(no_shows) FILTER (WHERE period = 'current') / sum(legs) FILTER (WHERE period = 'current'), 1)
           AS current_pct,
         round(100.0 * sum(no_shows) FILTER (WHERE period = 'previous')
               / sum(legs) FILTER (WHERE period = 'previous'), 1) AS previous_pct
  FROM daily GROUP BY org_id)
SELECT d.org_id, d.log_date, d.legs, d.no_shows, round(100.0 * d.no_shows / d.legs, 1) AS no_show_pct,
       p.current_pct, p.previous_pct, round(p.current_pct - p.previous_pct, 1) AS change_pts
FROM daily d JOIN pooled p USING (org_id) WHERE d.period = 'current'
"""

REFERENCE_SQL.update({
    "flag_negative_distance": FLAG_NEGATIVE_DISTANCE_SQL,
    "attendance_fact": ATTENDANCE_FACT_SQL,
    "unescorted_ride_count": UNESCORTED_RIDE_COUNT_SQL,
    "no_show_trend": NO_SHOW_TREND_SQL,
})


_MODE_BAND = """CASE WHEN h BETWEEN 5 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon'
                     WHEN h BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END"""

# One route per (tenant, office, product) with code, mean planned km, modal vendor and shift band.
ROUTE_DIM_SQL = f"""
WITH {TYPED_TRIPS_CTE},
vendors AS (
  SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
base AS (
  SELECT org_id, office, product_type, planned_km, lower(vendor_name) AS norm_name,
         TRY_CAST(split_part(shift_type, ':', 1) AS INTEGER) AS h FROM typed),
v AS (
  SELECT org_id, office, product_type, norm_name,
         row_number() OVER (PARTITION BY org_id, office, product_type ORDER BY count(*) DESC, norm_name) AS r
  FROM base WHERE norm_name IS NOT NULL GROUP BY org_id, office, product_type, norm_name),
b AS (
  SELECT org_id, office, product_type, band,
         row_number() OVER (PARTITION BY org_id, office, product_type
                            ORDER BY count(*) DESC, list_position(['morning','afternoon','evening','night'], band)) AS r
  FROM (SELECT *, {_MODE_BAND} AS band FROM base) GROUP BY org_id, office, product_type, band),
g AS (
  SELECT org_id, office, product_type, CAST(round(avg(planned_km), 3) AS DECIMAL(8,3)) AS scheduled_distance_km
  FROM base GROUP BY ALL)
SELECT row_number() OVER (ORDER BY g.org_id, g.office NULLS LAST, g.product_type NULLS LAST) AS route_id,
       g.org_id, g.office, g.product_type,
       lower(regexp_replace(g.org_id || '-' || g.office || '-' || g.product_type, '[^a-zA-Z0-9]+', '-', 'g')) AS route_code,
       g.scheduled_distance_km, vd.vendor_id, b.band AS shift_band
FROM g
LEFT JOIN v ON v.r = 1 AND v.org_id = g.org_id AND v.office IS NOT DISTINCT FROM g.office
           AND v.product_type IS NOT DISTINCT FROM g.product_type
LEFT JOIN vendors vd ON vd.norm_name = v.norm_name
LEFT JOIN b ON b.r = 1 AND b.org_id = g.org_id AND b.office IS NOT DISTINCT FROM g.office
           AND b.product_type IS NOT DISTINCT FROM g.product_type
"""

# One employee per rider id; each attribute independently modal.
EMPLOYEE_DIM_SQL = f"""
WITH r AS (
  SELECT {_int('stwid')} AS employee_id, business_unit AS org_id, {_txt('office')} AS office,
         {_txt('gender')} AS gender, {_txt('emp_role')} AS emp_role FROM rider_feed),
e AS (SELECT * FROM r WHERE employee_id IS NOT NULL AND employee_id <> 0),
m_org AS (SELECT employee_id, org_id FROM (SELECT employee_id, org_id, row_number() OVER (
            PARTITION BY employee_id ORDER BY count(*) DESC, org_id NULLS LAST) AS k FROM e GROUP BY employee_id, org_id)
          WHERE k = 1),
m_off AS (SELECT employee_id, office FROM (SELECT employee_id, office, row_number() OVER (
            PARTITION BY employee_id ORDER BY count(*) DESC, office NULLS LAST) AS k FROM e GROUP BY employee_id, office)
          WHERE k = 1),
m_gen AS (SELECT employee_id, gender FROM (SELECT employee_id, gender, row_number() OVER (
            PARTITION BY employee_id ORDER BY count(*) DESC, gender) AS k FROM e WHERE gender IS NOT NULL
            GROUP BY employee_id, gender)
          WHERE k = 1),
m_role AS (SELECT employee_id, emp_role FROM (SELECT employee_id, emp_role, row_number() OVER (
            PARTITION BY employee_id ORDER BY count(*) DESC, emp_role) AS k FROM e WHERE emp_role IS NOT NULL
            GROUP BY employee_id, emp_role) WHERE k = 1)
SELECT employee_id, o.org_id, f.office, g.gender, ro.emp_role,
       'rider-' || CAST(employee_id AS VARCHAR) || '@placeholder.invalid' AS email, false AS is_synthetic_manager
FROM m_org o JOIN m_off f USING (employee_id) LEFT JOIN m_gen g USING (employee_id)
LEFT JOIN m_role ro USING (employee_id)
"""

# Bill lines typed as cost rows: dates, keys and rates.
COST_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE},
b AS (
  SELECT business_unit AS org_id, {_int('trip_id')} AS trip_id, {_dec('trip_cost', 12, 2)} AS amount,
         {_dec('total_trip_km', 10, 3)} AS distance_km, lower(trim(vendor)) AS norm,
         CAST(try_strptime(trim(cycle_start), '%B %-d, %Y, %-I:%M %p') AS DATE) AS cycle_date,
         CASE WHEN trim(slab_name) <> '' THEN slab_name END AS slab_name,
         CASE WHEN trim(contract) <> '' THEN contract END AS contract
  FROM bill_feed)
SELECT b.org_id, b.trip_id, v.vendor_id, t.route_id, coalesce(t.trip_date, b.cycle_date, current_date) AS cost_date,
       b.distance_km, b.amount,
       CASE WHEN b.distance_km > 0.1 THEN CAST(
         (2 * CAST(b.amount * 100 AS HUGEINT) * 100000 + CAST(b.distance_km * 1000 AS HUGEINT))
         // (2 * CAST(b.distance_km * 1000 AS HUGEINT)) AS DECIMAL(20,0)) / 10000 END AS cost_per_km,
       b.slab_name, b.contract
FROM b LEFT JOIN tripk t ON t.trip_id = b.trip_id LEFT JOIN vendors v ON v.norm_name = b.norm WHERE b.amount >= 0
"""

# Bill lines with missing or tiny distance (low) or a negative amount (medium).
FLAG_BILL_RANGES_SQL = f"""
WITH b AS (
  SELECT business_unit AS org_id, CAST({_int('trip_id')} AS VARCHAR) AS pk, {_dec('total_trip_km', 10, 3)} AS km,
         {_dec('trip_cost', 12, 2)} AS amount FROM bill_feed)
SELECT org_id, 'bill_data' AS source_table, coalesce(pk, '(unparsed)') AS source_pk,
       'out_of_range_value' AS issue_type, 'low' AS severity FROM b WHERE km IS NULL OR km <= 0.1
UNION ALL
SELECT org_id, 'bill_data', coalesce(pk, '(OverHead/adjustment line)'), 'out_of_range_value', 'medium'
FROM b WHERE amount < 0
"""

REFERENCE_SQL.update({
    "route_dim": ROUTE_DIM_SQL,
    "employee_dim": EMPLOYEE_DIM_SQL,
    "cost_fact": COST_FACT_SQL,
    "flag_bill_ranges": FLAG_BILL_RANGES_SQL,
})


def _rule(signal_type: str, key: str, default, alias: str) -> str:
    return f"""SELECT o.org_id, coalesce(TRY_CAST(json_extract_string(r.params, '$.{key}') AS DOUBLE), {default}) AS {alias}
  FROM (SELECT DISTINCT org_id FROM trip) o
  LEFT JOIN signal_rules r ON r.org_id = o.org_id AND r.signal_type = '{signal_type}'"""


_GENDER_CTE = """emp AS (
  SELECT stwid, gender FROM (
    SELECT stwid, gender, row_number() OVER (PARTITION BY stwid ORDER BY count(*) DESC, gender) AS k
    FROM riders WHERE stwid IS NOT NULL AND stwid <> 0 AND gender IS NOT NULL GROUP BY stwid, gender) WHERE k = 1)"""

# Escort compliance of female riders' night legs in the latest week, per tenant and direction.
ESCORT_COMPLIANCE_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE}, {_GENDER_CTE},
ns AS ({_rule('escort_compliance_violation', 'night_window_start_hour', 21, 's')}),
ne AS ({_rule('escort_compliance_violation', 'night_window_end_hour', 6, 'e')}),
night AS (
  SELECT t.org_id, t.trip_direction, t.actual_escort
  FROM legs l JOIN emp ON emp.stwid = l.employee_id AND emp.gender = 'FEMALE'
  JOIN trip t ON t.trip_id = l.trip_id JOIN anchor a ON a.org_id = t.org_id
  JOIN ns ON ns.org_id = t.org_id JOIN ne ON ne.org_id = t.org_id
  WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY
    AND CASE WHEN ns.s > ne.e THEN hour(t.actual_departure) >= ns.s OR hour(t.actual_departure) < ne.e
             ELSE hour(t.actual_departure) >= ns.s AND hour(t.actual_departure) < ne.e END),
grid AS (SELECT org_id, d AS trip_direction FROM anchor, (VALUES ('LOGIN'), ('LOGOUT')) v(d)),
c AS (SELECT org_id, trip_direction, count(*) AS total, count(*) FILTER (WHERE actual_escort = false) AS bad
      FROM night GROUP BY org_id, trip_direction)
SELECT g.org_id, g.trip_direction, coalesce(c.total, 0) AS total_legs, coalesce(c.bad, 0) AS unescorted_legs,
       CASE WHEN coalesce(c.total, 0) = 0 THEN 100.0 ELSE round(100.0 * (1 - c.bad / c.total), 2) END AS compliance_pct
FROM grid g LEFT JOIN c USING (org_id, trip_direction)
"""

# Daily on-time percent of timed trips over 45 days, pooled windows and the timeliness target.
OTA_TREND_SQL = f"""
WITH {_TRIP_FACT_CTE},
th AS ({_rule('delay_breach', 'delay_threshold_minutes', 15, 't')}),
tgt AS (SELECT org_id, CAST(target_value AS DOUBLE) AS target_pct FROM (
          SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY effective_from DESC, id DESC) AS k
          FROM metric_targets WHERE metric_name = 'sla_timeliness_pct') WHERE k = 1),
tagged AS (
  SELECT t.org_id, t.trip_date, t.delay <= th.t AS on_time,
         CASE WHEN t.trip_date > a.anchor - INTERVAL 45 DAY THEN 'current' ELSE 'previous' END AS period
  FROM trip t JOIN anchor a USING (org_id) JOIN th USING (org_id)
  WHERE t.status = 'completed' AND t.scheduled_arrival IS NOT NULL AND t.actual_arrival IS NOT NULL
    AND t.trip_date > a.anchor - INTERVAL 90 DAY AND t.trip_date <= a.anchor),
pooled AS (
  SELECT org_id,
         round(100.0 * count(*) FILTER (WHERE on_time AND period = 'current')
               / nullif(count(*) FILTER (WHERE period = 'current'), 0), 1) AS current_pct,
         round(100.0 * count(*) FILTER (WHERE on_time AND period = 'previous')
               / nullif(count(*) FILTER (WHERE period = 'previous'), 0), 1) AS previous_pct
  FROM tagged GROUP BY org_id),
per_day AS (
  SELECT org_id, trip_date, count(*) AS timed_trips, round(100.0 * count(*) FILTER (WHERE on_time) / count(*), 1)
         AS on_time_pct FROM tagged WHERE period = 'current' GROUP BY org_id, trip_date)
SELECT d.org_id, d.trip_date, d.timed_trips, d.on_time_pct, p.current_pct, p.previous_pct,
       round(p.current_pct - p.previous_pct, 1) AS change_pts, tgt.target_pct
FROM per_day d JOIN pooled p USING (org_id) LEFT JOIN tgt USING (org_id)
"""

_INCIDENTS_CTE = f"""inc AS (
  SELECT business_unit AS org_id, event_id AS incident_id, event_type AS incident_type, {_int('trip_id')} AS trip_id,
         try_strptime(trim(start_time), '%B %-d, %Y, %-I:%M %p') AS occurred_at,
         CASE severity WHEN 'Sev-1' THEN 'critical' WHEN 'Sev-2' THEN 'high' WHEN 'Sev-3' THEN 'medium' END AS severity,
         CASE WHEN state_text = 'CLOSED' THEN 'resolved' ELSE 'open' END AS status,
         {_int('stwid')} AS stwid, try_strptime(trim(acknowledge_time), '%B %-d, %Y, %-I:%M %p') AS acknowledge_time
  FROM alert_feed)"""

# Open recent incidents at or above the tenant's severity threshold.
OPEN_INCIDENTS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_INCIDENTS_CTE},
routes AS (
  SELECT org_id, office, product_type,
         lower(regexp_replace(org_id || '-' || office || '-' || product_type, '[^a-zA-Z0-9]+', '-', 'g')) AS route_code
  FROM typed GROUP BY org_id, office, product_type),
th AS (SELECT o.org_id, coalesce(json_extract_string(r.params, '$.severity_threshold'), 'medium') AS th
       FROM anchor o LEFT JOIN signal_rules r ON r.org_id = o.org_id AND r.signal_type = 'incident')
SELECT i.org_id, i.incident_id, i.incident_type, ro.route_code, i.occurred_at, i.severity
FROM inc i JOIN anchor a USING (org_id) JOIN th USING (org_id)
LEFT JOIN trip t ON t.trip_id = i.trip_id
LEFT JOIN routes ro ON ro.org_id = t.org_id AND ro.office IS NOT DISTINCT FROM t.office
                   AND ro.product_type IS NOT DISTINCT FROM t.product_type
WHERE i.occurred_at IS NOT NULL AND i.occurred_at >= CAST(a.anchor - INTERVAL 7 DAY AS TIMESTAMP)
                                                  + INTERVAL 86399999999 MICROSECOND
  AND i.status = 'open'
  AND (CASE i.severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END)
      >= (CASE th.th WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END)
"""

# Trip ids on more than one raw row, with their tenants.
FLAG_TRIP_ID_COLLISIONS_SQL = f"""
WITH {TYPED_TRIPS_CTE},
combos AS (
  SELECT trip_id, org_id, count(*) AS n,
         coalesce(org_id, '?') || '/' || coalesce(source_month, '?') || '/' || coalesce(trip_direction, '?')
           || CASE WHEN count(*) > 1 THEN ' x' || CAST(count(*) AS VARCHAR) ELSE '' END AS label
  FROM typed WHERE trip_id IS NOT NULL AND trip_date IS NOT NULL
  GROUP BY trip_id, org_id, source_month, trip_direction)
SELECT CAST(trip_id AS VARCHAR) AS source_pk, string_agg(DISTINCT org_id, ',' ORDER BY org_id) AS org_id,
       sum(n) AS occurrences, 'duplicate_row' AS issue_type, 'high' AS severity,
       'trip id seen on ' || CAST(sum(n) AS VARCHAR) || ' rows: ' || string_agg(label, '; ' ORDER BY label)
         AS issue_detail
FROM combos GROUP BY trip_id HAVING sum(n) > 1
"""

# Rider, alert, bill and rating rows whose trip id matches no trip.
FLAG_ORPHANS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {TYPED_RIDERS_CTE},
refs AS (
  SELECT org_id, trip_id, 'emp_data' AS source_table, CAST(trip_id AS VARCHAR) || ':' || CAST(stwid AS VARCHAR) AS pk
  FROM riders WHERE NOT (stwid_raw IS NULL OR trim(stwid_raw) = '' OR coalesce(stwid = 0, false))
  UNION ALL SELECT business_unit, {_int('trip_id')}, 'alerts_data', event_id FROM alert_feed
  UNION ALL SELECT business_unit, {_int('trip_id')}, 'bill_data', CAST({_int('trip_id')} AS VARCHAR) FROM bill_feed
  UNION ALL SELECT business_unit, {_int('trip_id')}, 'trip_feedback',
                   CAST({_int('trip_id')} AS VARCHAR) || ':' || CAST(coalesce({_int('stwid')}, 0) AS VARCHAR)
            FROM rating_feed)
SELECT org_id, source_table, pk AS source_pk, 'orphaned_reference' AS issue_type, 'low' AS severity
FROM refs WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trip)
"""

REFERENCE_SQL.update({
    "escort_compliance": ESCORT_COMPLIANCE_SQL,
    "ota_trend": OTA_TREND_SQL,
    "open_incidents": OPEN_INCIDENTS_SQL,
    "flag_trip_id_collisions": FLAG_TRIP_ID_COLLISIONS_SQL,
    "flag_orphans": FLAG_ORPHANS_SQL,
})


_ROUTE_IDS_CTE = f"""route_ids AS (
  SELECT org_id, office, product_type,
         row_number() OVER (ORDER BY org_id, office NULLS LAST, product_type NULLS LAST) AS route_id
  FROM (SELECT DISTINCT org_id, office, product_type FROM typed))"""

# Routes whose recent mean carbon per passenger-km exceeds the tenant's carbon baseline.
EMISSIONS_OVER_TARGET_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_ROUTE_IDS_CTE},
em AS (
  SELECT t.org_id, r.route_id, t.trip_date,
         round((CASE t.fuel_type WHEN 'Diesel' THEN 170 WHEN 'Petrol' THEN 150 ELSE 0 END)
               / coalesce(t.passenger_count, 0)::DOUBLE, 3) AS rate
  FROM trip t JOIN route_ids r ON r.org_id = t.org_id AND r.office IS NOT DISTINCT FROM t.office
                             AND r.product_type IS NOT DISTINCT FROM t.product_type
  WHERE t.fuel_type IN ('Diesel', 'Petrol', 'Electric') AND coalesce(t.traveled_km, t.planned_km) IS NOT NULL
    AND coalesce(t.passenger_count, 0) > 0),
carbon AS (
  SELECT org_id, coalesce(CASE WHEN threshold_value <> 0 THEN threshold_value END, target_value)::DOUBLE AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY effective_from DESC, id DESC) AS k
        FROM metric_targets WHERE metric_name = 'carbon_gco2_per_passenger_km') WHERE k = 1),
rr AS ({_rule('emissions_over_target', 'min_ratio_over_baseline', 1.05, 'r')}),
g AS (
  SELECT e.org_id, e.route_id, count(*) AS sample_count, avg(e.rate) AS avg_co2_per_passenger_km
  FROM em e JOIN anchor a USING (org_id) WHERE e.trip_date >= a.anchor - INTERVAL 7 DAY GROUP BY ALL)
SELECT g.org_id, g.route_id, g.sample_count, g.avg_co2_per_passenger_km,
       CASE WHEN c.org_id IS NULL THEN 82.0 ELSE c.b END AS baseline,
       g.avg_co2_per_passenger_km / (CASE WHEN c.org_id IS NULL THEN 82.0 ELSE c.b END) AS ratio,
       CASE WHEN g.avg_co2_per_passenger_km / (CASE WHEN c.org_id IS NULL THEN 82.0 ELSE c.b END) >= 1.5 THEN 'critical'
            WHEN g.avg_co2_per_passenger_km / (CASE WHEN c.org_id IS NULL THEN 82.0 ELSE c.b END) >= 1.2 THEN 'high'
            ELSE 'medium' END AS severity
FROM g LEFT JOIN carbon c USING (org_id) JOIN rr USING (org_id)
WHERE g.sample_count >= 3
  AND g.avg_co2_per_passenger_km / (CASE WHEN c.org_id IS NULL THEN 82.0 ELSE c.b END) >= rr.r
"""

# Top delay reasons of completed trips in the 90-day window and the change in delayed trips.
DELAY_REASON_BREAKDOWN_SQL = f"""
WITH {_TRIP_FACT_CTE},
done AS (
  SELECT t.org_id, coalesce(NULLIF(t.reason_text, ''), 'NODELAY') AS reason, t.has_reason,
         CASE WHEN t.trip_date > a.anchor - INTERVAL 90 DAY THEN 'current' ELSE 'previous' END AS period
  FROM trip t JOIN anchor a USING (org_id)
  WHERE t.status = 'completed' AND t.trip_date > a.anchor - INTERVAL 180 DAY AND t.trip_date <= a.anchor),
cur AS (
  SELECT org_id, reason, count(*) AS trip_count,
         row_number() OVER (PARTITION BY org_id ORDER BY count(*) DESC, reason) AS rank
  FROM done WHERE period = 'current' GROUP BY org_id, reason),
top AS (SELECT * FROM cur WHERE rank <= 8),
tot AS (SELECT org_id, sum(trip_count) FILTER (WHERE reason <> 'NODELAY') AS current_delayed FROM top GROUP BY org_id),
prev AS (SELECT org_id, count(*) FILTER (WHERE period = 'previous' AND has_reason) AS previous_delayed
         FROM done GROUP BY org_id)
SELECT t.org_id, t.reason, t.trip_count, CAST(t.rank AS INTEGER) AS rank,
       CAST(coalesce(tot.current_delayed, 0) AS BIGINT) AS current_delayed,
       CAST(coalesce(p.previous_delayed, 0) AS BIGINT) AS previous_delayed,
       round(100.0 * (coalesce(tot.current_delayed, 0) - coalesce(p.previous_delayed, 0))
             / nullif(coalesce(p.previous_delayed, 0), 0), 1) AS change_pct
FROM top t JOIN tot USING (org_id) LEFT JOIN prev p USING (org_id)
"""

REFERENCE_SQL.update({
    "emissions_over_target": EMISSIONS_OVER_TARGET_SQL,
    "delay_reason_breakdown": DELAY_REASON_BREAKDOWN_SQL,
})


_DRIVER_IDS_CTE = f"""vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
driver_ids AS (
  SELECT vendor_id, plate, row_number() OVER (ORDER BY vendor_id, plate) AS driver_id
  FROM (SELECT DISTINCT v.vendor_id, t.plate FROM typed t JOIN vendors v ON v.norm_name = lower(t.vendor_name)
        WHERE t.plate IS NOT NULL))"""

# Drivers with at least 10 trips in the 30-day window and how many have a non-compliance rate >= 20%.
FLAGGED_DRIVERS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_DRIVER_IDS_CTE},
per AS (
  SELECT t.org_id, d.driver_id, count(*) AS n,
         count(*) FILTER (WHERE coalesce(t.is_driver_nc, false) OR coalesce(t.is_cab_nc, false)) AS nc
  FROM trip t JOIN anchor a USING (org_id)
  JOIN vendors v ON v.norm_name = lower(t.vendor_name)
  JOIN driver_ids d ON d.vendor_id = v.vendor_id AND d.plate = t.plate
  WHERE t.trip_date > a.anchor - INTERVAL 30 DAY AND t.trip_date <= a.anchor
  GROUP BY t.org_id, d.driver_id)
SELECT a.org_id, count(p.n) AS evaluated_drivers, count(*) FILTER (WHERE p.nc / p.n >= 0.20) AS flagged_drivers
FROM anchor a LEFT JOIN (SELECT * FROM per WHERE n >= 10) p USING (org_id) GROUP BY a.org_id
"""

# Spend on the dense cost day vs the mean per active day of the 30 days before it.
COST_OUTLOOK_SQL = f"""
WITH c AS (SELECT org_id, cost_date, amount FROM ({COST_FACT_SQL})),
daily AS (SELECT org_id, cost_date, sum(amount) AS amt, count(*) AS n FROM c GROUP BY ALL),
anc AS (SELECT org_id, coalesce(max(cost_date) FILTER (WHERE n >= 20), max(cost_date)) AS d FROM daily GROUP BY ALL),
g AS (
  SELECT a.org_id, sum(amt) FILTER (WHERE cost_date = a.d) AS spend,
         sum(amt) FILTER (WHERE cost_date >= a.d - INTERVAL 30 DAY AND cost_date < a.d) AS base_sum,
         count(*) FILTER (WHERE cost_date >= a.d - INTERVAL 30 DAY AND cost_date < a.d) AS base_days
  FROM anc a JOIN daily USING (org_id) GROUP BY a.org_id)
SELECT org_id, CAST(coalesce(spend, 0) AS DECIMAL(22,2)) AS spend, CAST(coalesce(spend, 0) AS DOUBLE) AS per_day,
       CASE WHEN base_days > 0 THEN base_sum::DOUBLE / base_days END AS baseline_per_day,
       100.0 * (coalesce(spend, 0)::DOUBLE - base_sum::DOUBLE / nullif(base_days, 0))
             / (base_sum::DOUBLE / nullif(base_days, 0)) AS change_pct
FROM g
"""

REFERENCE_SQL.update({
    "flagged_drivers": FLAGGED_DRIVERS_SQL,
    "cost_outlook": COST_OUTLOOK_SQL,
})


_CLOCK = "(SELECT max(created_at) FROM gate_decisions)"
_NOTICE_CLOCK = "(SELECT max(updated_at) FROM notices)"

# Dispatching decisions per gate key in the 24 hours before the latest decision.
RECENT_DISPATCHES_SQL = f"""
SELECT org_id, persona, signal_type, scope,
       count(*) FILTER (WHERE action IN ('rule_only', 'escalate')
                        AND created_at > {_CLOCK} - INTERVAL 24 HOUR) AS dispatches
FROM gate_decisions WHERE created_at <= {_CLOCK} GROUP BY org_id, persona, signal_type, scope
"""

# Percent of the last 30 days' dispatched decisions whose notification was marked false positive.
FALSE_POSITIVE_RATE_SQL = f"""
WITH d AS (
  SELECT * FROM gate_decisions WHERE action IN ('rule_only', 'escalate') AND created_at <= {_CLOCK}
                                 AND created_at > {_CLOCK} - INTERVAL 30 DAY),
n AS (SELECT org_id, thread_id, bool_or(coalesce(is_false_positive, false)) AS fp FROM notices GROUP BY ALL)
SELECT d.org_id, d.signal_type, count(n.thread_id) AS joined,
       round(100.0 * count(*) FILTER (WHERE n.fp) / nullif(count(n.thread_id), 0), 1) AS fp_rate_pct
FROM d LEFT JOIN n ON n.org_id = d.org_id AND n.thread_id = d.thread_id GROUP BY d.org_id, d.signal_type
"""

# Share of the last 7 days' decisions that suppressed, with a warning above the tenant's healthy rate.
SUPPRESSION_HEALTH_SQL = f"""
WITH d AS (SELECT * FROM gate_decisions WHERE created_at <= {_CLOCK} AND created_at > {_CLOCK} - INTERVAL 7 DAY),
g AS (SELECT org_id, signal_type, count(*) AS decisions, count(*) FILTER (WHERE action = 'suppress') AS suppressed
      FROM d GROUP BY ALL)
SELECT g.org_id, g.signal_type, decisions, suppressed, round(100.0 * suppressed / decisions, 1) AS suppression_pct,
       decisions >= 5 AND suppressed / decisions > coalesce(s.max_healthy_suppression_rate, 0.8) AS warning
FROM g LEFT JOIN gate_settings s USING (org_id)
"""

# Daily action counts over the 30 days ending at each tenant's latest decision, zero-filled by action.
GATE_FUNNEL_SQL = f"""
WITH d AS (SELECT org_id, CAST(created_at AS DATE) AS day, action FROM gate_decisions WHERE created_at <= {_CLOCK}),
l AS (SELECT org_id, max(day) AS l FROM d GROUP BY org_id),
days AS (SELECT DISTINCT d.org_id, d.day FROM d JOIN l USING (org_id) WHERE d.day >= l.l - INTERVAL 29 DAY)
SELECT days.org_id, days.day, a.action,
       (SELECT count(*) FROM d WHERE d.org_id = days.org_id AND d.day = days.day AND d.action = a.action) AS decisions
FROM days, (VALUES ('suppress'), ('rule_only'), ('escalate')) a(action)
"""

# Visible notifications per tenant and persona, newest first, first page of 50, with the total.
INBOX_SQL = f"""
WITH v AS (
  SELECT * FROM notices WHERE (scheduled_for IS NULL OR scheduled_for <= {_NOTICE_CLOCK})
                          AND NOT coalesce(starts_with(thread_id, 'chat:'), false)),
r AS (SELECT *, row_number() OVER (PARTITION BY org_id, persona ORDER BY created_at DESC, id DESC) AS position,
             count(*) OVER (PARTITION BY org_id, persona) AS total FROM v)
SELECT org_id, persona, id, CAST(position AS INTEGER) AS position,
       CASE WHEN status = 'resolved' THEN 'acked' ELSE status END AS status, severity, title, created_at, total
FROM r WHERE position <= 50
"""

REFERENCE_SQL.update({
    "recent_dispatches": RECENT_DISPATCHES_SQL,
    "false_positive_rate": FALSE_POSITIVE_RATE_SQL,
    "suppression_health": SUPPRESSION_HEALTH_SQL,
    "gate_funnel": GATE_FUNNEL_SQL,
    "inbox": INBOX_SQL,
})


_AUDIT_CTE = f"""{_TRIP_FACT_CTE},
vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
costs AS (
  SELECT b.business_unit AS org_id, {_int('b.trip_id')} AS trip_id, v.vendor_id,
         {_dec('b.trip_cost', 12, 2)} AS amount,
         coalesce(t.trip_date, CAST(try_strptime(trim(b.cycle_start), '%B %-d, %Y, %-I:%M %p') AS DATE),
                  current_date) AS cost_date,
         CASE WHEN trim(b.slab_name) <> '' THEN b.slab_name END AS slab_name, CAST(t.traveled_km AS DOUBLE) AS km
  FROM bill_feed b LEFT JOIN trip t ON t.trip_id = {_int('b.trip_id')}
  LEFT JOIN vendors v ON v.norm_name = lower(trim(b.vendor))),
wcosts AS (
  SELECT c.* FROM costs c JOIN anchor a USING (org_id)
  WHERE c.amount >= 0 AND c.cost_date >= a.anchor - INTERVAL 7 DAY),
minslab AS ({_rule('billing_discrepancy', 'min_slab_sample', 20, 'm')}),
bills AS (SELECT * FROM wcosts WHERE slab_name IS NOT NULL AND amount IS NOT NULL AND km > 0),
med AS (
  SELECT b.org_id, b.slab_name, count(*) AS sample_count, quantile_cont(b.km, 0.5) AS median_km
  FROM bills b JOIN minslab USING (org_id) GROUP BY b.org_id, b.slab_name, minslab.m HAVING count(*) >= minslab.m),
bands AS (
  SELECT *, coalesce((lag(median_km) OVER w + median_km) / 2, 0.0) AS lo_km,
         coalesce((lead(median_km) OVER w + median_km) / 2, median_km * 2 + 1000) AS hi_km
  FROM med WINDOW w AS (PARTITION BY org_id ORDER BY median_km, slab_name)),
priced AS (
  SELECT n.*, (SELECT CASE WHEN count(*) >= 5 THEN avg(CAST(b.amount AS DOUBLE)) END FROM bills b
               WHERE b.org_id = n.org_id AND b.slab_name = n.slab_name AND b.km >= n.lo_km AND b.km < n.hi_km)
         AS expected_cost
  FROM bands n),
mis AS (
  SELECT b.org_id, b.trip_id, b.vendor_id, b.slab_name AS billed_slab, p.slab_name AS band_slab, b.km, b.amount,
         p.expected_cost, CAST(b.amount AS DOUBLE) - p.expected_cost AS discrepancy
  FROM bills b JOIN priced p ON p.org_id = b.org_id AND b.km >= p.lo_km AND b.km < p.hi_km
  WHERE p.expected_cost IS NOT NULL AND b.slab_name <> p.slab_name)"""

# Each tenant's inferred slab rate card from the latest week's bills.
SLAB_BANDS_SQL = f"""
WITH {_AUDIT_CTE}
SELECT org_id, slab_name, sample_count, median_km, lo_km, hi_km, expected_cost FROM priced
"""

# Bills charged under another slab than the band their driven distance falls in.
MISBILLED_TRIPS_SQL = f"""
WITH {_AUDIT_CTE}
SELECT * FROM mis
"""

# Vendors with frequent, large net misbilling; share of their spend and tenant leakage.
BILLING_DISCREPANCY_SQL = f"""
WITH {_AUDIT_CTE},
md AS ({_rule('billing_discrepancy', 'min_discrepancy_inr', 500, 'md')}),
per AS (
  SELECT m.org_id, m.vendor_id, count(*) AS flagged_trip_count, sum(m.discrepancy) AS net_discrepancy
  FROM mis m WHERE m.vendor_id IS NOT NULL GROUP BY m.org_id, m.vendor_id),
kept AS (SELECT per.* FROM per JOIN md USING (org_id) WHERE flagged_trip_count >= 3 AND net_discrepancy >= md.md),
spend AS (SELECT org_id, vendor_id, sum(amount)::DOUBLE AS spend FROM wcosts GROUP BY ALL),
org_spend AS (SELECT org_id, sum(amount)::DOUBLE AS total FROM wcosts GROUP BY ALL)
SELECT k.org_id, k.vendor_id, k.flagged_trip_count, k.net_discrepancy,
       round(100.0 * k.net_discrepancy / s.spend, 2) AS share_pct,
       CASE WHEN round(100.0 * k.net_discrepancy / s.spend, 2) >= 20 THEN 'critical'
            WHEN round(100.0 * k.net_discrepancy / s.spend, 2) >= 12 THEN 'high' ELSE 'medium' END AS severity,
       round(100.0 * sum(k.net_discrepancy) OVER (PARTITION BY k.org_id) / o.total, 2) AS org_leakage_pct
FROM kept k JOIN spend s USING (org_id, vendor_id) JOIN org_spend o USING (org_id)
"""

REFERENCE_SQL.update({
    "slab_bands": SLAB_BANDS_SQL,
    "misbilled_trips": MISBILLED_TRIPS_SQL,
    "billing_discrepancy": BILLING_DISCREPANCY_SQL,
})


_TEAMS_CTE = f"""emp_dim AS ({EMPLOYEE_DIM_SQL}),
numbered AS (
  SELECT employee_id, org_id, office,
         (row_number() OVER (PARTITION BY org_id, office ORDER BY employee_id) - 1) // 20 + 1 AS team_no FROM emp_dim),
team_ids AS (
  SELECT org_id, office, team_no,
         row_number() OVER (ORDER BY org_id, office NULLS LAST, team_no) AS team_id
  FROM (SELECT DISTINCT org_id, office, team_no FROM numbered)),
members AS (
  SELECT n.employee_id, t.team_id FROM numbered n JOIN team_ids t
  ON t.org_id = n.org_id AND t.office IS NOT DISTINCT FROM n.office AND t.team_no = n.team_no)"""

# Frequently late riders classified as late because of transport or for unrelated reasons.
ATTENDANCE_CORRELATION_SQL = f"""
WITH att AS ({ATTENDANCE_FACT_SQL}),
{_TRIP_FACT_CTE}, {_LEGS_CTE}, {_TEAMS_CTE},
th AS ({_rule('delay_breach', 'delay_threshold_minutes', 15, 't')}),
p AS (
  SELECT o.org_id,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.min_late_samples') AS DOUBLE), 3) AS m,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.signal_limit') AS DOUBLE), 25) AS lim,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.transport_correlation_ratio') AS DOUBLE), 0.6) AS hi,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.unrelated_correlation_ratio') AS DOUBLE), 0.15) AS lo
  FROM anchor o LEFT JOIN signal_rules r ON r.org_id = o.org_id
                                        AND r.signal_type = 'attendance_correlated_with_transport'),
late AS (
  SELECT att.* FROM att JOIN anchor a USING (org_id)
  WHERE att.status = 'late' AND att.work_date >= a.anchor - INTERVAL 7 DAY),
pairs AS (
  SELECT late.org_id, late.employee_id,
         coalesce(l.mode IN ('shuttle', 'cab') AND t.delay > th.t, false) AS transport
  FROM late LEFT JOIN legs l ON l.employee_id = late.employee_id AND l.log_date = late.work_date
  LEFT JOIN trip t ON t.trip_id = l.trip_id LEFT JOIN th ON th.org_id = late.org_id),
per AS (
  SELECT org_id, employee_id, count(*) AS late_count, count(*) FILTER (WHERE transport) AS transport_count
  FROM pairs GROUP BY org_id, employee_id),
cls AS (
  SELECT per.*, p.m, p.lim, transport_count / late_count AS correlation_ratio,
         CASE WHEN transport_count / late_count >= p.hi THEN 'attendance_correlated_with_transport'
              WHEN transport_count / late_count <= p.lo THEN 'attendance_unrelated_late' END AS signal_type
  FROM per JOIN p USING (org_id) WHERE late_count >= p.m),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY org_id, signal_type ORDER BY late_count DESC, employee_id) AS k
  FROM cls WHERE signal_type IS NOT NULL)
SELECT r.org_id, r.employee_id, mb.team_id, r.signal_type, r.late_count, r.transport_count, r.correlation_ratio,
       CASE WHEN r.signal_type = 'attendance_correlated_with_transport'
            THEN CASE WHEN r.correlation_ratio >= 0.85 THEN 'high' ELSE 'medium' END
            ELSE CASE WHEN r.late_count >= 2 * r.m THEN 'medium' ELSE 'low' END END AS severity
FROM ranked r LEFT JOIN members mb USING (employee_id) WHERE r.k <= r.lim
"""

# Unescorted night trips with a female rider: the latest N per tenant and direction.
ESCORT_VIOLATIONS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE}, {_GENDER_CTE},
ns AS ({_rule('escort_compliance_violation', 'night_window_start_hour', 21, 's')}),
ne AS ({_rule('escort_compliance_violation', 'night_window_end_hour', 6, 'e')}),
vl AS ({_rule('escort_compliance_violation', 'violation_limit', 50, 'v')}),
cd AS ({_rule('escort_compliance_violation', 'drop_delay_critical_minutes', 15, 'c')}),
night AS (
  SELECT t.org_id, t.trip_id, t.trip_direction, t.actual_escort, t.actual_departure, t.delay_minutes, l.employee_id
  FROM legs l JOIN emp ON emp.stwid = l.employee_id AND emp.gender = 'FEMALE'
  JOIN trip t ON t.trip_id = l.trip_id JOIN anchor a ON a.org_id = t.org_id
  JOIN ns ON ns.org_id = t.org_id JOIN ne ON ne.org_id = t.org_id
  WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY
    AND CASE WHEN ns.s > ne.e THEN hour(t.actual_departure) >= ns.s OR hour(t.actual_departure) < ne.e
             ELSE hour(t.actual_departure) >= ns.s AND hour(t.actual_departure) < ne.e END),
totals AS (SELECT org_id, trip_direction, count(*) AS total_legs,
                  count(*) FILTER (WHERE actual_escort = false) AS unescorted_legs FROM night GROUP BY ALL),
per_trip AS (
  SELECT org_id, trip_id, trip_direction, actual_departure, delay_minutes, min(employee_id) AS employee_id
  FROM night WHERE actual_escort = false GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY org_id, trip_direction
                               ORDER BY actual_departure DESC NULLS LAST, trip_id DESC) AS k FROM per_trip)
SELECT r.org_id, r.trip_id, r.trip_direction, r.employee_id, r.actual_departure,
       CASE WHEN r.trip_direction = 'LOGOUT' AND r.delay_minutes >= cd.c THEN 'critical' ELSE 'high' END AS severity,
       t.total_legs, t.unescorted_legs
FROM ranked r JOIN vl USING (org_id) JOIN cd USING (org_id) JOIN totals t USING (org_id, trip_direction)
WHERE r.k <= vl.v
"""

REFERENCE_SQL.update({
    "attendance_correlation": ATTENDANCE_CORRELATION_SQL,
    "escort_violations": ESCORT_VIOLATIONS_SQL,
})


# Routes with erratic delays or distance overruns and vendors with erratic cost per km.
PERFORMANCE_VARIABILITY_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_ROUTE_IDS_CTE},
vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
p AS (
  SELECT o.org_id, coalesce(TRY_CAST(json_extract_string(r.params, '$.cv_threshold_pct') AS DOUBLE), 20) AS c,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.min_sample_size') AS DOUBLE), 15) AS n_min,
         coalesce(TRY_CAST(json_extract_string(r.params, '$.variability_minutes_floor') AS DOUBLE), 10) AS fl
  FROM anchor o LEFT JOIN signal_rules r ON r.org_id = o.org_id AND r.signal_type = 'performance_variability'),
wt AS (
  SELECT t.*, ri.route_id FROM trip t JOIN anchor a USING (org_id)
  JOIN route_ids ri ON ri.org_id = t.org_id AND ri.office IS NOT DISTINCT FROM t.office
                   AND ri.product_type IS NOT DISTINCT FROM t.product_type
  WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY),
delay AS (
  SELECT org_id, 'delay' AS kind, route_id AS entity_id, count(*) AS sample_count,
         avg(delay_minutes::DOUBLE) AS mean_value, stddev_pop(delay_minutes::DOUBLE) AS std_value
  FROM wt WHERE delay_minutes IS NOT NULL GROUP BY ALL),
dist AS (
  SELECT org_id, 'distance' AS kind, route_id AS entity_id, count(*) AS sample_count,
         avg(planned_km::DOUBLE) AS mean_value, stddev_pop((traveled_km - planned_km)::DOUBLE) AS std_value
  FROM wt WHERE planned_km > 0 AND traveled_km IS NOT NULL GROUP BY ALL),
rates AS (
  SELECT b.business_unit AS org_id, v.vendor_id,
         coalesce(t.trip_date, CAST(try_strptime(trim(b.cycle_start), '%B %-d, %Y, %-I:%M %p') AS DATE),
                  current_date) AS cost_date,
         {_dec('b.trip_cost', 12, 2)} AS amount, {_dec('b.total_trip_km', 10, 3)} AS km
  FROM bill_feed b LEFT JOIN trip t ON t.trip_id = {_int('b.trip_id')}
  LEFT JOIN vendors v ON v.norm_name = lower(trim(b.vendor))),
cst AS (
  SELECT r.org_id, 'cost' AS kind, r.vendor_id AS entity_id, count(*) AS sample_count,
         avg(r.cpk) AS mean_value, stddev_pop(r.cpk) AS std_value
  FROM (SELECT *, CASE WHEN km > 0.1 THEN CAST((2 * CAST(amount * 100 AS HUGEINT) * 100000
                                                  + CAST(km * 1000 AS HUGEINT))
                                                 // (2 * CAST(km * 1000 AS HUGEINT)) AS DOUBLE) / 10000 END AS cpk
        FROM rates WHERE amount >= 0 AND km > 0.1) r JOIN anchor a USING (org_id)
  WHERE r.cost_date >= a.anchor - INTERVAL 7 DAY AND r.cpk > 0 AND r.vendor_id IS NOT NULL GROUP BY ALL),
allk AS (
  SELECT *, CASE WHEN abs(mean_value) >= 1 THEN round(100.0 * std_value / abs(mean_value), 2) END AS cv_pct FROM delay
  UNION ALL SELECT *, round(100.0 * std_value / mean_value, 2) FROM dist
  UNION ALL SELECT *, round(100.0 * std_value / mean_value, 2) FROM cst)
SELECT a.org_id, kind, entity_id, sample_count, mean_value, std_value, cv_pct,
       CASE WHEN cv_pct >= 2 * p.c THEN 'high' ELSE 'medium' END AS severity
FROM allk a JOIN p USING (org_id)
WHERE sample_count >= p.n_min AND (CASE WHEN cv_pct IS NULL THEN kind = 'delay' AND std_value >= p.fl
                                        ELSE cv_pct >= p.c END)
"""

REFERENCE_SQL["performance_variability"] = PERFORMANCE_VARIABILITY_SQL


_LEG_WINDOW_CTE = """ld AS (SELECT org_id, log_date, count(*) AS n FROM legs GROUP BY ALL),
lanc AS (SELECT org_id, coalesce(max(log_date) FILTER (WHERE n >= 20), max(log_date)) AS until FROM ld GROUP BY ALL)"""

# No-show legs of the 90-day window split into transport-caused and employee-caused.
ABSENCE_SPLIT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE}, {_LEG_WINDOW_CTE},
th AS ({_rule('delay_breach', 'delay_threshold_minutes', 15, 't')}),
cur AS (
  SELECT l.*, coalesce(l.mode IN ('shuttle', 'cab') AND t.delay > th.t, false) AS transport
  FROM legs l JOIN lanc a USING (org_id) LEFT JOIN trip t ON t.trip_id = l.trip_id
  LEFT JOIN th ON th.org_id = l.org_id
  WHERE l.log_date > a.until - INTERVAL 90 DAY AND l.log_date <= a.until)
SELECT org_id, count(*) FILTER (WHERE is_no_show) AS no_show_legs,
       count(*) FILTER (WHERE is_no_show AND transport) AS transport_caused,
       count(*) FILTER (WHERE is_no_show AND NOT transport) AS employee_caused,
       round(100.0 * count(*) FILTER (WHERE is_no_show AND transport)
             / nullif(count(*) FILTER (WHERE is_no_show), 0), 1) AS transport_pct
FROM cur GROUP BY org_id
"""

# No-shows on the last day and last week against the 30-day daily baseline ending at the dense date.
NO_SHOW_SNAPSHOT_SQL = f"""
WITH {_LEGS_CTE},
d AS (SELECT org_id, log_date, count(*) AS n, count(*) FILTER (WHERE is_no_show) AS ns FROM legs GROUP BY ALL),
e AS (SELECT org_id, max(log_date) AS last_day, coalesce(max(log_date) FILTER (WHERE n >= 20), max(log_date)) AS anchor
      FROM d GROUP BY org_id),
g AS (
  SELECT e.org_id, e.last_day,
         sum(CASE WHEN d.log_date = e.last_day THEN ns ELSE 0 END) AS no_shows_last_day,
         sum(CASE WHEN d.log_date >= e.last_day - INTERVAL 6 DAY THEN ns ELSE 0 END) AS no_shows_last_7,
         avg(ns) FILTER (WHERE d.log_date > e.anchor - INTERVAL 30 DAY AND d.log_date <= e.anchor) AS baseline
  FROM d JOIN e USING (org_id) GROUP BY e.org_id, e.last_day)
SELECT org_id, last_day, CAST(no_shows_last_day AS BIGINT) AS no_shows_last_day,
       CAST(no_shows_last_7 AS BIGINT) AS no_shows_last_7, baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 OR abs(no_shows_last_day - baseline) / baseline < 0.01 THEN 'flat'
            WHEN no_shows_last_day > baseline THEN 'up' ELSE 'down' END AS trend
FROM g
"""

# Daily escalations on a gap-free calendar from 14 days before the latest decision, against a budget.
ESCALATION_VOLUME_SQL = f"""
WITH d AS (SELECT org_id, CAST(created_at AS DATE) AS day, action FROM gate_decisions),
l AS (SELECT org_id, max(day) AS l FROM d GROUP BY org_id),
cal AS (
  SELECT org_id, CAST(unnest(generate_series(l - INTERVAL 14 DAY,
                                             greatest(CAST({_CLOCK} AS DATE), l - INTERVAL 14 DAY),
                                             INTERVAL 1 DAY)) AS DATE) AS day,
         CAST(l - INTERVAL 14 DAY AS DATE) AS first_day FROM l)
SELECT c.org_id, c.day,
       CASE WHEN c.day = c.first_day THEN 0
            ELSE (SELECT count(*) FROM d WHERE d.org_id = c.org_id AND d.day = c.day AND d.action = 'escalate') END
         AS escalations, 500 AS budget
FROM cal c
"""

# Top ten vendors by incidents attributed through the route's modal vendor.
INCIDENTS_BY_VENDOR_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_INCIDENTS_CTE},
rd AS (SELECT org_id, office, product_type, vendor_id FROM ({ROUTE_DIM_SQL})),
vd AS (SELECT vendor_id, name FROM ({VENDOR_DIM_SQL})),
g AS (
  SELECT i.org_id, vd.name AS vendor, count(*) AS incidents
  FROM inc i JOIN trip t ON t.trip_id = i.trip_id
  JOIN rd ON rd.org_id = t.org_id AND rd.office IS NOT DISTINCT FROM t.office
         AND rd.product_type IS NOT DISTINCT FROM t.product_type
  JOIN vd ON vd.vendor_id = rd.vendor_id
  WHERE i.occurred_at IS NOT NULL GROUP BY i.org_id, vd.name)
SELECT org_id, vendor, incidents, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY incidents DESC, vendor) AS rank FROM g) WHERE rank <= 10
"""

REFERENCE_SQL.update({
    "absence_split": ABSENCE_SPLIT_SQL,
    "no_show_snapshot": NO_SHOW_SNAPSHOT_SQL,
    "escalation_volume": ESCALATION_VOLUME_SQL,
    "incidents_by_vendor": INCIDENTS_BY_VENDOR_SQL,
})


_EMISSIONS_CTE = """emis AS (
  SELECT t.org_id, t.trip_date AS log_date, t.fuel_type,
         coalesce(t.traveled_km, t.planned_km)
           * (CASE t.fuel_type WHEN 'Diesel' THEN 170 WHEN 'Petrol' THEN 150 ELSE 0 END) AS grams,
         round((CASE t.fuel_type WHEN 'Diesel' THEN 170 WHEN 'Petrol' THEN 150 ELSE 0 END)
               / coalesce(t.passenger_count, 0)::DOUBLE, 3) AS rate
  FROM trip t WHERE t.fuel_type IN ('Diesel', 'Petrol', 'Electric')
    AND coalesce(t.traveled_km, t.planned_km) IS NOT NULL AND coalesce(t.passenger_count, 0) > 0)"""

# Daily unescorted female night legs and critical / high incidents over 90 days.
HOTSPOT_TIMELINE_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE}, {_GENDER_CTE}, {_INCIDENTS_CTE},
legs_side AS (
  SELECT t.org_id, t.trip_date AS day, count(*) FILTER (WHERE NOT coalesce(t.actual_escort, false)) AS unescorted_legs
  FROM legs l JOIN emp ON emp.stwid = l.employee_id AND emp.gender = 'FEMALE'
  JOIN trip t ON t.trip_id = l.trip_id JOIN anchor a ON a.org_id = t.org_id
  WHERE (hour(t.actual_departure) >= 21 OR hour(t.actual_departure) < 6)
    AND t.trip_date > a.anchor - INTERVAL 90 DAY AND t.trip_date <= a.anchor
  GROUP BY t.org_id, t.trip_date),
inc_side AS (
  SELECT i.org_id, CAST(i.occurred_at AS DATE) AS day, count(*) FILTER (WHERE severity = 'critical') AS critical_incidents,
         count(*) FILTER (WHERE severity = 'high') AS high_incidents
  FROM inc i JOIN anchor a USING (org_id)
  WHERE i.occurred_at IS NOT NULL AND CAST(i.occurred_at AS DATE) > a.anchor - INTERVAL 90 DAY
    AND CAST(i.occurred_at AS DATE) <= a.anchor GROUP BY ALL)
SELECT coalesce(l.org_id, i.org_id) AS org_id, coalesce(l.day, i.day) AS day,
       coalesce(l.unescorted_legs, 0) AS unescorted_legs, coalesce(i.critical_incidents, 0) AS critical_incidents,
       coalesce(i.high_incidents, 0) AS high_incidents
FROM legs_side l FULL OUTER JOIN inc_side i ON i.org_id = l.org_id AND i.day = l.day
"""

# Daily spend over 90 days and a marker when the day's mean carbon rate exceeds the carbon baseline.
SPEND_CARBON_TIMELINE_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_EMISSIONS_CTE},
c AS (SELECT org_id, cost_date, amount FROM ({COST_FACT_SQL})),
cd AS (SELECT org_id, cost_date, count(*) AS n FROM c GROUP BY ALL),
canc AS (SELECT org_id, coalesce(max(cost_date) FILTER (WHERE n >= 20), max(cost_date)) AS until FROM cd GROUP BY ALL),
carbon AS (
  SELECT org_id, coalesce(CASE WHEN threshold_value <> 0 THEN threshold_value END, target_value)::DOUBLE AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY effective_from DESC, id DESC) AS k
        FROM metric_targets WHERE metric_name = 'carbon_gco2_per_passenger_km') WHERE k = 1),
spend AS (
  SELECT c.org_id, c.cost_date AS day, sum(c.amount) AS spend FROM c JOIN canc a USING (org_id)
  WHERE c.cost_date > a.until - INTERVAL 90 DAY AND c.cost_date <= a.until GROUP BY ALL),
rate AS (
  SELECT e.org_id, e.log_date AS day, avg(e.rate) AS rate FROM emis e JOIN canc a USING (org_id)
  WHERE e.log_date > a.until - INTERVAL 90 DAY AND e.log_date <= a.until GROUP BY ALL)
SELECT coalesce(s.org_id, r.org_id) AS org_id, coalesce(s.day, r.day) AS day,
       CAST(round(coalesce(s.spend, 0)) AS BIGINT) AS spend,
       coalesce(r.rate > CASE WHEN cb.org_id IS NULL THEN 82.0 ELSE cb.b END, false) AS carbon_marker
FROM spend s FULL OUTER JOIN rate r ON r.org_id = s.org_id AND r.day = s.day
LEFT JOIN carbon cb ON cb.org_id = coalesce(s.org_id, r.org_id)
"""

# Weekly CO2 tonnes by fuel over 90 days (zero-filled) and the mean carbon rate against the carbon target.
EMISSIONS_BY_FUEL_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_EMISSIONS_CTE},
ed AS (SELECT org_id, log_date, count(*) AS n FROM emis GROUP BY ALL),
eanc AS (SELECT org_id, coalesce(max(log_date) FILTER (WHERE n >= 20), max(log_date)) AS until FROM ed GROUP BY ALL),
cur AS (
  SELECT e.*, CAST(date_trunc('week', e.log_date) AS DATE) AS week_start FROM emis e JOIN eanc a USING (org_id)
  WHERE e.log_date > a.until - INTERVAL 90 DAY AND e.log_date <= a.until),
tgt AS (SELECT org_id, target_value::DOUBLE AS target FROM (
          SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY effective_from DESC, id DESC) AS k
          FROM metric_targets WHERE metric_name = 'carbon_gco2_per_passenger_km') WHERE k = 1),
stats AS (SELECT org_id, avg(rate) AS r FROM cur GROUP BY org_id),
grid AS (SELECT DISTINCT w.org_id, w.week_start, f.fuel_type FROM cur w JOIN (SELECT DISTINCT org_id, fuel_type FROM cur) f
         USING (org_id)),
wk AS (SELECT org_id, week_start, fuel_type, sum(grams) AS grams FROM cur GROUP BY ALL)
SELECT g.org_id, g.week_start, g.fuel_type, round(coalesce(wk.grams, 0)::DOUBLE / 1e6, 3) AS tonnes,
       round(s.r, 1) AS avg_rate, t.target, round(100.0 * (s.r - t.target) / t.target, 1) AS gap_pct
FROM grid g JOIN stats s USING (org_id) LEFT JOIN wk USING (org_id, week_start, fuel_type) LEFT JOIN tgt t USING (org_id)
"""

REFERENCE_SQL.update({
    "hotspot_timeline": HOTSPOT_TIMELINE_SQL,
    "spend_carbon_timeline": SPEND_CARBON_TIMELINE_SQL,
    "emissions_by_fuel": EMISSIONS_BY_FUEL_SQL,
})


# Daily late attendance pairs over 90 days, marking days when at least half are transport-caused.
LATENESS_TIMELINE_SQL = f"""
WITH att AS ({ATTENDANCE_FACT_SQL}),
{_TRIP_FACT_CTE}, {_LEGS_CTE},
th AS ({_rule('delay_breach', 'delay_threshold_minutes', 15, 't')}),
ad AS (SELECT org_id, work_date, count(*) AS n FROM att GROUP BY ALL),
aanc AS (SELECT org_id, coalesce(max(work_date) FILTER (WHERE n >= 20), max(work_date)) AS until FROM ad GROUP BY ALL),
late AS (
  SELECT att.* FROM att JOIN aanc a USING (org_id)
  WHERE att.status = 'late' AND att.work_date > a.until - INTERVAL 90 DAY AND att.work_date <= a.until),
pairs AS (
  SELECT late.org_id, late.work_date AS day, coalesce(l.mode IN ('shuttle', 'cab') AND t.delay > th.t, false) AS transport
  FROM late LEFT JOIN legs l ON l.employee_id = late.employee_id AND l.log_date = late.work_date
  LEFT JOIN trip t ON t.trip_id = l.trip_id LEFT JOIN th ON th.org_id = late.org_id)
SELECT org_id, day, count(*) AS late_count, count(*) FILTER (WHERE transport) AS transport_count,
       count(*) FILTER (WHERE transport) >= 0.5 * count(*) AS transport_marker
FROM pairs GROUP BY org_id, day
"""

# Weekly escort compliance of female night legs over 90 days with pooled current vs previous.
ESCORT_COMPLIANCE_TREND_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_LEGS_CTE}, {_GENDER_CTE},
night AS (
  SELECT t.org_id, t.trip_date, t.actual_escort,
         CASE WHEN t.trip_date > a.anchor - INTERVAL 90 DAY THEN 'current' ELSE 'previous' END AS period
  FROM legs l JOIN emp ON emp.stwid = l.employee_id AND emp.gender = 'FEMALE'
  JOIN trip t ON t.trip_id = l.trip_id JOIN anchor a ON a.org_id = t.org_id
  WHERE (hour(t.actual_departure) >= 21 OR hour(t.actual_departure) < 6)
    AND t.trip_date > a.anchor - INTERVAL 180 DAY AND t.trip_date <= a.anchor),
pooled AS (
  SELECT org_id,
         round(100.0 * count(*) FILTER (WHERE period = 'current' AND actual_escort = true)
               / nullif(count(*) FILTER (WHERE period = 'current'), 0), 1) AS current_pct,
         round(100.0 * count(*) FILTER (WHERE period = 'previous' AND actual_escort = true)
               / nullif(count(*) FILTER (WHERE period = 'previous'), 0), 1) AS previous_pct,
         count(*) FILTER (WHERE period = 'current' AND NOT coalesce(actual_escort, false)) AS unescorted_legs
  FROM night GROUP BY org_id),
weekly AS (
  SELECT org_id, CAST(date_trunc('week', trip_date) AS DATE) AS week_start, count(*) AS legs,
         round(100.0 * count(*) FILTER (WHERE actual_escort = true) / count(*), 1) AS compliance_pct
  FROM night WHERE period = 'current' GROUP BY ALL)
SELECT w.org_id, w.week_start, w.legs, w.compliance_pct, p.current_pct, p.previous_pct, p.unescorted_legs,
       100.0 AS target_pct
FROM weekly w JOIN pooled p USING (org_id)
"""

# Top five vendors by cost-per-km variability on the dense cost day.
COST_OPPORTUNITIES_SQL = f"""
WITH {_TRIP_FACT_CTE},
vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
rates AS (
  SELECT b.business_unit AS org_id, v.vendor_id,
         coalesce(t.trip_date, CAST(try_strptime(trim(b.cycle_start), '%B %-d, %Y, %-I:%M %p') AS DATE),
                  current_date) AS cost_date,
         {_dec('b.trip_cost', 12, 2)} AS amount, {_dec('b.total_trip_km', 10, 3)} AS km
  FROM bill_feed b LEFT JOIN trip t ON t.trip_id = {_int('b.trip_id')}
  LEFT JOIN vendors v ON v.norm_name = lower(trim(b.vendor))),
valid AS (SELECT * FROM rates WHERE amount >= 0),
cd AS (SELECT org_id, cost_date, count(*) AS n FROM valid GROUP BY ALL),
canc AS (SELECT org_id, coalesce(max(cost_date) FILTER (WHERE n >= 20), max(cost_date)) AS d FROM cd GROUP BY ALL),
cpk AS (
  SELECT v.org_id, v.vendor_id,
         CASE WHEN km > 0.1 THEN CAST((2 * CAST(amount * 100 AS HUGEINT) * 100000 + CAST(km * 1000 AS HUGEINT))
                                     // (2 * CAST(km * 1000 AS HUGEINT)) AS DOUBLE) / 10000 END AS r
  FROM valid v JOIN canc c USING (org_id) WHERE v.km > 0.1 AND v.cost_date = c.d AND v.vendor_id IS NOT NULL),
g AS (SELECT org_id, vendor_id, count(*) AS sample_count, round(100.0 * stddev_pop(r) / avg(r), 1) AS cv_pct
      FROM cpk WHERE r > 0 GROUP BY ALL)
SELECT org_id, vendor_id, sample_count, cv_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY cv_pct DESC, vendor_id) AS rank FROM g
  WHERE sample_count >= 15 AND cv_pct >= 20) WHERE rank <= 5
"""

# When each dispatched logged decision becomes visible under its tenant's cadence.
SCHEDULE_VISIBILITY_SQL = f"""
WITH {_TRIP_FACT_CTE},
d AS (SELECT * FROM gate_decisions WHERE action <> 'suppress'),
cad AS (
  SELECT d.id, d.org_id, d.signal_type, d.severity, CAST(d.created_at AS TIMESTAMP) AS t,
         CASE WHEN d.org_id IN (SELECT org_id FROM anchor) THEN coalesce(r.notification_cadence, 'immediate')
              ELSE 'immediate' END AS cadence
  FROM d LEFT JOIN signal_rules r ON r.org_id = d.org_id AND r.signal_type = d.signal_type)
SELECT id, org_id, signal_type, cadence,
       CASE WHEN signal_type IN ('incident', 'escort_compliance_violation') OR severity = 'critical' THEN NULL
            WHEN cadence = 'hourly' THEN date_trunc('hour', t) + INTERVAL 1 HOUR
            WHEN cadence = 'every_2_hours' THEN date_trunc('hour', t) + to_hours(2 - hour(t) % 2)
            WHEN cadence = 'daily' THEN date_trunc('day', t) + INTERVAL 1 DAY
            WHEN cadence = 'weekly' THEN CAST(date_trunc('week', t) AS TIMESTAMP) + INTERVAL 7 DAY END AS scheduled_for
FROM cad
"""

REFERENCE_SQL.update({
    "lateness_timeline": LATENESS_TIMELINE_SQL,
    "escort_compliance_trend": ESCORT_COMPLIANCE_TREND_SQL,
    "cost_opportunities": COST_OPPORTUNITIES_SQL,
    "schedule_visibility": SCHEDULE_VISIBILITY_SQL,
})


# One driver per (vendor, plate), homed in its busiest tenant, with modal fuel and suspension status.
DRIVER_DIM_SQL = f"""
WITH {TYPED_TRIPS_CTE},
vendors AS (SELECT norm_name, vendor_id FROM ({VENDOR_DIM_SQL})),
base AS (
  SELECT v.vendor_id, t.org_id, t.plate, t.fuel_type,
         coalesce(t.is_driver_nc, false) OR coalesce(t.is_cab_nc, false) AS flagged
  FROM typed t JOIN vendors v ON v.norm_name = lower(t.vendor_name) WHERE t.plate IS NOT NULL),
grp AS (
  SELECT vendor_id, org_id, plate, count(*) AS trip_count, count(*) FILTER (WHERE flagged) AS nflag,
         row_number() OVER (PARTITION BY vendor_id, plate ORDER BY count(*) DESC, org_id) AS k
  FROM base GROUP BY vendor_id, org_id, plate),
fuel AS (
  SELECT vendor_id, org_id, plate, fuel_type FROM (
    SELECT vendor_id, org_id, plate, fuel_type,
           row_number() OVER (PARTITION BY vendor_id, org_id, plate ORDER BY count(*) DESC, fuel_type) AS k
    FROM base WHERE fuel_type IS NOT NULL GROUP BY vendor_id, org_id, plate, fuel_type) WHERE k = 1)
SELECT g.vendor_id, g.plate, g.org_id, f.fuel_type AS fuel_mode, g.trip_count,
       CASE WHEN g.nflag * 2 > g.trip_count THEN 'suspended' ELSE 'active' END AS status
FROM grp g LEFT JOIN fuel f USING (vendor_id, org_id, plate) WHERE g.k = 1
"""

# Synthetic teams of up to 20 riders per (tenant, office) plus one synthetic manager per team.
TEAM_HIERARCHY_SQL = f"""
WITH {_TEAMS_CTE}
SELECT n.employee_id, n.org_id, n.office, t.team_id, -t.team_id AS line_manager_id, false AS is_synthetic_manager
FROM numbered n JOIN team_ids t ON t.org_id = n.org_id AND t.office IS NOT DISTINCT FROM n.office
                               AND t.team_no = n.team_no
UNION ALL
SELECT -team_id, org_id, office, team_id, NULL, true FROM team_ids
"""

# Rider legs: placeholders and bad dates dropped, mode and status mapped, orphan trips kept.
COMMUTE_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {TYPED_RIDERS_CTE}, {_ROUTE_IDS_CTE}
SELECT l.stwid AS employee_id, l.trip_id, ri.route_id, l.org_id, l.trip_date AS log_date,
       CASE WHEN l.product_type = 'BUS' THEN 'shuttle' ELSE 'cab' END AS mode,
       CASE WHEN l.boarding_status = 'Boarded' THEN 'completed' ELSE 'missed' END AS status, l.signintype,
       l.boarding_time, l.alighting_time, CASE WHEN l.planned_km >= 0 THEN l.planned_km END AS planned_km,
       CASE WHEN l.traveled_km >= 0 THEN l.traveled_km END AS traveled_km, l.is_no_show
FROM riders l LEFT JOIN trip t ON t.trip_id = l.trip_id
LEFT JOIN route_ids ri ON ri.org_id = t.org_id AND ri.office IS NOT DISTINCT FROM t.office
                      AND ri.product_type IS NOT DISTINCT FROM t.product_type
WHERE l.stwid IS NOT NULL AND l.stwid <> 0 AND l.trip_date IS NOT NULL
"""

# Safety alerts typed as incidents with mapped severity and status and the trip's route.
INCIDENT_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE}, {_INCIDENTS_CTE}
SELECT i.incident_id, i.org_id, i.trip_id, t.route_id, t.driver_id,
       CASE WHEN i.stwid <> 0 THEN i.stwid END AS stwid, i.incident_type, i.severity, i.status, i.occurred_at,
       i.acknowledge_time
FROM inc i LEFT JOIN tripk t ON t.trip_id = i.trip_id
WHERE i.occurred_at IS NOT NULL
"""

# CO2 per trip with a known fuel, a distance and passengers.
EMISSION_FACT_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE}
SELECT trip_id, org_id, route_id, trip_date AS log_date, fuel_type,
       CASE WHEN fuel_type = 'Electric' THEN 'EV' ELSE 'ICE' END AS vehicle_type,
       coalesce(traveled_km, planned_km) AS distance_km, passenger_count,
       CAST(coalesce(traveled_km, planned_km)
            * (CASE fuel_type WHEN 'Diesel' THEN 170 WHEN 'Petrol' THEN 150 ELSE 0 END) AS DECIMAL(12,2)) AS co2_grams,
       round((CASE fuel_type WHEN 'Diesel' THEN 170 WHEN 'Petrol' THEN 150 ELSE 0 END) / passenger_count::DOUBLE, 3)
         AS co2_per_passenger_km
FROM tripk WHERE fuel_type IN ('Diesel', 'Petrol', 'Electric') AND coalesce(traveled_km, planned_km) IS NOT NULL
  AND coalesce(passenger_count, 0) > 0
"""

# All-time on-time percent and mean cost per km per vendor.
VENDOR_OBSERVED_STATS_SQL = f"""
WITH {_TRIP_FACT_CTE},
vd AS ({VENDOR_DIM_SQL}),
tv AS (SELECT t.*, v.vendor_id FROM trip t JOIN vd v ON v.norm_name = lower(t.vendor_name)),
sla AS (SELECT vendor_id, CAST(round(100.0 * count(*) FILTER (WHERE delay <= 15) / count(*), 2) AS DECIMAL(5,2)) AS pct
        FROM tv WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY vendor_id),
rate AS (SELECT vendor_id, CAST(round(avg(cpk), 4) AS DECIMAL(12,4)) AS cost_per_km FROM (
  SELECT v.vendor_id,
         CASE WHEN km > 0.1 THEN CAST((2 * CAST(amount * 100 AS HUGEINT) * 100000 + CAST(km * 1000 AS HUGEINT))
                                     // (2 * CAST(km * 1000 AS HUGEINT)) AS DECIMAL(20,0)) / 10000 END AS cpk
  FROM (SELECT lower(trim(vendor)) AS norm, {_dec('trip_cost', 12, 2)} AS amount,
               {_dec('total_trip_km', 10, 3)} AS km FROM bill_feed) b
  JOIN vd v ON v.norm_name = b.norm WHERE b.amount >= 0) WHERE cpk IS NOT NULL GROUP BY vendor_id)
SELECT v.vendor_id, v.name, v.org_id, s.pct AS sla_target_pct, r.cost_per_km
FROM vd v LEFT JOIN sla s USING (vendor_id) LEFT JOIN rate r USING (vendor_id)
"""

REFERENCE_SQL.update({
    "driver_dim": DRIVER_DIM_SQL,
    "team_hierarchy": TEAM_HIERARCHY_SQL,
    "commute_fact": COMMUTE_FACT_SQL,
    "incident_fact": INCIDENT_FACT_SQL,
    "emission_fact": EMISSION_FACT_SQL,
    "vendor_observed_stats": VENDOR_OBSERVED_STATS_SQL,
})


# Every trip export row typed; bad values become NULL.
TYPE_TRIP_FEED_SQL = f"""
SELECT business_unit AS org_id, {_txt('office')} AS office, {_txt('product_type')} AS product_type,
       {_int('trip_id')} AS trip_id, CAST(try_strptime(trim(trip_date), {_LONG_DATE}) AS DATE) AS trip_date,
       {_txt('trip_direction')} AS trip_direction, {_txt('vendor_id')} AS vendor_name,
       {_epoch('planned_start_epoch')} AS scheduled_departure, {_epoch('planned_end_epoch')} AS scheduled_arrival,
       {_epoch('actual_start_epoch')} AS actual_departure, {_epoch('actual_end_epoch')} AS actual_arrival,
       {_dec('planned_km', 10, 3)} AS planned_km, {_dec('traveled_km', 10, 3)} AS traveled_km,
       {_dec('delay_minutes', 10, 2)} AS delay_minutes, {_bool('actual_escort')} AS actual_escort,
       {_bool('is_driver_nc')} AS is_driver_nc, {_bool('is_cab_nc')} AS is_cab_nc,
       {_int('actualemployee_cnt', 'INTEGER')} AS passenger_count, {_txt('source_month')} AS source_month
FROM trip_feed
"""

# Every rider-leg export row typed; bad values become NULL.
TYPE_RIDER_FEED_SQL = f"""
SELECT business_unit AS org_id, {_txt('office')} AS office, {_txt('product_type')} AS product_type,
       CASE WHEN regexp_matches(trim(trip_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(trim(trip_date) AS DATE) END AS trip_date,
       {_int('trip_id')} AS trip_id, {_int('stwid')} AS stwid, {_epoch('planned_pickup_epoch')} AS planned_pickup,
       {_epoch('planned_drop_epoch')} AS planned_drop, {_epoch('actual_pickup_epoch')} AS actual_pickup,
       {_epoch('actual_drop_epoch')} AS actual_drop, {_dec('planned_km', 10, 3)} AS planned_km,
       {_dec('traveled_km', 10, 3)} AS traveled_km, {_txt('signintype')} AS signintype, {_txt('gender')} AS gender,
       {_txt('emp_role')} AS emp_role, {_txt('boarding_status')} AS boarding_status, {_bool('is_no_show')} AS is_no_show
FROM rider_feed
"""

# Rider ratings typed; riders that are not known employees become NULL.
FEEDBACK_FACT_SQL = f"""
WITH emps AS (SELECT DISTINCT {_int('stwid')} AS id FROM rider_feed),
known AS (SELECT id FROM emps WHERE id IS NOT NULL AND id <> 0)
SELECT business_unit AS org_id, {_int('trip_id')} AS trip_id,
       CASE WHEN {_int('stwid')} IN (SELECT id FROM known) THEN {_int('stwid')} END AS employee_id,
       {_txt('trip_type')} AS trip_type, try_strptime(trim(trip_date), '%B %-d, %Y, %-I:%M %p') AS trip_date,
       {_int('route_rating', 'SMALLINT')} AS route_rating, {_int('driver_rating', 'SMALLINT')} AS driver_rating,
       {_int('cab_rating', 'SMALLINT')} AS cab_rating, {_int('safety_rating', 'SMALLINT')} AS safety_rating,
       {_int('marshal_rating', 'SMALLINT')} AS marshal_rating,
       try_strptime(trim(creation_time), '%B %-d, %Y, %-I:%M %p') AS creation_time
FROM rating_feed
"""

# Windowed trips arriving more than a day from midnight of their trip date.
FLAG_IMPLAUSIBLE_TIMES_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT t.org_id, CAST(t.trip_id AS VARCHAR) AS source_pk, 'malformed_timestamp' AS issue_type, 'medium' AS severity
FROM trip t JOIN anchor a USING (org_id)
WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY
  AND (abs(epoch_us(t.scheduled_arrival) - epoch_us(CAST(t.trip_date AS TIMESTAMP))) > 86400000000
       OR abs(epoch_us(t.actual_arrival) - epoch_us(CAST(t.trip_date AS TIMESTAMP))) > 86400000000)
"""

# Route-days in the detector window with more than one completed trip.
FLAG_DUPLICATE_ROUTE_DAYS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE}
SELECT t.org_id, t.route_id, t.trip_date, count(*) AS trip_count,
       string_agg(CAST(t.trip_id AS VARCHAR), ',' ORDER BY t.trip_id) AS source_pk,
       'duplicate_row' AS issue_type, 'low' AS severity
FROM tripk t JOIN anchor a USING (org_id)
WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY AND t.status = 'completed' AND t.route_id IS NOT NULL
GROUP BY t.org_id, t.route_id, t.trip_date HAVING count(*) > 1
"""

# Windowed trips whose passenger count is below 0 or above 100.
FLAG_PASSENGER_RANGE_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT t.org_id, CAST(t.trip_id AS VARCHAR) AS source_pk, coalesce(t.passenger_count, 0) AS passenger_count,
       'out_of_range_value' AS issue_type, 'low' AS severity
FROM trip t JOIN anchor a USING (org_id)
WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY AND (coalesce(t.passenger_count, 0) < 0 OR t.passenger_count > 100)
"""

# Per tenant: trip anchor, detector start and the 7-day KPI windows.
ANALYSIS_WINDOWS_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT org_id, anchor,
       CAST(anchor - INTERVAL 7 DAY AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND AS detector_start,
       CAST(anchor - INTERVAL 7 DAY AS DATE) AS kpi_since, anchor AS kpi_until,
       CAST(anchor - INTERVAL 14 DAY AS DATE) AS prev_since
FROM anchor
"""

# Vendors whose recent cost per km diverges from their stored rate or from peer vendors.
COST_DIVERGENCE_SQL = f"""
WITH c AS (SELECT * FROM ({COST_FACT_SQL})),
stored AS (SELECT vendor_id, cost_per_km::DOUBLE AS stored FROM ({VENDOR_OBSERVED_STATS_SQL})),
{_TRIP_FACT_CTE},
d AS ({_rule('cost_divergence', 'divergence_pct', 0.20, 'd')}),
per AS (
  SELECT c.org_id, c.vendor_id, count(*) AS sample_count, avg(c.cost_per_km::DOUBLE) AS observed_cost_per_km
  FROM c JOIN anchor a USING (org_id)
  WHERE c.cost_date >= a.anchor - INTERVAL 7 DAY AND c.cost_per_km IS NOT NULL AND c.vendor_id IS NOT NULL
  GROUP BY c.org_id, c.vendor_id HAVING count(*) >= 3),
peers AS (
  SELECT *, (sum(observed_cost_per_km) OVER (PARTITION BY org_id) - observed_cost_per_km)
            / nullif(count(*) OVER (PARTITION BY org_id) - 1, 0) AS peer FROM per),
gaps AS (
  SELECT p.*, s.stored,
         CASE WHEN s.stored <> 0 THEN abs(observed_cost_per_km - s.stored) / s.stored END AS gap_stored,
         CASE WHEN p.peer <> 0 THEN abs(observed_cost_per_km - p.peer) / p.peer END AS gap_peer
  FROM peers p LEFT JOIN stored s USING (vendor_id))
SELECT g.org_id, g.vendor_id, g.sample_count, g.observed_cost_per_km, g.gap_stored, g.gap_peer,
       CASE WHEN greatest(g.gap_stored, g.gap_peer) >= 0.5 THEN 'critical'
            WHEN greatest(g.gap_stored, g.gap_peer) >= 0.3 THEN 'high' ELSE 'medium' END AS severity
FROM gaps g JOIN d USING (org_id) WHERE greatest(g.gap_stored, g.gap_peer) >= d.d
"""

REFERENCE_SQL.update({
    "type_trip_feed": TYPE_TRIP_FEED_SQL,
    "type_rider_feed": TYPE_RIDER_FEED_SQL,
    "feedback_fact": FEEDBACK_FACT_SQL,
    "flag_implausible_times": FLAG_IMPLAUSIBLE_TIMES_SQL,
    "flag_duplicate_route_days": FLAG_DUPLICATE_ROUTE_DAYS_SQL,
    "flag_passenger_range": FLAG_PASSENGER_RANGE_SQL,
    "analysis_windows": ANALYSIS_WINDOWS_SQL,
    "cost_divergence": COST_DIVERGENCE_SQL,
})


# Per tenant and persona, the first 50 sorted values a user may scope alerts to.
SCOPE_OPTIONS_SQL = f"""
WITH vd AS ({VENDOR_DIM_SQL}), rd AS ({ROUTE_DIM_SQL}), th AS ({TEAM_HIERARCHY_SQL}),
vals AS (
  SELECT DISTINCT * FROM (
    SELECT org_id, 'transport_manager' AS persona, 'vendor' AS kind, name AS value FROM vd
    UNION ALL SELECT org_id, 'transport_manager', 'route', route_code FROM rd
    UNION ALL SELECT org_id, 'line_manager', 'team', CAST(team_id AS VARCHAR) FROM th WHERE is_synthetic_manager
    UNION ALL SELECT org_id, 'transport_head', 'vendor', name FROM vd) WHERE value IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY org_id, persona, kind ORDER BY value) AS INTEGER) AS rank FROM vals)
WHERE rank <= 50
"""

# Unescorted or critical panic incidents of the latest week with acknowledgement timing.
ACTIVE_PANIC_ALERTS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_INCIDENTS_CTE}
SELECT i.org_id, i.incident_id, i.incident_type, i.occurred_at, 'critical' AS severity,
       CASE WHEN i.acknowledge_time IS NOT NULL
            THEN CAST(floor((epoch_us(i.acknowledge_time) - epoch_us(i.occurred_at)) / 1000000) AS BIGINT) END
         AS ack_seconds,
       CASE WHEN i.acknowledge_time IS NULL
            THEN CAST(floor((epoch_us(CAST({_NOTICE_CLOCK} AS TIMESTAMP)) - epoch_us(i.occurred_at)) / 60000000)
                      AS BIGINT) END AS minutes_unacknowledged
FROM inc i JOIN anchor a USING (org_id)
WHERE i.occurred_at >= CAST(a.anchor - INTERVAL 7 DAY AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND
  AND i.status = 'open'
  AND (i.severity = 'critical' OR i.incident_type IN ('PANIC_MOBILE', 'PANIC_DEVICE', 'PANIC_FIXED_DEVICE',
                                                     'WOMAN_TRAVELLING_ALONE'))
"""

# Completed windowed trips without arrival, employees without email and every driver (no license data).
FLAG_REQUIRED_FIELDS_SQL = f"""
WITH {_TRIP_FACT_CTE}, {_KEYS_CTE}, dd AS ({DRIVER_DIM_SQL})
SELECT t.org_id, 'trip' AS source_table, CAST(t.trip_id AS VARCHAR) AS source_pk,
       'null_required_field' AS issue_type, 'medium' AS severity
FROM trip t JOIN anchor a USING (org_id)
WHERE t.trip_date >= a.anchor - INTERVAL 7 DAY AND t.status = 'completed' AND t.actual_arrival IS NULL
UNION ALL
SELECT dd.org_id, 'driver', CAST(d.driver_id AS VARCHAR), 'null_required_field', 'medium'
FROM dd JOIN driver_ids d USING (vendor_id, plate)
"""

# Benchmark rows after a load: defaults for loaded tenants, other tenants' rows unchanged.
DEFAULT_TARGETS_SQL = f"""
WITH {_TRIP_FACT_CTE}
SELECT org_id, metric_name, target_value, threshold_value, effective_from FROM metric_targets
WHERE org_id NOT IN (SELECT org_id FROM anchor)
UNION ALL
SELECT a.org_id, d.metric_name, CAST(d.t AS DECIMAL(10,3)), CAST(d.h AS DECIMAL(10,3)), current_date
FROM anchor a, (VALUES ('cost_efficiency_inr_per_passenger_km', 15, 18), ('sla_timeliness_pct', 95, 92),
                       ('carbon_gco2_per_passenger_km', 82, 82)) d(metric_name, t, h)
"""

# Overdue open notifications copied one persona up.
ESCALATE_OVERDUE_SQL = f"""
WITH n AS (
  SELECT n.*, CASE n.severity WHEN 'critical' THEN coalesce(s.escalation_after_hours_critical, 1.0)
                              WHEN 'warning' THEN coalesce(s.escalation_after_hours_high, 4.0) END AS hrs,
         CASE n.persona WHEN 'line_manager' THEN 'transport_manager' WHEN 'transport_manager' THEN 'transport_head' END
           AS up
  FROM notices n LEFT JOIN gate_settings s USING (org_id))
SELECT id AS source_id, org_id, up AS persona, scope, severity,
       up || ':' || scope || ':escalated-' || CAST(id AS VARCHAR) AS thread_id, 'open' AS status
FROM n WHERE status = 'open' AND escalated_at IS NULL AND hrs IS NOT NULL AND up IS NOT NULL
  AND epoch_us(created_at) < epoch_us({_NOTICE_CLOCK}) - CAST(hrs * 3600000000 AS BIGINT)
"""

REFERENCE_SQL.update({
    "scope_options": SCOPE_OPTIONS_SQL,
    "active_panic_alerts": ACTIVE_PANIC_ALERTS_SQL,
    "flag_required_fields": FLAG_REQUIRED_FIELDS_SQL,
    "default_targets": DEFAULT_TARGETS_SQL,
    "escalate_overdue": ESCALATE_OVERDUE_SQL,
})


_LEAK_CTE = f"""c AS (SELECT * FROM ({COST_FACT_SQL})),
{_TRIP_FACT_CTE},
vd AS ({VENDOR_DIM_SQL}),
cd AS (SELECT org_id, cost_date, count(*) AS n FROM c GROUP BY ALL),
canc AS (SELECT org_id, coalesce(max(cost_date) FILTER (WHERE n >= 20), max(cost_date)) AS a FROM cd GROUP BY ALL),
win AS (
  SELECT c.*, t.traveled_km::DOUBLE AS km FROM c JOIN canc USING (org_id) JOIN trip t ON t.trip_id = c.trip_id
  WHERE c.cost_date > canc.a - INTERVAL 186 DAY AND c.cost_date <= canc.a),
lbills AS (SELECT * FROM win WHERE slab_name IS NOT NULL AND amount IS NOT NULL AND km > 0),
lmed AS (SELECT org_id, slab_name, quantile_cont(km, 0.5) AS median_km FROM lbills GROUP BY ALL HAVING count(*) >= 30),
lbands AS (
  SELECT *, coalesce((lag(median_km) OVER w + median_km) / 2, 0.0) AS lo_km,
         coalesce((lead(median_km) OVER w + median_km) / 2, median_km * 2 + 1000) AS hi_km
  FROM lmed WINDOW w AS (PARTITION BY org_id ORDER BY median_km, slab_name)),
lpriced AS (
  SELECT n.*, (SELECT CASE WHEN count(*) >= 30 THEN avg(b.amount::DOUBLE) END FROM lbills b
               WHERE b.org_id = n.org_id AND b.slab_name = n.slab_name AND b.km >= n.lo_km AND b.km < n.hi_km) AS exp
  FROM lbands n),
over AS (
  SELECT b.org_id, date_trunc('month', b.cost_date)::DATE AS month, coalesce(vd.name, 'Unattributed') AS vendor,
         greatest(b.amount::DOUBLE - p.exp, 0.0) AS overbilled
  FROM lbills b JOIN lpriced p ON p.org_id = b.org_id AND b.km >= p.lo_km AND b.km < p.hi_km
  LEFT JOIN vd ON vd.vendor_id = b.vendor_id
  WHERE p.exp IS NOT NULL AND b.slab_name <> p.slab_name),
totals AS (SELECT org_id, vendor, sum(overbilled) AS total FROM over GROUP BY ALL)"""

# Monthly overbilling over about six months: the top four vendors zero-filled, the rest grouped.
BILLING_LEAKAGE_BY_MONTH_SQL = f"""
WITH {_LEAK_CTE},
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY total DESC, vendor) AS k
                       FROM totals) WHERE k <= 4),
months AS (SELECT DISTINCT org_id, date_trunc('month', cost_date)::DATE AS month FROM win),
monthly AS (SELECT org_id, month, vendor, sum(overbilled) AS amt FROM over GROUP BY ALL)
SELECT m.org_id, m.month, t.vendor, round(coalesce(mo.amt, 0.0), 2) AS overbilled
FROM months m JOIN top t USING (org_id) LEFT JOIN monthly mo USING (org_id, month, vendor)
UNION ALL
SELECT mo.org_id, mo.month, 'Other vendors', round(sum(mo.amt), 2)
FROM monthly mo WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.org_id = mo.org_id AND t.vendor = mo.vendor)
GROUP BY mo.org_id, mo.month HAVING sum(mo.amt) > 0.01
"""

# Top three vendors by overbilling in the leakage window with their share of the tenant's total.
BILLING_CONTRIBUTORS_SQL = f"""
WITH {_LEAK_CTE},
ranked AS (SELECT *, sum(total) OVER (PARTITION BY org_id) AS org_total,
                  row_number() OVER (PARTITION BY org_id ORDER BY total DESC, vendor) AS k FROM totals)
SELECT org_id, vendor, round(total, 2) AS amount, round(100.0 * total / org_total, 1) AS share_pct,
       CAST(k AS INTEGER) AS rank
FROM ranked WHERE total > 0 AND k <= 3
"""

REFERENCE_SQL.update({
    "billing_leakage_by_month": BILLING_LEAKAGE_BY_MONTH_SQL,
    "billing_contributors": BILLING_CONTRIBUTORS_SQL,
})


# The twelve standard per-tenant totals.
ENTITY_TOTALS_SQL = f"""
WITH {_TRIP_FACT_CTE},
att AS ({ATTENDANCE_FACT_SQL}),
cf AS ({COST_FACT_SQL}),
ef AS ({EMISSION_FACT_SQL}),
fb AS ({FEEDBACK_FACT_SQL}),
inc AS ({INCIDENT_FACT_SQL}),
vd AS ({VENDOR_DIM_SQL}),
cm AS ({COMMUTE_FACT_SQL}),
rd AS ({ROUTE_DIM_SQL}),
ed AS ({EMPLOYEE_DIM_SQL}),
dd AS ({DRIVER_DIM_SQL}),
th AS ({TEAM_HIERARCHY_SQL}),
vals AS (
  SELECT org_id, 'avg_delay_minutes' AS metric, avg(delay) AS value FROM trip
  WHERE status = 'completed' AND scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY org_id
  UNION ALL SELECT org_id, 'total_cost', sum(amount)::DOUBLE FROM cf GROUP BY org_id
  UNION ALL SELECT org_id, 'total_co2_kg', sum(co2_grams)::DOUBLE / 1000 FROM ef GROUP BY org_id
  UNION ALL SELECT org_id, 'avg_driver_rating', avg(driver_rating) FROM fb GROUP BY org_id
  UNION ALL SELECT org_id, 'incidents', count(*) FROM inc GROUP BY org_id
  UNION ALL SELECT org_id, 'vendors', count(*) FROM vd GROUP BY org_id
  UNION ALL SELECT org_id, 'no_shows', count(*) FILTER (WHERE is_no_show) FROM cm GROUP BY org_id
  UNION ALL SELECT org_id, 'late_marks', count(*) FILTER (WHERE status = 'late') FROM att GROUP BY org_id
  UNION ALL SELECT org_id, 'routes', count(*) FROM rd GROUP BY org_id
  UNION ALL SELECT org_id, 'employees', count(*) FROM ed GROUP BY org_id
  UNION ALL SELECT org_id, 'drivers', count(*) FROM dd GROUP BY org_id
  UNION ALL SELECT org_id, 'teams', count(*) FROM th WHERE is_synthetic_manager GROUP BY org_id),
orgs AS (SELECT DISTINCT org_id FROM vals WHERE org_id IS NOT NULL),
metrics AS (SELECT * FROM (VALUES ('avg_delay_minutes'), ('total_cost'), ('total_co2_kg'), ('avg_driver_rating'),
                                  ('incidents'), ('vendors'), ('no_shows'), ('late_marks'), ('routes'), ('employees'),
                                  ('drivers'), ('teams')) m(metric))
SELECT o.org_id, m.metric,
       CASE WHEN m.metric IN ('avg_delay_minutes', 'avg_driver_rating') THEN v.value
            ELSE coalesce(v.value, 0.0) END AS value
FROM orgs o, metrics m LEFT JOIN vals v ON v.org_id = o.org_id AND v.metric = m.metric
"""

# Cost and carbon signal values compared with the tenant's latest benchmark.
BENCHMARK_VERDICT_SQL = f"""
WITH cdv AS ({COST_DIVERGENCE_SQL}), eot AS ({EMISSIONS_OVER_TARGET_SQL}),
vals AS (
  SELECT org_id, 'cost_divergence' AS signal_type, vendor_id AS entity_id, observed_cost_per_km AS value,
         'cost_efficiency_inr_per_passenger_km' AS metric_name FROM cdv
  UNION ALL
  SELECT org_id, 'emissions_over_target', route_id, avg_co2_per_passenger_km, 'carbon_gco2_per_passenger_km' FROM eot),
lb AS (SELECT org_id, metric_name, target_value::DOUBLE AS target, threshold_value::DOUBLE AS threshold FROM (
         SELECT *, row_number() OVER (PARTITION BY org_id, metric_name ORDER BY effective_from DESC, id DESC) AS k
         FROM metric_targets) WHERE k = 1),
j AS (SELECT v.*, lb.target, CASE WHEN lb.threshold IS NULL OR lb.threshold = lb.target THEN abs(lb.target) * 0.05
                                  ELSE abs(lb.threshold - lb.target) END AS tol
      FROM vals v LEFT JOIN lb USING (org_id, metric_name))
SELECT org_id, signal_type, entity_id, value, target,
       CASE WHEN target IS NULL THEN NULL WHEN value > target + tol THEN 'above_target'
            WHEN value < target - tol THEN 'below_target' ELSE 'within_range' END AS verdict,
       100.0 * (value - target) / target AS gap_pct
FROM j
"""

REFERENCE_SQL.update({
    "entity_totals": ENTITY_TOTALS_SQL,
    "benchmark_verdict": BENCHMARK_VERDICT_SQL,
})


# The load-time ledger: every flag raised on the five raw feeds.
REPLACE_QUALITY_FLAGS_SQL = f"""
SELECT * FROM ({FLAG_UNPARSEABLE_TRIPS_SQL})
UNION ALL SELECT org_id, 'ride_data_trip', source_pk, issue_type, severity FROM ({FLAG_TRIP_ID_COLLISIONS_SQL})
UNION ALL SELECT * FROM ({FLAG_NEGATIVE_DISTANCE_SQL})
UNION ALL SELECT * FROM ({FLAG_ORPHANS_SQL})
UNION ALL SELECT * FROM ({FLAG_DIRTY_SEVERITY_SQL})
UNION ALL SELECT * FROM ({FLAG_BILL_RANGES_SQL})
"""

# Row counts of the twelve warehouse tables and flag counts per source feed and issue type.
LOAD_AUDIT_SQL = f"""
SELECT 'table' AS kind, 'vendor' AS name, CAST(NULL AS VARCHAR) AS issue_type, count(*) AS row_count
FROM ({VENDOR_DIM_SQL})
UNION ALL SELECT 'table', 'route', NULL, count(*) FROM ({ROUTE_DIM_SQL})
UNION ALL SELECT 'table', 'driver', NULL, count(*) FROM ({DRIVER_DIM_SQL})
UNION ALL SELECT 'table', 'team', NULL, count(*) FROM ({TEAM_HIERARCHY_SQL}) WHERE is_synthetic_manager
UNION ALL SELECT 'table', 'employee', NULL, count(*) FROM ({TEAM_HIERARCHY_SQL})
UNION ALL SELECT 'table', 'trip', NULL, count(*) FROM ({TRIP_FACT_SQL})
UNION ALL SELECT 'table', 'commute', NULL, count(*) FROM ({COMMUTE_FACT_SQL})
UNION ALL SELECT 'table', 'attendance', NULL, count(*) FROM ({ATTENDANCE_FACT_SQL})
UNION ALL SELECT 'table', 'incident', NULL, count(*) FROM ({INCIDENT_FACT_SQL})
UNION ALL SELECT 'table', 'cost', NULL, count(*) FROM ({COST_FACT_SQL})
UNION ALL SELECT 'table', 'emission', NULL, count(*) FROM ({EMISSION_FACT_SQL})
UNION ALL SELECT 'table', 'feedback', NULL, count(*) FROM ({FEEDBACK_FACT_SQL})
UNION ALL SELECT 'flags', source_table, issue_type, count(*) FROM ({REPLACE_QUALITY_FLAGS_SQL}) GROUP BY ALL
"""

# The runtime checks of the latest window, tagged with the default run id.
RUNTIME_QUALITY_SCAN_SQL = f"""
SELECT 'latest-window' AS run_id, * FROM (
  SELECT * FROM ({FLAG_REQUIRED_FIELDS_SQL})
  UNION ALL SELECT org_id, 'trip', source_pk, issue_type, severity FROM ({FLAG_IMPLAUSIBLE_TIMES_SQL})
  UNION ALL SELECT org_id, 'trip', source_pk, issue_type, severity FROM ({FLAG_DUPLICATE_ROUTE_DAYS_SQL})
  UNION ALL SELECT org_id, 'trip', source_pk, issue_type, severity FROM ({FLAG_PASSENGER_RANGE_SQL}))
"""

REFERENCE_SQL.update({
    "replace_quality_flags": REPLACE_QUALITY_FLAGS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "runtime_quality_scan": RUNTIME_QUALITY_SCAN_SQL,
})


# Every detector's findings routed to personas with scope and thread key.
_SIGNALS_CTE = f"""vd AS ({VENDOR_DIM_SQL}), rd AS ({ROUTE_DIM_SQL}),
sig AS (
  SELECT org_id, 'delay_breach' AS signal_type, 'route' AS entity_type, CAST(route_id AS VARCHAR) AS entity_id,
         NULL AS variant, severity, route_code, NULL AS vendor_name, NULL AS team_id FROM ({DELAY_BREACH_SQL})
  UNION ALL SELECT org_id, 'incident', 'incident', incident_id, NULL, severity, route_code, NULL, NULL
  FROM ({OPEN_INCIDENTS_SQL})
  UNION ALL SELECT c.org_id, 'cost_divergence', 'vendor', CAST(c.vendor_id AS VARCHAR), NULL, c.severity, NULL, vd.name,
                   NULL FROM ({COST_DIVERGENCE_SQL}) c LEFT JOIN vd USING (vendor_id)
  UNION ALL SELECT e.org_id, 'emissions_over_target', 'route', CAST(e.route_id AS VARCHAR), NULL, e.severity,
                   rd.route_code, NULL, NULL FROM ({EMISSIONS_OVER_TARGET_SQL}) e LEFT JOIN rd USING (route_id)
  UNION ALL SELECT org_id, signal_type, 'employee', CAST(employee_id AS VARCHAR), NULL, severity, NULL, NULL, team_id
  FROM ({ATTENDANCE_CORRELATION_SQL})
  UNION ALL SELECT org_id, 'escort_compliance_violation', 'trip', CAST(trip_id AS VARCHAR), NULL, severity, NULL, NULL,
                   NULL FROM ({ESCORT_VIOLATIONS_SQL})
  UNION ALL SELECT org_id, 'escort_compliance_violation', 'incident', incident_id, NULL, severity, NULL, NULL, NULL
  FROM ({ACTIVE_PANIC_ALERTS_SQL})
  UNION ALL SELECT b.org_id, 'billing_discrepancy', 'vendor', CAST(b.vendor_id AS VARCHAR), NULL, b.severity, NULL,
                   vd.name, NULL FROM ({BILLING_DISCREPANCY_SQL}) b LEFT JOIN vd USING (vendor_id)
  UNION ALL SELECT p.org_id, 'performance_variability', CASE WHEN p.kind = 'cost' THEN 'vendor' ELSE 'route' END,
                   CAST(p.entity_id AS VARCHAR), p.kind, p.severity,
                   CASE WHEN p.kind <> 'cost' THEN rd.route_code END, CASE WHEN p.kind = 'cost' THEN vd.name END, NULL
  FROM ({PERFORMANCE_VARIABILITY_SQL}) p LEFT JOIN rd ON rd.route_id = p.entity_id
  LEFT JOIN vd ON vd.vendor_id = p.entity_id)"""

ROUTE_SIGNALS_SQL = f"""
WITH {_SIGNALS_CTE},
personas AS (
  SELECT * FROM (VALUES ('delay_breach', 'transport_manager'), ('incident', 'transport_manager'),
                        ('escort_compliance_violation', 'transport_manager'),
                        ('performance_variability', 'transport_manager'), ('emissions_over_target', 'transport_head'),
                        ('billing_discrepancy', 'transport_head'), ('cost_divergence', 'transport_manager'),
                        ('cost_divergence', 'transport_head'),
                        ('attendance_correlated_with_transport', 'line_manager'),
                        ('attendance_unrelated_late', 'line_manager')) p(signal_type, persona)),
routed AS (
  SELECT s.*, p.persona,
         coalesce('route:' || s.route_code, 'vendor:' || s.vendor_name, 'team:' || CAST(s.team_id AS VARCHAR),
                  s.entity_type || ':' || s.entity_id) AS scope
  FROM sig s JOIN personas p USING (signal_type))
SELECT org_id, persona, signal_type, entity_id, variant, scope,
       persona || ':' || scope || ':' || signal_type || '-' || entity_id AS thread_id, severity
FROM routed
"""

# Routed signals whose tenant and thread never had a notification.
NEW_SIGNALS_SQL = f"""
SELECT * FROM ({ROUTE_SIGNALS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM notices n WHERE n.org_id = r.org_id AND n.thread_id = r.thread_id)
"""

# Typed change events from parseable insert notifications.
STREAM_CHANGE_EVENTS_SQL = """
SELECT event_seq, json_extract_string(payload, '$.event') AS event, json_extract_string(payload, '$.table') AS table_name,
       json_extract_string(payload, '$.id') AS entity_id, received_at
FROM change_events
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_extract_string(payload, '$.event') IS NOT NULL
  AND json_extract_string(payload, '$.table') IN ('trip', 'incident', 'cost', 'emission')
  AND json_extract_string(payload, '$.id') IS NOT NULL
"""

# Per-persona notification events, each once.
STREAM_ALERT_FEED_SQL = """
SELECT id AS notice_id,
       CASE WHEN thread_id LIKE '%:incident-%' OR thread_id LIKE '%:escort_compliance_violation-%'
            THEN 'needs_intervention' ELSE 'created' END AS event,
       org_id, persona, created_at AS event_time
FROM notices
WHERE thread_id LIKE '%:incident-%' OR thread_id LIKE '%:escort_compliance_violation-%' OR scheduled_for IS NULL
UNION ALL
SELECT v.notice_id, v.event, n.org_id, n.persona, v.acted_at
FROM (SELECT notice_id, CASE verdict WHEN 'approve' THEN 'dispatched' ELSE 'rejected' END AS event,
             arg_min(acted_at, (acted_at, verdict_id)) AS acted_at
      FROM notice_verdicts WHERE verdict IN ('approve', 'reject') GROUP BY notice_id, verdict) v
JOIN notices n ON n.id = v.notice_id
"""

REFERENCE_SQL.update({
    "route_signals": ROUTE_SIGNALS_SQL,
    "new_signals": NEW_SIGNALS_SQL,
})
STREAM_REFERENCE_SQL = {
    "stream_change_events": STREAM_CHANGE_EVENTS_SQL,
    "stream_alert_feed": STREAM_ALERT_FEED_SQL,
}


# Notifications after upserting the logged dispatching decisions as alerts.
MERGE_NOTIFICATIONS_SQL = """
WITH a AS (
  SELECT *, signal_type IN ('incident', 'escort_compliance_violation') OR severity = 'critical' AS safety,
         replace(signal_type, '_', ' ') AS words
  FROM gate_decisions WHERE action <> 'suppress'),
shaped AS (
  SELECT org_id, thread_id, persona, created_at, id,
         CASE WHEN safety THEN 'critical' WHEN severity = 'critical' THEN 'critical'
              WHEN severity IN ('high', 'medium') THEN 'warning' ELSE 'info' END AS severity,
         CASE WHEN safety THEN 'needs_intervention' ELSE 'open' END AS status,
         substr(upper(substr(words, 1, 1)) || substr(words, 2) || ' on ' || scope, 1, 120) AS title
  FROM a),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY org_id, thread_id ORDER BY created_at DESC, id DESC) k
                        FROM shaped) WHERE k = 1)
SELECT coalesce(n.org_id, l.org_id) AS org_id, coalesce(n.thread_id, l.thread_id) AS thread_id,
       coalesce(n.persona, l.persona) AS persona,
       CASE WHEN l.org_id IS NOT NULL THEN l.severity ELSE n.severity END AS severity,
       CASE WHEN l.org_id IS NOT NULL THEN l.status ELSE n.status END AS status,
       CASE WHEN l.org_id IS NOT NULL THEN l.title ELSE n.title END AS title,
       coalesce(n.created_at, l.created_at) AS created_at,
       CASE WHEN l.org_id IS NOT NULL THEN l.created_at ELSE n.updated_at END AS updated_at
FROM notices n FULL OUTER JOIN last l ON l.org_id = n.org_id AND l.thread_id = n.thread_id
"""

REFERENCE_SQL["merge_notifications"] = MERGE_NOTIFICATIONS_SQL


# One data-quality signal per tenant from the runtime checks.
QUALITY_SIGNAL_SQL = f"""
WITH flags AS ({RUNTIME_QUALITY_SCAN_SQL}),
per AS (SELECT org_id, issue_type, count(*) AS n,
               max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END) AS r
        FROM flags GROUP BY org_id, issue_type)
SELECT org_id, 'data_quality_issue' AS signal_type, 'data_quality' AS entity_type, sum(n) AS total_flags,
       map_from_entries(list((issue_type, n))) AS counts_by_type,
       ['low', 'medium', 'high'][max(r)] AS severity
FROM per GROUP BY org_id
"""

_DEFAULT_PARAMS = [
    ("delay_breach", "delay_threshold_minutes", 15), ("cost_divergence", "divergence_pct", 0.20),
    ("emissions_over_target", "min_ratio_over_baseline", 1.05),
    ("escort_compliance_violation", "violation_limit", 50), ("escort_compliance_violation", "night_window_start_hour", 21),
    ("escort_compliance_violation", "night_window_end_hour", 6),
    ("escort_compliance_violation", "drop_delay_critical_minutes", 15),
    ("billing_discrepancy", "min_slab_sample", 20), ("billing_discrepancy", "min_discrepancy_inr", 500),
    ("performance_variability", "cv_threshold_pct", 20), ("performance_variability", "min_sample_size", 15),
    ("performance_variability", "variability_minutes_floor", 10),
] + [(t, k, v) for t in ("attendance_correlated_with_transport", "attendance_unrelated_late")
     for k, v in (("delay_threshold_minutes", 15), ("min_late_samples", 3), ("signal_limit", 25),
                  ("transport_correlation_ratio", 0.6), ("unrelated_correlation_ratio", 0.15))]
_DEFAULTS_VALUES = ", ".join(f"('{t}', '{k}', {float(v)})" for t, k, v in _DEFAULT_PARAMS)
_TYPES_VALUES = ", ".join(f"('{t}')" for t in [
    "delay_breach", "incident", "cost_divergence", "emissions_over_target", "attendance_correlated_with_transport",
    "attendance_unrelated_late", "escort_compliance_violation", "billing_discrepancy", "performance_variability"])

# Per tenant and detector type: resolved parameters, gate mode, cadence and the main gate settings.
EFFECTIVE_RULES_SQL = f"""
WITH {_TRIP_FACT_CTE},
types AS (SELECT * FROM (VALUES {_TYPES_VALUES}) t(signal_type)),
defaults AS (SELECT * FROM (VALUES {_DEFAULTS_VALUES}) d(signal_type, k, v)),
grid AS (
  SELECT a.org_id, t.signal_type,
         CASE WHEN t.signal_type = 'attendance_unrelated_late' THEN 'attendance_correlated_with_transport'
              ELSE t.signal_type END AS param_type
  FROM anchor a, types t),
src AS (
  SELECT g.*, p.params AS stored, own.gate_mode, own.notification_cadence
  FROM grid g LEFT JOIN signal_rules p ON p.org_id = g.org_id AND p.signal_type = g.param_type
  LEFT JOIN signal_rules own ON own.org_id = g.org_id AND own.signal_type = g.signal_type),
params AS (
  SELECT s.org_id, s.signal_type,
         map_from_entries(list((d.k, coalesce(TRY_CAST(json_extract_string(s.stored, '$.' || d.k) AS DOUBLE), d.v)))
                          FILTER (WHERE d.k IS NOT NULL)) AS params
  FROM src s LEFT JOIN defaults d ON d.signal_type = s.signal_type GROUP BY s.org_id, s.signal_type)
SELECT s.org_id, s.signal_type, coalesce(p.params, MAP {{}}) AS params,
       CAST(TRY_CAST(json_extract_string(s.stored, '$.min_sample_size') AS DOUBLE) AS INTEGER) AS stored_min_sample_size,
       coalesce(s.gate_mode, 'auto') AS gate_mode, coalesce(s.notification_cadence, 'immediate') AS notification_cadence,
       coalesce(g.recurrence_window_hours, 24) AS recurrence_window_hours,
       coalesce(g.max_consecutive_suppressions, 5) AS max_consecutive_suppressions,
       coalesce(g.rule_only_margin_ratio::DOUBLE, 2.0) AS rule_only_margin_ratio
FROM src s JOIN params p USING (org_id, signal_type) LEFT JOIN gate_settings g ON g.org_id = s.org_id
"""

# Per tenant and persona, a digest of the latest 25 notifications.
DIGEST_SQL = """
WITH items AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY org_id, persona ORDER BY created_at DESC, id DESC) AS k
                 FROM notices) WHERE k <= 25),
conf AS (
  SELECT org_id, thread_id, arg_max(confidence::DOUBLE, (created_at, id)) AS confidence
  FROM gate_decisions GROUP BY org_id, thread_id),
j AS (SELECT i.*, c.confidence, coalesce(i.escalated_to_persona, 'none') AS target
      FROM items i LEFT JOIN conf c USING (org_id, thread_id)),
targets AS (SELECT org_id, persona, map_from_entries(list((target, n))) AS by_target
            FROM (SELECT org_id, persona, target, count(*) AS n FROM j GROUP BY ALL) GROUP BY org_id, persona)
SELECT org_id, persona, count(*) AS item_count, count(*) FILTER (WHERE status = 'needs_intervention') AS signoff_items,
       avg(confidence) AS mean_confidence, any_value(t.by_target) AS by_target,
       printf('%d recent alerts for %s, %d awaiting sign-off.', count(*), replace(persona, '_', ' '),
              count(*) FILTER (WHERE status = 'needs_intervention')) AS summary
FROM j JOIN targets t USING (org_id, persona) GROUP BY org_id, persona
"""

REFERENCE_SQL.update({
    "quality_signal": QUALITY_SIGNAL_SQL,
    "effective_rules": EFFECTIVE_RULES_SQL,
    "digest": DIGEST_SQL,
})


# Every detector for every tenant as one signal table, stamped with the latest logged decision time.
DETECTION_PASS_SQL = f"""
WITH {_SIGNALS_CTE}
SELECT org_id, signal_type, entity_type, entity_id, variant, severity,
       CAST((SELECT max(created_at) FROM gate_decisions) AS TIMESTAMP) AS detected_at FROM sig
UNION ALL
SELECT org_id, signal_type, entity_type, org_id, NULL, severity,
       CAST((SELECT max(created_at) FROM gate_decisions) AS TIMESTAMP) FROM ({QUALITY_SIGNAL_SQL})
"""

REFERENCE_SQL["detection_pass"] = DETECTION_PASS_SQL
