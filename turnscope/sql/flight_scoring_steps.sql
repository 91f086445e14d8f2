-- The scoring steps restated in plain SQL (DuckDB dialect) over the raw tables
-- flight_legs, booking_legs, ssr_remarks, bag_tags and airports. Each step is a
-- named subquery; a result statement appends its final SELECT to this chain.
WITH
clean AS (
  SELECT
    company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code,
    CASE WHEN regexp_matches(scheduled_departure_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(scheduled_departure_datetime_local, 'T', ' ') AS TIMESTAMP) END AS scheduled_departure_datetime_local,
    CASE WHEN regexp_matches(scheduled_arrival_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(scheduled_arrival_datetime_local, 'T', ' ') AS TIMESTAMP) END AS scheduled_arrival_datetime_local,
    CASE WHEN regexp_matches(actual_departure_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(actual_departure_datetime_local, 'T', ' ') AS TIMESTAMP) END AS actual_departure_datetime_local,
    CASE WHEN regexp_matches(actual_arrival_datetime_local, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(actual_arrival_datetime_local, 'T', ' ') AS TIMESTAMP) END AS actual_arrival_datetime_local,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(total_seats AS DOUBLE)) THEN TRY_CAST(total_seats AS DOUBLE) END, 0.0) AS total_seats,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(scheduled_ground_time_minutes AS DOUBLE)) THEN TRY_CAST(scheduled_ground_time_minutes AS DOUBLE) END, 0.0) AS scheduled_ground_time_minutes,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(actual_ground_time_minutes AS DOUBLE)) THEN TRY_CAST(actual_ground_time_minutes AS DOUBLE) END, 0.0) AS actual_ground_time_minutes,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(minimum_turn_minutes AS DOUBLE)) THEN TRY_CAST(minimum_turn_minutes AS DOUBLE) END, 0.0) AS minimum_turn_minutes
  FROM flight_legs
),
clean_flights AS (
  SELECT *, CAST(hour(scheduled_departure_datetime_local) AS INTEGER) AS sched_dep_hour FROM clean
),
conformed AS (
  SELECT
    record_locator, company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code,
    COALESCE(CAST(total_pax AS DOUBLE), 0.0) AS pax,
    COALESCE(CAST(lap_infant_count AS DOUBLE), 0.0) AS lap_children,
    0.0 AS basic_count,
    CASE WHEN upper(regexp_replace(is_basic_economy, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) IN ('Y', 'YES', 'T', 'TRUE', '1') THEN 1 ELSE 0 END AS basic_flag,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(is_child AS DOUBLE)) THEN TRY_CAST(is_child AS DOUBLE) END, 0.0) AS child_num,
    CASE WHEN upper(regexp_replace(is_child, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) IN ('Y', 'YES', 'T', 'TRUE', '1') THEN 1 ELSE 0 END AS child_flag,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(is_stroller_user AS DOUBLE)) THEN TRY_CAST(is_stroller_user AS DOUBLE) END, 0.0) AS stroller_num,
    CASE WHEN upper(regexp_replace(is_stroller_user, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')) IN ('Y', 'YES', 'T', 'TRUE', '1') THEN 1 ELSE 0 END AS stroller_flag
  FROM booking_legs
),
fallbacks AS (
  SELECT
    c.record_locator, c.company_id, c.flight_number, c.scheduled_departure_date_local,
    c.scheduled_departure_station_code, c.scheduled_arrival_station_code,
    CASE WHEN t.sum_pax = 0 THEN 1.0 ELSE c.pax END AS total_pax,
    c.lap_children AS lap_child_count,
    CASE WHEN t.sum_basic = 0 THEN CAST(c.basic_flag AS DOUBLE) ELSE c.basic_count END AS basic_economy_pax,
    CASE WHEN t.sum_child = 0 THEN CAST(c.child_flag AS DOUBLE) ELSE c.child_num END AS child_count,
    CASE WHEN t.sum_stroller = 0 THEN CAST(c.stroller_flag AS DOUBLE) ELSE c.stroller_num END AS stroller_users
  FROM conformed c CROSS JOIN (
    SELECT COALESCE(sum(pax), 0) AS sum_pax, COALESCE(sum(basic_count), 0) AS sum_basic,
           COALESCE(sum(child_num), 0) AS sum_child, COALESCE(sum(stroller_num), 0) AS sum_stroller
    FROM conformed
  ) t
),
booking_rollup AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code,
         sum(total_pax) AS total_pax, sum(lap_child_count) AS lap_child_count,
         sum(basic_economy_pax) AS basic_economy_pax, sum(child_count) AS child_count,
         sum(stroller_users) AS stroller_users, CAST(count(DISTINCT record_locator) AS BIGINT) AS pnr_count
  FROM fallbacks
  GROUP BY ALL
),
remark_text AS (
  SELECT remark_id, record_locator, flight_number,
         CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
              THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS scheduled_departure_date_local,
         upper(special_service_request) AS t
  FROM ssr_remarks
),
ssr_flags AS (
  SELECT remark_id, record_locator, flight_number, scheduled_departure_date_local,
    COALESCE(t NOT IN ('', 'NONE', 'NAN'), false) AS ssr_any,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(WCHC|WCHR|WCHS)($|[^\p{L}\p{N}_])'), false) AS ssr_wheelchair,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(UMNR)($|[^\p{L}\p{N}_])'), false) AS ssr_umnr,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(MEDA|STCR|OXYG)($|[^\p{L}\p{N}_])'), false) AS ssr_medical,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(BLND)($|[^\p{L}\p{N}_])'), false) AS ssr_blind,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(DEAF)($|[^\p{L}\p{N}_])'), false) AS ssr_deaf,
    COALESCE(regexp_matches(t, '(^|[^\p{L}\p{N}_])(PETC|SVAN)($|[^\p{L}\p{N}_])'), false) AS ssr_pet
  FROM remark_text
),
distinct_booking_legs AS (
  SELECT DISTINCT company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code, record_locator
  FROM booking_legs
),
remark_alignment AS (
  SELECT l.company_id, l.flight_number, l.scheduled_departure_date_local,
         l.scheduled_departure_station_code, l.scheduled_arrival_station_code, l.record_locator,
         CAST(count(*) FILTER (WHERE r.ssr_any) AS BIGINT) AS ssr_total,
         CAST(count(*) FILTER (WHERE r.ssr_wheelchair) AS BIGINT) AS ssr_wheelchair,
         CAST(count(*) FILTER (WHERE r.ssr_umnr) AS BIGINT) AS ssr_umnr,
         CAST(count(*) FILTER (WHERE r.ssr_medical) AS BIGINT) AS ssr_medical,
         CAST(count(*) FILTER (WHERE r.ssr_blind) AS BIGINT) AS ssr_blind,
         CAST(count(*) FILTER (WHERE r.ssr_deaf) AS BIGINT) AS ssr_deaf,
         CAST(count(*) FILTER (WHERE r.ssr_pet) AS BIGINT) AS ssr_pet
  FROM distinct_booking_legs l LEFT JOIN ssr_flags r
    ON l.record_locator IS NOT DISTINCT FROM r.record_locator
   AND l.flight_number IS NOT DISTINCT FROM r.flight_number
   AND l.scheduled_departure_date_local IS NOT DISTINCT FROM r.scheduled_departure_date_local
  GROUP BY ALL
),
ssr_rollup AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code,
         CAST(sum(ssr_total) AS BIGINT) AS ssr_total, CAST(sum(ssr_wheelchair) AS BIGINT) AS ssr_wheelchair,
         CAST(sum(ssr_umnr) AS BIGINT) AS ssr_umnr, CAST(sum(ssr_medical) AS BIGINT) AS ssr_medical,
         CAST(sum(ssr_blind) AS BIGINT) AS ssr_blind, CAST(sum(ssr_deaf) AS BIGINT) AS ssr_deaf,
         CAST(sum(ssr_pet) AS BIGINT) AS ssr_pet
  FROM remark_alignment
  GROUP BY ALL
),
bag_transfer_flags AS (
  SELECT scan_id, company_id, flight_number,
    CASE WHEN regexp_matches(scheduled_departure_date_local, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
         THEN TRY_CAST(substr(scheduled_departure_date_local, 1, 10) AS DATE) END AS scheduled_departure_date_local,
    scheduled_departure_station_code, scheduled_arrival_station_code, bag_tag_unique_number,
    CASE WHEN COALESCE(regexp_matches(lower(bag_type), 'transfer|xfer|xfr|conn'), false) THEN 1 ELSE 0 END AS is_transfer
  FROM bag_tags
),
bag_rollup AS (
  SELECT company_id, flight_number, scheduled_departure_date_local,
         scheduled_departure_station_code, scheduled_arrival_station_code,
         CAST(count(DISTINCT bag_tag_unique_number) AS BIGINT) AS total_bags,
         CAST(sum(is_transfer) AS BIGINT) AS transfer_bags
  FROM bag_transfer_flags
  GROUP BY ALL
),
flight_assembly AS (
  SELECT f.*,
    COALESCE(b.total_pax, 0) AS total_pax, COALESCE(b.lap_child_count, 0) AS lap_child_count,
    COALESCE(b.basic_economy_pax, 0) AS basic_economy_pax, COALESCE(b.child_count, 0) AS child_count,
    COALESCE(b.stroller_users, 0) AS stroller_users, COALESCE(b.pnr_count, 0) AS pnr_count,
    COALESCE(s.ssr_total, 0) AS ssr_total, COALESCE(s.ssr_wheelchair, 0) AS ssr_wheelchair,
    COALESCE(s.ssr_umnr, 0) AS ssr_umnr, COALESCE(s.ssr_medical, 0) AS ssr_medical,
    COALESCE(s.ssr_blind, 0) AS ssr_blind, COALESCE(s.ssr_deaf, 0) AS ssr_deaf, COALESCE(s.ssr_pet, 0) AS ssr_pet,
    COALESCE(g.total_bags, 0) AS total_bags, COALESCE(g.transfer_bags, 0) AS transfer_bags
  FROM clean_flights f
  LEFT JOIN booking_rollup b
    ON f.company_id IS NOT DISTINCT FROM b.company_id AND f.flight_number IS NOT DISTINCT FROM b.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM b.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM b.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM b.scheduled_arrival_station_code
  LEFT JOIN ssr_rollup s
    ON f.company_id IS NOT DISTINCT FROM s.company_id AND f.flight_number IS NOT DISTINCT FROM s.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM s.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM s.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM s.scheduled_arrival_station_code
  LEFT JOIN bag_rollup g
    ON f.company_id IS NOT DISTINCT FROM g.company_id AND f.flight_number IS NOT DISTINCT FROM g.flight_number
   AND f.scheduled_departure_date_local IS NOT DISTINCT FROM g.scheduled_departure_date_local
   AND f.scheduled_departure_station_code IS NOT DISTINCT FROM g.scheduled_departure_station_code
   AND f.scheduled_arrival_station_code IS NOT DISTINCT FROM g.scheduled_arrival_station_code
),
flight_features AS (
  SELECT *,
    scheduled_ground_time_minutes - minimum_turn_minutes AS slack_minutes,
    -(scheduled_ground_time_minutes - minimum_turn_minutes) AS neg_slack_minutes,
    CASE WHEN total_seats > 0 THEN greatest(0.0, least(1.0, total_pax / total_seats)) ELSE 0.0 END AS pax_load_factor,
    CASE WHEN total_bags > 0 THEN greatest(0.0, least(1.0, transfer_bags / total_bags)) ELSE 0.0 END AS transfer_bag_ratio,
    CAST(child_count + lap_child_count + stroller_users + ssr_total AS DOUBLE) AS special_needs_numer,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, (child_count + lap_child_count + stroller_users + ssr_total) / total_pax)) ELSE 0.0 END AS special_needs_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_wheelchair / total_pax)) ELSE 0.0 END AS wheelchair_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_umnr / total_pax)) ELSE 0.0 END AS umnr_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_medical / total_pax)) ELSE 0.0 END AS medical_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_blind / total_pax)) ELSE 0.0 END AS blind_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_deaf / total_pax)) ELSE 0.0 END AS deaf_ratio,
    CASE WHEN total_pax > 0 THEN greatest(0.0, least(1.0, ssr_pet / total_pax)) ELSE 0.0 END AS pet_ratio,
    (epoch_us(actual_departure_datetime_local) - epoch_us(scheduled_departure_datetime_local)) / 60000000.0 AS departure_delay_minutes,
    (epoch_us(actual_arrival_datetime_local) - epoch_us(scheduled_arrival_datetime_local)) / 60000000.0 AS arrival_delay_minutes,
    scheduled_departure_date_local AS day
  FROM flight_assembly
),
ranked AS (
  SELECT *,
    CASE WHEN day IS NULL THEN NULL
         WHEN min(neg_slack_minutes) OVER d IS NULL OR min(neg_slack_minutes) OVER d = max(neg_slack_minutes) OVER d THEN 0.0
         WHEN neg_slack_minutes IS NOT NULL THEN
           (count(*) OVER (PARTITION BY day ORDER BY neg_slack_minutes ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            + rank() OVER (PARTITION BY day ORDER BY neg_slack_minutes ASC NULLS LAST)) / 2.0 / count(neg_slack_minutes) OVER d
    END AS neg_slack_minutes_pr,
    CASE WHEN day IS NULL THEN NULL
         WHEN min(pax_load_factor) OVER d IS NULL OR min(pax_load_factor) OVER d = max(pax_load_factor) OVER d THEN 0.0
         WHEN pax_load_factor IS NOT NULL THEN
           (count(*) OVER (PARTITION BY day ORDER BY pax_load_factor ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            + rank() OVER (PARTITION BY day ORDER BY pax_load_factor ASC NULLS LAST)) / 2.0 / count(pax_load_factor) OVER d
    END AS pax_load_factor_pr,
    CASE WHEN day IS NULL THEN NULL
         WHEN min(transfer_bag_ratio) OVER d IS NULL OR min(transfer_bag_ratio) OVER d = max(transfer_bag_ratio) OVER d THEN 0.0
         WHEN transfer_bag_ratio IS NOT NULL THEN
           (count(*) OVER (PARTITION BY day ORDER BY transfer_bag_ratio ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            + rank() OVER (PARTITION BY day ORDER BY transfer_bag_ratio ASC NULLS LAST)) / 2.0 / count(transfer_bag_ratio) OVER d
    END AS transfer_bag_ratio_pr,
    CASE WHEN day IS NULL THEN NULL
         WHEN min(special_needs_ratio) OVER d IS NULL OR min(special_needs_ratio) OVER d = max(special_needs_ratio) OVER d THEN 0.0
         WHEN special_needs_ratio IS NOT NULL THEN
           (count(*) OVER (PARTITION BY day ORDER BY special_needs_ratio ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            + rank() OVER (PARTITION BY day ORDER BY special_needs_ratio ASC NULLS LAST)) / 2.0 / count(special_needs_ratio) OVER d
    END AS special_needs_ratio_pr
  FROM flight_features
  WINDOW d AS (PARTITION BY day)
),
weighted AS (
  SELECT *,
    CAST(0.25 AS DOUBLE) * neg_slack_minutes_pr + CAST(0.25 AS DOUBLE) * pax_load_factor_pr
      + CAST(0.25 AS DOUBLE) * transfer_bag_ratio_pr + CAST(0.25 AS DOUBLE) * special_needs_ratio_pr AS difficulty_score
  FROM ranked
),
ordered AS (
  SELECT *,
    count(difficulty_score) OVER (PARTITION BY day) AS n_scores,
    row_number() OVER (PARTITION BY day ORDER BY difficulty_score ASC NULLS LAST) - 1 AS pos
  FROM weighted
),
order_stats AS (
  SELECT *,
    max(CASE WHEN pos = floor((n_scores - 1) * 0.25) THEN difficulty_score END) OVER (PARTITION BY day) AS lo_a,
    max(CASE WHEN pos = least(floor((n_scores - 1) * 0.25) + 1, n_scores - 1) THEN difficulty_score END) OVER (PARTITION BY day) AS lo_b,
    (n_scores - 1) * 0.25 - floor((n_scores - 1) * 0.25) AS lo_t,
    max(CASE WHEN pos = floor((n_scores - 1) * 0.75) THEN difficulty_score END) OVER (PARTITION BY day) AS hi_a,
    max(CASE WHEN pos = least(floor((n_scores - 1) * 0.75) + 1, n_scores - 1) THEN difficulty_score END) OVER (PARTITION BY day) AS hi_b,
    (n_scores - 1) * 0.75 - floor((n_scores - 1) * 0.75) AS hi_t
  FROM ordered
),
cut AS (
  SELECT *,
    CASE WHEN lo_t >= 0.5 THEN lo_b - (lo_b - lo_a) * (1.0 - lo_t) ELSE lo_a + (lo_b - lo_a) * lo_t END AS lo_cut,
    CASE WHEN hi_t >= 0.5 THEN hi_b - (hi_b - hi_a) * (1.0 - hi_t) ELSE hi_a + (hi_b - hi_a) * hi_t END AS hi_cut
  FROM order_stats
),
daily_scores AS (
  SELECT *,
    CASE WHEN day IS NOT NULL AND difficulty_score IS NOT NULL THEN CAST(row_number() OVER (
      PARTITION BY day ORDER BY difficulty_score DESC NULLS LAST, company_id ASC NULLS LAST, flight_number ASC NULLS LAST,
        scheduled_departure_date_local ASC NULLS LAST, scheduled_departure_station_code ASC NULLS LAST,
        scheduled_arrival_station_code ASC NULLS LAST) AS INTEGER) END AS daily_rank,
    CASE WHEN day IS NULL THEN NULL
         WHEN n_scores = 0 THEN 'Medium'
         WHEN difficulty_score IS NULL THEN NULL
         WHEN difficulty_score >= hi_cut THEN 'Difficult'
         WHEN difficulty_score <= lo_cut THEN 'Easy'
         ELSE 'Medium' END AS difficulty_class
  FROM cut
)
