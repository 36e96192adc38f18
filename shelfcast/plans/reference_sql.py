"""Reference SQL (DuckDB dialect) over the raw tables, registered as views under their names.

Each constant states, independently of the Spark plans, what one job
returns; the tests run it in DuckDB and compare.  Arrival order is the
scan order of each table (``row_number() OVER ()``), rounding is half to
even on the computed double, and every literal is a double so both engines
do the same floating-point operations in the same order.
"""

from __future__ import annotations

# Arrival-ordered copies of the inputs and first-arrival reductions.
_BASE = """
s_ord AS (SELECT *, row_number() OVER () AS _o FROM sales_history),
fs_ord AS (SELECT *, row_number() OVER () AS _o FROM feature_store),
wt_ord AS (SELECT *, row_number() OVER () AS _o FROM web_traffic_signals),
pr_ord AS (SELECT *, row_number() OVER () AS _o FROM promotions),
st_ord AS (SELECT *, row_number() OVER () AS _o FROM stores),
ev_ord AS (SELECT *, row_number() OVER () AS _o FROM events_calendar),
wx_ord AS (SELECT *, row_number() OVER () AS _o FROM weather),
pd_ord AS (SELECT *, row_number() OVER () AS _o FROM products),
cap_ord AS (SELECT *, row_number() OVER () AS _o FROM store_capacity),
sup_ord AS (SELECT *, row_number() OVER () AS _o FROM supplier_lead_times),
vol_ord AS (SELECT *, row_number() OVER () AS _o FROM demand_volatility),
re_ord AS (SELECT *, row_number() OVER () AS _o FROM reviewer_edits),
fs1 AS (SELECT date, store_id, product_id, value AS feature_store_score FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) AS rn FROM fs_ord) WHERE rn = 1),
wt1 AS (SELECT date, store_id, product_id, value AS web_signal_score FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) AS rn FROM wt_ord) WHERE rn = 1),
pr1 AS (SELECT date, store_id, product_id, promo_type, discount_pct, display_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) AS rn FROM pr_ord) WHERE rn = 1),
st1 AS (SELECT store_id, city FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY _o) AS rn FROM st_ord) WHERE rn = 1),
ev_parsed AS (SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date),
  CASE upper(impact_level) WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 ELSE 0 END AS impact_score
  FROM ev_ord),
ev1 AS (SELECT date, city, event_name, impact_score FROM (
  SELECT *, row_number() OVER (PARTITION BY date, city ORDER BY _o) AS rn FROM ev_parsed) WHERE rn = 1),
wx1 AS (SELECT date, city, avg_temp, rainfall_mm, humidity, weather_condition FROM (
  SELECT *, row_number() OVER (PARTITION BY date, city ORDER BY _o) AS rn FROM wx_ord) WHERE rn = 1),
pd1 AS (SELECT product_id, lead_time_days, shelf_life_days, mrp FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _o) AS rn FROM pd_ord) WHERE rn = 1),
cap1 AS (SELECT store_id, product_id, value AS capacity_score,
    round_even(value * 29.0::DOUBLE + 1.0::DOUBLE, 0) AS safety_stock_days,
    round_even(value * 29.0::DOUBLE + 1.0::DOUBLE, 0) * 2.0::DOUBLE AS reorder_point FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY _o) AS rn FROM cap_ord) WHERE rn = 1),
sup1 AS (SELECT store_id, product_id, value AS lead_time_score,
    round_even(value * 29.0::DOUBLE + 1.0::DOUBLE, 0) AS avg_lead_time_days,
    coalesce(CAST(value > 0.7::DOUBLE AS INTEGER), 0) AS tariff_risk_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY _o) AS rn FROM sup_ord) WHERE rn = 1),
vol1 AS (SELECT store_id, product_id, value AS volatility_score,
    coalesce(CAST(value > 0.5::DOUBLE AS INTEGER), 0) AS high_volatility FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY _o) AS rn FROM vol_ord) WHERE rn = 1)
"""

# The daily panel: every sales row with the side tables, derived columns, then the fill.
_PANEL = """
joined AS (
  SELECT s.date, s.store_id, s.product_id, s.units_sold, s.sell_price, s.inventory_on_hand, s.stockout_flag,
    fs1.feature_store_score, wt1.web_signal_score, pr1.promo_type, pr1.discount_pct AS discount_raw,
    pr1.display_flag, s._o
  FROM s_ord s
  LEFT JOIN fs1 ON s.date = fs1.date AND s.store_id = fs1.store_id AND s.product_id = fs1.product_id
  LEFT JOIN wt1 ON s.date = wt1.date AND s.store_id = wt1.store_id AND s.product_id = wt1.product_id
  LEFT JOIN pr1 ON s.date = pr1.date AND s.store_id = pr1.store_id AND s.product_id = pr1.product_id),
disc_scale AS (SELECT CASE WHEN max(discount_raw) <= 1.5::DOUBLE THEN 100.0::DOUBLE ELSE 1.0::DOUBLE END AS k
  FROM joined),
with_city AS (
  SELECT j.*, j.discount_raw * d.k AS discount_pct,
    coalesce(CAST(j.discount_raw * d.k > 0.0::DOUBLE AS INTEGER), 0) AS promo_flag, st1.city
  FROM joined j CROSS JOIN disc_scale d LEFT JOIN st1 ON j.store_id = st1.store_id),
raw_panel AS (
  SELECT c.*, ev1.event_name, ev1.impact_score,
    coalesce(CAST(ev1.impact_score > 0 AS INTEGER), 0) AS event_flag,
    wx1.avg_temp, wx1.rainfall_mm, wx1.humidity, wx1.weather_condition,
    pd1.lead_time_days, pd1.shelf_life_days, pd1.mrp,
    pd1.mrp * (0.8::DOUBLE + 0.5::DOUBLE * 0.4::DOUBLE) AS regular_price,
    pd1.mrp * (0.8::DOUBLE + 0.5::DOUBLE * 0.4::DOUBLE)
      * (1.0::DOUBLE - coalesce(c.discount_pct, 0.0::DOUBLE) / 100.0::DOUBLE) AS promo_price,
    cap1.safety_stock_days, cap1.reorder_point, sup1.avg_lead_time_days, sup1.tariff_risk_flag,
    vol1.volatility_score,
    round_even(CAST(coalesce(c.units_sold, 1) AS DOUBLE)
      * (0.8::DOUBLE + coalesce(c.feature_store_score, 0.0::DOUBLE) * 0.4::DOUBLE) * 100.0::DOUBLE, 0)
      / 100.0::DOUBLE AS lag_7,
    round_even(CAST(coalesce(c.units_sold, 1) AS DOUBLE)
      * (0.7::DOUBLE + coalesce(c.feature_store_score, 0.0::DOUBLE) * 0.3::DOUBLE) * 100.0::DOUBLE, 0)
      / 100.0::DOUBLE AS lag_14,
    round_even(CAST(coalesce(c.units_sold, 1) AS DOUBLE)
      * (0.85::DOUBLE + coalesce(c.feature_store_score, 0.0::DOUBLE) * 0.3::DOUBLE) * 100.0::DOUBLE, 0)
      / 100.0::DOUBLE AS rolling_avg_7,
    CAST(round_even(coalesce(c.web_signal_score, 0.0::DOUBLE) * 5000.0::DOUBLE, 0) AS BIGINT) AS page_views,
    CAST(round_even(coalesce(c.web_signal_score, 0.0::DOUBLE) * 500.0::DOUBLE, 0) AS BIGINT) AS add_to_cart_count,
    CAST(round_even((1.0::DOUBLE - coalesce(c.web_signal_score, 0.0::DOUBLE)) * 100.0::DOUBLE + 1.0::DOUBLE, 0)
      AS BIGINT) AS search_rank
  FROM with_city c
  LEFT JOIN ev1 ON c.date = ev1.date AND c.city = ev1.city
  LEFT JOIN wx1 ON c.date = wx1.date AND c.city = wx1.city
  LEFT JOIN pd1 ON c.product_id = pd1.product_id
  LEFT JOIN cap1 ON c.store_id = cap1.store_id AND c.product_id = cap1.product_id
  LEFT JOIN sup1 ON c.store_id = sup1.store_id AND c.product_id = sup1.product_id
  LEFT JOIN vol1 ON c.store_id = vol1.store_id AND c.product_id = vol1.product_id),
panel AS (
  SELECT date, store_id, product_id,
    coalesce(units_sold, 0) AS units_sold, coalesce(sell_price, 0.0) AS sell_price,
    coalesce(inventory_on_hand, 0) AS inventory_on_hand, coalesce(stockout_flag, 0) AS stockout_flag,
    coalesce(feature_store_score, 0.0) AS feature_store_score, coalesce(web_signal_score, 0.0) AS web_signal_score,
    coalesce(promo_type, 'unknown') AS promo_type, coalesce(discount_pct, 0.0) AS discount_pct,
    coalesce(display_flag, false) AS display_flag, promo_flag, coalesce(city, 'unknown') AS city,
    coalesce(event_name, 'unknown') AS event_name, coalesce(impact_score, 0) AS impact_score, event_flag,
    coalesce(avg_temp, 0.0) AS avg_temp, coalesce(rainfall_mm, 0.0) AS rainfall_mm,
    coalesce(humidity, 0.0) AS humidity, coalesce(weather_condition, 'unknown') AS weather_condition,
    coalesce(lead_time_days, 0) AS lead_time_days, coalesce(shelf_life_days, 0) AS shelf_life_days,
    coalesce(mrp, 0.0) AS mrp, coalesce(safety_stock_days, 0.0) AS safety_stock_days,
    coalesce(reorder_point, 0.0) AS reorder_point, coalesce(avg_lead_time_days, 0.0) AS avg_lead_time_days,
    coalesce(tariff_risk_flag, 0) AS tariff_risk_flag, coalesce(volatility_score, 0.0) AS volatility_score,
    coalesce(regular_price, 0.0) AS regular_price, coalesce(promo_price, 0.0) AS promo_price,
    lag_7, lag_14, rolling_avg_7, page_views, add_to_cart_count, search_rank, _o
  FROM raw_panel),
wide AS (
  SELECT p.*,
    coalesce(isodow(date) - 1, 0) AS day_of_week,
    coalesce(CAST(isodow(date) - 1 IN (5, 6) AS INTEGER), 0) AS is_weekend,
    coalesce(month(date), 0) AS month, coalesce(quarter(date), 0) AS quarter,
    coalesce(weekofyear(date), 0) AS week_of_year,
    coalesce(CAST(lower(weather_condition) IN ('rain', 'rainy', 'heavy rain') AS INTEGER), 0) AS is_rainy,
    coalesce(CAST(volatility_score > 0.5::DOUBLE AS INTEGER), 0) AS high_volatility,
    least(greatest(coalesce((regular_price - promo_price) / nullif(regular_price, 0.0::DOUBLE), 0.0::DOUBLE),
      0.0::DOUBLE), 1.0::DOUBLE) AS price_discount_depth,
    page_views * 0.01::DOUBLE + add_to_cart_count * 0.5::DOUBLE AS online_interest_score,
    CAST(CASE WHEN avg_lead_time_days > 0 THEN avg_lead_time_days ELSE lead_time_days END AS DOUBLE)
      AS effective_lead_time,
    coalesce(nullif(lag_7, 0.0::DOUBLE) / nullif(lag_14, 0.0::DOUBLE), 1.0::DOUBLE) AS lag_ratio
  FROM panel p)
"""

# Stand-in prediction, rules, inventory, reviewer feedback, labels and risk.
_SCORED = """
pred AS (SELECT *, coalesce(greatest(CAST(units_sold AS DOUBLE)
    * (CAST((day(date) + store_id + product_id) % 9 AS DOUBLE) / 4.0::DOUBLE), 0.0::DOUBLE), 0.0::DOUBLE)
    AS predicted_units FROM wide),
r1 AS (SELECT *, CASE WHEN stockout_flag = 1 THEN predicted_units * 1.2::DOUBLE ELSE predicted_units END AS a1
  FROM pred),
r2 AS (SELECT *, CASE WHEN promo_flag = 1 THEN a1 * (1.0::DOUBLE + discount_pct / 100.0::DOUBLE) ELSE a1 END AS a2
  FROM r1),
r3 AS (SELECT *, CASE impact_score WHEN 1 THEN a2 * 1.1::DOUBLE WHEN 2 THEN a2 * 1.2::DOUBLE
  WHEN 3 THEN a2 * 1.35::DOUBLE ELSE a2 END AS a3 FROM r2),
r4 AS (SELECT *, CASE WHEN is_weekend = 1 THEN a3 * 1.1::DOUBLE ELSE a3 END AS a4 FROM r3),
r5 AS (SELECT *, greatest(CASE WHEN is_rainy = 1 THEN a4 * 0.9::DOUBLE ELSE a4 END, 0.0::DOUBLE)
  AS adjusted_before FROM r4),
sized AS (SELECT *,
    adjusted_before * (0.15::DOUBLE + high_volatility * 0.05::DOUBLE) AS safety_stock,
    CASE WHEN tariff_risk_flag = 1 THEN adjusted_before * effective_lead_time * (1.0::DOUBLE + 0.1::DOUBLE)
         ELSE adjusted_before * effective_lead_time END AS lead_time_demand
  FROM r5),
sized2 AS (SELECT *, greatest(adjusted_before + safety_stock + lead_time_demand, 0.0::DOUBLE)
  AS recommended_inventory FROM sized),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY date, store_id, product_id ORDER BY (reviewed_at IS NULL), reviewed_at DESC, _o DESC) AS rn
  FROM re_ord) WHERE rn = 1),
corrections AS (SELECT date, store_id, product_id, status, adjusted_units - predicted_units AS adjustment
  FROM latest WHERE status IN ('edited', 'approved')),
bias AS (SELECT store_id, product_id, avg(adjustment) AS mean_adjustment, count(*) AS n_corrections
  FROM corrections GROUP BY store_id, product_id),
fed AS (SELECT z.*, greatest(z.adjusted_before + coalesce(b.mean_adjustment, 0.0::DOUBLE), 0.0::DOUBLE)
    AS adjusted_demand
  FROM sized2 z LEFT JOIN bias b ON z.store_id = b.store_id AND z.product_id = b.product_id),
scored AS (SELECT *,
    coalesce(nullif(concat_ws(', ',
      CASE WHEN rolling_avg_7 > 0 AND predicted_units > rolling_avg_7 * 1.5::DOUBLE THEN 'Sudden Spike ↑'
           WHEN rolling_avg_7 > 0 AND predicted_units < rolling_avg_7 * 0.5::DOUBLE THEN 'Sudden Drop ↓' END,
      CASE WHEN event_flag = 1 OR impact_score > 0 THEN 'Festival/Event Impact' END,
      CASE WHEN promo_flag = 1 AND discount_pct >= 20.0::DOUBLE
             THEN 'High Discount (' || CAST(CAST(round_even(discount_pct, 0) AS BIGINT) AS VARCHAR) || '%)'
           WHEN promo_flag = 1 THEN 'Promotion Active' END,
      CASE WHEN is_weekend = 1 THEN 'Weekend Effect' END,
      CASE WHEN is_rainy = 1 THEN 'Rain Dampener ☔' END,
      CASE WHEN stockout_flag = 1 THEN 'Stockout Corrected' END,
      CASE WHEN volatility_score > 0.5::DOUBLE THEN 'High Volatility ⚡' END,
      CASE WHEN add_to_cart_count > 300 THEN 'High Online Interest 🛒' END,
      CASE WHEN tariff_risk_flag = 1 THEN 'Supplier Tariff Risk ⚠️' END), ''), 'Normal') AS reason_flags,
    coalesce(CAST(coalesce(inventory_on_hand, 0) AS DOUBLE) < adjusted_demand, false) AS stockout_risk,
    coalesce(CAST(coalesce(inventory_on_hand, 0) AS DOUBLE) > adjusted_demand * 2.0::DOUBLE, false)
      AS overstock_risk
  FROM fed),
dashboard AS (SELECT date, city, store_id, product_id, units_sold, predicted_units, adjusted_demand,
    recommended_inventory, safety_stock, lead_time_demand, inventory_on_hand, stockout_flag,
    stockout_risk, overstock_risk,
    CASE WHEN stockout_risk THEN 'High' ELSE 'Low' END AS stockout_probability,
    CASE WHEN stockout_risk THEN '🔴 Critical – Stockout' WHEN overstock_risk THEN '🟡 Warning – Overstock'
         ELSE '🟢 OK' END AS risk_severity,
    reason_flags, promo_flag, discount_pct, impact_score, is_weekend, volatility_score
  FROM scored),
alerts AS (SELECT * FROM dashboard WHERE stockout_risk OR overstock_risk)
"""

_ALL = "WITH " + _BASE + "," + _PANEL + "," + _SCORED

DEDUP_SIGNAL_FIRST_SQL = "WITH " + _BASE + "SELECT * FROM fs1"

COERCE_EVENT_DATES_SQL = (
    "WITH " + _BASE + "SELECT date, event_name, event_type, city, impact_level FROM ev_parsed"
)

JOIN_DAILY_SIGNALS_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, units_sold, feature_store_score, web_signal_score FROM joined"
)

JOIN_PROMOTIONS_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, promo_type, discount_raw AS discount_pct, display_flag FROM joined"
)

NORMALIZE_DISCOUNT_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, discount_pct, promo_flag FROM with_city"
)

JOIN_STORE_CITY_SQL = "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, city FROM with_city"

JOIN_EVENTS_IMPACT_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, city, event_name, impact_score, event_flag FROM raw_panel"
)

JOIN_WEATHER_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, city, avg_temp, rainfall_mm, humidity, weather_condition FROM raw_panel"
)

JOIN_PRODUCTS_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, lead_time_days, shelf_life_days, mrp FROM raw_panel"
)

CAPACITY_PROFILE_SQL = (
    "WITH " + _BASE + "SELECT store_id, product_id, capacity_score, safety_stock_days, reorder_point FROM cap1"
)

SUPPLIER_PROFILE_SQL = (
    "WITH " + _BASE
    + "SELECT store_id, product_id, lead_time_score, avg_lead_time_days, tariff_risk_flag FROM sup1"
)

VOLATILITY_PROFILE_SQL = (
    "WITH " + _BASE + "SELECT store_id, product_id, volatility_score, high_volatility FROM vol1"
)

DERIVE_PRICES_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, regular_price, promo_price FROM raw_panel"
)

PROXY_LAGS_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, lag_7, lag_14, rolling_avg_7 FROM raw_panel"
)

WEB_METRICS_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, page_views, add_to_cart_count, search_rank FROM raw_panel"
)

CALENDAR_FEATURES_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, day_of_week, is_weekend, month, quarter, week_of_year FROM wide"
)

BUILD_DAILY_PANEL_SQL = "WITH " + _BASE + "," + _PANEL + "SELECT * EXCLUDE (_o) FROM panel"

FILL_MISSING_VALUES_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, units_sold, inventory_on_hand, discount_pct, city, weather_condition,"
    " display_flag, safety_stock_days FROM panel"
)

COERCE_NUMERIC_FEATURES_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + "SELECT date, store_id, product_id, CASE WHEN display_flag THEN 1.0 ELSE 0.0 END::DOUBLE AS display_flag,"
    " CAST(promo_flag AS DOUBLE) AS promo_flag, CAST(impact_score AS DOUBLE) AS impact_score,"
    " CAST(units_sold AS DOUBLE) AS units_sold FROM panel"
)

CONDITION_FLAGS_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, is_rainy, high_volatility FROM wide"
)

DISCOUNT_DEPTH_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, price_discount_depth FROM wide"
)

ONLINE_INTEREST_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, online_interest_score FROM wide"
)

EFFECTIVE_LEAD_TIME_SQL = (
    "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, effective_lead_time FROM wide"
)

LAG_RATIO_SQL = "WITH " + _BASE + "," + _PANEL + "SELECT date, store_id, product_id, lag_ratio FROM wide"

DEMAND_ADJUSTMENTS_SQL = (
    _ALL + "SELECT date, store_id, product_id, predicted_units, adjusted_before AS adjusted_demand FROM sized2"
)

INVENTORY_RECOMMENDATION_SQL = (
    _ALL
    + "SELECT date, store_id, product_id, adjusted_before AS adjusted_demand, safety_stock, lead_time_demand,"
    " recommended_inventory FROM sized2"
)

APPLY_REVIEWER_FEEDBACK_SQL = (
    _ALL + "SELECT date, store_id, product_id, adjusted_demand, recommended_inventory FROM fed"
)

REVIEW_FEEDBACK_LOOP_SQL = (
    _ALL
    + "SELECT z.date, z.store_id, z.product_id, z.adjusted_before AS demand_before,"
    " coalesce(b.mean_adjustment, 0.0::DOUBLE) AS mean_adjustment,"
    " greatest(z.adjusted_before + coalesce(b.mean_adjustment, 0.0::DOUBLE), 0.0::DOUBLE) AS demand_after"
    " FROM sized2 z LEFT JOIN bias b ON z.store_id = b.store_id AND z.product_id = b.product_id"
)

REASON_FLAGS_SQL = _ALL + "SELECT date, store_id, product_id, reason_flags FROM scored"

CLASSIFY_RISK_SQL = (
    _ALL
    + "SELECT date, store_id, product_id, inventory_on_hand, adjusted_demand, stockout_risk, overstock_risk,"
    " stockout_probability, risk_severity FROM dashboard"
)

WRITE_FORECAST_OUTPUTS_SQL = _ALL + "SELECT * FROM dashboard"

SCORE_FROM_BUCKETED_TABLES_SQL = WRITE_FORECAST_OUTPUTS_SQL

SELECT_ALERTS_SQL = _ALL + "SELECT * FROM alerts"

RUN_SUMMARY_COUNTS_SQL = (
    _ALL
    + "SELECT count(*) AS rows, count(*) FILTER (WHERE stockout_risk) AS stockout_risks,"
    " count(*) FILTER (WHERE overstock_risk) AS overstock_risks FROM dashboard"
)

OVERVIEW_RISK_COUNTS_SQL = (
    _ALL
    + "SELECT count(*) FILTER (WHERE adjusted_demand > CAST(inventory_on_hand AS DOUBLE)) AS stockout_rows,"
    " count(*) FILTER (WHERE CAST(inventory_on_hand AS DOUBLE) > 1.5::DOUBLE * adjusted_demand) AS overstock_rows"
    " FROM alerts"
)

RECENT_DEMAND_TREND_SQL = (
    _ALL
    + "SELECT date, sum(adjusted_demand) AS demand FROM dashboard"
    " WHERE date >= (SELECT max(date) FROM dashboard) - INTERVAL 30 DAY GROUP BY date ORDER BY date"
)

DAILY_DEMAND_HISTORY_SQL = (
    _ALL
    + "SELECT date, sum(adjusted_demand) AS demand, CAST(sum(units_sold) AS BIGINT) AS units_sold FROM dashboard"
    " WHERE date IS NOT NULL GROUP BY date ORDER BY date"
)

ALERT_BREAKDOWN_SQL = (
    _ALL
    + "SELECT count(*) FILTER (WHERE stockout_risk) AS stockouts,"
    " count(*) FILTER (WHERE overstock_risk AND NOT stockout_risk) AS overstocks,"
    " count(DISTINCT city) AS cities FROM alerts"
)

ALERTS_BY_CITY_SQL = (
    _ALL
    + "SELECT city, CASE WHEN stockout_risk THEN 'Stockout' ELSE 'Overstock' END AS alert_type,"
    " count(*) AS alerts FROM alerts GROUP BY 1, 2"
)

PROMOTION_EFFECT_SQL = (
    _ALL + "SELECT promo_flag, avg(adjusted_demand) AS avg_demand, count(*) AS rows FROM dashboard GROUP BY 1"
)

EVENT_EFFECT_SQL = (
    _ALL + "SELECT event_flag, avg(adjusted_demand) AS avg_demand, count(*) AS rows FROM scored GROUP BY 1"
)

WEEKDAY_PROFILE_SQL = (
    _ALL
    + ", days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),"
    " (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_name)),"
    " per AS (SELECT isodow(date) - 1 AS day_index, avg(adjusted_demand) AS avg_demand FROM dashboard"
    " WHERE date IS NOT NULL GROUP BY 1)"
    " SELECT d.day_index, d.day_name, per.avg_demand FROM days d LEFT JOIN per USING (day_index) ORDER BY 1"
)

SEASON_COMPARISON_SQL = (
    _ALL
    + ", per AS (SELECT CASE WHEN month(date) IN (11, 12, 1, 2) THEN 'in_season' ELSE 'off_season' END AS season,"
    " avg(adjusted_demand) AS avg_demand, count(*) AS rows FROM dashboard WHERE date IS NOT NULL GROUP BY 1)"
    " SELECT * FROM per WHERE (SELECT count(*) FROM per) = 2"
)

OVERVIEW_KPIS_SQL = (
    _ALL
    + ", last AS (SELECT max(date) AS d FROM dashboard)"
    " SELECT count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products,"
    " CAST(trunc(coalesce(sum(units_sold) FILTER (WHERE date >= (SELECT d FROM last) - INTERVAL 30 DAY), 0))"
    " AS BIGINT) AS units_30d,"
    " CAST(trunc(coalesce(sum(adjusted_demand) FILTER (WHERE date >= (SELECT d FROM last) - INTERVAL 7 DAY), 0))"
    " AS BIGINT) AS demand_7d FROM dashboard"
)

TOP_PRODUCTS_BY_DEMAND_SQL = (
    _ALL
    + ", per AS (SELECT product_id, avg(adjusted_demand) AS avg_demand FROM dashboard GROUP BY 1)"
    " SELECT CAST(row_number() OVER (ORDER BY avg_demand DESC, product_id) AS INTEGER) AS rank, product_id,"
    " avg_demand FROM per QUALIFY rank <= 15"
)

CITY_ALERT_COUNTS_SQL = (
    "WITH " + _BASE + "," + _PANEL
    + ", x AS (SELECT coalesce(city, 'unknown') AS city, coalesce(inventory_on_hand, 0) AS inv,"
    " coalesce(greatest(CAST(units_sold AS DOUBLE) * (CAST((day(date) + store_id + product_id) % 9 AS DOUBLE)"
    " / 4.0::DOUBLE), 0.0::DOUBLE), 0.0::DOUBLE) AS p, stockout_flag, promo_flag, discount_pct,"
    " coalesce(CAST(isodow(date) - 1 IN (5, 6) AS INTEGER), 0) AS wk FROM with_city),"
    " y AS (SELECT city, inv, greatest(CASE WHEN wk = 1 THEN b * 1.1::DOUBLE ELSE b END, 0.0::DOUBLE) AS adj FROM ("
    " SELECT *, CASE WHEN promo_flag = 1 THEN a * (1.0::DOUBLE + discount_pct / 100.0::DOUBLE) ELSE a END AS b"
    " FROM (SELECT *, CASE WHEN stockout_flag = 1 THEN p * 1.2::DOUBLE ELSE p END AS a FROM x)))"
    " SELECT city, CASE WHEN CAST(inv AS DOUBLE) < adj THEN 'Stockout' ELSE 'Overstock' END AS alert_type,"
    " count(*) AS alerts FROM y WHERE CAST(inv AS DOUBLE) < adj OR CAST(inv AS DOUBLE) > adj * 2.0::DOUBLE"
    " GROUP BY 1, 2"
)

LATEST_REVIEWS_SQL = (
    "WITH " + _BASE + ", latest AS (SELECT * EXCLUDE (rn, _o) FROM (SELECT *, row_number() OVER ("
    " PARTITION BY date, store_id, product_id ORDER BY (reviewed_at IS NULL), reviewed_at DESC, _o DESC) AS rn"
    " FROM re_ord) WHERE rn = 1) SELECT * FROM latest"
)

_LATEST = LATEST_REVIEWS_SQL.replace("SELECT * FROM latest", "")

ACCEPTED_REVIEWS_SQL = (
    _LATEST
    + "SELECT date, store_id, product_id, predicted_units, adjusted_units, lower(trim(status)) AS status,"
    " reviewer_notes, reviewed_by, reviewed_at FROM latest WHERE lower(trim(status)) IN ('approved', 'edited')"
)

REVIEW_STATUS_COUNTS_SQL = (
    _LATEST
    + "SELECT count(*) FILTER (WHERE lower(trim(status)) = 'approved') AS approved,"
    " count(*) FILTER (WHERE lower(trim(status)) = 'edited') AS edited,"
    " count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending FROM latest"
)

REVIEWER_NOTES_SQL = (
    _LATEST
    + "SELECT date, store_id, product_id, reviewed_by, lower(trim(status)) AS status, reviewer_notes FROM latest"
    " WHERE lower(trim(status)) IN ('approved', 'edited') AND reviewer_notes IS NOT NULL"
    " AND length(trim(reviewer_notes)) > 0 AND lower(trim(reviewer_notes)) <> 'nan'"
)

REVIEW_CORRECTIONS_SQL = (
    _LATEST
    + "SELECT date, store_id, product_id, status, adjusted_units - predicted_units AS adjustment FROM latest"
    " WHERE status IN ('edited', 'approved')"
)

REVIEWER_BIAS_TABLE_SQL = (
    _LATEST
    + "SELECT store_id, product_id, avg(adjusted_units - predicted_units) AS mean_adjustment,"
    " count(*) AS n_corrections FROM latest WHERE status IN ('edited', 'approved') GROUP BY 1, 2"
)

REVIEW_AUDIT_TRAIL_SQL = "WITH " + _BASE + """,
once AS (SELECT * EXCLUDE (_o), max(_o) AS _o FROM re_ord GROUP BY ALL)
SELECT date, store_id, product_id, CAST(row_number() OVER w AS INTEGER) AS decision_no, predicted_units, adjusted_units,
  status, reviewer_notes, reviewed_by, reviewed_at, lag(status) OVER w AS previous_status,
  lag(adjusted_units) OVER w AS previous_units, lead(_o) OVER w IS NULL AS is_current
FROM once WINDOW w AS (PARTITION BY date, store_id, product_id ORDER BY reviewed_at NULLS FIRST, _o)
"""

UPSERT_REVIEW_DECISIONS_SQL = LATEST_REVIEWS_SQL

STREAM_REVIEW_DECISIONS_SQL = LATEST_REVIEWS_SQL

REVIEWER_HISTORY_SQL = (
    _LATEST
    + "SELECT date, store_id, product_id, predicted_units, adjusted_units,"
    " CASE WHEN status IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(trim(status), ' '),"
    " lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS status, reviewer_notes, reviewed_at"
    " FROM latest WHERE reviewed_by = 'rv_amber_a'"
)

REVIEW_QUEUE_SQL = (
    _ALL
    + ", latest2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    " PARTITION BY date, store_id, product_id ORDER BY (reviewed_at IS NULL), reviewed_at DESC, _o DESC) AS rn"
    " FROM re_ord) WHERE rn = 1)"
    " SELECT d.date, d.store_id, d.product_id, d.predicted_units, d.adjusted_demand,"
    " CASE WHEN l.status IS NULL OR lower(trim(l.status)) = '' THEN 'pending' ELSE lower(trim(l.status)) END"
    " AS status FROM dashboard d LEFT JOIN latest2 l"
    " ON d.date = l.date AND d.store_id = l.store_id AND d.product_id = l.product_id"
)

REVIEW_PROGRESS_SQL = (
    REVIEW_QUEUE_SQL.replace(" SELECT d.date,", ", q AS (SELECT d.date,")
    + "), k AS (SELECT date, store_id, product_id, bool_or(status = 'approved') AS a,"
    " bool_or(status = 'edited') AS e, bool_or(status = 'rejected') AS r, count(*) AS n FROM q GROUP BY 1, 2, 3)"
    " SELECT CAST(sum(n) AS BIGINT) AS total, count(*) FILTER (WHERE a) AS approved,"
    " count(*) FILTER (WHERE e) AS edited, count(*) FILTER (WHERE r) AS rejected,"
    " count(*) - count(*) FILTER (WHERE a) - count(*) FILTER (WHERE e) - count(*) FILTER (WHERE r) AS pending"
    " FROM k"
)

INFER_PROMO_EVENT_FLAGS_SQL = (
    _ALL
    + "SELECT date, store_id, product_id,"
    " CAST(regexp_matches(lower(reason_flags), 'promo|discount|sale|offer|bogo|coupon|deal') AS INTEGER)"
    " AS promo_flag,"
    " CAST(regexp_matches(lower(reason_flags), 'festival|event|wedding|diwali|holiday') AS INTEGER) AS event_flag"
    " FROM scored"
)

FORECAST_METRICS_SQL = (
    "WITH x AS (SELECT CAST(units_sold AS DOUBLE) AS y, coalesce(greatest(CAST(units_sold AS DOUBLE)"
    " * (CAST((day(date) + store_id + product_id) % 9 AS DOUBLE) / 4.0::DOUBLE), 0.0::DOUBLE), 0.0::DOUBLE) AS p"
    " FROM sales_history WHERE units_sold IS NOT NULL)"
    " SELECT count(*) AS n, round(avg(abs(y - p)), 3) AS mae, round(sqrt(avg((y - p) * (y - p))), 3) AS rmse,"
    " round(avg(abs(y - p) / nullif(abs(y), 0.0)) * 100.0, 2) AS mape FROM x"
)

TRUE_LAG_FEATURES_SQL = (
    "WITH d AS (SELECT store_id, product_id, date, CAST(sum(units_sold) AS BIGINT) AS units_sold"
    " FROM sales_history WHERE date IS NOT NULL GROUP BY 1, 2, 3)"
    " SELECT d.store_id, d.product_id, d.date, d.units_sold, l7.units_sold AS lag_7, l14.units_sold AS lag_14,"
    " (SELECT avg(p.units_sold) FROM d p WHERE p.store_id = d.store_id AND p.product_id = d.product_id"
    " AND p.date BETWEEN d.date - INTERVAL 7 DAY AND d.date - INTERVAL 1 DAY) AS rolling_avg_7"
    " FROM d LEFT JOIN d l7 ON l7.store_id = d.store_id AND l7.product_id = d.product_id"
    " AND l7.date = d.date - INTERVAL 7 DAY"
    " LEFT JOIN d l14 ON l14.store_id = d.store_id AND l14.product_id = d.product_id"
    " AND l14.date = d.date - INTERVAL 14 DAY"
)

FILTER_REPORT_SCOPE_SQL = (
    "WITH " + _BASE
    + ", r AS (SELECT s.date, s.store_id, s.product_id, s.units_sold, s.sell_price, s.inventory_on_hand,"
    " s.stockout_flag, st1.city FROM s_ord s LEFT JOIN st1 ON s.store_id = st1.store_id),"
    " top_city AS (SELECT city FROM r WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),"
    " top_product AS (SELECT product_id FROM r GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)"
    " SELECT * FROM r WHERE city = (SELECT city FROM top_city)"
    " AND product_id = (SELECT product_id FROM top_product)"
    " AND date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
)

RESOLVE_DEMAND_MEASURE_SQL = (
    _ALL
    + "SELECT 'dashboard' AS source, date, store_id, product_id, adjusted_demand AS f FROM dashboard"
    " UNION ALL SELECT 'predicted_only', date, store_id, product_id, predicted_units FROM dashboard"
    " UNION ALL SELECT 'sales', date, store_id, product_id, CAST(units_sold AS DOUBLE) FROM sales_history"
)

READ_REPORT_SOURCE_SQL = (
    _ALL
    + "SELECT date, city, store_id, product_id, predicted_units, adjusted_demand, reason_flags FROM dashboard"
)

STREAM_ALERT_DIGEST_SQL = (
    _ALL
    + "SELECT store_id, product_id, date, city, inventory_on_hand, adjusted_demand, reason_flags FROM alerts"
    " WHERE stockout_risk"
)

CRITICAL_ALERT_DIGEST_SQL = (
    _ALL
    + ", crit AS (SELECT * FROM alerts WHERE lower(risk_severity) LIKE '%stockout%'),"
    " ranked AS (SELECT *, row_number() OVER (ORDER BY date NULLS LAST, store_id, product_id,"
    " adjusted_demand DESC NULLS LAST, city NULLS LAST, inventory_on_hand NULLS LAST, reason_flags NULLS LAST)"
    " AS position FROM crit)"
    " SELECT CAST(position AS INTEGER) AS position, product_id, store_id, city, inventory_on_hand, adjusted_demand,"
    " reason_flags, (SELECT count(*) FROM crit) AS total, greatest((SELECT count(*) FROM crit) - 20, 0) AS overflow"
    " FROM ranked WHERE position <= 20"
)

ALERT_DETAILS_SQL = (
    _ALL
    + ", kinds AS (SELECT *, CASE WHEN stockout_risk THEN 'Stockout' ELSE 'Overstock' END AS alert_type"
    " FROM alerts),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY alert_type ORDER BY date NULLS LAST, store_id,"
    " product_id, adjusted_demand DESC NULLS LAST, city NULLS LAST, inventory_on_hand NULLS LAST,"
    " recommended_inventory NULLS LAST, reason_flags NULLS LAST) AS position FROM kinds)"
    " SELECT alert_type, CAST(position AS INTEGER) AS position, date, city, store_id, product_id,"
    " inventory_on_hand, adjusted_demand, recommended_inventory, reason_flags FROM ranked WHERE position <= 200"
)

FLAG_CATEGORIES_SQL = (
    _ALL
    + ", c AS (SELECT date, store_id, product_id, reason_flags, lower(reason_flags) AS t FROM scored)"
    " SELECT date, store_id, product_id, reason_flags,"
    " CASE WHEN reason_flags IS NULL OR length(trim(reason_flags)) = 0"
    " OR lower(trim(reason_flags)) IN ('nan', 'none') THEN ['—']"
    " WHEN t LIKE '%spike%' OR t LIKE '%surge%' OR t LIKE '%drop%' OR t LIKE '%decline%'"
    " OR t LIKE '%event%' OR t LIKE '%festival%' OR t LIKE '%holiday%' OR t LIKE '%conflict%'"
    " THEN list_filter(["
    " CASE WHEN t LIKE '%spike%' OR t LIKE '%surge%' THEN 'Sudden Spike' END,"
    " CASE WHEN t LIKE '%drop%' OR t LIKE '%decline%' THEN 'Sudden Drop' END,"
    " CASE WHEN t LIKE '%event%' OR t LIKE '%festival%' OR t LIKE '%holiday%' OR t LIKE '%conflict%'"
    " THEN 'Event Conflict' END], lambda x: x IS NOT NULL)"
    " ELSE [CASE WHEN length(reason_flags) > 40 THEN substring(reason_flags, 1, 40) || '…'"
    " ELSE reason_flags END] END AS categories FROM c"
)

REVIEW_PAGE_SQL = (
    REVIEW_QUEUE_SQL.replace(" SELECT d.date,", ", q AS (SELECT d.date,")
    + "), n AS (SELECT count(*) AS n FROM q),"
    " pg AS (SELECT CASE WHEN 2 < greatest(1, CAST(ceil(n / 15.0) AS BIGINT)) THEN 2 ELSE 0 END AS p FROM n),"
    " ranked AS (SELECT row_number() OVER (ORDER BY date NULLS LAST, store_id, product_id,"
    " predicted_units NULLS LAST, adjusted_demand NULLS LAST, status NULLS LAST) AS row_no, * FROM q)"
    " SELECT row_no, date, store_id, product_id, predicted_units, adjusted_demand, status FROM ranked, pg"
    " WHERE row_no > pg.p * 15 AND row_no <= pg.p * 15 + 15"
)

_ACCEPTED_WITH_ORDER = (
    "WITH " + _BASE + ", lat AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    " PARTITION BY date, store_id, product_id ORDER BY (reviewed_at IS NULL), reviewed_at DESC, _o DESC) AS rn"
    " FROM re_ord) WHERE rn = 1),"
    " acc AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM lat"
    " WHERE lower(trim(status)) IN ('approved', 'edited') AND date IS NOT NULL),"
    " vals AS (SELECT *, coalesce(CASE WHEN (SELECT count(adjusted_units) FROM acc) = 0 THEN predicted_units"
    " ELSE adjusted_units END, 0.0::DOUBLE) AS v FROM acc),"
    " wd AS (SELECT isodow(date) AS dw, avg(v) AS m FROM vals GROUP BY 1),"
    " tot AS (SELECT sum(v) AS s, avg(v) AS m, count(*) AS n FROM vals),"
    " days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-12-27', DATE '2025-01-03', INTERVAL 1 DAY) t(d)),"
    " tags AS (SELECT date, first(status ORDER BY reviewed_at NULLS LAST, _o) AS s FROM vals GROUP BY date),"
    " proj AS (SELECT days.date, round_even(coalesce(wd.m, CASE WHEN tot.s > 0 THEN tot.m ELSE 0.0 END)"
    " * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS predicted,"
    " coalesce(upper(tags.s[1]) || tags.s[2:], 'Extrapolated') AS type"
    " FROM days CROSS JOIN tot LEFT JOIN wd ON isodow(days.date) = wd.dw LEFT JOIN tags ON tags.date = days.date"
    " WHERE tot.n > 0)"
)

SEVEN_DAY_PROJECTION_SQL = _ACCEPTED_WITH_ORDER + " SELECT * FROM proj ORDER BY date"

PROJECTION_KPIS_SQL = (
    _ACCEPTED_WITH_ORDER
    + " SELECT sum(predicted) AS total, avg(predicted) AS daily_mean,"
    " first(date ORDER BY predicted DESC, date) AS peak_date, max(predicted) AS peak_value FROM proj"
    " HAVING count(*) > 0"
)

INGEST_RETAIL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({bad})) AS rows_landed,"
    f" count(*) FILTER (WHERE {bad}) AS rows_quarantined FROM {name}"
    for name, bad in [
        ("sales_history", "store_id IS NULL OR product_id IS NULL"),
        ("promotions", "store_id IS NULL OR product_id IS NULL"),
        ("products", "product_id IS NULL"),
        ("stores", "store_id IS NULL"),
        ("weather", "date IS NULL OR city IS NULL"),
        ("events_calendar", "date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
         " OR try_strptime(date, '%Y-%m-%d') IS NULL"),
        ("feature_store", "store_id IS NULL OR product_id IS NULL"),
        ("web_traffic_signals", "store_id IS NULL OR product_id IS NULL"),
        ("store_capacity", "store_id IS NULL OR product_id IS NULL"),
        ("supplier_lead_times", "store_id IS NULL OR product_id IS NULL"),
        ("demand_volatility", "store_id IS NULL OR product_id IS NULL"),
        ("reviewer_edits", "store_id IS NULL OR product_id IS NULL"),
    ]
)

SCORE_CORE_TABLES_ONLY_SQL = """
WITH sales AS (
  SELECT s.date, coalesce(t.city, 'unknown') AS city, s.store_id, s.product_id, coalesce(s.units_sold, 0) AS units_sold,
    coalesce(s.inventory_on_hand, 0) AS inventory_on_hand, coalesce(s.stockout_flag, 0) AS stockout_flag,
    coalesce(CAST(isodow(s.date) IN (6, 7) AS INTEGER), 0) AS is_weekend
  FROM sales_history s LEFT JOIN stores t ON s.store_id = t.store_id),
predicted AS (SELECT *, coalesce(greatest(0.0::DOUBLE,
    units_sold * (CAST((day(date) + store_id + product_id) % 9 AS DOUBLE) / 4.0::DOUBLE)), 0.0::DOUBLE) AS predicted_units
  FROM sales),
adjusted AS (SELECT *, greatest(0.0::DOUBLE, predicted_units
    * CASE WHEN stockout_flag = 1 THEN 1.2::DOUBLE ELSE 1.0::DOUBLE END
    * CASE WHEN is_weekend = 1 THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END) AS adjusted_demand
  FROM predicted),
risk AS (SELECT *, inventory_on_hand < adjusted_demand AS stockout_risk,
    inventory_on_hand > adjusted_demand * 2.0::DOUBLE AS overstock_risk FROM adjusted)
SELECT date, city, store_id, product_id, units_sold, predicted_units, adjusted_demand,
  adjusted_demand + 0.15::DOUBLE * adjusted_demand + 7.0::DOUBLE * adjusted_demand AS recommended_inventory,
  0.15::DOUBLE * adjusted_demand AS safety_stock, 7.0::DOUBLE * adjusted_demand AS lead_time_demand,
  inventory_on_hand, stockout_flag, stockout_risk, overstock_risk,
  CASE WHEN stockout_risk THEN 'High' ELSE 'Low' END AS stockout_probability,
  CASE WHEN stockout_risk THEN '🔴 Critical – Stockout' WHEN overstock_risk THEN '🟡 Warning – Overstock'
       ELSE '🟢 OK' END AS risk_severity,
  coalesce(nullif(concat_ws(', ',
    CASE WHEN units_sold > 0 AND predicted_units > units_sold * 1.5::DOUBLE THEN 'Sudden Spike ↑'
         WHEN units_sold > 0 AND predicted_units < units_sold * 0.5::DOUBLE THEN 'Sudden Drop ↓' END,
    CASE WHEN is_weekend = 1 THEN 'Weekend Effect' END,
    CASE WHEN stockout_flag = 1 THEN 'Stockout Corrected' END), ''), 'Normal') AS reason_flags,
  0 AS promo_flag, 0.0::DOUBLE AS discount_pct, 0 AS impact_score, is_weekend, 0.0::DOUBLE AS volatility_score
FROM risk
"""

SCORE_WITH_OPTIONAL_SIGNALS_SQL = _ALL + """,
px1 AS (SELECT date, store_id, product_id, value AS price_index FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) AS rn
  FROM (SELECT *, row_number() OVER () AS _o FROM price_history)) WHERE rn = 1),
live1 AS (SELECT date, store_id, product_id, value AS signal_strength FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) AS rn
  FROM (SELECT *, row_number() OVER () AS _o FROM realtime_signals)) WHERE rn = 1),
scores AS (SELECT store_id, product_id, avg((value - 0.5::DOUBLE) * 40.0::DOUBLE) AS shift
  FROM forecast_review WHERE value IS NOT NULL GROUP BY ALL),
lively AS (SELECT r.*, coalesce(p.price_index, 0.0) AS price_index, coalesce(l.signal_strength, 0.0) AS signal_strength,
    r.mrp * (0.8::DOUBLE + coalesce(p.price_index, 0.5::DOUBLE) * 0.4::DOUBLE) AS regular,
    r.adjusted_before * CASE WHEN l.signal_strength > 0.7::DOUBLE THEN 1.3::DOUBLE ELSE 1.0::DOUBLE END AS demand,
    coalesce(b.shift, 0.0::DOUBLE) AS shift
  FROM r5 r
  LEFT JOIN px1 p ON r.date = p.date AND r.store_id = p.store_id AND r.product_id = p.product_id
  LEFT JOIN live1 l ON r.date = l.date AND r.store_id = l.store_id AND r.product_id = l.product_id
  LEFT JOIN scores b ON r.store_id = b.store_id AND r.product_id = b.product_id),
shifted AS (SELECT *, greatest(demand + shift, 0.0::DOUBLE) AS final_demand FROM lively)
SELECT date, store_id, product_id, price_index, regular AS regular_price,
  regular * (1.0::DOUBLE - discount_pct / 100.0::DOUBLE) AS promo_price, signal_strength, predicted_units,
  final_demand AS adjusted_demand,
  demand + demand * (0.15::DOUBLE + high_volatility * 0.05::DOUBLE) + demand * effective_lead_time
    * CASE WHEN tariff_risk_flag = 1 THEN 1.0::DOUBLE + 0.1::DOUBLE ELSE 1.0::DOUBLE END AS recommended_inventory,
  inventory_on_hand < final_demand AS stockout_risk, inventory_on_hand > final_demand * 2.0::DOUBLE AS overstock_risk
FROM shifted
"""

_SETTLED = """WITH settled AS (SELECT * EXCLUDE (_o) FROM (SELECT *, row_number() OVER () AS _o FROM sales_history)
  WHERE date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o DESC) = 1)"""

RECONCILE_SALES_HISTORY_SQL = _SETTLED + " SELECT * FROM settled"

STOCKOUT_RATE_BY_STORE_SQL = _SETTLED + """,
monthly AS (SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS sales_days,
  count(*) FILTER (WHERE stockout_flag = 1) AS stockout_days FROM settled GROUP BY ALL)
SELECT m.*, stockout_days / sales_days AS stockout_rate,
  CAST(1 + (SELECT count(*) FROM monthly o WHERE o.month = m.month
    AND o.stockout_days / o.sales_days > m.stockout_days / m.sales_days) AS INTEGER) AS stockout_rank
FROM monthly m
"""

CAMPAIGN_UPLIFT_SQL = _SETTLED + """,
named AS (SELECT date, store_id, product_id, coalesce(nullif(lower(trim(campaign_name)), ''), 'unknown') AS campaign
  FROM (SELECT *, row_number() OVER () AS _o FROM promotions)
  QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o) = 1),
sold AS (SELECT s.*, n.campaign FROM settled s LEFT JOIN named n USING (date, store_id, product_id)
  WHERE s.units_sold IS NOT NULL),
normal AS (SELECT store_id, product_id, avg(units_sold) AS normal FROM sold WHERE campaign IS NULL GROUP BY ALL),
sums AS (SELECT campaign, count(*) AS promoted_rows, count(normal) AS compared_rows,
  coalesce(CAST(sum(units_sold) FILTER (WHERE normal IS NOT NULL) AS BIGINT), 0) AS units,
  coalesce(sum(normal), 0.0) AS expected_units
  FROM sold LEFT JOIN normal USING (store_id, product_id) WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT *, CASE WHEN expected_units > 0 THEN 100.0::DOUBLE * (units / expected_units - 1.0::DOUBLE) END AS uplift_pct
FROM sums
"""

REVIEWER_FORECAST_VALUE_SQL = (
    "WITH accepted AS (" + ACCEPTED_REVIEWS_SQL + "), " + _SETTLED.removeprefix("WITH ") + """,
errors AS (SELECT a.reviewed_by, abs(a.predicted_units - s.units_sold) AS model, abs(a.adjusted_units - s.units_sold) AS own
  FROM accepted a LEFT JOIN settled s USING (date, store_id, product_id) WHERE a.status = 'edited')
SELECT reviewed_by, count(*) AS edits, count(model + own) AS compared_edits,
  avg(model) FILTER (WHERE own IS NOT NULL) AS model_mae, avg(own) FILTER (WHERE model IS NOT NULL) AS reviewer_mae,
  count(*) FILTER (WHERE own < model) AS improved_edits, count(*) FILTER (WHERE own > model) AS worsened_edits
FROM errors GROUP BY reviewed_by
""")

REPLENISHMENT_ORDERS_SQL = _ALL + """,
current AS (SELECT * FROM scored WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC, _o DESC) = 1)
SELECT store_id, product_id, city, date AS stock_date, inventory_on_hand, recommended_inventory,
  recommended_inventory - inventory_on_hand AS order_units
FROM current WHERE recommended_inventory > inventory_on_hand
"""

STOCK_TRANSFER_PLAN_SQL = _ALL + """,
gaps AS (SELECT store_id, product_id, inventory_on_hand - recommended_inventory AS gap FROM scored WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC, _o DESC) = 1),
laid AS (SELECT *, abs(gap) AS units, coalesce(sum(abs(gap)) OVER (PARTITION BY product_id, gap > 0 ORDER BY store_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM gaps WHERE gap <> 0)
SELECT s.product_id, s.store_id AS from_store_id, r.store_id AS to_store_id, s.units AS spare_units,
  r.units AS needed_units, least(s.start + s.units, r.start + r.units) - greatest(s.start, r.start) AS transfer_units
FROM laid s JOIN laid r ON s.product_id = r.product_id AND s.gap > 0 AND r.gap < 0
  AND s.start < r.start + r.units AND r.start < s.start + s.units
"""

REVIEWED_STOCK_PLAN_SQL = _ALL + ", accepted AS (" + ACCEPTED_REVIEWS_SQL + """),
last_rows AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY _o DESC) = 1),
final AS (SELECT s.*, a.status AS review, greatest(coalesce(a.adjusted_units, a.predicted_units), 0.0::DOUBLE) AS demand
  FROM last_rows s JOIN accepted a USING (date, store_id, product_id)
  WHERE coalesce(a.adjusted_units, a.predicted_units) IS NOT NULL),
planned AS (SELECT *, demand * (0.15::DOUBLE + high_volatility * 0.05::DOUBLE) AS safety, demand * effective_lead_time
  * CASE WHEN tariff_risk_flag = 1 THEN 1.0::DOUBLE + 0.1::DOUBLE ELSE 1.0::DOUBLE END AS lead_demand FROM final)
SELECT date, store_id, product_id, city, review AS status, demand AS final_demand, safety AS safety_stock,
  lead_demand AS lead_time_demand, demand + safety + lead_demand AS recommended_inventory, inventory_on_hand,
  inventory_on_hand < demand AS stockout_risk, inventory_on_hand > demand * 2.0::DOUBLE AS overstock_risk
FROM planned
"""
