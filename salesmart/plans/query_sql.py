"""Reference SQL (DuckDB dialect) stating what each named query returns.

The tables are views named ``erp_feed``, ``market_feed``, ``product_extract``,
``region_extract`` and ``landed_files``. The statements restate each query's
rules directly and independently of the Spark plans: YTD, for one, is a
self-join that counts the months present, not a running window. Tests run
both and compare.
"""

from __future__ import annotations

# Whitespace stripped from the ends of base names: Unicode White_Space plus
# the ASCII separators U+001C..U+001F, as Python's str.strip removes them.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

IN_HOUSE = "Molino Dorado"

DIMENSIONS = f"""
named_products AS (
    SELECT *, coalesce(nullif(product, ''), 'nan') AS nm,
           string_split(coalesce(nullif(product, ''), 'nan'), ' ')[-1] AS tok
    FROM product_extract
),
dim_product AS (
    SELECT product_id, category, product, brand, producer,
           CASE WHEN producer = '{IN_HOUSE}' THEN replace(tok, '-', '') END AS flavor,
           CASE WHEN producer = '{IN_HOUSE}' THEN regexp_replace(
               CASE WHEN tok = '' THEN nm ELSE replace(nm, tok, '') END,
               '^{_WS}+|{_WS}+$', '', 'g') END AS base_name
    FROM named_products
),
dim_region AS (SELECT region_id, country, nullif(region, '') AS region FROM region_extract),
dim_month AS (
    SELECT ((y - 2017) * 12 + m)::BIGINT AS month_id, y::INTEGER AS year, m::INTEGER AS month_num,
           ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][m] AS month_name
    FROM range(2017, 2022) AS t(y), range(1, 13) AS s(m)
)"""

PIPELINE = DIMENSIONS + """,
erp_keyed AS (
    SELECT *, nullif(flavor, '') AS k_flavor, nullif(base_name, '') AS k_base,
           nullif(country, '') AS k_country, nullif(region, '') AS k_region
    FROM erp_feed
),
erp_with_product AS (
    SELECT e.*, p.product_id FROM erp_keyed e LEFT JOIN dim_product p
      ON e.k_flavor IS NOT DISTINCT FROM p.flavor AND e.k_base IS NOT DISTINCT FROM p.base_name
),
erp_resolved AS (
    SELECT e.*, r.region_id FROM erp_with_product e LEFT JOIN dim_region r
      ON e.k_country IS NOT DISTINCT FROM nullif(r.country, '')
     AND e.k_region IS NOT DISTINCT FROM r.region
),
resolved AS (
    SELECT year, nullif(month_name, '') AS month_name, sales, region_id, product_id FROM erp_resolved
),
feed_union AS (
    SELECT * FROM resolved
    UNION ALL
    SELECT year, month_name, sales, region_id, product_id FROM market_feed
),
monthly AS (
    SELECT year, month_name, region_id, product_id,
           coalesce(sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END), 0.0) AS sales
    FROM feed_union
    WHERE year IS NOT NULL AND month_name IS NOT NULL AND region_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY year, month_name, region_id, product_id
),
with_month AS (
    SELECT m.region_id, m.product_id, m.year, m.month_name, d.month_id, d.month_num, m.sales
    FROM monthly m JOIN dim_month d ON m.year = d.year AND m.month_name = d.month_name
),
ytd AS (
    SELECT c.region_id, c.product_id, c.month_id,
           CASE WHEN count(*) = max(c.month_num) THEN sum(p.sales) END AS ytd_sales
    FROM with_month c JOIN with_month p
      ON p.region_id = c.region_id AND p.product_id = c.product_id AND p.year = c.year
     AND p.month_num <= c.month_num
    GROUP BY c.region_id, c.product_id, c.month_id
),
mom AS (
    SELECT c.region_id, c.product_id, c.month_id,
           CASE WHEN c.month_num = 1 OR p.sales IS NULL THEN NULL
                WHEN p.sales = 0 THEN CASE WHEN c.sales > 0 THEN 'inf'::DOUBLE
                                           WHEN c.sales < 0 THEN '-inf'::DOUBLE END
                ELSE round_even((c.sales - p.sales) / p.sales * 100, 0) + 0.0 END AS mom_pct
    FROM with_month c LEFT JOIN with_month p
      ON p.region_id = c.region_id AND p.product_id = c.product_id AND p.year = c.year
     AND p.month_num = c.month_num - 1
),
fact AS (
    SELECT w.region_id, w.product_id, w.sales, w.month_id, y.ytd_sales, m.mom_pct
    FROM with_month w
    JOIN ytd y USING (region_id, product_id, month_id)
    JOIN mom m USING (region_id, product_id, month_id)
)"""


def _pct(cur: str, prev: str) -> str:
    return (f"CASE WHEN {cur} IS NULL OR {prev} IS NULL THEN NULL "
            f"WHEN {prev} = 0 THEN CASE WHEN {cur} > 0 THEN 'inf'::DOUBLE WHEN {cur} < 0 THEN '-inf'::DOUBLE END "
            f"ELSE round_even(({cur} - {prev}) / {prev} * 100, 0) + 0.0 END")


SALES_FACT_BACKFILL = f"WITH {PIPELINE}\nSELECT * FROM fact"

MONTHLY_SALES = f"WITH {PIPELINE}\nSELECT year, month_name, region_id, product_id, sales FROM monthly"

UNION_FEEDS = f"WITH {PIPELINE}\nSELECT * FROM feed_union"

RESOLVE_ERP_FEED = f"WITH {PIPELINE}\nSELECT * FROM resolved"

ATTACH_MONTH_ID = f"""WITH {PIPELINE}
SELECT region_id, product_id, year, month_name, month_id, sales FROM with_month"""

YTD_SALES = f"""WITH {PIPELINE}
SELECT region_id, product_id, month_id, sales, ytd_sales FROM fact"""

MOM_PCT = f"""WITH {PIPELINE}
SELECT region_id, product_id, month_id, sales, mom_pct FROM fact"""

RUNNING_TOTAL_GAPS_ZERO = f"""WITH {PIPELINE},
running AS (
    SELECT c.region_id, c.product_id, c.month_id, sum(p.sales) AS ytd_sales
    FROM with_month c JOIN with_month p
      ON p.region_id = c.region_id AND p.product_id = c.product_id AND p.year = c.year
     AND p.month_num <= c.month_num
    GROUP BY c.region_id, c.product_id, c.month_id
)
SELECT w.region_id, w.product_id, w.month_id, w.sales, r.ytd_sales
FROM with_month w JOIN running r USING (region_id, product_id, month_id)"""

SERIES_GAPS = f"""WITH {PIPELINE},
prefix AS (
    SELECT region_id, product_id, year, m.month_num AS upto
    FROM (SELECT DISTINCT region_id, product_id, year FROM with_month) s, range(1, 13) AS m(month_num)
    WHERE (SELECT count(*) FROM with_month w WHERE w.region_id = s.region_id
           AND w.product_id = s.product_id AND w.year = s.year AND w.month_num <= m.month_num)
          = m.month_num
)
SELECT g.region_id, g.product_id, g.year::INTEGER AS year, min(month_num)::INTEGER AS first_month,
       max(month_num)::INTEGER AS last_month, count(*)::INTEGER AS months_present,
       (max(month_num) - min(month_num) + 1 - count(*))::INTEGER AS missing_inside,
       coalesce((SELECT max(upto) FROM prefix p WHERE p.region_id = g.region_id
                 AND p.product_id = g.product_id AND p.year = g.year), 0)::INTEGER AS ytd_complete_through
FROM with_month g GROUP BY g.region_id, g.product_id, g.year"""

LOOKUP_PRODUCT = f"""WITH {PIPELINE}
SELECT year, month_name, country, category, flavor, region, flavor_code, base_name, sales, product_id
FROM erp_with_product"""

LOOKUP_REGION = f"""WITH {PIPELINE}
SELECT e.year, e.month_name, e.country, e.category, e.flavor, e.region, e.flavor_code, e.base_name,
       e.sales, r.region_id
FROM erp_keyed e LEFT JOIN dim_region r
  ON e.k_country IS NOT DISTINCT FROM nullif(r.country, '') AND e.k_region IS NOT DISTINCT FROM r.region"""

DROP_UNRESOLVED = f"""WITH {PIPELINE}
SELECT *, (year IS NOT NULL AND month_name IS NOT NULL AND region_id IS NOT NULL
           AND product_id IS NOT NULL) AS kept
FROM feed_union"""

FILTER_MONTH = "SELECT * FROM erp_feed WHERE year = 2019 AND month_name = 'Mar'"

BUILD_DIM_PRODUCT = f"WITH {DIMENSIONS}\nSELECT * FROM dim_product"

BUILD_DIM_REGION = f"WITH {DIMENSIONS}\nSELECT * FROM dim_region"

PRODUCT_FLAVOR = f"WITH {DIMENSIONS}\nSELECT product_id, flavor FROM dim_product"

PRODUCT_BASE_NAME = f"WITH {DIMENSIONS}\nSELECT product_id, base_name FROM dim_product"

_MONTHS_LOWER = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

MONTH_NUMBER = f"""SELECT month_name, list_position({_MONTHS_LOWER}, lower(month_name))::INTEGER AS month_num
FROM (SELECT month_name FROM erp_feed UNION SELECT month_name FROM market_feed)
WHERE month_name IS NOT NULL"""

MONTH_NAME = """SELECT DISTINCT month(landed_at)::INTEGER AS month_num,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month(landed_at)] AS month_name
FROM landed_files WHERE landed_at IS NOT NULL"""

_PAIRS = """(SELECT year, month_name FROM erp_feed UNION SELECT year, month_name FROM market_feed)"""

PERIOD_KEY = f"""SELECT year, month_name,
       (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period
FROM {_PAIRS} WHERE year IS NOT NULL AND month_name IS NOT NULL"""

PREVIOUS_PERIOD = f"""SELECT DISTINCT period, strftime(strptime(period, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS previous
FROM (SELECT (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period
      FROM {_PAIRS} WHERE year IS NOT NULL AND month_name IS NOT NULL)"""

PCT_CHANGE = f"""WITH totals AS (
    SELECT region_id, year, month_name,
           coalesce(sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END), 0.0) AS cur,
           year * 12 + list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                     month_name) AS idx
    FROM market_feed
    WHERE region_id IS NOT NULL AND year IS NOT NULL
      AND month_name IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
    GROUP BY region_id, year, month_name
)
SELECT c.region_id, c.year, c.month_name, c.cur, p.cur AS prev, {_pct('c.cur', 'p.cur')} AS pct
FROM totals c JOIN totals p ON p.region_id = c.region_id AND p.idx = c.idx - 1"""

JOIN_PREVIOUS_MONTH = f"""WITH {PIPELINE}
SELECT c.region_id, c.product_id, c.month_id, c.sales, p.sales AS prev_sales, p.ytd_sales AS prev_ytd_sales
FROM with_month c LEFT JOIN (SELECT * FROM fact WHERE month_id = 26) p
  ON p.region_id = c.region_id AND p.product_id = c.product_id
WHERE c.month_id = 27"""

ADVANCE_METRICS = f"""WITH {PIPELINE}
SELECT c.region_id, c.product_id, c.sales, c.month_id, c.sales + p.ytd_sales AS ytd_sales,
       {_pct('c.sales', 'p.sales')} AS mom_pct
FROM with_month c LEFT JOIN (SELECT * FROM fact WHERE month_id = 26) p
  ON p.region_id = c.region_id AND p.product_id = c.product_id
WHERE c.month_id = 27"""

SCAN_FACT_MONTH = f"WITH {PIPELINE}\nSELECT * FROM fact WHERE month_id = 26"

LOAD_MONTH = SCAN_FACT_MONTH

LOAD_MONTH_RANGE = f"WITH {PIPELINE}\nSELECT * FROM fact WHERE month_id BETWEEN 25 AND 28"

RELOAD_MONTH = f"WITH {PIPELINE}\nSELECT * FROM fact WHERE month_id BETWEEN 25 AND 26"

LOAD_NEW_FILES = SALES_FACT_BACKFILL

REPAIR_YEAR_AFTER_LATE_FILE = SALES_FACT_BACKFILL

STREAM_MONTHLY_TOTALS = MONTHLY_SALES

UPSERT_FACT_MONTHS = f"""WITH {PIPELINE.replace("FROM erp_feed", "FROM (SELECT * REPLACE (sales * 2 AS sales) FROM erp_feed)")
                               .replace("FROM market_feed", "FROM (SELECT * REPLACE (sales * 2 AS sales) FROM market_feed)")}
SELECT * FROM fact WHERE month_id BETWEEN 1 AND 12
UNION ALL
SELECT * FROM ({SALES_FACT_BACKFILL}) WHERE month_id BETWEEN 13 AND 36"""

REGIONAL_MONTHLY_TOTALS = f"""WITH {PIPELINE}
SELECT f.region_id, r.country, r.region, f.month_id, sum(f.sales) AS sales, count(*) AS products
FROM fact f LEFT JOIN dim_region r USING (region_id)
GROUP BY f.region_id, r.country, r.region, f.month_id"""

CATEGORY_MONTHLY_TOTALS = f"""WITH {PIPELINE}
SELECT p.category, f.month_id, sum(f.sales) AS sales, count(*) AS rows
FROM fact f LEFT JOIN product_extract p USING (product_id)
GROUP BY p.category, f.month_id"""

PRODUCER_SHARE = f"""WITH {PIPELINE},
shares AS (
    SELECT f.region_id, f.month_id,
           sum(CASE WHEN p.producer = '{IN_HOUSE}' THEN f.sales ELSE 0 END) AS own_sales,
           sum(f.sales) AS total_sales
    FROM fact f LEFT JOIN product_extract p USING (product_id)
    GROUP BY f.region_id, f.month_id
)
SELECT *, CASE WHEN total_sales = 0 THEN NULL ELSE own_sales / total_sales END AS share FROM shares"""

TOP_PRODUCTS_BY_REGION_MONTH = f"""WITH {PIPELINE}
SELECT region_id, month_id, pos::INTEGER AS pos, product_id, sales FROM (
    SELECT a.region_id, a.month_id, a.product_id, a.sales,
           1 + (SELECT count(*) FROM fact b WHERE b.region_id = a.region_id AND b.month_id = a.month_id
                AND (round(b.sales, 4) > round(a.sales, 4)
                     OR (round(b.sales, 4) = round(a.sales, 4) AND b.product_id < a.product_id))) AS pos
    FROM fact a)
WHERE pos <= 3"""

YEAR_OVER_YEAR_CHANGE = f"""WITH {PIPELINE}
SELECT c.region_id, c.product_id, c.month_id, c.sales, p.sales AS last_year_sales,
       {_pct('c.sales', 'p.sales')} AS yoy_pct
FROM fact c JOIN fact p ON p.region_id = c.region_id AND p.product_id = c.product_id
 AND p.month_id = c.month_id - 12"""

ROLLING_THREE_MONTH_SALES = f"""WITH {PIPELINE}
SELECT c.region_id, c.product_id, c.month_id, sum(p.sales) AS rolling_sales, count(*)::INTEGER AS months
FROM fact c JOIN fact p ON p.region_id = c.region_id AND p.product_id = c.product_id
 AND p.month_id BETWEEN c.month_id - 2 AND c.month_id
GROUP BY c.region_id, c.product_id, c.month_id"""

QUARTERLY_SALES = f"""WITH {PIPELINE}
SELECT f.region_id, f.product_id, d.year, ((d.month_num - 1) // 3 + 1)::INTEGER AS quarter,
       sum(f.sales) AS sales, count(*)::INTEGER AS months
FROM fact f JOIN dim_month d USING (month_id)
GROUP BY f.region_id, f.product_id, d.year, quarter"""

ANNUAL_PRODUCT_RANKING = f"""WITH {PIPELINE},
yearly AS (
    SELECT d.year, f.product_id, sum(f.sales) AS sales
    FROM fact f JOIN dim_month d USING (month_id) GROUP BY d.year, f.product_id
)
SELECT a.year, a.product_id, a.sales,
       (1 + (SELECT count(*) FROM yearly b WHERE b.year = a.year AND round(b.sales, 4) > round(a.sales, 4)))::INTEGER AS rank
FROM yearly a"""

COUNTRY_ROLLUP = f"""WITH {PIPELINE},
placed AS (SELECT f.*, r.country FROM fact f LEFT JOIN dim_region r USING (region_id))
SELECT month_id, 'region' AS level, country, region_id, sum(sales) AS sales FROM placed
GROUP BY month_id, country, region_id
UNION ALL
SELECT month_id, 'country', country, NULL, sum(sales) FROM placed GROUP BY month_id, country
UNION ALL
SELECT month_id, 'all', NULL, NULL, sum(sales) FROM placed GROUP BY month_id"""

_REJECTS = """erp_matched AS (
    SELECT e.*,
           (SELECT count(*) FROM dim_product p WHERE e.k_flavor IS NOT DISTINCT FROM p.flavor
              AND e.k_base IS NOT DISTINCT FROM p.base_name) AS product_matches,
           (SELECT count(*) FROM dim_region r WHERE e.k_country IS NOT DISTINCT FROM nullif(r.country, '')
              AND e.k_region IS NOT DISTINCT FROM r.region) AS region_matches,
           EXISTS (SELECT 1 FROM dim_month d WHERE d.year = e.year AND d.month_name = e.month_name)
               AS in_calendar
    FROM erp_keyed e
),
erp_rejects AS (
    SELECT year, month_name, country, category, flavor, region, flavor_code, base_name, sales, source_file,
           CASE WHEN year IS NULL OR nullif(month_name, '') IS NULL THEN 'no_period'
                WHEN product_matches = 0 THEN 'no_product'
                WHEN region_matches = 0 THEN 'no_region'
                WHEN NOT in_calendar THEN 'outside_calendar' END AS reason
    FROM erp_matched
)"""

ERP_REJECTS = f"""WITH {PIPELINE}, {_REJECTS}
SELECT * FROM erp_rejects WHERE reason IS NOT NULL"""

STREAM_QUARANTINE_REJECTS = ERP_REJECTS

UNRESOLVED_SALES_BY_MONTH = f"""WITH {PIPELINE}, {_REJECTS},
market_rejects AS (
    SELECT m.*, CASE WHEN region_id IS NULL THEN 'no_region'
                     WHEN product_id IS NULL THEN 'no_product'
                     WHEN year IS NOT NULL AND month_name IS NOT NULL AND NOT EXISTS (
                          SELECT 1 FROM dim_month d WHERE d.year = m.year AND d.month_name = m.month_name)
                          THEN 'outside_calendar' END AS reason
    FROM market_feed m
),
lost AS (
    SELECT 'erp' AS feed, year, month_name, sales, reason FROM erp_rejects
    WHERE reason IS NOT NULL AND reason <> 'no_period'
    UNION ALL
    SELECT 'market', year, month_name, sales, reason FROM market_rejects WHERE reason IS NOT NULL
)
SELECT feed, (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period, reason,
       count(*) AS rows, coalesce(sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END), 0.0) AS sales
FROM lost GROUP BY ALL"""

_CHECKS = f"""
    sum((year IS NULL)::INT) AS null_year,
    sum((month_name IS NULL)::INT) AS null_month,
    sum(coalesce(month_name NOT IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
        AND lower(month_name) IN {tuple(m for m in ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'])},
        false)::INT) AS month_case,
    sum(coalesce(year < 2017 OR year > 2021, false)::INT) AS outside_calendar,
    sum((sales IS NULL OR isnan(sales))::INT) AS missing_sales,
    sum(coalesce(sales = -1, false)::INT) AS placeholder_sales,
    sum(coalesce(sales < 0 AND sales <> -1 AND NOT isnan(sales), false)::INT) AS negative_sales"""

VALIDATE_FEED_ROWS = f"""WITH {PIPELINE}, {_REJECTS},
erp_counts AS (
    SELECT 'erp' AS feed, {_CHECKS},
           sum((product_matches = 0)::INT) AS unknown_product, sum((region_matches = 0)::INT) AS unknown_region
    FROM erp_matched
),
market_counts AS (
    SELECT 'market' AS feed, {_CHECKS},
           sum((product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_extract))::INT)
               AS unknown_product,
           sum((region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM region_extract))::INT)
               AS unknown_region
    FROM market_feed
)
SELECT feed, check_name, coalesce(rows, 0)::BIGINT AS rows FROM (
    UNPIVOT (SELECT * FROM erp_counts UNION ALL SELECT * FROM market_counts)
    ON COLUMNS(* EXCLUDE (feed)) INTO NAME check_name VALUE rows)"""

MISFILED_ROWS = f"""WITH placed AS (
    SELECT 'market' AS feed, source_file,
           nullif(regexp_extract(source_file, '^inbound/market/([^/]+)/', 1), '') AS file_period,
           (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS own_period
    FROM market_feed WHERE year IS NOT NULL AND month_name IS NOT NULL
    UNION ALL
    SELECT 'erp', source_file,
           nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_([0-9]{{6}})', 1), ''),
           (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR
    FROM erp_feed WHERE year IS NOT NULL AND month_name IS NOT NULL
)
SELECT feed, source_file, file_period, own_period, count(*) AS rows FROM placed
WHERE file_period IS NOT NULL AND file_period <> own_period
GROUP BY ALL"""

PERIOD_GRID = f"""WITH rows_ AS (
    SELECT 'erp' AS feed, year, list_position({_MONTHS_LOWER}, lower(month_name)) AS month_num FROM erp_feed
    UNION ALL
    SELECT 'market', year, list_position({_MONTHS_LOWER}, lower(month_name)) FROM market_feed
),
years AS (SELECT DISTINCT feed, year FROM rows_ WHERE year IS NOT NULL),
months AS (SELECT DISTINCT feed, month_num FROM rows_ WHERE month_num IS NOT NULL),
counts AS (SELECT feed, year, month_num, count(*) AS n FROM rows_
           WHERE year IS NOT NULL AND month_num IS NOT NULL GROUP BY ALL)
SELECT y.feed, y.year, m.month_num::INTEGER AS month_num, coalesce(c.n, 0)::BIGINT AS rows
FROM years y JOIN months m ON m.feed = y.feed
LEFT JOIN counts c ON c.feed = y.feed AND c.year = y.year AND c.month_num = m.month_num"""

VALUE_FREQUENCIES = """WITH vals AS (
    SELECT 'erp' AS feed, 'year' AS column_name, year::VARCHAR AS value FROM erp_feed WHERE year IS NOT NULL
    UNION ALL SELECT 'erp', 'month_name', month_name FROM erp_feed WHERE month_name IS NOT NULL
    UNION ALL SELECT 'market', 'year', year::VARCHAR FROM market_feed WHERE year IS NOT NULL
    UNION ALL SELECT 'market', 'month_name', month_name FROM market_feed WHERE month_name IS NOT NULL
),
counts AS (SELECT feed, column_name, value, count(*) AS rows FROM vals GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY feed, column_name ORDER BY rows DESC, value ASC)::INTEGER AS pos
FROM counts"""

DUPLICATE_ROWS_REPORT = """WITH groups AS (
    SELECT 'erp' AS feed, count(*) AS n, any_value(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS s
    FROM erp_feed
    GROUP BY year, month_name, country, category, flavor, region, flavor_code, base_name, sales
    UNION ALL
    SELECT 'market', count(*), any_value(CASE WHEN isnan(sales) THEN NULL ELSE sales END)
    FROM market_feed GROUP BY year, month_name, sales, region_id, product_id
)
SELECT feed, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, coalesce(sum((n - 1) * coalesce(s, 0)), 0.0) AS repeated_sales
FROM groups GROUP BY feed"""

RESENT_FILES = """WITH files AS (
    SELECT 'erp' AS feed, source_file, min(landed_at) AS landed_at, count(*) AS rows,
           list_sort(list(struct_pack(a := year, b := month_name, c := country, d := category, e := flavor,
                                      f := region, g := flavor_code, h := base_name, i := sales))) AS content
    FROM erp_feed GROUP BY source_file
    UNION ALL
    SELECT 'market', source_file, min(landed_at), count(*),
           list_sort(list(struct_pack(a := year, b := month_name, c := NULL::VARCHAR, d := NULL::VARCHAR,
                                      e := NULL::VARCHAR, f := NULL::VARCHAR, g := region_id::VARCHAR,
                                      h := product_id::VARCHAR, i := sales)))
    FROM market_feed GROUP BY source_file
)
SELECT a.feed, a.source_file AS original_file, b.source_file AS resent_file, a.rows
FROM files a JOIN files b ON a.feed = b.feed AND a.content = b.content AND a.source_file <> b.source_file
 AND (a.landed_at < b.landed_at OR (a.landed_at = b.landed_at AND a.source_file < b.source_file))"""

LANDING_INVENTORY = """WITH counts AS (
    SELECT source_file, count(*) AS n FROM (
        SELECT source_file FROM erp_feed UNION ALL SELECT source_file FROM market_feed) GROUP BY source_file
)
SELECT l.file_id, l.file_path, l.feed, l.landed_at, coalesce(c.n, 0)::BIGINT AS rows,
       CASE WHEN starts_with(regexp_extract(l.file_path, '[^/]*$'), '_') THEN 'marker'
            WHEN coalesce(c.n, 0) > 0 THEN 'data'
            WHEN l.feed IS NOT NULL THEN 'empty' ELSE 'other' END AS kind
FROM landed_files l LEFT JOIN counts c ON c.source_file = l.file_path"""

LATE_ARRIVAL_LAG = f"""WITH lags AS (
    SELECT 'erp' AS feed, source_file, year, month_name, landed_at FROM erp_feed
    UNION ALL SELECT 'market', source_file, year, month_name, landed_at FROM market_feed
)
SELECT feed, ((year(landed_at) * 12 + month(landed_at))
              - (year * 12 + list_position({_MONTHS_LOWER}, lower(month_name))))::INTEGER AS lag_months,
       count(*) AS rows, count(DISTINCT source_file) AS files
FROM lags WHERE year IS NOT NULL AND month_name IS NOT NULL GROUP BY ALL"""

STREAM_LATE_FILE_ALERTS = f"""WITH rows_ AS (
    SELECT 'erp' AS feed, source_file, landed_at,
           (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period
    FROM erp_feed WHERE year IS NOT NULL AND month_name IS NOT NULL
    UNION ALL
    SELECT 'market', source_file, landed_at,
           (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR
    FROM market_feed WHERE year IS NOT NULL AND month_name IS NOT NULL
),
files AS (SELECT feed, source_file, min(landed_at) AS landed_at, min(period) AS min_period,
                 max(period) AS max_period FROM rows_ GROUP BY feed, source_file),
seen AS (
    SELECT f.feed, f.source_file, f.landed_at, f.min_period,
           (SELECT max(g.max_period) FROM files g WHERE g.feed = f.feed AND g.landed_at < f.landed_at)
               AS max_seen_period
    FROM files f
)
SELECT * FROM seen WHERE min_period < max_seen_period"""

FEED_OVERLAP = f"""WITH {PIPELINE},
keyed AS (
    SELECT 'erp' AS feed, d.month_id, r.region_id, r.product_id, r.sales
    FROM resolved r JOIN dim_month d ON d.year = r.year AND d.month_name = r.month_name
    WHERE r.region_id IS NOT NULL AND r.product_id IS NOT NULL
    UNION ALL
    SELECT 'market', d.month_id, m.region_id, m.product_id, m.sales
    FROM market_feed m JOIN dim_month d ON d.year = m.year AND d.month_name = m.month_name
    WHERE m.region_id IS NOT NULL AND m.product_id IS NOT NULL
),
sums AS (
    SELECT month_id, region_id, product_id,
           coalesce(sum(CASE WHEN feed = 'erp' AND NOT isnan(sales) THEN sales END), 0.0) AS erp_sales,
           coalesce(sum(CASE WHEN feed = 'market' AND NOT isnan(sales) THEN sales END), 0.0) AS market_sales,
           count(*) FILTER (WHERE feed = 'erp') AS erp_rows,
           count(*) FILTER (WHERE feed = 'market') AS market_rows
    FROM keyed GROUP BY ALL
)
SELECT * FROM sums WHERE erp_rows > 0 AND market_rows > 0"""

SALES_CONSERVATION_CHECK = f"""WITH {PIPELINE}, {_REJECTS},
inputs AS (
    SELECT d.month_id,
           coalesce(sum(CASE WHEN isnan(u.sales) THEN NULL ELSE u.sales END), 0.0) AS input_sales,
           coalesce(sum(CASE WHEN (u.region_id IS NULL OR u.product_id IS NULL) AND NOT isnan(u.sales)
                             THEN u.sales END), 0.0) AS rejected_sales
    FROM feed_union u JOIN dim_month d ON d.year = u.year AND d.month_name = u.month_name
    GROUP BY d.month_id
),
multiplied AS (
    SELECT d.month_id, count(*) AS multiplied_rows
    FROM erp_matched e JOIN dim_month d ON d.year = e.year AND d.month_name = e.month_name
    WHERE greatest(e.product_matches, 1) * greatest(e.region_matches, 1) > 1
    GROUP BY d.month_id
)
SELECT i.month_id, i.input_sales, i.rejected_sales,
       coalesce((SELECT sum(sales) FROM fact f WHERE f.month_id = i.month_id), 0.0) AS fact_sales,
       coalesce(m.multiplied_rows, 0)::BIGINT AS multiplied_rows
FROM inputs i LEFT JOIN multiplied m USING (month_id)"""

LOOKUP_KEY_COLLISIONS = f"""WITH {DIMENSIONS}
SELECT flavor, base_name, count(*) AS products, list_sort(list(product_id)) AS product_ids
FROM dim_product GROUP BY flavor, base_name HAVING count(*) > 1"""

_ERP_TEXT = """year, nullif(month_name, '') AS month_name, nullif(country, '') AS country,
       nullif(category, '') AS category, nullif(flavor, '') AS flavor, nullif(region, '') AS region,
       nullif(flavor_code, '') AS flavor_code, nullif(base_name, '') AS base_name, sales"""

SCAN_CSV_TREE = "SELECT year, month_name, sales, region_id, product_id, source_file FROM market_feed"

SCAN_PERIOD = """SELECT year, month_name, sales, region_id, product_id, source_file FROM market_feed
WHERE regexp_matches(source_file, '^inbound/market/201902/[^/]+$') AND lower(source_file) LIKE '%.csv'"""

SCAN_CSV_HEADERLESS = f"""SELECT {_ERP_TEXT}, source_file FROM erp_feed WHERE lower(source_file) LIKE '%.csv'"""

SCAN_NAME_PREFIX = f"""SELECT {_ERP_TEXT}, source_file FROM erp_feed
WHERE starts_with(lower(regexp_extract(source_file, '[^/]*$')), 'erpsales')"""

LAND_ERP_FEED = f"""SELECT {_ERP_TEXT},
       (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period
FROM erp_feed WHERE year IS NOT NULL AND month_name IS NOT NULL"""

LAND_MARKET_FEED = f"""SELECT year, month_name, sales, region_id, product_id,
       (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period
FROM market_feed WHERE year IS NOT NULL AND month_name IS NOT NULL"""

FEED_COMPLETENESS = f"""WITH placed AS (
    SELECT 'erp' AS feed, year, month_name, source_file, landed_at FROM erp_feed
    UNION ALL SELECT 'market', year, month_name, source_file, landed_at FROM market_feed
)
SELECT feed, (year * 100 + list_position({_MONTHS_LOWER}, lower(month_name)))::VARCHAR AS period,
       count(DISTINCT source_file) AS files, count(*) AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM placed WHERE year IS NOT NULL AND month_name IS NOT NULL GROUP BY ALL"""

PRODUCT_LIFECYCLE = f"""WITH {PIPELINE}
SELECT product_id, min(month_id) AS first_month_id, max(month_id) AS last_month_id,
       count(DISTINCT month_id) AS months_sold, count(DISTINCT region_id) AS regions, sum(sales) AS sales
FROM fact GROUP BY product_id"""

RESTATED_SALES = f"""WITH {PIPELINE},
landed AS (
    SELECT year, month_name, sales, region_id, product_id, source_file, landed_at FROM erp_resolved
    UNION ALL
    SELECT year, month_name, sales, region_id, product_id, source_file, landed_at FROM market_feed
),
timed AS (
    SELECT l.*, d.month_id, l.landed_at >= make_date(d.year, d.month_num, 1) + INTERVAL 2 MONTH AS late,
           CASE WHEN isnan(sales) THEN NULL ELSE sales END AS amount
    FROM landed l JOIN dim_month d ON l.year = d.year AND l.month_name = d.month_name
    WHERE region_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT region_id, product_id, month_id,
       CASE WHEN count(*) FILTER (NOT late) > 0 THEN coalesce(sum(amount) FILTER (NOT late), 0.0) END AS published_sales,
       coalesce(sum(amount), 0.0) AS sales, count(*) FILTER (late) AS late_rows,
       count(DISTINCT source_file) FILTER (late) AS late_files, max(landed_at) FILTER (late) AS last_landed_at
FROM timed GROUP BY region_id, product_id, month_id HAVING late_rows > 0"""

_KEPT = PIPELINE.replace("FROM erp_feed", "FROM erp_kept").replace("FROM market_feed", "FROM market_kept")

WITHDRAW_RESENT_FILES = f"""WITH resent AS ({RESENT_FILES}),
erp_kept AS (SELECT * FROM erp_feed WHERE source_file NOT IN (SELECT resent_file FROM resent WHERE feed = 'erp')),
market_kept AS (SELECT * FROM market_feed WHERE source_file NOT IN (SELECT resent_file FROM resent WHERE feed = 'market')),
{_KEPT}
SELECT f.*, o.sales AS old_sales
FROM fact f LEFT JOIN ({SALES_FACT_BACKFILL}) o USING (region_id, product_id, month_id)"""

OPEN_CALENDAR_YEAR = SALES_FACT_BACKFILL.replace("range(2017, 2022)", "range(2017, 2023)")

PUBLISH_SALES_MART = f"""WITH {PIPELINE}
SELECT f.*, m.year, m.month_name, r.country, r.region, p.category, p.product, p.brand, p.producer, p.flavor, p.base_name
FROM fact f LEFT JOIN dim_month m USING (month_id) LEFT JOIN dim_region r USING (region_id)
LEFT JOIN dim_product p USING (product_id)"""

SEASONALLY_ADJUSTED_SALES = f"""WITH {PIPELINE},
grid AS (
    SELECT r.region_id, m.month_id, m.month_num, coalesce(sum(f.sales), 0.0) AS sales
    FROM (SELECT DISTINCT region_id FROM fact) r CROSS JOIN dim_month m
    LEFT JOIN fact f ON f.region_id = r.region_id AND f.month_id = m.month_id
    GROUP BY r.region_id, m.month_id, m.month_num
),
trends AS (
    SELECT g.region_id, g.month_id, g.month_num, g.sales,
           CASE WHEN count(*) = 13 THEN sum(o.sales * CASE WHEN abs(o.month_id - g.month_id) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM grid g JOIN grid o ON o.region_id = g.region_id AND abs(o.month_id - g.month_id) <= 6
    GROUP BY g.region_id, g.month_id, g.month_num, g.sales
),
usual AS (SELECT region_id, month_num, avg(sales - trend) AS usual FROM trends GROUP BY region_id, month_num),
level AS (SELECT region_id, avg(usual) AS level FROM usual GROUP BY region_id)
SELECT region_id, month_id, sales, trend, usual - level AS season, sales - (usual - level) AS adjusted_sales
FROM trends JOIN usual USING (region_id, month_num) JOIN level USING (region_id)"""

SALES_FACT_VERSIONS = f"""WITH {PIPELINE},
landed AS (
    SELECT region_id, product_id, d.month_id, landed_at, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS amount
    FROM (SELECT year, month_name, region_id, product_id, landed_at, sales FROM erp_resolved
          UNION ALL SELECT year, month_name, region_id, product_id, landed_at, sales FROM market_feed) l
    JOIN dim_month d ON l.year = d.year AND l.month_name = d.month_name
    WHERE region_id IS NOT NULL AND product_id IS NOT NULL
),
moments AS (SELECT DISTINCT region_id, product_id, month_id, landed_at AS known_from FROM landed)
SELECT region_id, product_id, month_id, known_from,
       min(landed_at) FILTER (landed_at > known_from) AS known_to,
       coalesce(sum(amount) FILTER (landed_at <= known_from), 0.0) AS sales
FROM moments JOIN landed USING (region_id, product_id, month_id)
GROUP BY region_id, product_id, month_id, known_from"""
