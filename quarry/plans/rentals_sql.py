"""Independent SQL (DuckDB dialect) for the rental bronze and silver layers and the census medians,
used by the tests as an independent oracle.

Statements read ``listing_scrapes``, ``lga_codes``, ``lga_suburbs`` and ``census_g02``. The time
standing in for a missing scrape date is the first moment after the latest landed file's month.
"""


def _digits(c: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _date(c: str) -> str:
    return (f"CASE WHEN contains(trim({c}), '/') THEN try_strptime(trim({c}), '%d/%m/%Y')::DATE "
            f"ELSE try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')::DATE END")


def _clean(c: str, junk: str, default: str) -> str:
    return f"CASE WHEN lower(trim({c})) IS NULL OR lower(trim({c})) IN {junk} THEN {default} ELSE lower(trim({c})) END"


def _key_part(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE 'V' || length({c}) || ':' || {c} END"


_AS_OF = """(SELECT max(make_date(CAST(regexp_extract(source_file, '(\\d{1,2})_(\\d{4})', 2) AS INT),
                       CAST(regexp_extract(source_file, '(\\d{1,2})_(\\d{4})', 1) AS INT), 1))
                + INTERVAL 1 MONTH FROM listing_scrapes)"""

_COLUMNS = ["LISTING_ID", "SCRAPE_ID", "SCRAPED_DATE", "HOST_ID", "HOST_NAME", "HOST_SINCE", "HOST_IS_SUPERHOST",
            "HOST_NEIGHBOURHOOD", "LISTING_NEIGHBOURHOOD", "PROPERTY_TYPE", "ROOM_TYPE", "ACCOMMODATES", "PRICE",
            "HAS_AVAILABILITY", "AVAILABILITY_30", "NUMBER_OF_REVIEWS", "REVIEW_SCORES_RATING", "REVIEW_SCORES_ACCURACY",
            "REVIEW_SCORES_CLEANLINESS", "REVIEW_SCORES_CHECKIN", "REVIEW_SCORES_COMMUNICATION", "REVIEW_SCORES_VALUE"]

BRONZE_LISTINGS_SQL = f"""
SELECT sha256({_key_part('LISTING_ID')} || '|' || {_key_part('HOST_ID')} || '|' || {_key_part('SCRAPED_DATE')}) AS id,
       {", ".join(_COLUMNS)}
FROM listing_scrapes
"""


def _score(c: str, default: int) -> str:
    return f"coalesce(TRY_CAST(nullif({c}, 'NaN') AS DECIMAL(5,2)), {default})::DECIMAL(5,2)"


SILVER_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT id, {_digits('LISTING_ID')} AS listing_id, {_digits('SCRAPE_ID')} AS scrape_id,
         {_date('SCRAPED_DATE')} AS scraped_date, {_date('HOST_SINCE')} AS host_since, {_digits('HOST_ID')} AS host_id,
         lower(HOST_NAME) AS host_name, coalesce(HOST_IS_SUPERHOST = 't', false) AS is_superhost,
         lower(CASE WHEN HOST_NEIGHBOURHOOD = 'NaN' THEN 'no address' ELSE HOST_NEIGHBOURHOOD END) AS host_neighbourhood,
         lower(CASE WHEN LISTING_NEIGHBOURHOOD = 'NaN' THEN 'no address' ELSE LISTING_NEIGHBOURHOOD END)
           AS listing_neighbourhood,
         lower(PROPERTY_TYPE) AS property_type, lower(ROOM_TYPE) AS room_type,
         {_digits('ACCOMMODATES', 'INTEGER')} AS accommodates,
         CASE WHEN PRICE IS NULL OR PRICE IN ('0', 'NaN') THEN 0
              ELSE coalesce(TRY_CAST(PRICE AS DECIMAL(10,2)), 0) END::DECIMAL(10,2) AS price,
         coalesce(HAS_AVAILABILITY = 't', false) AS has_availability,
         coalesce(TRY_CAST(nullif(AVAILABILITY_30, 'NaN') AS INTEGER), 0) AS availability_30,
         coalesce(TRY_CAST(nullif(NUMBER_OF_REVIEWS, 'NaN') AS INTEGER), 0) AS review_count,
         {_score('REVIEW_SCORES_RATING', 100)} AS review_scores_rating,
         {_score('REVIEW_SCORES_ACCURACY', 10)} AS review_scores_accuracy,
         {_score('REVIEW_SCORES_CLEANLINESS', 10)} AS review_scores_cleanliness,
         {_score('REVIEW_SCORES_CHECKIN', 10)} AS review_scores_checkin,
         {_score('REVIEW_SCORES_COMMUNICATION', 10)} AS review_scores_communication,
         {_score('REVIEW_SCORES_VALUE', 100)} AS review_scores_value
  FROM ({BRONZE_LISTINGS_SQL})
) WHERE listing_id IS NOT NULL OR host_id IS NOT NULL
"""

_SCRAPED = f"coalesce(CAST({_date('SCRAPED_DATE')} AS TIMESTAMP), {_AS_OF})"

SILVER_LISTING_DIM_SQL = f"""
SELECT id, {_digits('LISTING_ID')} AS listing_id, {_digits('HOST_ID')} AS host_id, {_digits('SCRAPE_ID')} AS scrape_id,
       {_SCRAPED} AS scraped_date, lower(trim(PROPERTY_TYPE)) AS property_type, lower(trim(ROOM_TYPE)) AS room_type,
       coalesce(lower(trim(HAS_AVAILABILITY)) IN ('t', 'true', 'yes', '1'), false) AS has_availability,
       {_clean('LISTING_NEIGHBOURHOOD', "('nan', 'unknown', '')", "'no neighbourhood'")} AS listing_neighbourhood
FROM ({BRONZE_LISTINGS_SQL}) WHERE regexp_full_match(LISTING_ID, '[0-9]+')
"""

SILVER_HOST_SQL = f"""
SELECT host_id, host_name, host_since, is_superhost, host_neighbourhood, scraped_date FROM (
  SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY scraped_date DESC NULLS LAST, host_name DESC NULLS LAST,
                               host_since DESC NULLS LAST, is_superhost DESC NULLS LAST,
                               host_neighbourhood DESC NULLS LAST) AS rn
  FROM (
    SELECT {_digits('HOST_ID')} AS host_id,
           CASE WHEN lower(trim(HOST_NAME)) IS NULL OR lower(trim(HOST_NAME)) IN ('nan', 'none', '') THEN HOST_ID
                ELSE lower(trim(HOST_NAME)) END AS host_name,
           coalesce({_date('HOST_SINCE')}, DATE '1900-01-01') AS host_since,
           coalesce(HOST_IS_SUPERHOST = 't', false) AS is_superhost,
           {_clean('HOST_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")} AS host_neighbourhood,
           {_SCRAPED} AS scraped_date
    FROM listing_scrapes WHERE regexp_full_match(HOST_ID, '[0-9]+')
  )
) WHERE rn = 1
"""

_CODES = "(SELECT lower(trim(LGA_NAME)) AS lga_name, min(LGA_CODE) AS lga_code FROM lga_codes GROUP BY 1)"

SILVER_LISTING_AREA_SQL = f"""
SELECT a.listing_neighbourhood, coalesce(c.lga_code, 'unknown') AS lga_code, c.lga_name, a.scraped_date
FROM (
  SELECT {_clean('LISTING_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")} AS listing_neighbourhood,
         max({_SCRAPED}) AS scraped_date
  FROM listing_scrapes GROUP BY 1
) a LEFT JOIN {_CODES} c ON a.listing_neighbourhood = c.lga_name
"""

SILVER_HOST_AREA_SQL = f"""
SELECT a.host_neighbourhood, coalesce(c.lga_code, 'unknown') AS lga_code, coalesce(s.lga_name, 'no address') AS lga_name,
       a.scraped_date
FROM (
  SELECT {_clean('HOST_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")} AS host_neighbourhood,
         max({_SCRAPED}) AS scraped_date
  FROM listing_scrapes GROUP BY 1
) a
LEFT JOIN (SELECT lower(trim(SUBURB_NAME)) AS suburb, min(lower(trim(LGA_NAME))) AS lga_name FROM lga_suburbs GROUP BY 1) s
  ON a.host_neighbourhood = s.suburb
LEFT JOIN {_CODES} c ON coalesce(s.lga_name, 'no address') = c.lga_name
"""

CENSUS_MEDIANS_SQL = """
SELECT TRY_CAST(replace(LGA_CODE_2016, 'LGA', '') AS INTEGER) AS lga_code,
       TRY_CAST(trim(Median_age_persons) AS INTEGER) AS median_age,
       TRY_CAST(trim(Median_mortgage_repay_monthly) AS INTEGER) AS median_mortgage_repay,
       TRY_CAST(trim(Median_tot_prsnl_inc_weekly) AS INTEGER) AS median_personal_income,
       TRY_CAST(trim(Median_rent_weekly) AS INTEGER) AS median_rent,
       TRY_CAST(trim(Median_tot_fam_inc_weekly) AS INTEGER) AS median_family_income,
       TRY_CAST(trim(Average_num_psns_per_bedroom) AS DECIMAL(3,1)) AS average_persons_per_bedroom,
       TRY_CAST(trim(Median_tot_hhd_inc_weekly) AS INTEGER) AS median_household_income,
       TRY_CAST(trim(Average_household_size) AS DECIMAL(3,1)) AS average_household_size
FROM census_g02
"""

# Loads in month order with the time that ends each load's month.
_RUNS = """
files AS (
  SELECT DISTINCT source_file,
         make_date(CAST(regexp_extract(source_file, '(\\d{1,2})_(\\d{4})', 2) AS INT),
                   CAST(regexp_extract(source_file, '(\\d{1,2})_(\\d{4})', 1) AS INT), 1) AS m
  FROM listing_scrapes
), runs AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY m NULLS LAST, source_file) AS INTEGER) AS run,
         CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS as_of
  FROM files
)"""


def _area_history(key_expr: str) -> str:
    """Versions of an area key over the monthly loads: the key's latest scrape time after each load,
    a missing time counting as that load's end of month; a version opens when that time grows."""
    return f"""
WITH {_RUNS}, r AS (
  SELECT {key_expr} AS k, CAST({_date('SCRAPED_DATE')} AS TIMESTAMP) AS t, runs.run
  FROM listing_scrapes JOIN runs USING (source_file)
), per AS (
  SELECT k, run, max(t) AS d, bool_or(t IS NULL) AS u FROM r GROUP BY ALL
), firstu AS (
  SELECT k, min(run) AS fu FROM per WHERE u GROUP BY 1
), cells AS (
  SELECT k, run FROM per UNION SELECT f.k, runs.run FROM firstu f JOIN runs ON runs.run >= f.fu
), c AS (
  SELECT cells.k, cells.run, runs.as_of,
         max(per.d) OVER w AS dmax, coalesce(bool_or(per.u) OVER w, false) AS uany
  FROM cells LEFT JOIN per USING (k, run) JOIN runs USING (run)
  WINDOW w AS (PARTITION BY cells.k ORDER BY cells.run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), e AS (
  SELECT k, run, CASE WHEN uany THEN greatest(coalesce(dmax, as_of), as_of) ELSE dmax END AS t FROM c
), v AS (
  SELECT *, lag(t) OVER (PARTITION BY k ORDER BY run) AS prev FROM e
)
SELECT k, t, lead(t) OVER (PARTITION BY k ORDER BY run) AS valid_to FROM v WHERE prev IS NULL OR t > prev
"""


SNAPSHOT_LISTING_AREA_SQL = f"""
SELECT h.k AS listing_neighbourhood, coalesce(c.lga_code, 'unknown') AS lga_code, c.lga_name, h.t AS scraped_date,
       h.t AS valid_from, h.valid_to
FROM ({_area_history(_clean('LISTING_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'"))}) h
LEFT JOIN {_CODES} c ON h.k = c.lga_name
"""

SNAPSHOT_HOST_AREA_SQL = f"""
SELECT h.k AS host_neighbourhood, coalesce(c.lga_code, 'unknown') AS lga_code,
       coalesce(s.lga_name, 'no address') AS lga_name, h.t AS scraped_date, h.t AS valid_from, h.valid_to
FROM ({_area_history(_clean('HOST_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'"))}) h
LEFT JOIN (SELECT lower(trim(SUBURB_NAME)) AS suburb, min(lower(trim(LGA_NAME))) AS lga_name FROM lga_suburbs GROUP BY 1) s
  ON h.k = s.suburb
LEFT JOIN {_CODES} c ON coalesce(s.lga_name, 'no address') = c.lga_name
"""


def _dim(history: str, key: str) -> str:
    return f"""
SELECT {key}, lga_code, lga_name, scraped_date,
       CASE WHEN valid_from = min(valid_from) OVER () THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END
         AS valid_from, valid_to
FROM ({history})
UNION ALL
SELECT 'unknown', '0', 'unknown', TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '1900-01-01 00:00:00', NULL
"""


DIM_LISTING_AREA_SQL = _dim(SNAPSHOT_LISTING_AREA_SQL, "listing_neighbourhood")
DIM_HOST_AREA_SQL = _dim(SNAPSHOT_HOST_AREA_SQL, "host_neighbourhood")

# Host rows of every load: all attributes are filled, so structs compare the same way as in Spark.
_HOST_ROWS = f"""
SELECT {_digits('HOST_ID')} AS k,
       CASE WHEN lower(trim(HOST_NAME)) IS NULL OR lower(trim(HOST_NAME)) IN ('nan', 'none', '') THEN HOST_ID
            ELSE lower(trim(HOST_NAME)) END AS host_name,
       coalesce({_date('HOST_SINCE')}, DATE '1900-01-01') AS host_since,
       coalesce(HOST_IS_SUPERHOST = 't', false) AS is_superhost,
       {_clean('HOST_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")} AS host_neighbourhood,
       CAST({_date('SCRAPED_DATE')} AS TIMESTAMP) AS t, runs.run
FROM listing_scrapes JOIN runs USING (source_file) WHERE regexp_full_match(HOST_ID, '[0-9]+')
"""

SNAPSHOT_HOST_SQL = f"""
WITH {_RUNS}, r AS ({_HOST_ROWS}), per AS (
  SELECT k, run,
         max({{'t': t, 'host_name': host_name, 'host_since': host_since, 'is_superhost': is_superhost,
               'host_neighbourhood': host_neighbourhood}}) FILTER (WHERE t IS NOT NULL) AS d,
         max({{'host_name': host_name, 'host_since': host_since, 'is_superhost': is_superhost,
               'host_neighbourhood': host_neighbourhood}}) FILTER (WHERE t IS NULL) AS u
  FROM r GROUP BY ALL
), firstu AS (
  SELECT k, min(run) AS fu FROM per WHERE u IS NOT NULL GROUP BY 1
), cells AS (
  SELECT k, run FROM per UNION SELECT f.k, runs.run FROM firstu f JOIN runs ON runs.run >= f.fu
), c AS (
  SELECT cells.k, cells.run, runs.as_of, max(per.d) OVER w AS dr, max(per.u) OVER w AS ur
  FROM cells LEFT JOIN per USING (k, run) JOIN runs USING (run)
  WINDOW w AS (PARTITION BY cells.k ORDER BY cells.run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), e AS (
  SELECT k, run, CASE
      WHEN ur IS NULL THEN dr
      WHEN dr IS NULL THEN {{'t': as_of, 'host_name': ur.host_name, 'host_since': ur.host_since,
                             'is_superhost': ur.is_superhost, 'host_neighbourhood': ur.host_neighbourhood}}
      ELSE greatest(dr, {{'t': as_of, 'host_name': ur.host_name, 'host_since': ur.host_since,
                          'is_superhost': ur.is_superhost, 'host_neighbourhood': ur.host_neighbourhood}})
    END AS s
  FROM c
), v AS (
  SELECT *, lag(s.t) OVER (PARTITION BY k ORDER BY run) AS prev FROM e
)
SELECT k AS host_id, s.host_name, s.host_since, s.is_superhost, s.host_neighbourhood, s.t AS scraped_date,
       s.t AS valid_from, lead(s.t) OVER (PARTITION BY k ORDER BY run) AS valid_to
FROM v WHERE prev IS NULL OR s.t > prev
"""

DIM_HOST_SQL = f"""
SELECT host_id, host_name, host_since, is_superhost, host_neighbourhood, scraped_date,
       CASE WHEN valid_from = min(valid_from) OVER () THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END
         AS valid_from, valid_to
FROM ({SNAPSHOT_HOST_SQL})
UNION ALL
SELECT 0, 'unknown', DATE '1900-01-01', true, 'unknown', TIMESTAMP '1900-01-01 00:00:00',
       TIMESTAMP '1900-01-01 00:00:00', NULL
"""

# Keys present in each dimension: every cleaned key of the landed rows plus the unknown member.
_FACT_KEYS = f"""
WITH s AS ({SILVER_LISTINGS_SQL}),
listing_ids AS (SELECT DISTINCT {_digits('LISTING_ID')} AS v FROM listing_scrapes
                WHERE regexp_full_match(LISTING_ID, '[0-9]+') UNION SELECT 0),
host_ids AS (SELECT DISTINCT {_digits('HOST_ID')} AS v FROM listing_scrapes
             WHERE regexp_full_match(HOST_ID, '[0-9]+') UNION SELECT 0),
host_areas AS (SELECT DISTINCT {_clean('HOST_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")} AS v
               FROM listing_scrapes UNION SELECT 'unknown'),
listing_areas AS (SELECT DISTINCT {_clean('LISTING_NEIGHBOURHOOD', "('nan', 'none', 'overseas', '')", "'no address'")}
                  AS v FROM listing_scrapes UNION SELECT 'unknown'),
f AS (
  SELECT s.*,
         CASE WHEN s.listing_id IN (SELECT v FROM listing_ids) THEN s.listing_id ELSE 0 END AS r_listing_id,
         CASE WHEN s.host_id IN (SELECT v FROM host_ids) THEN s.host_id ELSE 0 END AS r_host_id,
         CASE WHEN s.host_neighbourhood IN (SELECT v FROM host_areas) THEN s.host_neighbourhood ELSE 'unknown' END
           AS r_host_neighbourhood,
         CASE WHEN s.listing_neighbourhood IN (SELECT v FROM listing_areas) THEN s.listing_neighbourhood
              ELSE 'unknown' END AS r_listing_neighbourhood
  FROM s
)
"""

FACT_LISTING_SQL = _FACT_KEYS + """
SELECT id, r_listing_id AS listing_id, r_host_id AS host_id, r_host_neighbourhood AS host_neighbourhood,
       r_listing_neighbourhood AS listing_neighbourhood, scraped_date, accommodates, availability_30, price
FROM f
"""

FACT_REVIEWS_SQL = _FACT_KEYS + """
SELECT id, r_listing_id AS listing_id, r_host_id AS host_id, r_host_neighbourhood AS host_neighbourhood,
       r_listing_neighbourhood AS listing_neighbourhood, scraped_date, review_count, review_scores_rating,
       review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication,
       review_scores_value
FROM f
"""

# The raw listings table after landing every file once.
LAND_FILES_SQL = f"SELECT {', '.join(_COLUMNS)}, source_file FROM listing_scrapes"


def _lookup(name: str, key: str | None) -> str:
    if key is None:
        return f"SELECT '{name}' AS table_name, count(*) AS rows_loaded, true AS accepted FROM {name}"
    return f"""
SELECT '{name}' AS table_name, CASE WHEN ok THEN n ELSE 0 END AS rows_loaded, ok AS accepted
FROM (SELECT count(*) AS n, count({key}) = count(*) AND count(DISTINCT {key}) = count(*) AS ok FROM {name})"""


# A first load of the four lookups into empty raw tables.
LOAD_LOOKUPS_SQL = "\nUNION ALL\n".join([
    _lookup("census_g01", "LGA_CODE_2016"), _lookup("census_g02", "LGA_CODE_2016"), _lookup("lga_codes", "LGA_CODE"),
    _lookup("lga_suburbs", None)])

# Listing scrape rows of every load, cleaned as for the listing dimension.
_LISTING_ROWS = f"""
SELECT id, {_digits('LISTING_ID')} AS listing_id, {_digits('HOST_ID')} AS host_id, {_digits('SCRAPE_ID')} AS scrape_id,
       CAST({_date('SCRAPED_DATE')} AS TIMESTAMP) AS t, lower(trim(PROPERTY_TYPE)) AS property_type,
       lower(trim(ROOM_TYPE)) AS room_type,
       coalesce(lower(trim(HAS_AVAILABILITY)) IN ('t', 'true', 'yes', '1'), false) AS has_availability,
       {_clean('LISTING_NEIGHBOURHOOD', "('nan', 'unknown', '')", "'no neighbourhood'")} AS listing_neighbourhood,
       runs.run
FROM ({BRONZE_LISTINGS_SQL.replace('FROM listing_scrapes', ', source_file FROM listing_scrapes')}) b
JOIN runs USING (source_file) WHERE regexp_full_match(LISTING_ID, '[0-9]+')
"""

_ATTR_ORDER = ("property_type DESC NULLS LAST, room_type DESC NULLS LAST, has_availability DESC NULLS LAST, "
               "listing_neighbourhood DESC NULLS LAST, host_id DESC NULLS LAST, scrape_id DESC NULLS LAST, "
               "listing_id DESC NULLS LAST")

# Whether any version of a listing's scrapes is active. A scrape id carries its scrape date, so its
# rows share one time: a dated id has one version, taken from its greatest row of its first load; an
# undated id opens a version at every later load, taken from its greatest row landed so far.
EVER_ACTIVE_SQL = f"""
WITH {_RUNS}, r AS ({_LISTING_ROWS}),
firsts AS (SELECT id, min(run) AS fr FROM r GROUP BY 1),
dated AS (
  SELECT r.listing_id, r.has_availability,
         row_number() OVER (PARTITION BY r.id ORDER BY {_ATTR_ORDER}) AS rn
  FROM r JOIN firsts f ON r.id = f.id AND r.run = f.fr WHERE r.t IS NOT NULL
),
undated_cells AS (
  SELECT f.id, runs.run AS k FROM firsts f JOIN runs ON runs.run >= f.fr
  WHERE f.id IN (SELECT id FROM r WHERE t IS NULL)
),
undated AS (
  SELECT r.listing_id, r.has_availability,
         row_number() OVER (PARTITION BY c.id, c.k ORDER BY {_ATTR_ORDER}) AS rn
  FROM undated_cells c JOIN r ON r.id = c.id AND r.run <= c.k AND r.t IS NULL
)
SELECT listing_id, bool_or(has_availability) AS active FROM (
  SELECT listing_id, has_availability FROM dated WHERE rn = 1
  UNION ALL SELECT listing_id, has_availability FROM undated WHERE rn = 1
  UNION ALL SELECT 0, true
) GROUP BY 1
"""

MART_LISTING_AREA_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
rev AS ({FACT_REVIEWS_SQL}),
ever AS ({EVER_ACTIVE_SQL}),
sup AS (SELECT host_id, bool_or(is_superhost) AS superhost FROM ({DIM_HOST_SQL}) GROUP BY 1),
rating AS (SELECT listing_id, avg(CAST(review_scores_rating AS DOUBLE)) AS rating FROM rev GROUP BY 1),
rows AS (
  SELECT f.*, coalesce(e.active, false) AS active, coalesce(s.superhost, false) AS superhost, g.rating,
         strftime(f.scraped_date, '%m-%Y') AS month_year, date_trunc('month', f.scraped_date) AS m,
         30 - f.availability_30 AS stays
  FROM fact f LEFT JOIN ever e USING (listing_id) LEFT JOIN sup s USING (host_id) LEFT JOIN rating g USING (listing_id)
),
agg AS (
  SELECT listing_neighbourhood, month_year, m,
         count(*) FILTER (WHERE active) AS total_active_listings,
         count(*) FILTER (WHERE NOT active) AS total_inactive_listings,
         min(price) FILTER (WHERE active) AS min_price, max(price) FILTER (WHERE active) AS max_price,
         round(median(CAST(price AS DOUBLE)) FILTER (WHERE active), 2) AS median_price,
         round(avg(CAST(price AS DOUBLE)) FILTER (WHERE active), 2) AS avg_price,
         count(DISTINCT host_id) AS distinct_hosts,
         count(DISTINCT host_id) FILTER (WHERE superhost) AS super_hosts,
         round(avg(rating) FILTER (WHERE active), 2) AS avg_review_scores_rating,
         CAST(coalesce(sum(stays) FILTER (WHERE active), 0) AS BIGINT) AS total_stays,
         round(avg(stays * CAST(price AS DOUBLE)) FILTER (WHERE active), 2)
           AS avg_estimated_revenue_per_active_listing,
         count(*) AS n
  FROM rows GROUP BY ALL
)
SELECT listing_neighbourhood, month_year, total_active_listings, total_inactive_listings, min_price, max_price,
       median_price, avg_price, distinct_hosts,
       round(100.0 * super_hosts / nullif(distinct_hosts, 0), 2) AS superhost_rate,
       avg_review_scores_rating, total_stays, avg_estimated_revenue_per_active_listing,
       CASE WHEN m IS NOT NULL THEN round(100.0 * (total_active_listings - lag(total_active_listings) OVER w)
             / nullif(lag(total_active_listings) OVER w, 0), 2) END AS pct_change_active_listings,
       CASE WHEN m IS NOT NULL THEN round(100.0 * (total_inactive_listings - lag(total_inactive_listings) OVER w)
             / nullif(lag(total_inactive_listings) OVER w, 0), 2) END AS pct_change_inactive_listings,
       round(100.0 * total_active_listings / n, 2) AS active_listing_rate
FROM agg
WINDOW w AS (PARTITION BY listing_neighbourhood ORDER BY m NULLS LAST)
"""

MART_HOST_AREA_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
ever AS ({EVER_ACTIVE_SQL}),
names AS (SELECT DISTINCT host_neighbourhood, lga_name FROM ({DIM_HOST_AREA_SQL})),
tuples AS (
  SELECT DISTINCT f.host_id, strftime(f.scraped_date, '%m-%Y') AS month_year, f.availability_30, f.price,
         coalesce(e.active, false) AS active, n.lga_name AS host_neighbourhood_lga
  FROM fact f LEFT JOIN ever e USING (listing_id) LEFT JOIN names n USING (host_neighbourhood)
)
SELECT host_neighbourhood_lga, month_year, count(DISTINCT host_id) AS distinct_hosts,
       CAST(coalesce(sum((30 - availability_30) * price) FILTER (WHERE active), 0) AS DECIMAL(20,2))
         AS total_estimated_revenue,
       round(CAST(coalesce(sum((30 - availability_30) * price) FILTER (WHERE active), 0) AS DOUBLE)
             / nullif(count(DISTINCT host_id), 0), 2) AS estimated_revenue_per_host
FROM tuples GROUP BY ALL
"""

# Type and activity of each scrape id's latest version: a dated id's greatest row of its first load,
# an undated id's greatest row over all loads.
THIS_SCRAPE_SQL = f"""
WITH {_RUNS}, r AS ({_LISTING_ROWS}),
firsts AS (SELECT id, min(run) AS fr, bool_or(t IS NULL) AS undated FROM r GROUP BY 1),
ranked AS (
  SELECT r.id, r.property_type, r.room_type, r.has_availability,
         row_number() OVER (PARTITION BY r.id ORDER BY {_ATTR_ORDER}) AS rn
  FROM r JOIN firsts f ON r.id = f.id WHERE f.undated OR r.run = f.fr
)
SELECT id, property_type, room_type, has_availability AS active FROM ranked WHERE rn = 1
"""

MART_PROPERTY_TYPE_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
rev AS ({FACT_REVIEWS_SQL}),
this AS ({THIS_SCRAPE_SQL}),
sup AS (SELECT host_id, bool_or(is_superhost) AS superhost FROM ({DIM_HOST_SQL}) GROUP BY 1),
rating AS (SELECT id, round(avg(CAST(review_scores_rating AS DOUBLE)), 2) AS rating FROM rev GROUP BY 1),
rows AS (
  SELECT f.*, t.property_type, t.room_type, coalesce(t.active, false) AS active,
         coalesce(s.superhost, false) AS superhost, g.rating,
         strftime(f.scraped_date, '%m-%Y') AS month_year, date_trunc('month', f.scraped_date) AS m,
         30 - f.availability_30 AS stays
  FROM fact f LEFT JOIN this t USING (id) LEFT JOIN sup s USING (host_id) LEFT JOIN rating g USING (id)
),
agg AS (
  SELECT property_type, room_type, accommodates, month_year, m,
         count(*) FILTER (WHERE active) AS a, count(*) FILTER (WHERE NOT active) AS i,
         min(price) FILTER (WHERE active) AS min_price, max(price) FILTER (WHERE active) AS max_price,
         round(median(CAST(price AS DOUBLE)) FILTER (WHERE active), 2) AS median_price,
         round(avg(CAST(price AS DOUBLE)) FILTER (WHERE active), 2) AS avg_price,
         count(DISTINCT host_id) AS distinct_hosts,
         count(DISTINCT host_id) FILTER (WHERE superhost) AS super_hosts,
         round(avg(rating) FILTER (WHERE active), 2) AS avg_review_scores_rating,
         CAST(coalesce(sum(stays) FILTER (WHERE active), 0) AS BIGINT) AS total_stays,
         sum(stays * CAST(price AS DOUBLE)) FILTER (WHERE active) AS rev,
         count(*) AS n
  FROM rows GROUP BY ALL
)
SELECT property_type, room_type, accommodates, month_year, round(100.0 * a / n, 2) AS active_listing_rate,
       min_price, max_price, median_price, avg_price, distinct_hosts,
       round(100.0 * super_hosts / nullif(distinct_hosts, 0), 2) AS superhost_rate, avg_review_scores_rating,
       total_stays, round(rev / nullif(a, 0), 2) AS avg_estimated_revenue_per_active_listing,
       CASE WHEN m IS NOT NULL THEN round(100.0 * (a - lag(a) OVER w) / nullif(lag(a) OVER w, 0), 2) END
         AS pct_change_active_listings,
       CASE WHEN m IS NOT NULL THEN round(100.0 * (i - lag(i) OVER w) / nullif(lag(i) OVER w, 0), 2) END
         AS pct_change_inactive_listings
FROM agg
WINDOW w AS (PARTITION BY property_type, room_type, accommodates ORDER BY m NULLS LAST)
"""

_AREA_REVENUE = f"""
mart AS ({MART_LISTING_AREA_SQL}),
rev AS (SELECT listing_neighbourhood, round(avg(avg_estimated_revenue_per_active_listing), 2) AS revenue
        FROM mart GROUP BY 1),
codes AS (SELECT DISTINCT lower(listing_neighbourhood) AS name, lga_code, lga_name FROM ({DIM_LISTING_AREA_SQL})
          WHERE valid_to IS NULL),
per AS (SELECT c.lga_code, r.listing_neighbourhood, r.revenue FROM rev r JOIN codes c ON lower(r.listing_neighbourhood) = c.name)
"""

AGE_VS_REVENUE_SQL = f"""
WITH {_AREA_REVENUE},
agg AS (SELECT lga_code, round(sum(revenue), 2) AS avg_revenue_per_active_listing FROM per GROUP BY 1)
SELECT a.lga_code, a.avg_revenue_per_active_listing, m.median_age
FROM agg a JOIN ({CENSUS_MEDIANS_SQL}) m ON TRY_CAST(a.lga_code AS INTEGER) = m.lga_code
"""

TOP_BOTTOM_DEMOGRAPHICS_SQL = f"""
WITH {_AREA_REVENUE},
best AS (SELECT * FROM per ORDER BY revenue DESC NULLS LAST, listing_neighbourhood ASC NULLS LAST,
                                    lga_code ASC NULLS LAST LIMIT 3),
worst AS (SELECT * FROM per ORDER BY revenue ASC NULLS LAST, listing_neighbourhood ASC NULLS LAST,
                                     lga_code ASC NULLS LAST LIMIT 3),
picked AS (SELECT * FROM best UNION ALL SELECT * FROM worst),
pop AS (SELECT TRY_CAST(replace(LGA_CODE_2016, 'LGA', '') AS INTEGER) AS lga_code,
               TRY_CAST(trim(Age_20_24_yr_P) AS INTEGER) AS age_20_24_p, TRY_CAST(trim(Age_25_34_yr_P) AS INTEGER) AS age_25_34_p,
               TRY_CAST(trim(Age_35_44_yr_P) AS INTEGER) AS age_35_44_p, TRY_CAST(trim(Age_45_54_yr_P) AS INTEGER) AS age_45_54_p
        FROM census_g01)
SELECT p.lga_code, p.listing_neighbourhood, p.revenue AS avg_revenue_per_active_listing, m.median_age,
       m.average_persons_per_bedroom, m.median_household_income, m.average_household_size,
       g.age_20_24_p, g.age_25_34_p, g.age_35_44_p, g.age_45_54_p
FROM picked p
JOIN ({CENSUS_MEDIANS_SQL}) m ON TRY_CAST(p.lga_code AS INTEGER) = m.lga_code
JOIN pop g ON TRY_CAST(p.lga_code AS INTEGER) = g.lga_code
"""

BEST_LISTING_TYPE_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
this AS ({THIS_SCRAPE_SQL}),
open_areas AS (SELECT DISTINCT listing_neighbourhood FROM ({DIM_LISTING_AREA_SQL}) WHERE valid_to IS NULL),
rows AS (
  SELECT f.*, t.property_type, t.room_type FROM fact f JOIN this t USING (id)
  WHERE t.active AND f.listing_neighbourhood IN (SELECT listing_neighbourhood FROM open_areas)
),
top AS (
  SELECT listing_neighbourhood FROM rows GROUP BY 1
  ORDER BY avg((30 - availability_30) * price) DESC NULLS LAST, listing_neighbourhood LIMIT 5
),
combos AS (
  SELECT listing_neighbourhood, property_type, room_type, accommodates,
         CAST(sum(30 - availability_30) AS BIGINT) AS total_stays
  FROM rows WHERE listing_neighbourhood IN (SELECT listing_neighbourhood FROM top) GROUP BY ALL
)
SELECT listing_neighbourhood, property_type, room_type, accommodates, total_stays FROM combos
QUALIFY row_number() OVER (PARTITION BY listing_neighbourhood ORDER BY total_stays DESC NULLS LAST,
                           property_type ASC NULLS LAST, room_type ASC NULLS LAST, accommodates ASC NULLS LAST) = 1
"""

# Every version of the listing dimension (the attributes the questions use), unknown member included.
LISTING_VERSIONS_SQL = f"""
WITH {_RUNS}, r AS ({_LISTING_ROWS}),
firsts AS (SELECT id, min(run) AS fr FROM r GROUP BY 1),
dated AS (
  SELECT r.listing_id, r.host_id, r.listing_neighbourhood,
         row_number() OVER (PARTITION BY r.id ORDER BY {_ATTR_ORDER}) AS rn
  FROM r JOIN firsts f ON r.id = f.id AND r.run = f.fr WHERE r.t IS NOT NULL
),
undated_cells AS (
  SELECT f.id, runs.run AS k FROM firsts f JOIN runs ON runs.run >= f.fr
  WHERE f.id IN (SELECT id FROM r WHERE t IS NULL)
),
undated AS (
  SELECT r.listing_id, r.host_id, r.listing_neighbourhood,
         row_number() OVER (PARTITION BY c.id, c.k ORDER BY {_ATTR_ORDER}) AS rn
  FROM undated_cells c JOIN r ON r.id = c.id AND r.run <= c.k AND r.t IS NULL
)
SELECT listing_id, host_id, listing_neighbourhood FROM dated WHERE rn = 1
UNION ALL SELECT listing_id, host_id, listing_neighbourhood FROM undated WHERE rn = 1
UNION ALL SELECT 0, 0, 'unknown'
"""

HOST_CONCENTRATION_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
versions AS ({LISTING_VERSIONS_SQL}),
open_codes AS (SELECT DISTINCT listing_neighbourhood, lga_code FROM ({DIM_LISTING_AREA_SQL}) WHERE valid_to IS NULL),
listing_codes AS (SELECT DISTINCT v.listing_id, o.lga_code FROM versions v JOIN open_codes o USING (listing_neighbourhood)),
pairs AS (SELECT DISTINCT f.host_id, f.listing_id, c.lga_code FROM fact f JOIN listing_codes c USING (listing_id)),
hosts AS (SELECT host_id, count(DISTINCT listing_id) AS n, count(DISTINCT lga_code) AS codes FROM pairs GROUP BY 1)
SELECT count(*) FILTER (WHERE n > 1 AND codes = 1) AS total_concentrated_hosts,
       count(*) FILTER (WHERE n > 1 AND codes > 1) AS total_distributed_hosts
FROM hosts
"""

MORTGAGE_COVERAGE_SQL = f"""
WITH fact AS ({FACT_LISTING_SQL}),
versions AS ({LISTING_VERSIONS_SQL}),
mart AS ({MART_LISTING_AREA_SQL}),
dc AS (SELECT listing_id, host_id, listing_neighbourhood, count(*) AS nd FROM versions GROUP BY ALL),
fc AS (SELECT listing_id, count(*) AS nf FROM fact GROUP BY 1),
pairs AS (SELECT host_id, listing_neighbourhood FROM dc JOIN fc USING (listing_id) GROUP BY ALL HAVING sum(nd * nf) = 1),
area_rev AS (SELECT listing_neighbourhood, coalesce(sum(avg_estimated_revenue_per_active_listing), 0) AS revenue
             FROM mart GROUP BY 1),
codes AS (SELECT DISTINCT listing_neighbourhood, lga_code, lga_name FROM ({DIM_LISTING_AREA_SQL}) WHERE valid_to IS NULL),
host_code AS (
  SELECT p.host_id, c.lga_code, sum(coalesce(a.revenue, 0)) AS revenue
  FROM pairs p LEFT JOIN area_rev a USING (listing_neighbourhood) JOIN codes c USING (listing_neighbourhood) GROUP BY ALL
),
names AS (SELECT lga_code, min(lga_name) AS lga FROM codes GROUP BY 1)
SELECT n.lga, count(*) AS total_hosts,
       count(*) FILTER (WHERE h.revenue >= 12 * m.median_mortgage_repay) AS hosts_that_can_cover,
       round(100.0 * count(*) FILTER (WHERE h.revenue >= 12 * m.median_mortgage_repay) / count(*), 2)
         AS percentage_can_cover
FROM host_code h JOIN ({CENSUS_MEDIANS_SQL}) m ON TRY_CAST(h.lga_code AS INTEGER) = m.lga_code
LEFT JOIN names n ON n.lga_code = h.lga_code
GROUP BY h.lga_code, n.lga
"""

# Listing-scrape history: a dated scrape id has one open version from its first load; an undated one
# gains a version at every later load, timed at that load's end of month.
SNAPSHOT_LISTING_SQL = f"""
WITH {_RUNS}, r AS ({_LISTING_ROWS}),
firsts AS (SELECT id, min(run) AS fr FROM r GROUP BY 1),
dated AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY {_ATTR_ORDER}) AS rn
  FROM r JOIN firsts f ON r.id = f.id AND r.run = f.fr WHERE r.t IS NOT NULL
),
undated_cells AS (
  SELECT f.id, runs.run AS k, runs.as_of FROM firsts f JOIN runs ON runs.run >= f.fr
  WHERE f.id IN (SELECT id FROM r WHERE t IS NULL)
),
undated AS (
  SELECT c.k, c.as_of, r.id, r.listing_id, r.host_id, r.scrape_id, r.property_type, r.room_type, r.has_availability,
         r.listing_neighbourhood,
         row_number() OVER (PARTITION BY c.id, c.k ORDER BY {_ATTR_ORDER}) AS rn
  FROM undated_cells c JOIN r ON r.id = c.id AND r.run <= c.k AND r.t IS NULL
)
SELECT id, listing_id, host_id, scrape_id, t AS scraped_date, property_type, room_type, has_availability,
       listing_neighbourhood, t AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM dated WHERE rn = 1
UNION ALL
SELECT id, listing_id, host_id, scrape_id, as_of, property_type, room_type, has_availability, listing_neighbourhood,
       as_of, lead(as_of) OVER (PARTITION BY id ORDER BY k)
FROM undated WHERE rn = 1
"""

DIM_LISTING_SQL = f"""
SELECT id, listing_id, host_id, scrape_id, scraped_date, property_type, room_type, has_availability,
       listing_neighbourhood,
       CASE WHEN valid_from = min(valid_from) OVER () THEN TIMESTAMP '1900-01-01 00:00:00' ELSE valid_from END
         AS valid_from, valid_to
FROM ({SNAPSHOT_LISTING_SQL})
UNION ALL
SELECT '0', 0, 0, 0, TIMESTAMP '1900-01-01 00:00:00', 'unknown', 'unknown', true, 'unknown',
       TIMESTAMP '1900-01-01 00:00:00', NULL
"""
