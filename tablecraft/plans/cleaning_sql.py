"""SQL statements of the sale-record cleaning reports (DuckDB dialect), used by the tests.

The fill is stated as a correlated lookup of the parcel's lowest-id record holding
an address, the duplicate tests with ROW_NUMBER, so the comparison checks the
aggregate-based Spark plans.
"""


def part_sql(text: str, n: int) -> str:
    """n-th dot part from the right after commas become dots; NULL if missing, empty or over four parts."""
    p = f"string_split(replace({text}, ',', '.'), '.')"
    return f"CASE WHEN len({p}) <= 4 AND len({p}) >= {n} THEN nullif({p}[len({p}) - {n - 1}], '') END"


def street_sql(text: str) -> str:
    return f"CASE WHEN strpos({text}, ',') > 0 THEN substr({text}, 1, strpos({text}, ',') - 1) ELSE {text} END"


def city_sql(text: str) -> str:
    return f"CASE WHEN strpos({text}, ',') > 0 THEN substr({text}, strpos({text}, ',') + 1) END"


_FILLED = """
SELECT h.* REPLACE (coalesce(h.property_address,
        (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
         WHERE b.parcel_id = h.parcel_id AND b.property_address IS NOT NULL)) AS property_address)
FROM housing_records h
"""

STANDARDIZE_SALE_DATE_SQL = """
SELECT unique_id, CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date, CAST(sale_date AS DATE) AS sale_day
FROM housing_records
"""

SIBLING_FILL_DONORS_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address,
       (SELECT min(b.unique_id) FROM housing_records b
        WHERE b.parcel_id = a.parcel_id AND b.property_address IS NOT NULL) AS donor_unique_id,
       (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
        WHERE b.parcel_id = a.parcel_id AND b.property_address IS NOT NULL) AS donor_property_address,
       (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
        WHERE b.parcel_id = a.parcel_id AND b.property_address IS NOT NULL) AS filled_property_address
FROM housing_records a WHERE a.property_address IS NULL
"""

FILL_PROPERTY_ADDRESS_SQL = f"SELECT unique_id, parcel_id, property_address FROM ({_FILLED})"

SPLIT_PROPERTY_ADDRESS_SQL = f"""
SELECT unique_id, {street_sql('property_address')} AS property_street, {city_sql('property_address')} AS property_city
FROM housing_records
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT unique_id, {part_sql('owner_address', 3)} AS owner_street, {part_sql('owner_address', 2)} AS owner_city,
       {part_sql('owner_address', 1)} AS owner_state
FROM housing_records
"""

SOLD_AS_VACANT_COUNTS_SQL = """
SELECT sold_as_vacant, CAST(COUNT(sold_as_vacant) AS BIGINT) AS value_count
FROM housing_records GROUP BY sold_as_vacant ORDER BY value_count
"""

_RECODE = "CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END"

RECODE_SOLD_AS_VACANT_SQL = f"SELECT unique_id, {_RECODE} AS sold_as_vacant FROM housing_records"

_NUMBERED = """
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                                  ORDER BY unique_id) AS INTEGER) AS row_num
FROM housing_records
"""

FIND_DUPLICATE_SALES_SQL = f"""
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference, row_num
FROM ({_NUMBERED}) WHERE row_num > 1 ORDER BY property_address NULLS FIRST
"""

REMOVE_DUPLICATE_SALES_SQL = f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED}) WHERE row_num = 1"

CLEAN_HOUSING_RECORDS_SQL = f"""
WITH dated AS (
    SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date) FROM housing_records),
filled AS (
    SELECT h.* REPLACE (coalesce(h.property_address,
            (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
             WHERE b.parcel_id = h.parcel_id AND b.property_address IS NOT NULL)) AS property_address)
    FROM dated h),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                                 ORDER BY unique_id) AS row_num
    FROM filled)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, {_RECODE} AS sold_as_vacant, owner_name,
       acreage, year_built, bedrooms, CAST(sale_date AS DATE) AS sale_day,
       {street_sql('property_address')} AS property_street, {city_sql('property_address')} AS property_city,
       {part_sql('owner_address', 3)} AS owner_street, {part_sql('owner_address', 2)} AS owner_city,
       {part_sql('owner_address', 1)} AS owner_state
FROM numbered WHERE row_num = 1
"""

OWNER_CITY_COUNTS_SQL = f"""
SELECT trim({part_sql('owner_address', 2)}) AS owner_city, CAST(COUNT(*) AS BIGINT) AS record_count,
       CAST(COUNT(DISTINCT parcel_id) AS BIGINT) AS parcel_count
FROM housing_records GROUP BY 1 ORDER BY record_count DESC, owner_city NULLS FIRST
"""

PARCEL_SALE_HISTORY_SQL = f"""
WITH c AS ({CLEAN_HOUSING_RECORDS_SQL}),
f AS (SELECT parcel_id, MIN(sale_day) AS first_sale, MAX(sale_day) AS last_sale, CAST(COUNT(*) AS BIGINT) AS sale_count
      FROM c GROUP BY parcel_id)
SELECT f.parcel_id, f.sale_count, f.first_sale, f.last_sale,
       (SELECT arg_min_null(sale_price, unique_id) FROM c WHERE c.parcel_id = f.parcel_id AND c.sale_day = f.first_sale)
           AS first_price,
       (SELECT arg_min_null(sale_price, unique_id) FROM c WHERE c.parcel_id = f.parcel_id AND c.sale_day = f.last_sale)
           AS last_price
FROM f
"""

PRICE_BY_CITY_YEAR_SQL = f"""
WITH c AS ({CLEAN_HOUSING_RECORDS_SQL})
SELECT trim(property_city) AS city, CAST(year(sale_day) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS sale_count,
       CAST(COUNT(sale_price) AS BIGINT) AS priced_count, AVG(sale_price) AS avg_price,
       MIN(sale_price) AS min_price, MAX(sale_price) AS max_price
FROM c GROUP BY ALL
"""

VACANT_SHARE_BY_YEAR_SQL = f"""
WITH r AS (SELECT year(sale_date) AS year, {_RECODE} AS v FROM housing_records)
SELECT CAST(year AS INTEGER) AS year, CAST(COUNT(*) FILTER (WHERE v = 'Yes') AS BIGINT) AS yes_count,
       CAST(COUNT(*) FILTER (WHERE v = 'No') AS BIGINT) AS no_count,
       CAST(COUNT(*) FILTER (WHERE v IS NULL OR v NOT IN ('Yes', 'No')) AS BIGINT) AS other_count,
       COUNT(*) FILTER (WHERE v = 'Yes') * 100.0
           / NULLIF(COUNT(*) FILTER (WHERE v IN ('Yes', 'No')), 0) AS vacant_pct
FROM r GROUP BY year
"""

DUPLICATE_GROUPS_SUMMARY_SQL = """
WITH dated AS (
    SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date) FROM housing_records),
filled AS (
    SELECT h.* REPLACE (coalesce(h.property_address,
            (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
             WHERE b.parcel_id = h.parcel_id AND b.property_address IS NOT NULL)) AS property_address)
    FROM dated h),
raw AS (SELECT COUNT(*) AS n FROM housing_records
        GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference HAVING COUNT(*) >= 2),
cln AS (SELECT COUNT(*) AS n FROM filled
        GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference HAVING COUNT(*) >= 2)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM raw) AS raw_groups,
       (SELECT CAST(coalesce(SUM(n - 1), 0) AS BIGINT) FROM raw) AS raw_extra,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM cln) AS clean_groups,
       (SELECT CAST(coalesce(SUM(n - 1), 0) AS BIGINT) FROM cln) AS clean_extra
"""

NULL_ADDRESS_REPORT_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM housing_records WHERE property_address IS NULL) AS null_before,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({_FILLED}) WHERE property_address IS NULL) AS null_after,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT parcel_id FROM housing_records WHERE parcel_id IS NOT NULL
        GROUP BY parcel_id HAVING COUNT(property_address) = 0)) AS parcels_without_address
"""

OWNER_ADDRESS_SHAPES_SQL = """
SELECT CAST(len(string_split(owner_address, ',')) AS INTEGER) AS part_count, CAST(COUNT(*) AS BIGINT) AS record_count,
       CAST(COUNT(*) FILTER (WHERE contains(owner_address, '.')) AS BIGINT) AS with_dot,
       CAST(COUNT(*) FILTER (WHERE len(string_split(replace(owner_address, ',', '.'), '.')) > 4) AS BIGINT)
           AS would_lose
FROM housing_records GROUP BY 1
"""

REPEAT_SALE_PRICE_CHANGE_SQL = f"""
WITH c AS ({CLEAN_HOUSING_RECORDS_SQL}),
l AS (SELECT unique_id, parcel_id, sale_day, sale_price,
             lag(unique_id) OVER w AS prev_unique_id, lag(sale_day) OVER w AS prev_day,
             lag(sale_price) OVER w AS prev_price
      FROM c WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_day, unique_id))
SELECT unique_id, parcel_id, prev_unique_id, prev_day, prev_price,
       CAST(date_diff('day', prev_day, sale_day) AS INTEGER) AS days_between,
       (sale_price - prev_price) / NULLIF(prev_price, 0) * 100 AS change_pct
FROM l WHERE prev_unique_id IS NOT NULL
"""

PARCEL_PRICE_INDEX_SQL = f"""
WITH c AS ({CLEAN_HOUSING_RECORDS_SQL}),
p AS (SELECT trim(property_city) AS city, sale_day, sale_price,
             lag(sale_day) OVER w AS prev_day, lag(sale_price) OVER w AS prev_price
      FROM c WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_day, unique_id)),
g AS (SELECT city, CAST(date_trunc('quarter', sale_day) AS DATE) AS quarter,
             ln(sale_price / prev_price) * (365.25 / 4) / date_diff('day', prev_day, sale_day) AS growth
      FROM p WHERE sale_price > 0 AND prev_price > 0 AND date_diff('day', prev_day, sale_day) >= 90),
q AS (SELECT city, quarter, CAST(COUNT(*) AS BIGINT) AS pairs, median(growth) AS quarterly_growth
      FROM g GROUP BY city, quarter)
SELECT city, quarter, pairs, quarterly_growth,
       100.0 * exp(SUM(quarterly_growth) OVER (PARTITION BY city ORDER BY quarter
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM q
"""

CLEANING_CHANGE_LOG_SQL = f"""
WITH filled AS ({_FILLED}),
kept AS (
    SELECT unique_id, MIN(unique_id) OVER (
        PARTITION BY parcel_id, property_address, sale_price, CAST(sale_date AS DATE), legal_reference) AS kept_id FROM filled)
SELECT unique_id, 'date' AS change, strftime(sale_date, '%Y-%m-%d %H:%M:%S') AS old_value,
    strftime(CAST(sale_date AS DATE), '%Y-%m-%d 00:00:00') AS new_value, CAST(NULL AS BIGINT) AS source_id
FROM housing_records WHERE sale_date <> CAST(sale_date AS DATE)
UNION ALL
SELECT h.unique_id, 'address', NULL, f.property_address,
    (SELECT MIN(b.unique_id) FROM housing_records b WHERE b.parcel_id = h.parcel_id AND b.property_address IS NOT NULL)
FROM housing_records h JOIN filled f ON h.unique_id = f.unique_id WHERE h.property_address IS NULL AND f.property_address IS NOT NULL
UNION ALL
SELECT unique_id, 'vacant', sold_as_vacant, CASE sold_as_vacant WHEN 'Y' THEN 'Yes' ELSE 'No' END, NULL
FROM housing_records WHERE sold_as_vacant IN ('Y', 'N')
UNION ALL
SELECT unique_id, 'duplicate', NULL, NULL, kept_id FROM kept WHERE unique_id <> kept_id
"""

COMPARABLE_SALES_SQL = f"""
WITH clean AS ({CLEAN_HOUSING_RECORDS_SQL}),
pairs AS (
    SELECT a.unique_id, b.unique_id AS comp_unique_id, b.sale_day AS comp_day, b.sale_price AS comp_price,
        CAST(ROW_NUMBER() OVER (PARTITION BY a.unique_id ORDER BY b.sale_day DESC, b.unique_id) AS INT) AS comp_rank
    FROM clean a JOIN clean b ON a.land_use = b.land_use AND trim(a.property_city) = trim(b.property_city)
        AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.parcel_id <> b.parcel_id
        AND b.sale_day < a.sale_day AND b.sale_price IS NOT NULL)
SELECT unique_id, comp_rank, comp_unique_id, comp_day, comp_price FROM pairs WHERE comp_rank <= 3
"""
