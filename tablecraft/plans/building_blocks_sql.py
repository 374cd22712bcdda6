"""SQL statements of the single-step examples (DuckDB dialect), used by the tests."""

from tablecraft.plans.cleaning_sql import part_sql
from tablecraft.plans.epidemic_sql import parse_sql, pct_sql
from tablecraft.plans.transit_sql import minutes_sql

TABLE_SCAN_SQL = "SELECT * FROM housing_records"

_COUNTRY_DAYS = "SELECT location, date, CAST(new_cases AS DECIMAL(18,0)) AS new_cases FROM case_reports"
CREATE_TYPED_TABLE_SQL = _COUNTRY_DAYS + " WHERE continent IS NOT NULL"
INSERT_SELECT_SQL = _COUNTRY_DAYS
DROP_TABLE_IF_EXISTS_SQL = CREATE_TYPED_TABLE_SQL
CREATE_VIEW_SQL = "SELECT * FROM case_reports WHERE continent IS NULL"
ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS DATE) AS sale_day FROM housing_records"
UPDATE_COLUMN_SQL = "SELECT unique_id, CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date FROM housing_records"
UPDATE_FROM_JOIN_SQL = """
SELECT h.unique_id, h.parcel_id, coalesce(h.property_address,
       (SELECT arg_min(b.property_address, b.unique_id) FROM housing_records b
        WHERE b.parcel_id = h.parcel_id AND b.property_address IS NOT NULL)) AS property_address
FROM housing_records h
"""
DELETE_WHERE_SQL = "SELECT * FROM housing_records WHERE NOT coalesce(sold_as_vacant = 'No', false)"
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (sale_date, property_address, owner_address) FROM housing_records"

PROJECT_ALIAS_SQL = """
SELECT driver_id AS driver, CAST(month(trip_date) AS INTEGER) AS month, plate_no AS plate, route_id AS route
FROM bus_trips
"""
PROJECT_EXTEND_SQL = f"SELECT *, {pct_sql('new_deaths', 'new_cases')} AS death_pct FROM case_reports"
FILTER_COMPARE_SQL = "SELECT * FROM case_reports WHERE new_cases > 1000"
FILTER_NULL_SQL = "SELECT * FROM fare_cards WHERE old_card_id IS NOT NULL"
FILTER_IN_SQL = "SELECT * FROM bus_trips WHERE month(trip_date) IN (5, 7, 10, 11)"
FILTER_BETWEEN_SQL = "SELECT * FROM service_frequencies WHERE weekday_freq BETWEEN 6 AND 12"
FILTER_LIKE_SQL = "SELECT * FROM bus_stops WHERE description LIKE '%bridge%' OR description LIKE '%Bridge%'"
FILTER_BOOLEAN_SQL = """
SELECT * FROM service_frequencies WHERE (weekday_freq > 12 OR weekend_freq > 12) AND route_id > 0
"""
CASE_WHEN_SQL = """
SELECT route_id, weekday_freq,
       CASE WHEN weekday_freq > 12 THEN 'High' WHEN weekday_freq BETWEEN 6 AND 12 THEN 'Medium' ELSE 'Low' END
           AS frequency_band
FROM service_frequencies
"""
CTE_CHAIN_SQL = """
WITH monthly AS (
    SELECT route_id, CAST(date_trunc('month', ride_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rides
    FROM card_rides GROUP BY ALL),
average AS (SELECT route_id, AVG(rides) AS avg_rides FROM monthly GROUP BY route_id)
SELECT m.route_id, m.month, m.rides FROM monthly m JOIN average a ON m.route_id = a.route_id
WHERE m.rides > a.avg_rides
"""

JOIN_INNER_SQL = """
SELECT t.driver_id, d.driver_name, t.plate_no, t.trip_date FROM bus_trips t JOIN drivers d ON t.driver_id = d.driver_id
"""
JOIN_COMPOSITE_SQL = """
SELECT c.location, c.date, c.new_cases, v.new_vaccinations
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
"""
JOIN_LEFT_SQL = "SELECT s.stop_id, r.route_id FROM bus_stops s LEFT JOIN route_stops r ON s.stop_id = r.stop_id"
JOIN_SELF_UNEQUAL_SQL = """
SELECT a.card_id, a.old_card_id, b.expiry AS old_expiry
FROM fare_cards a JOIN fare_cards b ON a.old_card_id = b.card_id AND a.card_id <> b.card_id
"""
CORRELATED_COUNT_SQL = """
SELECT c.card_id, c.old_card_id,
       CAST((SELECT COUNT(*) FROM card_rides r WHERE r.card_id = c.old_card_id) AS BIGINT) AS old_ride_count
FROM fare_cards c WHERE c.old_card_id IS NOT NULL
"""

GROUP_BY_COLUMNS_SQL = """
SELECT location, population, CAST(COUNT(*) AS BIGINT) AS reports FROM case_reports GROUP BY location, population
"""
_BOARDED = """
SELECT CAST(year(ride_date) AS INTEGER) AS year, board_stop AS stop_id, CAST(COUNT(*) AS BIGINT) AS traffic_count
FROM card_rides GROUP BY year(ride_date), route_id, board_stop
"""
GROUP_BY_EXPRESSION_SQL = _BOARDED
COUNT_ROWS_SQL = """
SELECT CAST(year(ride_date) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS rides FROM card_rides GROUP BY 1
"""
COUNT_NON_NULL_SQL = """
SELECT card_type, CAST(COUNT(old_card_id) AS BIGINT) AS replacements FROM fare_cards GROUP BY card_type
"""
SUM_GROUPED_SQL = "SELECT continent, SUM(new_cases) AS new_cases FROM case_reports GROUP BY continent"
MAX_GROUPED_SQL = f"SELECT continent, MAX({parse_sql('total_cases')}) AS peak_cases FROM case_reports GROUP BY continent"
GLOBAL_AGGREGATE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS records, SUM(sale_price) AS total_price, MAX(sale_price) AS top_price
FROM housing_records
"""
RATIO_OF_SUMS_SQL = f"""
SELECT continent, {pct_sql('SUM(new_deaths)', 'SUM(new_cases)')} AS death_pct
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent
"""
REAGGREGATE_SQL = f"""
SELECT year, stop_id, CAST(SUM(traffic_count) AS BIGINT) AS traffic_count FROM ({_BOARDED}) GROUP BY year, stop_id
"""
SELECT_DISTINCT_SQL = "SELECT DISTINCT parcel_id, land_use FROM housing_records"

ROW_NUMBER_SQL = """
SELECT unique_id, parcel_id, CAST(ROW_NUMBER() OVER (PARTITION BY parcel_id ORDER BY unique_id) AS INTEGER) AS sale_seq
FROM housing_records
"""
RUNNING_SUM_SQL = """
SELECT location, date, new_cases, SUM(new_cases) OVER (PARTITION BY location ORDER BY date) AS running_cases
FROM case_reports WHERE continent IS NOT NULL
"""
SORT_COLUMNS_SQL = "SELECT location, date, new_cases FROM case_reports ORDER BY location ASC, date DESC"
SORT_COMPUTED_SQL = f"""
SELECT plate_no, start_time, {minutes_sql('start_time', 'end_time')} AS transit_minutes
FROM bus_trips ORDER BY transit_minutes NULLS FIRST
"""
TOP_K_PER_GROUP_SQL = """
WITH r AS (SELECT CAST(year(ride_date) AS INTEGER) AS year, route_id, CAST(COUNT(*) AS BIGINT) AS rides
           FROM card_rides GROUP BY ALL),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY rides DESC, route_id) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 3 ORDER BY year, rank
"""
UNION_ALL_SQL = """
SELECT ride_date, board_stop AS stop_id FROM card_rides UNION ALL SELECT ride_date, alight_stop FROM card_rides
"""

DATE_YEAR_SQL = "SELECT plate_no, trip_date, CAST(year(trip_date) AS INTEGER) AS year FROM bus_trips"
DATE_MONTH_SQL = "SELECT plate_no, trip_date, CAST(month(trip_date) AS INTEGER) AS month FROM bus_trips"
MINUTES_BETWEEN_SQL = f"SELECT start_time, end_time, {minutes_sql('start_time', 'end_time')} AS minutes FROM bus_trips"
CAST_DATE_SQL = "SELECT unique_id, CAST(sale_date AS DATE) AS sale_day FROM housing_records"
CAST_DECIMAL_SQL = """
SELECT location, date, TRY_CAST(nullif(trim(total_cases), '') AS DECIMAL(18,0)) AS total_cases FROM case_reports
"""
CAST_INT_SQL = f"SELECT location, date, CAST({parse_sql('total_deaths')} AS INTEGER) AS total_deaths FROM case_reports"
CAST_BIGINT_SQL = f"SELECT location, date, {parse_sql('new_vaccinations')} AS new_vaccinations FROM vaccination_reports"
PERCENTAGE_SQL = f"""
SELECT location, date, {pct_sql(parse_sql('total_cases'), 'population')} AS infected_pct FROM case_reports
"""
MODULO_SQL = """
SELECT card_id, CAST(COUNT(*) AS BIGINT) AS rides, COUNT(*) % 2 = 0 AS even FROM card_rides GROUP BY card_id
"""
ADD_SUBTRACT_SQL = """
SELECT unique_id, CAST(strpos(property_address, ',') - 1 AS INTEGER) AS street_end,
       CAST(strpos(property_address, ',') + 1 AS INTEGER) AS city_start
FROM housing_records
"""
NULL_FALLBACK_SQL = "SELECT card_id, board_stop, coalesce(alight_stop, board_stop) AS last_stop FROM card_rides"
STRING_SUBSTRING_SQL = "SELECT unique_id, substr(legal_reference, 1, 8) AS recorded_on FROM housing_records"
STRING_POSITION_SQL = "SELECT unique_id, CAST(strpos(property_address, ',') AS INTEGER) AS comma_at FROM housing_records"
STRING_LENGTH_SQL = "SELECT unique_id, CAST(length(rtrim(owner_name)) AS INTEGER) AS name_length FROM housing_records"
STRING_REPLACE_SQL = "SELECT unique_id, replace(owner_address, ',', '.') AS dotted FROM housing_records"
STRING_PART_FROM_RIGHT_SQL = f"SELECT unique_id, {part_sql('owner_address', 2)} AS owner_city FROM housing_records"
