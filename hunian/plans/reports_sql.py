"""Reference SQL (DuckDB dialect) for the reports, landing-table jobs and manifest checks.

Like :mod:`hunian.plans.listings_sql`, each constant is a standalone query over
tables registered under their own names, used by tests to check the Spark
plans in a second engine.
"""

from __future__ import annotations

from hunian.config import LISTING_COLUMNS
from hunian.functions.parsing import WHITESPACE
from hunian.plans.listings_sql import (
    DASHBOARD_ROWS_CTE,
    ELIGIBLE_CTE,
    IMPUTED_CTE,
    _price,
    _whole,
)

_COLS = ", ".join(LISTING_COLUMNS)
_FIRST = """first_rows AS (
  SELECT * FROM landing_listings
  QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY ingest_seq) = 1
)"""
_PPM = "CAST(price AS DOUBLE) / NULLIF(lt + lb, 0)"
_AMENITIES = f"""pieces AS (
  SELECT DISTINCT ingest_seq, alamat, lower(trim(p, '{WHITESPACE}')) AS amenity
  FROM first_rows, unnest(string_split(fasilitas, ',')) AS t(p)
  WHERE fasilitas IS NOT NULL
)"""

DISTRICT_PRICE_STATS_SQL = "WITH " + ELIGIBLE_CTE + f"""
SELECT kecamatan, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
       median(CAST(price AS DOUBLE)) AS median_price, avg(price) AS mean_price, median({_PPM}) AS median_ppm
FROM eligible WHERE price IS NOT NULL GROUP BY kecamatan"""

DISTRICT_INVENTORY_SQL = "WITH " + _FIRST + """
SELECT string_split(alamat, ',')[2] AS kota, string_split(alamat, ',')[1] AS kecamatan,
       count(*) AS n_adverts, count(*) FILTER (WHERE tipe_properti = 'Rumah') AS n_houses
FROM first_rows GROUP BY 1, 2"""

AMENITY_FREQUENCY_SQL = "WITH " + _FIRST + ", " + _AMENITIES + """
SELECT amenity, count(*) AS n_listings,
       count(*) / (SELECT count(*) FROM first_rows WHERE fasilitas IS NOT NULL) AS share
FROM pieces WHERE amenity <> '' GROUP BY amenity"""

TOP_AMENITIES_BY_DISTRICT_SQL = "WITH " + _FIRST + ", " + _AMENITIES + """,
counted AS (
  SELECT string_split(alamat, ',')[1] AS kecamatan, amenity, count(*) AS n_listings FROM pieces
  WHERE amenity <> '' AND string_split(alamat, ',')[1] IS NOT NULL GROUP BY 1, 2
)
SELECT kecamatan, CAST(rank AS INTEGER) AS rank, amenity, n_listings FROM (
  SELECT *, row_number() OVER (PARTITION BY kecamatan ORDER BY n_listings DESC, amenity) AS rank FROM counted
) WHERE rank <= 5"""

TOP_PRICED_PER_DISTRICT_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT kecamatan, CAST(rank AS INTEGER) AS rank, ingest_seq, id_iklan, price, lt, lb FROM (
  SELECT *, row_number() OVER (PARTITION BY kecamatan ORDER BY price DESC, id_iklan ASC NULLS LAST, ingest_seq) AS rank
  FROM eligible WHERE price IS NOT NULL
) WHERE rank <= 10"""

PRICE_PER_M2_RANK_SQL = "WITH " + ELIGIBLE_CTE + f""",
r AS (
  SELECT ingest_seq, kecamatan, {_PPM} AS ppm FROM eligible WHERE {_PPM} IS NOT NULL
)
SELECT ingest_seq, kecamatan, ppm, rank() OVER w AS rank,
       CASE WHEN count(*) OVER (PARTITION BY kecamatan) > 1
            THEN (rank() OVER w - 1) / (count(*) OVER (PARTITION BY kecamatan) - 1) ELSE 0.0 END AS pct
FROM r WINDOW w AS (PARTITION BY kecamatan ORDER BY ppm)"""

PRICE_HISTOGRAM_SQL = "WITH " + DASHBOARD_ROWS_CTE + """
SELECT CAST(floor(price / 500) AS BIGINT) AS band, CAST(floor(price / 500) AS BIGINT) * 500 AS band_low,
       count(*) AS n, count(*) / (SELECT count(*) FROM dashboard) AS share
FROM dashboard GROUP BY 1"""

BEDROOM_BATHROOM_MATRIX_SQL = "WITH " + DASHBOARD_ROWS_CTE + "\nSELECT \"KT\", " + ", ".join(
    f"count(*) FILTER (WHERE \"KM\" = {i}) AS km_{i}" for i in range(1, 10)) + """,
       count(*) FILTER (WHERE \"KM\" NOT BETWEEN 1 AND 9 OR \"KM\" IS NULL) AS km_other
FROM dashboard GROUP BY \"KT\""""

DISTRICT_FURNISHING_PIVOT_SQL = "WITH " + DASHBOARD_ROWS_CTE + """
SELECT "Kecamatan", count(*) FILTER (WHERE "Kondisi" = 'Furnished') AS n_furnished,
       count(*) FILTER (WHERE "Kondisi" = 'Unfurnished') AS n_unfurnished,
       count(*) FILTER (WHERE "Kondisi" IS NULL) AS n_unknown
FROM dashboard GROUP BY "Kecamatan\""""

POWER_RATING_MIX_SQL = "WITH " + DASHBOARD_ROWS_CTE + """
SELECT "Listrik", count(*) AS n, count(*) / (SELECT count(*) FROM dashboard) AS share,
       median(CAST("LB" AS DOUBLE)) AS median_lb
FROM dashboard GROUP BY "Listrik\""""

DASHBOARD_KPIS_SQL = "WITH " + DASHBOARD_ROWS_CTE + """
SELECT "Kecamatan", count(*) AS n_houses, median(CAST(price AS DOUBLE)) AS median_price,
       median(CASE WHEN "LT" + "LB" > 0 THEN CAST(price AS DOUBLE) / ("LT" + "LB") END) AS median_price_per_m2,
       avg(komplek) AS share_komplek, avg(carport_garage) AS share_carport,
       CAST(count(*) FILTER (WHERE "Kondisi" = 'Furnished') AS DOUBLE) / NULLIF(count("Kondisi"), 0) AS share_furnished
FROM dashboard GROUP BY "Kecamatan\""""

_CAPS = [("Lantai<=4", '"Lantai" <= 4'), ("price<10000", "price < 10000"), ("Listrik<20000", '"Listrik" < 20000'),
         ("KM<10", '"KM" < 10'), ("KMP<=2", '"KMP" <= 2'), ("KP<=2", '"KP" <= 2'), ("KT<=20", '"KT" <= 20'),
         ("LB<=1000", '"LB" <= 1000'), ("LT<=1000", '"LT" <= 1000')]
_FAIL = [f"CASE WHEN coalesce({cond}, false) THEN 0 ELSE 1 END" for _, cond in _CAPS]

OUTLIER_REPORT_SQL = "WITH " + DASHBOARD_ROWS_CTE + ",\nflags AS (SELECT " + ", ".join(
    f"{f} AS f{i}" for i, f in enumerate(_FAIL)) + ", " + " + ".join(_FAIL) + " AS nf FROM dashboard_input)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS cap, (SELECT count(*) FROM flags) AS n_input, CAST(sum(f{i}) AS BIGINT) AS n_failed, "
        f"count(*) FILTER (WHERE f{i} = 1 AND nf = 1) AS n_only FROM flags" for i, (name, _) in enumerate(_CAPS))

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, '{WHITESPACE}') = '') AS n_blank, "
    f"count(DISTINCT {c}) AS n_distinct FROM landing_listings" for c in LISTING_COLUMNS)


def _not_whole(x: str) -> str:
    return f"NOT regexp_full_match(trim({x}, '{WHITESPACE}'), '[+-]?[0-9]+')"


_POWER_TEXT = "replace(daya_listrik, 'Watt', '')"
_BAD = ([("harga", f"{_price('harga')} IS NULL")]
        + [(c, _not_whole(f"replace({c}, 'm²', '')")) for c in ("luas_tanah", "luas_bangunan")]
        + [("daya_listrik", "daya_listrik NOT IN ('Lainnya Watt', 'lainnya Watt') AND NOT regexp_full_match("
            f"trim({_POWER_TEXT}, '{WHITESPACE}'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')")]
        + [(c, _not_whole(c)) for c in ("kamar_tidur", "kamar_mandi", "kamar_mandi_pembantu",
                                        "kamar_pembantu", "jumlah_lantai", "carport", "garasi")])
UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT ingest_seq, '{c}' AS column_name, {c} AS value FROM landing_listings WHERE {c} IS NOT NULL AND ({cond})"
    for c, cond in _BAD)

PRICE_UNIT_CENSUS_SQL = f"""
SELECT CASE WHEN harga IS NULL THEN 'null' WHEN contains(harga, 'Triliun') THEN 'Triliun'
            WHEN contains(harga, 'Miliar') THEN 'Miliar' WHEN contains(harga, 'Juta') THEN 'Juta' ELSE 'other' END AS unit,
       {_price('harga')} IS NOT NULL AS parses, count(*) AS n
FROM landing_listings GROUP BY 1, 2"""

POWER_IMPUTATION_AUDIT_SQL = "WITH " + IMPUTED_CTE + """
SELECT daya_imputed, count(*) FILTER (WHERE daya IS NOT NULL) AS n_known,
       count(*) FILTER (WHERE daya IS NULL) AS n_imputed
FROM imputed GROUP BY daya_imputed"""

FURNISHING_K1_K3_DISAGREEMENT_SQL = "WITH " + IMPUTED_CTE + """
SELECT kecamatan, count(*) AS n_missing, count(furnishing_k1) AS n_filled_k1,
       count(*) FILTER (WHERE code_k3 IS NOT NULL AND code_k3 NOT IN (1.0, 2.0)) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN furnishing_k1 = 'Furnished' THEN 2 ELSE 1 END)
                           <> (CASE WHEN code_k3 = 2.0 THEN 2 ELSE 1 END)) AS n_disagree
FROM imputed WHERE furnishing IS NULL GROUP BY kecamatan"""

DISTRICTS_WITHOUT_DONORS_SQL = "WITH " + ELIGIBLE_CTE + f""",
classes AS (
  SELECT DISTINCT kecamatan FROM eligible WHERE furnishing IS NOT NULL
  GROUP BY kecamatan, furnishing HAVING median({_PPM}) IS NOT NULL
)
SELECT kecamatan, count(*) AS n_rows, count(*) FILTER (WHERE furnishing IS NULL) AS n_missing
FROM eligible WHERE kecamatan NOT IN (SELECT kecamatan FROM classes)
GROUP BY kecamatan HAVING count(*) FILTER (WHERE furnishing IS NULL) > 0"""

_FLOORS_TEXT = _whole("coalesce(jumlah_lantai, CASE WHEN coalesce(luas_bangunan, luas_tanah) > luas_tanah "
                      "THEN '2' ELSE '1' END)")
_LB_NUM = _whole("replace(coalesce(luas_bangunan, luas_tanah), 'm²', '')")
_LT_NUM = _whole("replace(luas_tanah, 'm²', '')")
_FLOORS_NUMERIC = _whole(f"coalesce(jumlah_lantai, CASE WHEN coalesce({_LB_NUM} > {_LT_NUM}, false) "
                         "THEN '2' ELSE '1' END)")

INFER_FLOORS_SQL = f"""
SELECT ingest_seq, {_FLOORS_TEXT} AS floors_text, {_FLOORS_NUMERIC} AS floors_numeric
FROM landing_listings WHERE luas_tanah IS NOT NULL"""

FLOORS_RULE_DISAGREEMENT_SQL = f"""
SELECT ingest_seq, coalesce(luas_bangunan, luas_tanah) AS lb_text, luas_tanah,
       {_FLOORS_TEXT} AS floors_text, {_FLOORS_NUMERIC} AS floors_numeric
FROM landing_listings
WHERE luas_tanah IS NOT NULL AND jumlah_lantai IS NULL AND {_FLOORS_TEXT} IS DISTINCT FROM {_FLOORS_NUMERIC}"""

PRICE_ROUNDING_AUDIT_SQL = f"""
SELECT ingest_seq, harga, price, price_exact, price_exact - price AS diff FROM (
  SELECT ingest_seq, harga, {_price('harga')} AS price, {_price('harga', exact=True)} AS price_exact
  FROM landing_listings
) WHERE price IS NOT NULL AND price_exact IS NOT NULL AND price <> price_exact"""

ADDRESS_PARTS_SQL = """
SELECT ingest_seq, string_split(alamat, ',')[1] AS kecamatan, string_split(alamat, ',')[2] AS kota,
       coalesce(string_split(alamat, ',')[2] = ' Tangerang', false) AS in_city
FROM landing_listings"""

RECODE_FURNISHING_SQL = """
SELECT ingest_seq, kondisi_perabotan,
  CASE WHEN lower(kondisi_perabotan) IN ('unfurnished', 'butuh renovasi') THEN 'Unfurnished'
       WHEN lower(kondisi_perabotan) IN ('furnished', 'bagus', 'bagus sekali', 'baru', 'sudah renovasi',
                                         'semi furnished') THEN 'Furnished' END AS furnishing,
  CAST(CASE WHEN lower(kondisi_perabotan) IN ('unfurnished', 'butuh renovasi') THEN 1
       WHEN lower(kondisi_perabotan) IN ('furnished', 'bagus', 'bagus sekali', 'baru', 'sudah renovasi',
                                         'semi furnished') THEN 2 END AS INTEGER) AS code
FROM landing_listings"""

RECODE_CONDITION_SQL = """
SELECT ingest_seq, kondisi_properti,
  CASE WHEN lower(kondisi_properti) IN ('unfurnished', 'butuh renovasi') THEN 'Butuh renovasi' ELSE 'Bagus' END
    AS condition
FROM landing_listings"""

DEDUPE_FIRST_LISTING_SQL = "WITH " + _FIRST + "\nSELECT * FROM first_rows"

_REPLAYS = f"""kept AS (
  SELECT * FROM landing_listings
  QUALIFY row_number() OVER (PARTITION BY batch_id, {_COLS} ORDER BY ingest_seq) = 1
)"""

DROP_REPLAYED_ROWS_SQL = "WITH " + _REPLAYS + "\nSELECT * FROM kept"

MONTHLY_PRICE_INDEX_SQL = "WITH " + _REPLAYS + f""",
rows AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, string_split(alamat, ',')[1] AS kecamatan,
         id_iklan, {_price('harga')} AS price
  FROM kept
  WHERE coalesce(string_split(alamat, ',')[2] = ' Tangerang', false) AND tipe_properti = 'Rumah'
    AND sertifikat = 'SHM - Sertifikat Hak Milik'
)
SELECT month, kecamatan, count(*) AS n_rows, count(DISTINCT id_iklan) AS n_adverts,
       median(CAST(price AS DOUBLE)) AS median_price
FROM rows WHERE price IS NOT NULL GROUP BY 1, 2"""

LANDING_BATCH_SUMMARY_SQL = f"""
WITH per_row AS (
  SELECT batch_id, count(*) AS c, min(loaded_at) AS lo, max(loaded_at) AS hi FROM landing_listings
  GROUP BY batch_id, {_COLS}
)
SELECT batch_id, sum(c) AS n_rows, count(*) AS n_distinct, min(lo) AS first_loaded_at,
       max(hi) AS last_loaded_at, min(c) >= 2 AS replayed
FROM per_row GROUP BY batch_id"""

REPOST_HISTORY_SQL = """
SELECT id_iklan, count(*) AS n_rows, count(DISTINCT harga) AS n_prices, min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM landing_listings WHERE id_iklan IS NOT NULL GROUP BY id_iklan"""

_OTHERS = ", ".join(c for c in LISTING_COLUMNS if c != "id_iklan")
CROSS_POSTED_HOUSES_SQL = "WITH " + _FIRST + f"""
SELECT list_sort(list(id_iklan)) AS ids, count(*) AS n_ids, harga, alamat
FROM first_rows WHERE id_iklan IS NOT NULL GROUP BY {_OTHERS} HAVING count(*) >= 2"""

REPOST_CLUSTERS_SQL = "WITH " + ELIGIBLE_CTE + """,
nodes AS (
  SELECT kecamatan, lt, lb, id_iklan, price,
         lag(price) OVER (PARTITION BY kecamatan, lt, lb ORDER BY price, id_iklan) AS prev
  FROM eligible
  WHERE id_iklan IS NOT NULL AND kecamatan IS NOT NULL AND lt IS NOT NULL AND lb IS NOT NULL AND price IS NOT NULL
),
runs AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND (price - prev) * 100 <= prev * 5 THEN 0 ELSE 1 END)
            OVER (PARTITION BY kecamatan, lt, lb ORDER BY price, id_iklan ROWS UNBOUNDED PRECEDING) AS run
  FROM nodes
)
SELECT id_iklan, cluster_id, cluster_size FROM (
  SELECT id_iklan, min(id_iklan) OVER (PARTITION BY kecamatan, lt, lb, run) AS cluster_id,
         count(*) OVER (PARTITION BY kecamatan, lt, lb, run) AS cluster_size
  FROM runs
) WHERE cluster_size >= 2"""

BATCH_RECONCILIATION_SQL = """
WITH per_line AS (SELECT batch_id, line_no, count(*) AS c FROM raw_listings GROUP BY 1, 2),
delivered AS (SELECT batch_id, count(*) AS raw_lines, max(c) AS deliveries FROM per_line GROUP BY 1),
landed AS (SELECT batch_id, count(*) AS landed_rows FROM landing_listings GROUP BY 1)
SELECT b.batch_id, b.status, b.rows_reported, coalesce(d.raw_lines, 0) AS raw_lines,
       coalesce(d.deliveries, 0) AS deliveries, coalesce(l.landed_rows, 0) AS landed_rows,
       CASE WHEN b.status = 'failed' THEN 'failed'
            WHEN coalesce(d.raw_lines, 0) = 0 AND coalesce(l.landed_rows, 0) = 0 THEN 'missing'
            WHEN coalesce(d.raw_lines, 0) > 0 AND coalesce(b.rows_reported > d.raw_lines, false) THEN 'short'
            ELSE 'ok' END AS verdict
FROM crawl_batches b LEFT JOIN delivered d USING (batch_id) LEFT JOIN landed l USING (batch_id)"""

LATE_ROWS_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT batch_id, line_no, fetched_at FROM raw_listings)
SELECT l.batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE l.fetched_at < b.started_at) AS n_late,
       max(CASE WHEN l.fetched_at < b.started_at
                THEN date_diff('microsecond', l.fetched_at, b.started_at) / 3.6e9 END) AS max_late_hours
FROM lines l LEFT JOIN crawl_batches b USING (batch_id) GROUP BY l.batch_id"""

CRAWL_THROUGHPUT_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS day, count(*) AS n_files, count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'partial') AS n_partial, sum(pages) AS pages,
       sum(rows_reported) AS rows_reported,
       avg(CASE WHEN finished_at IS NOT NULL THEN date_diff('microsecond', started_at, finished_at) / 6e7 END) AS mean_minutes
FROM crawl_batches GROUP BY 1"""

_VALID = ("target IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(target) AND NOT isnan(prediction)")
_METRICS = """count(*) AS n, avg(abs(prediction - target)) AS mae, avg((prediction - target) ^ 2) AS mse,
       avg(CASE WHEN target <> 0 THEN abs(prediction - target) / abs(target) END) AS mape,
       CASE WHEN count(*) >= 2 AND sum((target - t_mean) ^ 2) > 0
            THEN 1 - sum((prediction - target) ^ 2) / sum((target - t_mean) ^ 2) END AS r2"""

REGRESSION_QUALITY_SQL = f"""
WITH v AS (SELECT * FROM price_predictions WHERE {_VALID}),
b AS (SELECT min(target) AS lo, max(target) AS hi FROM v),
binned AS (
  SELECT v.*, CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((target - b.lo) / (b.hi - b.lo) * 10) AS INTEGER) + 1, 10) END AS bin,
         b.lo, b.hi
  FROM v, b
),
m AS (SELECT *, avg(target) OVER (PARTITION BY dataset, bin) AS t_mean FROM binned)
SELECT dataset, bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 10 AS bin_low,
       CASE WHEN any_value(hi) = any_value(lo) THEN any_value(hi)
            ELSE any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 10 END AS bin_high,
       {_METRICS}
FROM m GROUP BY dataset, bin"""

REGRESSION_QUALITY_BY_MODEL_SQL = f"""
WITH v AS (SELECT *, avg(target) OVER (PARTITION BY model_version, dataset) AS t_mean
           FROM price_predictions WHERE {_VALID})
SELECT model_version, dataset, count(*) AS n, avg(abs(prediction - target)) AS mae,
       sqrt(avg((prediction - target) ^ 2)) AS rmse,
       avg(CASE WHEN target <> 0 THEN abs(prediction - target) / abs(target) END) AS mape,
       CASE WHEN count(*) >= 2 AND sum((target - t_mean) ^ 2) > 0
            THEN 1 - sum((prediction - target) ^ 2) / sum((target - t_mean) ^ 2) END AS r2,
       avg(prediction - target) AS bias, count(*) FILTER (WHERE prediction < 0) AS n_negative
FROM v GROUP BY model_version, dataset"""

CLEANING_FUNNEL_SQL = "WITH " + DASHBOARD_ROWS_CTE + """,
flags AS (
  SELECT coalesce(string_split(alamat, ',')[2] = ' Tangerang', false) AS c1,
         coalesce(tipe_properti = 'Rumah', false) AS c2,
         coalesce(sertifikat = 'SHM - Sertifikat Hak Milik', false) AS c3,
         luas_tanah IS NOT NULL AS c4
  FROM first_rows
)
SELECT 1 AS step_no, 'loaded' AS step, (SELECT count(*) FROM landing_listings) AS n_rows
UNION ALL SELECT 2, 'first_per_advert', (SELECT count(*) FROM flags)
UNION ALL SELECT 3, 'in_city', (SELECT count(*) FROM flags WHERE c1)
UNION ALL SELECT 4, 'house', (SELECT count(*) FROM flags WHERE c1 AND c2)
UNION ALL SELECT 5, 'freehold', (SELECT count(*) FROM flags WHERE c1 AND c2 AND c3)
UNION ALL SELECT 6, 'with_land_area', (SELECT count(*) FROM flags WHERE c1 AND c2 AND c3 AND c4)
UNION ALL SELECT 7, 'distinct_rows', (SELECT count(*) FROM dashboard_input)
UNION ALL SELECT 8, 'within_caps', (SELECT count(*) FROM dashboard)"""

_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
DISTRICT_ALIAS_AUDIT_SQL = "WITH " + _FIRST + f""",
counts AS (
  SELECT trim(regexp_replace(lower(string_split(alamat, ',')[1]), '{_SPACE_CLASS}', ' ', 'g'), ' ') AS normalised,
         string_split(alamat, ',')[1] AS spelling, count(*) AS n_adverts
  FROM first_rows WHERE string_split(alamat, ',')[1] IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY normalised) AS spellings,
         first_value(spelling) OVER (PARTITION BY normalised ORDER BY n_adverts DESC, spelling) AS canonical
  FROM counts
)
SELECT normalised, spelling, n_adverts, canonical, spelling = canonical AS is_canonical
FROM ranked WHERE spellings > 1"""
