"""Reference SQL (DuckDB dialect) for the cleaning prefix and the two outputs.

Each constant is a standalone query over tables registered under their own
names (``landing_listings`` ...).  Tests run them in DuckDB and compare the
rows with the Spark plans; they state the same rules in a second engine and
are not used at run time.
"""

from __future__ import annotations

from hunian.functions.parsing import WHITESPACE

_TRIM = "trim({x}, '" + WHITESPACE + "')"


def _whole(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _decimal(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _price(x: str, exact: bool = False) -> str:
    num = f"array_to_string(regexp_extract_all({x}, '[0-9]+\\.[0-9]+|[0-9]+'), '.')"
    factor = (f"(CASE WHEN contains({x}, 'Triliun') THEN 1000000 WHEN contains({x}, 'Miliar') THEN 1000 "
              f"WHEN contains({x}, 'Juta') THEN 1 END)")
    if exact:
        value = f"TRY_CAST(trunc(TRY_CAST({num} AS DECIMAL(30,10)) * CAST({factor} AS DECIMAL(7,0))) AS BIGINT)"
    else:
        value = f"TRY_CAST(trunc(TRY_CAST({num} AS DOUBLE) * {factor}) AS BIGINT)"
    return f"(CASE WHEN regexp_full_match({num}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN {value} END)"


def _lower_in(x: str, words: tuple[str, ...]) -> str:
    return "lower(" + x + ") IN (" + ", ".join(f"'{w}'" for w in words) + ")"


_UNF = ("unfurnished", "butuh renovasi")
_FUR = ("furnished", "bagus", "bagus sekali", "baru", "sudah renovasi", "semi furnished")
_ESTATE = " OR ".join(f"contains(lower(fasilitas), '{w}')"
                      for w in ("lapangan", "gym", "jogging", "playground", "one gate system"))

ELIGIBLE_CTE = f"""
first_rows AS (
  SELECT * FROM landing_listings
  QUALIFY row_number() OVER (PARTITION BY id_iklan ORDER BY ingest_seq) = 1
),
eligible AS (
  SELECT
    ingest_seq,
    id_iklan,
    string_split(alamat, ',')[1] AS kecamatan,
    {_price('harga')} AS price,
    CASE WHEN coalesce({_ESTATE}, false) THEN 1 ELSE 0 END AS komplek,
    CASE WHEN carport IS NOT NULL OR garasi IS NOT NULL THEN 1 ELSE 0 END AS carport_garage,
    CASE WHEN {_lower_in('kondisi_perabotan', _UNF)} THEN 'Unfurnished'
         WHEN {_lower_in('kondisi_perabotan', _FUR)} THEN 'Furnished' END AS furnishing,
    CASE WHEN {_lower_in('kondisi_properti', _UNF)} THEN 'Butuh renovasi' ELSE 'Bagus' END AS condition,
    {_whole("coalesce(jumlah_lantai, CASE WHEN coalesce(luas_bangunan, luas_tanah) > luas_tanah THEN '2' ELSE '1' END)")} AS lantai,
    {_whole("replace(luas_tanah, 'm²', '')")} AS lt,
    {_whole("replace(coalesce(luas_bangunan, luas_tanah), 'm²', '')")} AS lb,
    CASE WHEN daya_listrik IN ('Lainnya Watt', 'lainnya Watt') THEN NULL
         ELSE {_decimal("replace(daya_listrik, 'Watt', '')")} END AS daya,
    {_whole("coalesce(kamar_mandi, '1')")} AS km,
    {_whole("coalesce(kamar_tidur, '1')")} AS kt,
    {_whole("coalesce(kamar_mandi_pembantu, '0')")} AS kmp,
    {_whole("coalesce(kamar_pembantu, '0')")} AS kp
  FROM first_rows
  WHERE coalesce(string_split(alamat, ',')[2] = ' Tangerang', false)
    AND tipe_properti = 'Rumah'
    AND sertifikat = 'SHM - Sertifikat Hak Milik'
    AND luas_tanah IS NOT NULL
)"""

IMPUTED_CTE = ELIGIBLE_CTE + """,
power_classes AS (
  SELECT daya AS r, median(CAST(lb AS DOUBLE)) AS m FROM eligible
  WHERE daya IS NOT NULL GROUP BY daya HAVING median(CAST(lb AS DOUBLE)) IS NOT NULL
),
powered AS (
  SELECT e.*,
    coalesce(e.daya, CASE WHEN e.lb IS NOT NULL THEN
      (SELECT c.r FROM power_classes c ORDER BY abs(e.lb - c.m), c.r LIMIT 1) END) AS daya_imputed
  FROM eligible e
),
coded AS (
  SELECT *,
    CASE furnishing WHEN 'Unfurnished' THEN 1 WHEN 'Furnished' THEN 2 END AS code,
    CAST(price AS DOUBLE) / NULLIF(lt + lb, 0) AS ppm
  FROM powered
),
furnishing_classes AS (
  SELECT kecamatan, code, median(ppm) AS m, count(*) AS n FROM coded
  WHERE code IS NOT NULL GROUP BY kecamatan, code HAVING median(ppm) IS NOT NULL
),
nearest1 AS (
  SELECT c.*,
    coalesce(c.code, CASE WHEN c.ppm IS NOT NULL THEN
      (SELECT f.code FROM furnishing_classes f WHERE f.kecamatan = c.kecamatan
       ORDER BY abs(c.ppm - f.m), f.code LIMIT 1) END) AS code_k1
  FROM coded c
),
ranked3 AS (
  SELECT c.ingest_seq, f.code AS fc, f.n,
    row_number() OVER (PARTITION BY c.ingest_seq ORDER BY abs(c.ppm - f.m), f.code) AS rk
  FROM coded c JOIN furnishing_classes f ON f.kecamatan = c.kecamatan
  WHERE c.code IS NULL AND c.ppm IS NOT NULL
),
taken3 AS (
  SELECT ingest_seq, fc,
    greatest(0, least(n, 3 - coalesce(sum(n) OVER (PARTITION BY ingest_seq ORDER BY rk
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS take
  FROM ranked3
),
mean3 AS (
  SELECT ingest_seq, CAST(sum(take * fc) AS DOUBLE) / sum(take) AS code_k3 FROM taken3 GROUP BY ingest_seq
),
imputed AS (
  SELECT n.*, CASE n.code_k1 WHEN 1 THEN 'Unfurnished' WHEN 2 THEN 'Furnished' END AS furnishing_k1,
    coalesce(CAST(n.code AS DOUBLE), m.code_k3) AS code_k3
  FROM nearest1 n LEFT JOIN mean3 m USING (ingest_seq)
)"""

ELIGIBLE_LISTINGS_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT ingest_seq, id_iklan, kecamatan, price, komplek, carport_garage, furnishing, condition, lantai,
       lt, lb, daya, km, kt, kmp, kp FROM eligible"""

DASHBOARD_ROWS_CTE = IMPUTED_CTE + """,
dashboard_input AS (
  SELECT DISTINCT price, kecamatan AS "Kecamatan", komplek,
    TRY_CAST(trunc(daya_imputed) AS BIGINT) AS "Listrik", lantai AS "Lantai", km AS "KM", kmp AS "KMP",
    kp AS "KP", kt AS "KT", furnishing_k1 AS "Kondisi", condition AS kondisi_properti, lb AS "LB",
    lt AS "LT", carport_garage
  FROM imputed
),
dashboard AS (
  SELECT * FROM dashboard_input
  WHERE "Lantai" <= 4 AND price < 10000 AND "Listrik" < 20000 AND "KM" < 10 AND "KMP" <= 2
    AND "KP" <= 2 AND "KT" <= 20 AND "LB" <= 1000 AND "LT" <= 1000
)"""

DASHBOARD_TABLE_SQL = "WITH " + DASHBOARD_ROWS_CTE + "\nSELECT * FROM dashboard"

FEATURE_TABLE_SQL = "WITH " + IMPUTED_CTE + """,
six AS (
  SELECT DISTINCT price, kecamatan AS "Kecamatan",
    CASE WHEN code_k3 = 2.0 THEN 'Furnished' WHEN code_k3 = 1.0 THEN 'Unfurnished'
         ELSE CAST(code_k3 AS VARCHAR) END AS label,
    lb AS luas_bangunan, lt AS luas_tanah, daya_imputed AS daya_listrik
  FROM imputed
)
SELECT price, "Kecamatan", CAST(CASE WHEN label = 'Furnished' THEN 2 ELSE 1 END AS INTEGER) AS kondisi_perabotan,
       luas_bangunan, luas_tanah, daya_listrik
FROM six WHERE price > 150 AND price < 10000"""

MEDIAN_AREA_BY_POWER_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT daya, median(CAST(lb AS DOUBLE)) AS median_lb, count(*) AS n_rows FROM eligible
WHERE daya IS NOT NULL GROUP BY daya"""

MEDIAN_PRICE_PER_M2_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT kecamatan, furnishing, median(CAST(price AS DOUBLE) / NULLIF(lt + lb, 0)) AS median_ppm,
       count(*) AS n_rows
FROM eligible WHERE furnishing IS NOT NULL GROUP BY kecamatan, furnishing"""

IMPUTE_POWER_SQL = "WITH " + IMPUTED_CTE + """
SELECT ingest_seq, daya_imputed, daya IS NULL AS imputed FROM imputed"""

IMPUTE_FURNISHING_SQL = "WITH " + IMPUTED_CTE + """
SELECT ingest_seq, furnishing_k1, furnishing IS NULL AS imputed FROM imputed"""

IMPUTE_FURNISHING_K3_SQL = "WITH " + IMPUTED_CTE + """
SELECT ingest_seq, code_k3, furnishing IS NULL AS imputed FROM imputed"""

PARSED_PRICES_SQL = f"""
SELECT ingest_seq, harga, {_price('harga')} AS price, {_price('harga', exact=True)} AS price_exact
FROM landing_listings"""
