"""Reference SQL (DuckDB dialect) for the indicators, used to test the Spark plans.

Each constant is a complete query over tables registered under their own
names (``metro_extracts``, ``tract_extracts``).  The formulas are spelled out
cell by cell here, independently of :mod:`equiscope.catalogue`, so a wrong
cell in either place shows up as a mismatch.  DuckDB divides doubles the
IEEE way (x/0 is infinite, 0/0 is NaN), which is the division the library
implements.
"""

from __future__ import annotations


def _sum(table: str, *cells: int) -> str:
    return "(" + " + ".join(f"{table}e{c}" for c in cells) + ")"


_B18130_ABOVE_DIS = _sum("B18130", 5, 12, 19, 26, 33, 40)
_B18130_BELOW_DIS = _sum("B18130", 4, 11, 18, 25, 32, 39)
_B18130_ABOVE_NO = _sum("B18130", 8, 15, 22, 29, 36, 43)
_B18130_BELOW_NO = _sum("B18130", 7, 14, 21, 28, 35, 42)


def _burden(t: str, p: str) -> str:
    return f"""
        {_sum(t, 6, 7, 13, 14)} / ({t}e2 + {t}e9 - {t}e8 - {t}e15) AS {p}_under_35,
        ({t}e20 + {t}e21) / ({t}e16 - {t}e22) AS {p}_35_64,
        ({t}e27 + {t}e28) / ({t}e23 - {t}e29) AS {p}_65,
        {_sum(t, 6, 13, 20, 27, 7, 14, 21, 28)} / ({t}e1 - {_sum(t, 8, 15, 22, 29)}) AS {p}_tot"""


def _complement(above: str, below: str) -> str:
    return f"1 - ({above} / ({above} + {below}))"


_A1, _B1 = _sum("B17001", 39, 40, 53, 54), _sum("B17001", 10, 11, 24, 25)
_A2, _B2 = _sum("B17001", 41, 42, 43, 55, 56, 57), _sum("B17001", 12, 13, 14, 26, 27, 28)
_A3, _B3 = _sum("B17001", 44, 45, 58, 59), _sum("B17001", 15, 16, 29, 30)

# The 21 rates of one panel row, by formula layout of the year.
RATE_COLUMNS_SQL = f"""
    CASE WHEN YEAR >= 2009 THEN B18120e4 / (B18120e4 + B18120e13 + B18120e22)
         WHEN YEAR = 2008 THEN (B18120e4 + B18120e11) / (B18120e3 + B18120e10)
         WHEN YEAR BETWEEN 2005 AND 2007 THEN {_sum("B18020", 5, 8, 12, 15)} / B18020e2
    END AS Employed_disability,
    CASE WHEN YEAR >= 2009 THEN B18120e11 / (B18120e11 + B18120e20 + B18120e29)
         WHEN YEAR = 2008 THEN (B18120e7 + B18120e14) / (B18120e6 + B18120e13)
         WHEN YEAR BETWEEN 2005 AND 2007 THEN {_sum("B18020", 20, 23, 27, 30)} / B18020e17
    END AS Employed_no_disability,
    CASE WHEN YEAR >= 2008 THEN {_complement(_B18130_ABOVE_DIS, _B18130_BELOW_DIS)}
         WHEN YEAR BETWEEN 2005 AND 2007 THEN 1 - ({_sum("B18030", 6, 9, 12, 15, 19, 22, 25, 28)} / B18030e2)
    END AS Prop_below_poverty_disability,
    CASE WHEN YEAR >= 2008 THEN {_complement(_B18130_ABOVE_NO, _B18130_BELOW_NO)}
         WHEN YEAR BETWEEN 2005 AND 2007 THEN 1 - ({_sum("B18030", 33, 36, 39, 42, 46, 49, 52, 55)} / B18030e29)
    END AS Prop_below_poverty_no_disability,
    {_sum("B25007", 3, 4)} / {_sum("B25007", 3, 4, 13, 14)} AS Owner_occ_under_35,
    {_sum("B25007", 5, 6, 7, 8)} / {_sum("B25007", 5, 6, 7, 8, 15, 16, 17, 18)} AS Owner_occ_35_64,
    {_sum("B25007", 9, 10, 11)} / {_sum("B25007", 9, 10, 11, 19, 20, 21)} AS Owner_occ_65_over,
    {_complement(_A1, _B1)} AS Prop_below_pov_under_35,
    {_complement(_A2, _B2)} AS Prop_below_pov_35_64,
    {_complement(_A3, _B3)} AS Prop_below_pov_65,
    {_sum("B23001", 7, 14, 21, 28, 35, 93, 100, 107, 114, 121)}
      / {_sum("B23001", 6, 9, 13, 16, 20, 23, 27, 30, 34, 37, 92, 95, 99, 102, 106, 109, 113, 116, 120, 123)}
      AS Employed_under_35,
    {_sum("B23001", 42, 49, 56, 63, 70, 128, 135, 142, 149, 156)}
      / {_sum("B23001", 41, 44, 48, 51, 55, 58, 62, 65, 69, 72, 127, 130, 134, 137, 141, 144, 148, 151, 155, 158)}
      AS Employed_35_64,
    {_sum("B23001", 75, 80, 85, 161, 166, 171)} / {_sum("B23001", 73, 78, 83, 159, 164, 169)} AS Employed_65_over,
    {_burden("B25093", "Hburden")},
    {_burden("B25072", "Rburden")}
"""

_DISPARITY_SQL = """
    (Employed_disability / (1 - Employed_disability))
      / (Employed_no_disability / (1 - Employed_no_disability)) AS Employ_disparity,
    (Prop_below_poverty_disability / (1 - Prop_below_poverty_disability))
      / (Prop_below_poverty_no_disability / (1 - Prop_below_poverty_no_disability)) AS Poverty_disparity
"""

_DESC = ("'Employed_disability', 'Employed_no_disability', 'Prop_below_poverty_disability', "
         "'Prop_below_poverty_no_disability', 'Owner_occ_under_35', 'Owner_occ_35_64', 'Owner_occ_65_over', "
         "'Prop_below_pov_under_35', 'Prop_below_pov_35_64', 'Prop_below_pov_65', 'Employed_under_35', "
         "'Employed_35_64', 'Employed_65_over'")
_ALL_NAMES = ("Employed_disability, Employed_no_disability, Prop_below_poverty_disability, "
              "Prop_below_poverty_no_disability, Employ_disparity, Poverty_disparity, Owner_occ_under_35, "
              "Owner_occ_35_64, Owner_occ_65_over, Prop_below_pov_under_35, Prop_below_pov_35_64, "
              "Prop_below_pov_65, Employed_under_35, Employed_35_64, Employed_65_over, Hburden_under_35, "
              "Hburden_35_64, Hburden_65, Hburden_tot, Rburden_under_35, Rburden_35_64, Rburden_65, Rburden_tot")
_DISABILITY = ("'Employed_disability', 'Employed_no_disability', 'Prop_below_poverty_disability', "
               "'Prop_below_poverty_no_disability', 'Employ_disparity', 'Poverty_disparity'")


def _panel(table: str, key: str, suffix: str) -> str:
    """Latest row per (YEAR, key) of files ending with ``suffix``."""
    return f"""
panel AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, CAST(substr(source_file, 4, 4) AS INTEGER) AS YEAR,
               row_number() OVER (PARTITION BY substr(source_file, 4, 4), {key}
                                  ORDER BY loaded_at DESC, source_file DESC) AS _rn
        FROM {table} WHERE source_file LIKE '%{suffix}'
    ) WHERE _rn = 1
)"""


def _measures(table: str, key: str, suffix: str) -> str:
    return _measures_over(_panel(table, key, suffix), key)


def _measures_over(panel_cte: str, key: str) -> str:
    return f"""WITH {panel_cte},
rates AS (SELECT YEAR, {key}, {RATE_COLUMNS_SQL} FROM panel),
measures AS (SELECT *, {_DISPARITY_SQL} FROM rates)"""


def _ranked(key: str, where: str) -> str:
    """Long (YEAR, key, MEASURE_NAME, VALUE, RANK) from the ``measures`` CTE."""
    return f""",
long AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (VALUE FOR MEASURE_NAME IN ({_ALL_NAMES}))
    WHERE {where}
),
keyed AS (
    SELECT *, MEASURE_NAME IN ({_DESC}) AS d,
           CASE WHEN isnan(VALUE) THEN NULL WHEN MEASURE_NAME IN ({_DESC}) THEN -VALUE ELSE VALUE END AS k
    FROM long
),
ranked AS (
    SELECT YEAR, {key}, MEASURE_NAME, VALUE,
        CASE WHEN k IS NULL THEN
                 count(k) OVER (PARTITION BY YEAR, MEASURE_NAME)
                 + row_number() OVER (PARTITION BY YEAR, MEASURE_NAME, k IS NULL
                                      ORDER BY CASE WHEN d THEN -{key} ELSE {key} END)
             ELSE (rank() OVER (PARTITION BY YEAR, MEASURE_NAME ORDER BY k)
                   + count(*) OVER (PARTITION BY YEAR, MEASURE_NAME ORDER BY k
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
        END::DOUBLE AS RANK
    FROM keyed
)"""


def _labelled(key: str) -> str:
    labels = f"""
        CASE WHEN MEASURE_NAME LIKE 'Employ%' THEN 'Employment:equity group population ratio'
             WHEN MEASURE_NAME LIKE 'Prop_below%' OR MEASURE_NAME = 'Poverty_disparity'
                  THEN 'Below poverty level:equity group population ratio'
             WHEN MEASURE_NAME LIKE 'Owner_occ%' THEN 'Owner-occupied units:equity group population ratio'
             WHEN MEASURE_NAME LIKE 'Hburden%' THEN 'Housing cost burden for owners:equity group population ratio'
             WHEN MEASURE_NAME LIKE 'Rburden%' THEN 'Housing cost burden for renters:equity group population ratio'
        END AS TOPIC_AREA,
        CASE WHEN MEASURE_NAME LIKE '%no_disability' THEN 'No disability'
             WHEN MEASURE_NAME IN ({_DISABILITY}) THEN 'One or more disabilities'
             WHEN MEASURE_NAME LIKE '%under_35' THEN 'Under 35'
             WHEN MEASURE_NAME LIKE '%35_64' THEN '35-64'
             WHEN MEASURE_NAME LIKE '%65' OR MEASURE_NAME LIKE '%65_over' THEN '65+'
             WHEN MEASURE_NAME LIKE '%tot' THEN 'Total'
        END AS EQUITY_GROUP,
        CASE WHEN MEASURE_NAME IN ({_DISABILITY}) THEN 'Disability status' ELSE 'Age' END
            AS EQUITY_CHARACTERISTIC"""
    return f"""
SELECT CAST({key} AS BIGINT) AS {key}, CAST(VALUE AS DOUBLE) AS VALUE, {labels},
       'Measure' AS MEASURE, CAST(YEAR AS VARCHAR) AS YEAR
FROM ranked WHERE MEASURE_NAME NOT IN ('Employ_disparity', 'Poverty_disparity')
UNION ALL
SELECT CAST({key} AS BIGINT), RANK, {labels},
       CASE WHEN MEASURE_NAME LIKE '%disparity' THEN 'Rank of disparity' ELSE 'Rank of measure' END,
       CAST(YEAR AS VARCHAR)
FROM ranked"""


def equity_report_over(panel_cte: str, key: str) -> str:
    """The equity report over a clean panel given as a CTE named ``panel`` (YEAR, key, cells)."""
    return _measures_over(panel_cte, key) + _ranked(key, _ALL_FROM_2005) + _labelled(key)


_METRO = ("metro_extracts", "CBSA", "metros.csv")
_TRACT = ("tract_extracts", "GEOID", "tracts.csv")
_ALL_FROM_2005 = "YEAR >= 2005"
_DISABILITY_FROM_2005 = f"YEAR >= 2005 AND MEASURE_NAME IN ({_DISABILITY})"
_AGE_ALL_YEARS = f"MEASURE_NAME NOT IN ({_DISABILITY})"
_RANKED_ALL = f"(YEAR >= 2005 OR MEASURE_NAME NOT IN ({_DISABILITY}))"

# Both reports, 2005 on, 44 rows per metro-year.
EQUITY_REPORT_SQL = _measures(*_METRO) + _ranked("CBSA", _ALL_FROM_2005) + _labelled("CBSA")
# Disability rates, their ranks and the disparity ranks, 2005 on.
DISABILITY_REPORT_SQL = _measures(*_METRO) + _ranked("CBSA", _DISABILITY_FROM_2005) + _labelled("CBSA")
# Age rates and ranks, every year of the panel.
AGE_REPORT_SQL = _measures(*_METRO) + _ranked("CBSA", _AGE_ALL_YEARS) + _labelled("CBSA")
# The equity report with tracts ranked against all tracts of their year.
TRACT_EQUITY_REPORT_SQL = _measures(*_TRACT) + _ranked("GEOID", _ALL_FROM_2005) + _labelled("GEOID")
# Every measure with its rank, long form.
RANK_ALL_COLUMNS_SQL = (_measures(*_METRO) + _ranked("CBSA", _RANKED_ALL)
                        + "\nSELECT YEAR, CAST(CBSA AS BIGINT) AS CBSA, MEASURE_NAME, VALUE, RANK FROM ranked")


def _wide(columns: str, where: str = "TRUE") -> str:
    return _measures(*_METRO) + f"\nSELECT YEAR, CAST(CBSA AS BIGINT) AS CBSA, {columns} FROM measures WHERE {where}"


# One wide row per metro-year, all 23 measures, 2005 on.
WIDE_MEASURE_TABLE_SQL = _wide(
    "Employed_disability, Employed_no_disability, Prop_below_poverty_disability, "
    "Prop_below_poverty_no_disability, Employ_disparity, Poverty_disparity, Owner_occ_under_35, "
    "Owner_occ_35_64, Owner_occ_65_over, Prop_below_pov_under_35, Prop_below_pov_35_64, Prop_below_pov_65, "
    "Employed_under_35, Employed_35_64, Employed_65_over, Hburden_under_35, Hburden_35_64, Hburden_65, "
    "Hburden_tot, Rburden_under_35, Rburden_35_64, Rburden_65, Rburden_tot", "YEAR >= 2005")
HOMEOWNERSHIP_BY_AGE_SQL = _wide("Owner_occ_under_35, Owner_occ_35_64, Owner_occ_65_over")
POVERTY_BY_AGE_SQL = _wide("Prop_below_pov_under_35, Prop_below_pov_35_64, Prop_below_pov_65")
EMPLOYMENT_BY_AGE_SQL = _wide("Employed_under_35, Employed_35_64, Employed_65_over")
OWNER_BURDEN_BY_AGE_SQL = _wide("Hburden_under_35, Hburden_35_64, Hburden_65, Hburden_tot")
RENTER_BURDEN_BY_AGE_SQL = _wide("Rburden_under_35, Rburden_35_64, Rburden_65, Rburden_tot")
DISABILITY_EMPLOYMENT_2009_SQL = _wide("Employed_disability, Employed_no_disability", "YEAR >= 2009")
DISABILITY_EMPLOYMENT_2008_SQL = _wide("Employed_disability, Employed_no_disability", "YEAR = 2008")
DISABILITY_EMPLOYMENT_2005_SQL = _wide("Employed_disability, Employed_no_disability", "YEAR BETWEEN 2005 AND 2007")
DISABILITY_POVERTY_2008_SQL = _wide(
    "Prop_below_poverty_disability, Prop_below_poverty_no_disability", "YEAR >= 2008")
DISABILITY_POVERTY_2005_SQL = _wide(
    "Prop_below_poverty_disability, Prop_below_poverty_no_disability", "YEAR BETWEEN 2005 AND 2007")
ODDS_SQL = _wide("Employed_no_disability AS P, Employed_no_disability / (1 - Employed_no_disability) AS ODDS",
                 "YEAR >= 2005")
ODDS_RATIO_SQL = _wide(
    "Employed_disability / (1 - Employed_disability) AS ODDS_DISABILITY, "
    "Employed_no_disability / (1 - Employed_no_disability) AS ODDS_NO_DISABILITY, "
    "Employ_disparity AS ODDS_RATIO", "YEAR >= 2005")


def _ranked_one(name: str, where: str, value: str, rank: str) -> str:
    return (_measures(*_METRO) + _ranked("CBSA", f"MEASURE_NAME = '{name}' AND {where}")
            + f"\nSELECT YEAR, CAST(CBSA AS BIGINT) AS CBSA, VALUE AS {value}, RANK AS {rank} FROM ranked")


EMPLOYMENT_DISPARITY_SQL = _ranked_one("Employ_disparity", "YEAR >= 2005", "Employ_disparity",
                                       "Employ_disparity_rank")
POVERTY_DISPARITY_SQL = _ranked_one("Poverty_disparity", "YEAR >= 2005", "Poverty_disparity",
                                    "Poverty_disparity_rank")
AVERAGE_RANK_ASC_SQL = _ranked_one("Hburden_tot", "TRUE", "VALUE", "RANK")
AVERAGE_RANK_DESC_SQL = _ranked_one("Employed_no_disability", "YEAR >= 2005", "VALUE", "RANK")


def _cells(columns: str) -> str:
    return f"""WITH {_panel(*_METRO)}
SELECT YEAR, CAST(CBSA AS BIGINT) AS CBSA, {columns} FROM panel"""


SUM_CELL_RANGE_SQL = _cells(
    f"{_sum('B23001', 7, 14, 21, 28, 35)} AS B23001_7_35, {_sum('B18130', 5, 12, 19, 26, 33, 40)} AS B18130_5_40, "
    f"{_sum('B25093', 8, 15, 22, 29)} AS B25093_8_29")
SUM_CELL_LIST_SQL = _cells(
    f"{_sum('B25007', 3, 4)} AS B25007_OWN_U35, {_sum('B25007', 3, 4, 13, 14)} AS B25007_ALL_U35, "
    f"{_sum('B17001', 44, 45, 58, 59)} AS B17001_ABOVE_65")
SHARE_SQL = _cells(
    f"{_sum('B25007', 9, 10, 11)} AS N, {_sum('B25007', 9, 10, 11, 19, 20, 21)} AS D, "
    f"{_sum('B25007', 9, 10, 11)} / {_sum('B25007', 9, 10, 11, 19, 20, 21)} AS SHARE")
COMPLEMENT_SHARE_SQL = _cells(f"{_A1} AS ABOVE, {_B1} AS BELOW, {_complement(_A1, _B1)} AS PROP_BELOW")
NET_SHARE_SQL = _cells(
    f"{_sum('B25093', 6, 13, 20, 27, 7, 14, 21, 28)} AS N, B25093e1 - {_sum('B25093', 8, 15, 22, 29)} AS D_MINUS_X, "
    f"{_sum('B25093', 6, 13, 20, 27, 7, 14, 21, 28)} / (B25093e1 - {_sum('B25093', 8, 15, 22, 29)}) AS SHARE")
ROW_INDEX_SQL = _cells("CAST(row_number() OVER (PARTITION BY YEAR ORDER BY CBSA) AS INTEGER) AS INDEX")
SORT_BY_KEY_SQL = _cells("CAST(row_number() OVER (PARTITION BY YEAR ORDER BY CBSA DESC) AS INTEGER) AS POSITION")
