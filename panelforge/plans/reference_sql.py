"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the stored tables registered as
views under their table names.  They are an independent statement of the
rules, used by the test suite to check the Spark jobs on small tables.
"""

from __future__ import annotations

# Whitespace trimmed from raw text: space, tab, carriage return, newline.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
# A complete decimal number.
_DEC = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_MAX_YEAR = "(year(current_date) + 1)"


def _amount(x: str) -> str:
    t = f"replace(replace(trim({x}, {_WS}), '$', ''), ',', '')"
    inner = f"substr({t}, 2, length({t}) - 2)"
    return (f"(CASE WHEN {t} LIKE '(%)' AND length({t}) >= 2 "
            f"THEN -(CASE WHEN regexp_matches({inner}, {_DEC}) THEN TRY_CAST({inner} AS DOUBLE) END) "
            f"ELSE (CASE WHEN regexp_matches({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END) END)")


def _flag(x: str, true_set: str, false_set: str) -> str:
    t = f"trim({x}, {_WS})"
    return f"(CASE WHEN {t} IN ({true_set}) THEN true WHEN {t} IN ({false_set}) THEN false END)"


_IND_T = "'Y','y','1','T','TRUE','true','True'"
_IND_F = "'N','n','0','2','F','FALSE','false','False'"
_EF_T = "'Y','y','1','T','TRUE','true','True','E','e'"
_EF_F = "'N','n','0','F','FALSE','false','False','P','p'"


def _ein(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN length({d}) BETWEEN 1 AND 9 THEN substr(lpad({d}, 9, '0'), 1, 2) || '-' "
            f"|| substr(lpad({d}, 9, '0'), 3, 7) END)")


def _period_year(p: str) -> str:
    return (f"(CASE WHEN regexp_matches({p}, '^[0-9]{{6}}$') "
            f"AND TRY_CAST(substr({p}, 1, 4) AS INT) BETWEEN 1985 AND {_MAX_YEAR} "
            f"AND TRY_CAST(substr({p}, 5, 2) AS INT) BETWEEN 1 AND 12 "
            f"THEN TRY_CAST(substr({p}, 1, 4) AS INT) END)")


def _period_month(p: str) -> str:
    return (f"(CASE WHEN {_period_year(p)} IS NOT NULL THEN TRY_CAST(substr({p}, 5, 2) AS INT) END)")


def _subsection(x: str) -> str:
    t = f"trim({x}, {_WS})"
    num = f"(CASE WHEN regexp_matches({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END)"
    return (f"(CASE WHEN {num} = floor({num}) AND {num} IN (SELECT DISTINCT subsection_code "
            f"FROM code_lookup) THEN CAST({num} AS INT) END)")


NORM_EIN_SQL = f"""
SELECT source_file, line_no, ein AS raw_ein, {_ein('ein')} AS ein FROM filing_extract
"""

NORM_TAX_PERIOD_SQL = f"""
WITH t AS (
  SELECT source_file, line_no,
         trim(coalesce(nullif(tax_prd, ''), nullif(tax_pd, '')), {_WS}) AS p
  FROM filing_extract)
SELECT source_file, line_no, p AS tax_period, {_period_year('p')} AS tax_year,
       {_period_month('p')} AS tax_month
FROM t
"""

NORM_SUBSECTION_SQL = f"""
SELECT source_file, line_no, subseccd AS raw_subsection, {_subsection('subseccd')} AS subsection_cd,
       coalesce({_subsection('subseccd')} = 3, false) AS is_501c3
FROM filing_extract
"""

NORM_AMOUNTS_SQL = f"""
SELECT source_file, line_no, column_name, raw_value, {_amount('raw_value')} AS amount
FROM (UNPIVOT (SELECT source_file, line_no, totrev, totrevnue, totfuncexp, totexpns, totasseteoy,
                      totassetseoy, totliabeoy, netassetseoy, totcontrib, contrib, grsfndrsinc,
                      compofficers, progsvcexp, prgmsvcrev FROM filing_extract)
      ON totrev, totrevnue, totfuncexp, totexpns, totasseteoy, totassetseoy, totliabeoy,
         netassetseoy, totcontrib, contrib, grsfndrsinc, compofficers, progsvcexp, prgmsvcrev
      INTO NAME column_name VALUE raw_value)
"""

NORM_INDICATORS_SQL = f"""
SELECT source_file, line_no, column_name, raw_value, {_flag('raw_value', _IND_T, _IND_F)} AS flag
FROM (UNPIVOT (SELECT source_file, line_no, frgnofccd, unrelbizcd, operschoolcd, operschooly70cd,
                      lobbyingcd, grntindivcd FROM filing_extract)
      ON frgnofccd, unrelbizcd, operschoolcd, operschooly70cd, lobbyingcd, grntindivcd
      INTO NAME column_name VALUE raw_value)
"""

NORM_EFILE_SQL = f"""
WITH t AS (SELECT source_file, line_no, coalesce(nullif(elf, ''), nullif(efile, '')) AS r
           FROM filing_extract)
SELECT source_file, line_no, r AS raw_value, {_flag('r', _EF_T, _EF_F)} AS efile_indicator FROM t
"""

# Targets of the current extracts after the identity columns, in output order.
CURRENT_TARGETS = (
    "total_revenue", "total_functional_expenses", "total_expenses", "total_assets_eoy",
    "total_liabilities_eoy", "net_assets_eoy", "total_contributions",
    "gross_fundraising_income", "officer_compensation", "program_service_expenses",
    "program_service_revenue", "government_grants", "non_pf_status_reason",
    "foreign_office_cd", "unrelated_business_income_cd", "operates_school_cd", "lobbying_cd",
    "grants_to_individuals_cd", "contributor_schedule_cd", "efile_indicator")

# Targets of the legacy files after the identity columns, in output order.
LEGACY_TARGETS = (
    "org_name", "ntee_code", "total_revenue", "total_expenses", "total_assets_eoy",
    "total_liabilities_eoy", "total_contributions", "filer_cd", "fair_market_value_assets",
    "qualifying_distributions")


def _typed_target(name: str, raw: str) -> str:
    """Typing rule chosen by the target name: e-file marker, *_cd flag, else amount."""
    if name == "efile_indicator":
        return _flag(raw, _EF_T, _EF_F)
    if name.endswith("_cd"):
        return _flag(raw, _IND_T, _IND_F)
    return _amount(raw)


def _wide(targets) -> str:
    names = ("ein", "tax_period", "subsection_cd", *targets)
    return ",\n    ".join(f"max(CASE WHEN target = '{t}' THEN val END) AS \"r_{t}\"" for t in names)


def _typed_list(targets, alias: str = "w") -> str:
    return ",\n    ".join(f'{_typed_target(t, f"{alias}.\"r_{t}\"")} AS {t}' for t in targets)


_WIDE_COLUMNS = _wide(CURRENT_TARGETS)
_TYPED_TARGETS = _typed_list(CURRENT_TARGETS)

# Typed rows of the current extracts before the year filter: the crosswalk
# is applied generically (extract unpivoted, joined on lowercase names, the
# first non-blank mapped column by table position wins).
_TYPED_CTES = f"""
fe AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM filing_extract),
pos AS (SELECT column_name AS col, ordinal_position AS p FROM information_schema.columns
        WHERE table_name = 'filing_extract'),
lng AS (UNPIVOT (SELECT * EXCLUDE (source_file, line_no, extract_year) FROM fe)
        ON COLUMNS(* EXCLUDE (rid, form)) INTO NAME col VALUE val),
vm AS (SELECT DISTINCT series, lower(source_var) AS sv, harmonized_name FROM var_map
       WHERE harmonized_name IS NOT NULL AND harmonized_name <> ''),
mapped AS (
  SELECT l.rid, vm.harmonized_name AS target, arg_min_null(l.val, pos.p) AS val
  FROM lng l JOIN pos ON pos.col = l.col
  JOIN vm ON vm.series = l.form AND vm.sv = lower(l.col)
  WHERE l.val <> ''
  GROUP BY l.rid, vm.harmonized_name),
wide AS (
  SELECT rid,
    {_WIDE_COLUMNS}
  FROM mapped GROUP BY rid),
typed AS (
  SELECT fe.source_file, fe.line_no, fe.form, fe.extract_year,
    {_ein('w."r_ein"')} AS ein,
    trim(w."r_tax_period", {_WS}) AS tax_period,
    {_period_year(f'trim(w."r_tax_period", {_WS})')} AS tax_year,
    {_period_month(f'trim(w."r_tax_period", {_WS})')} AS tax_month,
    {_subsection('w."r_subsection_cd"')} AS subsection_cd,
    {_TYPED_TARGETS}
  FROM fe LEFT JOIN wide w ON w.rid = fe.rid),
kept AS (SELECT * FROM typed WHERE tax_year IS NULL OR tax_year > 2011),
h AS (
  SELECT k.*, k.extract_year > min(k.extract_year) OVER (
           PARTITION BY k.form, k.ein, k.tax_period) AS is_amendment
  FROM kept k)
"""

HARMONIZE_CURRENT_SQL = f"""
WITH {_TYPED_CTES}
SELECT source_file, line_no, form, extract_year, ein, tax_period, tax_year, tax_month,
       subsection_cd, coalesce(subsection_cd = 3, false) AS is_501c3, is_amendment,
       {", ".join(CURRENT_TARGETS)}
FROM h
"""

YEAR_DISTRIBUTION_SQL = f"""
WITH {_TYPED_CTES}
SELECT form, tax_year, count(*) AS n FROM typed GROUP BY form, tax_year
"""

FILINGS_PER_TAX_YEAR_SQL = f"""
WITH {_TYPED_CTES}
SELECT form, tax_year, count(*) AS n_filings, count(*) FILTER (WHERE is_amendment) AS n_amendments,
       count(DISTINCT ein) AS n_filers, sum(total_revenue) AS revenue
FROM h GROUP BY form, tax_year
"""

AMENDMENT_RATE_SQL = f"""
WITH {_TYPED_CTES}
SELECT form, extract_year, count(*) AS n_rows, count(*) FILTER (WHERE is_amendment) AS n_amendments,
       round_even(100.0 * count(*) FILTER (WHERE is_amendment) / count(*), 2) AS pct
FROM h GROUP BY form, extract_year
"""

FILING_LAG_SQL = f"""
WITH {_TYPED_CTES},
g AS (SELECT form, extract_year - tax_year AS lag, count(*) AS n FROM typed
      WHERE tax_year IS NOT NULL GROUP BY ALL)
SELECT form, lag, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY form), 2) AS share_pct FROM g
"""

LATEST_FILING_SQL = f"""
WITH {_TYPED_CTES}
SELECT form, ein, tax_period,
       arg_max_null(extract_year, (extract_year, source_file, line_no)) AS extract_year,
       arg_max_null(tax_year, (extract_year, source_file, line_no)) AS tax_year,
       arg_max_null(total_revenue, (extract_year, source_file, line_no)) AS total_revenue,
       arg_max_null(total_assets_eoy, (extract_year, source_file, line_no)) AS total_assets_eoy,
       arg_max_null(is_amendment, (extract_year, source_file, line_no)) AS is_amendment,
       count(*) AS n_versions
FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL
GROUP BY form, ein, tax_period
"""

FILER_HISTORY_SQL = f"""
WITH {_TYPED_CTES}
SELECT ein, min(tax_year) AS first_year, max(tax_year) AS last_year,
       CAST(count(DISTINCT tax_year) AS INT) AS n_years,
       count(DISTINCT (form, tax_period)) AS n_filings,
       CAST(max(tax_year) - min(tax_year) + 1 - count(DISTINCT tax_year) AS INT) AS n_gaps,
       string_agg(DISTINCT form, '|' ORDER BY form) AS forms
FROM h WHERE ein IS NOT NULL AND tax_year IS NOT NULL GROUP BY ein
"""

BALANCE_MISMATCH_SQL = f"""
WITH {_TYPED_CTES}
SELECT source_file, line_no, ein, tax_period,
       total_assets_eoy - total_liabilities_eoy - net_assets_eoy AS diff
FROM h
WHERE form = '990' AND total_assets_eoy IS NOT NULL AND total_liabilities_eoy IS NOT NULL
  AND net_assets_eoy IS NOT NULL
  AND abs(total_assets_eoy - total_liabilities_eoy - net_assets_eoy) > 1
"""

TOP_FILERS_SQL = f"""
WITH {_TYPED_CTES},
latest AS (
  SELECT form, ein, tax_period,
         arg_max_null(tax_year, (extract_year, source_file, line_no)) AS tax_year,
         arg_max_null(total_revenue, (extract_year, source_file, line_no)) AS total_revenue
  FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL GROUP BY ALL),
per AS (SELECT ein, tax_year, max(total_revenue) AS revenue FROM latest
        WHERE total_revenue IS NOT NULL AND tax_year IS NOT NULL GROUP BY ALL),
ranked AS (SELECT tax_year, CAST(row_number() OVER (PARTITION BY tax_year
             ORDER BY revenue DESC, ein ASC) AS INT) AS rank, ein, revenue FROM per)
SELECT * FROM ranked WHERE rank <= 100
"""

AMENDMENT_CHANGES_SQL = f"""
WITH {_TYPED_CTES},
g AS (
  SELECT form, ein, tax_period, count(DISTINCT extract_year) AS n,
    arg_min_null(extract_year, (extract_year, source_file, line_no)) AS first_extract_year,
    arg_max_null(extract_year, (extract_year, source_file, line_no)) AS latest_extract_year,
    arg_min_null(total_revenue, (extract_year, source_file, line_no)) AS r0,
    arg_max_null(total_revenue, (extract_year, source_file, line_no)) AS r1,
    arg_min_null(total_assets_eoy, (extract_year, source_file, line_no)) AS a0,
    arg_max_null(total_assets_eoy, (extract_year, source_file, line_no)) AS a1
  FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL GROUP BY ALL)
SELECT form, ein, tax_period, first_extract_year, latest_extract_year,
       r1 - r0 AS revenue_change, a1 - a0 AS assets_change
FROM g WHERE n > 1
"""

ROW_DRIFT_SQL = f"""
WITH {_TYPED_CTES},
counts AS (SELECT form AS series, tax_year, count(*) AS n_rows FROM h
           WHERE tax_year IS NOT NULL GROUP BY ALL),
prior AS (SELECT series, tax_year, arg_max_null(row_count, recorded_at) AS raw FROM prior_counts
          GROUP BY ALL),
j AS (SELECT c.*, p.series AS ps, trim(p.raw, {_WS}) AS t FROM counts c
      LEFT JOIN prior p ON p.series = c.series AND p.tax_year = c.tax_year),
b AS (SELECT *, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS baseline
      FROM j)
SELECT series, tax_year, n_rows, baseline,
       CASE WHEN baseline > 0 THEN (n_rows - baseline) * 100.0 / baseline END AS pct_change,
       CASE WHEN ps IS NULL THEN 'no_baseline'
            WHEN baseline IS NULL OR baseline <= 0 THEN 'invalid_baseline'
            WHEN abs(n_rows - baseline) <= 0.2 * baseline THEN 'ok'
            ELSE 'outside_bounds' END AS status
FROM b
"""

SUBSECTION_DISTRIBUTION_SQL = f"""
WITH {_TYPED_CTES},
c AS (SELECT form AS series, tax_year, subsection_cd, count(*) AS n FROM h
      WHERE tax_year IS NOT NULL AND subsection_cd IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series, tax_year
             ORDER BY n DESC, subsection_cd) AS INT) AS rank,
             sum(n) OVER (PARTITION BY series, tax_year) AS total FROM c)
SELECT series, tax_year, rank, subsection_cd, n, round_even(100.0 * n / total, 2) AS share_pct
FROM r WHERE rank <= 10
"""

FINANCIAL_SUMMARY_SQL = f"""
WITH {_TYPED_CTES}
SELECT form AS series, tax_year,
       sum(total_revenue) AS revenue_sum, median(total_revenue) AS revenue_median,
       CASE WHEN form = '990' THEN NULL ELSE sum(total_expenses) END AS expenses_sum,
       CASE WHEN form = '990' THEN NULL ELSE median(total_expenses) END AS expenses_median,
       sum(total_assets_eoy) AS assets_sum, median(total_assets_eoy) AS assets_median
FROM h WHERE tax_year IS NOT NULL GROUP BY form, tax_year
"""

# ---- tables other than the current extracts ------------------------------------------

YEARS_EXPAND_SQL = """
WITH items AS (
  SELECT series, source_var, harmonized_name, trim(unnest(string_split(years_present, ','))) AS it
  FROM var_map WHERE years_present IS NOT NULL AND years_present <> ''),
ys AS (
  SELECT series, source_var, harmonized_name,
    CASE WHEN regexp_matches(it, '^[0-9]+$') THEN [CAST(it AS INT)]
         WHEN regexp_matches(it, '^[0-9]+ *- *[0-9]+$') THEN
           CASE WHEN CAST(trim(split_part(it, '-', 1)) AS INT) <= CAST(trim(split_part(it, '-', 2)) AS INT)
                THEN range(CAST(trim(split_part(it, '-', 1)) AS INT), CAST(trim(split_part(it, '-', 2)) AS INT) + 1)
                ELSE range(CAST(trim(split_part(it, '-', 1)) AS INT), CAST(trim(split_part(it, '-', 2)) AS INT) - 1, -1) END
         ELSE [] END AS yl
  FROM items)
SELECT DISTINCT series, source_var, harmonized_name, CAST(unnest(yl) AS INT) AS year FROM ys
"""

HEADER_INVENTORY_SQL = f"""
WITH raw AS (
  SELECT path, series, year, regexp_replace(header_line, '^﻿', '') AS h FROM file_catalog
  WHERE tier = 'raw' AND header_line IS NOT NULL),
parts AS (
  SELECT path, series, year,
         CASE WHEN path LIKE '%.dat' THEN string_split(h, ' ') ELSE string_split(h, ',') END AS ps
  FROM raw),
ex AS (SELECT path, series, year, unnest(ps) AS piece, generate_subscripts(ps, 1) AS position FROM parts)
SELECT path, series, year, CAST(position AS INT) AS position, trim(piece, {_WS}) AS column_name,
       lower(trim(piece, {_WS})) AS name_lower
FROM ex
"""

PRESENCE_MATRIX_SQL = """
SELECT series, lower(var_name) AS var_name, list_sort(list(DISTINCT dict_year)) AS years,
       CAST(count(DISTINCT dict_year) AS INT) AS n_years, min(dict_year) AS first_year,
       max(dict_year) AS last_year
FROM var_catalog GROUP BY series, lower(var_name)
"""

CROSSWALK_BASELINE_SQL = """
SELECT upper(var_name) AS source_column,
       arg_min_null(var_name, (-dict_year, series, position)) AS latest_name,
       lower(arg_min_null(var_name, (-dict_year, series, position))) AS harmonized_name,
       min(dict_year) AS first_year, max(dict_year) AS last_year,
       CAST(count(DISTINCT dict_year) AS INT) AS n_years,
       string_agg(DISTINCT series, '|' ORDER BY series) AS scopes,
       arg_min_null(description, (-dict_year, series, position)) AS label,
       count(DISTINCT dict_year) >= 3 AS kept
FROM var_catalog WHERE series IN ('legacy_pz', 'legacy_pf') GROUP BY upper(var_name)
"""

CROSSWALK_AUDIT_SQL = """
WITH cat AS (SELECT DISTINCT series, lower(var_name) AS name FROM var_catalog
             WHERE series IN ('990', '990ez')),
mp AS (SELECT DISTINCT series, lower(source_var) AS name FROM var_map WHERE series IN ('990', '990ez'))
SELECT series, 'added' AS kind, name, 1 AS n FROM (SELECT * FROM cat EXCEPT SELECT * FROM mp)
UNION ALL
SELECT series, 'removed', name, 1 FROM (SELECT * FROM mp EXCEPT SELECT * FROM cat)
UNION ALL
SELECT series, 'synonym', harmonized_name, CAST(count(DISTINCT lower(source_var)) AS INT)
FROM var_map WHERE series IN ('990', '990ez') AND harmonized_name IS NOT NULL AND harmonized_name <> ''
GROUP BY series, harmonized_name HAVING count(DISTINCT lower(source_var)) >= 2
"""

SCAN_LEGACY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM legacy_extract GROUP BY ALL)
SELECT source_file,
       CAST(regexp_extract(source_file, 'lg_([0-9]{4})_([A-Za-z]+)_b[0-9]+', 1) AS INT) AS file_year,
       regexp_extract(source_file, 'lg_([0-9]{4})_([A-Za-z]+)_b[0-9]+', 2) AS subsection_class,
       sum(copies) AS n_rows, count(*) AS n_distinct_rows,
       sum(CASE WHEN "EIN" IS NOT NULL THEN copies ELSE 0 END) AS n_ein
FROM d GROUP BY source_file
"""

REPEATED_ROWS_SQL = """
SELECT 'filing_extract' AS table_name, source_file, line_no, count(*) AS copies
FROM filing_extract GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'legacy_extract', source_file, line_no, count(*) FROM legacy_extract GROUP BY ALL
HAVING count(*) >= 2
"""

UNMATCHED_CODES_TOP_SQL = f"""
WITH c AS (SELECT trim("NTEECC", {_WS}) AS code FROM legacy_extract),
u AS (SELECT code, count(*) AS n_rows FROM c WHERE code IS NOT NULL AND code <> ''
      AND code NOT IN (SELECT code FROM ntee_lookup) GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, code) AS INT) AS rank, code, n_rows
FROM u ORDER BY n_rows DESC, code LIMIT 20
"""

LOOKUP_COVERAGE_SQL = f"""
WITH c AS (
  SELECT CAST(regexp_extract(source_file, 'lg_([0-9]{{4}})_', 1) AS INT) AS year,
         trim("NTEECC", {_WS}) AS code FROM legacy_extract),
m AS (SELECT year, code, code IN (SELECT code FROM ntee_lookup) AS matched FROM c
      WHERE code IS NOT NULL AND code <> ''),
g AS (
  SELECT year, count(DISTINCT code) AS n_codes, count(DISTINCT code) FILTER (WHERE matched) AS n_codes_matched,
         count(*) AS n_rows, count(*) FILTER (WHERE matched) AS n_rows_matched
  FROM m GROUP BY year
  UNION ALL
  SELECT NULL, count(DISTINCT code), count(DISTINCT code) FILTER (WHERE matched), count(*),
         count(*) FILTER (WHERE matched) FROM m)
SELECT year, n_codes, n_codes_matched, round_even(100.0 * n_codes_matched / n_codes, 2) AS pct_codes,
       n_rows, n_rows_matched, round_even(100.0 * n_rows_matched / n_rows, 2) AS pct_rows
FROM g
"""

DICTIONARY_STALENESS_SQL = """
WITH d AS (SELECT series, year, max(modified_at) AS data_modified_at FROM file_catalog
           WHERE tier = 'processed' GROUP BY ALL),
x AS (SELECT series, year, max(modified_at) AS dictionary_modified_at FROM file_catalog
      WHERE tier = 'dictionary' GROUP BY ALL)
SELECT d.series, d.year,
       CASE WHEN x.series IS NULL THEN 'missing' ELSE 'stale' END AS status,
       d.data_modified_at, x.dictionary_modified_at
FROM d LEFT JOIN x ON x.series = d.series AND x.year = d.year
WHERE x.series IS NULL OR x.dictionary_modified_at < d.data_modified_at
"""

ORG_NAME_VARIANTS_SQL = f"""
WITH r AS (
  SELECT {_ein('"EIN"')} AS ein, upper(trim(regexp_replace("NAME", '\\s+', ' ', 'g'))) AS name
  FROM legacy_extract)
SELECT ein, CAST(count(DISTINCT name) AS INT) AS n_names, min(name) AS first_name, max(name) AS last_name
FROM r WHERE ein IS NOT NULL AND name IS NOT NULL GROUP BY ein HAVING count(DISTINCT name) >= 2
"""


# ---- more jobs over the current extracts ---------------------------------------------

CROSSWALK_APPLY_SQL = f"""
WITH {_TYPED_CTES},
names AS (SELECT DISTINCT series, harmonized_name FROM vm)
SELECT fe.source_file, fe.line_no, fe.form, n.harmonized_name, m.val AS value
FROM fe JOIN names n ON n.series = fe.form
LEFT JOIN mapped m ON m.rid = fe.rid AND m.target = n.harmonized_name
"""


def _rejected_case() -> str:
    t = f"trim(m.val, {_WS})"
    arms = [f"WHEN 'ein' THEN {_ein('m.val')} IS NULL",
            f"WHEN 'tax_period' THEN {_period_year(t)} IS NULL",
            f"WHEN 'subsection_cd' THEN {_subsection('m.val')} IS NULL"]
    arms += [f"WHEN '{x}' THEN {_typed_target(x, 'm.val')} IS NULL" for x in CURRENT_TARGETS]
    return "CASE m.target " + " ".join(arms) + " END"


REJECT_COUNTS_SQL = f"""
WITH {_TYPED_CTES},
r AS (
  SELECT fe.form, fe.extract_year, m.target AS column_name,
         trim(m.val, {_WS}) <> '' AND ({_rejected_case()}) AS rejected
  FROM mapped m JOIN fe ON fe.rid = m.rid)
SELECT form, extract_year, column_name, count(*) AS n_checked,
       count(*) FILTER (WHERE rejected) AS n_rejected
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE rejected) > 0
"""

# Columns both current crosswalks define, plus the pipeline columns, in output order.
_COMBINED_SELECT = """source_file, line_no, form AS source_form, extract_year, ein, tax_period,
       tax_year, tax_month, subsection_cd, coalesce(subsection_cd = 3, false) AS is_501c3,
       is_amendment, total_revenue, total_assets_eoy, total_liabilities_eoy, total_contributions,
       government_grants, non_pf_status_reason, foreign_office_cd, efile_indicator"""

DERIVE_COMBINED_SQL = f"""
WITH {_TYPED_CTES}
SELECT {_COMBINED_SELECT} FROM h
"""

REVENUE_GROWTH_SQL = f"""
WITH {_TYPED_CTES},
latest AS (
  SELECT form, ein, tax_period,
         arg_max_null(tax_year, (extract_year, source_file, line_no)) AS tax_year,
         arg_max_null(total_revenue, (extract_year, source_file, line_no)) AS total_revenue
  FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL GROUP BY ALL),
y AS (SELECT ein, tax_year, arg_max_null(total_revenue, tax_period) AS revenue FROM latest
      WHERE form = '990' AND total_revenue IS NOT NULL GROUP BY ALL)
SELECT a.ein, a.tax_year, a.revenue, b.revenue AS prior_revenue, a.revenue - b.revenue AS change,
       CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / abs(b.revenue) END AS pct_change
FROM y a JOIN y b ON b.ein = a.ein AND b.tax_year = a.tax_year - 1
"""

FORM_SWITCHERS_SQL = f"""
WITH {_TYPED_CTES},
latest AS (
  SELECT form, ein, tax_period,
         arg_max_null(tax_year, (extract_year, source_file, line_no)) AS tax_year
  FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL GROUP BY ALL),
y AS (SELECT ein, tax_year, bool_or(form = '990') AS full_form FROM latest
      WHERE tax_year IS NOT NULL GROUP BY ALL),
s AS (SELECT a.ein, a.tax_year FROM y a JOIN y b ON b.ein = a.ein AND b.tax_year = a.tax_year - 1
      WHERE a.full_form <> b.full_form)
SELECT ein, CAST(count(*) AS INT) AS n_switches, min(tax_year) AS first_switch_year
FROM s GROUP BY ein
"""

SUBSECTION_TRENDS_SQL = f"""
WITH {_TYPED_CTES},
latest AS (
  SELECT form, ein, tax_period,
         arg_max_null(tax_year, (extract_year, source_file, line_no)) AS tax_year,
         arg_max_null(subsection_cd, (extract_year, source_file, line_no)) AS subsection_cd,
         arg_max_null(total_revenue, (extract_year, source_file, line_no)) AS total_revenue
  FROM h WHERE ein IS NOT NULL AND tax_period IS NOT NULL GROUP BY ALL),
labels AS (SELECT subsection_code, arg_min(classification, (cl_code, classification)) AS classification
           FROM code_lookup GROUP BY subsection_code),
g AS (SELECT tax_year, subsection_cd, count(DISTINCT ein) AS n_filers, sum(total_revenue) AS revenue
      FROM latest GROUP BY ALL)
SELECT g.tax_year, g.subsection_cd, l.classification, g.n_filers, g.revenue
FROM g LEFT JOIN labels l ON l.subsection_code = g.subsection_cd
"""

QUALITY_REPORT_SQL = f"""
WITH {_TYPED_CTES},
p AS (SELECT * FROM h WHERE tax_year IS NOT NULL),
g AS (
  SELECT form AS series, tax_year, count(*) AS n_rows,
         count(*) FILTER (WHERE ein IS NULL) AS ein_bad,
         count(*) - count(DISTINCT ein) AS ein_dupes,
         count(*) FILTER (WHERE tax_period IS NOT NULL
                          AND NOT regexp_matches(tax_period, '^[0-9]{{6}}$')) AS period_bad,
         count(*) FILTER (WHERE regexp_matches(tax_period, '^[0-9]{{6}}$')
                          AND CAST(substr(tax_period, 1, 4) AS INT)
                              NOT BETWEEN 1985 AND {_MAX_YEAR}) AS period_out,
         count(*) FILTER (WHERE subsection_cd IS NOT NULL AND subsection_cd NOT IN
                          (SELECT subsection_code FROM code_lookup)) AS subsection_bad,
         sum(total_revenue) AS revenue_sum, median(total_revenue) AS revenue_median
  FROM p GROUP BY ALL),
targets AS (SELECT DISTINCT series, harmonized_name FROM var_map
            WHERE series IN ('990', '990ez') AND harmonized_name IS NOT NULL AND harmonized_name <> ''),
schema_ok AS (
  SELECT series, bool_and(harmonized_name IN ({", ".join(repr(x) for x in
        ("ein", "tax_period", "subsection_cd", *CURRENT_TARGETS))})) AS ok
  FROM targets GROUP BY series),
prior AS (SELECT series, tax_year, arg_max_null(row_count, recorded_at) AS raw FROM prior_counts
          GROUP BY ALL),
d AS (
  SELECT g.*, pr.series AS ps,
         CASE WHEN regexp_matches(trim(pr.raw, {_WS}), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(pr.raw, {_WS}) AS BIGINT) END AS b
  FROM g LEFT JOIN prior pr ON pr.series = g.series AND pr.tax_year = g.tax_year)
SELECT d.series, d.tax_year, d.n_rows, coalesce(s.ok, true) AS schema_ok, d.ein_bad, d.ein_dupes,
       d.period_bad, d.period_out, d.subsection_bad, true AS types_ok,
       CASE WHEN d.ps IS NULL THEN 'no_baseline'
            WHEN d.b IS NULL OR d.b <= 0 THEN 'invalid_baseline'
            WHEN abs(d.n_rows - d.b) <= 0.2 * d.b THEN 'ok' ELSE 'outside_bounds' END AS drift_status,
       coalesce(s.ok, true) AND d.ein_bad = 0 AND d.period_bad = 0 AND d.subsection_bad = 0 AS passed,
       d.revenue_sum, d.revenue_median
FROM d LEFT JOIN schema_ok s ON s.series = d.series
"""

# ---- legacy files --------------------------------------------------------------------

_LEGACY_CTES = f"""
lf AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *,
         CAST(regexp_extract(source_file, 'lg_([0-9]{{4}})_([A-Za-z]+)_b', 1) AS INT) AS file_year,
         regexp_extract(source_file, 'lg_([0-9]{{4}})_([A-Za-z]+)_b', 2) AS cls
  FROM legacy_extract),
lpos AS (SELECT column_name AS col, ordinal_position AS p FROM information_schema.columns
         WHERE table_name = 'legacy_extract'),
llng AS (UNPIVOT (SELECT * EXCLUDE (source_file, line_no, file_year) FROM lf)
         ON COLUMNS(* EXCLUDE (rid, cls)) INTO NAME col VALUE val),
lvm AS (SELECT DISTINCT series, lower(source_var) AS sv, harmonized_name FROM var_map
        WHERE series IN ('legacy_pz', 'legacy_pf') AND harmonized_name IS NOT NULL
          AND trim(harmonized_name) <> ''),
lmapped AS (
  SELECT l.rid, lvm.harmonized_name AS target, arg_min_null(l.val, lpos.p) AS val
  FROM llng l JOIN lpos ON lpos.col = l.col
  JOIN lvm ON lvm.series = CASE WHEN l.cls = 'privfound' THEN 'legacy_pf' ELSE 'legacy_pz' END
          AND lvm.sv = lower(l.col)
  WHERE l.val <> ''
  GROUP BY l.rid, lvm.harmonized_name),
lwide AS (SELECT rid, {_wide(LEGACY_TARGETS)} FROM lmapped GROUP BY rid),
ltyped AS (
  SELECT lf.rid, lf.source_file, lf.line_no, lf.file_year, lf.cls,
    CASE WHEN lf.cls = 'privfound' THEN '990pf' ELSE '990combined' END AS series,
    {_ein('w."r_ein"')} AS ein,
    trim(w."r_tax_period", {_WS}) AS p,
    {_period_year(f'trim(w."r_tax_period", {_WS})')} AS y,
    {_period_month(f'trim(w."r_tax_period", {_WS})')} AS tax_month,
    {_subsection('w."r_subsection_cd"')} AS sub,
    {_typed_list(LEGACY_TARGETS)}
  FROM lf LEFT JOIN lwide w ON w.rid = lf.rid),
lh AS (
  SELECT *,
    CASE WHEN y IS NULL THEN NULL ELSE p END AS tax_period,
    coalesce(y, file_year) AS tax_year,
    CASE WHEN sub IS NULL AND cls IN ('charities', 'privfound') THEN 3 ELSE sub END AS subsection_cd
  FROM ltyped)
"""

HARMONIZE_LEGACY_SQL = f"""
WITH {_LEGACY_CTES}
SELECT source_file, line_no, series, cls AS source_subsection_class, ein, tax_period, tax_year,
       tax_month, subsection_cd, coalesce(subsection_cd = 3, false) AS is_501c3,
       {", ".join(LEGACY_TARGETS)}
FROM lh WHERE tax_year BETWEEN 1985 AND 2011
"""

LEGACY_ACTIVITY_PANEL_SQL = f"""
WITH {_LEGACY_CTES},
r AS (
  SELECT lh.file_year,
         CASE WHEN regexp_matches(substr(upper(trim(lf."NTEECC", {_WS})), 1, 1), '^[A-Z]$')
              THEN substr(upper(trim(lf."NTEECC", {_WS})), 1, 1) END AS major,
         trim(lf."STATE", {_WS}) AS state, lh.ein, lh.total_revenue
  FROM lh JOIN lf ON lf.rid = lh.rid WHERE lh.tax_year BETWEEN 1985 AND 2011)
SELECT file_year, major, state, count(*) AS n_rows, count(DISTINCT ein) AS n_filers,
       sum(total_revenue) AS revenue
FROM r GROUP BY ALL
"""

# ---- merged panel --------------------------------------------------------------------

_PANEL_CTES = f"""
{_TYPED_CTES},
{_LEGACY_CTES},
cur_all AS (
  SELECT t.*, t.extract_year > min(t.extract_year) OVER (PARTITION BY t.form, t.ein, t.tax_period)
         AS is_amendment
  FROM typed t),
cur AS (
  SELECT tax_year, ein, tax_period,
         arg_min_null(total_revenue, (source_file, line_no)) AS total_revenue,
         arg_min_null(total_assets_eoy, (source_file, line_no)) AS total_assets_eoy,
         arg_min_null(total_contributions, (source_file, line_no)) AS total_contributions,
         arg_min_null(subsection_cd, (source_file, line_no)) AS subsection_cd
  FROM cur_all GROUP BY tax_year, ein, tax_period),
leg AS (
  SELECT tax_year, ein, tax_period,
         arg_min_null(total_revenue, (source_file, line_no)) AS total_revenue,
         arg_min_null(total_assets_eoy, (source_file, line_no)) AS total_assets_eoy,
         arg_min_null(total_contributions, (source_file, line_no)) AS total_contributions,
         arg_min_null(subsection_cd, (source_file, line_no)) AS subsection_cd
  FROM lh WHERE series = '990combined' GROUP BY tax_year, ein, tax_period)
"""

BUILD_PANEL_SQL = f"""
WITH {_PANEL_CTES}
SELECT coalesce(c.tax_year, l.tax_year) AS tax_year, coalesce(c.ein, l.ein) AS ein,
       coalesce(c.tax_period, l.tax_period) AS tax_period,
       CASE WHEN c.present THEN 'soi_current' ELSE 'legacy' END AS source_pipeline,
       coalesce(c.present AND l.present, false) AS has_legacy_augment,
       coalesce(c.total_revenue, l.total_revenue) AS total_revenue,
       coalesce(c.total_assets_eoy, l.total_assets_eoy) AS total_assets_eoy,
       coalesce(c.total_contributions, l.total_contributions) AS total_contributions,
       coalesce(c.subsection_cd, l.subsection_cd) AS subsection_cd
FROM (SELECT *, true AS present FROM cur) c
FULL OUTER JOIN (SELECT *, true AS present FROM leg) l
  ON c.tax_year IS NOT DISTINCT FROM l.tax_year AND c.ein IS NOT DISTINCT FROM l.ein
 AND c.tax_period IS NOT DISTINCT FROM l.tax_period
"""

KEY_OVERLAP_SQL = f"""
WITH {_PANEL_CTES},
k AS (
  SELECT coalesce(c.tax_year, l.tax_year) AS tax_year, c.present IS NOT NULL AS on_cur,
         l.present IS NOT NULL AS on_leg
  FROM (SELECT tax_year, ein, tax_period, true AS present FROM cur) c
  FULL OUTER JOIN (SELECT tax_year, ein, tax_period, true AS present FROM leg) l
    ON c.tax_year IS NOT DISTINCT FROM l.tax_year AND c.ein IS NOT DISTINCT FROM l.ein
   AND c.tax_period IS NOT DISTINCT FROM l.tax_period)
SELECT tax_year, count(*) FILTER (WHERE on_leg) AS n_legacy, count(*) FILTER (WHERE on_cur) AS n_current,
       count(*) FILTER (WHERE on_cur AND on_leg) AS n_both,
       count(*) FILTER (WHERE on_leg AND NOT on_cur) AS n_legacy_only,
       count(*) FILTER (WHERE on_cur AND NOT on_leg) AS n_current_only
FROM k GROUP BY tax_year
"""

# ---- crosswalks, dictionaries and file listings --------------------------------------

LOCATION_CATEGORY_SQL = """
WITH l AS (SELECT series, source_var, harmonized_name, lower(coalesce(location, section)) AS t
           FROM var_map)
SELECT series, source_var, harmonized_name,
  CASE WHEN t IS NULL OR t = '' THEN 'other'
       WHEN t LIKE '%header%' OR t LIKE '%item a%' OR t LIKE '%top of form%'
         OR t LIKE '%basic info%' OR t LIKE '%classification%' THEN 'header'
       WHEN t LIKE '%sch a%' OR t LIKE '%schedule a%' THEN 'sched_a'
       WHEN t LIKE '%sch b%' OR t LIKE '%schedule b%' THEN 'sched_b'
       WHEN regexp_matches(t, '(pt|part) ([ivx]+|[0-9]+)')
         THEN 'part_' || regexp_extract(t, '(pt|part) ([ivx]+|[0-9]+)', 2)
       ELSE 'other' END AS category
FROM l
"""

YEARS_COLLAPSE_SQL = """
WITH y AS (SELECT DISTINCT series, lower(var_name) AS v, dict_year FROM var_catalog),
g AS (SELECT *, dict_year - row_number() OVER (PARTITION BY series, v ORDER BY dict_year) AS grp FROM y),
r AS (SELECT series, v, min(dict_year) AS a, max(dict_year) AS b FROM g GROUP BY series, v, grp)
SELECT series, v AS var_name,
       string_agg(CASE WHEN a = b THEN CAST(a AS VARCHAR) ELSE a || '-' || b END, ', ' ORDER BY a)
         AS years_text
FROM r GROUP BY series, v
"""

YEARS_PRESENT_HISTOGRAM_SQL = """
WITH v AS (SELECT series, lower(var_name) AS v, count(DISTINCT dict_year) AS n_years
           FROM var_catalog GROUP BY ALL)
SELECT series, CAST(n_years AS INT) AS n_years, count(*) AS n_variables FROM v GROUP BY ALL
"""

COMBINED_COVERAGE_SQL = f"""
WITH e AS ({YEARS_EXPAND_SQL}),
names AS (SELECT DISTINCT harmonized_name FROM var_map
          WHERE series IN ('legacy_pz', '990') AND harmonized_name IS NOT NULL AND harmonized_name <> ''),
g AS (
  SELECT n.harmonized_name,
         coalesce(list_sort(list(DISTINCT e.year) FILTER (WHERE e.series = 'legacy_pz')), []) AS legacy_years,
         coalesce(list_sort(list(DISTINCT e.year) FILTER (WHERE e.series = '990')), []) AS current_years,
         coalesce(list_sort(list(DISTINCT e.year) FILTER (WHERE e.series IN ('legacy_pz', '990'))), [])
           AS years
  FROM names n LEFT JOIN e ON e.harmonized_name = n.harmonized_name GROUP BY n.harmonized_name)
SELECT harmonized_name, legacy_years, current_years, years, CAST(len(years) AS INT) AS n_years FROM g
"""

CROSSWALK_INHERIT_SQL = """
WITH ez AS (SELECT DISTINCT lower(var_name) AS var_name FROM var_catalog WHERE series = '990ez'),
vm AS (SELECT row_number() OVER () AS rn, * FROM var_map),
m AS (SELECT lower(source_var) AS v, arg_min_null(harmonized_name, rn) AS t FROM vm
      WHERE series = '990' GROUP BY lower(source_var))
SELECT ez.var_name, m.t AS harmonized_name,
       CASE WHEN m.v IS NOT NULL THEN 'from_990' ELSE 'ez_only' END AS origin
FROM ez LEFT JOIN m ON m.v = ez.var_name
"""

_HEADER_NAMES = f"""
raw AS (
  SELECT path, series, year, regexp_replace(header_line, '^﻿', '') AS h FROM file_catalog
  WHERE tier = 'raw' AND header_line IS NOT NULL AND series IN ('990', '990ez')),
parts AS (
  SELECT path, series, year,
         CASE WHEN path LIKE '%.dat' THEN string_split(h, ' ') ELSE string_split(h, ',') END AS ps
  FROM raw),
names AS (SELECT path, series, year, lower(trim(unnest(ps), {_WS})) AS name FROM parts)
"""

SCHEMA_DRIFT_SQL = f"""
WITH {_HEADER_NAMES},
cols AS (SELECT DISTINCT series, year, name FROM names WHERE name <> ''),
yrs AS (SELECT DISTINCT series, year FROM file_catalog WHERE tier = 'raw' AND series IN ('990', '990ez')),
pairs AS (SELECT series, year, lag(year) OVER (PARTITION BY series ORDER BY year) AS prev FROM yrs)
SELECT p.series, p.year, c.name AS column_name, 'added' AS change
FROM pairs p JOIN cols c ON c.series = p.series AND c.year = p.year
WHERE p.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cols o WHERE o.series = p.series
  AND o.year = p.prev AND o.name = c.name)
UNION ALL
SELECT p.series, p.year, c.name, 'removed'
FROM pairs p JOIN cols c ON c.series = p.series AND c.year = p.prev
WHERE NOT EXISTS (SELECT 1 FROM cols o WHERE o.series = p.series AND o.year = p.year AND o.name = c.name)
"""

PRECHECK_FILES_SQL = f"""
WITH {_HEADER_NAMES},
per AS (SELECT path, CAST(count(*) AS INT) AS n, CAST(count(DISTINCT name) AS INT) AS u FROM names
        WHERE name <> '' GROUP BY path),
e AS ({YEARS_EXPAND_SQL}),
exp AS (SELECT series, year, CAST(count(DISTINCT lower(source_var)) AS INT) AS n_expected FROM e
        WHERE series IN ('990', '990ez') GROUP BY ALL),
f AS (
  SELECT fc.path, fc.series, fc.year, fc.byte_size, fc.line_count, coalesce(per.n, 0) AS n_names,
         coalesce(per.u, 0) AS n_unique, coalesce(exp.n_expected, 0) AS n_expected
  FROM file_catalog fc LEFT JOIN per ON per.path = fc.path
  LEFT JOIN exp ON exp.series = fc.series AND exp.year = fc.year
  WHERE fc.tier = 'raw' AND fc.series IN ('990', '990ez')),
c AS (
  SELECT path, series, year, n_names, n_expected, byte_size > 0 AS exists_nonempty,
         n_names > 0 AS has_header, line_count > 1 AS has_rows, n_names = n_unique AS no_duplicate_names,
         abs(n_names - n_expected) <= 0.05 * n_expected AS count_ok
  FROM f)
SELECT *, exists_nonempty AND has_header AND has_rows AND no_duplicate_names AND count_ok AS passed
FROM c
"""


# ---- profiles and dictionaries of the harmonized partitions --------------------------


def _kind(name: str) -> str:
    """Type name of a harmonized current column."""
    if name in ("source_file", "form", "ein", "tax_period"):
        return "string"
    if name in ("line_no", "extract_year", "tax_year", "tax_month", "subsection_cd"):
        return "integer"
    if name in ("is_501c3", "is_amendment", "efile_indicator") or name.endswith("_cd"):
        return "boolean"
    return "double"


# Every column of the harmonized current table, in output order.
_HC_COLUMNS = ("source_file", "line_no", "form", "extract_year", "ein", "tax_period", "tax_year",
               "tax_month", "subsection_cd", "is_501c3", "is_amendment", *CURRENT_TARGETS)


def _long_partitions() -> str:
    """(series, tax_year, column_name, data_type, num, txt, boo) per row and column."""
    parts = []
    for c in _HC_COLUMNS:
        k = _kind(c)
        num = f"CAST({c} AS DOUBLE)" if k in ("integer", "double") else "CAST(NULL AS DOUBLE)"
        txt = f"{c}" if k == "string" else "CAST(NULL AS VARCHAR)"
        boo = f"{c}" if k == "boolean" else "CAST(NULL AS BOOLEAN)"
        parts.append(f"SELECT form AS series, tax_year, '{c}' AS column_name, '{k}' AS data_type, "
                     f"{num} AS num, {txt} AS txt, {boo} AS boo FROM hc")
    return "\n  UNION ALL ".join(parts)


_PROFILE_CTES = f"""
{_TYPED_CTES},
hc AS (SELECT *, coalesce(subsection_cd = 3, false) AS is_501c3 FROM h WHERE tax_year IS NOT NULL),
lv AS ({_long_partitions()}),
lvp AS (SELECT *, (num IS NOT NULL OR (txt IS NOT NULL AND txt <> '') OR boo IS NOT NULL) AS present
        FROM lv)
"""

DATA_DICTIONARY_SQL = f"""
WITH {_PROFILE_CTES},
d AS (
  SELECT series, tax_year, column_name, data_type, count(*) AS n_rows,
         count(*) FILTER (WHERE present) AS n_non_blank,
         count(DISTINCT CASE WHEN present THEN coalesce(CAST(num + 0.0 AS VARCHAR), txt,
                                                        CAST(boo AS VARCHAR)) END) AS n_distinct,
         min(num) AS min_value, max(num) AS max_value
  FROM lvp GROUP BY ALL),
vmo AS (SELECT row_number() OVER () AS rn, * FROM var_map),
meta AS (
  SELECT series, harmonized_name, arg_min_null(description, rn) AS description,
         arg_min_null(location, rn) AS location, string_agg(source_var, '|' ORDER BY rn) AS source_vars
  FROM vmo WHERE harmonized_name IS NOT NULL GROUP BY ALL)
SELECT d.series, d.tax_year, d.column_name, d.data_type, d.n_rows, d.n_non_blank,
       round_even(100.0 * (d.n_rows - d.n_non_blank) / d.n_rows, 2) AS null_pct, d.n_distinct,
       d.min_value, d.max_value, m.description, m.location, m.source_vars
FROM d LEFT JOIN meta m ON m.series = d.series AND m.harmonized_name = d.column_name
"""

COLUMN_PROFILE_SQL = f"""
WITH {_PROFILE_CTES},
g AS (
  SELECT series, tax_year, column_name, data_type, count(*) AS n_rows,
         count(*) FILTER (WHERE present) AS n_non_blank,
         count(*) FILTER (WHERE num IS NULL AND txt IS NULL AND boo IS NULL) AS n_null,
         count(*) FILTER (WHERE txt = '') AS n_empty,
         min(num) AS mn, max(num) AS mx, avg(num) AS mean, quantile_cont(num, 0.5) AS median,
         stddev_samp(num) AS sd, quantile_cont(num, 0.25) AS q1, quantile_cont(num, 0.75) AS q3,
         count(*) FILTER (WHERE num = 0) AS n_zero, count(*) FILTER (WHERE num < 0) AS n_negative,
         count(DISTINCT txt) FILTER (WHERE txt <> '') AS n_distinct,
         min(length(txt)) FILTER (WHERE txt <> '') AS min_len,
         max(length(txt)) FILTER (WHERE txt <> '') AS max_len,
         avg(length(txt)) FILTER (WHERE txt <> '') AS mean_len,
         count(*) FILTER (WHERE boo) AS n_true, count(*) FILTER (WHERE NOT boo) AS n_false
  FROM lvp GROUP BY ALL)
SELECT series, tax_year, column_name, n_rows, n_non_blank, n_null, n_empty,
       round_even(100.0 * n_non_blank / n_rows, 2) AS pct_complete,
       CASE WHEN data_type IN ('integer', 'double') THEN mn END AS "min",
       CASE WHEN data_type IN ('integer', 'double') THEN mx END AS "max",
       CASE WHEN data_type IN ('integer', 'double') THEN mean END AS mean,
       CASE WHEN data_type IN ('integer', 'double') THEN median END AS median,
       CASE WHEN data_type IN ('integer', 'double') THEN sd END AS sd,
       CASE WHEN data_type IN ('integer', 'double') THEN q1 END AS q1,
       CASE WHEN data_type IN ('integer', 'double') THEN q3 END AS q3,
       CASE WHEN data_type IN ('integer', 'double') THEN q3 - q1 END AS iqr,
       CASE WHEN data_type IN ('integer', 'double') THEN n_zero END AS n_zero,
       CASE WHEN data_type IN ('integer', 'double') THEN n_negative END AS n_negative,
       CASE WHEN data_type = 'string' THEN n_distinct END AS n_distinct,
       CASE WHEN data_type = 'string' THEN CAST(min_len AS INT) END AS min_len,
       CASE WHEN data_type = 'string' THEN CAST(max_len AS INT) END AS max_len,
       CASE WHEN data_type = 'string' THEN round_even(mean_len, 1) END AS mean_len,
       CASE WHEN data_type = 'boolean' THEN n_true END AS n_true,
       CASE WHEN data_type = 'boolean' THEN n_false END AS n_false
FROM g
"""



def _category(loc: str) -> str:
    """Report category of a lowercase location text."""
    return f"""(CASE WHEN {loc} IS NULL OR {loc} = '' THEN 'other'
       WHEN {loc} LIKE '%header%' OR {loc} LIKE '%item a%' OR {loc} LIKE '%top of form%'
         OR {loc} LIKE '%basic info%' OR {loc} LIKE '%classification%' THEN 'header'
       WHEN {loc} LIKE '%sch a%' OR {loc} LIKE '%schedule a%' THEN 'sched_a'
       WHEN {loc} LIKE '%sch b%' OR {loc} LIKE '%schedule b%' THEN 'sched_b'
       WHEN regexp_matches({loc}, '(pt|part) ([ivx]+|[0-9]+)')
         THEN 'part_' || regexp_extract({loc}, '(pt|part) ([ivx]+|[0-9]+)', 2)
       ELSE 'other' END)"""


CATEGORY_REPORT_SQL = f"""
WITH {_PROFILE_CTES},
comp AS (SELECT series, tax_year, column_name, count(*) AS n_rows,
                count(*) FILTER (WHERE present) AS nnb FROM lvp GROUP BY ALL),
vmo AS (SELECT row_number() OVER () AS rn, * FROM var_map),
cat AS (SELECT series, harmonized_name,
               arg_min_null({_category("lower(coalesce(location, section))")}, rn) AS category
        FROM vmo WHERE harmonized_name IS NOT NULL GROUP BY ALL),
per_series AS (SELECT series, category, count(*) AS n_columns FROM cat GROUP BY ALL),
g AS (SELECT comp.series, comp.tax_year, cat.category, count(*) AS n_present,
             round_even(100.0 * sum(nnb) / (max(n_rows) * count(*)), 2) AS mean_completeness
      FROM comp JOIN cat ON cat.series = comp.series AND cat.harmonized_name = comp.column_name
      GROUP BY ALL)
SELECT g.series, g.tax_year, g.category, CAST(p.n_columns AS INT) AS n_columns,
       CAST(g.n_present AS INT) AS n_present, g.mean_completeness
FROM g JOIN per_series p ON p.series = g.series AND p.category = g.category
"""

# Columns of the combined series that completeness is measured on, when expected.
_COMBINED_AUDITED = ("ein", "tax_period", "tax_year", "tax_month", "subsection_cd", "is_501c3",
                     "extract_year", "is_amendment", "source_form", "total_revenue",
                     "total_assets_eoy", "total_liabilities_eoy", "total_contributions",
                     "government_grants", "non_pf_status_reason", "foreign_office_cd",
                     "efile_indicator")
_PIPELINE_AUDITED = ("ein", "tax_period", "tax_year", "tax_month", "subsection_cd", "is_501c3",
                     "extract_year", "is_amendment", "source_form")


def _combined_long() -> str:
    parts = []
    for c in _COMBINED_AUDITED:
        present = f"({c} IS NOT NULL AND {c} <> '')" if c in ("ein", "tax_period", "source_form") \
            else f"{c} IS NOT NULL"
        parts.append(f"SELECT tax_year, extract_year, source_form, '{c}' AS column_name, "
                     f"{present} AS present FROM cb")
    return "\n  UNION ALL ".join(parts)


VINTAGE_COMPLETENESS_SQL = f"""
WITH {_TYPED_CTES},
cb AS (SELECT {_COMBINED_SELECT} FROM h WHERE tax_year IS NOT NULL),
lv AS ({_combined_long()}),
comp AS (SELECT tax_year, extract_year, source_form, column_name, count(*) AS n_rows,
                count(*) FILTER (WHERE present) AS nnb FROM lv GROUP BY ALL),
shared AS (SELECT harmonized_name FROM var_map WHERE series = '990'
           INTERSECT SELECT harmonized_name FROM var_map WHERE series = '990ez'),
ye AS ({YEARS_EXPAND_SQL}),
expected AS (SELECT DISTINCT series, harmonized_name, year FROM ye
             WHERE series IN ('990', '990ez') AND harmonized_name IN (SELECT * FROM shared)),
ec AS (
  SELECT c.* FROM comp c
  WHERE c.column_name IN ({", ".join(repr(x) for x in _PIPELINE_AUDITED)})
     OR EXISTS (SELECT 1 FROM expected e WHERE e.series = c.source_form AND e.year = c.extract_year
                AND e.harmonized_name = c.column_name)),
cohort AS (
  SELECT tax_year, extract_year, source_form, max(n_rows) AS n_rows,
         CAST(count(*) AS INT) AS n_expected_cols,
         round_even(100.0 * sum(nnb) / (max(n_rows) * count(*)), 2) AS completeness_pct
  FROM ec GROUP BY ALL)
SELECT * FROM cohort
UNION ALL
SELECT tax_year, NULL, NULL, sum(n_rows), NULL,
       round_even(sum(completeness_pct * n_rows) / sum(n_rows), 2)
FROM cohort GROUP BY tax_year
"""



# Non-key columns carried by both the combined current rows and the legacy rows.
_AUDIT_SHARED = (("tax_month", "integer"), ("subsection_cd", "integer"), ("is_501c3", "boolean"), ("total_revenue", "double"),
                 ("total_assets_eoy", "double"), ("total_liabilities_eoy", "double"),
                 ("total_contributions", "double"))


def _as_text(x: str, kind: str) -> str:
    if kind == "boolean":
        return f"(CASE WHEN {x} THEN 'TRUE' WHEN NOT {x} THEN 'FALSE' END)"
    if kind == "double":
        return (f"(CASE WHEN {x} = floor({x}) AND abs({x}) < 9e18 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) "
                f"ELSE CAST({x} AS VARCHAR) END)")
    return f"CAST({x} AS VARCHAR)"


def _side_first(rel: str) -> str:
    cols = ", ".join(f"arg_min_null({c}, (source_file, line_no)) AS {c}" for c, _ in _AUDIT_SHARED)
    return f"SELECT tax_year, ein, tax_period, {cols} FROM {rel} GROUP BY tax_year, ein, tax_period"


def _audit_rows() -> str:
    parts = []
    for c, k in _AUDIT_SHARED:
        blank_c = f"c.{c} IS NOT NULL" + (f" AND c.{c} <> ''" if k == "string" else "")
        blank_l = f"l.{c} IS NOT NULL" + (f" AND l.{c} <> ''" if k == "string" else "")
        parts.append(f"SELECT c.tax_year, c.ein, c.tax_period, '{c}' AS column_name, "
                     f"{_as_text('c.' + c, k)} AS current_value, {_as_text('l.' + c, k)} AS legacy_value "
                     f"FROM ac c JOIN al l ON c.tax_year IS NOT DISTINCT FROM l.tax_year "
                     f"AND c.ein IS NOT DISTINCT FROM l.ein AND c.tax_period IS NOT DISTINCT FROM l.tax_period "
                     f"WHERE {blank_c} AND {blank_l} AND c.{c} <> l.{c}")
    return "\nUNION ALL ".join(parts)


MERGE_DISAGREEMENTS_SQL = f"""
WITH {_PANEL_CTES},
ac AS ({_side_first("(SELECT *, coalesce(subsection_cd = 3, false) AS is_501c3 FROM cur_all)")}),
al AS ({_side_first("(SELECT *, coalesce(subsection_cd = 3, false) AS is_501c3 FROM lh WHERE series = '990combined')")})
{_audit_rows()}
"""



LEGACY_QUALITY_REPORT_SQL = f"""
WITH {_LEGACY_CTES},
p AS (SELECT * FROM lh WHERE tax_year BETWEEN 1985 AND 2011),
g AS (
  SELECT series, tax_year, count(*) AS n_rows,
         count(*) FILTER (WHERE ein IS NULL) AS ein_bad,
         count(*) - count(DISTINCT ein) AS ein_dupes,
         count(*) FILTER (WHERE tax_period IS NOT NULL
                          AND NOT regexp_matches(tax_period, '^[0-9]{{6}}$')) AS period_bad,
         count(*) FILTER (WHERE regexp_matches(tax_period, '^[0-9]{{6}}$')
                          AND CAST(substr(tax_period, 1, 4) AS INT)
                              NOT BETWEEN 1985 AND {_MAX_YEAR}) AS period_out,
         count(*) FILTER (WHERE subsection_cd IS NOT NULL AND subsection_cd NOT IN
                          (SELECT subsection_code FROM code_lookup)) AS subsection_bad,
         sum(total_revenue) AS revenue_sum, median(total_revenue) AS revenue_median
  FROM p GROUP BY ALL),
targets AS (SELECT DISTINCT CASE WHEN series = 'legacy_pf' THEN '990pf' ELSE '990combined' END AS series,
                   harmonized_name FROM var_map
            WHERE series IN ('legacy_pz', 'legacy_pf') AND harmonized_name IS NOT NULL
              AND trim(harmonized_name) <> ''),
schema_ok AS (
  SELECT series, bool_and(harmonized_name IN ({", ".join(repr(x) for x in
        ("ein", "tax_period", "subsection_cd", *LEGACY_TARGETS))})) AS ok
  FROM targets GROUP BY series),
prior AS (SELECT series, tax_year, arg_max_null(row_count, recorded_at) AS raw FROM prior_counts
          GROUP BY ALL),
d AS (
  SELECT g.*, pr.series AS ps,
         CASE WHEN regexp_matches(trim(pr.raw, {_WS}), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(pr.raw, {_WS}) AS BIGINT) END AS b
  FROM g LEFT JOIN prior pr ON pr.series = g.series AND pr.tax_year = g.tax_year)
SELECT d.series, d.tax_year, d.n_rows, coalesce(s.ok, true) AS schema_ok, d.ein_bad, d.ein_dupes,
       d.period_bad, d.period_out, d.subsection_bad, true AS types_ok,
       CASE WHEN d.ps IS NULL THEN 'no_baseline'
            WHEN d.b IS NULL OR d.b <= 0 THEN 'invalid_baseline'
            WHEN abs(d.n_rows - d.b) <= 0.2 * d.b THEN 'ok' ELSE 'outside_bounds' END AS drift_status,
       coalesce(s.ok, true) AND d.ein_bad = 0 AND d.period_bad = 0 AND d.subsection_bad = 0 AS passed,
       d.revenue_sum, d.revenue_median
FROM d LEFT JOIN schema_ok s ON s.series = d.series
"""



PANEL_QUALITY_REPORT_SQL = f"""
WITH {_PANEL_CTES},
m AS (
  SELECT coalesce(c.tax_year, l.tax_year) AS tax_year, coalesce(c.ein, l.ein) AS ein,
         coalesce(c.tax_period, l.tax_period) AS tax_period,
         coalesce(c.total_revenue, l.total_revenue) AS total_revenue,
         coalesce(c.subsection_cd, l.subsection_cd) AS subsection_cd
  FROM cur c FULL OUTER JOIN leg l
    ON c.tax_year IS NOT DISTINCT FROM l.tax_year AND c.ein IS NOT DISTINCT FROM l.ein
   AND c.tax_period IS NOT DISTINCT FROM l.tax_period),
g AS (
  SELECT '990combined' AS series, tax_year, count(*) AS n_rows,
         count(*) FILTER (WHERE ein IS NULL) AS ein_bad,
         count(*) - count(DISTINCT ein) AS ein_dupes,
         count(*) FILTER (WHERE tax_period IS NOT NULL
                          AND NOT regexp_matches(tax_period, '^[0-9]{{6}}$')) AS period_bad,
         count(*) FILTER (WHERE regexp_matches(tax_period, '^[0-9]{{6}}$')
                          AND CAST(substr(tax_period, 1, 4) AS INT)
                              NOT BETWEEN 1985 AND {_MAX_YEAR}) AS period_out,
         count(*) FILTER (WHERE subsection_cd IS NOT NULL AND subsection_cd NOT IN
                          (SELECT subsection_code FROM code_lookup)) AS subsection_bad,
         sum(total_revenue) AS revenue_sum, median(total_revenue) AS revenue_median
  FROM m WHERE tax_year IS NOT NULL GROUP BY tax_year),
prior AS (SELECT series, tax_year, arg_max_null(row_count, recorded_at) AS raw FROM prior_counts
          GROUP BY ALL),
d AS (
  SELECT g.*, pr.series AS ps,
         CASE WHEN regexp_matches(trim(pr.raw, {_WS}), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(pr.raw, {_WS}) AS BIGINT) END AS b
  FROM g LEFT JOIN prior pr ON pr.series = g.series AND pr.tax_year = g.tax_year)
SELECT series, tax_year, n_rows, true AS schema_ok, ein_bad, ein_dupes, period_bad, period_out,
       subsection_bad, true AS types_ok,
       CASE WHEN ps IS NULL THEN 'no_baseline'
            WHEN b IS NULL OR b <= 0 THEN 'invalid_baseline'
            WHEN abs(n_rows - b) <= 0.2 * b THEN 'ok' ELSE 'outside_bounds' END AS drift_status,
       ein_bad = 0 AND period_bad = 0 AND subsection_bad = 0 AS passed, revenue_sum, revenue_median
FROM d
"""



LEGACY_FILING_LAG_SQL = f"""
WITH {_LEGACY_CTES},
g AS (SELECT cls AS source_subsection_class, file_year - tax_year AS lag, count(*) AS n
      FROM lh WHERE tax_period IS NOT NULL GROUP BY ALL)
SELECT source_subsection_class, lag, n,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY source_subsection_class), 2) AS share_pct
FROM g
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "norm_ein": NORM_EIN_SQL,
    "norm_tax_period": NORM_TAX_PERIOD_SQL,
    "norm_subsection": NORM_SUBSECTION_SQL,
    "norm_amounts": NORM_AMOUNTS_SQL,
    "norm_indicators": NORM_INDICATORS_SQL,
    "norm_efile": NORM_EFILE_SQL,
    "year_distribution": YEAR_DISTRIBUTION_SQL,
    "filings_per_tax_year": FILINGS_PER_TAX_YEAR_SQL,
    "amendment_rate": AMENDMENT_RATE_SQL,
    "filing_lag": FILING_LAG_SQL,
    "latest_filing": LATEST_FILING_SQL,
    "filer_history": FILER_HISTORY_SQL,
    "balance_mismatch": BALANCE_MISMATCH_SQL,
    "top_filers": TOP_FILERS_SQL,
    "amendment_changes": AMENDMENT_CHANGES_SQL,
    "row_drift": ROW_DRIFT_SQL,
    "subsection_distribution": SUBSECTION_DISTRIBUTION_SQL,
    "financial_summary": FINANCIAL_SUMMARY_SQL,
    "scan_legacy": SCAN_LEGACY_SQL,
    "repeated_rows": REPEATED_ROWS_SQL,
    "unmatched_codes_top": UNMATCHED_CODES_TOP_SQL,
    "lookup_coverage": LOOKUP_COVERAGE_SQL,
    "dictionary_staleness": DICTIONARY_STALENESS_SQL,
    "org_name_variants": ORG_NAME_VARIANTS_SQL,
    "harmonize_current": HARMONIZE_CURRENT_SQL,
    "crosswalk_apply": CROSSWALK_APPLY_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "derive_combined": DERIVE_COMBINED_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "form_switchers": FORM_SWITCHERS_SQL,
    "subsection_trends": SUBSECTION_TRENDS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "harmonize_legacy": HARMONIZE_LEGACY_SQL,
    "legacy_activity_panel": LEGACY_ACTIVITY_PANEL_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "key_overlap": KEY_OVERLAP_SQL,
    "precheck_files": PRECHECK_FILES_SQL,
    "data_dictionary": DATA_DICTIONARY_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "category_report": CATEGORY_REPORT_SQL,
    "vintage_completeness": VINTAGE_COMPLETENESS_SQL,
    "merge_disagreements": MERGE_DISAGREEMENTS_SQL,
    "legacy_quality_report": LEGACY_QUALITY_REPORT_SQL,
    "panel_quality_report": PANEL_QUALITY_REPORT_SQL,
    "legacy_filing_lag": LEGACY_FILING_LAG_SQL,
}
