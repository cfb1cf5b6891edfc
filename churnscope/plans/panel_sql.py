"""Reference SQL (DuckDB dialect) stating what the panel jobs return.

Each constant is an independent, naive statement of one job over the tables
registered as views under their names; the test suite compares the Spark jobs
with them. They are written for clarity, not speed.
"""

from __future__ import annotations

_SLOTS = ", ".join(f"mutation_{i}" for i in range(1, 13))
_AMOUNTS = [f"premium_change_mutation_{i}" for i in range(1, 13)]


def _panel_cols() -> str:
    from churnscope.schema import PANEL_SCHEMA

    return ", ".join(PANEL_SCHEMA.fieldNames())


PANEL_COLS = _panel_cols()

_PENALTY = (
    f"CASE WHEN premium_main_coverages IS NULL AND 'changeNcbmData' IN ({_SLOTS}) "
    "THEN accident_free_years - 5 ELSE accident_free_years END AS accident_free_years"
)
_CHURN = "CASE WHEN year_initiation_policy_version = year_end_policy THEN 1 ELSE d_churn END AS d_churn"
_ZERO_CHURN_2019 = "NOT coalesce(total_premium = 0 AND d_churn = 1 AND year_initiation_policy_version = 2019, false)"


def clean_panel_sql(src: str) -> str:
    """1-based cleaning of ``src`` (a relation name or parenthesised query)."""
    dedup = (
        f"SELECT * FROM {src} QUALIFY row_number() OVER "
        "(PARTITION BY policy_nr_hashed, years_since_policy_started ORDER BY line_nr DESC) = 1"
    )
    period = (
        "SELECT * REPLACE (CAST(year_initiation_policy_version - year_initiation_policy + 1 AS INTEGER) "
        f"AS years_since_policy_started) FROM ({dedup}) d1"
    )
    repaired = (
        f"SELECT * REPLACE ({_CHURN}, "
        "CASE WHEN years_since_policy_started = 1 THEN welcome_discount ELSE 1.0 END AS welcome_discount, "
        f"{_PENALTY}) FROM ({period}) d2 WHERE year_end_policy IS DISTINCT FROM 2018"
    )
    return f"SELECT {PANEL_COLS} FROM ({repaired}) d3 WHERE {_ZERO_CHURN_2019}"


def clean_survival_sql(src: str) -> str:
    """0-based survival cleaning of ``src``."""
    dedup = f"SELECT min(line_nr) AS line_nr, * EXCLUDE (line_nr) FROM {src} GROUP BY ALL"
    repaired = (
        f"SELECT * REPLACE (replace(postcode, '''', '') AS postcode, {_CHURN}, "
        "CASE WHEN years_since_policy_started = 0 THEN welcome_discount ELSE 1.0 END AS welcome_discount, "
        f"{_PENALTY}) FROM ({dedup}) s1"
    )
    return f"SELECT {PANEL_COLS} FROM ({repaired}) s2 WHERE {_ZERO_CHURN_2019}"


def cohort_sql(src: str, min_year: int, drop_year: int | None) -> str:
    cond = f"year_initiation_policy >= {min_year}"
    if drop_year is not None:
        cond += f" AND year_initiation_policy_version IS DISTINCT FROM {drop_year}"
    return f"SELECT * FROM {src} WHERE {cond}"


def require_origin_sql(src: str) -> str:
    return (
        f"SELECT * FROM {src} WHERE policy_nr_hashed IN "
        f"(SELECT policy_nr_hashed FROM {src} WHERE years_since_policy_started = 0)"
    )


_FLAGS = (
    "CASE WHEN welcome_discount_control_group IS NULL THEN NULL "
    "WHEN contains(welcome_discount_control_group, 'no WD') THEN 0 ELSE 1 END AS wd_eligible, "
    "CASE WHEN welcome_discount_control_group IS NULL THEN NULL "
    "WHEN contains(welcome_discount_control_group, 'no LPA') THEN 0 ELSE 1 END AS lpa_eligible, "
    "min(welcome_discount) OVER (PARTITION BY policy_nr_hashed) AS wd_level"
)


def treatment_sql(src: str) -> str:
    inner = f"SELECT *, {_FLAGS} FROM {src}"
    return (
        "SELECT * EXCLUDE (wd_level), 1 + wd_eligible + 2 * lpa_eligible AS eligibility_cat, wd_level, "
        f"CASE WHEN wd_level < 1 THEN 1 ELSE 0 END AS wd_received FROM ({inner}) tv"
    )


_DROPPED = ", ".join(
    [f"mutation_{i}" for i in range(1, 13)]
    + _AMOUNTS
    + ["n_main_coverages", "n_coverages", "wettelijke_aansprakelijkheid", "product", "data_collection_date"]
)


def prepare_survival_sql() -> str:
    cohort = f"({cohort_sql('policy_years', 2019, None)})"
    origin = f"({require_origin_sql(cohort)})"
    cleaned = f"({clean_survival_sql(origin)})"
    summed = " + ".join(f"coalesce({a}, 0)" for a in _AMOUNTS)
    with_sum = f"(SELECT * EXCLUDE ({_DROPPED}), CAST({summed} AS DOUBLE) AS premium_mutations FROM {cleaned} ps)"
    return treatment_sql(with_sum)


CLEAN_PANEL_SQL = clean_panel_sql("policy_years")
CLEAN_SURVIVAL_PANEL_SQL = clean_survival_sql("policy_years")
COHORT_PANEL_SQL = cohort_sql("policy_years", 2021, 2024)
REQUIRE_ORIGIN_SQL = require_origin_sql("policy_years")
PREPARE_SURVIVAL_PANEL_SQL = prepare_survival_sql()

BASELINE_SNAPSHOT_SQL = (
    f"SELECT * FROM ({clean_panel_sql('(' + cohort_sql('policy_years', 2019, None) + ')')}) b "
    "WHERE years_since_policy_started = 1"
)

TEMPORAL_SPLIT_SQL = (
    "SELECT *, CASE WHEN year_initiation_policy_version < 2023 THEN 'train' ELSE 'test' END AS split FROM ("
    f"{clean_panel_sql('(' + cohort_sql('policy_years', 2021, 2024) + ')')}) ts "
    "WHERE (year_initiation_policy_version < 2023 AND years_since_policy_started <= 1) "
    "OR (year_initiation_policy_version = 2023 AND years_since_policy_started = 1)"
)

_SNAP_COLS = [
    "year_initiation_policy", "year_initiation_policy_version", "year_end_policy", "years_since_policy_started",
    "d_churn", "d_churn_cancellation", "d_churn_between_prolongations", "d_churn_around_prolongation",
    "premium_main_coverages", "premium_supplementary_coverages", "total_premium", "welcome_discount",
    "welcome_discount_control_group", "customer_age", "accident_free_years", "car_value", "age_car", "weight",
    "brand", "type", "fuel_type", "sales_channel", "postcode", "allrisk_basis", "allrisk_compleet",
    "allrisk_royaal", "wa_extra", "n_supplementary_coverages", "premium_mutations", "wd_eligible",
    "lpa_eligible", "eligibility_cat", "wd_level", "wd_received",
]

TERMINAL_SNAPSHOT_SQL = (
    "SELECT policy_nr_hashed, "
    + ", ".join(
        f"arg_max({c}, years_since_policy_started * 1e12 + line_nr) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in _SNAP_COLS
    )
    + f" FROM ({PREPARE_SURVIVAL_PANEL_SQL}) sp GROUP BY policy_nr_hashed"
)

SURVIVAL_TARGET_SQL = (
    "SELECT policy_nr_hashed, CASE WHEN d_churn = 1 THEN true WHEN d_churn = 0 THEN false END AS event, "
    f"CAST(years_since_policy_started AS DOUBLE) AS time, wd_received FROM ({TERMINAL_SNAPSHOT_SQL}) st"
)

IMPUTE_PREMIUM_SQL = f"""
WITH lab AS (
  SELECT policy_nr_hashed,
         CASE WHEN min(cluster_k_prototypes_2) = max(cluster_k_prototypes_2) THEN min(cluster_k_prototypes_2) END AS cluster
  FROM segment_labels GROUP BY policy_nr_hashed),
p AS (
  SELECT s.*, lab.cluster,
         first_value(total_premium) OVER (PARTITION BY s.policy_nr_hashed
             ORDER BY years_since_policy_started, line_nr
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_price
  FROM ({PREPARE_SURVIVAL_PANEL_SQL}) s LEFT JOIN lab USING (policy_nr_hashed)),
pol AS (SELECT DISTINCT policy_nr_hashed, cluster, first_price FROM p),
cm AS (SELECT cluster, avg(CASE WHEN first_price <> 0 THEN first_price END) AS m
       FROM pol WHERE cluster IS NOT NULL GROUP BY cluster),
q AS (
  SELECT p.*, CASE WHEN first_price = 0 THEN cm.m ELSE first_price END AS initial_price
  FROM p LEFT JOIN cm USING (cluster)),
r AS (
  SELECT *, CASE WHEN years_since_policy_started = 0 AND total_premium = 0 THEN initial_price
                 ELSE total_premium END AS p1 FROM q),
f AS (
  SELECT *, last_value(CASE WHEN p1 <> 0 THEN p1 END IGNORE NULLS) OVER (PARTITION BY policy_nr_hashed
      ORDER BY years_since_policy_started, line_nr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM r)
SELECT line_nr, policy_nr_hashed, years_since_policy_started, CAST(cluster AS INTEGER) AS cluster,
       initial_price, ln(filled) AS log_total_premium
FROM f
"""

POSTCODE_FEATURES_SQL = """
SELECT line_nr,
  CAST(CASE WHEN TRY_CAST(trim(postcode) AS DOUBLE) IS NULL OR isnan(TRY_CAST(trim(postcode) AS DOUBLE))
            OR isinf(TRY_CAST(trim(postcode) AS DOUBLE)) THEN 0
       ELSE floor(TRY_CAST(trim(postcode) AS DOUBLE) / 100) END AS BIGINT) AS postcode_short,
  nullif(substr(replace(postcode, '''', ''), 1, 1), '') AS digit_0,
  nullif(substr(replace(postcode, '''', ''), 2, 1), '') AS digit_1,
  nullif(substr(replace(postcode, '''', ''), 3, 1), '') AS digit_2,
  nullif(substr(replace(postcode, '''', ''), 4, 1), '') AS digit_3
FROM policy_years
"""

_STD_COLS = ["customer_age", "accident_free_years", "car_value", "age_car", "weight", "n_supplementary_coverages"]
STANDARDIZE_FEATURES_SQL = (
    "SELECT line_nr, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in _STD_COLS
    )
    + " FROM policy_years"
)

ONE_HOT_CATEGORIES_SQL = """
SELECT line_nr,
  CAST(coalesce(fuel_type = 'benzine', false) AS INTEGER) AS fuel_type_benzine,
  CAST(coalesce(fuel_type = 'diesel', false) AS INTEGER) AS fuel_type_diesel,
  CAST(coalesce(fuel_type = 'electro', false) AS INTEGER) AS fuel_type_electro,
  CAST(coalesce(fuel_type = 'gas', false) AS INTEGER) AS fuel_type_gas,
  CAST(coalesce(fuel_type = 'hybride', false) AS INTEGER) AS fuel_type_hybride,
  CAST(coalesce(sales_channel = 'Online', false) AS INTEGER) AS sales_channel_Online,
  CAST(coalesce(sales_channel = 'Comparer', false) AS INTEGER) AS sales_channel_Comparer
FROM policy_years
"""

_LABEL_ONE = """(SELECT policy_nr_hashed,
   CASE WHEN min(cluster_k_prototypes_2) = max(cluster_k_prototypes_2) THEN min(cluster_k_prototypes_2) END AS lab
 FROM segment_labels GROUP BY policy_nr_hashed)"""

ATTACH_SEGMENTS_SQL = f"""
SELECT p.line_nr, p.policy_nr_hashed, CAST(l.lab AS INTEGER) AS cluster
FROM policy_years p LEFT JOIN {_LABEL_ONE} l USING (policy_nr_hashed)
"""

SPLIT_BY_MANIFEST_SQL = """
WITH k AS (SELECT policy_nr_hashed, max(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS is_test
           FROM holdout_keys GROUP BY policy_nr_hashed)
SELECT p.line_nr, p.policy_nr_hashed,
       CASE WHEN coalesce(k.is_test, 1) = 1 THEN 'test' ELSE 'train' END AS split,
       CAST(coalesce(k.is_test, 1) AS INTEGER) AS tt_split
FROM policy_years p LEFT JOIN k USING (policy_nr_hashed)
"""

HIERARCHICAL_DESIGN_SQL = f"""
WITH c AS ({treatment_sql('(' + clean_panel_sql('(' + cohort_sql('policy_years', 2021, 2024) + ')') + ')')}),
k AS (SELECT policy_nr_hashed, max(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS is_test
      FROM holdout_keys GROUP BY policy_nr_hashed)
SELECT c.line_nr, CAST(coalesce(l.lab + 1, 0) AS INTEGER) AS c, years_since_policy_started AS t,
       eligibility_cat AS e, d_churn AS y,
       CAST(customer_age AS DOUBLE) AS i_1, CAST(accident_free_years AS DOUBLE) AS i_2,
       CAST(car_value AS DOUBLE) AS i_3, CAST(age_car AS DOUBLE) AS i_4,
       CAST(allrisk_basis AS DOUBLE) AS k_1, CAST(allrisk_compleet AS DOUBLE) AS k_2,
       CAST(allrisk_royaal AS DOUBLE) AS k_3, CAST(wa_extra AS DOUBLE) AS k_4,
       CAST(n_supplementary_coverages AS DOUBLE) AS k_5,
       CAST(coalesce(k.is_test, 0) AS INTEGER) AS tt_split
FROM c LEFT JOIN {_LABEL_ONE} l USING (policy_nr_hashed) LEFT JOIN k USING (policy_nr_hashed)
WHERE eligibility_cat IS NOT NULL
"""

OBSERVED_RETENTION_SQL = f"""
WITH c AS ({treatment_sql('(' + clean_panel_sql('(' + cohort_sql('policy_years', 2019, None) + ')') + ')')})
SELECT 'arm' AS by, years_since_policy_started AS period, eligibility_cat AS group_value,
       count(*) AS rows, count(*) FILTER (WHERE d_churn = 1) AS churned,
       count(*) FILTER (WHERE d_churn = 1) / count(*) AS churn_rate,
       1 - count(*) FILTER (WHERE d_churn = 1) / count(*) AS retention
FROM c GROUP BY years_since_policy_started, eligibility_cat
UNION ALL
SELECT 'received', years_since_policy_started, wd_received, count(*), count(*) FILTER (WHERE d_churn = 1),
       count(*) FILTER (WHERE d_churn = 1) / count(*), 1 - count(*) FILTER (WHERE d_churn = 1) / count(*)
FROM c GROUP BY years_since_policy_started, wd_received
"""

_NUMERIC = [
    "year_initiation_policy", "year_initiation_policy_version", "year_end_policy", "years_since_policy_started",
    "d_churn", "d_churn_cancellation", "d_churn_between_prolongations", "d_churn_around_prolongation",
    "premium_main_coverages", "premium_supplementary_coverages", "total_premium", "welcome_discount",
    "customer_age", "accident_free_years", "car_value", "age_car", "weight", "allrisk_basis", "allrisk_compleet",
    "allrisk_royaal", "wa_extra", "n_supplementary_coverages", "wettelijke_aansprakelijkheid", "n_main_coverages",
    "n_coverages",
] + _AMOUNTS

DESCRIBE_PANEL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM policy_years"
    for c in _NUMERIC
)

_DATA_COLS = ", ".join(c for c in PANEL_COLS.split(", ") if c != "line_nr")

REPAIR_RULE_COUNTS_SQL = f"""
SELECT 'repeated_key' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT policy_nr_hashed,
       years_since_policy_started FROM policy_years)) AS BIGINT) AS rows FROM policy_years
UNION ALL SELECT 'exact_repeat', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_DATA_COLS} FROM policy_years)) AS BIGINT) FROM policy_years
UNION ALL SELECT 'end_year_2018', count(*) FILTER (WHERE year_end_policy = 2018) FROM policy_years
UNION ALL SELECT 'end_year_null', count(*) FILTER (WHERE year_end_policy IS NULL) FROM policy_years
UNION ALL SELECT 'missed_churn', count(*) FILTER (WHERE year_initiation_policy_version = year_end_policy AND d_churn = 0) FROM policy_years
UNION ALL SELECT 'stray_discount', count(*) FILTER (WHERE welcome_discount <> 1 AND years_since_policy_started <> 0) FROM policy_years
UNION ALL SELECT 'ncb_penalty', count(*) FILTER (WHERE premium_main_coverages IS NULL AND 'changeNcbmData' IN ({_SLOTS})) FROM policy_years
UNION ALL SELECT 'zero_premium', count(*) FILTER (WHERE total_premium = 0) FROM policy_years
UNION ALL SELECT 'zero_premium_churn_2019', count(*) FILTER (WHERE total_premium = 0 AND d_churn = 1 AND year_initiation_policy_version = 2019) FROM policy_years
UNION ALL SELECT 'quoted_postcode', count(*) FILTER (WHERE contains(postcode, '''')) FROM policy_years
UNION ALL SELECT 'null_postcode', count(*) FILTER (WHERE postcode IS NULL) FROM policy_years
UNION ALL SELECT 'null_control_group', count(*) FILTER (WHERE welcome_discount_control_group IS NULL) FROM policy_years
UNION ALL SELECT 'no_origin', count(*) FILTER (WHERE policy_nr_hashed NOT IN
    (SELECT policy_nr_hashed FROM policy_years WHERE years_since_policy_started = 0)) FROM policy_years
"""

KAPLAN_MEIER_TABLE_SQL = f"""
WITH t AS (SELECT * FROM ({SURVIVAL_TARGET_SQL}) x WHERE event IS NOT NULL AND time IS NOT NULL),
g AS (SELECT time, count(*) FILTER (WHERE event) AS events, count(*) FILTER (WHERE NOT event) AS censored,
             (SELECT count(*) FROM t t2 WHERE t2.time >= t.time) AS at_risk
      FROM t GROUP BY time)
SELECT time, at_risk, events, censored,
  exp(sum(ln(CASE WHEN events = at_risk THEN 1e-300 ELSE 1 - events / at_risk END)) OVER w) AS km_raw,
  sum(events / at_risk) OVER w AS nelson_aalen,
  product(CASE WHEN at_risk > events THEN 1 - censored / (at_risk - events) ELSE 1 END) OVER w AS censoring,
  product(1 - events / at_risk) OVER w AS km
FROM g WINDOW w AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
KAPLAN_MEIER_TABLE_SQL = (
    "SELECT time, at_risk, events, censored, km, nelson_aalen, censoring FROM (" + KAPLAN_MEIER_TABLE_SQL + ") k"
)

MODEL_METRIC_COMPARISON_SQL = """
WITH r AS (SELECT * FROM model_results
  WHERE metric IN ('auc', 'brier') AND discount_group = 'all' AND model IN ('logit', 'forest', 'bayes')),
d AS (SELECT metric, max(definition) AS definition_bayes FROM r WHERE model = 'bayes' GROUP BY metric)
SELECT metric, CAST(CASE WHEN model = 'bayes' THEN period - 1 ELSE period END AS INTEGER) AS time,
  max(value) FILTER (WHERE model = 'logit') AS logit,
  max(value) FILTER (WHERE model = 'forest') AS forest,
  max(value) FILTER (WHERE model = 'bayes') AS bayes,
  any_value(definition_bayes) AS definition_bayes
FROM r LEFT JOIN d USING (metric) GROUP BY 1, 2
"""

SURVIVAL_CURVE_COMPARISON_SQL = """
WITH times AS (
  SELECT DISTINCT discount_group, period AS time FROM model_results
  WHERE discount_group IN ('no_discount', 'discount') AND metric = 'survival' AND model IN ('logit', 'forest')
  UNION SELECT DISTINCT discount_group, period - 1 FROM model_results
  WHERE discount_group IN ('no_discount', 'discount') AND metric = 'retention' AND model = 'bayes'),
v AS (
  SELECT t.discount_group, t.time,
    (SELECT max(value) FROM model_results m WHERE m.model = 'logit' AND m.metric = 'survival'
       AND m.discount_group = t.discount_group AND m.period = t.time) AS logit,
    (SELECT max(value) FROM model_results m WHERE m.model = 'forest' AND m.metric = 'survival'
       AND m.discount_group = t.discount_group AND m.period = t.time) AS forest,
    (SELECT CASE WHEN count(DISTINCT m.period) FILTER (WHERE m.value IS NOT NULL) = t.time + 1
                  AND count(*) FILTER (WHERE m.value IS NULL) = 0
             THEN product(m.value) END
       FROM (SELECT DISTINCT period, value FROM model_results WHERE model = 'bayes' AND metric = 'retention'
             AND discount_group = t.discount_group) m
       WHERE m.period BETWEEN 1 AND t.time + 1) AS bayes
  FROM times t)
SELECT discount_group, CAST(time AS INTEGER) AS time, logit, forest, bayes FROM v
WHERE logit IS NOT NULL OR forest IS NOT NULL OR bayes IS NOT NULL
"""

_PANEL_ONLY = ", ".join(c for c in PANEL_COLS.split(", ") if c != "line_nr")

MERGE_PANEL_DELIVERIES_SQL = f"""
WITH base AS (
  SELECT {_PANEL_ONLY} FROM policy_years
  QUALIFY row_number() OVER (PARTITION BY policy_nr_hashed, year_initiation_policy_version ORDER BY line_nr DESC) = 1),
w AS (
  SELECT * FROM panel_deliveries
  QUALIFY row_number() OVER (PARTITION BY policy_nr_hashed, year_initiation_policy_version
                             ORDER BY delivered_at DESC, delivery_id DESC) = 1)
SELECT base.*, CAST(NULL AS BIGINT) AS last_delivery_id FROM base
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.policy_nr_hashed = base.policy_nr_hashed
                  AND w.year_initiation_policy_version = base.year_initiation_policy_version)
UNION ALL
SELECT {_PANEL_ONLY}, delivery_id FROM w WHERE change_kind = 'upsert'
"""

INGEST_POLICY_PANEL_SQL = """
SELECT * REPLACE (trim(replace(CAST(postcode AS VARCHAR), chr(39), '')) AS postcode) FROM policy_years
WHERE policy_nr_hashed IS NOT NULL AND year_initiation_policy IS NOT NULL
  AND year_initiation_policy_version IS NOT NULL AND year_initiation_policy_version >= year_initiation_policy
  AND d_churn IN (0, 1)
"""

ORACLES = {
    "merge_panel_deliveries": MERGE_PANEL_DELIVERIES_SQL,
    "stream_panel_deliveries": MERGE_PANEL_DELIVERIES_SQL,
    "ingest_policy_panel": INGEST_POLICY_PANEL_SQL,
    "clean_panel": CLEAN_PANEL_SQL,
    "clean_survival_panel": CLEAN_SURVIVAL_PANEL_SQL,
    "cohort_panel": COHORT_PANEL_SQL,
    "require_origin": REQUIRE_ORIGIN_SQL,
    "prepare_survival_panel": PREPARE_SURVIVAL_PANEL_SQL,
    "impute_premium": IMPUTE_PREMIUM_SQL,
    "postcode_features": POSTCODE_FEATURES_SQL,
    "describe_panel": DESCRIBE_PANEL_SQL,
    "baseline_snapshot": BASELINE_SNAPSHOT_SQL,
    "terminal_snapshot": TERMINAL_SNAPSHOT_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "one_hot_categories": ONE_HOT_CATEGORIES_SQL,
    "survival_target": SURVIVAL_TARGET_SQL,
    "attach_segments": ATTACH_SEGMENTS_SQL,
    "split_by_manifest": SPLIT_BY_MANIFEST_SQL,
    "hierarchical_design": HIERARCHICAL_DESIGN_SQL,
    "observed_retention": OBSERVED_RETENTION_SQL,
    "repair_rule_counts": REPAIR_RULE_COUNTS_SQL,
    "kaplan_meier_table": KAPLAN_MEIER_TABLE_SQL,
    "model_metric_comparison": MODEL_METRIC_COMPARISON_SQL,
    "survival_curve_comparison": SURVIVAL_CURVE_COMPARISON_SQL,
}
