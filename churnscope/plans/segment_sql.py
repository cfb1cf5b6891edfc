"""Reference SQL (DuckDB dialect) for the segment reports and validity indices.

Naive statements over the tables registered as views; the silhouette is a
plain self-join of all row pairs, fine for test-sized tables only.
"""

from __future__ import annotations

from churnscope.plans.panel_sql import BASELINE_SNAPSHOT_SQL

_RUN = "cluster_k_prototypes_2"
_RUNS = [f"cluster_k_prototypes_{k}" for k in range(2, 8)] + ["cluster_dbscan_3", "cluster_dbscan_4"]
_PROFILE = ["customer_age", "accident_free_years", "car_value", "age_car", "weight",
            "allrisk_basis", "allrisk_compleet", "allrisk_royaal", "wa_extra", "n_supplementary_coverages"]
_SHARES = ["brand", "fuel_type", "product", "sales_channel", "welcome_discount_control_group"]
_CODED = ["brand", "type", "fuel_type", "product", "sales_channel", "postcode"]


def labelled_sql(run: str = _RUN) -> str:
    return f"""
SELECT b.*, l.cluster FROM ({BASELINE_SNAPSHOT_SQL}) b
JOIN (SELECT policy_nr_hashed, CAST(min({run}) AS INTEGER) AS cluster FROM segment_labels
      GROUP BY 1 HAVING min({run}) = max({run})) l USING (policy_nr_hashed)"""


def segment_profile_sql(run: str = _RUN) -> str:
    parts = []
    for f in _PROFILE:
        parts.append(f"SELECT cluster, '{f}' AS feature, count(*) AS n_policies, avg(CAST({f} AS DOUBLE)) AS mean FROM r GROUP BY cluster")
        parts.append(f"SELECT NULL::INTEGER, '{f}', count(*), avg(CAST({f} AS DOUBLE)) FROM r")
    return f"""
WITH r AS ({labelled_sql(run)}), m AS ({' UNION ALL '.join(parts)})
SELECT m.cluster, m.feature, m.n_policies, m.mean,
  CASE WHEN m.cluster IS NOT NULL AND o.mean <> 0 THEN m.mean / o.mean - 1 END AS relative
FROM m JOIN m o ON o.feature = m.feature AND o.cluster IS NULL"""


def category_shares_sql(run: str = _RUN) -> str:
    long = " UNION ALL ".join(f"SELECT cluster, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r" for c in _SHARES)
    return f"""
WITH r AS ({labelled_sql(run)}), l AS ({long}),
c AS (SELECT cluster, column_name, value, count(*) AS policies FROM l GROUP BY ALL
      UNION ALL SELECT NULL, column_name, value, count(*) FROM l GROUP BY column_name, value),
s AS (SELECT cluster, count(*) AS size FROM r GROUP BY cluster UNION ALL SELECT NULL, count(*) FROM r)
SELECT c.cluster, c.column_name, c.value, c.policies, c.policies / s.size AS share
FROM c JOIN s ON c.cluster IS NOT DISTINCT FROM s.cluster"""


def scatter_bins_sql(run: str = _RUN, bins: int = 20) -> str:
    return f"""
WITH r AS ({labelled_sql(run)}),
lim AS (SELECT min(CAST(car_value AS DOUBLE)) AS x0, max(CAST(car_value AS DOUBLE)) AS x1,
               min(CAST(accident_free_years AS DOUBLE)) AS y0, max(CAST(accident_free_years AS DOUBLE)) AS y1 FROM r),
p AS (SELECT cluster,
        CASE WHEN x1 = x0 THEN 0 ELSE least(CAST(floor((car_value - x0) / ((x1 - x0) / {bins})) AS INTEGER), {bins - 1}) END AS x_bin,
        CASE WHEN y1 = y0 THEN 0 ELSE least(CAST(floor((accident_free_years - y0) / ((y1 - y0) / {bins})) AS INTEGER), {bins - 1}) END AS y_bin,
        x0, x1, y0, y1
      FROM r, lim WHERE car_value IS NOT NULL AND accident_free_years IS NOT NULL)
SELECT cluster, x_bin, y_bin, any_value(x0 + x_bin * ((x1 - x0) / {bins})) AS x_low,
       any_value(y0 + y_bin * ((y1 - y0) / {bins})) AS y_low, count(*) AS policies
FROM p GROUP BY cluster, x_bin, y_bin"""


def _coded_sql() -> str:
    joins = []
    cols = []
    for c in _CODED:
        src = "replace(postcode, chr(39), '')" if c == "postcode" else f"CAST({c} AS VARCHAR)"
        joins.append(
            f"LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM "
            f"(SELECT DISTINCT {src} AS v FROM b WHERE {src} IS NOT NULL)) k_{c} ON k_{c}.v = {src}"
        )
        cols.append(f"k_{c}.code AS {c}_label")
    return f"WITH b AS ({BASELINE_SNAPSHOT_SQL}) SELECT b.*, {', '.join(cols)} FROM b {' '.join(joins)}"


_FEATURES = _PROFILE + [f"{c}_label" for c in _CODED]


def validity_indices_sql() -> str:
    parts = []
    for run in _RUNS:
        scaled = ", ".join(
            f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () AS {c}" for c in _FEATURES[:5]
        )
        rest = ", ".join(_FEATURES[5:])
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)
        dist = " + ".join(f"(x.{c} - y.{c}) ^ 2" for c in _FEATURES)
        cdist = " + ".join(f"(p.{c} - q.{c}) ^ 2" for c in _FEATURES)
        xdist = " + ".join(f"(x.{c} - m.{c}) ^ 2" for c in _FEATURES)
        odist = " + ".join(f"(m.{c} - o.{c}) ^ 2" for c in _FEATURES)
        avgs = ", ".join(f"avg({c}) AS {c}" for c in _FEATURES)
        parts.append(f"""
SELECT * FROM (
WITH d AS (SELECT policy_nr_hashed, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _FEATURES)} FROM ({_coded_sql()}) z
           WHERE {notnull}),
l AS (SELECT policy_nr_hashed, min({run}) AS cl FROM segment_labels GROUP BY 1 HAVING min({run}) = max({run})),
r AS (SELECT policy_nr_hashed, cl, {scaled}, {rest} FROM d JOIN l USING (policy_nr_hashed)),
pair AS (SELECT x.policy_nr_hashed AS id, x.cl AS own, y.cl AS other, sum(sqrt({dist})) AS s, count(*) AS n
         FROM r x JOIN r y ON x.policy_nr_hashed <> y.policy_nr_hashed GROUP BY 1, 2, 3),
sz AS (SELECT cl, count(*) AS n FROM r GROUP BY cl),
ab AS (SELECT r.policy_nr_hashed, r.cl, sz.n AS n_own,
          (SELECT s / n FROM pair WHERE id = r.policy_nr_hashed AND other = r.cl) AS a,
          (SELECT min(s / n) FROM pair WHERE id = r.policy_nr_hashed AND other <> r.cl) AS b
       FROM r JOIN sz USING (cl)),
cen AS (SELECT cl, count(*) AS n, {avgs} FROM r GROUP BY cl),
spread AS (SELECT x.cl, avg(sqrt({xdist})) AS s, sum({xdist}) AS w FROM r x JOIN cen m USING (cl) GROUP BY x.cl),
dbr AS (SELECT p.cl, max((sp.s + sq.s) / sqrt({cdist})) AS ratio FROM cen p JOIN cen q ON p.cl <> q.cl
        JOIN spread sp ON sp.cl = p.cl JOIN spread sq ON sq.cl = q.cl GROUP BY p.cl),
o AS (SELECT {avgs} FROM r),
k AS (SELECT count(*) AS k, sum(n) AS n FROM cen)
SELECT '{run}' AS run, (SELECT count(*) FROM r) AS n_rows, CAST((SELECT k FROM k) AS INTEGER) AS n_clusters,
  CASE WHEN (SELECT k FROM k) >= 2 THEN (SELECT avg(CASE WHEN n_own <= 1 THEN 0 ELSE (b - a) / greatest(a, b) END) FROM ab) END AS silhouette,
  CASE WHEN (SELECT k FROM k) >= 2 THEN (SELECT avg(ratio) FROM dbr) END AS davies_bouldin,
  CASE WHEN (SELECT k FROM k) >= 2 THEN
    ((SELECT sum(m.n * ({odist})) FROM cen m, o) / ((SELECT k FROM k) - 1))
    / ((SELECT sum(w) FROM spread) / ((SELECT n FROM k) - (SELECT k FROM k))) END AS calinski_harabasz
) AS one_run""")
    return " UNION ALL ".join(parts)


def scorecard_sql() -> str:
    def sc(c: str) -> str:
        return (f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
                f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END")
    return f"""
WITH v AS ({validity_indices_sql()}),
s AS (SELECT run, {sc('silhouette')} AS silhouette_scaled, 1 - {sc('davies_bouldin')} AS davies_bouldin_mirrored,
        CASE WHEN davies_bouldin <> 0 THEN 1 / davies_bouldin END AS davies_bouldin_reciprocal,
        {sc('calinski_harabasz')} AS calinski_harabasz_scaled FROM v)
SELECT *, (silhouette_scaled + davies_bouldin_mirrored + calinski_harabasz_scaled) / 3 AS score,
  CAST(row_number() OVER (ORDER BY (silhouette_scaled + davies_bouldin_mirrored + calinski_harabasz_scaled) / 3 DESC NULLS LAST, run) AS INTEGER) AS rank
FROM s"""


ORACLES = {
}
