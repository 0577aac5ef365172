"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a self-contained query over the tables registered as views
under their own names. The tests run the Spark job and the SQL on the same
tables and compare the results; ``reference_sql()`` maps job names to them.
"""

from __future__ import annotations

from reelfit.plans.drift import MONTHLY_DISTRIBUTION_GAPS_SQL

# Accepted number tokens: optional sign, digits with optional point and
# fraction (or a point and digits), optional exponent.
_NUM = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_WS = "' ' || chr(9) || chr(13)"
_TC = "chr(9) || chr(13)"


def _num(token: str) -> str:
    """A token as a finite double, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({token}, '{_NUM}') AND isfinite(TRY_CAST({token} AS DOUBLE)) "
        f"THEN TRY_CAST({token} AS DOUBLE) END)"
    )


_DISTINCT_TRAIN = """
    SELECT line_id, any_value(path) AS path, any_value(line_no) AS line_no, any_value(value) AS value,
           any_value(crawled_at) AS crawled_at, any_value(loaded_at) AS loaded_at
    FROM train_lines GROUP BY line_id"""

_RATING_FIELDS = f"""
    SELECT *, {_num('tok[1]')} AS label, {_num('tok[2]')} AS f0, {_num('tok[3]')} AS f1, {_num('tok[4]')} AS f2
    FROM (SELECT *, string_split(rtrim(value, {_WS}), ' ') AS tok FROM {{src}})"""


def _classified(src: str) -> str:
    inner = _RATING_FIELDS.replace("{src}", src)
    return f"""
    SELECT *,
      CASE WHEN value IS NULL THEN 'null'
           WHEN rtrim(value, {_WS}) = '' THEN 'blank'
           WHEN len(tok) < 4 THEN 'too_few_tokens'
           WHEN label IS NULL OR f0 IS NULL OR f1 IS NULL OR f2 IS NULL THEN 'bad_number'
      END AS reason
    FROM ({inner})"""


_TRAIN_POINTS = f"SELECT * FROM ({_classified('(' + _DISTINCT_TRAIN + ')')}) WHERE reason IS NULL"
_HOLDOUT_POINTS = f"SELECT * FROM ({_classified('holdout_lines')}) WHERE reason IS NULL"

VALID_RATING_POINTS_SQL = f"""
SELECT line_id, path, line_no, label, f0, f1, f2 FROM ({_TRAIN_POINTS})
"""

REJECTED_RATING_LINES_SQL = f"""
SELECT line_id, path, line_no, value, reason
FROM ({_classified('(' + _DISTINCT_TRAIN + ')')}) WHERE reason IS NOT NULL
"""

TYPED_TRAIN_POINTS_SQL = f"""
SELECT line_id, path, line_no, label, f0, f1, f2, crawled_at, loaded_at FROM ({_TRAIN_POINTS})
"""

DISTINCT_TRAIN_LINES_SQL = f"""
SELECT line_id, path, line_no, value, crawled_at, loaded_at FROM ({_DISTINCT_TRAIN})
"""

PATH_PARSE_COUNTS_SQL = f"""
WITH per_line AS (
  SELECT line_id, any_value(path) AS path, count(*) AS copies,
         min(loaded_at) AS lo, max(loaded_at) AS hi
  FROM train_lines GROUP BY line_id),
valid AS (SELECT line_id, reason IS NULL AS ok FROM ({_classified('(' + _DISTINCT_TRAIN + ')')}))
SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE NOT ok) AS n_invalid, sum(copies - 1)::BIGINT AS n_repeated,
       min(lo) AS first_loaded_at, max(hi) AS last_loaded_at
FROM per_line JOIN valid USING (line_id) GROUP BY path
"""

REPEATED_TEXT_SQL = f"""
SELECT value, count(*) AS n_lines, count(DISTINCT path) AS n_paths, min(line_id) AS first_line_id
FROM ({_DISTINCT_TRAIN}) WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

_VECTOR_FIELDS = f"""
    SELECT *,
      {_num(f"trim(split_part(value, ',', 1), {_WS})")} AS label,
      string_split(rtrim(split_part(value, ',', 2), {_WS}), ' ') AS tok
    FROM vector_text"""


def _vector_classified(zero_last: bool) -> str:
    tokens = "list_slice(tok, 1, len(tok) - 1)" if zero_last else "tok"
    parsed = f"list_transform({tokens}, lambda x: {_num(f'trim(x, {_TC})')})"
    features = f"list_concat({parsed}, [0.0::DOUBLE])" if zero_last else parsed
    return f"""
    SELECT *, {features} AS features, len(tok)::INTEGER AS width,
      CASE WHEN trim(value, {_WS}) = '' THEN 'blank'
           WHEN NOT contains(value, ',') THEN 'no_comma'
           WHEN label IS NULL THEN 'bad_label'
           WHEN NOT coalesce(list_bool_and(list_transform({parsed}, lambda y: y IS NOT NULL)), true) THEN 'bad_feature'
      END AS reason
    FROM ({_VECTOR_FIELDS})"""


LABELED_VECTORS_SQL = f"""
SELECT line_id, path, line_no, label, features, width FROM ({_vector_classified(False)}) WHERE reason IS NULL
"""

LABELED_VECTORS_ZERO_LAST_SQL = f"""
SELECT line_id, path, line_no, label, features, width FROM ({_vector_classified(True)}) WHERE reason IS NULL
"""

REJECTED_VECTOR_LINES_SQL = f"""
SELECT line_id, path, line_no, value, reason FROM ({_vector_classified(False)}) WHERE reason IS NOT NULL
"""

VECTOR_WIDTHS_SQL = f"""
SELECT width, count(*) AS n_lines, count(DISTINCT path) AS n_paths, min(label) AS min_label, max(label) AS max_label
FROM ({_vector_classified(False)}) WHERE reason IS NULL GROUP BY width
"""

COMPLETE_POINTS_SQL = """
SELECT point_id, label, [f0, f1, f2] AS features, is_test FROM movie_points
WHERE label IS NOT NULL AND NOT isnan(label) AND f0 IS NOT NULL AND NOT isnan(f0)
  AND f1 IS NOT NULL AND NOT isnan(f1) AND f2 IS NOT NULL AND NOT isnan(f2)
"""

ISOTONIC_TRIPLES_SQL = f"""
SELECT line_id, label, f0 AS feature, 1.0::DOUBLE AS weight FROM ({_TRAIN_POINTS})
"""

FEATURE_PROFILE_SQL = f"""
WITH p AS ({_TRAIN_POINTS}),
l AS (SELECT 'f0' AS name, f0 AS value FROM p UNION ALL SELECT 'f1', f1 FROM p
      UNION ALL SELECT 'f2', f2 FROM p UNION ALL SELECT 'label', label FROM p)
SELECT name, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_pop(value) AS stddev, count(DISTINCT value) AS n_distinct
FROM l GROUP BY name
"""

LABEL_COUNTS_SQL = f"""
WITH p AS ({_TRAIN_POINTS})
SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM p)::DOUBLE AS share FROM p GROUP BY label
"""

# ----------------------------------------------------------------------------
# Linear gradient descent: moments, then the recurrence as a recursive CTE.
# ----------------------------------------------------------------------------


def _gradient_descent(points: str, iterations: int, step: float, tol: float) -> str:
    return f"""
WITH RECURSIVE p AS ({points}),
m AS (SELECT avg(f0*f0) AS g00, avg(f0*f1) AS g01, avg(f0*f2) AS g02, avg(f1*f1) AS g11,
             avg(f1*f2) AS g12, avg(f2*f2) AS g22, avg(f0*label) AS b0, avg(f1*label) AS b1,
             avg(f2*label) AS b2 FROM p),
gd(t, w0, w1, w2, done) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, false
  UNION ALL
  SELECT t + 1, n0, n1, n2,
         t + 1 >= 2 AND sqrt((n0-w0)*(n0-w0) + (n1-w1)*(n1-w1) + (n2-w2)*(n2-w2))
                        < {tol} * greatest(sqrt(n0*n0 + n1*n1 + n2*n2), 1.0)
  FROM (SELECT gd.t, gd.w0, gd.w1, gd.w2,
               gd.w0 - ({step} / sqrt(gd.t + 1)) * (g00*gd.w0 + g01*gd.w1 + g02*gd.w2 - b0) AS n0,
               gd.w1 - ({step} / sqrt(gd.t + 1)) * (g01*gd.w0 + g11*gd.w1 + g12*gd.w2 - b1) AS n1,
               gd.w2 - ({step} / sqrt(gd.t + 1)) * (g02*gd.w0 + g12*gd.w1 + g22*gd.w2 - b2) AS n2
        FROM gd, m WHERE NOT gd.done AND gd.t < {iterations})
)"""


def _final_weights(points: str, iterations: int, step: float, tol: float) -> str:
    return (
        _gradient_descent(points, iterations, step, tol)
        + """
, last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)
SELECT 0::INTEGER AS feature_index, w0 AS weight, t::INTEGER AS iterations_run FROM last
UNION ALL SELECT 1, w1, t FROM last
UNION ALL SELECT 2, w2, t FROM last
"""
    )


DIVERGING_LINEAR_WEIGHTS_SQL = _final_weights(_TRAIN_POINTS, 5, 1.0, 0.001)
STABLE_LINEAR_WEIGHTS_SQL = _final_weights(_TRAIN_POINTS, 100, 0.005, 0.001)

LINEAR_LOSS_TRACE_SQL = (
    _gradient_descent(_TRAIN_POINTS, 5, 1.0, 0.001)
    + """
SELECT gd.t::INTEGER AS iteration, avg(power(gd.w0*p.f0 + gd.w1*p.f1 + gd.w2*p.f2 - p.label, 2)) AS training_mse,
       sqrt(gd.w0*gd.w0 + gd.w1*gd.w1 + gd.w2*gd.w2) AS weight_norm
FROM gd, p GROUP BY gd.t, gd.w0, gd.w1, gd.w2
"""
)

DIVERGING_HOLDOUT_PREDICTIONS_SQL = (
    _gradient_descent(_TRAIN_POINTS, 5, 1.0, 0.001)
    + f""",
last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)
SELECT h.line_id, h.label, last.w0*h.f0 + last.w1*h.f1 + last.w2*h.f2 AS prediction
FROM ({_HOLDOUT_POINTS}) h, last
"""
)

STABLE_TRAINING_ERROR_SQL = (
    _gradient_descent(_TRAIN_POINTS, 100, 0.005, 0.001)
    + """,
last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)
SELECT count(*) AS n_rows, avg(power(last.w0*p.f0 + last.w1*p.f1 + last.w2*p.f2 - p.label, 2)) AS training_mse
FROM p, last
"""
)

def _wide_descent(points: str, d: int, iterations: int, step: float, tol: float) -> str:
    """The recurrence for d features x0..x{d-1} as a recursive CTE ``gd(t, w0.., done)``."""
    rng = range(d)
    moments = ", ".join(
        [f"avg(x{i}*x{j}) AS g{i}_{j}" for i in rng for j in rng if i <= j] + [f"avg(x{i}*label) AS b{i}" for i in rng]
    )

    def g(i: int, j: int) -> str:
        return f"g{min(i, j)}_{max(i, j)}"

    news = ",\n               ".join(
        f"gd.w{i} - ({step} / sqrt(gd.t + 1)) * ({' + '.join(f'{g(i, j)}*gd.w{j}' for j in rng)} - b{i}) AS n{i}"
        for i in rng
    )
    diff = " + ".join(f"(n{i}-w{i})*(n{i}-w{i})" for i in rng)
    norm = " + ".join(f"n{i}*n{i}" for i in rng)
    ws = ", ".join(f"w{i}" for i in rng)
    zeros = ", ".join("0.0::DOUBLE" for _ in rng)
    ns = ", ".join(f"n{i}" for i in rng)
    old = ", ".join(f"gd.w{i}" for i in rng)
    return f"""
WITH RECURSIVE p AS ({points}),
m AS (SELECT {moments} FROM p),
gd(t, {ws}, done) AS (
  SELECT 0, {zeros}, false
  UNION ALL
  SELECT t + 1, {ns}, t + 1 >= 2 AND sqrt({diff}) < {tol} * greatest(sqrt({norm}), 1.0)
  FROM (SELECT gd.t, {old},
               {news}
        FROM gd, m WHERE NOT gd.done AND gd.t < {iterations})
)"""


# Eight-feature labelled vectors read with the last feature zeroed.
_VECTOR_POINTS_8 = (
    "SELECT line_id, label, "
    + ", ".join(f"features[{i + 1}] AS x{i}" for i in range(8))
    + f" FROM ({_vector_classified(True)}) WHERE reason IS NULL AND width = 8"
)

VECTOR_WEIGHTS_SQL = (
    _wide_descent(_VECTOR_POINTS_8, 8, 100, 1e-8, 0.001)
    + ", last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)\n"
    + "\nUNION ALL ".join(f"SELECT {i}::INTEGER AS feature_index, w{i} AS weight, t::INTEGER AS iterations_run FROM last" for i in range(8))
    + "\n"
)

VECTOR_TRAINING_ERROR_SQL = (
    _wide_descent(_VECTOR_POINTS_8, 8, 100, 1e-8, 0.001)
    + ", last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)\n"
    + "SELECT count(*) AS n_rows, any_value(last.t)::INTEGER AS iterations_run, avg(power("
    + " + ".join(f"last.w{i}*p.x{i}" for i in range(8))
    + " - p.label, 2)) AS training_mse FROM p, last\n"
)


# Exact least squares: G w = b solved by Cramer's rule on the 3x3 moments.
EXACT_LEAST_SQUARES_SQL = f"""
WITH p AS ({_TRAIN_POINTS}),
m AS (SELECT avg(f0*f0) AS a, avg(f0*f1) AS b, avg(f0*f2) AS c, avg(f1*f1) AS d, avg(f1*f2) AS e,
             avg(f2*f2) AS f, avg(f0*label) AS y0, avg(f1*label) AS y1, avg(f2*label) AS y2 FROM p),
det AS (SELECT *, a*(d*f - e*e) - b*(b*f - e*c) + c*(b*e - d*c) AS dt FROM m),
w AS (SELECT (y0*(d*f - e*e) - b*(y1*f - e*y2) + c*(y1*e - d*y2)) / dt AS w0,
             (a*(y1*f - e*y2) - y0*(b*f - e*c) + c*(b*y2 - y1*c)) / dt AS w1,
             (a*(d*y2 - y1*e) - b*(b*y2 - y1*c) + y0*(b*e - d*c)) / dt AS w2 FROM det),
err AS (SELECT avg(power(w.w0*p.f0 + w.w1*p.f1 + w.w2*p.f2 - p.label, 2)) AS training_mse FROM p, w)
SELECT 0::INTEGER AS feature_index, w0 AS weight, training_mse FROM w, err
UNION ALL SELECT 1, w1, training_mse FROM w, err
UNION ALL SELECT 2, w2, training_mse FROM w, err
"""

_HOLDOUT_METRIC_AGGS = """count(*) AS n_test,
       avg((prediction - label) * (prediction - label)) AS mse,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       CASE WHEN var_pop(label) <> 0
            THEN 1 - avg((prediction - label) * (prediction - label)) / var_pop(label) END AS r2,
       avg(abs(prediction - label)) AS mae,
       var_pop(prediction) + power(avg(prediction) - avg(label), 2) AS explained_variance"""

DIVERGING_HOLDOUT_METRICS_SQL = (
    _gradient_descent(_TRAIN_POINTS, 5, 1.0, 0.001)
    + f""",
last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1),
scored AS (SELECT h.label, last.w0*h.f0 + last.w1*h.f1 + last.w2*h.f2 AS prediction
           FROM ({_HOLDOUT_POINTS}) h, last)
SELECT 'LR' AS model, (SELECT count(*) FROM p) AS n_train, {_HOLDOUT_METRIC_AGGS}
FROM scored
"""
)

# Every stored linear setting (unset values: 100 steps, step 1.0, tolerance
# 0.001) run through the recurrence side by side.
LINEAR_SETTING_DIVERGENCE_SQL = f"""
WITH RECURSIVE p AS ({_TRAIN_POINTS}),
m AS (SELECT avg(f0*f0) AS g00, avg(f0*f1) AS g01, avg(f0*f2) AS g02, avg(f1*f1) AS g11,
             avg(f1*f2) AS g12, avg(f2*f2) AS g22, avg(f0*label) AS b0, avg(f1*label) AS b1,
             avg(f2*label) AS b2, avg(label*label) AS yy FROM p),
s AS (SELECT spec_id, coalesce(iterations, 100) AS iters, coalesce(step_size, 1.0)::DOUBLE AS step,
             coalesce(tol, 0.001)::DOUBLE AS tol
      FROM model_specs WHERE algorithm = 'linear_sgd'),
gd(spec_id, t, w0, w1, w2, done) AS (
  SELECT spec_id, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, false FROM s
  UNION ALL
  SELECT spec_id, t + 1, n0, n1, n2,
         t + 1 >= 2 AND sqrt((n0-w0)*(n0-w0) + (n1-w1)*(n1-w1) + (n2-w2)*(n2-w2))
                        < tol * greatest(sqrt(n0*n0 + n1*n1 + n2*n2), 1.0)
  FROM (SELECT gd.spec_id, gd.t, gd.w0, gd.w1, gd.w2, s.tol,
               gd.w0 - (s.step / sqrt(gd.t + 1)) * (g00*gd.w0 + g01*gd.w1 + g02*gd.w2 - b0) AS n0,
               gd.w1 - (s.step / sqrt(gd.t + 1)) * (g01*gd.w0 + g11*gd.w1 + g12*gd.w2 - b1) AS n1,
               gd.w2 - (s.step / sqrt(gd.t + 1)) * (g02*gd.w0 + g12*gd.w1 + g22*gd.w2 - b2) AS n2
        FROM gd JOIN s USING (spec_id), m WHERE NOT gd.done AND gd.t < s.iters)
),
last AS (SELECT spec_id, arg_max(w0, t) AS w0, arg_max(w1, t) AS w1, arg_max(w2, t) AS w2,
                max(t)::INTEGER AS iterations_run FROM gd GROUP BY spec_id),
ends AS (SELECT last.spec_id, any_value(last.iterations_run) AS iterations_run,
                avg(power(last.w0*p.f0 + last.w1*p.f1 + last.w2*p.f2 - p.label, 2)) AS end_mse
         FROM last, p GROUP BY last.spec_id)
SELECT spec_id, iterations_run, (SELECT yy FROM m) AS start_mse, end_mse, end_mse > (SELECT yy FROM m) AS diverged
FROM ends
"""

# ----------------------------------------------------------------------------
# Isotonic fits straight from the definition:
#   fitted_i = max_{j<=i} min_{k>=i} mean(j..k)   (non-decreasing)
#   fitted_i = min_{j<=i} max_{k>=i} mean(j..k)   (non-increasing)
# over the distinct feature values, with pooled means from cumulative sums.
# Quadratic in the number of distinct values: a test oracle for small tables.
# ----------------------------------------------------------------------------


def _isotonic_fit_sql(points: str, feature: str, increasing: bool) -> str:
    inner, outer = ("min", "max") if increasing else ("max", "min")
    return f"""
WITH p AS ({points}),
v AS (SELECT {feature} AS v, count(*) AS c, sum(label) AS s FROM p GROUP BY {feature}),
o AS (SELECT v, c, s, row_number() OVER (ORDER BY v) AS i,
             sum(c) OVER (ORDER BY v) AS cw, sum(s) OVER (ORDER BY v) AS cs FROM v),
pairs AS (SELECT a.i AS j, b.i AS k, (b.cs - a.cs + a.s) / (b.cw - a.cw + a.c)::DOUBLE AS mean
          FROM o a JOIN o b ON b.i >= a.i),
u AS (SELECT j, k AS i, {inner}(mean) OVER (PARTITION BY j ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS u
      FROM pairs),
f AS (SELECT i, {outer}(u) AS fitted FROM u GROUP BY i)
SELECT o.v AS feature, o.c AS n_rows, o.s / o.c AS label_mean, f.fitted FROM o JOIN f USING (i)"""


def _isotonic_scores_sql(fit: str, queries: str) -> str:
    """Interpolate a fitted table at ``queries.x``; constant beyond both ends."""
    return f"""
WITH fit AS ({fit}), q AS ({queries}),
lo AS (SELECT q.*, fit.feature AS lo_x, fit.fitted AS lo_f FROM q ASOF LEFT JOIN fit ON q.x >= fit.feature),
both_ AS (SELECT lo.*, fit.feature AS hi_x, fit.fitted AS hi_f FROM lo ASOF LEFT JOIN fit ON lo.x <= fit.feature)
SELECT *, CASE WHEN lo_x IS NULL THEN hi_f
               WHEN hi_x IS NULL OR lo_x = x THEN lo_f
               ELSE lo_f + (hi_f - lo_f) * (x - lo_x) / (hi_x - lo_x) END AS prediction
FROM both_"""


_TRAIN_FIT_F0 = _isotonic_fit_sql(_TRAIN_POINTS, "f0", True)

ISOTONIC_FIT_SQL = _TRAIN_FIT_F0

ANTITONIC_FIT_SQL = _isotonic_fit_sql(_TRAIN_POINTS, "f1", False)

ISOTONIC_PREDICTIONS_SQL = (
    "SELECT line_id, label, x AS feature, prediction FROM ("
    + _isotonic_scores_sql(_TRAIN_FIT_F0, f"SELECT line_id, label, f0 AS x FROM ({_HOLDOUT_POINTS})")
    + ")"
)

ISOTONIC_ERROR_BY_PATH_SQL = (
    "SELECT path, count(*) AS n_test, avg((prediction - label) * (prediction - label)) AS mse,"
    " avg(abs(prediction - label)) AS mae FROM ("
    + _isotonic_scores_sql(_TRAIN_FIT_F0, f"SELECT path, label, f0 AS x FROM ({_HOLDOUT_POINTS})")
    + ") GROUP BY path"
)

ISOTONIC_HOLDOUT_METRICS_SQL = (
    f"SELECT 'IS' AS model, (SELECT count(*) FROM ({_TRAIN_POINTS})) AS n_train, {_HOLDOUT_METRIC_AGGS} FROM ("
    + _isotonic_scores_sql(_TRAIN_FIT_F0, f"SELECT label, f0 AS x FROM ({_HOLDOUT_POINTS})")
    + ")"
)

ISOTONIC_PER_FEATURE_SQL = "\nUNION ALL\n".join(
    f"SELECT {k}::INTEGER AS feature_index, count(*) AS n_test,"
    " avg((prediction - label) * (prediction - label)) AS mse,"
    " CASE WHEN var_pop(label) <> 0 THEN 1 - avg((prediction - label) * (prediction - label)) / var_pop(label) END AS r2"
    " FROM ("
    + _isotonic_scores_sql(
        _isotonic_fit_sql(_TRAIN_POINTS, f"f{k}", True), f"SELECT label, f{k} AS x FROM ({_HOLDOUT_POINTS})"
    )
    + ")"
    for k in range(3)
)

_TABLE_POINTS = """SELECT point_id, label, f0, f1, f2, is_test FROM movie_points
WHERE label IS NOT NULL AND NOT isnan(label) AND f0 IS NOT NULL AND NOT isnan(f0)
  AND f1 IS NOT NULL AND NOT isnan(f1) AND f2 IS NOT NULL AND NOT isnan(f2)"""

TABLE_ISOTONIC_HOLDOUT_METRICS_SQL = (
    f"SELECT 'IS' AS model, (SELECT count(*) FROM ({_TABLE_POINTS}) WHERE is_test = false) AS n_train,"
    f" {_HOLDOUT_METRIC_AGGS} FROM ("
    + _isotonic_scores_sql(
        _isotonic_fit_sql(f"SELECT * FROM ({_TABLE_POINTS}) WHERE is_test = false", "f0", True),
        f"SELECT label, f0 AS x FROM ({_TABLE_POINTS}) WHERE is_test = true",
    )
    + ")"
)

VECTOR_POINTS_WITH_LOAD_TIME_SQL = f"""
SELECT line_id, path, line_no, label, features, width, loaded_at
FROM ({_vector_classified(False)}) WHERE reason IS NULL
"""

STABLE_HOLDOUT_SCORES_SQL = (
    _gradient_descent(_TRAIN_POINTS, 100, 0.005, 0.001)
    + f""",
last AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)
SELECT h.line_id, h.loaded_at, h.label, last.w0*h.f0 + last.w1*h.f1 + last.w2*h.f2 AS prediction
FROM ({_HOLDOUT_POINTS}) h, last
"""
)

_DISTINCT_CLASSIFIED_TRAIN = _classified("(" + _DISTINCT_TRAIN + ")")

HOURLY_LOAD_COUNTS_SQL = f"""
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid, count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid
FROM ({_DISTINCT_CLASSIFIED_TRAIN}) GROUP BY 1
"""

CRAWL_LATENESS_SQL = f"""
SELECT CAST(crawled_at AS DATE) AS crawl_date, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch(loaded_at) - epoch(crawled_at) > 86400) AS n_late,
       max((epoch(loaded_at) - epoch(crawled_at)) / 3600.0) AS max_delay_hours
FROM ({_DISTINCT_TRAIN}) WHERE crawled_at IS NOT NULL GROUP BY 1
"""

# ----------------------------------------------------------------------------
# Model-run logs
# ----------------------------------------------------------------------------

_TRIMMED_LOGS = f"SELECT *, trim(value, {_WS}) AS s FROM run_logs"
_PRED_PATTERN = f"'prediction: ({_NUM}) ' || chr(9) || ' actual rating: ({_NUM})'"
_PAIRS = f"""
    SELECT log_line_id, run_id, line_no, path, split_part(path, '/', 2) AS tag, p AS prediction, y AS label
    FROM (SELECT *, TRY_CAST(regexp_extract(s, {_PRED_PATTERN}, 1) AS DOUBLE) AS p,
                    TRY_CAST(regexp_extract(s, {_PRED_PATTERN}, 2) AS DOUBLE) AS y
          FROM ({_TRIMMED_LOGS}) WHERE regexp_full_match(s, {_PRED_PATTERN}))
    WHERE isfinite(p) AND isfinite(y)"""

_METRIC_PATTERN = (
    f"'(LR|DT|GBDT|IS|RFM) (MSE|RMSE|R Squared|MAE|Explained Variance) = ({_NUM}|NaN)'"
)
_METRIC_LINES = f"""
    SELECT log_line_id, run_id, regexp_extract(s, {_METRIC_PATTERN}, 1) AS tag,
      CASE regexp_extract(s, {_METRIC_PATTERN}, 2)
        WHEN 'MSE' THEN 'mse' WHEN 'RMSE' THEN 'rmse' WHEN 'R Squared' THEN 'r2'
        WHEN 'MAE' THEN 'mae' ELSE 'explained_variance' END AS metric,
      CASE WHEN regexp_extract(s, {_METRIC_PATTERN}, 3) = 'NaN' THEN 'NaN'::DOUBLE
           ELSE TRY_CAST(regexp_extract(s, {_METRIC_PATTERN}, 3) AS DOUBLE) END AS value
    FROM ({_TRIMMED_LOGS}) WHERE regexp_full_match(s, {_METRIC_PATTERN})"""

LOG_PAIRS_SQL = f"SELECT log_line_id, run_id, line_no, prediction, label FROM ({_PAIRS})"

LOG_METRIC_VALUES_SQL = f"SELECT * FROM ({_METRIC_LINES}) WHERE isnan(value) OR isfinite(value)"

_METRIC_AGGS = """count(*) AS n,
       avg((prediction - label) * (prediction - label)) AS mse,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       CASE WHEN var_pop(label) <> 0
            THEN 1 - avg((prediction - label) * (prediction - label)) / var_pop(label) END AS r2,
       avg(abs(prediction - label)) AS mae,
       var_pop(prediction) + power(avg(prediction) - avg(label), 2) AS explained_variance"""

RUN_METRICS_SQL = f"""
SELECT run_id, any_value(tag) AS tag, {_METRIC_AGGS} FROM ({_PAIRS}) GROUP BY run_id
"""


def _one_run_metric(name: str) -> str:
    return f"SELECT run_id, n, {name} FROM ({RUN_METRICS_SQL})"


TAG_METRICS_SQL = f"""
SELECT tag, count(DISTINCT run_id) AS n_runs, {_METRIC_AGGS} FROM ({_PAIRS}) GROUP BY tag
"""

RATING_BAND_RESIDUALS_SQL = f"""
SELECT tag, floor(label)::INTEGER AS band, count(*) AS n, avg(prediction - label) AS mean_residual,
       avg(abs(prediction - label)) AS mae
FROM ({_PAIRS}) GROUP BY tag, floor(label)::INTEGER
"""

WORST_PREDICTIONS_SQL = f"""
SELECT run_id, rank::INTEGER AS rank, log_line_id, line_no, prediction, label, abs_error FROM (
  SELECT *, abs(prediction - label) AS abs_error,
         row_number() OVER (PARTITION BY run_id ORDER BY abs(prediction - label) DESC, log_line_id) AS rank
  FROM ({_PAIRS})) WHERE rank <= 10
"""

RUN_LINE_PROFILE_SQL = f"""
WITH pairs AS ({_PAIRS}), metrics AS ({LOG_METRIC_VALUES_SQL})
SELECT r.run_id, max(r.spec_id) AS spec_id, count(*) AS n_lines,
       count(*) FILTER (WHERE m.log_line_id IS NOT NULL) AS n_metric_lines,
       count(*) FILTER (WHERE p.log_line_id IS NOT NULL) AS n_prediction_lines,
       count(*) FILTER (WHERE m.log_line_id IS NULL AND p.log_line_id IS NULL) AS n_other_lines,
       min(r.written_at) AS first_written_at, max(r.written_at) AS last_written_at
FROM run_logs r LEFT JOIN pairs p USING (log_line_id) LEFT JOIN metrics m USING (log_line_id)
GROUP BY r.run_id
"""

PRINTED_VS_RECOMPUTED_SQL = f"""
WITH printed AS ({LOG_METRIC_VALUES_SQL}),
rec AS (UNPIVOT ({RUN_METRICS_SQL}) ON mse, rmse, r2, mae, explained_variance
        INTO NAME metric VALUE recomputed)
SELECT p.log_line_id, p.run_id, p.metric, p.value AS printed, rec.recomputed,
       CASE WHEN NOT isnan(p.value) AND rec.recomputed IS NOT NULL AND NOT isnan(rec.recomputed)
            THEN abs(p.value - rec.recomputed) END AS abs_diff,
       coalesce(abs(p.value - rec.recomputed) <= 0.0000005 * greatest(1.0, abs(rec.recomputed))
                AND NOT isnan(p.value), false) AS agrees
FROM printed p LEFT JOIN rec ON p.run_id = rec.run_id AND p.metric = rec.metric
"""

RESOLVED_SPECS_SQL = """
SELECT spec_id, tag, algorithm,
  CASE algorithm WHEN 'linear_sgd' THEN coalesce(iterations, 100)
                 WHEN 'boosted_trees' THEN coalesce(iterations, 10) END::INTEGER AS iterations,
  CASE WHEN algorithm = 'linear_sgd' THEN coalesce(step_size, 1.0) END::DOUBLE AS step_size,
  CASE WHEN algorithm = 'linear_sgd' THEN coalesce(tol, 0.001) END::DOUBLE AS tol,
  CASE WHEN algorithm IN ('decision_tree', 'boosted_trees', 'random_forest')
       THEN coalesce(max_depth, 5) END::INTEGER AS max_depth,
  CASE WHEN algorithm IN ('decision_tree', 'boosted_trees', 'random_forest')
       THEN coalesce(max_bins, 32) END::INTEGER AS max_bins,
  CASE WHEN algorithm = 'random_forest' THEN coalesce(num_trees, 20) END::INTEGER AS num_trees,
  CASE WHEN algorithm = 'boosted_trees' THEN coalesce(learning_rate, 0.1) END::DOUBLE AS learning_rate,
  CASE WHEN algorithm = 'isotonic' THEN coalesce(increasing, true) END AS increasing,
  CASE WHEN algorithm = 'isotonic' THEN coalesce(feature_index, 0) END::INTEGER AS feature_index,
  CASE WHEN algorithm = 'linear_sgd' THEN coalesce(zero_last, false) END AS zero_last,
  CASE WHEN algorithm IN ('decision_tree', 'boosted_trees', 'random_forest')
       THEN coalesce(seed, 42) END::BIGINT AS seed
FROM model_specs
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "ingest_rating_lines_stream": TYPED_TRAIN_POINTS_SQL,
        "fit_linear_gd": DIVERGING_LINEAR_WEIGHTS_SQL,
        "fit_linear_gd_stable": STABLE_LINEAR_WEIGHTS_SQL,
        "linear_gd_loss_trace": LINEAR_LOSS_TRACE_SQL,
        "predict_linear": DIVERGING_HOLDOUT_PREDICTIONS_SQL,
        "training_mse_linear": STABLE_TRAINING_ERROR_SQL,
        "fit_least_squares_exact": EXACT_LEAST_SQUARES_SQL,
        "holdout_linear_sgd": DIVERGING_HOLDOUT_METRICS_SQL,
        "linear_divergence_check": LINEAR_SETTING_DIVERGENCE_SQL,
        "fit_linear_gd_vectors": VECTOR_WEIGHTS_SQL,
        "stream_score_holdout_linear": STABLE_HOLDOUT_SCORES_SQL,
        "stream_hourly_load_counts": HOURLY_LOAD_COUNTS_SQL,
        "stream_crawl_lateness": CRAWL_LATENESS_SQL,
        "fit_isotonic": ISOTONIC_FIT_SQL,
        "fit_isotonic_decreasing": ANTITONIC_FIT_SQL,
        "predict_isotonic": ISOTONIC_PREDICTIONS_SQL,
        "holdout_error_by_path": ISOTONIC_ERROR_BY_PATH_SQL,
        "holdout_isotonic": ISOTONIC_HOLDOUT_METRICS_SQL,
        "isotonic_by_feature": ISOTONIC_PER_FEATURE_SQL,
        "holdout_isotonic_from_table": TABLE_ISOTONIC_HOLDOUT_METRICS_SQL,
        "training_error_linear_vectors": VECTOR_TRAINING_ERROR_SQL,
        "parse_log_predictions": LOG_PAIRS_SQL,
        "parse_log_metrics": LOG_METRIC_VALUES_SQL,
        "mse_by_run": _one_run_metric("mse"),
        "rmse_by_run": _one_run_metric("rmse"),
        "r2_by_run": _one_run_metric("r2"),
        "mae_by_run": _one_run_metric("mae"),
        "explained_variance_by_run": _one_run_metric("explained_variance"),
        "regression_metrics_by_run": RUN_METRICS_SQL,
        "metrics_by_model_tag": TAG_METRICS_SQL,
        "stream_running_metrics_by_tag": TAG_METRICS_SQL,
        "residual_by_rating_band": RATING_BAND_RESIDUALS_SQL,
        "top_errors_by_run": WORST_PREDICTIONS_SQL,
        "log_run_summary": RUN_LINE_PROFILE_SQL,
        "log_metric_recheck": PRINTED_VS_RECOMPUTED_SQL,
        "crawl_month_drift": MONTHLY_DISTRIBUTION_GAPS_SQL,
        "resolve_model_specs": RESOLVED_SPECS_SQL,
    }
