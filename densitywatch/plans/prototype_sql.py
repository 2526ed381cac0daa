"""SQL statements (DuckDB dialect) of what the prototype-row jobs return, written the naive way.

Hold-out counts are 20% of each class for cross-validation and 20% for test;
rows are ranked per class in MD5 order of '42:' || row_id.
"""

_FEATURES = [
    "step",
    "amount",
    "name_orig",
    "old_balance_orig",
    "new_balance_orig",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
]

LOAD_NUMERIC_ROWS = "SELECT * FROM proto_rows WHERE is_fraud IN (0, 1) AND " + " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan({f}) AND {f} >= 0" for f in _FEATURES
)

_SPLIT = (
    "WITH valid AS ("
    + LOAD_NUMERIC_ROWS
    + """), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS r,
    floor(0.2e0 * count(*) OVER (PARTITION BY is_fraud)) AS c
  FROM valid
), split AS (
  SELECT *, CASE WHEN r <= c THEN 'cross' WHEN r <= 2 * c THEN 'test' ELSE 'train' END AS split FROM ranked
)"""
)

SPLIT_BY_COUNT = _SPLIT + " SELECT row_id, is_fraud, split FROM split"

_MODEL_COLS = ",\n    ".join(f"avg({f}) AS m_{f}, var_pop({f}) AS v_{f}" for f in _FEATURES)
_MAXVAR = "greatest(" + ", ".join(f"v_{f}" for f in _FEATURES) + ")"
_TERMS = "\n      + ".join(
    f"CASE WHEN v_{f} <= tol THEN 0 ELSE ln(v_{f}) + ({f} - m_{f}) * ({f} - m_{f}) / v_{f} END" for f in _FEATURES
)

DETECT_DENSITY = (
    _SPLIT
    + f""", model AS (
  SELECT {_MODEL_COLS} FROM split WHERE split = 'train'
), flags AS (SELECT *, {_MAXVAR} * 8 * pow(2, -52) AS tol FROM model
), scored AS (
  SELECT s.row_id, s.split, s.is_fraud,
    exp(-0.5e0 * (8 * ln(2 * pi())
      + {_TERMS})) AS density
  FROM split s, flags
), rng AS (
  SELECT min(density) AS lo, max(density) AS hi, count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM scored WHERE split = 'cross'
), grid AS (
  SELECT CAST(i AS INTEGER) AS i, lo + i * ((hi - lo) / 1000) AS epsilon
  FROM rng, range(0, CASE WHEN (SELECT hi = lo FROM rng) THEN 1 ELSE 1001 END) t(i)
), curve AS (
  SELECT g.i, g.epsilon,
    count(*) FILTER (WHERE c.is_fraud = 1 AND c.density <= g.epsilon) AS tp,
    count(*) FILTER (WHERE c.is_fraud = 0 AND c.density <= g.epsilon) AS fp,
    count(*) FILTER (WHERE c.is_fraud = 1 AND c.density > g.epsilon) AS fn
  FROM grid g, (SELECT * FROM scored WHERE split = 'cross') c
  GROUP BY g.i, g.epsilon
), pick AS (
  SELECT i, epsilon, CASE WHEN tp = 0 THEN 0.0e0 ELSE 2.0e0 * tp / (2.0e0 * tp + fp + fn) END AS f1
  FROM curve ORDER BY f1 DESC, i ASC LIMIT 1
), best AS (
  SELECT CASE WHEN frauds > 0 THEN i END AS best_i,
    CASE WHEN frauds > 0 THEN epsilon ELSE 0.0e0 END AS epsilon,
    CASE WHEN frauds > 0 THEN f1 ELSE 0.0e0 END AS cross_f1
  FROM pick, rng
), outcomes AS (
  SELECT s.*, s.density < b.epsilon AS flagged,
    CASE WHEN s.split = 'train' AND s.is_fraud = 1 THEN 'train_fraud'
         WHEN s.split = 'train' THEN 'regular'
         WHEN s.is_fraud = 0 AND s.density < b.epsilon THEN 'false_alarm'
         WHEN s.is_fraud = 1 AND NOT s.density < b.epsilon THEN 'missed'
         WHEN s.is_fraud = 0 THEN 'regular'
         ELSE 'found' END AS outcome
  FROM scored s, best b
)
SELECT b.best_i, b.epsilon, b.cross_f1,
  count(*) FILTER (WHERE outcome = 'false_alarm') AS false_alarms,
  count(*) FILTER (WHERE outcome = 'missed') AS missed,
  count(*) FILTER (WHERE outcome = 'regular') AS regular,
  count(*) FILTER (WHERE outcome = 'found') AS found,
  count(*) FILTER (WHERE outcome IN ('false_alarm', 'found', 'missed', 'regular')) - count(*) AS diff,
  count(*) FILTER (WHERE split = 'train' AND flagged) AS train_below
FROM outcomes, best b
GROUP BY b.best_i, b.epsilon, b.cross_f1
"""
)
