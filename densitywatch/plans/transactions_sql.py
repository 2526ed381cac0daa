"""SQL statements (DuckDB dialect) of what the transaction jobs return, written the naive way.

Each constant states what a job returns over views named after the tables
(``transfers``, ...). They rank whole classes with one window and compare
every cross row with every candidate threshold, which is simple to read and
independent of the Spark plans they check. Tests compare the jobs with them.
"""

CLEAN_TRANSFERS = """
WITH typed AS (
  SELECT * REPLACE (upper(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) AS txn_type) FROM transfers
)
SELECT DISTINCT * FROM typed
WHERE txn_type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
  AND is_fraud IN (0, 1)
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount >= 0
  AND old_balance_orig IS NOT NULL AND NOT isnan(old_balance_orig) AND old_balance_orig >= 0
  AND new_balance_orig IS NOT NULL AND NOT isnan(new_balance_orig) AND new_balance_orig >= 0
  AND old_balance_dest IS NOT NULL AND NOT isnan(old_balance_dest) AND old_balance_dest >= 0
  AND new_balance_dest IS NOT NULL AND NOT isnan(new_balance_dest) AND new_balance_dest >= 0
  AND regexp_full_match(name_orig, '[CM][0-9]+')
  AND regexp_full_match(name_dest, '[CM][0-9]+')
"""

VALIDATE_TRANSFERS = """
WITH r AS (
  SELECT txn_id,
    CASE
      WHEN upper(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) IS NULL
        OR upper(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g'))
           NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN') THEN 'type'
      WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'label'
      WHEN amount IS NULL OR isnan(amount) OR old_balance_orig IS NULL OR isnan(old_balance_orig)
        OR new_balance_orig IS NULL OR isnan(new_balance_orig) OR old_balance_dest IS NULL
        OR isnan(old_balance_dest) OR new_balance_dest IS NULL OR isnan(new_balance_dest) THEN 'missing'
      WHEN amount < 0 OR old_balance_orig < 0 OR new_balance_orig < 0 OR old_balance_dest < 0
        OR new_balance_dest < 0 THEN 'negative'
      WHEN name_orig IS NULL OR name_dest IS NULL OR NOT regexp_full_match(name_orig, '[CM][0-9]+')
        OR NOT regexp_full_match(name_dest, '[CM][0-9]+') THEN 'account'
    END AS reason
  FROM transfers
)
SELECT DISTINCT txn_id, reason FROM r WHERE reason IS NOT NULL
"""

# The default cash-out split: rank per class in MD5 order of '42:' || txn_id.
_SPLIT = (
    """
WITH clean AS ("""
    + CLEAN_TRANSFERS
    + """), co AS (
  SELECT * FROM clean WHERE txn_type = 'CASH_OUT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42:' || CAST(txn_id AS VARCHAR)), txn_id) AS r,
         count(*) OVER (PARTITION BY is_fraud) AS n
  FROM co
), split AS (
  SELECT *,
    CASE WHEN r <= floor(CASE WHEN is_fraud = 1 THEN 0.0e0 ELSE 0.6e0 END * n) THEN 'train'
         WHEN r <= floor(CASE WHEN is_fraud = 1 THEN 0.0e0 ELSE 0.6e0 END * n)
                 + floor(CASE WHEN is_fraud = 1 THEN 0.7e0 ELSE 0.2e0 END * n) THEN 'cross'
         ELSE 'test' END AS split,
    pow(step, 0.5e0) AS f_step, pow(old_balance_orig, 0.1e0) AS f_obo, pow(new_balance_orig, 0.08e0) AS f_nbo
  FROM ranked
)"""
)

SPLIT_BY_FRACTION = _SPLIT + "SELECT txn_id, is_fraud, split FROM split"

_SCORED = (
    _SPLIT
    + """, model AS (
  SELECT count(*) AS n,
    avg(f_step) AS m1, CASE WHEN count(*) = 1 THEN 0 ELSE var_samp(f_step) END AS v1,
    avg(f_obo) AS m2, CASE WHEN count(*) = 1 THEN 0 ELSE var_samp(f_obo) END AS v2,
    avg(f_nbo) AS m3, CASE WHEN count(*) = 1 THEN 0 ELSE var_samp(f_nbo) END AS v3
  FROM split WHERE split = 'train'
), flags AS (
  SELECT *, greatest(v1, v2, v3) * 3 * pow(2, -52) AS tol FROM model
), scored AS (
  SELECT s.txn_id, s.split, s.is_fraud,
    -0.5e0 * (3 * ln(2 * pi())
      + CASE WHEN v1 <= tol THEN 0 ELSE ln(v1) + (f_step - m1) * (f_step - m1) / v1 END
      + CASE WHEN v2 <= tol THEN 0 ELSE ln(v2) + (f_obo - m2) * (f_obo - m2) / v2 END
      + CASE WHEN v3 <= tol THEN 0 ELSE ln(v3) + (f_nbo - m3) * (f_nbo - m3) / v3 END) AS score
  FROM split s, flags
), rng AS (
  SELECT min(score) AS lo, max(score) AS hi FROM scored WHERE split = 'cross'
), grid AS (
  SELECT CAST(i AS INTEGER) AS i, lo + i * ((hi - lo) / 1000) AS epsilon
  FROM rng, range(0, CASE WHEN (SELECT hi = lo FROM rng) THEN 1 ELSE 1000 END) t(i)
), curve AS (
  SELECT g.i, g.epsilon,
    count(*) FILTER (WHERE c.is_fraud = 1 AND c.score <= g.epsilon) AS tp,
    count(*) FILTER (WHERE c.is_fraud = 0 AND c.score <= g.epsilon) AS fp,
    count(*) FILTER (WHERE c.is_fraud = 1 AND c.score > g.epsilon) AS fn
  FROM grid g, (SELECT * FROM scored WHERE split = 'cross') c
  GROUP BY g.i, g.epsilon
), f1s AS (
  SELECT *, CASE WHEN tp = 0 THEN 0.0e0 ELSE 2.0e0 * tp / (2.0e0 * tp + fp + fn) END AS f1 FROM curve
), best AS (
  SELECT * FROM f1s ORDER BY f1 DESC, i DESC LIMIT 1
)"""
)

THRESHOLD_CURVE = (
    _SCORED
    + """
SELECT i, epsilon, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall, f1
FROM f1s
"""
)

BEST_THRESHOLD = _SCORED + "SELECT i AS best_i, epsilon, f1, tp, fp, fn FROM best"

DETECT_LOG_DENSITY = (
    _SCORED
    + """
SELECT s.split,
  count(*) AS rows,
  count(*) FILTER (WHERE is_fraud = 1) AS frauds,
  count(*) FILTER (WHERE is_fraud = 1 AND score < b.epsilon) AS found,
  count(*) FILTER (WHERE score < b.epsilon) AS flagged,
  count(*) FILTER (WHERE is_fraud = 1 AND score > b.epsilon) AS missed,
  count(*) FILTER (WHERE is_fraud = 1 AND score = b.epsilon) AS frauds_at_threshold,
  b.i AS best_i, b.epsilon, b.f1 AS cross_f1
FROM scored s, best b
GROUP BY s.split, b.i, b.epsilon, b.f1
"""
)

CLASS_COUNTS = (
    "WITH clean AS ("
    + CLEAN_TRANSFERS
    + """)
SELECT coalesce(txn_type, 'ALL') AS txn_type,
  count(*) FILTER (WHERE is_fraud = 0) AS normal,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud,
  count(*) AS rows
FROM clean GROUP BY ROLLUP (txn_type)
"""
)

SPLIT_SIZES = (
    _SPLIT
    + """, names AS (SELECT unnest(['train', 'cross', 'test']) AS split)
SELECT n.split,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 0) AS normal,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 1) AS fraud,
  count(s.txn_id) AS rows
FROM names n LEFT JOIN split s ON s.split = n.split
GROUP BY n.split
"""
)

FIT_GAUSSIAN_SAMPLE = (
    _SCORED
    + """
SELECT * FROM (VALUES ('step', 0), ('old_balance_orig', 4), ('new_balance_orig', 5)) f(feature, position)
JOIN (
  SELECT 'step' AS feature, n, m1 AS mean, v1 AS variance, v1 <= tol AS ignored FROM flags
  UNION ALL SELECT 'old_balance_orig', n, m2, v2, v2 <= tol FROM flags
  UNION ALL SELECT 'new_balance_orig', n, m3, v3, v3 <= tol FROM flags
) USING (feature)
"""
)

SCORE_LOG_DENSITY = _SCORED + "SELECT txn_id, split, is_fraud, score FROM scored WHERE split <> 'train'"

DETECTION_COUNTS = (
    _SCORED
    + """, names AS (SELECT unnest(['cross', 'test']) AS split)
SELECT n.split,
  count(s.txn_id) AS rows,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 1) AS frauds,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 1 AND s.score < b.epsilon) AS found,
  count(s.txn_id) FILTER (WHERE s.score < b.epsilon) AS flagged,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 1 AND s.score > b.epsilon) AS missed,
  count(s.txn_id) FILTER (WHERE s.is_fraud = 1 AND s.score = b.epsilon) AS frauds_at_threshold
FROM names n CROSS JOIN best b LEFT JOIN scored s ON s.split = n.split
GROUP BY n.split
"""
)

# Cash-outs ranked per class in MD5 order of '42:' || txn_id; the sample takes
# the first 20% of normal rows and 70% of frauds.
_SAMPLE = (
    """
WITH clean AS ("""
    + CLEAN_TRANSFERS
    + """), ranked AS (
  SELECT txn_id, is_fraud,
    row_number() OVER (PARTITION BY is_fraud ORDER BY md5('42:' || CAST(txn_id AS VARCHAR)), txn_id) AS r,
    count(*) OVER (PARTITION BY is_fraud) AS n,
    CAST(('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0e0 AS u,
    CASE WHEN is_fraud = 1 THEN 0.7e0 ELSE 0.2e0 END AS share
  FROM clean WHERE txn_type = 'CASH_OUT'
)"""
)

STRATIFIED_SAMPLE_EXACT = _SAMPLE + "SELECT txn_id, is_fraud FROM ranked WHERE r <= floor(share * n)"

SAMPLE_REMAINDER = _SAMPLE + "SELECT txn_id, is_fraud FROM ranked WHERE r > floor(share * n)"

STRATIFIED_SAMPLE_BERNOULLI = _SAMPLE + "SELECT txn_id, is_fraud FROM ranked WHERE u < floor(share * n) / n"

ENCODE_ACCOUNT_ID = (
    "WITH clean AS ("
    + CLEAN_TRANSFERS
    + """)
SELECT txn_id, CAST(translate(name_orig, 'CM', '12') AS DOUBLE) AS orig_code,
  CAST(translate(name_dest, 'CM', '12') AS DOUBLE) AS dest_code
FROM clean
"""
)

ENCODE_TRANSACTION_TYPE = """
SELECT DISTINCT txn_id,
  CASE upper(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g'))
    WHEN 'PAYMENT' THEN 1 WHEN 'TRANSFER' THEN 2 WHEN 'CASH_OUT' THEN 3
    WHEN 'DEBIT' THEN 4 WHEN 'CASH_IN' THEN 5 END AS type_code
FROM transfers
"""
