-- Reconciliation matching columns by name alone, each column's class guessed
-- from its name; numeric text is read as a number after trimming white space.
WITH pairs AS (
  SELECT CASE WHEN s.cust_mkt_cd = 'US' THEN 'US' ELSE 'INTL' END AS mkt,
         s.cust_ref_id AS s_cust_ref_id, t.cust_ref_id AS t_cust_ref_id,
         s.bal_amt AS s_bal_amt, t.bal_amt AS t_bal_amt,
         s.txn_cnt AS s_txn_cnt, t.txn_cnt AS t_txn_cnt,
         s.risk_score AS s_risk_score, t.risk_score AS t_risk_score,
         s.paid_flag AS s_paid_flag, t.paid_flag AS t_paid_flag,
         s.interest_rate AS s_interest_rate, t.interest_rate AS t_interest_rate,
         s.branch_no AS s_branch_no, t.branch_no AS t_branch_no,
         s.acct_status AS s_acct_status, t.acct_status AS t_acct_status,
         s.tier_cd AS s_tier_cd, t.tier_cd AS t_tier_cd,
         s.open_dt AS s_open_dt, t.open_dt AS t_open_dt,
         s.credit_lmt AS s_credit_lmt, t.credit_lmt AS t_credit_lmt,
         s.pref_val AS s_pref_val, t.pref_val AS t_pref_val,
         s.last_upd_ts AS s_last_upd_ts, t.last_upd_ts AS t_last_upd_ts
  FROM cust_profile_src s JOIN cust_profile_trg t ON s.cust_ref_id = t.cust_ref_id
)
  SELECT 'cust_ref_id' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_cust_ref_id) AS src_count, COUNT(t_cust_ref_id) AS trg_count,
         CAST(SUM(CASE WHEN CAST(s_cust_ref_id AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CAST(t_cust_ref_id AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_cust_ref_id AS DOUBLE)) AS src_mean, AVG(CAST(t_cust_ref_id AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'bal_amt' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_bal_amt) AS src_count, COUNT(t_bal_amt) AS trg_count,
         CAST(SUM(CASE WHEN CAST(s_bal_amt AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CAST(t_bal_amt AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_bal_amt AS DOUBLE)) AS src_mean, AVG(CAST(t_bal_amt AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'txn_cnt' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_txn_cnt) AS src_count, COUNT(t_txn_cnt) AS trg_count,
         CAST(SUM(CASE WHEN CAST(s_txn_cnt AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CASE WHEN regexp_full_match(regexp_replace(t_txn_cnt, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(t_txn_cnt, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_txn_cnt AS DOUBLE)) AS src_mean, AVG(CASE WHEN regexp_full_match(regexp_replace(t_txn_cnt, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(t_txn_cnt, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'risk_score' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_risk_score) AS src_count, COUNT(t_risk_score) AS trg_count,
         CAST(SUM(CASE WHEN CAST(s_risk_score AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CAST(t_risk_score AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_risk_score AS DOUBLE)) AS src_mean, AVG(CAST(t_risk_score AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'paid_flag' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_paid_flag) AS src_count, COUNT(t_paid_flag) AS trg_count,
         CAST(SUM(CASE WHEN CAST(s_paid_flag AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CAST(t_paid_flag AS DOUBLE) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_paid_flag AS DOUBLE)) AS src_mean, AVG(CAST(t_paid_flag AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'interest_rate' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_interest_rate) AS src_count, COUNT(t_interest_rate) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'branch_no' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_branch_no) AS src_count, COUNT(t_branch_no) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'acct_status' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_acct_status) AS src_count, COUNT(t_acct_status) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'tier_cd' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_tier_cd) AS src_count, COUNT(t_tier_cd) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'open_dt' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_open_dt) AS src_count, COUNT(t_open_dt) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'credit_lmt' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_credit_lmt) AS src_count, COUNT(t_credit_lmt) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'pref_val' AS variable, 'NUMERIC' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_pref_val) AS src_count, COUNT(t_pref_val) AS trg_count,
         CAST(SUM(CASE WHEN CASE WHEN regexp_full_match(regexp_replace(s_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN CASE WHEN regexp_full_match(regexp_replace(t_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(t_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CASE WHEN regexp_full_match(regexp_replace(s_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS src_mean, AVG(CASE WHEN regexp_full_match(regexp_replace(t_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(t_pref_val, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS trg_mean
  FROM pairs GROUP BY mkt
UNION ALL
  SELECT 'last_upd_ts' AS variable, 'CATEGORICAL' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_last_upd_ts) AS src_count, COUNT(t_last_upd_ts) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
