-- Column drift between cust_profile_src and cust_profile_trg, computed the
-- direct way: every matched pair of rows is joined, then each shared column is
-- counted per market bucket. Used by the tests as an independent check.
WITH pairs AS (
  SELECT CASE WHEN s.cust_mkt_cd = 'US' THEN 'US' ELSE 'INTL' END AS mkt,
         s.cust_ref_id AS s_cust_ref_id, t.cust_ref_id AS t_cust_ref_id,
         s.bal_amt AS s_bal_amt, t.bal_amt AS t_bal_amt,
         s.risk_score AS s_risk_score, t.risk_score AS t_risk_score,
         s.paid_flag AS s_paid_flag, t.paid_flag AS t_paid_flag,
         s.interest_rate AS s_interest_rate, t.interest_rate AS t_interest_rate,
         s.branch_no AS s_branch_no, t.branch_no AS t_branch_no,
         s.acct_status AS s_acct_status, t.acct_status AS t_acct_status,
         s.tier_cd AS s_tier_cd, t.tier_cd AS t_tier_cd,
         s.credit_lmt AS s_credit_lmt, t.credit_lmt AS t_credit_lmt,
         s.pref_val AS s_pref_val, t.pref_val AS t_pref_val,
         s.last_upd_ts AS s_last_upd_ts, t.last_upd_ts AS t_last_upd_ts
  FROM cust_profile_src s JOIN cust_profile_trg t ON s.cust_ref_id = t.cust_ref_id
),
stats AS (
  SELECT 'cust_ref_id' AS variable, 'bigint' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_cust_ref_id) AS src_count, COUNT(t_cust_ref_id) AS trg_count,
         CAST(SUM(CASE WHEN s_cust_ref_id = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_cust_ref_id = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_cust_ref_id AS DOUBLE)) AS src_mean, AVG(CAST(t_cust_ref_id AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'bal_amt' AS variable, 'double' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_bal_amt) AS src_count, COUNT(t_bal_amt) AS trg_count,
         CAST(SUM(CASE WHEN s_bal_amt = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_bal_amt = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_bal_amt AS DOUBLE)) AS src_mean, AVG(CAST(t_bal_amt AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'risk_score' AS variable, 'double' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_risk_score) AS src_count, COUNT(t_risk_score) AS trg_count,
         CAST(SUM(CASE WHEN s_risk_score = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_risk_score = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_risk_score AS DOUBLE)) AS src_mean, AVG(CAST(t_risk_score AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'paid_flag' AS variable, 'bigint' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_paid_flag) AS src_count, COUNT(t_paid_flag) AS trg_count,
         CAST(SUM(CASE WHEN s_paid_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_paid_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_paid_flag AS DOUBLE)) AS src_mean, AVG(CAST(t_paid_flag AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'interest_rate' AS variable, 'float' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_interest_rate) AS src_count, COUNT(t_interest_rate) AS trg_count,
         CAST(SUM(CASE WHEN s_interest_rate = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_interest_rate = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_interest_rate AS DOUBLE)) AS src_mean, AVG(CAST(t_interest_rate AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'branch_no' AS variable, 'int' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_branch_no) AS src_count, COUNT(t_branch_no) AS trg_count,
         CAST(SUM(CASE WHEN s_branch_no = 0 THEN 1 ELSE 0 END) AS BIGINT) AS src_zero_count,
         CAST(SUM(CASE WHEN t_branch_no = 0 THEN 1 ELSE 0 END) AS BIGINT) AS trg_zero_count,
         AVG(CAST(s_branch_no AS DOUBLE)) AS src_mean, AVG(CAST(t_branch_no AS DOUBLE)) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'acct_status' AS variable, 'string' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_acct_status) AS src_count, COUNT(t_acct_status) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'tier_cd' AS variable, 'string' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_tier_cd) AS src_count, COUNT(t_tier_cd) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'credit_lmt' AS variable, 'decimal(18,2)' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_credit_lmt) AS src_count, COUNT(t_credit_lmt) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'pref_val' AS variable, 'string' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_pref_val) AS src_count, COUNT(t_pref_val) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
  UNION ALL
  SELECT 'last_upd_ts' AS variable, 'timestamp_ntz' AS data_type, mkt, COUNT(*) AS tot_cnt,
         COUNT(s_last_upd_ts) AS src_count, COUNT(t_last_upd_ts) AS trg_count,
         CAST(NULL AS BIGINT) AS src_zero_count, CAST(NULL AS BIGINT) AS trg_zero_count,
         CAST(NULL AS DOUBLE) AS src_mean, CAST(NULL AS DOUBLE) AS trg_mean
  FROM pairs GROUP BY mkt
)
SELECT *,
       CAST(src_count - trg_count AS DOUBLE) / NULLIF(src_count + trg_count, 0) AS count_alert,
       CAST(ABS(src_zero_count - trg_zero_count) AS DOUBLE) / NULLIF(src_zero_count + trg_zero_count, 0) AS zero_alert,
       ABS(src_mean - trg_mean) / NULLIF(src_mean + trg_mean, 0) AS mean_alert
FROM stats
